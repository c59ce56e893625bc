"""Data sources and sinks: input schemas, file readers, result tables and scratch storage."""
