"""Structured Streaming jobs. Each takes a stream and an output directory and returns the started query.

Late data is always processed unless ``max_delay`` sets a watermark to bound the state. Each job stores its offsets and
state in the ``checkpoint`` subdirectory of its output. Writes are idempotent under batch replay, so a restart neither
loses nor duplicates results.
"""
