"""Batch jobs. Each takes DataFrames and an output directory, writes its tables there and returns its main result.

Read an output table with ``sources.readers.read_table(spark, f"{output}/{name}")``. Every job is safe to rerun with
the same output directory, either after an interruption or on new data.
"""
