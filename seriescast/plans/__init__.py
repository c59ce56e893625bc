"""Named queries: functions that take a SparkSession and a directory of input tables stored as ``<name>.parquet``.

They run the operators and jobs with standard settings. A query that wraps a job writes its tables to scratch space;
call the job directly to persist them. The ``*_sql`` modules provide DuckDB SQL reference queries for the tests.
"""
