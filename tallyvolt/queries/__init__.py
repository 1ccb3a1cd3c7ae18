"""All jobs and reports, exposed as functions that take a SparkSession and a snapshot folder.

Snapshots (see ``tallyvolt.sources.snapshot``) are read-only. Jobs that modify a table run against
a copy in a new folder under ``spark.checkpoint.dir`` and return the resulting data.

Each query module has a companion ``_sql`` module with independent DuckDB reference queries for the
results that can be expressed in SQL. The tests compare the two implementations.
"""
