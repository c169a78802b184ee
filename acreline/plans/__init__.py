"""Batch jobs. Each takes a SparkSession and the folder containing the input tables, and returns a DataFrame.

Jobs never modify their input. Jobs that write take an ``output`` folder, which defaults to a new folder
under ``spark.checkpoint.dir``. Each ``*_sql`` module contains the DuckDB reference queries that the tests
use to validate the corresponding jobs.
"""
