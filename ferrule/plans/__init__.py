"""Whole jobs and one function per job step over a folder of input tables.

``run_*_job`` functions take an input path and an output folder and write
every table of the job.  The step functions take ``(spark, folder)``, where
``folder`` holds the inputs as ``<name>.parquet``, and return one DataFrame.
The ``*_sql`` modules state the same results as DuckDB SQL for tests.
"""
