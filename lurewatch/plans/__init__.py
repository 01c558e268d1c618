"""Batch jobs.

A job takes a Spark session and an input directory and returns its result as a DataFrame. A job that writes
output also takes ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The files in ``sql`` are reference implementations of many jobs in plain DuckDB SQL, used by the tests.
"""
