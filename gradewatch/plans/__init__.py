"""Batch jobs.

Each job takes a SparkSession and a directory of input tables and returns a DataFrame. Jobs that
also write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module defines the expected results of the corresponding
job module in DuckDB SQL; the tests compare the two.
"""
