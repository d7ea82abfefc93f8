"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns its result as a DataFrame.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under the shared directory.
The ``sql`` directory contains equivalent DuckDB queries, which the tests use as reference implementations.
"""
