"""Predefined jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write data also take ``output``, the destination directory, which defaults to a new
directory under ``spark.checkpoint.dir``. The ``*_sql`` modules hold DuckDB reference queries that
define the expected results of the corresponding jobs; only the tests run these queries.
"""
