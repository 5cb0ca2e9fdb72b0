"""Predefined analyses over a directory of Parquet tables.

Each analysis takes a SparkSession and that directory, and returns a DataFrame. Any output is written
to a new subdirectory of ``spark.checkpoint.dir``. Where an analysis can be expressed in SQL, a
``*_SQL`` constant next to it holds the equivalent DuckDB query, and the tests compare the results.
"""
