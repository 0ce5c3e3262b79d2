"""Predefined jobs over the service's tables. Each takes a SparkSession and the input data directory.

Each job writes its output to its own directory under the session's ``spark.tabsmith.outputDir``. Most
modules have a companion ``*_sql`` module with equivalent DuckDB reference queries, used by the tests.
"""
