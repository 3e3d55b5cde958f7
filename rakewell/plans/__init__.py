"""Predefined survey queries, each a function that takes a SparkSession and the input data directory.

Queries that also write files take an optional ``output`` directory, which defaults to a new one under
``spark.checkpoint.dir``. Unless documented otherwise, rows are not deduplicated and labels must match
exactly. The ``sql`` directory contains equivalent plain SQL queries, which the tests compare against.
"""
