"""Predefined queries over a directory of the standard tables.

Every plan takes a SparkSession and that directory and returns a DataFrame. Plans that also write
data take an optional ``output`` directory, defaulting to a path under ``spark.checkpoint.dir``.
Where a plan can be expressed in plain SQL, the ``*_SQL`` constant after it holds the equivalent
DuckDB query, which the tests use to verify the plan's result.
"""
