"""Scalar business rules as Spark SQL expressions.

Every function takes and returns SQL expression strings, so they compose and can be passed directly to
``selectExpr``, ``filter``, ``pyspark.sql.functions.expr`` and ``spark.sql``. The expressions run in the
JVM, never fail on malformed data, and do not depend on the session time zone or locale.
"""
