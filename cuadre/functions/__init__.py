"""Column functions that take and return Spark SQL expression strings, using only built-in functions.

Expression strings work in ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``, and are sent to the JVM in a
single call regardless of size.
"""
