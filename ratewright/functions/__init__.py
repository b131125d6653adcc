"""Row-level rules, each defined once as a Spark SQL expression.

The functions take and return SQL strings for use with ``selectExpr``, ``where`` and ``expr``. This
sends a whole projection to the JVM in one call and lets batch and streaming jobs share every rule.
"""
