"""Scalar expression helpers.

Most take and return Spark SQL strings for use with `selectExpr`, `where` and `F.expr`. This matters for wide tables:
a SQL string is sent to the JVM in one call, whereas a `Column` expression tree needs several calls per node.
"""
