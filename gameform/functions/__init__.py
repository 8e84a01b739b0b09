"""Scalar SQL expression builders.

Each takes and returns Spark SQL expression strings, for use in `selectExpr`, `where` or `F.expr`.
Jobs apply them to dozens of columns at a time, and a string needs only one JVM call per column,
whereas a `Column` tree needs several calls per node.
"""
