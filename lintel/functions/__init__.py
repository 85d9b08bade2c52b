"""Scalar expressions built as Spark SQL strings, for use with `selectExpr` or `expr`.

A projection over hundreds of columns is planned from SQL strings in a single call, whereas building
the equivalent tree of `Column` objects takes seconds of JVM round trips.
"""
