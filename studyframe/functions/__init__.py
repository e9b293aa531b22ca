"""Spark SQL expression builders.

Each builder takes SQL expression strings and returns one, for use in ``selectExpr``, ``where``
or ``expr``. They use built-in functions only, so rows never leave the JVM, and a projection of
thousands of columns is passed to Spark in one call instead of one call per operator.
"""
