"""Scalar SQL expression builders.

Unless stated otherwise, these functions take Spark SQL expression strings and return an expression string for use
in ``selectExpr``, ``where`` or ``F.expr``. They compose like macros, and the resulting expressions run in the JVM.
"""
