"""Scalar functions composed from Spark built-ins, so that they run on the JVM.

They take and return Spark SQL expression strings, which can be nested in ``selectExpr``, ``where`` and array lambdas.
"""
