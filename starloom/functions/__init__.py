"""Scalar and aggregate expressions that use only Spark built-in functions.

Expressions that are generated for dozens of fields at once are built as SQL strings and have the
suffix ``_sql``: a single parse replaces hundreds of JVM calls per micro-batch.
"""
