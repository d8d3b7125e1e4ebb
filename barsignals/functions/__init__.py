"""Column-level helpers for exact rounding, string parsing and date/time arithmetic.

The helpers take a column name, or any SQL expression, and return a ``Column``.
"""
