"""Column functions: time parsing, text rules, geometry and small helpers.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it runs inside whole-stage code generation with no Python per row.
"""
