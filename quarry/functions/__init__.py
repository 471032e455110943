"""Column expressions built only from Spark's native functions.

Everything here returns a ``Column`` that Catalyst can fold, push down and compile with
whole-stage code generation; no Python runs per row.
"""
