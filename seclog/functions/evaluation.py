"""Helpers that reduce the cost of planning and evaluating expressions."""

import json
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode_outer, from_json, lit


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row. Use the result as a top-level column.

    Predicate pushdown inlines a projected expression at every reference in the filter. Wrapping
    the expression in a generator prevents this, as the filter cannot be pushed through it.
    """
    return explode_outer(array(expr))


def array_literal(values: list, dtype: str) -> Column:
    """Build a nested array literal, avoiding the per-element JVM calls made by ``lit``."""
    return from_json(lit(json.dumps(values)), dtype)


def sql_string_literal(text: str) -> str:
    """Return a SQL expression for any string, hex-encoded to avoid escaping."""
    return f"string(X'{text.encode().hex()}')"


def isin_strings(column: str, values: Collection[str]) -> Column:
    """Build an ``isin`` predicate for thousands of strings in a single JVM call."""
    literals = ", ".join(map(sql_string_literal, values))
    return F.expr(f"{column} IN ({literals})") if values else lit(False)
