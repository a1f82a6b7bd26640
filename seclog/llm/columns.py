"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    transform,
    translate,
    xxhash64,
)

# In Spark regexes, whitespace is the space and the characters from tab to carriage return.
WORD = r"\S+"
SPACE = r"\s"

# IDs may be null or duplicated, so documents use a composite key of ID and text hash.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns from ``doc_id`` and ``text``."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def split_words(text: Column, pattern: str = WORD) -> Column:
    """Tokenize text into an array of words matching ``pattern``."""
    return regexp_extract_all(text, lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide non-negative integers, rounding up."""
    return call_function("div", dividend + (divisor - 1), lit(divisor))


class PassthroughColumns:
    """Pass input columns through an operator, aliased to avoid collisions with working columns."""

    def __init__(self, names: Sequence[str], working: Sequence[str] = ()):
        """``working`` lists input columns the operator already retains, which need no alias."""
        self._names = {
            name if name in working else f"carried_{index}": name
            for index, name in enumerate(names)
        }
        self.aliases = [alias for alias in self._names if alias not in working]

    def take(self, df: DataFrame, *working: Column | str) -> DataFrame:
        """Select the aliased passthrough columns, followed by the ``working`` columns."""
        quoted = {
            alias: f"`{self._names[alias].replace('`', '``')}`"
            for alias in self.aliases
        }
        return df.select(
            *(col(name).alias(alias) for alias, name in quoted.items()), *working
        )

    def restore(self, df: DataFrame, *result_cols: Column | str) -> DataFrame:
        """Select the passthrough columns under their original names, then ``result_cols``."""
        result_names = {name.lower() for name in df.select(*result_cols).columns}
        restored_cols = [
            col(alias).alias(n)
            for alias, n in self._names.items()
            if n.lower() not in result_names
        ]
        return df.select(*restored_cols, *result_cols)
