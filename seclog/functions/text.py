"""Tokenize, normalize and mask log messages. Whitespace and digits are ASCII unless noted."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring,
    trim,
    unhex,
)

WHITESPACE = " \t\n\x0b\f\r"
WILDCARD = "<*>"

Mask = tuple[str, str]

# (regex, replacement) pairs for the variable parts of a log line.
TIME_MASK = (r"\[\d{4}-\d{2}-\d{2} [0-9:.]+\]", "<ts>")
ADDRESS_MASK = (r"\d{1,3}(\.\d{1,3}){3}", "<ip>")
USER_MASK = (r"user=\S+", "user=<user>")
DEFAULT_MASKS = (TIME_MASK, ADDRESS_MASK, USER_MASK)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return nullif(lower(btrim(text, lit(WHITESPACE))), lit(""))


def words(text: Column | str) -> Column:
    """Split the text into whitespace-delimited tokens."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def extract_bigrams(text: Column | str) -> Column:
    """Extract distinct bigrams: two words of Unicode letters separated by a single space."""
    return array_distinct(
        regexp_extract_all(text, lit(r"(?<!\p{L})(?=(\p{L}++ \p{L}+))"))
    )


def apply_masks(text: Column, masks: Sequence[Mask] = DEFAULT_MASKS) -> Column:
    """Apply each mask in order, replacing all of its matches."""
    for pattern, replacement in masks:
        text = regexp_replace(text, pattern, replacement)
    return text


def mask_tokens_with_digits(text: Column | str) -> Column:
    """Normalize whitespace and replace each token containing a digit with a wildcard."""
    normalized = regexp_replace(concat(lit(" "), text), r"\s+", " ")
    return trim(regexp_replace(normalized, " [^ 0-9]*+[0-9][^ ]*+", f" {WILDCARD}"))


def extract_key_value_pairs(text: Column | str) -> Column:
    """Extract ``name=value`` tokens where the name is an identifier."""
    return regexp_extract_all(text, lit(r"(?<!\S)[A-Za-z]\w*+=\S+"), 0)


def normalize_for_search(text: Column | str) -> Column:
    """Normalize text to lowercase Unicode alphanumeric tokens, each surrounded by spaces."""
    normalized = regexp_replace(text, r"[^\p{L}\p{Nd}]+", " ")
    return concat(lit(" "), lower(normalized), lit(" "))


def digest(text: Column | str) -> Column:
    """Return the SHA-256 hash truncated to 128 bits, as a compact join key for long text."""
    return unhex(substring(sha2(text, 256), 1, 32))
