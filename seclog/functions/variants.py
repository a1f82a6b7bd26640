"""Strict JSON parsing into VARIANT, and typed field accessors.

Paths use case-sensitive dot notation, with ``[n]`` for array elements: ``fields.hops[0].via``.
Accessors return null for a missing key, a JSON null or a parent of the wrong type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    parse_json,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import VariantType

from seclog.functions.evaluation import evaluate_once

# Matches any JSON number, or a JSON string containing a plain decimal number.
_NUMERIC_JSON = r'^(?:-?\d|"-?\d+(?:\.\d+)?"\z)'
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def with_parsed_document(df: DataFrame, source_col: str = "raw") -> DataFrame:
    """Parse ``source_col`` into a VARIANT ``document`` column, which is null for invalid JSON.

    Valid input is exactly one JSON value with no duplicate object keys. Spark's parser ignores
    trailing content after the first value, so the text is parsed as ``[text, checksum of text]``
    and accepted only if the second element matches the checksum.
    """
    if isinstance(df.schema[source_col].dataType, VariantType):
        return df.withColumn("document", col(source_col))
    checksum = xxhash64(source_col)
    wrapped_json = concat(
        lit("["), source_col, lit(","), checksum.cast("string"), lit("]")
    )
    is_valid = try_variant_get("_sealed", "$[1]", "bigint") == checksum
    document = when(is_valid, variant_get("_sealed", "$[0]", "variant"))
    parsed_df = df.withColumn("_sealed", try_parse_json(wrapped_json))
    return parsed_df.withColumn("document", evaluate_once(document)).drop("_sealed")


def to_json_text(df: DataFrame, source_col: str = "raw") -> Column:
    """Return a string or VARIANT column as JSON text."""
    is_variant = isinstance(df.schema[source_col].dataType, VariantType)
    return to_json(source_col) if is_variant else col(source_col)


def get_value(document: Column | str, path: str, dtype: str = "variant") -> Column:
    """Return the value at ``path`` cast to ``dtype``, or null if Spark's cast fails."""
    return try_variant_get(document, f"$.{path}", dtype)


def get_as_text(document: Column | str, path: str) -> Column:
    """Return strings unchanged and other values as compact JSON with sorted keys."""
    return get_value(document, path, "string")


def get_as_number(document: Column | str, path: str) -> Column:
    """Return a number or numeric string as an integer, rounding half away from zero.

    Returns null if the value is not numeric or the result exceeds ten digits.
    """
    is_numeric = to_json(get_value(document, path)).rlike(_NUMERIC_JSON)
    return when(is_numeric, get_value(document, path, "decimal(10,0)").cast("bigint"))


def get_string(document: Column | str, path: str) -> Column:
    """Return the JSON string at ``path``, or null for any other type."""
    return _get_if_type(document, path, "STRING")


def get_integer(document: Column | str, path: str) -> Column:
    """Return the JSON integer at ``path``, or null for any other type."""
    return _get_if_type(document, path, "BIGINT")


def _get_if_type(document: Column | str, path: str, dtype: str) -> Column:
    actual_type = schema_of_variant(get_value(document, path))
    return when(actual_type == dtype, get_value(document, path, dtype))


def is_object(document: Column | str) -> Column:
    """Return whether the value is a JSON object, including an empty one. Never returns null."""
    return try_variant_get(document, "$", "struct<_:string>").isNotNull()


def starts_json_array(text: Column) -> Column:
    """Return whether the first non-whitespace character opens a JSON array."""
    return text.rlike(r"\A\s*\[")


def get_array_elements(document: str) -> Column:
    """Return array elements as VARIANTs, keeping JSON nulls as VARIANT nulls, not SQL nulls."""
    elements = col(document).try_cast("array<variant>")
    return transform(elements, lambda value: coalesce(value, parse_json(lit("null"))))


def mask_json_values(text: Column) -> Column:
    """Replace string values with empty strings and numbers with 0 in valid JSON text."""
    string_pattern = rf'({_JSON_STRING}\s*:)|(?=(")){_JSON_STRING}'
    masked_text = regexp_replace(text, string_pattern, "$1$2$2")
    # Anchor at the end of the previous match to skip over keys, which may also contain digits.
    next_number_pattern = rf'\G((?:{_JSON_STRING}|[^"\d-]++)*+)[\d.eE+-]+'
    return regexp_replace(masked_text, next_number_pattern, r"$1\0")
