"""Standardize and deduplicate curated events, and profile their data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, when

from seclog.functions.addresses import normalize_ip
from seclog.functions.text import normalize_text, is_blank

SEVERITIES = ("low", "medium", "high")


def standardize(events: DataFrame) -> DataFrame:
    """Normalize sourcetypes, hosts, users, IP addresses and severities to a canonical form.

    Text is trimmed and lower-cased, ports are removed from IPs, invalid IPs become null, and other
    severities become ``unknown``. Adds ``severity_rank``, from 0 for unknown to 3 for high.
    """
    text_columns = ("sourcetype", "host", "user_name", "src_ip", "severity")
    severity = col("severity")
    return (
        events.withColumns({name: normalize_text(name) for name in text_columns})
        .withColumn("src_ip", normalize_ip(col("src_ip")))
        .withColumn(
            "severity", when(severity.isin(*SEVERITIES), severity).otherwise("unknown")
        )
        .withColumn(
            "severity_rank", array_position(lit([*SEVERITIES]), severity).cast("int")
        )
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its occurrence count in ``copies``."""
    return events.groupBy(events.columns).agg(count("*").alias("copies"))


def profile_field_quality(events: DataFrame, by: str = "sourcetype") -> DataFrame:
    """Compute null, blank and exact distinct counts for every other column, grouped by ``by``.

    Pre-aggregating by value spreads a large group across all tasks, which avoids skew.
    """
    value_columns = [name for name in events.columns if name != by]
    as_strings = events.select(
        by, *(col(name).cast("string") for name in value_columns)
    )
    unpivoted = as_strings.unpivot(by, value_columns, "column_name", "value")
    value, row_count = col("value"), col("count")
    return (
        unpivoted.groupBy(by, "column_name", "value")
        .count()
        .groupBy(by, "column_name")
        .agg(
            F.sum(row_count).alias("events"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_values"),
            F.sum(when(is_blank(value), row_count).otherwise(0)).alias("blank_values"),
            count(value).alias("distinct_values"),
        )
    )
