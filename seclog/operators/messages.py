"""Summarise, catalogue and search the text of log messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    format_string,
    lit,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from seclog.functions.events import all_not_null
from seclog.functions.text import (
    DEFAULT_MASKS,
    Mask,
    extract_key_value_pairs,
    mask_tokens_with_digits,
    apply_masks,
    normalize_for_search,
)
from seclog.functions.times import to_calendar_date
from seclog.operators.ranking import top_n_per_group
from seclog.sources.folders import materialize


def summarize(
    rows: DataFrame,
    text: Column,
    by: Sequence[str] = (),
    limit: int = 5,
    masks: Sequence[Mask] = DEFAULT_MASKS,
) -> DataFrame:
    """Summarise text by its most frequent patterns, per group or across all rows.

    Returns ``events``, ``patterns`` and a ``summary`` such as ``7 events, 2 patterns. Top: Sign-in
    from <ip> (6); Timeout (1)``. Null text is ignored, and a group with no text has a null summary.
    Intended for repetitive logs; for free-form text see ``inference.summarize_with_model``.
    """
    patterns = rows.groupBy(*by, apply_masks(text, masks).alias("pattern")).count()
    event_count = when(all_not_null("pattern"), col("count"))
    order = [event_count.desc_nulls_last(), asc("pattern")]
    top = (
        top_n_per_group(patterns, by, order, limit)
        if by
        else patterns.orderBy(order).limit(limit)
    )

    line = format_string("%s (%d)", "pattern", "count").alias("line")
    entry = when(all_not_null("pattern"), struct(-event_count, "pattern", line)).alias(
        "entry"
    )
    combined = patterns.select(*by, event_count.alias("events")).unionByName(
        top.select(*by, entry), allowMissingColumns=True
    )
    stats = combined.groupBy(*by).agg(
        coalesce(F.sum("events"), lit(0)).alias("events"),
        count("events").alias("patterns"),
        array_join(sort_array(collect_list("entry"))["line"], "; ").alias("top"),
    )
    summary = format_string(
        "%d events, %d patterns. Top: %s", "events", "patterns", "top"
    )
    return stats.withColumn("summary", when(col("events") > 0, summary)).drop("top")


def pattern_catalogue(events: DataFrame) -> DataFrame:
    """List digit-masked message patterns, flagging those first seen on the latest date as new."""
    messages = events.where(all_not_null("event", "event_ts"))
    latest_date = messages.agg(to_calendar_date(F.max("event_ts"))).scalar()
    patterns = messages.groupBy(mask_tokens_with_digits("event").alias("pattern")).agg(
        count("*").alias("events"),
        count_distinct("host").alias("hosts"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
    )
    return patterns.withColumn("is_new", to_calendar_date("first_seen") == latest_date)


def field_values(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent values of each ``name=value`` field in the messages."""
    pairs = (
        events.select(explode(extract_key_value_pairs("event")).alias("pair"))
        .groupBy("pair")
        .count()
    )
    key_value = split("pair", "=", 2)
    values = materialize(pairs).select(
        key_value[0].alias("field_name"),
        key_value[1].alias("field_value"),
        col("count").alias("occurrences"),
    )
    cardinality = values.groupBy("field_name").agg(count("*").alias("distinct_values"))
    order = [desc("occurrences"), asc("field_value")]
    top = top_n_per_group(values, ["field_name"], order, limit).join(
        cardinality, "field_name"
    )
    return top.select(
        "field_name", "place", "field_value", "occurrences", "distinct_values"
    )


def search(events: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Run saved search queries in a single scan, returning one row per query and matching event.

    A message matches if it contains every query term as a whole word, ignoring case and order, and
    none of the terms negated with a leading ``-``. The query is added as ``search_text``.
    """

    def match_query(search_text: str) -> Column:
        is_match = all_not_null("_words")
        for term in search_text.split():
            word = concat(lit(" "), trim(normalize_for_search(lit(term))), lit(" "))
            has_term = col("_words").contains(word)
            is_match &= ~has_term if term.startswith("-") else has_term
        return when(is_match, search_text)

    matches = explode(array(*map(match_query, queries))).alias("search_text")
    normalized = events.withColumn("_words", normalize_for_search("event"))
    return normalized.select(matches, *events.columns).where(
        all_not_null("search_text")
    )
