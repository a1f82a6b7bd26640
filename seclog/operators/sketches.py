"""Approximate reports built on mergeable sketches, which avoid shuffling raw values."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    date_add,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from seclog.functions.events import event_date, all_not_null
from seclog.schemas import BYTES, DATE, NUMBER, TEXT, build_schema

LATENCY_SUMMARIES = build_schema(
    host=TEXT, event_date=DATE, events=NUMBER, sketch=BYTES
)

# Number of input partitions whose sketches one task merges before the final merge.
_MERGE_FAN_IN = 512


def distinct_actors(events: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct source IPs and users for each date and its trailing 7-day window.

    Events are scanned once: weekly estimates are unions of daily HyperLogLog sketches. The
    standard error is about 1 / sqrt(2 ** ``precision``).
    """
    actors = {"addresses": "src_ip", "users": "user_name"}
    # Hash the values first, because the sketch ignores empty strings.
    sketches = (
        hll_sketch_agg(when(all_not_null(column), xxhash64(column)), precision).alias(
            name
        )
        for name, column in actors.items()
    )
    valid_events = events.where(all_not_null("event_ts"))
    daily = valid_events.groupBy(event_date()).agg(
        count("*").alias("events"), *sketches
    )
    exploded = daily.withColumn("age", explode(sequence(lit(0), lit(6))))
    is_same_day = col("age") == 0
    weekly = exploded.groupBy(date_add("event_date", "age").alias("event_date")).agg(
        F.max(when(is_same_day, col("events"))).alias("events"),
        *(
            F.max(when(is_same_day, hll_sketch_estimate(name))).alias(name)
            for name in actors
        ),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_7d")
            for name in actors
        ),
    )
    return weekly.where(all_not_null("events"))


def heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = ("src_ip", "user_name", "uri"),
    min_share: float = 0.002,
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of a column's non-null rows.

    Uses a single pass with frequent-items sketches, whose count error is under a quarter of that
    share. There are no false negatives, and no value below half the share is reported.
    """
    max_tracked = ceil(20 / min_share)
    top_k = ceil(2 / min_share)
    values = events.unpivot([], list(columns), "field_name", "value").where(
        all_not_null("value")
    )
    merge_group = floor(spark_partition_id() / _MERGE_FAN_IN)
    partial_sketches = values.groupBy("field_name", merge_group).agg(
        expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        count("*").alias("total"),
    )
    merged = partial_sketches.groupBy("field_name").agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    estimates = merged.select(
        "field_name", items.alias("field_value", "estimated_events"), "total"
    )
    return estimates.where(col("estimated_events") >= 0.75 * min_share * col("total"))


def latency_summaries(events: DataFrame, size: int = 512) -> DataFrame:
    """Build a KLL latency sketch per host and date, retaining up to about 3 * ``size`` values."""
    valid_events = events.where(all_not_null("host", "event_ts", "latency_ms"))
    return valid_events.groupBy("host", event_date()).agg(
        count("*").alias("events"),
        kll_sketch_agg_bigint("latency_ms", size).alias("sketch"),
    )


def latency_rollup(
    summaries: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Roll up ``latency_summaries`` into daily, weekly and all-time percentiles per host."""
    periods = create_map(
        *(lit("day"), col("event_date")),
        *(lit("week"), trunc("event_date", "week")),
        *(lit("all"), lit(None)),
    )
    quantiles = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch"), lit([p / 100 for p in percentiles])
    )
    merged = (
        summaries.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("host", "grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            quantiles.cast("array<double>").alias("quantiles"),
        )
    )
    percentile_cols = {
        f"p{p}_ms": col("quantiles")[i] for i, p in enumerate(percentiles)
    }
    return merged.withColumns(percentile_cols).drop("quantiles")
