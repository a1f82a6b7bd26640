"""Standard security operations reports over curated events."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    grouping_id,
    lag,
    least,
    lit,
    percentile_approx,
    sequence,
    shiftright,
    try_divide,
    when,
)

from seclog.functions.events import event_date, event_hour, all_not_null, is_suspicious
from seclog.functions.times import DAY, HOUR, floor_to_multiple, from_micros, to_micros
from seclog.operators.joins import lookup_join
from seclog.operators.ranking import add_global_row_number, top_n_per_group
from seclog.operators.timelines import assign_time_blocks, cumulative_sum
from seclog.schemas import SUSPICIOUS_STATUSES
from seclog.sources.folders import materialize


def status_counts(
    events: DataFrame, statuses: Sequence[int] = SUSPICIOUS_STATUSES
) -> DataFrame:
    """Return ``(hr, http_status, cnt)`` for the given statuses, from batch or streaming input."""
    matching = events.where(is_suspicious(statuses))
    return matching.groupBy(event_hour(), "http_status").agg(count("*").alias("cnt"))


def status_trend(
    events: DataFrame, statuses: Sequence[int] = SUSPICIOUS_STATUSES
) -> DataFrame:
    """Return ``status_counts`` sorted by hour and then by count, both descending."""
    return status_counts(events, statuses).orderBy(
        desc("hr"), desc("cnt"), "http_status"
    )


def top_talkers(events: DataFrame, key: str = "src_ip", limit: int = 20) -> DataFrame:
    """Return the ``key`` values with the most events. Null is included and sorts last on ties."""
    counts = events.groupBy(key).agg(count("*").alias("events"))
    return counts.orderBy(desc("events"), asc_nulls_last(key)).limit(limit)


def latency_percentile(
    events: DataFrame, by: str = "sourcetype", percent: int = 95, accuracy: int = 1000
) -> DataFrame:
    """Estimate a latency percentile per group, highest first, with rank error <= 1/``accuracy``."""
    output_col = f"p{percent}_latency_ms"
    estimate = percentile_approx("latency_ms", percent / 100, accuracy).cast("double")
    return (
        events.groupBy(by).agg(estimate.alias(output_col)).orderBy(desc(output_col), by)
    )


def latest_events(events: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest events, breaking ties by content so that the result is deterministic."""
    return sort_newest_first(events).limit(limit)


def sort_newest_first(events: DataFrame) -> DataFrame:
    """Sort events by descending timestamp and then by content, as used by ``latest_events``."""
    tiebreakers = (
        "sourcetype",
        "host",
        "http_status",
        "uri",
        "event",
        "action",
        "severity",
    )
    return events.orderBy(
        desc_nulls_last("event_ts"), *map(asc_nulls_last, tiebreakers)
    )


def suspicious_timeline(
    events: DataFrame, statuses: Sequence[int] = SUSPICIOUS_STATUSES
) -> DataFrame:
    """Return all suspicious events, numbered newest first in ``seq``."""
    detail_cols = ("src_ip", "user_name", "host", "http_status", "uri", "event")
    matching = events.where(is_suspicious(statuses)).select("event_ts", *detail_cols)
    order = [desc_nulls_last("event_ts"), *map(asc_nulls_last, detail_cols)]
    return add_global_row_number(matching, order, "seq")


def dashboard_rollup(events: DataFrame) -> DataFrame:
    """Compute a cube of totals over date, sourcetype and severity.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively). Events are
    pre-aggregated to one row per cell and user before the cube expands them. The user stays in the
    grouping key until the last step, so that even the grand total counts users in parallel.
    """
    dimensions = ["event_date", "sourcetype", "severity"]
    measures = {
        "events": count("*"),
        "suspicious": count_if(is_suspicious()),
        "bytes_out": F.sum("bytes_out"),
        "latency_sum": F.sum(col("latency_ms").cast("double")),
        "latencies": count("latency_ms"),
    }
    sums = [F.sum(name).alias(name) for name in measures]
    pre_aggregated = events.groupBy(
        event_date(), "sourcetype", "severity", "user_name"
    ).agg(*(measure.alias(name) for name, measure in measures.items()))
    grouping_sets = [
        [*cols, "user_name"]
        for size in range(4)
        for cols in combinations(dimensions, size)
    ]
    per_user = pre_aggregated.groupingSets(grouping_sets, *dimensions, "user_name").agg(
        shiftright(grouping_id(), 1).cast("int").alias("rolled_up"), *sums
    )
    totals = per_user.groupBy("rolled_up", *dimensions).agg(
        count("user_name").alias("users"), *sums
    )
    mean_latency = try_divide("latency_sum", "latencies").alias("mean_latency_ms")
    return totals.select(
        "rolled_up",
        *dimensions,
        "events",
        "suspicious",
        "users",
        "bytes_out",
        mean_latency,
    )


def daily_top_talkers(
    events: DataFrame, key: str = "src_ip", limit: int = 20
) -> DataFrame:
    """Return each day's top ``key`` values by event count, with their previous day's count."""
    daily = (
        events.where(all_not_null("event_ts", key)).groupBy(event_date(), key).count()
    )
    # Even for a hot key, the window partition holds only one row per day.
    window = Window.partitionBy(key).orderBy("event_date")
    is_consecutive = lag("event_date").over(window) == date_sub("event_date", 1)
    previous_count = when(is_consecutive, lag("count").over(window)).otherwise(0)
    with_previous = daily.withColumn(
        "previous_events", previous_count
    ).withColumnRenamed("count", "events")
    top = top_n_per_group(
        with_previous, ["event_date"], [desc("events"), asc(key)], limit
    )
    return top.select("event_date", "place", key, "events", "previous_events")


def status_spikes(
    events: DataFrame, statuses: Sequence[int] = SUSPICIOUS_STATUSES, factor: int = 3
) -> DataFrame:
    """Return gap-filled hourly counts, flagging those above ``factor`` times the trailing mean.

    The mean covers the preceding 24 hours, so the first 24 hours are never flagged.
    """
    hour = floor_to_multiple(to_micros("event_ts"), HOUR).alias("hour")
    timestamped = events.where(all_not_null("event_ts"))
    counts = (
        timestamped.where(is_suspicious(statuses)).groupBy(hour, "http_status").count()
    )

    time_range = timestamped.agg(
        floor_to_multiple(to_micros(F.min("event_ts")), HOUR).alias("first"),
        to_micros(F.max("event_ts")).alias("last"),
    )
    hours_of_day = sequence("day", least(col("day") + DAY - 1, col("last")), lit(HOUR))
    time_spine = (
        time_range.withColumn("day", explode(sequence("first", "last", lit(DAY))))
        .withColumn("hour", explode(hours_of_day))
        .withColumn("http_status", explode(lit(list(statuses)).cast("array<bigint>")))
    )
    trend = time_spine.join(counts, ["hour", "http_status"], "left").fillna(0, "count")

    window = Window.partitionBy("http_status", "block").orderBy("hour")
    trailing_sum = cumulative_sum("count", window, HOUR) - cumulative_sum(
        "count", window, DAY + HOUR
    )
    prior_24h = when(col("hour") - col("first") >= DAY, trailing_sum)
    is_spike = coalesce(24 * col("count") > factor * col("prior_24h"), lit(False))
    return (
        assign_time_blocks(trend, "hour", DAY)
        .withColumn("prior_24h", prior_24h)
        .where("is_own")
        .select(
            from_micros("hour").alias("hr"),
            "http_status",
            col("count").alias("cnt"),
            "prior_24h",
            is_spike.alias("is_spike"),
        )
    )


def explain_spikes(
    events: DataFrame,
    fields: Sequence[str] = ("src_ip", "user_name", "host", "sourcetype"),
    limit: int = 3,
    statuses: Sequence[int] = SUSPICIOUS_STATUSES,
) -> DataFrame:
    """Return the ``limit`` values that increased most, per field and spike in ``status_spikes``.

    The increase is 24 times the hourly count minus the total for the preceding 24 hours.
    ``share_of_rise`` is the value's increase divided by the spike's overall increase. Each value's
    trailing total is computed in time blocks.
    """
    cnt, prior_24h = col("cnt"), col("prior_24h")
    spike_keys = ["hr", "http_status"]
    increase = 24 * cnt - prior_24h
    flagged = status_spikes(events, statuses).where("is_spike")
    spikes = materialize(flagged.select(*spike_keys, increase.alias("whole_rise")))
    lookback_hour = explode(sequence(to_micros("hr") - DAY, to_micros("hr"), lit(HOUR)))
    relevant_hours = materialize(
        spikes.select("http_status", lookback_hour.alias("hour")).distinct()
    )

    hour_keys = ["http_status", "hour"]
    field_keys = ["field_name", "field_value"]
    timestamped = events.where(
        is_suspicious(statuses) & all_not_null("event_ts")
    ).select(
        "http_status",
        floor_to_multiple(to_micros("event_ts"), HOUR).alias("hour"),
        *(col(field).cast("string") for field in fields),
    )
    unpivoted = lookup_join(
        timestamped, relevant_hours, hour_keys, "left_semi"
    ).unpivot(hour_keys, list(fields), *field_keys)
    counts = unpivoted.groupBy(*hour_keys, *field_keys).agg(count("*").alias("cnt"))
    window = Window.partitionBy("http_status", *field_keys, "block").orderBy("hour")
    trailing_sum = cumulative_sum("cnt", window, HOUR) - cumulative_sum(
        "cnt", window, DAY + HOUR
    )
    increases = (
        assign_time_blocks(counts, "hour", DAY)
        .withColumns({"prior_24h": trailing_sum, "hr": from_micros("hour")})
        .withColumn("rise", increase)
        .where(col("is_own") & (col("rise") > 0))
    )
    contributors = lookup_join(increases, spikes, spike_keys, "inner")
    order = [desc("rise"), asc_nulls_last("field_value")]
    top = top_n_per_group(contributors, [*spike_keys, "field_name"], order, limit)
    share = (col("rise") / col("whole_rise")).alias("share_of_rise")
    return top.select(
        *spike_keys, "field_name", "place", "field_value", cnt, prior_24h, share
    )
