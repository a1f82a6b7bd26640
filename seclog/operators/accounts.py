"""Analyse account activity: sessions, brute-force attacks, new IP addresses and daily anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    hour,
    lag,
    lead,
    lit,
    log,
    log1p,
    median,
    posexplode,
    struct,
    when,
)

from seclog.functions.events import (
    event_date,
    all_not_null,
    is_successful,
    is_suspicious,
)
from seclog.functions.times import (
    HOUR,
    SECOND,
    to_calendar_date,
    floor_to_multiple,
    from_micros,
    to_micros,
)
from seclog.operators.joins import lookup_join
from seclog.operators.ranking import add_global_row_number, add_exclusive_prefix_sums
from seclog.operators.timelines import (
    sessionize_slots,
    assign_time_blocks,
    time_slot,
    cumulative_sum,
)
from seclog.sources.folders import materialize


def sessionize(events: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Split each account's events into sessions at inactivity gaps over ``max_gap_seconds``."""
    max_gap = max_gap_seconds * SECOND
    time = to_micros("event_ts")
    activity = materialize(
        events.where(all_not_null("user_name", "event_ts"))
        .groupBy("user_name", time_slot(time, max_gap), "src_ip")
        .agg(
            F.min(time).alias("first"),
            F.max(time).alias("last"),
            F.count("*").alias("events"),
            count_if(is_suspicious()).alias("suspicious"),
            F.sum("bytes_out").alias("bytes_out"),
        )
    )
    slot_keys = ["user_name", "slot"]
    slots = activity.groupBy(slot_keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    slot_sessions = sessionize_slots(slots, ["user_name"], max_gap).select(
        *slot_keys, "run_start"
    )
    return (
        lookup_join(activity, slot_sessions, slot_keys)
        .groupBy("user_name", from_micros("run_start").alias("session_start"))
        .agg(
            from_micros(F.max("last")).alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("suspicious").alias("suspicious"),
            count_distinct("src_ip").alias("addresses"),
            F.sum("bytes_out").alias("bytes_out"),
        )
    )


def detect_brute_force_successes(
    events: DataFrame,
    within_seconds: int = 600,
    min_failures: int = 5,
    action: str = "sign_in",
    failure_statuses: Sequence[int] = (401,),
) -> DataFrame:
    """Find attempts that succeeded after at least ``min_failures`` recent failures on the account.

    To avoid joining successes to individual failures, cumulative sums per account count the
    failures in the lookback window. They also count its distinct IPs, because an IP is active from
    the start of a streak of its failures until one lookback period after the streak ends.
    """
    lookback = within_seconds * SECOND
    time = col("time")
    is_failure = col("http_status").isin(*failure_statuses)
    is_attempt = (col("action") == action) & (is_successful() | is_failure)
    attempts = materialize(
        events.where(is_attempt & all_not_null("user_name", "event_ts"))
        .groupBy(
            "user_name", to_micros("event_ts").alias("time"), "src_ip", "http_status"
        )
        .count()
    )
    successes = attempts.where(is_successful()).select("user_name", "time", "src_ip")
    failures = attempts.where(is_failure)

    ip_window = Window.partitionBy("user_name", "block", "src_ip").orderBy("time")
    is_streak_start = all_not_null("src_ip") & coalesce(
        time - lag(time).over(ip_window) > lookback, lit(True)
    )
    is_streak_end = all_not_null("src_ip") & coalesce(
        lead(time).over(ip_window) - time > lookback, lit(True)
    )
    block_failures = assign_time_blocks(failures, "time", lookback).withColumns(
        {"opens": is_streak_start, "closes": is_streak_end}
    )
    block_successes = assign_time_blocks(successes, "time", lookback).where("is_own")
    counts_by_time = (
        block_failures.unionByName(block_successes, allowMissingColumns=True)
        .groupBy("user_name", "block", "is_own", "time")
        .agg(
            F.sum("count").alias("failed"),
            count_if("opens").alias("opened"),
            count_if("closes").alias("closed"),
        )
    )

    block_window = Window.partitionBy("user_name", "block")
    time_window = block_window.orderBy("time")
    from_lookback_start = block_window.orderBy(time.desc()).rangeBetween(
        Window.unboundedPreceding, lookback
    )
    rolling_stats = counts_by_time.withColumns(
        {
            "failures": cumulative_sum("failed", time_window, 1)
            - cumulative_sum("failed", time_window, lookback + 1),
            "ips": cumulative_sum("opened", time_window, 1)
            - cumulative_sum("closed", time_window, lookback + 1),
            "first": F.min(when(all_not_null("failed"), time)).over(
                from_lookback_start
            ),
        }
    )
    threshold_hits = rolling_stats.where(
        col("is_own") & (col("failures") >= max(min_failures, 1))
    )
    return lookup_join(
        successes, threshold_hits, ["user_name", "time"], "inner"
    ).select(
        "user_name",
        from_micros("time").alias("success_ts"),
        "src_ip",
        "failures",
        col("ips").alias("failure_ips"),
        from_micros("first").alias("first_failure_ts"),
    )


def detect_changes_after_failures(
    failures: DataFrame, changes: DataFrame, within_seconds: int = 900
) -> DataFrame:
    """Return distinct pairs of a change and a recent earlier failure on the same account.

    Supports batch and streaming input. The join key is the account and time block, which spreads
    a skewed account across its blocks. Changes are the smaller side, so they are replicated into
    the two blocks that their lookback window overlaps.
    """
    lookback = within_seconds * SECOND

    def select_distinct_events(events: DataFrame, prefix: str) -> DataFrame:
        columns = to_micros("event_ts").alias(prefix), col("src_ip").alias(
            f"{prefix}_ip"
        )
        return (
            events.where(all_not_null("user_name", "event_ts"))
            .select("user_name", *columns)
            .distinct()
        )

    block_failures = select_distinct_events(failures, "failure").withColumn(
        "block", floor_to_multiple("failure", lookback)
    )
    change_intervals = select_distinct_events(changes, "change").withColumn(
        "since", col("change") - lookback
    )
    block_changes = assign_time_blocks(
        change_intervals, "since", lookback, lookback
    ).drop("is_own")
    is_in_lookback = (col("since") <= col("failure")) & (col("failure") < col("change"))
    return lookup_join(
        block_failures, block_changes, ["user_name", "block"], "inner", is_in_lookback
    ).select(
        "user_name",
        from_micros("failure").alias("failure_ts"),
        "failure_ip",
        from_micros("change").alias("change_ts"),
        "change_ip",
    )


def detect_new_addresses(
    events: DataFrame, established_after_hours: int = 168
) -> DataFrame:
    """Find each established account's first successful request from every new IP address.

    Also reports how many IPs the account used before, and how many other accounts use this IP.
    """
    successes = events.where(
        is_successful() & all_not_null("user_name", "src_ip", "event_ts")
    )
    user_ips = materialize(
        successes.groupBy("user_name", "src_ip").agg(
            F.min("event_ts").alias("first_seen")
        )
    )
    new_ip_counts = user_ips.groupBy("user_name", "first_seen").count()
    new_ip_counts = add_exclusive_prefix_sums(
        new_ip_counts.withColumn("day", to_calendar_date("first_seen")),
        ["user_name"],
        "day",
        "first_seen",
        earlier_addresses=col("count"),
    )
    accounts = user_ips.groupBy("user_name").agg(
        F.min("first_seen").alias("known_since")
    )
    account_age = to_micros("first_seen") - to_micros("known_since")
    established = lookup_join(new_ip_counts, accounts, ["user_name"]).where(
        account_age >= established_after_hours * HOUR
    )
    other_user_counts = user_ips.groupBy("src_ip").agg(
        (F.count("*") - 1).alias("other_users")
    )
    new_ips = lookup_join(user_ips, established, ["user_name", "first_seen"], "inner")
    return lookup_join(new_ips, other_user_counts, ["src_ip"]).select(
        *user_ips.columns, "earlier_addresses", "other_users"
    )


def detect_egress_outliers(events: DataFrame, factor: float = 10) -> DataFrame:
    """Find days on which an account's egress exceeded ``factor`` times its median daily bytes."""
    valid_events = events.where(all_not_null("user_name", "event_ts", "bytes_out"))
    daily_egress = valid_events.groupBy("user_name", event_date()).agg(
        F.sum("bytes_out").alias("day_bytes")
    )
    # Each window partition holds one row per day, regardless of the account's event volume.
    account_window = Window.partitionBy("user_name")
    with_baseline = daily_egress.withColumns(
        {
            "median_bytes": median("day_bytes").over(account_window),
            "active_days": F.count("*").over(account_window),
        }
    )
    return with_baseline.where(col("day_bytes") > factor * col("median_bytes"))


def compute_anomaly_scores(events: DataFrame) -> DataFrame:
    """Score and rank each account-day by its deviation from that account's other days.

    The time-of-day, IP and action features are the mean surprisal (negative log frequency) of the
    day's values, given the other days. The volume features are the log event count and half the
    log of the bytes, which vary far more. Each ``score`` component is a feature's excess over the
    account's median, so an account that always changes IP, or has only one day, scores zero.
    Events are pre-aggregated, so no window partition holds more than one row per day.
    """
    dimensions = {
        "hours": floor(hour("event_ts") / 4).cast("string"),
        "addresses": col("src_ip"),
        "actions": col("action"),
    }
    dimension_values = posexplode(array(*dimensions.values())).alias("habit", "value")
    value_counts = (
        events.where(all_not_null("user_name", "event_ts"))
        .select("user_name", event_date(), "bytes_out", dimension_values)
        .groupBy("user_name", "event_date", "habit", "value")
        .agg(F.count("*").alias("uses"), F.sum("bytes_out").alias("bytes_out"))
    )
    count = col("uses")
    dimension_index = col("habit")
    other_days_count = (
        F.sum(count).over(Window.partitionBy("user_name", "habit", "value")) - count
    )
    daily_stats = (
        value_counts.withColumn("familiarity", count * log1p(other_days_count))
        .groupBy("user_name", "event_date")
        .agg(
            F.sum(when(dimension_index == 0, count)).alias("events"),
            F.sum(when(dimension_index == 0, col("bytes_out"))).alias("bytes_out"),
            *(
                F.sum(when(dimension_index == i, col("familiarity"))).alias(name)
                for i, name in enumerate(dimensions)
            ),
        )
    )

    account_window = Window.partitionBy("user_name")
    log_other_events = log1p(F.sum("events").over(account_window) - col("events"))
    features = {
        name: log_other_events - col(name) / col("events") for name in dimensions
    } | {
        "volume": log("events"),
        "egress": log(greatest(col("bytes_out"), lit(1024))) / 2,
    }
    deviations = {
        name: col(name) - median(name).over(account_window) for name in features
    }
    components = {
        f"{name}_score": F.round(greatest(deviations[name], lit(0)), 6)
        for name in features
    }
    scored = (
        daily_stats.withColumns(features)
        .withColumns({"active_days": F.count("*").over(account_window), **components})
        .drop(*features)
    )
    reasons = (
        struct(col(f"{name}_score").alias("part"), lit(name).alias("name"))
        for name in features
    )
    with_reason = scored.withColumn(
        "score", F.round(sum(map(col, components)), 6)
    ).withColumn("main_reason", when(col("score") > 0, greatest(*reasons)["name"]))
    sort_order = [desc("score"), asc("user_name"), asc("event_date")]
    return add_global_row_number(materialize(with_reason), sort_order, "place")
