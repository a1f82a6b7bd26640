"""Profile source IP addresses and detect scanning, flooding, password spraying and beaconing."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    length,
    lit,
    log1p,
    sequence,
    some,
    stack,
    try_multiply,
)

from seclog.functions.events import (
    event_hour,
    all_not_null,
    is_successful,
    is_auth_failure,
    is_sign_in,
    is_throttled,
    request_path,
)
from seclog.functions.times import (
    MINUTE,
    SECOND,
    floor_to_multiple,
    from_micros,
    to_micros,
)
from seclog.operators.kmeans import fit_centers, nearest_center
from seclog.operators.profiles import profile
from seclog.operators.ranking import most_frequent
from seclog.operators.timelines import (
    gap_statistics,
    assign_time_blocks,
    cumulative_sum,
)
from seclog.sources.folders import materialize

# Each window in a block needs two aggregate columns, so very long windows span more blocks.
_MAX_BLOCK_MINUTES = 10


def profile_addresses(events: DataFrame) -> DataFrame:
    """Summarise each source IP's event volume, distinct users, hosts and paths, and time range."""
    events_with_ip = events.where(all_not_null("src_ip"))
    profiles = profile(
        events_with_ip,
        ["src_ip"],
        users="user_name",
        hosts="host",
        paths=request_path(),
    )
    return profiles.drop("top_users", "top_hosts").withColumnRenamed(
        "top_paths", "top_path"
    )


def cluster_addresses(events: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Cluster source IPs by their log-scaled counts of events, suspicious events, users and URIs.

    K-means is initialised from log2 buckets of the event count, so it can only improve on that
    bucketing. Clusters are numbered from the least to the most active.
    """
    count_columns = ["events", "suspicious", "users", "uris"]
    profiles = profile(
        events.where(all_not_null("src_ip")), ["src_ip"], users="user_name", uris="uri"
    )
    profiles = materialize(profiles.select("src_ip", *count_columns))
    features = [log1p(name) for name in count_columns]
    initial_cluster = least(length(F.bin("events")), lit(num_clusters))
    weighted_points = materialize(
        profiles.groupBy(count_columns).agg(count("*").alias("weight"))
    )
    centers = fit_centers(weighted_points, features, initial_cluster, num_clusters)
    return profiles.withColumn(
        "cluster_id", nearest_center(features, centers)["cluster"]
    )


def compute_peak_rates(events: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Return each IP's peak event count in a sliding window, and when it first reached it."""
    window_length = window_seconds * SECOND
    valid_events = events.where(all_not_null("src_ip", "event_ts"))
    counts_by_time = valid_events.groupBy(
        "src_ip", to_micros("event_ts").alias("time")
    ).count()
    time_window = Window.partitionBy("src_ip", "block").orderBy("time")
    rate = cumulative_sum("count", time_window, 0) - cumulative_sum(
        "count", time_window, window_length
    )
    rates = (
        assign_time_blocks(counts_by_time, "time", window_length)
        .withColumn("rate", rate)
        .where("is_own")
    )
    return rates.groupBy("src_ip").agg(
        F.max("rate").alias("peak_events"),
        from_micros(most_frequent(col("time"), col("rate"))).alias("peak_ts"),
    )


def generate_rate_alerts(
    events: DataFrame, min_events: int = 20, minutes: int = 5
) -> DataFrame:
    """Find sliding windows in which an IP has at least ``min_events``, in a batch or a stream.

    Windows that start in the same time block are aggregated as columns of one row, so an event
    costs one shuffled row and one state row per block rather than per window.
    """
    window_length = minutes * MINUTE
    block_length = min(minutes, _MAX_BLOCK_MINUTES) * MINUTE
    time, stack_args = col("time"), []
    offsets = range(0, block_length, MINUTE)
    for offset in offsets:
        start = col("block") + offset
        is_in_window = (time >= start) & (time < start + window_length)
        stack_args += [
            start,
            count_if(is_in_window),
            count_if(is_in_window & is_throttled()),
        ]
    first_block = floor_to_multiple(time - window_length + MINUTE, block_length)
    last_block = floor_to_multiple(time, block_length)
    windows = (
        events.where(all_not_null("src_ip", "event_ts"))
        .withColumn("time", to_micros("event_ts"))
        .withColumn(
            "block", explode(sequence(first_block, last_block, lit(block_length)))
        )
        .groupBy("src_ip", "block")
        .agg(
            stack(lit(len(offsets)), *stack_args).alias("start", "events", "throttled")
        )
    )
    return windows.where(col("events") >= max(min_events, 1)).select(
        "src_ip",
        from_micros("start").alias("window_start"),
        from_micros(col("start") + window_length).alias("window_end"),
        "events",
        "throttled",
    )


def detect_password_sprays(events: DataFrame, min_users: int = 10) -> DataFrame:
    """Find hours in which one IP failed to sign in to at least ``min_users`` accounts."""
    attempts = events.where(
        is_sign_in()
        & (is_auth_failure() | is_successful())
        & all_not_null("src_ip", "user_name", "event_ts")
    )
    account_stats = attempts.groupBy("src_ip", event_hour(), "user_name").agg(
        count_if(is_auth_failure()).alias("failures"),
        some(is_successful()).alias("entered"),
    )
    hourly_stats = account_stats.groupBy("src_ip", "hr").agg(
        count_if(col("failures") > 0).alias("failed_users"),
        F.sum("failures").alias("failures"),
        count_if("entered").alias("entered_users"),
    )
    return hourly_stats.where(col("failed_users") >= min_users)


def detect_path_scans(
    events: DataFrame, min_paths: int = 10, statuses: Sequence[int] = (403, 404)
) -> DataFrame:
    """Find hours in which one IP requested at least ``min_paths`` forbidden or missing paths."""
    failed_requests = events.where(
        col("http_status").isin(*statuses) & all_not_null("src_ip", "uri", "event_ts")
    )
    path_counts = failed_requests.groupBy(
        "src_ip", event_hour(), request_path()
    ).count()
    hourly_stats = path_counts.groupBy("src_ip", "hr").agg(
        count("*").alias("missed_paths"), F.sum("count").alias("misses")
    )
    return hourly_stats.where(col("missed_paths") >= min_paths)


def detect_beaconing(
    events: DataFrame, min_gaps: int = 10, max_jitter: float = 0.1
) -> DataFrame:
    """Find IP and host pairs whose requests arrive at nearly constant intervals.

    Jitter is the coefficient of variation of the gaps (standard deviation over mean). It is
    compared using integer arithmetic, so rounding cannot affect a pair exactly at the threshold.
    """
    keys = ["src_ip", "host"]
    gap_stats = gap_statistics(
        events.where(all_not_null(*keys, "event_ts")), keys, to_micros("event_ts")
    )
    gap_count = col("gaps")
    duration = (col("last") - col("first")).cast("decimal(18,0)")
    # jitter <= max_jitter  iff  gap_count * squares <= (1 + max_jitter ** 2) * duration ** 2
    bound = 1 + Fraction(max_jitter).limit_denominator(1000) ** 2
    scaled_squares = try_multiply(col("squares"), gap_count * bound.denominator)
    is_periodic = (gap_count >= max(min_gaps, 1)) & (
        scaled_squares <= duration * duration * bound.numerator
    )
    return gap_stats.where(is_periodic).select(
        *keys,
        "gaps",
        (duration.cast("double") / SECOND / gap_count).alias("mean_gap_s"),
        from_micros("first").alias("first_seen"),
        from_micros("last").alias("last_seen"),
    )
