"""Report tables that are updated incrementally as curated events arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType

from seclog.functions.events import event_date, event_hour, all_not_null
from seclog.operators.classification import classify_events
from seclog.operators.merging import add_counts, upsert
from seclog.operators.reports import status_counts
from seclog.operators.threats import label_counts
from seclog.schemas import DATE, NUMBER, TEXT, TIME, build_schema
from seclog.sources.folders import materialize
from seclog.sources.tables import Table
from seclog.streaming.runner import start

STATUS_TREND = build_schema(hr=TIME, http_status=NUMBER, cnt=NUMBER)
TOP_TALKERS = build_schema(
    place=IntegerType(), src_ip=TEXT, events=NUMBER, last_seen=TIME
)
DAILY_LATENCY = build_schema(
    event_date=DATE, sourcetype=TEXT, events=NUMBER, p95_latency_ms=DoubleType()
)
HOURLY_THREATS = build_schema(hr=TIME, label=TEXT, cnt=NUMBER)


def start_status_trend(
    events: DataFrame, target: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of suspicious HTTP statuses in a ``STATUS_TREND`` table."""

    def upsert_batch(updates: DataFrame, batch: str) -> None:
        upsert(target, updates, ["hr", "http_status"], batch)

    return start(status_counts(events), upsert_batch, target.path, interval)


def start_daily_latency(
    events: DataFrame, target: Table, accuracy: int = 1000, interval: str | None = None
) -> StreamingQuery:
    """Maintain approximate daily p95 latency per sourcetype in a ``DAILY_LATENCY`` table."""
    valid_events = events.where(all_not_null("event_ts", "latency_ms"))
    daily_stats = valid_events.groupBy(event_date(), "sourcetype").agg(
        count("*").alias("events"),
        percentile_approx("latency_ms", 0.95, accuracy)
        .cast("double")
        .alias("p95_latency_ms"),
    )

    def upsert_batch(updates: DataFrame, batch: str) -> None:
        upsert(target, updates, ["event_date", "sourcetype"], batch)

    return start(daily_stats, upsert_batch, target.path, interval)


def start_top_talkers(
    events: DataFrame, target: Table, top_n: int = 20, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``top_n`` source IPs by total event count in a ``TOP_TALKERS`` table.

    Counts only increase, so the new top N comes from the previous top N and this batch's IPs, and
    the state of other IPs is never scanned. That state is kept on disk in RocksDB.
    """
    totals = events.groupBy("src_ip").agg(
        count("*").alias("events"), F.max("event_ts").alias("last_seen")
    )

    def update_ranking(updates: DataFrame, batch: str) -> None:
        target.recover()
        candidates = target.read().drop("place").unionByName(updates)
        current = candidates.groupBy("src_ip").agg(
            F.max("events").alias("events"), F.max("last_seen").alias("last_seen")
        )
        sort_key = struct(-col("events"), col("src_ip").isNull(), "src_ip").alias(
            "rank"
        )
        top_ips = materialize(
            current.select(sort_key, "*").orderBy("rank").limit(top_n)
        )
        collected = top_ips.agg(sort_array(collect_list(struct("*"))).alias("list"))
        ranked = collected.select(posexplode("list")).select(
            expr("pos + 1 AS place"), "col.*"
        )
        target.rewrite(ranked, batch)

    return start(totals, update_ranking, target.path, interval)


def start_hourly_threats(
    events: DataFrame, phrases: DataFrame, target: Table, interval: str | None = None
) -> StreamingQuery:
    """Classify events and maintain hourly counts per label in an ``HOURLY_THREATS`` table."""

    def count_batch(rows: DataFrame, batch: str) -> None:
        add_counts(
            target, label_counts(classify_events(rows, phrases), event_hour()), batch
        )

    return start(events, count_batch, target.path, interval)
