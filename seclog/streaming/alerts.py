"""Streaming detection over curated events, with exact results despite late or repeated delivery.

Each job is a class that owns its tables under ``path``: ``start`` runs it on a stream, and ``read``
returns the results so far. The cost of a micro-batch scales with its size, because it looks up only
its own keys, either in Spark's state store or in the few files that contain them.
"""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, to_json
from pyspark.sql.streaming import StreamingQuery

from seclog.functions.events import (
    event_date,
    all_not_null,
    is_suspicious,
    is_throttled,
)
from seclog.functions.text import digest
from seclog.functions.times import DAY, SECOND, to_calendar_date, from_micros, to_micros
from seclog.operators.accounts import detect_changes_after_failures
from seclog.operators.addresses import generate_rate_alerts
from seclog.operators.joins import lookup_join
from seclog.operators.merging import collect_file_paths, read_candidate_rows, upsert
from seclog.operators.timelines import sessionize_slots, time_slot
from seclog.schemas import DATE, DATED_EVENTS, EVENTS, NUMBER, TEXT, TIME, build_schema
from seclog.sources.folders import materialize
from seclog.sources.tables import Table
from seclog.streaming.runner import start_append_stream, start


class EventDeduplicator:
    """Deduplicate redelivered events, keeping only their digests as state."""

    def __init__(self, spark: SparkSession, path: str):
        self.passed = Table(spark, path, DATED_EVENTS, "event_date")

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that appends previously unseen events."""
        serialized = to_json(
            array(*(col(name).cast("string") for name in EVENTS.names))
        )
        hashed = events.select(
            *EVENTS.names, event_date(), digest(serialized).alias("digest")
        )
        pre_deduped = hashed.mapInArrow(_deduplicate_before_shuffle, hashed.schema)
        return start_append_stream(
            self.passed, pre_deduped.dropDuplicates(["digest"]), interval
        )

    def read(self) -> DataFrame:
        """Return all distinct events seen so far."""
        return self.passed.read().select(EVENTS.names)


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, since streaming deduplication has no map-side step."""
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["digest"]), batch["digest"]))


class RateAlerts:
    """Alert on source IPs with at least ``min_events`` in a window that slides by one minute.

    The state is one row of window counts per IP and time bucket. Counts never decrease, so alerts
    are updated but never retracted, and a batch whose buckets contain no alerts touches no files.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_events: int = 20, minutes: int = 5
    ):
        self.min_events = min_events
        self.minutes = minutes
        time_fields = {"window_start": TIME, "window_end": TIME}
        schema = build_schema(
            src_ip=TEXT, **time_fields, events=NUMBER, throttled=NUMBER, event_date=DATE
        )
        self.alerts = Table(
            spark, f"{path}/alerts", schema, "event_date", cluster_column="src_ip"
        )

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that upserts rate alerts as events arrive."""

        def upsert_batch(updates: DataFrame, batch: str) -> None:
            upsert(self.alerts, updates, ["src_ip", "window_start"], batch)

        alerts = generate_rate_alerts(events, self.min_events, self.minutes)
        dated_alerts = alerts.withColumn("event_date", to_calendar_date("window_start"))
        return start(dated_alerts, upsert_batch, self.alerts.path, interval)

    def read(self) -> DataFrame:
        """Return one alert per source IP and window."""
        return self.alerts.read().drop("event_date")


class AttackBursts:
    """Sessionize each source IP's suspicious responses into bursts, giving one alert per attack.

    Each new event starts as its own burst, and bursts within ``max_gap_seconds`` of each other are
    merged, so a late event can extend or bridge existing ones. Bursts are partitioned by end date
    and clustered by IP, and a batch rewrites only the files with bursts it could merge with.
    """

    def __init__(self, spark: SparkSession, path: str, max_gap_seconds: int = 300):
        self.max_gap = max_gap_seconds * SECOND
        time_fields = {"burst_start": TIME, "burst_end": TIME}
        schema = build_schema(
            src_ip=TEXT, **time_fields, events=NUMBER, throttled=NUMBER, end_date=DATE
        )
        self.bursts = Table(spark, path, schema, "end_date", cluster_column="src_ip")

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that merges incoming events into the stored bursts."""
        new_bursts = events.where(
            is_suspicious() & all_not_null("src_ip", "event_ts")
        ).select(
            "src_ip",
            col("event_ts").alias("burst_start"),
            col("event_ts").alias("burst_end"),
            lit(1).alias("events"),
            is_throttled().cast("int").alias("throttled"),
            to_calendar_date("event_ts").alias("end_date"),
        )
        return start(new_bursts, self._add, self.bursts.path, interval)

    def read(self) -> DataFrame:
        """Return all bursts so far, including those still open."""
        return self.bursts.read().drop("end_date")

    def _add(self, new_bursts: DataFrame, batch: str) -> None:
        if self.bursts.has_batch(batch):
            return
        time_bounds = F.min("burst_start").alias("earliest"), F.max("burst_end").alias(
            "latest"
        )
        active_ips = materialize(new_bursts.groupBy("src_ip").agg(*time_bounds))
        if not (
            first_day := active_ips.agg(to_calendar_date(F.min("earliest"))).first()[0]
        ):
            return
        lookback_days = ceil(self.max_gap / DAY)
        days = {
            day for day in self.bursts.days() if (first_day - day).days <= lookback_days
        }
        is_within_gap = (
            to_micros("earliest") - to_micros("burst_end") <= self.max_gap
        ) & (to_micros("burst_start") - to_micros("latest") <= self.max_gap)

        def join_active(bursts: DataFrame, how: str) -> DataFrame:
            return lookup_join(bursts, active_ips, ["src_ip"], how, is_within_gap)

        files = collect_file_paths(
            join_active(read_candidate_rows(self.bursts, days, active_ips), "left_semi")
        )
        stored = self.bursts.read_files(files)
        merged = self._fuse(join_active(stored, "left_semi").unionByName(new_bursts))
        self.bursts.replace_files(
            files, join_active(stored, "left_anti").unionByName(merged), batch
        )

    def _fuse(self, bursts: DataFrame) -> DataFrame:
        start_micros = to_micros("burst_start")
        end_micros = to_micros("burst_end")
        counts = F.sum("events").alias("events"), F.sum("throttled").alias("throttled")
        slots = bursts.groupBy("src_ip", time_slot(start_micros, self.max_gap)).agg(
            F.min(start_micros).alias("first"), F.max(end_micros).alias("last"), *counts
        )
        return (
            sessionize_slots(slots, ["src_ip"], self.max_gap)
            .groupBy("src_ip", from_micros("run_start").alias("burst_start"))
            .agg(from_micros(F.max("last")).alias("burst_end"), *counts)
            .withColumn("end_date", to_calendar_date("burst_end"))
        )


class RoleChangeAlerts:
    """Join each role change to the account's failed logins in the preceding ``within_seconds``.

    The state holds the distinct events of both streams, keyed by account and time bucket, so each
    alert is emitted once regardless of which side arrives first.
    """

    def __init__(self, spark: SparkSession, path: str, within_seconds: int = 900):
        self.within_seconds = within_seconds
        schema = build_schema(
            user_name=TEXT,
            failure_ts=TIME,
            failure_ip=TEXT,
            change_ts=TIME,
            change_ip=TEXT,
        )
        self.alerts = Table(spark, f"{path}/alerts", schema)

    def start(
        self, failures: DataFrame, changes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that correlates the two streams and appends the resulting alerts."""
        alerts = detect_changes_after_failures(failures, changes, self.within_seconds)
        return start_append_stream(self.alerts, alerts, interval)

    def read(self) -> DataFrame:
        """Return all alerts so far."""
        return self.alerts.read()
