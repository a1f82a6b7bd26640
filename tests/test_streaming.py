"""Streaming jobs process records exactly once despite out-of-order batches and crashes."""

import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seclog import flow
from seclog.functions.events import is_auth_failure, is_role_change, is_sign_in
from seclog.operators.landing import refresh
from seclog.plans import sql
from seclog.schemas import EVENTS
from seclog.session import override_settings
from seclog.sources.datasets import read_table
from seclog.sources.folders import SharedPath
from seclog.sources.tables import Table
from seclog.streaming import alerts, reports, runner
from seclog.streaming.ingest import load_status, start_load
from tests.helpers import (
    arrow_table,
    at,
    to_multiset,
    events,
    final_plan,
    simulate_crash,
    run_sql,
    read_parquet_rows,
    write_files,
)
from tests.odd_data import SECONDS_PER_DAY


class FileStreamSource:
    """A directory of Parquet event files used as a streaming source."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()
        folder.mkdir()

    def deliver(self, rows):
        pq.write_table(
            arrow_table(EVENTS, rows), self.folder / f"{next(self.numbers)}.parquet"
        )

    def run(self, start_query):
        query = start_query(
            self.spark.readStream.schema(EVENTS).parquet(str(self.folder))
        )
        query.awaitTermination()
        return query


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed")


def make_job(name, spark, data_dir, path):
    """Return (start, read) callables for the streaming equivalent of the named SQL statement."""
    if name == "suspicious_status_trend":
        table = Table(spark, path, reports.STATUS_TREND)
        return lambda stream: reports.start_status_trend(stream, table), table.read
    if name == "stream_top_source_ips":
        table = Table(spark, path, reports.TOP_TALKERS)
        return lambda stream: reports.start_top_talkers(stream, table), table.read
    if name == "stream_threat_mix":
        table = Table(spark, path, reports.HOURLY_THREATS)
        phrases = read_table(spark, data_dir, "threat_phrases")
        return (
            lambda stream: reports.start_hourly_threats(stream, phrases, table),
            table.read,
        )
    if name == "stream_failure_then_role_change":
        job, is_failure = (
            alerts.RoleChangeAlerts(spark, path),
            is_sign_in() & is_auth_failure(),
        )
        return (
            lambda df: job.start(df.where(is_failure), df.where(is_role_change())),
            job.read,
        )
    job = {
        "stream_drop_resent": alerts.EventDeduplicator,
        "stream_rate_alerts": alerts.RateAlerts,
        "stream_attack_bursts": alerts.AttackBursts,
    }[name](spark, path)
    return job.start, job.read


@pytest.mark.parametrize(
    "name",
    [
        "suspicious_status_trend",
        "stream_top_source_ips",
        "stream_threat_mix",
        "stream_drop_resent",
        "stream_rate_alerts",
        "stream_attack_bursts",
        "stream_failure_then_role_change",
    ],
)
def test_jobs_handle_crashes_and_out_of_order_batches(
    spark, odd_dir, tmp_path, feed, name
):
    start, read = make_job(name, spark, odd_dir, str(tmp_path / "job"))
    rows = sorted(
        read_parquet_rows(odd_dir, "event_history"),
        key=lambda row: row["event_ts"] or at(0),
    )
    # Crash first before the table is modified, then after the write but before the commit.
    for batch, crash_point in (
        (rows[900::2], (Table, "_publish")),
        (rows[:900:2], (SharedPath, "remove")),
    ):
        feed.deliver(batch)
        with simulate_crash(*crash_point), pytest.raises(StreamingQueryException):
            feed.run(start)
        feed.run(start)
    for batch in ([], rows[1::2]):
        feed.deliver(batch)
        feed.run(start)
    assert to_multiset(read()) == to_multiset(run_sql(odd_dir, sql.statements()[name]))


def test_per_ip_state_is_stored_in_rocksdb(spark, tmp_path, feed):
    top_talkers = Table(spark, str(tmp_path / "job"), reports.TOP_TALKERS)
    feed.deliver([{"src_ip": "a"}])
    query = feed.run(lambda stream: reports.start_top_talkers(stream, top_talkers))
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def generate_failed_logins(num_events):
    """Generate failed sign-ins on a single day, each with a distinct source IP and user."""
    base_event = {"action": "sign_in", "http_status": 401}
    return [
        {
            **base_event,
            "event_ts": at(600 + 20 * n),
            "src_ip": f"{n:04}",
            "user_name": f"user{n}",
        }
        for n in range(num_events)
    ]


@pytest.mark.parametrize(
    "name",
    ["stream_drop_resent", "stream_rate_alerts", "stream_failure_then_role_change"],
)
def test_incremental_event_updates_only_affected_keys(spark, tmp_path, feed, name):
    start, _ = make_job(name, spark, None, str(tmp_path / "job"))
    feed.deliver(generate_failed_logins(4000))
    feed.run(start)
    for file in tmp_path.glob("job/**/data/**/*.parquet"):
        file.write_text("deliberately ruined, so that any read of it fails")
    feed.deliver(generate_failed_logins(4001)[-1:])
    for state in feed.run(start).lastProgress.stateOperators:
        assert state.numRowsUpdated <= 5


def test_small_state_stores_do_not_preallocate_disk_space(spark, tmp_path, feed):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf())
    )
    job = alerts.RoleChangeAlerts(spark, str(tmp_path / "job"))
    feed.deliver(generate_failed_logins(1))
    stream = spark.readStream.schema(EVENTS).parquet(str(feed.folder))
    query = job.start(stream, stream, interval="100 milliseconds")
    query.processAllAvailable()
    manifests = local_dir.glob("StateStoreId*/workingDir*/MANIFEST-*")
    allocated_bytes = [512 * file.stat().st_blocks for file in manifests]
    query.stop()
    assert max(allocated_bytes) < 1024**2


def test_rate_alerts_update_at_most_two_state_rows_per_event(spark, tmp_path, feed):
    job = alerts.RateAlerts(spark, str(tmp_path / "job"), min_events=1)
    feed.deliver(generate_failed_logins(100))
    (state,) = feed.run(job.start).lastProgress.stateOperators
    assert state.numRowsUpdated <= 200
    assert job.read().count() == 500


def test_join_state_stores_deduplicated_failures(spark, tmp_path, feed):
    start, _ = make_job(
        "stream_failure_then_role_change", spark, None, str(tmp_path / "job")
    )
    feed.deliver(2 * generate_failed_logins(100))
    states = {
        state.operatorName: state
        for state in feed.run(start).lastProgress.stateOperators
    }
    assert states["symmetricHashJoin"].numRowsUpdated == 100


def test_state_update_requires_single_lookup(spark, tmp_path, feed):
    job = alerts.RateAlerts(spark, str(tmp_path / "job"))
    feed.deliver(generate_failed_logins(100))
    (state,) = feed.run(job.start).lastProgress.stateOperators
    assert state.customMetrics["rocksdbGetCount"] == state.numRowsUpdated > 0


@pytest.mark.parametrize("first", ["sign_in", "role_change"])
def test_role_change_join_handles_duplicates_nulls_and_bucket_edges(
    spark, tmp_path, feed, first
):
    # The accounts and events are synthetic.
    seconds = (-900.000001, -900, -0.000001, 0, 450, 899.999999, 900, 1350, 1800)
    sources = (("ann", None), ("", "a"))
    start, read = make_job(
        "stream_failure_then_role_change", spark, None, str(tmp_path / "job")
    )
    rows = [
        {"event_ts": event_ts, "user_name": user, "src_ip": src_ip, "http_status": 401}
        for event_ts in (None, *map(at, seconds))
        for user, src_ip in (*sources, *sources, (None, "a"))
    ]
    for actions in ([first], ["sign_in", "role_change"]):
        feed.deliver([{**row, "action": action} for row in rows for action in actions])
        feed.run(start)
    assert to_multiset(read()) == {
        (user, at(failure_offset), src_ip, at(change_offset), src_ip): 1
        for user, src_ip in sources
        for failure_offset in seconds
        for change_offset in seconds
        if at(change_offset - 900) <= at(failure_offset) < at(change_offset)
    }


def test_incremental_event_rewrites_single_burst_file(spark, tmp_path, feed):
    job = alerts.AttackBursts(spark, str(tmp_path / "job"))
    feed.deliver(generate_failed_logins(4000))
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        feed.run(job.start)
    files_before = set(job.read().inputFiles())
    feed.deliver(generate_failed_logins(1))
    feed.run(job.start)
    assert (
        len(files_before) > 4 and len(files_before - set(job.read().inputFiles())) == 1
    )
    assert to_multiset(job.read().select("events")) == {(1,): 3999, (2,): 1}


def test_stateless_batches_use_aqe_to_handle_skew(spark, tmp_path, feed):
    plans = []

    def capture_plan(batch_df, _batch_id):
        plans.append(final_plan(batch_df.distinct()))

    feed.deliver([{"src_ip": "a"}])
    feed.run(
        lambda stream: runner.start(
            stream, capture_plan, SharedPath(spark, str(tmp_path))
        )
    )
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_streaming_job_cleans_up_scratch_data(spark, tmp_path, feed):
    checkpoint_dir = SharedPath(spark, spark.conf.get("spark.checkpoint.dir"))
    names_before = checkpoint_dir.names()
    job = alerts.RateAlerts(spark, str(tmp_path / "job"), min_events=1)
    for _ in range(2):
        feed.deliver([{"event_ts": at(600), "src_ip": "a"}])
        feed.run(job.start)
    assert checkpoint_dir.names() == names_before
    assert len(list(tmp_path.glob("job/alerts/**/*.parquet"))) == 1


def test_late_event_merges_bursts_across_midnight(spark, tmp_path, feed):
    job = alerts.AttackBursts(spark, str(tmp_path / "job"))
    for seconds, expected_count in (((-300, 300), 2), ((0,), 1)):
        feed.deliver(
            [{"event_ts": at(s), "src_ip": "a", "http_status": 429} for s in seconds]
        )
        feed.run(job.start)
        assert job.read().count() == expected_count
    assert job.read().collect() == [("a", at(-300), at(300), 3, 3)]


def test_late_event_rewrites_only_affected_partitions(spark, tmp_path, feed):
    def run_batch(*days):
        feed.deliver(
            [
                {"event_ts": at(d * SECONDS_PER_DAY), "src_ip": "a", "http_status": 401}
                for d in days
            ]
        )
        feed.run(job.start)
        return job.bursts.read({at(20 * SECONDS_PER_DAY).date()}).inputFiles()

    job = alerts.AttackBursts(
        spark, str(tmp_path / "job"), max_gap_seconds=SECONDS_PER_DAY
    )
    assert run_batch(0, 1, 2, 3, 4, 20) == run_batch(-20_000, 0.5)
    assert sorted(row.events for row in job.read().collect()) == [1, 1, 6]


def test_jobs_can_be_chained_through_output_tables(spark, layers, tmp_path):
    dedup_job = alerts.EventDeduplicator(spark, str(tmp_path / "unique"))
    burst_job = alerts.AttackBursts(spark, str(tmp_path / "bursts"))
    curated_stream = layers.events().stream()
    deduplicated_stream = dedup_job.passed.stream()
    for batch_id, seconds in (("first", (0, 0)), ("second", (0, 60))):
        auth_failures = [
            {"event_ts": at(s), "src_ip": "a", "http_status": 401} for s in seconds
        ]
        layers.events().append(events(spark, *auth_failures), batch_id)
        dedup_job.start(curated_stream).awaitTermination()
        burst_job.start(deduplicated_stream).awaitTermination()
    assert burst_job.read().collect() == [("a", at(0), at(60), 2, 0)]


@pytest.mark.parametrize(
    "stop",
    [
        (Table, "_publish", 1),
        (Table, "append", 2),
        (Table, "_publish", 2),
        (SharedPath, "remove", 2),
    ],
)
def test_files_load_into_both_tables_exactly_once(layers, tmp_path, stop):
    def run_load():
        start_load(
            stage, layers, with_curation=True, files_per_batch=2
        ).awaitTermination()

    stage = write_files(
        tmp_path, {f"{n}.json": f'{{"host":"{n}"}}\n{{}}' for n in range(3)}
    )
    with simulate_crash(*stop), pytest.raises(StreamingQueryException):
        run_load()
    write_files(tmp_path, {"written long ago.json": "{}"})
    os.utime(tmp_path / "written long ago.json", (0, 0))
    run_load()
    for df in (layers.landing().read(), layers.events().traced()):
        assert (
            list(to_multiset(df.select("filename", "row_number")).values()) == [1] * 7
        )


def test_refresh_during_streaming_load_ingests_each_row_once(layers, tmp_path):
    query = flow.watch(str(tmp_path), layers, interval="50 milliseconds")
    for name in ("a.json", "b.json", "c.json"):
        write_files(tmp_path, {".draft": "1\n1"})
        (tmp_path / ".draft").rename(tmp_path / name)
        refresh(str(tmp_path), layers.landing())
        assert layers.landing().loads().where(f"filename = '{name}'").count() == 1
    query.processAllAvailable()
    query.stop()
    for df in (layers.landing().read(), layers.events().traced()):
        assert (
            list(to_multiset(df.select("filename", "row_number")).values()) == [1] * 6
        )


def test_streaming_load_skips_files_ingested_by_refresh(layers, tmp_path):
    stage = write_files(tmp_path, {"a.json": "1"})
    refresh(stage, layers.landing())
    write_files(tmp_path, {"b.json": "2", "c.json": "[]"})
    start_load(stage, layers).awaitTermination()
    status = load_status(stage, layers)
    assert (
        status.items()
        >= {"files_loaded": 2, "files_without_rows": 1, "rows_loaded": 2}.items()
    )


def test_streaming_load_ingests_new_files_until_layers_are_dropped(layers, tmp_path):
    query = start_load(str(tmp_path), layers, interval="100 milliseconds")
    write_files(tmp_path, {".draft": "1"})
    (tmp_path / ".draft").rename(tmp_path / "a.json")
    query.processAllAvailable()
    status = load_status(str(tmp_path), layers)
    assert (status["is_running"], status["rows_loaded"]) == (True, 1)
    layers.drop()
    assert not query.isActive


def test_restart_after_failed_batch_discovers_new_directories(layers, tmp_path):
    stage = write_files(tmp_path, {"a/1.json": "1"})
    with simulate_crash(Table, "append"), pytest.raises(StreamingQueryException):
        start_load(stage, layers).awaitTermination()
    write_files(tmp_path, {"b/c/2.json": "2"})
    start_load(stage, layers).awaitTermination()
    assert to_multiset(layers.landing().read().select("filename")) == {
        ("a/1.json",): 1,
        ("b/c/2.json",): 1,
    }
