"""Streaming jobs that replay a stored table as input and restart during the replay."""

from pyspark.sql import DataFrame, SparkSession

from seclog import flow
from seclog.errors import reconcile_counts
from seclog.functions.events import is_auth_failure, is_role_change, is_sign_in
from seclog.operators.curation import curate
from seclog.sources.datasets import read_table
from seclog.sources.folders import output_folder, scratch_folder
from seclog.sources.layers import Layers
from seclog.sources.tables import Table
from seclog.streaming import alerts, reports
from seclog.streaming.replay import replay_files, replay_rows


def _read_history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "event_history").select("event_ts", *columns)


def stream_stage_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged files through the landing table into the curated table."""
    stage = scratch_folder(spark, "stage")
    layers = Layers.fresh(spark)

    def run_load() -> None:
        flow.watch(stage, layers).awaitTermination()

    replay_files(read_table(spark, data_dir, "stage_files"), stage, run_load, run_load)
    return layers.events().traced()


def live_stage_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report overview after a streaming load, a batch refresh and a stream restart."""
    stage = scratch_folder(spark, "stage")
    layers = Layers.fresh(spark)
    phrases = read_table(spark, data_dir, "threat_phrases")

    def run_load() -> None:
        flow.watch(stage, layers, phrases).awaitTermination()

    def refresh() -> None:
        flow.refresh_layers(stage, layers, phrases)

    replay_files(
        read_table(spark, data_dir, "stage_files"), stage, run_load, refresh, run_load
    )
    reconcile_counts(**flow.read_report(layers, "row_counts").first().asDict())
    return flow.build_overview(layers)


def stream_status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the hourly trend of suspicious statuses as documents are ingested."""
    report = Table(spark, output_folder(spark, "trend"), reports.STATUS_TREND)
    landed = read_table(spark, data_dir, "landed_events", spread=True).select("raw")
    replay_rows(
        landed, lambda stream: reports.start_status_trend(curate(stream), report)
    )
    return report.read()


def stream_top_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 20 source IPs by event count."""
    report = Table(spark, output_folder(spark, "leaders"), reports.TOP_TALKERS)
    events = _read_history(spark, data_dir, "src_ip")
    replay_rows(events, lambda stream: reports.start_top_talkers(stream, report))
    return report.read()


def stream_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily p95 latency per sourcetype."""
    report = Table(spark, output_folder(spark, "latency"), reports.DAILY_LATENCY)
    events = _read_history(spark, data_dir, "sourcetype", "latency_ms")
    replay_rows(events, lambda stream: reports.start_daily_latency(stream, report))
    return report.read()


def stream_threat_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming events and maintain hourly counts per threat label."""
    report = Table(spark, output_folder(spark, "threat-mix"), reports.HOURLY_THREATS)
    phrases = read_table(spark, data_dir, "threat_phrases")
    input_columns = ("event", "http_status", "uri", "sourcetype", "action", "severity")
    events = _read_history(spark, data_dir, *input_columns)
    replay_rows(
        events, lambda stream: reports.start_hourly_threats(stream, phrases, report)
    )
    return report.read()


def stream_drop_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, regardless of how late a duplicate arrives."""
    job = alerts.EventDeduplicator(spark, output_folder(spark, "first-occurrences"))
    replay_rows(read_table(spark, data_dir, "event_history"), job.start)
    return job.read()


def stream_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on source IPs with 20 or more events in a sliding five-minute window."""
    job = alerts.RateAlerts(spark, output_folder(spark, "rate-alerts"))
    replay_rows(_read_history(spark, data_dir, "src_ip", "http_status"), job.start)
    return job.read()


def stream_attack_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each source IP's suspicious responses into bursts as they arrive."""
    job = alerts.AttackBursts(spark, output_folder(spark, "bursts"))
    replay_rows(_read_history(spark, data_dir, "src_ip", "http_status"), job.start)
    return job.read()


def stream_failure_then_role_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an account changes roles within 15 minutes of a failed sign-in."""
    job = alerts.RoleChangeAlerts(spark, output_folder(spark, "role-changes"))
    is_failure = is_sign_in() & is_auth_failure()
    is_change = is_role_change()
    events = _read_history(
        spark, data_dir, "user_name", "src_ip", "action", "http_status"
    )
    replay_rows(
        events.where(is_failure | is_change),
        lambda stream: job.start(stream.where(is_failure), stream.where(is_change)),
    )
    return job.read()
