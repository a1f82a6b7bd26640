"""Trends, rankings and percentiles over the retained history."""

from pyspark.sql import DataFrame, SparkSession

from seclog.operators import reports, sketches
from seclog.sources.datasets import read_table
from seclog.sources.folders import output_folder
from seclog.sources.tables import Table


def suspicious_status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 401, 403 and 429 responses per hour."""
    return reports.status_trend(read_table(spark, data_dir, "event_history"))


def top_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 source IPs by event count."""
    return reports.top_talkers(read_table(spark, data_dir, "event_history"))


def latency_p95_by_sourcetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 95th percentile of latency for each sourcetype."""
    return reports.latency_percentile(read_table(spark, data_dir, "event_history"))


def suspicious_events_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all suspicious events, newest first."""
    return reports.suspicious_timeline(read_table(spark, data_dir, "event_history"))


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dashboard totals by day, sourcetype and severity."""
    return reports.dashboard_rollup(read_table(spark, data_dir, "event_history"))


def daily_top_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top 20 source IPs by event count and compare with the previous day."""
    return reports.daily_top_talkers(read_table(spark, data_dir, "event_history"))


def status_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a suspicious status count spikes above its recent baseline."""
    return reports.status_spikes(read_table(spark, data_dir, "event_history"))


def explain_status_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three IPs, accounts, hosts and sourcetypes that increased most in each spike."""
    return reports.explain_spikes(read_table(spark, data_dir, "event_history"))


def approx_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct source IPs and users for each day and its trailing 7-day window."""
    return sketches.distinct_actors(read_table(spark, data_dir, "event_history"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source IPs, users and URIs with at least 0.2% of the traffic."""
    return sketches.heavy_hitters(read_table(spark, data_dir, "event_history"))


def approx_latency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a latency sketch per host and day, then roll the sketches up to longer periods."""
    summaries = Table(
        spark, output_folder(spark, "latency"), sketches.LATENCY_SUMMARIES
    )
    summaries.overwrite(
        sketches.latency_summaries(read_table(spark, data_dir, "event_history"))
    )
    return sketches.latency_rollup(summaries.read())
