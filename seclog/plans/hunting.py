"""Detections and investigations over source IPs, accounts and hosts."""

from pyspark.sql import DataFrame, SparkSession

from seclog.operators import accounts, addresses, enrichment, incidents, triage
from seclog.sources.datasets import read_table
from seclog.sources.folders import output_folder
from seclog.sources.tables import Table


def source_ip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source IP to distinguish scanners and bots from high-traffic gateways."""
    return addresses.profile_addresses(read_table(spark, data_dir, "event_history"))


def cluster_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source IPs into six clusters of similar behaviour."""
    return addresses.cluster_addresses(read_table(spark, data_dir, "event_history"))


def peak_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source IP's peak request rate over a 60-second window."""
    return addresses.compute_peak_rates(read_table(spark, data_dir, "event_history"))


def password_spray(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source IPs that failed to sign in to ten or more accounts within an hour."""
    return addresses.detect_password_sprays(
        read_table(spark, data_dir, "event_history")
    )


def path_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source IPs that probed ten or more forbidden or missing paths within an hour."""
    return addresses.detect_path_scans(read_table(spark, data_dir, "event_history"))


def beaconing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source IPs that contact a host at nearly constant intervals."""
    return addresses.detect_beaconing(read_table(spark, data_dir, "event_history"))


def guessing_then_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sign-ins that succeeded within ten minutes of five or more failures."""
    return accounts.detect_brute_force_successes(
        read_table(spark, data_dir, "event_history")
    )


def mfa_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MFA prompts that were approved within ten minutes of three or more denials."""
    events = read_table(spark, data_dir, "event_history")
    return accounts.detect_brute_force_successes(
        events, min_failures=3, action="second_factor", failure_statuses=(401, 403)
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's events with a 30-minute inactivity timeout."""
    return accounts.sessionize(read_table(spark, data_dir, "event_history"))


def new_user_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first use of a new source IP by an account that is at least a week old."""
    return accounts.detect_new_addresses(read_table(spark, data_dir, "event_history"))


def egress_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an account's egress volume exceeded ten times its baseline."""
    return accounts.detect_egress_outliers(read_table(spark, data_dir, "event_history"))


def user_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all account-days by deviation from the account's baseline."""
    return accounts.compute_anomaly_scores(read_table(spark, data_dir, "event_history"))


def watchlist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the history against the IP reputation entries that were active at event time."""
    return enrichment.watchlist_matches(
        read_table(spark, data_dir, "event_history"),
        read_table(spark, data_dir, "ip_watchlist"),
    )


def suspicious_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by the team that owned the host at event time."""
    return enrichment.suspicious_by_team(
        read_table(spark, data_dir, "event_history"),
        read_table(spark, data_dir, "host_inventory"),
    )


def host_logging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that stopped logging, never logged, or are missing from the inventory."""
    return enrichment.logging_gaps(
        read_table(spark, data_dir, "event_history"),
        read_table(spark, data_dir, "host_inventory"),
    )


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source IPs and accounts linked by suspicious events into incidents."""
    return incidents.incident_groups(read_table(spark, data_dir, "event_history"))


def pivot_from_noisy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand an investigation from the 20 most suspicious IPs to all linked entities."""
    return incidents.pivot_from_top_suspicious_ips(
        read_table(spark, data_dir, "event_history")
    )


def alert_triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the alerts from seven detections and use them to rank each day's IPs and accounts."""
    alerts = Table(spark, output_folder(spark, "alerts"), triage.ALERTS)
    return triage.triage(read_table(spark, data_dir, "event_history"), alerts)
