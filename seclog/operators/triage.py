"""Run multiple detections in one job and rank the results for analyst triage."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count,
    desc,
    lit,
    size,
    sort_array,
    stack,
)

from seclog.functions.events import (
    all_not_null,
    is_auth_failure,
    is_role_change,
    is_sign_in,
)
from seclog.functions.times import to_calendar_date
from seclog.operators import accounts, addresses
from seclog.operators.joins import lookup_join
from seclog.operators.ranking import add_global_row_number
from seclog.schemas import TEXT, TIME, build_schema
from seclog.sources.folders import materialize
from seclog.sources.tables import Table

ALERTS = build_schema(detection=TEXT, src_ip=TEXT, user_name=TEXT, alert_ts=TIME)


class Detection(NamedTuple):
    """A function from events to alerts, with the names of its time, IP and account columns."""

    name: str
    find: Callable[[DataFrame], DataFrame]
    time: str
    address: str | None = "src_ip"
    account: str | None = "user_name"


def _role_changes_after_failures(events: DataFrame) -> DataFrame:
    failures = events.where(is_sign_in() & is_auth_failure())
    return accounts.detect_changes_after_failures(
        failures, events.where(is_role_change())
    )


DETECTIONS = (
    Detection(
        "guessing_then_success", accounts.detect_brute_force_successes, "success_ts"
    ),
    Detection(
        "stream_failure_then_role_change",
        _role_changes_after_failures,
        "change_ts",
        "change_ip",
    ),
    Detection("new_user_addresses", accounts.detect_new_addresses, "first_seen"),
    Detection("password_spray", addresses.detect_password_sprays, "hr", account=None),
    Detection("beaconing_pairs", addresses.detect_beaconing, "last_seen", account=None),
    Detection(
        "stream_rate_alerts",
        addresses.generate_rate_alerts,
        "window_start",
        account=None,
    ),
    Detection(
        "egress_outliers", accounts.detect_egress_outliers, "event_date", address=None
    ),
)


def triage(
    events: DataFrame, alerts: Table, detections: Sequence[Detection] = DETECTIONS
) -> DataFrame:
    """Run the detections, overwrite the ``ALERTS`` table, and return the triage queue."""

    def run_detection(detection: Detection) -> DataFrame:
        columns = detection.address, detection.account, detection.time
        values = [lit(detection.name), *(col(c) if c else lit(None) for c in columns)]
        typed_cols = (
            value.cast(field.dataType) for value, field in zip(values, ALERTS)
        )
        return detection.find(events).select(*typed_cols).toDF(*ALERTS.names)

    alerts.overwrite(
        reduce(DataFrame.union, map(run_detection, detections), alerts.read().limit(0))
    )
    return build_triage_queue(alerts.read())


def build_triage_queue(alerts: DataFrame) -> DataFrame:
    """Rank each day's IPs and accounts by distinct detection count, then by alert count."""
    entities = stack(lit(2), lit("ip"), "src_ip", lit("user"), "user_name")
    suspects = (
        alerts.select("detection", "alert_ts", entities.alias("kind", "name"))
        .where(all_not_null("name"))
        .groupBy(to_calendar_date("alert_ts").alias("alert_date"), "kind", "name")
        .agg(
            sort_array(collect_set("detection")).alias("detections"),
            count("*").alias("alerts"),
            F.min("alert_ts").alias("first_alert_ts"),
        )
    )
    # Number rows globally to avoid skew: a day with many suspects is spread across tasks.
    order = [
        asc("alert_date"),
        size("detections").desc(),
        desc("alerts"),
        "kind",
        "name",
    ]
    numbered = add_global_row_number(suspects, order, "number")
    offsets = materialize(
        numbered.groupBy("alert_date").agg(F.min("number").alias("first_number"))
    )
    rank = (col("number") - col("first_number") + 1).alias("place")
    return lookup_join(numbered, offsets, ["alert_date"]).select(
        "alert_date", rank, *suspects.columns[1:]
    )
