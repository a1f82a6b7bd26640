"""Synthetic source events for demos and load tests that must not use real logs."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    least,
    lit,
    sequence,
    struct,
)

from seclog.functions.draws import KeyedRandom
from seclog.functions.events import event_hour
from seclog.functions.times import to_seconds
from seclog.schemas import SOURCE_EVENTS, THREAT_PHRASES

# Categorical column values. Tuples are sampled uniformly; dicts give weights that sum to ten.
CHOICES = {
    "index_name": ("security", "app", "infra", "audit"),
    "sourcetype": (
        "aws:cloudtrail",
        "kube:container",
        "nginx:access",
        "edr:telemetry",
        "vpc:flow",
    ),
    "source": (
        "/var/log/auth.log",
        "/var/log/nginx/access.log",
        "cloudtrail",
        "vpcflow",
    ),
    "event": (
        "Failed login: invalid password",
        "MFA challenge failed",
        "Blocked request: WAF rule matched",
        "Suspicious IP reputation hit",
        "Excessive requests detected (possible bot)",
        "Successful login",
        "Token issued",
        "Admin privilege change",
        "Payment flagged by rules",
        "Normal request",
    ),
    "action": (
        "login",
        "mfa",
        "api_call",
        "admin_change",
        "payment",
        "logout",
        "token",
    ),
    "http_status": {401: 1, 403: 1, 429: 1, 200: 7},
    "uri": (
        "/login",
        "/mfa",
        "/checkout",
        "/admin",
        "/api/v1/orders",
        "/api/v1/profile",
    ),
    "severity": {"high": 2, "medium": 1, "low": 7},
}

# Inclusive bounds for host and user name suffixes, numeric metrics and the four IPv4 octets.
BOUNDS = {
    "host": (1, 60),
    "user_name": (1, 800),
    "bytes_out": (200, 50_000),
    "latency_ms": (5, 6_000),
}
OCTET_BOUNDS = ((1, 255), (0, 255), (0, 255), (1, 254))

# Threat phrases for the synthetic events: label -> (message phrases, context phrases).
_PHRASES = {
    "benign": (["successful login", "token issued", "normal request"], ["status=200"]),
    "credential_attack": (
        ["failed login", "ip reputation"],
        ["status=401", "uri=/login"],
    ),
    "mfa_failure": (["challenge failed"], ["uri=/mfa", "action=mfa"]),
    "bot_or_rate_abuse": (["excessive requests"], ["status=429"]),
    "waf_block": (["waf rule"], ["status=403"]),
    "admin_risk": (["admin privilege"], ["uri=/admin", "action=admin_change"]),
    "payment_fraud": (["payment flagged"], ["uri=/checkout", "action=payment"]),
}
_PHRASE_WEIGHTS = (4, 1)

_ROWS_PER_CHUNK = 100_000


def generate_events(
    spark: SparkSession, count: int = 12_000, seed: int = 0, now: datetime | None = None
) -> DataFrame:
    """Generate ``count`` events in the 24 hours before ``now``, which is treated as UTC if naive.

    Columns are sampled independently. The output is deterministic for a given seed and time.
    """
    now = now or datetime.now(timezone.utc)
    end_epoch = int(
        (now if now.tzinfo else now.replace(tzinfo=timezone.utc)).timestamp()
    )
    rng = KeyedRandom(col("id"), seed)
    return _draw_events(
        spark.range(count), rng, end_epoch - rng.integer("age", 0, 24 * 3600)
    )


def generate_like(events: DataFrame, seed: int = 0) -> DataFrame:
    """Generate events with the exact hourly counts of ``events``, without copying any values."""
    hourly_counts = events.groupBy(event_hour()).count()
    chunk_starts = sequence(lit(1), "count", lit(_ROWS_PER_CHUNK))
    chunks = hourly_counts.withColumn("first", explode(chunk_starts)).repartition(
        events.sparkSession.sparkContext.defaultParallelism, "hr", "first"
    )
    chunk_end = least(col("first") + _ROWS_PER_CHUNK - 1, col("count"))
    rows = chunks.select("hr", explode(sequence("first", chunk_end)).alias("id"))
    rng = KeyedRandom(struct("hr", "id"), seed)
    return _draw_events(rows, rng, to_seconds("hr") + rng.integer("second", 0, 3599))


def phrases(spark: SparkSession) -> DataFrame:
    """Return the ``(label, phrase, weight)`` rows used to classify synthetic events."""
    rows = [
        (label, phrase, weight)
        for label, phrase_groups in _PHRASES.items()
        for group, weight in zip(phrase_groups, _PHRASE_WEIGHTS)
        for phrase in group
    ]
    return spark.createDataFrame(rows, THREAT_PHRASES)


def _draw_events(rows: DataFrame, rng: KeyedRandom, epoch_seconds: Column) -> DataFrame:
    columns = {name: rng.choice(name, values) for name, values in CHOICES.items()}
    columns |= {name: rng.integer(name, *bounds) for name, bounds in BOUNDS.items()}
    octets = (
        rng.integer(f"octet{n}", *bounds) for n, bounds in enumerate(OCTET_BOUNDS)
    )
    columns |= {
        "time_epoch": epoch_seconds
        + rng.integer("millisecond", 0, 999) * Decimal("0.001"),
        "host": concat(lit("host-"), columns["host"].cast("string")),
        "user_name": concat(lit("user"), columns["user_name"].cast("string")),
        "src_ip": concat_ws(".", *(octet.cast("string") for octet in octets)),
    }
    return rows.select(
        *(columns[c.name].cast(c.dataType).alias(c.name) for c in SOURCE_EVENTS)
    )
