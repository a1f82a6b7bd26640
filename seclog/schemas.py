"""The data model: table schemas, the JSON envelope and domain constants."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

TEXT = StringType()
NUMBER = LongType()
TIME = TimestampNTZType()
DATE = DateType()
BYTES = BinaryType()

# Unauthorised, forbidden and rate-limited responses.
SUSPICIOUS_STATUSES = (401, 403, 429)

# Threat categories. When scores tie, the earlier label wins.
THREAT_LABELS = (
    "benign",
    "credential_attack",
    "mfa_failure",
    "bot_or_rate_abuse",
    "waf_block",
    "admin_risk",
    "payment_fraud",
)


class Field(NamedTuple):
    """A curated column, the dotted path of its value in the envelope, and its type."""

    column: str
    path: str
    dtype: DataType

    @property
    def key(self) -> str:
        """The last segment of the dotted path."""
        return self.path.rpartition(".")[2]


# The envelope format: maps each curated column to its JSON path.
EVENT_FIELDS = (
    Field("event_ts", "time", TIME),
    Field("index_name", "index", TEXT),
    Field("sourcetype", "sourcetype", TEXT),
    Field("host", "host", TEXT),
    Field("source", "source", TEXT),
    Field("event", "event", TEXT),
    Field("src_ip", "fields.src_ip", TEXT),
    Field("user_name", "fields.user", TEXT),
    Field("action", "fields.action", TEXT),
    Field("http_status", "fields.http_status", NUMBER),
    Field("uri", "fields.uri", TEXT),
    Field("bytes_out", "fields.bytes_out", NUMBER),
    Field("latency_ms", "fields.latency_ms", NUMBER),
    Field("severity", "fields.severity", TEXT),
)


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``fields``, followed by one nullable column per keyword argument."""
    return StructType([*fields, *(StructField(*column) for column in columns.items())])


EVENTS = build_schema(**{field.column: field.dtype for field in EVENT_FIELDS})
DATED_EVENTS = build_schema(*EVENTS, event_date=DATE)
SOURCE_EVENTS = build_schema(StructField("time_epoch", DecimalType(20, 3)), *EVENTS[1:])
LANDING = build_schema(ingest_ts=TIME, filename=TEXT, row_number=NUMBER, raw=TEXT)
VARIANT_LANDING = build_schema(*LANDING[:-1], raw=VariantType())
STAGE_FILES = build_schema(filename=TEXT, modified_ts=TIME, content=TEXT)
THREAT_PHRASES = build_schema(label=TEXT, phrase=TEXT, weight=IntegerType())
IP_WATCHLIST = build_schema(
    entry_id=NUMBER, cidr=TEXT, category=TEXT, listed_ts=TIME, expires_ts=TIME
)
HOST_INVENTORY = build_schema(
    record_id=NUMBER, host=TEXT, valid_from=TIME, team=TEXT, environment=TEXT
)
ANALYST_LABELS = build_schema(
    review_id=NUMBER,
    reviewed_ts=TIME,
    event=TEXT,
    http_status=NUMBER,
    uri=TEXT,
    sourcetype=TEXT,
    action=TEXT,
    severity=TEXT,
    label=TEXT,
)
