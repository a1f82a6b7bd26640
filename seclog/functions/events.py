"""Column expressions for curated events."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, substring_index

from seclog.functions.times import to_calendar_date, format_millis, truncate_to_hour
from seclog.schemas import SUSPICIOUS_STATUSES

# Per-event input templates for the summariser and the classifier.
LOG_LINE_TEMPLATE = "[{event_ts}] {sourcetype} status={http_status} user={user_name} ip={src_ip} {event}"
CONTEXT_TEMPLATE = (
    "{event} | status={http_status} | uri={uri} | sourcetype={sourcetype}"
    " | action={action} | severity={severity}"
)


def render_template(
    template: str, missing: str | None = None, **values: Column
) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, falling back to the column of that name.

    Nulls are replaced with ``missing``. If it is not set, any null makes the whole result null.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            part = values.get(name, col(name)).cast("string")
            parts.append(part if missing is None else coalesce(part, lit(missing)))
    return concat(*parts)


def log_line(missing: str | None = None) -> Column:
    """Format the event as a log line."""
    return render_template(
        LOG_LINE_TEMPLATE, missing, event_ts=format_millis("event_ts")
    )


def context(missing: str | None = None) -> Column:
    """Format the message followed by the context fields used for classification."""
    return render_template(CONTEXT_TEMPLATE, missing)


def event_date() -> Column:
    """Return the event date, aliased as ``event_date``."""
    return to_calendar_date("event_ts").alias("event_date")


def event_hour() -> Column:
    """Return the event timestamp truncated to the hour, aliased as ``hr``."""
    return truncate_to_hour("event_ts").alias("hr")


def request_path() -> Column:
    """Return the URI without its query string, aliased as ``path``."""
    return substring_index("uri", "?", 1).alias("path")


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports Parquet predicate pushdown."""
    predicate = lit(True)
    for column in columns:
        predicate &= col(column).isNotNull()
    return predicate


def is_suspicious(statuses: Sequence[int] = SUSPICIOUS_STATUSES) -> Column:
    """Return whether the HTTP status is in ``statuses``."""
    return col("http_status").isin(*statuses)


def is_successful() -> Column:
    """Return whether the request succeeded (HTTP 200)."""
    return col("http_status") == 200


def is_auth_failure() -> Column:
    """Return whether authentication failed (HTTP 401)."""
    return col("http_status") == 401


def is_throttled() -> Column:
    """Return whether the request was rate limited (HTTP 429)."""
    return col("http_status") == 429


def is_sign_in() -> Column:
    """Return whether the event is a sign-in attempt."""
    return col("action") == "sign_in"


def is_role_change() -> Column:
    """Return whether the event changes an account's roles."""
    return col("action") == "role_change"
