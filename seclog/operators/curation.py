"""Parse landed documents into typed events, and sync the curated table with the landing table."""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when

from seclog.errors import reconcile_counts
from seclog.functions.times import from_seconds
from seclog.functions.variants import (
    is_object,
    to_json_text,
    get_as_number,
    get_as_text,
    get_value,
    with_parsed_document,
)
from seclog.operators.inspection import row_counts
from seclog.operators.joins import broadcast_if_small, lookup_join, disable_broadcast
from seclog.schemas import EVENT_FIELDS, NUMBER, TEXT, TIME, Field
from seclog.sources.folders import materialize
from seclog.sources.layers import Layers
from seclog.sources.load_tables import (
    LOAD_KEYS,
    LINEAGE_COLUMNS,
    LandingTable,
    count_loads,
)
from seclog.sources.tables import Notes


def _extract_field(field: Field) -> Column:
    if field.dtype == TIME:
        return from_seconds(get_as_number("document", field.path))
    if field.dtype == NUMBER:
        return get_as_number("document", field.path)
    return get_value("document", field.path, field.dtype.simpleString())


def _typed_columns(fields: Sequence[Field]) -> list[Column]:
    return [_extract_field(field).alias(field.column) for field in fields]


def curate(
    landed: DataFrame, fields: Sequence[Field] = EVENT_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and typed fields of each landed row, in a batch or a stream.

    No rows are filtered out: a value that is missing or cannot be cast becomes null. Timestamps
    are rounded to whole seconds.
    """
    return with_parsed_document(landed).select(*keep, *_typed_columns(fields))


def _conversion_errors() -> Column:
    """Return the keys that fail to convert, ``not_object``, or an empty string if valid."""
    failed_keys = (
        when(
            get_as_text("document", field.path).isNotNull()
            & _extract_field(field).isNull(),
            field.key,
        )
        for field in EVENT_FIELDS
        if field.dtype != TEXT
    )
    return when(is_object("document"), concat_ws(",", *failed_keys)).otherwise(
        "not_object"
    )


def replace_curated(landed: DataFrame, layers: Layers) -> DataFrame:
    """Overwrite the curated table with all landed rows, reconcile row counts, and return it."""
    events = layers.events()
    events.overwrite(curate(landed, keep=LINEAGE_COLUMNS), _row_count_validator(landed))
    return events.read()


def _row_count_validator(landed: DataFrame) -> Notes:
    """Build a ledger callback that aborts a batch if the curated and landed row counts differ."""

    def validate_and_get_entries(curated: DataFrame) -> DataFrame:
        reconcile_counts(**row_counts(landed, curated).first().asDict())
        return count_loads(curated)

    return validate_and_get_entries


def replace_curated_strictly(landed: DataFrame, layers: Layers) -> DataFrame:
    """Like ``replace_curated``, but write rows with conversion errors to the quarantine table.

    Returns the quarantined rows, where ``reasons`` lists the failing keys or is ``not_object``.
    """
    is_invalid = col("reasons") != ""
    validated = with_parsed_document(landed).select(
        *landed.columns,
        *_typed_columns(EVENT_FIELDS),
        _conversion_errors().alias("reasons"),
    )
    validated = materialize(
        validated.withColumn("raw", when(is_invalid, to_json_text(landed)))
    )
    events = layers.events()
    quarantine = layers.quarantine()
    quarantine.overwrite(validated.where(is_invalid))
    # Record a load as curated even if all its rows were quarantined.
    events.overwrite(validated.where(~is_invalid), lambda _: count_loads(validated))
    quarantined = quarantine.read()
    reconcile_counts(
        landed=landed.count(),
        kept_or_set_aside=events.read().count() + quarantined.count(),
    )
    return quarantined


def append_new_loads(layers: Layers) -> DataFrame:
    """Incrementally append the landed loads not yet curated, and return the curated table.

    Comparing the two tables' ledgers identifies the pending loads and their batches, so older rows
    are not scanned. Loads are tracked individually rather than by a high-water mark, so late
    commits are still picked up. They are appended in one batch, and only if row counts reconcile.
    """
    landing = layers.landing()
    events = layers.events()
    with landing.writing(), events.writing():
        curated_entries = disable_broadcast(events.ledger())
        pending_entries = materialize(
            landing.ledger().join(curated_entries, LOAD_KEYS, "left_anti")
        )
        batch_row_counts = dict(
            pending_entries.groupBy("batch").agg(F.sum("rows")).collect()
        )

        def validate_and_get_entries(curated: DataFrame) -> DataFrame:
            reconcile_counts(
                landed=sum(batch_row_counts.values()), curated=curated.count()
            )
            return pending_entries.drop("batch")

        if batch_row_counts:
            landed = _read_ledger_entry_rows(pending_entries, landing, batch_row_counts)
            events.append(
                curate(landed, keep=LINEAGE_COLUMNS),
                f"run-{uuid.uuid4().hex}",
                validate_and_get_entries,
            )
    return events.read()


def _read_ledger_entry_rows(
    entries: DataFrame, landing: LandingTable, batches: Collection[str]
) -> DataFrame:
    """Read the rows for the ledger entries, semi-joining only if their batches hold other loads."""
    batch_rows = landing.read_batches(batches)
    if landing.ledger().where(col("batch").isin(*batches)).count() == entries.count():
        return batch_rows
    return lookup_join(batch_rows, broadcast_if_small(entries), LOAD_KEYS, "left_semi")
