"""Idempotent merges into stored tables. Each is safe to interrupt and retry."""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    every,
    explode,
    lit,
    some,
    struct,
    when,
)

from seclog.functions.evaluation import isin_strings
from seclog.functions.times import to_calendar_date
from seclog.operators.joins import lookup_join
from seclog.schemas import DATE, LANDING, NUMBER, TEXT, TIME, build_schema
from seclog.sources.folders import materialize
from seclog.sources.load_tables import LOAD_KEYS, LoadTable, count_loads
from seclog.sources.tables import PartitionDate, Table

STORED_TREND = build_schema(hr=TIME, http_status=NUMBER, cnt=NUMBER, outcome=TEXT)

_MAX_PUSHDOWN_VALUES = 1000


def upsert(
    table: Table, changes: DataFrame, keys: Sequence[str], batch_id: str
) -> None:
    """Insert rows, replacing existing rows with matching keys.

    In a partitioned table, a key must stay in the same date partition, and only files that contain
    a matching key are rewritten.
    """
    # Materialize even on a retry: a stream commits its state only when the batch is evaluated.
    changes = materialize(changes.select(table.schema.names), table.spark)
    with table.writing():
        if not table.day_column:
            unchanged = lookup_join(table.read(), changes, keys, "left_anti")
            table.rewrite(unchanged.unionByName(changes), batch_id)
        else:
            candidates = read_candidate_rows(table, table.days_of(changes), changes)
            files = collect_file_paths(
                lookup_join(candidates, changes, keys, "left_semi")
            )
            unchanged = lookup_join(table.read_files(files), changes, keys, "left_anti")
            table.replace_files(files, unchanged.unionByName(changes), batch_id)


def read_candidate_rows(
    table: Table, days: Collection[PartitionDate], changes: DataFrame
) -> DataFrame:
    """Read the rows in the given partitions that may match ``changes``, with their ``file_path``.

    If ``changes`` has few distinct values in the table's cluster column, they are pushed down to
    the scan for file skipping. With many values, nearly every file would match anyway.
    """
    existing = table.read(days).withColumn("file_path", col("_metadata.file_path"))
    if not table.cluster_column:
        return existing
    distinct_rows = (
        changes.select(table.cluster_column).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
    )
    values = [value for (value,) in distinct_rows]
    if len(values) > _MAX_PUSHDOWN_VALUES or None in values:
        return existing
    return existing.where(isin_strings(table.cluster_column, values))


def collect_file_paths(candidates: DataFrame) -> list[str]:
    """Collect the distinct file paths of rows from ``read_candidate_rows``.

    The result is a subset of the file listing that Spark already holds on the driver.
    """
    return [path for (path,) in candidates.select("file_path").distinct().collect()]


def add_counts(table: Table, counts: DataFrame, batch_id: str) -> None:
    """Add ``cnt`` to the stored rows that match on all other columns, once per batch ID.

    If the table has an ``outcome`` column, it records whether this batch ``inserted`` or
    ``updated`` the row, or ``kept`` it unchanged.
    """
    if table.has_batch(batch_id):
        return
    keys = [name for name in counts.columns if name != "cnt"]
    existing = table.read().select(*keys, "cnt", lit(False).alias("is_new"))
    combined = existing.unionByName(counts.withColumn("is_new", lit(True)))
    outcome = when(every("is_new"), "inserted").when(some("is_new"), "updated")
    merged = combined.groupBy(keys).agg(
        F.sum("cnt").alias("cnt"), outcome.otherwise("kept").alias("outcome")
    )
    table.rewrite(merged, batch_id)


def current_landing(spark: SparkSession, path: str) -> LoadTable:
    """Return a landing table holding only each file's latest load, partitioned by ingest date."""
    return LoadTable(
        spark, path, build_schema(*LANDING, ingest_date=DATE), "ingest_date"
    )


def merge_loads(table: LoadTable, loads: DataFrame) -> None:
    """Merge complete loads into a ``current_landing`` table. Loads may arrive out of order.

    A newer load of a file replaces all rows of the previous one. The table's ledger identifies the
    stored load, so only partitions that gain or lose a load are read and rewritten.
    """
    with table.writing():
        latest = F.max(struct("ingest_ts", "rows")).alias("load")
        incoming = (
            count_loads(loads)
            .groupBy("filename")
            .agg(latest)
            .select("filename", "load.*")
        )
        existing = (
            table.ledger().groupBy("filename").agg(F.max("ingest_ts").alias("held_ts"))
        )
        is_newer = col("held_ts").isNull() | (col("ingest_ts") > col("held_ts"))
        new_loads = materialize(
            incoming.join(existing, "filename", "left").where(is_newer)
        )

        affected_dates = array_compact(
            array(to_calendar_date("ingest_ts"), to_calendar_date("held_ts"))
        )
        days = table.days_of(
            new_loads.select(explode(affected_dates).alias("ingest_date"))
        )
        if not days:
            return
        unchanged = lookup_join(
            table.read(days), new_loads.select("filename"), ["filename"], "left_anti"
        )
        dated_loads = loads.withColumn("ingest_date", to_calendar_date("ingest_ts"))
        merged = unchanged.unionByName(
            lookup_join(dated_loads, new_loads, LOAD_KEYS, "left_semi")
        )
        table.rewrite(
            merged,
            f"merge-{uuid.uuid4().hex}",
            days,
            lambda _: new_loads.drop("held_ts"),
        )
