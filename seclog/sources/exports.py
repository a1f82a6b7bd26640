"""Export events as JSON envelopes, one per line, and read the exports back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    parse_json,
    size,
    struct,
    to_json,
    variant_get,
)

from seclog.errors import ReconciliationError
from seclog.functions.events import event_date
from seclog.functions.times import to_seconds
from seclog.functions.variants import get_value
from seclog.schemas import EVENT_FIELDS, SOURCE_EVENTS
from seclog.sources.folders import SharedPath
from seclog.sources.stage import list_files_on_driver

# Keeps a file of typical events small enough to be reloaded without a shuffle.
RECORDS_PER_FILE = 50_000


def envelope(time: Column) -> Column:
    """Build the event's nested envelope struct, with ``time`` in Unix epoch seconds."""
    top_level, nested = [time.alias("time")], []
    for field in EVENT_FIELDS[1:]:
        (top_level if field.path == field.key else nested).append(
            col(field.column).alias(field.key)
        )
    return struct(*top_level, struct(*nested).alias("fields")).alias("envelope")


def create_envelope_view(source: DataFrame, name: str = "event_envelopes") -> DataFrame:
    """Register flat source events as a temp view with one ``envelope`` column and return it."""
    envelopes = source.select(envelope(col("time_epoch")))
    envelopes.createOrReplaceTempView(name)
    return envelopes


def export_json(
    envelopes: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write the ``envelope`` column to JSON files, partitioned by any other columns.

    Null fields are omitted. An existing export is replaced and archived in a sibling ``_retired``
    folder. Any other content raises ``FileExistsError``, to protect files from other producers.
    """
    spark = envelopes.sparkSession
    partition_cols = [column for column in envelopes.columns if column != "envelope"]
    _retire_export(
        SharedPath(spark, folder),
        f"{partition_cols[0]}=" if partition_cols else "part-",
    )
    lines = envelopes.select(
        to_json("envelope", {"ignoreNullFields": "true"}), *partition_cols
    )
    if partition_cols:
        lines = lines.hint("rebalance", *partition_cols)
    writer = lines.write.mode("append").option("maxRecordsPerFile", records_per_file)
    writer.partitionBy(*partition_cols).text(folder)
    # ``take`` stops at the first file, whereas ``isEmpty`` starts a task for every split.
    if not list_files_on_driver(spark, folder).take(1) and not envelopes.isEmpty():
        raise ReconciliationError(f"the export left no files in {folder}")


def _retire_export(folder: SharedPath, prefix: str) -> None:
    names = folder.names()
    for name in names:
        if not name.startswith(prefix):
            raise FileExistsError(
                f"{folder} holds {name}, which is not part of an export"
            )
    if names:
        folder.retire()


def export_by_day(events: DataFrame, folder: str) -> None:
    """Export curated events partitioned by date, with a separate partition for null timestamps."""
    export_json(
        events.select(envelope(floor(to_seconds("event_ts"))), event_date()), folder
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export as source events, adding ``n_keys``, the number of JSON keys per line."""
    lines = spark.read.text(folder).withColumn("document", parse_json("value"))
    values = (
        get_value("document", field.path, column.dataType.simpleString()).alias(
            column.name
        )
        for field, column in zip(EVENT_FIELDS, SOURCE_EVENTS)
    )
    objects = (
        variant_get("document", path, "map<string,variant>")
        for path in ("$", "$.fields")
    )
    return lines.select(*values, sum(map(size, objects)).alias("n_keys"))


def daily_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise a daily export by date and index for downstream reconciliation."""
    lines = spark.read.text(folder)
    # An empty export has no partition directories, so the date column is missing.
    date = col("event_date") if "event_date" in lines.columns else lit(None)
    lines = lines.withColumns(
        {"event_date": date.cast("date"), "document": parse_json("value")}
    )
    time = get_value("document", "time", "bigint")
    index_name = get_value("document", "index", "string").alias("index_name")
    return lines.groupBy("event_date", index_name).agg(
        count("*").alias("documents"),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        count(get_value("document", "fields.user")).alias("with_user"),
    )
