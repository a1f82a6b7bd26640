"""Jobs that export events to files and ingest staged files into the landing table."""

import logging
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, lit

from seclog import flow
from seclog.functions.events import event_date, is_suspicious
from seclog.operators import compaction, inspection, landing
from seclog.operators.joins import disable_broadcast
from seclog.schemas import LANDING
from seclog.session import run_concurrently
from seclog.sources import exports
from seclog.sources.datasets import read_table
from seclog.sources.folders import output_folder, scratch_folder
from seclog.sources.layers import Layers
from seclog.sources.load_tables import HourlyLandingTable, LandingTable, count_loads
from seclog.sources.stage import list_files, restore_files
from seclog.streaming.ingest import load_status, start_load
from seclog.streaming.replay import replay_files

log = logging.getLogger(__name__)

_EARLIER_LOADS_BATCH = "earlier-loads"


def _restored_stage(
    spark: SparkSession, data_dir: str, exact_times: bool = False
) -> str:
    stage = scratch_folder(spark, "stage")
    restore_files(
        read_table(spark, data_dir, "stage_files", spread=True), stage, exact_times
    )
    return stage


def _with_earlier_loads(spark: SparkSession, data_dir: str) -> Layers:
    """Create layers with a landing table seeded from ``landed_events``, keeping JSON as text."""
    layers = Layers.fresh(spark, variant=False)
    layers.landing().append(
        read_table(spark, data_dir, "landed_events"), _EARLIER_LOADS_BATCH
    )
    return layers


def _stage_and_earlier_loads(spark: SparkSession, data_dir: str) -> tuple[str, Layers]:
    jobs = (
        partial(job, spark, data_dir) for job in (_restored_stage, _with_earlier_loads)
    )
    stage, layers = run_concurrently(spark, *jobs)
    return stage, layers


def _new_files(table: LandingTable) -> DataFrame:
    """Return ``(filename, is_new)`` per file, where new means absent from the seed batch."""
    is_new = every(col("batch") != _EARLIER_LOADS_BATCH).alias("is_new")
    return disable_broadcast(table.ledger().groupBy("filename").agg(is_new))


def logs_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the source events and return the rows of its count reports."""
    layers = Layers.fresh(spark)
    flow.run_flow(
        read_table(spark, data_dir, "source_events", spread=True),
        read_table(spark, data_dir, "threat_phrases"),
        output_folder(spark, "stage"),
        layers,
    )
    return flow.build_overview(layers)


def export_json_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source events as JSON envelopes and read the export back."""
    stage = output_folder(spark, "stage")
    source = read_table(spark, data_dir, "source_events", spread=True)
    exports.export_json(exports.create_envelope_view(source), stage)
    return exports.read_export(spark, stage)


def export_history_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event history as JSON partitioned by date and return the manifest."""
    folder = output_folder(spark, "export")
    exports.export_by_day(read_table(spark, data_dir, "event_history"), folder)
    return exports.daily_manifest(spark, folder)


def list_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged files with their size and modification time."""
    return list_files(spark, _restored_stage(spark, data_dir, exact_times=True)).drop(
        "file_path"
    )


def ingest_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files into a new landing table and return every document in it."""
    table = Layers.fresh(spark, variant=False).landing()
    landing.load_stage(_restored_stage(spark, data_dir), table)
    return inspection.describe_documents(table.read())


def ingest_as_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files into a VARIANT column and query it for counts by sourcetype."""
    table = Layers.fresh(spark).landing()
    landing.load_stage(_restored_stage(spark, data_dir), table)
    return inspection.field_distribution(table.read())


def ingest_refresh_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the stage into a copy of the landing table and count rows per file.

    The second refresh picks up any files that arrived during the first.
    """
    stage, layers = _stage_and_earlier_loads(spark, data_dir)
    table = layers.landing()
    landing.refresh(stage, table)
    landing.refresh(stage, table)
    files = inspection.rows_per_file(table.read()).join(_new_files(table), "filename")
    return files.select("filename", "is_new", "n_rows", "null_rows", "last_row")


def refresh_running_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a streaming load after each of three file batches and audit the shared ledger."""
    stage = scratch_folder(spark, "stage")
    layers = _with_earlier_loads(spark, data_dir)
    table = layers.landing()

    def refresh() -> None:
        landing.refresh(stage, table)
        log.info("State of the load: %s", load_status(stage, layers))

    def start_and_refresh() -> None:
        query = start_load(stage, layers, interval="1 second")
        stack.callback(query.stop)
        stack.callback(query.processAllAvailable)
        refresh()

    files = read_table(spark, data_dir, "stage_files")
    with ExitStack() as stack:
        replay_files(files, stage, start_and_refresh, refresh, refresh)
    history = inspection.load_history(table.loads(), table.read())
    return history.join(_new_files(table), "filename").select(
        "filename", "load_number", "is_new", "rows_recorded", "rows_landed"
    )


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed events by hour, compact the files, and return the rows with file counts."""
    path = output_folder(spark, "landing")
    landed = read_table(spark, data_dir, "landed_events")
    HourlyLandingTable(spark, path, LANDING).append(landed, _EARLIER_LOADS_BATCH)

    table = LandingTable(spark, path, LANDING)
    counts = {"files_before": compaction.list_data_files(table).count()}
    compaction.compact(table)
    is_small = col("size_bytes") < compaction.TARGET_BYTES / 4
    counts_after = compaction.list_data_files(table).agg(
        count("*").alias("files_after"), count_if(is_small).alias("small_files")
    )
    counts |= counts_after.first().asDict()
    return table.read().withColumns(
        {name: lit(n).cast("bigint") for name, n in counts.items()}
    )


def ingest_reject_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged file all-or-nothing and report the error location in rejected files."""
    stage = _restored_stage(spark, data_dir)
    layers = Layers.fresh(spark)
    return landing.load_valid_files(stage, layers.landing(), layers.rejected_files())


def ingest_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the staged files in batches, restarting the streaming load between batches."""
    stage = scratch_folder(spark, "stage")
    layers = Layers.fresh(spark)

    def run_load() -> None:
        start_load(stage, layers).awaitTermination()

    replay_files(read_table(spark, data_dir, "stage_files"), stage, run_load, run_load)
    log.info("State of the load: %s", load_status(stage, layers))
    return inspection.describe_documents(layers.landing().read()).drop("raw")


def ingest_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which staged files are loaded, pending, or modified since loading."""
    files = read_table(spark, data_dir, "stage_files").where(col("content") != "")
    return inspection.file_status(
        files, count_loads(read_table(spark, data_dir, "landed_events"))
    )


def rebuild_from_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild seeded layers from the current stage and return totals by date and sourcetype."""
    events = flow.rebuild(*_stage_and_earlier_loads(spark, data_dir))
    return events.groupBy(event_date(), "sourcetype").agg(
        count("*").alias("events"),
        count_if(is_suspicious()).alias("suspicious"),
        F.sum("bytes_out").alias("bytes_out"),
    )
