"""Streaming ingestion that loads each staged file into the landing table exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from seclog.operators.curation import append_new_loads
from seclog.operators.inspection import file_status
from seclog.operators.landing import FILES_PER_LOAD, load_new_files
from seclog.sources.layers import Layers
from seclog.sources.stage import list_files, watch_files
from seclog.streaming.runner import start


def start_load(
    stage: str,
    layers: Layers,
    with_curation: bool = False,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_LOAD,
    after_batch: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Watch the stage and append new files to the landing table.

    The stream carries file names and the batch reader loads them, so a large file is still split
    across tasks. Every batch checks the table's ledger, so a refresh can safely run at any time.
    With ``with_curation``, each batch then curates all new landing data, including other loads'.
    """
    landing = layers.landing()

    def load_batch(files: DataFrame, _batch: str) -> None:
        load_new_files(files, stage, landing, files_per_batch)
        if with_curation:
            append_new_loads(layers)
        if after_batch:
            after_batch()

    files = watch_files(layers.spark, stage, files_per_batch)
    return start(files, load_batch, landing.path, interval, layers.load_name)


def load_status(stage: str, layers: Layers) -> dict:
    """Report whether streaming ingestion is running and how much of the stage has been loaded."""
    loads = layers.landing().ledger().where(col("rows") > 0)
    files = file_status(list_files(layers.spark, stage), loads)
    totals = files.agg(
        count_if(col("state") == "loaded").alias("files_loaded"),
        count_if(col("state") == "no_rows").alias("files_without_rows"),
        coalesce(F.sum("rows_loaded"), lit(0)).alias("rows_loaded"),
        F.max("last_ingest_ts").alias("last_ingest_ts"),
    )
    is_running = any(
        query.name == layers.load_name for query in layers.spark.streams.active
    )
    return {"is_running": is_running, **totals.first().asDict()}
