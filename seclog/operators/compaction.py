"""Compact the small files that frequent loads create in a landing table."""

import math
from collections import Counter

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, regexp_extract

from seclog.operators.joins import lookup_join
from seclog.sources.load_tables import LandingTable
from seclog.sources.stage import list_files_on_driver
from seclog.sources.tables import Table

TARGET_BYTES = 128 * 1024 * 1024

_FILES_PER_MERGE = 20_000


def list_data_files(table: Table) -> DataFrame:
    """Return the ``file_path`` and ``size_bytes`` of each of the table's data files."""
    table.recover()
    return list_files_on_driver(table.spark, str(table.data)).select(
        "file_path", "size_bytes"
    )


def compact(landing: LandingTable, target_bytes: int = TARGET_BYTES) -> None:
    """Merge files under half the target size until at most one remains. Others are untouched.

    Each merge commits as one batch, so an interruption cannot lose or duplicate rows, and a later
    refresh still recognises every loaded file. Concurrent loads block until compaction finishes.
    Replaced files are retired, not deleted.
    """
    with landing.writing():
        while len(small_files := _smallest_files(landing, target_bytes / 2)) > 1:
            # Replace the whole batch when all its files are merged, so no empty folder remains.
            counts_by_folder = Counter(file.folder for file in small_files)
            paths = {
                f.folder if counts_by_folder[f.folder] == f.siblings else f.file_path
                for f in small_files
            }
            landing.merge_files(
                paths, math.ceil(sum(f.size_bytes for f in small_files) / target_bytes)
            )


def _smallest_files(landing: LandingTable, threshold_bytes: float) -> list[Row]:
    batch_folder = regexp_extract("file_path", ".*/batch=[^/]*", 0)
    files = list_data_files(landing).withColumn("folder", batch_folder)
    file_counts = files.groupBy("folder").agg(count("*").alias("siblings"))
    small_files = lookup_join(
        files.where(col("size_bytes") < threshold_bytes), file_counts, ["folder"]
    )
    return small_files.orderBy("size_bytes").take(_FILES_PER_MERGE)
