"""Load staged files into a landing table as raw documents with file, row number and ingest time."""

import math
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.types import VariantType

from seclog.errors import MalformedDocumentError
from seclog.functions.times import SECOND, from_micros, to_micros, utc_now
from seclog.operators.joins import lookup_join, disable_broadcast, anti_join
from seclog.sources.documents import read_documents, read_documents_with_malformed
from seclog.sources.folders import (
    SharedPath,
    materialize,
    scratch_folder,
    scratch_scope,
)
from seclog.sources.load_tables import LOAD_KEYS, LandingTable
from seclog.sources.stage import list_files
from seclog.sources.tables import Table

FILES_PER_LOAD = 20_000


def append_to_landing(
    documents: DataFrame, landing: LandingTable, files: DataFrame | None = None
) -> None:
    """Append documents in the table's format, with the current time as ``ingest_ts``.

    If the source ``files`` listing is given, the ledger also records files with no documents.
    """
    now = from_micros(lit(time.time_ns() // 1000))
    rows = documents.withColumn("ingest_ts", now)
    if _has_variant_schema(landing):
        rows = rows.withColumn("raw", col("document"))

    def build_ledger_entries(landed: DataFrame) -> DataFrame:
        combined = landed.select(LOAD_KEYS).unionByName(files, allowMissingColumns=True)
        row_count = count("ingest_ts")
        empty_bytes = when(row_count == 0, F.max("size_bytes")).alias("empty_bytes")
        entries = combined.groupBy("filename").agg(row_count.alias("rows"), empty_bytes)
        return entries.withColumn("ingest_ts", now)

    landing.append(
        rows,
        f"load-{uuid.uuid4().hex}",
        None if files is None else build_ledger_entries,
    )


def _has_variant_schema(landing: LandingTable) -> bool:
    return isinstance(landing.schema["raw"].dataType, VariantType)


def _materialize_documents(documents: DataFrame, landing: LandingTable) -> DataFrame:
    """Materialize the documents so that validating and loading them reads the source only once."""
    return materialize(
        documents if _has_variant_schema(landing) else documents.drop("document")
    )


def load_stage(stage: str, landing: LandingTable, strict: bool = False) -> None:
    """Load every staged file, including previously loaded ones.

    A malformed document is loaded with a null ``raw``. With ``strict``, it raises
    ``MalformedDocumentError`` instead and nothing is loaded.
    """
    with scratch_scope():
        documents = read_documents(landing.spark, stage)
        if strict:
            documents = _materialize_documents(documents, landing)
            malformed = documents.where(col("raw").isNull()).select(
                "filename", "row_number"
            )
            if first := malformed.orderBy("filename", "row_number").first():
                raise MalformedDocumentError(
                    f"document {first.row_number} of {first.filename}"
                )
        append_to_landing(documents, landing)


def refresh(
    stage: str, landing: LandingTable, files_per_load: int = FILES_PER_LOAD
) -> None:
    """Incrementally load files whose names are not yet in the table, blocking until done."""
    with scratch_scope():
        load_new_files(list_files(landing.spark, stage), stage, landing, files_per_load)


def load_new_files(
    files: DataFrame,
    stage: str,
    landing: LandingTable,
    files_per_load: int = FILES_PER_LOAD,
) -> None:
    """Load the listed files that are not recorded in the table's ledger.

    Previously loaded files are skipped, even if they have changed. Loads are serialized, so a file
    seen by both a refresh and a continuous load is loaded only once. New files are processed in
    batches of at most ``files_per_load``, and each batch is committed atomically.
    """
    with landing.writing(), scratch_scope():
        for batch in _iter_new_file_batches(files, landing, files_per_load):
            with scratch_scope():
                append_to_landing(
                    read_documents(landing.spark, stage, batch), landing, batch
                )


def _iter_new_file_batches(
    files: DataFrame, landing: LandingTable, batch_size: int
) -> Iterator[DataFrame]:
    """Yield batches of files not yet loaded, skipping unchanged files that had no documents."""
    is_unchanged = (col("size_bytes") == col("empty_bytes")) & (
        to_micros("modified_ts") + SECOND < to_micros("ingest_ts")
    )
    is_processed = (col("rows") > 0) | is_unchanged
    new_files = lookup_join(
        files,
        disable_broadcast(landing.ledger()),
        ["filename"],
        "left_anti",
        is_processed,
    )
    spark = landing.spark
    new_files = materialize(new_files.drop("modified_ts"), spark)
    num_batches = math.ceil(new_files.count() / batch_size)
    if num_batches == 1:
        yield new_files
    elif num_batches:
        # Write one manifest file per batch, so the driver never has to collect the filenames.
        folder = scratch_folder(spark, "groups")
        writer = new_files.repartition(num_batches).write.option(
            "maxRecordsPerFile", batch_size
        )
        writer.mode("append").parquet(folder)
        for name in SharedPath(spark, folder).names():
            yield spark.read.schema(new_files.schema).parquet(f"{folder}/{name}")


def load_valid_files(stage: str, landing: LandingTable, quarantine: Table) -> DataFrame:
    """Load new files with no malformed documents, and write the others in full to ``quarantine``.

    Previously loaded files are skipped. Rejected files are retried on every run, so a corrected
    file is loaded and removed from quarantine. Returns one row per attempted file that has
    documents: its ``state``, document counts, first malformed row and landing table row count.
    """
    with landing.writing():
        chunks = _read_new_files(stage, landing)
        is_malformed = col("raw").isNull()
        documents = chunks.where(col("piece") == 0)
        file_stats = materialize(
            documents.groupBy("filename").agg(
                count("*").alias("documents"),
                count_if(is_malformed).alias("malformed"),
                F.min(when(is_malformed, col("row_number"))).alias("first_bad_row"),
            )
        )
        is_rejected = col("malformed") > 0
        rejected_files = file_stats.where(is_rejected).select(
            "filename", "first_bad_row"
        )
        rejected_rows = lookup_join(
            chunks.drop("document"), rejected_files, ["filename"], "inner"
        )
        attempted_files = disable_broadcast(file_stats.select("filename"))
        still_quarantined = anti_join(quarantine.read(), attempted_files, ["filename"])
        quarantine.overwrite(
            rejected_rows.withColumn("ingest_ts", utc_now()).unionByName(
                still_quarantined
            )
        )
        append_to_landing(anti_join(documents, rejected_files, ["filename"]), landing)

    return file_stats.join(
        disable_broadcast(landing.loads()), "filename", "left"
    ).select(
        "filename",
        when(is_rejected, "rejected").otherwise("loaded").alias("state"),
        "documents",
        "malformed",
        "first_bad_row",
        coalesce("rows", lit(0)).alias("rows_loaded"),
    )


def _read_new_files(stage: str, landing: LandingTable) -> DataFrame:
    spark = landing.spark
    chunks = read_documents_with_malformed(spark, stage, [])
    for batch in _iter_new_file_batches(
        list_files(spark, stage), landing, FILES_PER_LOAD
    ):
        batch_chunks = read_documents_with_malformed(spark, stage, batch)
        chunks = chunks.unionByName(
            _materialize_documents(batch_chunks, landing), allowMissingColumns=True
        )
    return chunks
