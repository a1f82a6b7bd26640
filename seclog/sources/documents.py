"""Split staged files into JSON documents, each with its filename and position.

A file whose first non-blank character is ``[`` is one JSON array, and each element is a document;
an invalid array counts as a single malformed document. In any other file each non-blank line is a
document. A leading byte-order mark is ignored, and compression is inferred from the extension.

A medium-sized uncompressed file is split within one task, without a shuffle. Documents from tiny
files are rebalanced into larger partitions to avoid small files in the landing table. A large file
may not fit in executor memory, nor may a compressed file, whose uncompressed size is unknown. Both
are read record by record, which produces the same documents as a whole-file read.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    split,
    substr,
    to_json,
    when,
)

from seclog.functions.evaluation import isin_strings
from seclog.functions.text import is_blank
from seclog.functions.variants import (
    get_array_elements,
    starts_json_array,
    with_parsed_document,
)
from seclog.sources import large_files
from seclog.sources.mounts import Mount
from seclog.sources.stage import (
    COMPRESSED_NAME,
    list_files,
    get_mount,
    scan_files,
    scan_records,
    stage_filename,
)

WHOLE_FILE_BYTES = large_files.SAFE_TEXT_BYTES
_TINY_FILE_BYTES = 1024 * 1024
# Estimated cost of opening a mounted file, and the minimum and maximum input size per task.
_FILE_OPEN_COST_BYTES = 4 * 1024
_MIN_TASK_BYTES = 2 * 1024 * 1024
_MAX_TASK_BYTES = 128 * 1024 * 1024
_BYTE_ORDER_MARK = "\ufeff"


def read_documents(
    spark: SparkSession,
    stage: str,
    file_paths: DataFrame | Sequence[str] | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return ``(filename, row_number, raw, document)`` for every document in the stage.

    ``raw`` is the JSON text and ``document`` the parsed VARIANT; both are null if it is malformed.
    A well-formed document that exceeds Spark's limit for a value raises an error. If ``file_paths``
    is given (paths or stored rows from ``list_files``), no other file is listed or opened.
    """
    chunks = read_documents_with_malformed(spark, stage, file_paths, whole_file_bytes)
    return chunks.where(col("piece") == 0).drop("piece", "malformed_text")


def read_documents_with_malformed(
    spark: SparkSession,
    stage: str,
    file_paths: DataFrame | Sequence[str] | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Like ``read_documents``, but keep unparseable input in ``malformed_text``.

    The text of an invalid array may span several rows; concatenate them in ``piece`` order.
    """
    if not isinstance(file_paths, Sequence) and (mount := get_mount(spark, stage)):
        files = list_files(spark, stage) if file_paths is None else file_paths
        parts = _read_parts_from_mount(mount, stage, files, whole_file_bytes)
    else:
        paths = (
            _collect_paths(file_paths)
            if isinstance(file_paths, DataFrame)
            else file_paths
        )
        parts = _read_parts_with_scan(spark, stage, paths, whole_file_bytes)
    is_valid = col("document").isNotNull()
    return reduce(DataFrame.unionByName, parts).select(
        "filename",
        col("row_number").cast("bigint"),
        when(is_valid, col("text")).alias("raw"),
        "document",
        "piece",
        when(~is_valid, col("text")).alias("malformed_text"),
    )


def _collect_paths(files: DataFrame) -> list[str]:
    return [path for (path,) in files.select("file_path").collect()]


def _read_parts_from_mount(
    mount: Mount, stage: str, files: DataFrame, whole_file_bytes: int
) -> list[DataFrame]:
    """Read files directly in tasks, using Spark's text scan only for large or compressed files."""
    spark = files.sparkSession
    size = col("size_bytes")
    path = col("file_path")
    is_large = path.rlike(COMPRESSED_NAME) | (size > whole_file_bytes)
    cost = F.sum(when(~is_large, size + _FILE_OPEN_COST_BYTES))
    cost_bytes, large_file_count = files.agg(
        coalesce(cost, lit(0)), count_if(is_large)
    ).first()
    parts = []
    if cost_bytes or not large_file_count:
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(cost_bytes / _MIN_TASK_BYTES),
        )
        whole_files = files.where(~is_large).repartition(
            max(1, parallelism, math.ceil(cost_bytes / _MAX_TASK_BYTES))
        )
        filename = stage_filename(spark, stage, path).alias("filename")
        parts.append(_split_whole_files(mount.read(whole_files), filename))
    if large_file_count:
        parts += _read_parts_with_scan(
            spark, stage, _collect_paths(files.where(is_large)), whole_file_bytes
        )
    return parts


def _read_parts_with_scan(
    spark: SparkSession,
    stage: str,
    file_paths: Sequence[str] | None,
    whole_file_bytes: int,
) -> list[DataFrame]:
    size = col("_metadata.file_size")
    is_compressed = col("_metadata.file_name").rlike(COMPRESSED_NAME)
    is_tiny = size < _TINY_FILE_BYTES
    is_large = is_compressed | (size > whole_file_bytes)
    filename = stage_filename(spark, stage, col("_metadata.file_path")).alias(
        "filename"
    )

    def scan_large_files(separator: str) -> DataFrame:
        records = scan_records(spark, stage, file_paths, separator).where(is_large)
        return records.withColumn("plain_size", when(~is_compressed, size))

    files = scan_files(spark, stage, file_paths)
    tiny_files = files.where(~is_large & is_tiny)
    medium_files = files.where(~is_large & ~is_tiny)
    parts = (
        [_split_whole_files(medium_files, filename)] if _has_files(medium_files) else []
    )
    if not parts or _has_files(tiny_files):
        parts.append(_split_whole_files(tiny_files, filename).hint("rebalance"))
    if _has_files(files.where(is_large)):
        # List the line scan first so a newly arrived array file cannot be misread as JSON Lines.
        lines = scan_large_files("\n")
        comma_records = scan_large_files(",")
        array_paths = large_files.find_json_array_files(comma_records)
        is_array = isin_strings("_metadata.file_path", array_paths)
        parts.append(large_files.number_lines(lines.where(~is_array), filename))
        if array_paths:
            parts.append(
                large_files.split_arrays(comma_records.where(is_array), filename)
            )
    return parts


def _has_files(scan: DataFrame) -> bool:
    """Check for matching files without opening any, since metadata filters prune the listing."""
    return scan.rdd.getNumPartitions() > 0


def _split_whole_files(files: DataFrame, filename: Column) -> DataFrame:
    files = files.select(filename, col("content").cast("string").alias("value"))
    value = col("value")
    without_bom = when(value.startswith(_BYTE_ORDER_MARK), substr(value, lit(2)))
    files = files.withColumn("value", without_bom.otherwise(value))
    files = with_parsed_document(
        files.withColumn("array", when(starts_json_array(value), value)), "array"
    )
    lines = F.filter(split(value, r"\r?\n"), lambda line: ~is_blank(line))
    texts = when(starts_json_array(value), array(value)).otherwise(lines)
    # A valid array yields parsed elements; any other file yields text that still needs parsing.
    parts = arrays_zip(
        coalesce(get_array_elements("document"), array()).alias("element"),
        when(col("document").isNull(), texts).otherwise(array()).alias("text"),
    )
    exploded = files.select("filename", posexplode(parts).alias("position", "part"))
    return with_parsed_document(
        exploded.select("filename", "position", "part.*"), "text"
    ).select(
        "filename",
        (col("position") + 1).alias("row_number"),
        lit(0).alias("piece"),
        coalesce("text", to_json("element")).alias("text"),
        coalesce("element", "document").alias("document"),
    )
