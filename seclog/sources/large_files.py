"""Parse and number the documents in files that may be too large for a single task.

The input is a Spark text scan of the files, with the ``plain_size`` of each uncompressed file. The
scan reads one record at a time, in parallel if the format is splittable. The output is
``(filename, row_number, piece, text, document)``, where ``document`` is null if malformed.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    json_array_length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    raise_error,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from seclog.errors import DocumentTooLargeError
from seclog.functions.text import is_blank
from seclog.functions.variants import (
    get_array_elements,
    starts_json_array,
    with_parsed_document,
)
from seclog.operators.joins import broadcast_if_small, lookup_join, anti_join
from seclog.operators.ranking import add_exclusive_prefix_sums
from seclog.session import override_settings
from seclog.sources.folders import materialize

# Spark's size limit for a parsed JSON value, which takes less than four times its text size.
_MAX_VALUE_BYTES = 128 * 1024 * 1024
SAFE_TEXT_BYTES = _MAX_VALUE_BYTES // 4

_CHUNK_BYTES = 1024 * 1024
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": 2**40,
    "spark.sql.files.openCostInBytes": 2**40,
    "spark.sql.files.maxPartitionNum": 2**31 - 1,
}
_CHUNK_KEYS = ["filename", "block", "place"]
_DEPTH_STATS_TYPE = pa.struct(dict.fromkeys(("climb", "low", "cut"), pa.int64()))
_CHUNK_SCHEMA = pa.schema(
    {
        "filename": pa.string(),
        "text": pa.binary(),
        "outside": _DEPTH_STATS_TYPE,
        "inside": _DEPTH_STATS_TYPE,
    }
    | dict.fromkeys(("plain_size", "block", "place", "size", "quotes"), pa.int64())
)


def parse(rows: DataFrame, source: str) -> DataFrame:
    """Like ``with_parsed_document``, but fail the job if a valid value is too large to parse."""
    text = col(source)
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    is_too_large = col("document").isNull() & (octet_length(text) > SAFE_TEXT_BYTES)
    error_message = concat(
        lit("a document is too large for Spark to parse, in "), "filename"
    )
    size_check = when(is_too_large & is_single_value, raise_error(error_message))
    return with_parsed_document(rows, source).withColumn(
        "document", size_check.otherwise(col("document"))
    )


def find_json_array_files(records_df: DataFrame) -> list[str]:
    """Return the paths of files that start a JSON array, reading only each file's first record.

    Collecting them is safe: they are a subset of the file listing already held on the driver.
    """
    with override_settings(records_df.sparkSession, _ONE_TASK_PER_FILE):
        flagged_df = records_df.select(
            "_metadata.file_path", starts_json_array(col("value"))
        )
        # Use the RDD API because no DataFrame operation can stop each task after its first row.
        first_rows_rdd = flagged_df.rdd.mapPartitions(lambda rows: islice(rows, 1))
        return first_rows_rdd.filter(lambda row: row[1]).keys().collect()


def number_lines(lines: DataFrame, filename: Column) -> DataFrame:
    """Parse and number newline-delimited documents without shuffling their text.

    Lines are numbered within each block and materialized once to pin the block boundaries. Each
    block's row numbers are then offset by the line count of the preceding blocks.
    """
    positioned_df = materialize(
        _with_record_position(lines.where(~is_blank(col("value"))), filename)
    )
    blocks_df = positioned_df.groupBy("filename", "block").agg(
        count("*").alias("lines"), F.max("place").alias("last_place")
    )
    running_count = F.sum("lines").over(Window.partitionBy("filename").orderBy("block"))
    offsets_df = blocks_df.select(
        "filename", "block", (running_count - col("last_place")).alias("shift")
    )
    numbered_df = lookup_join(
        positioned_df,
        broadcast_if_small(materialize(offsets_df)),
        ["filename", "block"],
    ).select(
        "filename",
        (col("place") + col("shift")).alias("row_number"),
        lit(0).alias("piece"),
        regexp_replace("value", r"\r\z", "").alias("text"),
    )
    return parse(numbered_df, "text")


def split_arrays(records_df: DataFrame, filename: Column) -> DataFrame:
    """Parse and number the elements of JSON arrays that were read as comma-delimited records.

    Tasks concatenate records into chunks and compute statistics for each. Prefix sums over these
    give each chunk's starting nesting depth, and thus whether it contains a top-level comma. A run
    is the sequence of complete elements between two such split points. A file is valid if and only
    if all its runs are; otherwise it is returned as one malformed document, one piece per chunk.
    """
    positioned_df = _with_record_position(records_df, filename).withColumn(
        "value", col("value").cast("binary")
    )
    chunks_df = materialize(
        positioned_df.mapInArrow(_build_chunks, from_arrow_schema(_CHUNK_SCHEMA))
    )
    plan_df = materialize(_plan_runs(chunks_df.drop("text")))
    chunk_text_df = lookup_join(
        chunks_df.select(*_CHUNK_KEYS, "text"), broadcast_if_small(plan_df), _CHUNK_KEYS
    )
    runs_df = materialize(
        _parse_runs(chunk_text_df.where("is_balanced"), plan_df.where("is_balanced"))
    )

    malformed_dfs = plan_df.where(~col("is_balanced")), runs_df.where(
        col("cnt").isNull()
    )
    invalid_files_df = materialize(
        DataFrame.union(*(df.select("filename") for df in malformed_dfs)).distinct()
    )
    invalid_chunks_df = lookup_join(
        chunk_text_df, invalid_files_df, ["filename"], "left_semi"
    ).select(
        "filename", lit(1).alias("row_number"), "piece", col("text").cast("string")
    )
    valid_runs_df = anti_join(runs_df.drop("elements"), invalid_files_df, ["filename"])
    offsets_df = materialize(
        _add_file_prefix_sums(valid_runs_df, "run", earlier=col("cnt"))
    )
    join_keys = ["filename", "run"]
    offset_runs_df = lookup_join(
        runs_df.select(*join_keys, "elements"),
        broadcast_if_small(offsets_df),
        join_keys,
        "inner",
    )
    elements_df = offset_runs_df.select(
        "*", posexplode("elements").alias("position", "document")
    )
    documents_df = elements_df.select(
        "filename",
        (col("earlier") + col("position") + 1).alias("row_number"),
        lit(0).alias("piece"),
        to_json("document").alias("text"),
        "document",
    )
    return documents_df.unionByName(invalid_chunks_df, allowMissingColumns=True)


def _with_record_position(records_df: DataFrame, filename: Column) -> DataFrame:
    """Tag each record with its filename, block offset and ordering ID within the block."""
    block = col("_metadata.file_block_start").alias("block")
    position = monotonically_increasing_id().alias("place")
    return records_df.select(filename, "plain_size", block, position, "value")


def _add_file_prefix_sums(
    df: DataFrame, order: str = "place", **value_cols: Column
) -> DataFrame:
    return add_exclusive_prefix_sums(df, ["filename"], "block", order, **value_cols)


def _build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate adjacent records into chunks, restoring the comma that preceded each record."""
    previous_block = None
    for batch in batches:
        sizes = pc.binary_length(batch["value"]).to_numpy() + 1
        file_ids = batch["filename"].dictionary_encode().indices
        group_keys = np.stack(
            [file_ids, batch["block"], np.cumsum(sizes) // _CHUNK_BYTES]
        )
        boundaries = [0, *(np.flatnonzero(np.diff(group_keys).any(0)) + 1), len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            (chunk,) = batch.drop_columns("value").slice(start, 1).to_pylist()
            is_file_start = chunk["block"] == 0 and previous_block != (
                chunk["filename"],
                0,
            )
            previous_block = chunk["filename"], chunk["block"]
            text = (b"" if is_file_start else b",") + b",".join(
                batch["value"][start:end].to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [chunk | {"text": text} | _compute_chunk_stats(text)], _CHUNK_SCHEMA
            )


def _compute_chunk_stats(text: bytes) -> dict:
    """Compute a chunk's size, quote count and nesting depth statistics.

    Depth is relative to the chunk's start and computed for two cases: starting outside or inside a
    string. ``climb`` is the net depth change, ``low`` is the minimum depth of any comma, and
    ``cut`` is the byte offset of the last comma at that depth, or -1 if there is none.
    """
    masked_bytes = np.frombuffer(
        text.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
    )
    offsets = np.flatnonzero(np.isin(masked_bytes, [*b'"[]{},']))
    tokens = masked_bytes[offsets]
    is_quote = tokens == ord('"')
    depth_deltas = np.isin(tokens, [*b"[{"]).astype(np.int64) - np.isin(
        tokens, [*b"]}"]
    )
    stats = {"size": len(text), "quotes": int(is_quote.sum())}
    for parity, start_state in enumerate(("outside", "inside")):
        is_structural = np.cumsum(is_quote) % 2 == parity
        commas = np.flatnonzero(is_structural & (tokens == ord(",")))[::-1]
        depths = np.cumsum(depth_deltas * is_structural)[commas]
        min_depth, split_offset = (
            (depths.min(), offsets[commas[depths.argmin()]]) if len(commas) else (0, -1)
        )
        stats[start_state] = {
            "climb": int(depth_deltas[is_structural].sum()),
            "low": int(min_depth),
            "cut": int(split_offset),
        }
    return stats


def _plan_runs(chunk_stats_df: DataFrame) -> DataFrame:
    """Assign each chunk the ``run`` it continues and the offset (``cut``) where the next starts."""
    quote_counts_df = _add_file_prefix_sums(
        chunk_stats_df, quotes_before=col("quotes"), piece=lit(1)
    )
    depth_stats = when(col("quotes_before") % 2 == 0, col("outside")).otherwise(
        col("inside")
    )
    depth_stats_df = materialize(quote_counts_df.withColumn("course", depth_stats))
    start_depths_df = _add_file_prefix_sums(depth_stats_df, depth=col("course.climb"))
    has_top_level_comma = (col("course.cut") >= 0) & (
        col("depth") + col("course.low") <= 1
    )
    splits_df = materialize(
        start_depths_df.withColumn("cut", when(has_top_level_comma, col("course.cut")))
    )

    # The scan drops a file's trailing comma (1 byte) and byte-order mark (3 bytes).
    has_trailing_comma = (
        (F.max("plain_size") - F.sum("size")).isin(1, 4).eqNullSafe(True)
    )
    is_closed = (F.sum("quotes") % 2 == 0) & (F.sum("course.climb") == 0)
    file_stats_df = splits_df.groupBy("filename").agg(
        (is_closed & ~has_trailing_comma).alias("is_balanced"),
        count("cut").alias("last_run"),
    )
    numbered_df = _add_file_prefix_sums(
        splits_df, run=col("cut").isNotNull().cast("int")
    )
    return lookup_join(
        numbered_df.select(*_CHUNK_KEYS, "piece", "size", "cut", "run"),
        file_stats_df,
        ["filename"],
    )


def _parse_runs(chunks_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return one row per run with its ``elements`` and their count, ``cnt`` (null if invalid).

    Each run is parsed as a standalone array. Runs after the first start with a comma, so a
    placeholder 0 is prepended to them.
    """
    unsplit_sizes_df = (
        plan_df.where(col("cut").isNull()).groupBy("filename", "run").sum("size")
    )
    if oversized := unsplit_sizes_df.where(col("sum(size)") > _MAX_VALUE_BYTES).first():
        raise DocumentTooLargeError(
            f"an element of {oversized.filename} is too large to parse"
        )

    split_offset = coalesce("cut", "size")
    parts = substring("text", lit(1), split_offset), substr("text", col("cut") + 1)
    non_null_parts = array_compact(array(*parts).cast("array<string>"))
    parts_df = chunks_df.select("*", posexplode(non_null_parts).alias("half", "part"))
    sorted_parts = sort_array(collect_list(struct("piece", "part")))
    runs_df = parts_df.groupBy(
        "filename", (col("run") + col("half")).alias("run"), "last_run"
    ).agg(
        F.min("block").alias("block"),
        concat_ws("", sorted_parts["part"]).alias("joined"),
    )
    is_continuation = col("run") > 0
    is_last = col("run") == col("last_run")
    array_text = concat(
        when(is_continuation, "[0").otherwise(""),
        "joined",
        when(is_last, "").otherwise("]"),
    )
    parsed_df = parse(runs_df.withColumn("array", array_text), "array")
    elements = F.filter(
        get_array_elements("document"), lambda _, index: (index > 0) | ~is_continuation
    )
    # A run may be empty only if it spans the whole array.
    element_count = when(
        is_last | (array_size("elements") > 0), array_size("elements")
    ).alias("cnt")
    elements_df = parsed_df.withColumn("elements", elements)
    return elements_df.select("filename", "block", "run", "elements", element_count)
