"""Schema-on-read queries for inspecting landed documents before or without curation."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    try_divide,
    udf,
    when,
    zeroifnull,
)

from seclog.functions.times import to_seconds
from seclog.functions.variants import (
    get_integer,
    is_object,
    to_json_text,
    get_as_number,
    mask_json_values,
    get_string,
    get_as_text,
    get_value,
    with_parsed_document,
)
from seclog.operators.joins import disable_broadcast
from seclog.sources.load_tables import LOAD_KEYS, count_loads


def row_counts(landed: DataFrame, curated: DataFrame) -> DataFrame:
    """Return one row with the ``raw_rows`` and ``curated_rows`` counts."""
    is_raw = col("is_raw")
    combined = landed.select(lit(True).alias("is_raw")).union(
        curated.select(lit(False))
    )
    return combined.agg(
        count_if(is_raw).alias("raw_rows"), count_if(~is_raw).alias("curated_rows")
    )


def landing_totals(landed: DataFrame) -> DataFrame:
    """Return one row counting rows, files, loads, reloaded files and rows without a JSON object."""
    loads = (
        with_parsed_document(landed)
        .groupBy("filename", "ingest_ts")
        .agg(
            count("*").alias("rows"), count_if(~is_object("document")).alias("unusable")
        )
    )
    files = loads.groupBy("filename").agg(
        count("*").alias("loads"),
        F.sum("rows").alias("rows"),
        F.sum("unusable").alias("unusable"),
    )
    return files.agg(
        F.sum("rows").alias("raw_rows"),
        count("*").alias("files"),
        F.sum("loads").alias("loads"),
        count_if(col("loads") > 1).alias("reloaded_files"),
        F.sum("unusable").alias("unusable_rows"),
    ).fillna(0)


def describe_documents(landed: DataFrame) -> DataFrame:
    """Return each landed document with its source file, row number, validity flag and message."""
    return with_parsed_document(landed).select(
        "filename",
        "row_number",
        col("document").isNotNull().alias("is_valid"),
        get_string("document", "event").alias("event"),
        to_json_text(landed).alias("raw"),
    )


def rows_per_file(landed: DataFrame) -> DataFrame:
    """Return each file's row count, malformed row count and last row number across all loads."""
    return landed.groupBy("filename").agg(
        count("*").alias("n_rows"),
        count_if(col("raw").isNull()).alias("null_rows"),
        F.max("row_number").alias("last_row"),
    )


def load_history(loads: DataFrame, landed: DataFrame) -> DataFrame:
    """Number each file's loads oldest first, with recorded and landed counts for reconciliation."""
    # Each window partition has only one row per load of that file.
    load_number = row_number().over(Window.partitionBy("filename").orderBy("ingest_ts"))
    landed_counts = count_loads(landed).withColumnRenamed("rows", "rows_landed")
    joined = loads.withColumnRenamed("rows", "rows_recorded").join(
        landed_counts, LOAD_KEYS, "full"
    )
    return joined.withColumn("load_number", load_number.cast("bigint")).fillna(0)


def file_status(files: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the load status of each staged ``(filename, modified_ts)`` and flag later changes."""
    loads = loads.groupBy("filename").agg(
        F.sum("rows").alias("rows"), F.max("ingest_ts").alias("last_ingest_ts")
    )
    is_modified = col("modified_ts") > col("last_ingest_ts")
    return files.join(disable_broadcast(loads), "filename", "left").select(
        "filename",
        when(col("rows") > 0, "loaded").otherwise("no_rows").alias("state"),
        coalesce("rows", lit(0)).alias("rows_loaded"),
        "last_ingest_ts",
        coalesce(is_modified, lit(False)).alias("changed_since_load"),
    )


def field_distribution(landed: DataFrame, path: str = "sourcetype") -> DataFrame:
    """Count documents by the text value at a JSON path, most frequent first."""
    value = get_as_text("document", path).alias(path.rpartition(".")[2])
    counts = with_parsed_document(landed).groupBy(value).agg(count("*").alias("cnt"))
    return counts.orderBy(desc("cnt"))


def latest_ingested(landed: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recently ingested documents, breaking ties by filename and row number."""
    latest = landed.orderBy(desc("ingest_ts"), "filename", "row_number").limit(limit)
    return latest.select("filename", "row_number", "raw")


def ingest_lag(landed: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Return ingestion lag statistics and counts of late and early events per sourcetype."""
    lag = col("lag")
    event_lags = with_parsed_document(landed).select(
        get_as_text("document", "sourcetype").alias("sourcetype"),
        (to_seconds("ingest_ts") - get_as_number("document", "time")).alias("lag"),
    )
    return (
        event_lags.groupBy("sourcetype")
        .agg(
            count(lag).alias("events"),
            try_divide(F.sum(lag).cast("double"), count(lag)).alias("mean_lag_s"),
            F.max(lag).cast("double").alias("max_lag_s"),
            count_if(lag > late_after_seconds).alias("late_events"),
            count_if(lag < 0).alias("early_events"),
        )
        .where(col("events") > 0)
    )


def route_summary(landed: DataFrame) -> DataFrame:
    """Aggregate events, networks and hop time by the uncurated zone, first tag and first hop."""
    hops = get_value("document", "fields.hops", "array<variant>")
    hop_ms = aggregate(
        hops,
        lit(0).cast("bigint"),
        lambda acc, hop: acc + zeroifnull(get_integer(hop, "ms")),
    )
    objects = with_parsed_document(landed).where(is_object("document"))
    routes = objects.select(
        get_string("document", "fields.geo.zone").alias("zone"),
        get_string("document", "tags[0]").alias("first_tag"),
        get_string("document", "fields.hops[0].via").alias("first_hop"),
        get_integer("document", "fields.geo.asn").alias("network"),
        coalesce(hop_ms, lit(0)).alias("hop_ms"),
    )
    return routes.groupBy("zone", "first_tag", "first_hop").agg(
        count("*").alias("events"),
        count_distinct("network").alias("networks"),
        F.sum("hop_ms").alias("hop_ms"),
    )


def schema_profile(landed: DataFrame) -> DataFrame:
    """Return the document count and first and last ingest time for each JSON path and value type.

    Documents are first grouped by shape (their JSON with values masked), so only distinct shapes
    are traversed in Python.
    """

    def build_aggregates(
        document_count: Column, first_col: str, last_col: str
    ) -> list[Column]:
        ingest_range = F.min(first_col).alias("first_ingest_ts"), F.max(last_col).alias(
            "last_ingest_ts"
        )
        return [document_count.alias("documents"), *ingest_range]

    valid = with_parsed_document(landed).where(col("document").isNotNull())
    shapes = valid.groupBy(mask_json_values(to_json_text(landed)).alias("shape")).agg(
        *build_aggregates(count("*"), "ingest_ts", "ingest_ts")
    )
    path_types_udf = udf(
        _extract_path_types,
        "array<struct<path: string, json_type: string>>",
        useArrow=True,
    )
    paths = shapes.select("*", inline(path_types_udf("shape")))
    return paths.groupBy("path", "json_type").agg(
        *build_aggregates(F.sum("documents"), "first_ingest_ts", "last_ingest_ts")
    )


def _extract_path_types(shape: str) -> list[tuple[str, str]]:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        bool: "boolean",
    }
    path_types = set()
    stack = [("$", json.loads(shape))]
    while stack:
        path, value = stack.pop()
        path_types.add((path, type_names.get(type(value), "null")))
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
    return list(path_types)
