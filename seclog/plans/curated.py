"""Build, clean and maintain the curated tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright

from seclog.functions.events import event_date
from seclog.functions.times import from_micros, to_micros
from seclog.operators import cleaning, curation, merging
from seclog.operators.joins import lookup_join
from seclog.operators.reports import status_counts
from seclog.operators.retention import Archive
from seclog.sources.datasets import read_table
from seclog.sources.folders import materialize, output_folder
from seclog.sources.layers import Layers
from seclog.sources.tables import Table


def _landed_by_midpoint(landed: DataFrame) -> Column:
    """Return a predicate for rows ingested at or before the midpoint of the ``ingest_ts`` range."""
    midpoint = shiftright(
        to_micros(F.min("ingest_ts")) + to_micros(F.max("ingest_ts")), 1
    )
    return col("ingest_ts") <= from_micros(lit(landed.agg(midpoint).first()[0]))


def curate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed 14-column table from the landed documents, and return it."""
    landed = read_table(spark, data_dir, "landed_events", spread=True)
    return curation.replace_curated(landed, Layers.fresh(spark))


def curate_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the rows that convert losslessly, and return the quarantined rows with reasons."""
    landed = read_table(spark, data_dir, "landed_events", spread=True)
    return curation.replace_curated_strictly(landed, Layers.fresh(spark))


def append_new_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate two batches incrementally, rerun with no new data, and count the rows added."""
    landed = read_table(spark, data_dir, "landed_events", spread=True)
    layers = Layers.fresh(spark, variant=False)
    is_first_batch = _landed_by_midpoint(landed)

    def curate_and_aggregate() -> DataFrame:
        by_date = curation.append_new_loads(layers).groupBy(event_date())
        totals = by_date.agg(
            count("*").alias("events"), F.sum("bytes_out").alias("bytes_out")
        )
        return materialize(totals)

    layers.landing().append(landed.where(is_first_batch), "earlier-loads")
    first_totals = curate_and_aggregate()
    layers.landing().append(landed.where(~is_first_batch), "later-loads")
    second_totals = curate_and_aggregate()
    daily = curate_and_aggregate()
    for name, totals in (("first_run", first_totals), ("both_runs", second_totals)):
        counts = totals.select("event_date", col("events").alias(name))
        daily = lookup_join(daily, counts, ["event_date"]).fillna(0, name)
    second_run = (col("both_runs") - col("first_run")).alias("second_run")
    return daily.select("event_date", "first_run", second_run, "events", "bytes_out")


def merge_reloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two batches of loads in ingestion order, keeping each file's latest version."""
    landed = read_table(spark, data_dir, "landed_events")
    target = merging.current_landing(spark, output_folder(spark, "current-landing"))
    is_first_batch = _landed_by_midpoint(landed)
    merging.merge_loads(target, landed.where(is_first_batch))
    merging.merge_loads(target, landed.where(~is_first_batch))
    return target.read().select("filename", "row_number", "ingest_ts", "raw")


def merge_late_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the historical hourly trend, then merge in counts from newly landed events."""
    trend = Table(spark, output_folder(spark, "trend"), merging.STORED_TREND)
    history = read_table(spark, data_dir, "event_history")
    landed = read_table(spark, data_dir, "landed_events", spread=True)
    merging.add_counts(trend, status_counts(history), "history")
    merging.add_counts(trend, status_counts(curation.curate(landed)), "landed")
    return trend.read()


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the history, retain 30 days of events, aggregate the rest, and report both tiers."""
    archive = Archive(spark, output_folder(spark, "archive"))
    archive.add(read_table(spark, data_dir, "event_history"), "history")
    archive.expire(retention_days=30)
    return archive.report()


def curated_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness for each sourcetype."""
    return cleaning.profile_field_quality(
        read_table(spark, data_dir, "event_history", spread=True)
    )


def standardize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the values in the columns that reports group by."""
    events = cleaning.standardize(
        read_table(spark, data_dir, "event_history", spread=True)
    )
    return events.select(
        "event_ts",
        "sourcetype",
        "host",
        "user_name",
        "src_ip",
        "severity",
        "severity_rank",
    )


def drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the history."""
    return cleaning.deduplicate_events(read_table(spark, data_dir, "event_history"))
