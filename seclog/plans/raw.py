"""Queries that run directly on the raw JSON in the landing table."""

from pyspark.sql import DataFrame, SparkSession

from seclog.operators import inspection
from seclog.sources.datasets import read_table


def validate_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows, files, reloads and invalid documents."""
    return inspection.landing_totals(
        read_table(spark, data_dir, "landed_events", spread=True)
    )


def raw_sourcetype_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed documents by sourcetype."""
    return inspection.field_distribution(
        read_table(spark, data_dir, "landed_events", spread=True)
    )


def latest_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently ingested documents."""
    return inspection.latest_ingested(read_table(spark, data_dir, "landed_events"))


def query_uncurated_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise zones, tags and hops, which are only available in the raw JSON."""
    return inspection.route_summary(
        read_table(spark, data_dir, "landed_events", spread=True)
    )


def raw_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ingested JSON paths and types with first-seen times, to detect schema drift."""
    return inspection.schema_profile(
        read_table(spark, data_dir, "landed_events", spread=True)
    )


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag by sourcetype."""
    return inspection.ingest_lag(
        read_table(spark, data_dir, "landed_events", spread=True)
    )
