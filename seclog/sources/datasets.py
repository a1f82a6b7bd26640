"""Read input tables from a data directory containing one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from seclog import schemas

TABLES = {
    "source_events": schemas.SOURCE_EVENTS,
    "stage_files": schemas.STAGE_FILES,
    "landed_events": schemas.LANDING,
    "event_history": schemas.EVENTS,
    "analyst_labels": schemas.ANALYST_LABELS,
    "threat_phrases": schemas.THREAT_PHRASES,
    "ip_watchlist": schemas.IP_WATCHLIST,
    "host_inventory": schemas.HOST_INVENTORY,
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read one table with its declared schema.

    Set ``spread`` before expensive per-row work: a table with fewer partitions than the default
    parallelism is then repartitioned to use all cores. Larger tables are not repartitioned.
    """
    df = spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if spread and df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
