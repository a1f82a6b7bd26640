"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

_SALT_BUCKETS = 256
_MAX_BROADCAST_ROWS = 500_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on null-safe key equality and an optional condition.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution (AQE)
    splits a skewed key across tasks, but only if the join has its own shuffles: a plain equi-join
    next to an aggregation on the same keys reuses that aggregation's shuffle and is never split.
    Null-safe keys hash differently from grouping keys, which prevents that reuse.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the row limit."""
    return broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is collected on the driver for broadcast.

    Spark estimates size from stored bytes, and filenames compress so well that it would otherwise
    broadcast millions of them.
    """
    return df.hint("merge")


def anti_join(df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in ``excluded_df``, skipping the join if it is empty.

    The empty case is common. AQE would eliminate the join only after shuffling the other side,
    leaving a skewed key in a single task.
    """
    return (
        df if excluded_df.isEmpty() else lookup_join(df, excluded_df, keys, "left_anti")
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Run a left ``lookup_join`` with hot keys salted.

    ``count_col`` in ``lookup_df`` holds the number of rows in ``df`` with each key.

    Use this when the key makes up most of each row: duplicates compress so well that AQE, which
    measures bytes, underestimates the skew. Null keys and keys with over 1/256 of the rows (there
    are fewer than 256 of these) are spread across 256 salt buckets.
    """
    key_fraction = col(count_col) / lookup_df.agg(F.sum(count_col)).scalar()
    hot_key_hashes = (
        lookup_df.where(key_fraction > 1 / _SALT_BUCKETS)
        .select(xxhash64(key))
        .collect()
    )
    is_hot = xxhash64(key).isin([row[0] for row in hot_key_hashes]) | col(key).isNull()
    num_salts = when(is_hot, _SALT_BUCKETS).otherwise(1)
    replicated_df = lookup_df.drop(count_col).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
    return lookup_join(salted_df, replicated_df, [key, "_salt"]).drop("_salt")
