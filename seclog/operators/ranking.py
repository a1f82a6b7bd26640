"""Ranks and running sums that never shuffle a whole table, or all rows of a key, to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from seclog.functions.evaluation import array_literal
from seclog.operators.joins import lookup_join
from seclog.sources.folders import materialize


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit before and after the shuffle, so each task sends at most ``limit`` rows
    per group. This holds for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= limit)


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate to the non-null value with the highest ``count``, taking the smallest on a tie."""
    candidate = struct((-count).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), candidate))["value"]


def add_global_row_number(
    rows: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Prepend ``output_col``, a global 1-based row number in the given order.

    Rows are range-partitioned, sorted and materialized, which pins the sampled partition bounds.
    Each partition is then offset by the row count of the preceding partitions. Tied rows may be
    split across partitions.
    """
    tagged = rows.withColumn("_origin", spark_partition_id())
    sorted_rows = materialize(
        tagged.orderBy(*order, "_origin").select(
            *rows.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_id"),
        )
    )
    # Collects only one row per shuffle partition.
    partition_stats = (
        sorted_rows.groupBy("_range").agg(F.count("*"), F.max("_id")).collect()
    )
    offsets, running_count = [], 0
    for partition_id, row_count, last_id in sorted(partition_stats):
        running_count += row_count
        offsets += [None] * (partition_id - len(offsets)) + [running_count - last_id]
    offset = get(array_literal(offsets, "array<bigint>"), col("_range"))
    return sorted_rows.select((col("_id") + offset).alias(output_col), *rows.columns)


def add_exclusive_prefix_sums(
    rows: DataFrame, keys: Sequence[str], block: str, order: str, **amounts: Column
) -> DataFrame:
    """Add a column per keyword argument that sums it over the key's strictly preceding rows.

    Rows are ordered by ``block`` and then by ``order``, which must be unique within a block. One
    window runs within each block and another over each key's block totals.
    """

    def sum_preceding(
        amount: Column | str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        total = F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0))

    block_keys = [*keys, block]
    totals = rows.groupBy(*block_keys).agg(
        *(F.sum(a).alias(name) for name, a in amounts.items())
    )
    offsets = totals.withColumns(
        {name: sum_preceding(name, keys, block) for name in amounts}
    )
    return lookup_join(rows, offsets, block_keys).withColumns(
        {
            name: col(name) + sum_preceding(amount, block_keys, order)
            for name, amount in amounts.items()
        }
    )
