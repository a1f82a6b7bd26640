"""Per-key time series operations, partitioned into time blocks to spread hot keys across tasks.

Timestamps are epoch microseconds. A window partition holds either one key's distinct timestamps
within a block, or one summary row per block of a key. Curated timestamps are whole seconds, so
partition size is bounded by the time range rather than event volume. Results are also exact for
sub-second timestamps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from seclog.functions.times import HOUR, floor_to_multiple

_GAP_BLOCK = 6 * HOUR


def assign_time_blocks(
    df: DataFrame, time_col: str, lookback: int, size: int | None = None
) -> DataFrame:
    """Assign each row a time ``block``, replicating it to the next if that is within ``lookback``.

    ``is_own`` is false for replicated rows. Each block therefore covers the full ``lookback`` of
    its own rows. The block ``size`` must be at least ``lookback``.
    """
    size = size or max(4 * lookback, HOUR)
    own = floor_to_multiple(time_col, size)
    overlap = floor_to_multiple(col(time_col) + lookback, size)
    blocks = when(own == overlap, array(own)).otherwise(array(own, overlap))
    return df.withColumn("block", explode(blocks)).withColumn(
        "is_own", col("block") == own
    )


def cumulative_sum(value_col: str, window: WindowSpec, offset: int) -> Column:
    """Sum ``value_col`` over the rows at least ``offset`` earlier in time than the current row.

    Subtracting two such sums gives a sliding sum in linear time, whereas Spark's built-in sliding
    frame recomputes the whole frame for every row.
    """
    frame = window.rangeBetween(Window.unboundedPreceding, -offset)
    return coalesce(F.sum(value_col).over(frame), lit(0))


def gap_statistics(df: DataFrame, keys: Sequence[str], time_col: Column) -> DataFrame:
    """Compute statistics on the gaps between each key's consecutive distinct timestamps.

    Returns ``events``, the ``first`` and ``last`` time, the number of ``gaps``, the exact sum of
    their ``squares``, and the ``longest_gap`` with its ``gap_start``, the earliest on a tie.
    """

    def squared_gap(start: Column, end: Column) -> Column:
        gap = (end - start).cast("decimal(18,0)")
        return coalesce(gap * gap, lit(0))

    def gap_sort_key(start: Column, end: Column) -> Column:
        sort_key = struct((end - start).alias("length"), (-start).alias("earliness"))
        return when(start.isNotNull(), sort_key)

    timestamps = df.groupBy(*keys, time_col.alias("time")).count()
    timestamps = timestamps.withColumn("block", floor_to_multiple("time", _GAP_BLOCK))
    block_window = Window.partitionBy(*keys, "block").orderBy("time")
    in_block_gap = col("previous"), col("time")
    block_stats = (
        timestamps.withColumn("previous", lag("time").over(block_window))
        .groupBy(*keys, "block")
        .agg(
            F.sum("count").alias("events"),
            count("*").alias("instants"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.sum(squared_gap(*in_block_gap)).alias("squares"),
            F.max(gap_sort_key(*in_block_gap)).alias("longest"),
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("block")
    cross_block_gap = col("previous"), col("first")
    longest = F.max(greatest(col("longest"), gap_sort_key(*cross_block_gap)))
    return (
        block_stats.withColumn("previous", lag("last").over(key_window))
        .groupBy(*keys)
        .agg(
            F.sum("events").alias("events"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            (F.sum("instants") - 1).alias("gaps"),
            F.sum(col("squares") + squared_gap(*cross_block_gap)).alias("squares"),
            longest["length"].alias("longest_gap"),
            (-longest["earliness"]).alias("gap_start"),
        )
    )


def time_slot(time_col: Column | str, max_gap: int) -> Column:
    """Bucket a timestamp into a ``slot`` short enough that no gap within it exceeds ``max_gap``."""
    return floor_to_multiple(time_col, max_gap + 1).alias("slot")


def sessionize_slots(slots: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Group each key's slots into sessions, splitting on inactivity longer than ``max_gap``.

    ``slots`` has one row per key and ``slot``, with the ``first`` and ``last`` time of the activity
    that starts in it. Adds ``run_start``, the start time of each row's session.
    """
    window = Window.partitionBy(*keys).orderBy("slot")
    active_until = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_session_start = active_until.isNull() | (col("first") - active_until > max_gap)
    with_starts = slots.withColumn("run_start", when(is_session_start, col("first")))
    return with_starts.withColumn("run_start", F.max("run_start").over(window))
