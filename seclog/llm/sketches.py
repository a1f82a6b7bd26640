"""Mergeable quantile sketches stored as rows (DDSketch: Masson, Rim and Lee, VLDB 2019).

A sketch counts non-negative values in geometrically growing buckets, so quantiles are accurate to
within ``RELATIVE_ERROR``. Sketches merge by summing counts, which is lossless and
order-independent. Sketch size depends on the range of the values, not on the row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, log, when

RELATIVE_ERROR = 0.005

_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Sorts below the bucket of any positive double, and its representative value underflows to 0.
_ZERO_BUCKET = -(2**31)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of the non-null values per key, as ``(*keys, bucket, cnt)`` rows."""
    bucket = ceil(log(value_col) / math.log(_GROWTH))
    bucket = when(col(value_col) > 0, bucket).otherwise(_ZERO_BUCKET).alias("bucket")
    non_null = df.where(col(value_col).isNotNull())
    return non_null.groupBy(*keys, bucket).agg(count("*").alias("cnt"))


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, for example to roll up finer groups or combine runs."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("cnt").alias("cnt"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each key's value count as ``cnt`` and one column per named quantile."""
    window = Window.partitionBy(*keys)
    rank = F.sum("cnt").over(window.orderBy("bucket")) / F.sum("cnt").over(window)
    value = 2 * F.pow(lit(_GROWTH), "bucket") / (_GROWTH + 1)
    aggs = [
        F.min(when(col("rank") >= q, value)).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        sketches.withColumn("rank", rank)
        .groupBy(*keys)
        .agg(F.sum("cnt").alias("cnt"), *aggs)
    )
