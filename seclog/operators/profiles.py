"""Profile groups of events across several columns at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, posexplode, when

from seclog.functions.events import is_suspicious
from seclog.operators.ranking import most_frequent


def profile(
    events: DataFrame, keys: Sequence[str], **facets: Column | str
) -> DataFrame:
    """Compute ``events``, ``suspicious``, ``first_seen``, ``last_seen`` and facet stats per group.

    Each facet is a string column and yields two outputs: ``<name>``, its distinct count, and
    ``top_<name>``, its most frequent value. All facet values are counted in one pass, which also
    distributes a large group across all tasks.
    """
    values = posexplode(array(*facets.values())).alias("facet", "value")
    counts = (
        events.select(*keys, "event_ts", "http_status", values)
        .groupBy(*keys, "facet", "value")
        .agg(
            count("*").alias("events"),
            count_if(is_suspicious()).alias("suspicious"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )
    facet_index = col("facet")
    facet_cols = {
        name: when(facet_index == i, col("value")) for i, name in enumerate(facets)
    }
    return counts.groupBy(*keys).agg(
        F.sum(when(facet_index == 0, col("events"))).alias("events"),
        F.sum(when(facet_index == 0, col("suspicious"))).alias("suspicious"),
        *(count(value).alias(name) for name, value in facet_cols.items()),
        *(
            most_frequent(v, col("events")).alias(f"top_{name}")
            for name, v in facet_cols.items()
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
