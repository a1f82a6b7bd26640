"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the input tables (see ``sources.datasets``). Queries that write files or tables
use a new directory under ``spark.checkpoint.dir``; to persist tables elsewhere, call the operators
with your own paths. The ``sql`` directory contains equivalent queries in DuckDB SQL.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seclog.plans import (
    analytics,
    curated,
    hunting,
    ingest,
    labels,
    raw,
    streams,
    summaries,
)

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            raw,
            curated,
            analytics,
            summaries,
            labels,
            hunting,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
