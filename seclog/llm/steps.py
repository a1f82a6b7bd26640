"""Materialized intermediate tables for jobs that shuffle a corpus several times.

Tables are written to the cluster's shared storage, so they survive executor loss. A table's shuffle
files are cleaned up as soon as it is written, so a job's peak disk usage is that of its largest
step rather than the sum of all steps.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seclog.session import override_settings
from seclog.sources.folders import SharedPath, scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class MaterializedStep:
    """An intermediate result, materialized by writing ``rows`` to a scratch Parquet table."""

    def __init__(self, rows: DataFrame):
        self._folder = SharedPath(
            rows.sparkSession, scratch_folder(rows.sparkSession, "step")
        )
        self.rows = _write_and_reload(rows, str(self._folder))

    def release(self) -> None:
        """Delete the table. Call this only after all downstream results have been written."""
        self._folder.remove()


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = scratch_folder(spark, "outcome")
    with scratch_scope():
        return _write_and_reload(compute(), path)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with override_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
