"""Start streaming queries whose micro-batches are applied to tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seclog.session import default_settings, is_local
from seclog.sources.folders import SharedPath, materialize, scratch_scope
from seclog.sources.tables import Table

# Keep state on disk, checkpoint only each batch's changelog, and use one store per join, not four.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Avoid preallocating megabytes of disk per store and partition, even for very little state.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Avoid a key lookup before each write, which is only needed for the state row count metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, str], None],
    table_path: SharedPath,
    interval: str | None = None,
    name: str | None = None,
    mode: str = "update",
) -> StreamingQuery:
    """Call ``apply_batch(rows, batch_name)`` for every micro-batch; retries reuse the batch name.

    The checkpoint is stored under ``table_path``, the target table's folder, because neither is
    usable without the other. With an ``interval`` such as ``"1 minute"`` the query runs until it is
    stopped. Without one it processes the available data and terminates.
    """

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            apply_batch(rows, f"stream-{batch_id}")

    writer = stream.writeStream.outputMode(mode).foreachBatch(run_batch)
    if name:
        writer = writer.queryName(name)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    spark = stream.sparkSession
    settings = dict(_STATE_STORE)
    if is_local(spark):
        # Each shuffle partition has its own state stores, which AQE cannot coalesce.
        settings["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    with default_settings(spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=str(table_path / "checkpoint")
        )


def start_append_stream(
    table: Table, stream: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each micro-batch of a stateful stream to a table exactly once."""

    def append_batch(rows: DataFrame, batch: str) -> None:
        # Materialize even on a retry: the stream only commits its state when the rows are computed.
        table.append(materialize(rows.select(table.schema.names), table.spark), batch)

    return start(stream, append_batch, table.path, interval, mode="append")
