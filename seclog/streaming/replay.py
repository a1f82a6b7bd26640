"""Replay stored rows or archived files through a streaming job, for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, percentile_approx, rand
from pyspark.sql.streaming import StreamingQuery

from seclog.functions.times import to_micros
from seclog.sources.folders import SharedPath, scratch_folder
from seclog.sources.stage import restore_files

BYTES_PER_BATCH = 256 * 1024**3


def replay_rows(
    rows: DataFrame, start_job: Callable[[DataFrame], StreamingQuery], waves: int = 2
) -> None:
    """Replay ``rows`` as a file stream in ``waves`` rounds, restarting the job for each one.

    Rows are assigned to waves at random, so every wave after the first contains late data.
    """
    spark = rows.sparkSession
    folder = SharedPath(spark, scratch_folder(spark, "replay"))
    pending_path = folder / "waiting"
    source_path = folder / "feed"
    source_path.make_folder()
    rows_with_wave = rows.withColumn("wave", floor(rand(0) * waves))
    rows_with_wave.write.partitionBy("wave").parquet(str(pending_path))
    reader = spark.readStream.schema(rows.schema).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    for index, wave in enumerate(pending_path.names()):
        (pending_path / wave).move_to(source_path / f"wave-{index}")
        start_job(
            reader.parquet(str(source_path), recursiveFileLookup=True)
        ).awaitTermination()


def replay_files(files: DataFrame, stage: str, *steps: Callable[[], object]) -> None:
    """Restore the files oldest first, one wave per step, and call each step after its wave."""
    modified_micros = to_micros("modified_ts")
    quantiles = [(index + 1) / len(steps) for index in range(len(steps))]
    bounds = files.agg(percentile_approx(modified_micros, quantiles)).first()[0] or []
    wave = sum(((modified_micros > bound).cast("int") for bound in bounds[:-1]), lit(0))
    for index, step in enumerate(steps):
        restore_files(files.where(wave == index), stage)
        step()
