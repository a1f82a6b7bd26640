"""Tables that track loads in a ledger, so jobs can find new data without rescanning rows.

A load is the set of rows ingested from one file at one time. Ledger entries are committed in the
same batch as their rows, so the two stay consistent if a job is interrupted.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from seclog.errors import reconcile_counts
from seclog.functions.events import event_date
from seclog.functions.times import HOUR, floor_to_multiple, to_micros
from seclog.schemas import DATE, EVENTS, LANDING, NUMBER, TEXT, TIME, build_schema
from seclog.sources.folders import SharedPath
from seclog.sources.tables import PartitionDate, Notes, Table

LOAD_KEYS = ["filename", "ingest_ts"]
LINEAGE_COLUMNS = LANDING.names[:-1]
STORED_EVENTS = build_schema(*EVENTS, *LANDING[:-1], event_date=DATE)

_LEDGER = build_schema(
    filename=TEXT, ingest_ts=TIME, rows=NUMBER, batch=TEXT, empty_bytes=NUMBER
)


def count_loads(rows: DataFrame) -> DataFrame:
    """Build ledger entries by counting the rows in each load."""
    return rows.groupBy(LOAD_KEYS).agg(count("*").alias("rows"))


class LoadTable(Table):
    """A table with ``filename`` and ``ingest_ts`` columns and a ledger of its loads."""

    def ledger(self) -> DataFrame:
        """Return ``(filename, ingest_ts, rows, batch)`` for each batch that added or moved a load.

        For a file that was read but contained no documents, ``empty_bytes`` records its size.
        """
        self.recover()
        ledger_dir = self.path / "ledger"
        if not ledger_dir.exists() and self.data.names():
            # The table was written without a ledger, so backfill it with a one-time row count.
            with self.writing():
                if not ledger_dir.exists():
                    existing_df = Table.read(self)
                    self.append(
                        existing_df.limit(0),
                        "first-ledger",
                        lambda _: count_loads(existing_df),
                    )
        paths = [str(ledger_dir)] if ledger_dir.exists() else []
        return self.spark.read.schema(_LEDGER).parquet(*paths, recursiveFileLookup=True)

    def loads(self) -> DataFrame:
        """Return ``(filename, ingest_ts, rows)`` for each non-empty load."""
        return (
            self.ledger()
            .where(col("rows") > 0)
            .groupBy(LOAD_KEYS)
            .agg(F.sum("rows").alias("rows"))
        )

    def _apply(
        self, rows: DataFrame, batch: str, notes: Notes | None, *args, **kwargs
    ) -> None:
        super()._apply(rows, batch, notes or count_loads, *args, **kwargs)


class LandingTable(LoadTable):
    """Raw documents with their lineage columns, stored in one directory per batch."""

    def read_batches(self, batches: Collection[str]) -> DataFrame:
        """Read the rows of the given ledger batches without listing other directories."""
        folders = (self.data / f"batch={batch}" for batch in batches)
        return self._scan(
            self.data, [str(folder) for folder in folders if folder.exists()]
        )

    def merge_files(self, paths: Collection[str], num_files: int) -> None:
        """Compact the given data files or directories into ``num_files`` files.

        The ledger is also compacted and updated with each load's new batch.
        """
        source_df = self.read_files(paths)
        batch = f"merge-{uuid.uuid4().hex}"

        def rebuild_ledger(compacted_df: DataFrame) -> DataFrame:
            reconcile_counts(
                small_files=source_df.count(), merged_files=compacted_df.count()
            )
            moved_loads_df = count_loads(compacted_df).withColumns(
                {"rows": lit(0), "batch": lit(batch)}
            )
            return (
                self.ledger()
                .unionByName(moved_loads_df, allowMissingColumns=True)
                .hint("rebalance")
            )

        sorted_df = source_df.repartition(
            num_files, *LINEAGE_COLUMNS
        ).sortWithinPartitions(*LINEAGE_COLUMNS)
        self._apply(
            sorted_df, batch, rebuild_ledger, [*self._within_table(paths), "ledger"]
        )


class HourlyLandingTable(LandingTable):
    """A writer that restores earlier loads, partitioned by their original ingestion hour."""

    def _write_undivided(self, rows: DataFrame, folder: str) -> None:
        hourly_df = rows.withColumn(
            "hour", floor_to_multiple(to_micros("ingest_ts"), HOUR)
        )
        hourly_df.hint("rebalance", "hour").write.partitionBy("hour").parquet(folder)


class EventTable(LoadTable):
    """Curated events, partitioned by date and stored with their lineage columns if provided."""

    def read(self, dates: Collection[PartitionDate] | None = None) -> DataFrame:
        """Read the 14 event columns. If ``dates`` is given, list and read only those partitions."""
        return super().read(dates).select(EVENTS.names)

    def traced(self, dates: Collection[PartitionDate] | None = None) -> DataFrame:
        """Like ``read``, but prepend each event's source ``filename`` and ``row_number``."""
        return super().read(dates).select("filename", "row_number", *EVENTS.names)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of events as they are appended."""
        reader = self.spark.readStream.schema(EVENTS)
        return reader.parquet(str(self.data), recursiveFileLookup=True)

    def _stage(
        self, rows: DataFrame, data_dir: SharedPath, batch: str
    ) -> dict[str, list[str]]:
        missing_lineage_cols = [
            lit(None).alias(name)
            for name in LINEAGE_COLUMNS
            if name not in rows.columns
        ]
        return super()._stage(
            rows.select("*", *missing_lineage_cols, event_date()), data_dir, batch
        )
