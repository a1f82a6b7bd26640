"""Plain Parquet tables with exactly-once batch writes.

Parquet has no transactions, so a retried append would duplicate rows and an interrupted overwrite
would lose them. Each batch is therefore staged, recorded in a journal, and then committed by
renaming it into place. If the writer fails mid-commit, the next writer or reader completes the
commit. A lock serializes writers, and any Parquet reader can read a table's ``data`` folder.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from seclog.session import default_settings, file_listing_settings
from seclog.sources.folders import SharedPath
from seclog.sources.locks import WriterLock

PartitionDate = date | None
# Callback that builds ledger entries from a batch's staged rows. It may raise to abort the batch.
Notes = Callable[[DataFrame], DataFrame]

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A table stored under ``path``, optionally partitioned by the date column ``day_column``.

    ``name`` is its catalog name, if any. With a string ``cluster_column``, each file in a partition
    covers one range of that column, so updating a few values rewrites only a few files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_column: str | None = None,
        name: str | None = None,
        cluster_column: str | None = None,
    ):
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.schema = schema
        self.day_column = day_column
        self.name = name
        self.cluster_column = cluster_column
        self.data = self.path / "data"
        self._pending = self.path / "journal/pending"
        self._applied = self.path / "journal/applied"
        self._lock = WriterLock.at(self.path / "journal/writer")
        # Names of the entries this writer created, keyed by table folder.
        self._own_files: dict[str, set[str]] = {}
        if not self.data.exists():
            self.data.make_folder()
            self._own_files["data"] = set()

    def read(self, days: Collection[PartitionDate] | None = None) -> DataFrame:
        """Read the whole table, or only the ``days`` partitions without listing files in others."""
        self.recover()
        if not self.day_column:
            return self._scan(self.data, [str(self.data)])
        selected_days = self.days() if days is None else self.days() & set(days)
        return self._scan(
            self.data, [str(self.path / self._folder(day)) for day in selected_days]
        )

    def read_files(self, file_paths: Collection[str]) -> DataFrame:
        """Read the given data files, with paths encoded as in Spark's ``_metadata.file_path``."""
        return self._scan(self.data, [unquote(path) for path in file_paths])

    def stream(self) -> DataFrame:
        """Read the table as a stream. The table must be append-only."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(str(self.data), recursiveFileLookup=not self.day_column)

    def days(self) -> set[PartitionDate]:
        """Return the table's partition dates."""
        values = (name.partition("=")[2] for name in self.data.names())
        return {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        }

    def days_of(self, rows: DataFrame) -> set[PartitionDate]:
        """Collect the partition dates in ``rows``; at one value per day, the result stays small."""
        return {day for (day,) in rows.select(self.day_column).distinct().collect()}

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the writer lock, so that data read inside the block stays valid until it exits."""
        with self._lock:
            for batch in self._pending.names():
                self._publish(batch)
            yield

    def append(
        self, rows: DataFrame, batch: str, ledger_fn: Notes | None = None
    ) -> None:
        """Append ``rows``, unless a batch with this name has already been applied."""
        self._apply(rows, batch, ledger_fn)

    def rewrite(
        self,
        rows: DataFrame,
        batch: str,
        days: Collection[PartitionDate] = (),
        ledger_fn: Notes | None = None,
    ) -> None:
        """Overwrite data with ``rows``, which may derive from this table, once per batch name.

        An unpartitioned table is replaced entirely. In a partitioned table, the partitions present
        in ``rows`` are overwritten, and any of ``days`` that receive no rows are dropped.
        """
        dropped = [*map(self._folder, days)] if self.day_column else ["ledger"]
        self._apply(rows, batch, ledger_fn, dropped, replaces_written=True)

    def overwrite(self, rows: DataFrame, ledger_fn: Notes | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        with self.writing():
            folders = map(self._folder, self.days()) if self.day_column else ["data"]
            self._apply(
                rows, f"overwrite-{uuid.uuid4().hex}", ledger_fn, [*folders, "ledger"]
            )

    def replace_files(
        self,
        file_paths: Collection[str],
        rows: DataFrame,
        batch: str,
        ledger_fn: Notes | None = None,
    ) -> None:
        """Replace only the given data files with ``rows``, once per batch name."""
        self._apply(rows, batch, ledger_fn, self._within_table(file_paths))

    def has_batch(self, batch: str) -> bool:
        """Recover any interrupted commit, then return whether ``batch`` has been applied."""
        self.recover()
        return (self._applied / batch).exists()

    def batches(self) -> set[str]:
        """Recover any interrupted commit, then return the names of all applied batches."""
        self.recover()
        return set(self._applied.names())

    def recover(self) -> None:
        """Wait for an in-progress commit, or complete it if its writer has stopped."""
        if self._pending.names():
            with self.writing():
                pass

    def _folder(self, day: PartitionDate) -> str:
        return f"data/{self.day_column}={day or _NULL_PARTITION}"

    def _within_table(self, urls: Collection[str]) -> list[str]:
        paths = [unquote(url).removeprefix(f"{self.path}/") for url in urls]
        if not all(
            path.startswith("data/") and ".." not in path.split("/") for path in paths
        ):
            raise ValueError(f"only files under {self.data} can be replaced")
        return paths

    def _scan(self, base_path: SharedPath, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        with default_settings(self.spark, file_listing_settings(self.spark)):
            if not self.day_column:
                return reader.parquet(*paths, recursiveFileLookup=True)
            return (
                reader.option("basePath", str(base_path))
                .parquet(*paths)
                .select(self.schema.names)
            )

    def _apply(
        self,
        rows: DataFrame,
        batch: str,
        ledger_fn: Notes | None,
        dropped: Collection[str] = (),
        replaces_written: bool = False,
    ) -> None:
        if not batch[:1].isalnum() or "/" in batch or ":" in batch:
            raise ValueError(f"a batch name must be a plain file name, not {batch!r}")
        with self.writing():
            if (self._applied / batch).exists():
                return
            staged = (self.path / "journal/staged").new_folder(batch)
            files = self._stage(rows, staged / "data", batch)
            if ledger_fn:
                ledger_entries = ledger_fn(
                    self._scan(staged / "data", [str(staged / "data")])
                )
                if "batch" not in ledger_entries.columns:
                    ledger_entries = ledger_entries.withColumn("batch", lit(batch))
                ledger_entries.write.parquet(f"{staged}/ledger/{batch}")
                files["ledger"] = [batch]
            replaced = [
                folder for folder in files if replaces_written and folder != "ledger"
            ]
            entry = {
                "staged": str(staged),
                "written": [*files],
                "dropped": [*dropped, *replaced],
            }
            (staged / "entry").write_text(json.dumps(entry))
            (staged / "entry").move_to(self._pending / batch)
            self._publish(batch)
            for folder, names in files.items():
                self._own_files.setdefault(folder, set()).update(names)
            staged.remove()

    def _stage(
        self, rows: DataFrame, data_path: SharedPath, batch: str
    ) -> dict[str, list[str]]:
        """Stage ``rows`` in the table's layout and return the entry names in each folder."""
        casts = (
            f"`{c.name}`::{c.dataType.simpleString()} AS `{c.name}`"
            for c in self.schema
        )
        rows = rows.selectExpr(*casts)
        if not self.day_column:
            # Use one subfolder per batch so that an append is atomic for readers.
            self._write_undivided(rows, str(data_path / f"batch={batch}"))
            return {"data": data_path.names()}
        # Both branches write one file for a small partition and split a large one across tasks.
        if self.cluster_column:
            rows = rows.orderBy(self.day_column, self.cluster_column)
        else:
            rows = rows.hint("rebalance", self.day_column)
        rows.write.partitionBy(self.day_column).parquet(str(data_path))
        return {f"data/{day}": (data_path / day).names() for day in data_path.names()}

    def _write_undivided(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)

    def _publish(self, batch: str) -> None:
        entry = json.loads((self._pending / batch).read_text())
        staged = SharedPath(self.spark, entry["staged"])
        dropped = set(entry["dropped"])
        for folder in entry["written"]:
            source = staged / folder
            target = self.path / folder
            if not (names := source.names()):
                continue
            if folder in dropped:
                self._take_out(folder)
            if target.exists():
                for name in names:
                    (source / name).move_to(target / name)
            else:
                source.move_to(target)
        for path in sorted(dropped - set(entry["written"])):
            self._take_out(path)
        self.update_catalog()
        (self._pending / batch).move_to(self._applied / batch)

    def update_catalog(self) -> None:
        """Sync the catalog with the table's current partitions and files."""
        if self.name and self.day_column:
            with default_settings(
                self.spark, {"spark.sql.hive.gatherFastStats": "false"}
            ):
                self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        elif self.name:
            self.spark.catalog.refreshTable(self.name)

    def _take_out(self, path: str) -> None:
        """Delete a file or folder if this writer created all of it; otherwise retire it."""
        target, (folder, _, name) = self.path / path, path.rpartition("/")
        if not target.exists():
            return
        own_siblings = self._own_files.get(folder, ())
        own_entries = self._own_files.pop(path, None)
        if name in own_siblings or own_entries == set(target.names()):
            target.remove()
        else:
            target.retire(self.path)
