"""List, watch and read files in a directory that is mounted on every executor.

Spark's file sources collect every file's status on the driver, for each query and each poll of a
watched directory. Here, tasks list and open the files, and the driver tracks only directories.
Paths are relative to ``root``; a directory path ends in a slash, or is empty for the root itself.
"""

import hashlib
import os
import sys
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import islice
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Pickle by value: the process that runs a streaming source may be unable to import this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILES = pa.schema(
    {"file_path": pa.string(), "length": pa.int64(), "micros": pa.int64()}
)
_CONTENTS = pa.schema({"file_path": pa.string(), "content": pa.binary()})
_BATCH_FILES = 10_000
_BATCH_BYTES = 8 * 1024 * 1024
# Changes within this interval of each other may leave a directory's timestamp unchanged.
_MTIME_RESOLUTION_SECONDS = 2


class Mount(NamedTuple):
    """A directory that Spark addresses as ``url`` and that is mounted at ``root`` on every node."""

    url: str
    root: str

    def list_files(self, spark: SparkSession) -> DataFrame:
        """List ``(file_path, length, micros)`` for files visible to Spark, without opening them."""
        sc = spark.sparkContext
        folders = []
        current_level = [""]

        def parallelize_paths(paths: list[str]) -> RDD:
            return sc.parallelize(paths, min(len(paths), sc.defaultParallelism))

        while current_level:
            folders += current_level
            current_level = (
                parallelize_paths(current_level)
                .flatMap(partial(_list_subfolders, self.root))
                .collect()
            )
        files_rdd = parallelize_paths(folders).flatMap(partial(_iter_files, self))
        return spark.createDataFrame(
            files_rdd, from_arrow_schema(_FILES), verifySchema=False
        )

    def watch(self, spark: SparkSession) -> DataFrame:
        """Like ``list_files``, but streaming. Each batch lists all files in changed directories."""
        # Use a unique name: Spark rejects one that another session has registered or that another
        # thread is registering.
        source_cls = type(f"seclog_mount_{uuid.uuid4().hex}", (_MountDataSource,), {})
        spark.dataSource.register(source_cls)
        num_tasks = spark.sparkContext.defaultParallelism
        return spark.readStream.load(
            format=source_cls.name(), tasks=num_tasks, **self._asdict()
        )

    def read(self, files_df: DataFrame) -> DataFrame:
        """Return ``(file_path, content)``, reading each file in the task that holds its row."""
        paths_df = files_df.select("file_path")
        return paths_df.mapInArrow(
            partial(_read_whole_files, self), from_arrow_schema(_CONTENTS)
        )


def _entries(root: str, folder: str) -> Iterator[os.DirEntry]:
    """Yield the entries visible to Spark, or nothing if the directory has been deleted."""
    if not os.path.isdir(root):
        raise OSError(f"{root} is not a folder that this machine shares")
    with suppress(FileNotFoundError), os.scandir(f"{root}/{folder}") as entries:
        for entry in entries:
            name = entry.name
            is_hidden = name.startswith(".") or (
                name.startswith("_") and "=" not in name
            )
            if not is_hidden and not name.endswith("._COPYING_"):
                yield entry


def _list_subfolders(root: str, folder: str) -> list[str]:
    return [
        f"{folder}{entry.name}/" for entry in _entries(root, folder) if entry.is_dir()
    ]


def _iter_files(mount: Mount, folder: str) -> Iterator[tuple[str, int, int]]:
    for entry in _entries(mount.root, folder):
        with suppress(FileNotFoundError):
            if entry.is_file():
                status = entry.stat()
                file_path = quote(
                    f"{mount.url}/{folder}{entry.name}", safe="/:@&=+$,;!*'()"
                )
                yield file_path, status.st_size, status.st_mtime_ns // 1_000_000 * 1000


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def _read_whole_files(
    mount: Mount, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file_path in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        content = Path(
            mount.root + unquote(file_path).removeprefix(mount.url)
        ).read_bytes()
        rows.append((file_path, content))
        buffered_bytes += len(content)
        if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_FILES:
            yield _to_record_batch(rows, _CONTENTS)
            rows, buffered_bytes = [], 0
    if rows:
        yield _to_record_batch(rows, _CONTENTS)


class _MountDataSource(DataSource):
    def schema(self) -> StructType:
        return from_arrow_schema(_FILES)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        mount = Mount(self.options["url"], self.options["root"])
        return _ChangedFolderStreamReader(mount, int(self.options["tasks"]))


class _FolderSnapshot(NamedTuple):
    """A summary of a directory's contents, its ctime, and when that ctime was first observed."""

    digest: str
    subfolders: list[str]
    written: int
    noticed: float
    is_settled: bool


class _ChangedFolderStreamReader(DataSourceStreamReader):
    """A stream reader whose offsets map each directory to a digest of its file names.

    Directories with a stable ctime are not listed again.
    """

    def __init__(self, mount: Mount, tasks: int):
        self._mount = mount
        self._tasks = tasks
        self._looks: dict[str, _FolderSnapshot] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        snapshots, pending = {}, [""]
        while pending:
            folder = pending.pop()
            with suppress(FileNotFoundError):
                snapshots[folder] = self._look_at(folder)
                pending += snapshots[folder].subfolders
        self._looks = snapshots
        return {folder: snapshots[folder].digest for folder in sorted(snapshots)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # A run-once job stops after a retried batch, so that batch must also include newer files.
        digests = [*end.items(), *self.latestOffset().items()]
        changed_folders = sorted(
            {folder for folder, digest in digests if start.get(folder) != digest}
        )
        num_tasks = max(1, min(len(changed_folders), self._tasks))
        return [InputPartition(changed_folders[i::num_tasks]) for i in range(num_tasks)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for folder in partition.value
            for file in _iter_files(self._mount, folder)
        )
        while rows := list(islice(files, _BATCH_FILES)):
            yield _to_record_batch(rows, _FILES)

    def _look_at(self, folder: str) -> _FolderSnapshot:
        # Use the directory's ctime because, unlike mtime, a producer cannot backdate it.
        ctime_ns = os.stat(f"{self._mount.root}/{folder}").st_ctime_ns
        now = time.monotonic()
        previous = self._looks.get(folder)
        first_seen_at = now
        if previous and previous.written == ctime_ns:
            if previous.is_settled:
                return previous
            first_seen_at = previous.noticed
        digest, subfolders = 0, []
        for entry in _entries(self._mount.root, folder):
            if entry.is_dir():
                subfolders.append(f"{folder}{entry.name}/")
            else:
                digest ^= int.from_bytes(
                    hashlib.blake2b(os.fsencode(entry.name)).digest()[:12]
                )
        is_settled = now - first_seen_at > _MTIME_RESOLUTION_SECONDS
        return _FolderSnapshot(
            f"{digest:x}", subfolders, ctime_ns, first_seen_at, is_settled
        )
