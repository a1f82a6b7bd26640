"""Hadoop file system paths and scratch directories on the cluster's shared storage.

The library only deletes data that it created in the same run. Older data that a job overwrites or
drops is archived in a ``_retired`` directory, from which its owner can restore it.
"""

import copy
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from seclog.session import is_local

_scoped_scratch: ContextVar[list["SharedPath"] | None] = ContextVar(
    "scoped_scratch", default=None
)


class SharedPath:
    """A Hadoop path wrapper for file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return self._at(self._path.suffix(f"/{name}"))

    def _at(self, hadoop_path) -> "SharedPath":
        other = copy.copy(self)
        other._path = hadoop_path
        return other

    def resolved(self) -> str:
        """Resolve the path through any mount table. The path must exist."""
        return self._fs.resolvePath(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def new_folder(self, prefix: str) -> "SharedPath":
        """Create a subdirectory with a unique name."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        return folder

    def names(self) -> list[str]:
        """List entry names, excluding those Spark hides. A missing directory has no entries."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to ``target``, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def retire(self, base_dir: "SharedPath | None" = None) -> None:
        """Archive this path in ``_retired`` under ``base_dir``, which defaults to its parent."""
        retired_dir = (base_dir or self._at(self._path.getParent())) / "_retired"
        self.move_to(retired_dir / f"{self._path.getName()}-{uuid.uuid4().hex}")

    def retired_bytes(self, depth: int = 2) -> dict[str, int]:
        """Return the size of each ``_retired`` directory, recursing up to ``depth`` levels."""
        sizes = {}
        if (retired_dir := self / "_retired").exists():
            sizes[str(retired_dir)] = self._fs.getContentSummary(
                retired_dir._path
            ).getLength()
        for name in self.names() if depth else ():
            sizes |= (self / name).retired_bytes(depth - 1)
        return sizes

    def remove(self) -> None:
        """Delete the path recursively. Only use this on data written entirely by this run."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path)

    def write_text(self, text: str, replace: bool = False) -> None:
        """Write a small text file."""
        stream = self._fs.create(self._path, replace)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def try_write_text(self, text: str) -> bool:
        """Create a small text file, or return False if it already exists."""
        try:
            self.write_text(text)
        except Py4JJavaError as error:
            if "Already" not in error.java_exception.getClass().getName():
                raise
            return False
        return True

    def read_text_if_present(self) -> str | None:
        """Read a small text file, or return None if it is missing or deleted concurrently."""
        with _ignore_file_not_found():
            return self.read_text()
        return None

    def age_seconds(self) -> float:
        """Return the seconds since the last modification, or 0 if the file is missing."""
        with _ignore_file_not_found():
            return (
                time.time()
                - self._fs.getFileStatus(self._path).getModificationTime() / 1000
            )
        return 0.0


@contextmanager
def _ignore_file_not_found() -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        if "FileNotFound" not in error.java_exception.getClass().getName():
            raise


def _shared_root(spark: SparkSession) -> SharedPath:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seclog-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, root)


def output_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that outlives the application."""
    return str(_shared_root(spark).new_folder(prefix))


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lazy results may read from.

    It is removed at the end of the enclosing ``scratch_scope``, or else of the application.
    """
    folder = _shared_root(spark).new_folder(prefix)
    if (scope := _scoped_scratch.get()) is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Required for long-running jobs."""
    folders = []
    token = _scoped_scratch.set(folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, to truncate lineage and survive executor loss.

    Unlike a checkpoint, the result supports column pruning and has size statistics, which Spark
    uses to plan broadcast joins. It is read with the DataFrame's own session unless ``spark`` is
    given, which is useful because a stateful stream's session has no adaptive query execution.
    """
    spark = spark or df.sparkSession
    path = scratch_folder(spark, "rows")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
