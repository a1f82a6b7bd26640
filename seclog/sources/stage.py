"""List, read and restore files in the stage, the directory tree where producers drop JSON files."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial
from pathlib import Path
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    max_by,
    replace,
    substr,
    try_url_decode,
    unix_micros,
    url_decode,
    url_encode,
    when,
)

from seclog.functions.times import SECOND, floor_to_multiple, from_micros, to_micros
from seclog.session import default_settings, file_listing_settings
from seclog.sources.folders import SharedPath, materialize
from seclog.sources.mounts import Mount

_LISTING = "path string, modificationTime timestamp, length bigint, content binary"
_TIMES = "filename string, stored_micros bigint, micros bigint, restored_ts timestamp"
_TIMES_FOLDER = "_restored_times"
_GLOB_CHARACTER = r"[\\{}\[\]*?]"

# File extensions that Spark decompresses automatically.
COMPRESSED_NAME = r"(?i:\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd))\z"

# Names that cannot be stored as is: Spark would hide, decompress or reject the file, or the path
# would resolve outside the stage. ``restore_files`` stores these URL-encoded in a reserved folder.
_UNSAFE_NAME = r"(^|/)([_./]|\z)|[:\p{Cntrl}]|\._COPYING_(/|\z)|" + COMPRESSED_NAME
_ESCAPED_PREFIX = "escaped-names/="


def stage_filename(spark: SparkSession, stage: str, file_path: Column) -> Column:
    """Convert Spark's URL-encoded ``file_path`` to a filename relative to the stage."""
    path = url_decode(replace(file_path, lit("+"), lit("%2B")))
    name = substr(path, lit(len(str(SharedPath(spark, stage)).rstrip("/")) + 2))
    unescaped = try_url_decode(substr(name, lit(len(_ESCAPED_PREFIX) + 1)))
    return coalesce(when(name.startswith(_ESCAPED_PREFIX), unescaped), name)


def get_mount(spark: SparkSession, stage: str) -> Mount | None:
    """Return a ``Mount`` that tasks can list and read directly for a ``file:`` stage, else None."""
    folder = SharedPath(spark, stage)
    scheme, _, root = (folder.resolved() if folder.exists() else "").partition(":")
    is_mounted = scheme == "file" and Path(root).is_dir()
    return Mount(str(folder).rstrip("/"), root) if is_mounted else None


def list_files(spark: SparkSession, stage: str) -> DataFrame:
    """Return ``(filename, size_bytes, modified_ts, file_path)`` for every non-empty file.

    The listing is a snapshot taken at call time, and no file is opened. For a mounted stage, the
    executors build and materialize it.
    """
    if mount := get_mount(spark, stage):
        return _describe_files(materialize(mount.list_files(spark)), stage)
    return list_files_on_driver(spark, stage)


def list_files_on_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``list_files``, but use Spark's file index, which is held entirely in driver memory."""
    return _describe_files(
        _select_file_statuses(scan_files(spark, folder, None)), folder
    )


def watch_files(spark: SparkSession, stage: str, files_per_batch: int) -> DataFrame:
    """Stream the ``list_files`` row of every file, regardless of its modification time.

    On a mounted stage, a micro-batch contains all files in the changed folders, so a file may be
    emitted again. Otherwise each file is emitted once, with at most ``files_per_batch`` per batch.
    """
    if mount := get_mount(spark, stage):
        return _describe_files(mount.watch(spark), stage)
    # The file source lists files through the session that defined it for its whole lifetime.
    stream_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in file_listing_settings(spark).items():
        stream_session.conf.set(key, spark.conf.get(key, None) or value)
    files = stream_session.readStream.load(
        stage,
        "binaryFile",
        _LISTING,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=f"{timedelta.max.days}d",
    )
    view = f"staged_files_{uuid.uuid4().hex}"
    _describe_files(_select_file_statuses(files), stage).createGlobalTempView(view)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def scan_files(
    spark: SparkSession, stage: str, file_paths: Sequence[str] | None
) -> DataFrame:
    """Read the binary ``content`` of every file in the stage, or only of ``file_paths`` if given.

    Files are not decompressed. The per-file overhead is much lower than in Spark's text scan.
    """
    with default_settings(spark, file_listing_settings(spark)):
        paths = _escape_glob_paths(stage, file_paths)
        return spark.read.load(paths, "binaryFile", _LISTING, recursiveFileLookup=True)


def scan_records(
    spark: SparkSession, stage: str, file_paths: Sequence[str] | None, separator: str
) -> DataFrame:
    """Like ``scan_files``, but return one ``value`` per text record delimited by ``separator``."""
    with default_settings(spark, file_listing_settings(spark)):
        paths = _escape_glob_paths(stage, file_paths)
        return spark.read.text(paths, lineSep=separator, recursiveFileLookup=True)


def _escape_glob_paths(stage: str, file_paths: Sequence[str] | None) -> list[str]:
    if file_paths is None:
        return [stage]
    return [re.sub(_GLOB_CHARACTER, r"\\\g<0>", unquote(path)) for path in file_paths]


def _describe_files(files: DataFrame, stage: str) -> DataFrame:
    listing = _to_stored_listing(files, stage)
    micros = col("stored_micros")
    if (manifest := SharedPath(files.sparkSession, stage) / _TIMES_FOLDER).exists():
        # A file overwritten after a restore no longer matches the manifest and keeps its own mtime.
        join_keys = ["filename", "stored_micros"]
        mtimes = (
            files.sparkSession.read.schema(_TIMES)
            .parquet(str(manifest))
            .groupBy(join_keys)
        )
        latest = mtimes.agg(max_by("micros", "restored_ts").alias("micros"))
        listing = listing.join(latest, join_keys, "left")
        micros = coalesce("micros", micros)
    modified_ts = from_micros(floor_to_multiple(micros, SECOND)).alias("modified_ts")
    return listing.select("filename", "size_bytes", modified_ts, "file_path")


def _select_file_statuses(scan: DataFrame) -> DataFrame:
    micros = unix_micros("modificationTime").alias("micros")
    return scan.select("_metadata.file_path", "length", micros)


def _to_stored_listing(files: DataFrame, stage: str) -> DataFrame:
    return files.where(col("length") > 0).select(
        stage_filename(files.sparkSession, stage, col("file_path")).alias("filename"),
        col("length").alias("size_bytes"),
        col("micros").alias("stored_micros"),
        "file_path",
    )


def restore_files(files: DataFrame, stage: str, exact_times: bool = False) -> None:
    """Write archived ``(filename, modified_ts, content)`` rows to the stage as files.

    Executors write to a hidden temp file and then rename it, so task retries are idempotent and
    streaming ingestion never sees a partial file. A ``file:`` stage must be a mount shared by all
    executors. On other file systems the modification time is the restore time, unless
    ``exact_times`` is set: the original times then go to a hidden manifest that listings join.
    """
    folder = SharedPath(files.sparkSession, stage)
    folder.make_folder()
    location = folder.resolved()
    is_mounted = location.startswith("file:")
    to_write = files.select(
        _stored_name(col("filename")).alias("name"),
        to_micros("modified_ts").alias("micros"),
        "content",
    )
    to_write.foreachPartition(
        partial(_write_mounted if is_mounted else _write_remote, location)
    )
    if exact_times and not is_mounted:
        stored = _to_stored_listing(
            _select_file_statuses(scan_files(files.sparkSession, stage, None)), stage
        )
        archived = files.select("filename", to_micros("modified_ts").alias("micros"))
        mtimes = stored.select("filename", "stored_micros").join(archived, "filename")
        mtimes = mtimes.withColumn("restored_ts", current_timestamp())
        mtimes.write.mode("append").parquet(str(folder / _TIMES_FOLDER))


def _write_mounted(location: str, files: Iterator[Row]) -> None:
    root = Path(location.removeprefix("file:"))
    if not root.is_dir():
        raise OSError(f"the stage {root} is not a folder that this executor shares")
    for name, micros, content in files:
        temp_path = (root / name).with_name(f".{uuid.uuid4().hex}")
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        temp_path.write_bytes(content.encode())
        os.utime(temp_path, ns=(micros * 1000, micros * 1000))
        temp_path.replace(root / name)


def _write_remote(location: str, files: Iterator[Row]) -> None:
    filesystem, root = fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    for name, _, content in files:
        folder = posixpath.dirname(f"{root}/{name}")
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content.encode())
        filesystem.move(temp_path, f"{root}/{name}")


def _stored_name(filename: Column) -> Column:
    encoded = replace(url_encode(filename), lit("."), lit("%2E"))
    is_unsafe = filename.rlike(_UNSAFE_NAME) | filename.startswith(_ESCAPED_PREFIX)
    return when(is_unsafe, concat(lit(_ESCAPED_PREFIX), encoded)).otherwise(filename)
