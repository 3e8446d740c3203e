"""List and read large directory trees on the executors.

Spark's file sources keep an entry for every file in driver memory. This module instead builds the
listing breadth-first as a DataFrame, and tasks open the files through Arrow.
"""

import os
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, timestamp_millis

from ratelake import files
from ratelake.workspace import materialize, ship_module_with_tasks

ship_module_with_tasks(__name__)

ENTRIES_PER_TASK = 20_000
BYTES_PER_TASK = 128 << 20
BATCH_ENTRIES = 10_000
BATCH_BYTES = 8 << 20

_ENTRY_COLUMNS = "path string, is_file boolean, size bigint, millis bigint"
_FILE_COLUMNS = "path string, size bigint, modified_at timestamp, content binary"


def arrow_uri(spark: SparkSession, root: str) -> str | None:
    """Return the Arrow-compatible URI of directory `root`, or None if Arrow cannot access it."""
    hadoop_fs, hadoop_path = files.get_fs_and_path(
        spark, files.qualify_path(spark, root)
    )
    uri = hadoop_path.toUri().toASCIIString()
    endpoint_keys = (
        "fs.s3a.endpoint",
        f"fs.s3a.bucket.{hadoop_path.toUri().getHost()}.endpoint",
    )
    if not any(map(hadoop_fs.getConf().get, endpoint_keys)):
        uri = uri.replace("s3a://", "s3://", 1)
    try:
        file_system, folder = FileSystem.from_uri(uri)
        return (
            uri
            if file_system.get_file_info(folder).type == FileType.Directory
            else None
        )
    except (pa.ArrowException, OSError):
        return None


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """Recursively list files under `uri` with their relative `path`, `size` and `modified_at`.

    Empty files and hidden entries are skipped, matching Spark's file sources.
    """

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        entry_type = pa.struct(
            {"path": "string", "is_file": "bool", "size": "int64", "millis": "int64"}
        )
        entries = (
            (
                folder + child.base_name,
                child.is_file,
                child.size,
                (child.mtime_ns or 0) // 10**6,
            )
            for batch in batches
            for folder in batch["folder"].to_pylist()
            for child in _iter_directory(file_system, f"{root}/{folder}")
            if (child.size or child.type == FileType.Directory)
            and not _is_hidden(child.base_name)
        )
        while chunk := list(islice(entries, BATCH_ENTRIES)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, entry_type))

    levels = []
    folders = spark.sql("SELECT '' AS folder")
    folder_count = 1
    while folder_count:
        repartitioned = folders.repartition(
            _estimate_num_partitions(spark, folder_count), "folder"
        )
        levels.append(
            materialize(repartitioned.mapInArrow(list_children, _ENTRY_COLUMNS))
        )
        folders = levels[-1].filter("NOT is_file").selectExpr("path || '/' AS folder")
        folder_count = folders.count()
    listing = reduce(DataFrame.union, levels).filter("is_file")
    return listing.select(
        "path", "size", timestamp_millis("millis").alias("modified_at")
    )


def read_files(listing: DataFrame, uri: str) -> DataFrame:
    """Read each file in a `list_files` result fully into a binary `content` column."""

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(batch["path"].to_pylist(), 1):
                with file_system.open_input_file(f"{root}/{path}") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BATCH_BYTES or files_read == len(batch):
                    rows = batch[files_read - len(contents) : files_read]
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, buffered_bytes = [], 0

    file_count, total_bytes = listing.agg(count("*"), F.sum("size")).first()
    repartitioned = listing.repartition(
        _estimate_num_partitions(listing.sparkSession, file_count, total_bytes or 0),
        "path",
    )
    return repartitioned.mapInArrow(read_contents, _FILE_COLUMNS)


def _estimate_num_partitions(spark: SparkSession, entries: int, size: int = 0) -> int:
    cores = spark.sparkContext.defaultParallelism
    return min(
        max(cores, entries // ENTRIES_PER_TASK, size // BYTES_PER_TASK), max(entries, 1)
    )


def _iter_directory(file_system: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield directory entries. Local listings are streamed, since Arrow loads them all at once."""
    if isinstance(file_system, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (file_system.get_file_info(entry.path) for entry in entries)
    else:
        yield from file_system.get_file_info(FileSelector(folder.rstrip("/")))


def _is_hidden(name: str) -> bool:
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith("._COPYING_")
