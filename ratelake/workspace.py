"""Helpers for sharing intermediate results between job steps while tolerating executor loss."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ratelake import files


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may leave it unset, because only there does every task see the same
    temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratelake-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path under `parent`, which defaults to the shared directory."""
    return f"{parent or shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a temporary directory path, deleted on success and kept for recovery on failure."""
    scratch_dir = new_folder_path(spark, label, parent)
    yield scratch_dir
    fs, hadoop_path = files.get_fs_and_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to a new shared directory as Parquet and read them back to truncate lineage."""
    spark = rows.sparkSession
    path = path or new_folder_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    One action can use the cores that another leaves idle while committing its files. All actions
    finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ship_module_with_tasks(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
