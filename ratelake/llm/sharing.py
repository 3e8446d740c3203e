"""Helpers for materializing intermediate DataFrames and caching objects on Python workers."""

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from ratelake.workspace import new_folder_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in shared storage and return a DataFrame that reads it back.

    The output survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_folder_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Any]
) -> Callable[[], Any]:
    """Broadcast `factory` and return a getter that lazily creates one instance per worker.

    The instance is reused across tasks until the worker switches to another job.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Any:
        state = broadcast.value
        if "built" not in state:
            state["built"] = pickle.loads(state["recipe"])()
        return state["built"]

    return get_or_create
