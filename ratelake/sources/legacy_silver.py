"""Reader for legacy silver Parquet files, written by single-node jobs with inconsistent types.

These jobs store an id column as a double whenever it contains a null, and Spark's Parquet reader
cannot read both types with a single schema. Files are therefore grouped by the schema in their
footers, and each group is read and cast separately.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    rint,
    sort_array,
    substring_index,
    when,
)
from pyspark.sql.types import StructField, StructType

from ratelake import files
from ratelake.functions.paths import key_date
from ratelake.schemas import BIGINT, SILVER_RATES, STRING, columns
from ratelake.sources.lake_table import no_rows
from ratelake.sources.landing import relative_path

LEGACY_SILVER = StructType([*SILVER_RATES, *columns(stored_as=STRING)])
FOOTER_READER_THREADS = 16


def read_silver_days(
    spark: SparkSession, root: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Read all sources' silver data into one schema with integer ids, optionally filtered by date.

    Files are in `<source>/<date>/` or `snapshot_date=<date>/` directories, and only those of the
    requested dates are listed. `stored_as` records the product id's type in the row's file. A
    source may be missing for a date, but requesting a date with no files raises an error.
    """
    if dates is None:
        paths = _list_parquet_files(spark, [root])
    else:
        paths_by_date = {
            day: _list_parquet_files(spark, _list_day_folders(spark, root, day))
            for day in dates
        }
        if missing_dates := sorted(
            str(day) for day, day_paths in paths_by_date.items() if not day_paths
        ):
            raise FileNotFoundError(
                f"No silver under {root} for {', '.join(missing_dates)}"
            )
        paths = [path for day_paths in paths_by_date.values() for path in day_paths]
    paths_by_schema = defaultdict(list)
    with ThreadPoolExecutor(FOOTER_READER_THREADS) as pool:
        for path, schema in zip(
            paths, pool.map(partial(files.parquet_schema, spark), paths)
        ):
            paths_by_schema[schema].append(path)
    dfs = (
        _read_parquet_files(spark, root, schema_paths)
        for schema_paths in paths_by_schema.values()
    )
    silver_df = reduce(DataFrame.union, dfs, no_rows(spark, LEGACY_SILVER))
    return silver_df.filter("snapshot_date IS NOT NULL")


def summarize_stored_types(silver_df: DataFrame) -> DataFrame:
    """Summarize the stored id type, row counts and product ids per source and date."""
    return silver_df.groupBy("source", "snapshot_date").agg(
        F.max("stored_as").alias("stored_as"),
        count("*").alias("records"),
        count_if(isnull("product__id")).alias("null_products"),
        sort_array(collect_set("product__id")).alias("product_ids"),
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _list_day_folders(spark: SparkSession, root: str, day: date) -> list[str]:
    patterns = f"*/{day},snapshot_date={day},*/snapshot_date={day}"
    return files.glob_paths(spark, f"{_escape_glob(root)}/{{{patterns}}}")


def _list_parquet_files(spark: SparkSession, folders: Sequence[str]) -> list[str]:
    reader = spark.read.schema(SILVER_RATES)
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    return sorted(
        map(unquote, reader.parquet(*map(_escape_glob, folders)).inputFiles())
    )


def _read_parquet_files(
    spark: SparkSession, root: str, paths: Sequence[str]
) -> DataFrame:
    """Read files that share a schema, deriving a missing source or date column from the path."""
    df = spark.read.parquet(*map(_escape_glob, paths))
    path = relative_path(spark, root)
    float_columns = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    derived_columns = {
        "source": substring_index(path, "/", 1),
        "snapshot_date": key_date(path, "dashed"),
        "stored_as": lit("double" if "product__id" in float_columns else "bigint"),
    }

    def conform_column(field: StructField) -> Column:
        name = field.name
        value = (
            col(name) if name in df.columns else derived_columns.get(name, lit(None))
        )
        if name in float_columns and field.dataType == BIGINT:
            # Fractional or out-of-range values are not valid ids, so they become null.
            value = when((value == rint(value)) & (F.abs(value) < 2.0**63), value)
        return value.cast(field.dataType).alias(name)

    return df.select(*map(conform_column, LEGACY_SILVER))
