"""Unique output paths and table names that isolate query runs from each other."""

import uuid

from pyspark.sql import SparkSession

from ratelake.sources.catalog import TableName
from ratelake.sources.lake import Lake
from ratelake.workspace import new_folder_path


def create_empty_lake(spark: SparkSession) -> Lake:
    """Return an empty lake in the shared folder."""
    return Lake(spark, new_folder_path(spark, "lake"))


def generate_table_name(lake: Lake, table: str = "fact_rates") -> TableName:
    """Return a name for a fact table in a database that does not exist yet."""
    return TableName(f"rates_{uuid.uuid4().hex}", table, f"{lake.root}/database")
