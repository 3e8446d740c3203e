"""Register lake tables in the session catalog."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import StructType

from ratelake import files
from ratelake.sources.lake_table import LakeTable


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class TableName:
    """A catalog table identifier. `database_location` applies only when creating the database."""

    database: str
    table: str
    database_location: str | None = None

    def __str__(self) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.table)}"


def register_table(
    table: LakeTable, name: TableName, partitions: Sequence[str] | None = None
) -> None:
    """Create the database and external table if absent, and register the written partitions.

    Pass `partitions` when the written partitions are known, to avoid listing every partition
    directory of an existing table.
    """
    spark = table.spark
    is_new = _create_if_absent(table, name)
    partition_values = table.partitions(None if is_new else partitions)
    if partition_values and (is_new or partitions is None):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    elif partition_values:
        column = _quote_identifier(table.partition)
        specs = " ".join(
            f"PARTITION ({column} = {_quote_literal(v)})" for v in partition_values
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
    spark.catalog.refreshTable(str(name))


def _create_if_absent(table: LakeTable, name: TableName) -> bool:
    spark = table.spark
    location = files.qualify_path(spark, table.path)
    location_clause = (
        f"LOCATION {_quote_literal(name.database_location)}"
        if name.database_location
        else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name.database)} {location_clause}"
    )
    if spark.catalog.tableExists(str(name)):
        _check_location(table, name, location)
        return False
    files.make_dirs(spark, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_columns_ddl(table.schema)}) USING parquet "
        f"PARTITIONED BY ({_quote_identifier(table.partition)}) LOCATION {_quote_literal(location)}"
    )
    return True


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{_quote_identifier(c.name)} {c.dataType.simpleString()}" for c in schema
    )


def _check_location(table: LakeTable, name: TableName, location: str) -> None:
    """Raise if the table is not registered at `location`, as readers would miss the new rows."""
    details = table.spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
    location_row = details.filter("col_name = 'Location'").first()
    if (
        location_row is None
        or files.qualify_path(table.spark, location_row.data_type) != location
    ):
        raise ValueError(
            f"{name} already exists and is not the table stored at {location}"
        )
