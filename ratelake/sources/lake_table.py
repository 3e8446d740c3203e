"""A partitioned, file-based table that supports safe job reruns."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence, Sized
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, struct, xxhash64
from pyspark.sql.types import StructType

from ratelake import files
from ratelake.operators.days import collect_distinct_strings
from ratelake.workspace import cached, materialize, scratch_folder

BYTE_ORDER_MARK = "\ufeff"

# Partitions are specified as string values, or as a DataFrame with the partition column.
Partitions = Iterable[str] | DataFrame


class IncompleteWriteError(RuntimeError):
    """A partition cannot be read, because the job that was replacing it did not finish."""


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the options needed for a lossless write/read round trip."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    header_prefix: str = ""


_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Using a Unicode noncharacter as the null marker lets the reader distinguish a quoted "" from null.
_CSV_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": "true", "nullValue": "\uffff"}

PARQUET = FileFormat("parquet")
ZSTD_PARQUET = FileFormat("parquet", {"compression": "zstd"})
CSV = FileFormat("csv", _CSV_WRITE_OPTIONS, _CSV_READ_OPTIONS)
CSV_WITH_BOM = FileFormat(
    "csv", _CSV_WRITE_OPTIONS, _CSV_READ_OPTIONS, header_prefix=BYTE_ORDER_MARK
)


@dataclass(frozen=True)
class LakeTable:
    """A table under `path`, with one `<partition>=<value>` directory per date or hash bucket.

    The partition column must have low cardinality and no nulls. High-cardinality columns, such as
    the source, belong in `sort_by`, which enables data skipping by file statistics and avoids small
    files. Concurrent writers are not supported.

    Replacing directories is not atomic, so marker files track writes in progress. After a failure,
    reads use the staged copy of an interrupted update and reject partially replaced partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str
    sort_by: Sequence[str] = ()
    file_format: FileFormat = PARQUET

    def partitions(self, candidates: Partitions | None = None) -> list[str]:
        """List the stored partitions, optionally restricted to `candidates`."""
        if isinstance(candidates, Sized) and not candidates:
            return []
        prefix = f"{self.partition}="
        names = files.list_names(self.spark, self.path)
        stored = {
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        }
        stored.update(self.interrupted())
        if candidates is None or not stored:
            return sorted(stored)
        return sorted(stored.intersection(self._values(candidates)))

    def interrupted(self) -> list[str]:
        """List the partitions that an interrupted job may have left incomplete."""
        return self._note("pending", {}).get("partitions", []) + self.unfinished()

    def unfinished(self) -> list[str]:
        """List the partitions that cannot be read until they are replaced again."""
        return self._note("unfinished", [])

    def ever_emptied(self) -> list[str]:
        """List the partitions that have ever been truncated."""
        return files.list_names(self.spark, f"{self.path}/_emptied")

    def folder(self, value: str) -> str:
        """Return the directory of one partition."""
        return f"{self.path}/{self.partition}={value}"

    @property
    def destination(self) -> Column:
        """The partition directory to which a row is written."""
        return concat(lit(self.folder("")), col(self.partition).cast("string"))

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table or selected partitions. A missing table or partition reads as empty."""
        stored = self.partitions(partitions)
        if unfinished := sorted(set(stored).intersection(self.unfinished())):
            raise IncompleteWriteError(
                f"Rerun the job that writes {unfinished} of {self.path}"
            )
        pending = self._note("pending", {})
        if staged_partitions := set(stored).intersection(pending.get("partitions", [])):
            committed_df = self.read(
                [value for value in stored if value not in staged_partitions]
            )
            return committed_df.union(
                self._read_staged(pending["staged"], sorted(staged_partitions))
            )
        if not stored:
            return no_rows(self.spark, self.schema)
        return (
            self.spark.read.format(self.file_format.name)
            .schema(self.schema)
            .options(basePath=self.path, **self.file_format.read_options)
            .load(
                self.path
                if partitions is None
                else [self.folder(value) for value in stored]
            )
            .select(*self.schema.names)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, leaving existing files in place."""
        self.recover()
        self._partitioned_writer(df).mode("append").save(self.path)

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append rows whose key is not yet in the target partitions, using null-safe equality."""
        self.recover()
        stored_keys = self.read(df).select(struct(*key_columns).alias("_stored"))
        self.append(
            df.join(stored_keys, struct(*key_columns) == col("_stored"), "left_anti")
        )

    def replace(self, df: DataFrame, partitions: Partitions) -> None:
        """Overwrite `partitions` with `df`, which must not be read from this table.

        A partition with no rows in `df` is truncated.
        """
        self.recover()
        stored = self.partitions(partitions)
        other_unfinished = [value for value in self.unfinished() if value not in stored]
        self._write_note("unfinished", other_unfinished + stored)
        self._overwrite(df, stored)
        self._write_note("unfinished", other_unfinished)

    def refresh(self, df: DataFrame, partitions: Partitions) -> None:
        """Like `replace`, but skip partitions whose contents are unchanged."""
        self.recover()
        partition_values = self._values(partitions)
        readable = sorted(
            set(self.partitions(partition_values)).difference(self.unfinished())
        )
        if not readable:
            self.replace(df, partition_values)
            return
        with cached(df.to(self.schema)) as incoming_df:
            unchanged = set(readable).difference(self._differing(incoming_df, readable))
            if changed := sorted(set(partition_values) - unchanged):
                self.replace(incoming_df.filter(self._in(changed)), changed)

    def replace_groups(self, df: DataFrame, groups: DataFrame) -> None:
        """Replace the rows of the given groups, such as (source, date), keeping all other rows.

        `groups` holds the grouping columns, which must include the partition column. A group with
        no rows in `df` is deleted. Only partitions that already contain one of the groups are
        rewritten; the others are appended to.
        """
        self.recover()
        key_columns = groups.columns
        overlapping_partitions = []
        if affected_partitions := self.partitions(groups):
            stored_groups = (
                self.read(affected_partitions).select(*key_columns).distinct()
            )
            overlapping_partitions = self._values(
                stored_groups.join(groups, key_columns, "left_semi")
            )
        if overlapping_partitions:
            incoming_df = df.select(*self.schema.names).filter(
                self._in(overlapping_partitions)
            )
            self.update(
                overlapping_partitions,
                lambda stored_df: stored_df.join(
                    groups, key_columns, "left_anti"
                ).unionByName(incoming_df),
            )
        self.append(df.filter(~self._in(overlapping_partitions)))

    def update(
        self,
        partitions: Partitions,
        transform: Callable[[DataFrame], DataFrame],
        once: str | None = None,
    ) -> None:
        """Rewrite `partitions` by applying `transform`. A failure at any point is recoverable.

        For a non-idempotent update, such as incrementing counts, pass an idempotency key as `once`.
        The table records the last applied key, and a retry with that key is a no-op.
        """
        self.recover()
        if once and files.read_text_file(self.spark, f"{self.path}/_applied") == once:
            return
        if not once and not self.partitions():
            self._overwrite(transform(self.read()), stored=[])
            return
        partition_values = self._values(partitions)
        with scratch_folder(
            self.spark, "update", parent=f"{self.path}/_staged"
        ) as staging_dir:
            transform(self.read(partition_values)).to(self.schema).write.parquet(
                staging_dir
            )
            self._write_note(
                "pending",
                {"staged": staging_dir, "partitions": partition_values, "once": once},
            )
            self.recover()

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, once: str | None = None
    ) -> None:
        """Replace the stored rows `old_df` with `new_df` via `update`, in a table of distinct rows.

        Only the partitions in which the two differ are rewritten.
        """
        old_df, new_df = (df.select(*self.schema.names) for df in (old_df, new_df))
        net_counts = self._balance(old_df.withColumn("_sign", lit(-1)), new_df)
        with scratch_folder(self.spark, "exchange") as scratch_dir:
            changes = materialize(net_counts.filter("_sign != 0"), scratch_dir)
            if partitions := self._values(changes):
                self.update(
                    partitions,
                    lambda stored_df: self._balance(changes, stored_df).filter(
                        "_sign > 0"
                    ),
                    once,
                )

    def recover(self) -> None:
        """Commit the pending staged update, if any. Every write calls this first."""
        if pending := self._note("pending", {}):
            staged_df = self._read_staged(pending["staged"], pending["partitions"])
            self._overwrite(staged_df, pending["partitions"])
            if pending["once"]:
                files.write_text_file(
                    self.spark, f"{self.path}/_applied", pending["once"]
                )
            self._write_note("pending", {})

    def _balance(self, signed_df: DataFrame, added_df: DataFrame) -> DataFrame:
        combined_df = signed_df.unionByName(added_df.withColumn("_sign", lit(1)))
        return combined_df.groupBy(*self.schema.names).agg(
            F.sum("_sign").alias("_sign")
        )

    def _differing(self, df: DataFrame, partition_values: Sequence[str]) -> list[str]:
        """List partitions that differ from `df`, using 64-bit hash sums to avoid shuffling rows."""
        # xxhash64 ignores nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(*self.schema.names, *map(isnull, self.schema.names))
        row_hash = row_hash.cast("decimal(28, 0)")
        old_hashes = self.read(partition_values).select(
            self.partition, (-row_hash).alias("_digest")
        )
        new_hashes = df.filter(self._in(partition_values)).select(
            self.partition, row_hash
        )
        checksum_diffs = (
            old_hashes.union(new_hashes)
            .groupBy(self.partition)
            .agg(F.sum("_digest").alias("_digest"))
        )
        return self._values(checksum_diffs.filter("_digest != 0"))

    def _read_staged(
        self, staging_dir: str, partition_values: Sequence[str]
    ) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(staging_dir)
            .filter(self._in(partition_values))
        )

    def _in(self, partition_values: Sequence[str]) -> Column:
        return col(self.partition).cast("string").isin(list(partition_values))

    def _values(self, partitions: Partitions) -> list[str]:
        if isinstance(partitions, DataFrame):
            return collect_distinct_strings(partitions, self.partition)
        return list(partitions)

    def _note(self, name: str, default: list | dict) -> list | dict:
        return (
            json.loads(
                files.read_text_file(self.spark, f"{self.path}/_{name}") or "null"
            )
            or default
        )

    def _write_note(self, name: str, content: list | dict) -> None:
        files.write_text_file(self.spark, f"{self.path}/_{name}", json.dumps(content))

    def _overwrite(self, df: DataFrame, stored: Sequence[str]) -> None:
        """Overwrite the partitions present in `df`, then truncate the rest of `stored`.

        Spark's dynamic partition overwrite skips partitions that receive no rows. These are
        detected by checking whether a file sampled before the write still exists.
        """
        sample_files = {
            value: files.find_any_child(self.spark, self.folder(value))
            for value in stored
        }
        writer = self._partitioned_writer(df).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(self.path)
        for value, sample_file in sample_files.items():
            if sample_file and files.exists(self.spark, sample_file):
                files.write_text_file(self.spark, f"{self.path}/_emptied/{value}")
                empty_df = no_rows(self.spark, self.schema).drop(self.partition)
                self._writer(empty_df).mode("overwrite").save(self.folder(value))

    def _partitioned_writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing merges small partitions into one task and splits large ones across tasks.
        sorted_df = (
            df.select(*self.schema.names)
            .hint("rebalance", self.partition)
            .sortWithinPartitions(self.partition, *self.sort_by)
        )
        return self._writer(sorted_df).partitionBy(self.partition)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if prefix := self.file_format.header_prefix:
            first_column = next(name for name in df.columns if name != self.partition)
            df = df.withColumnRenamed(first_column, prefix + first_column)
        return df.write.format(self.file_format.name).options(
            **self.file_format.write_options
        )


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = (
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    )
    return spark.range(1).select(*null_columns).filter("false")
