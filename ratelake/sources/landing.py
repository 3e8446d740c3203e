"""Readers for raw files that capture tools and scrapers write to landing directories.

Empty files and names that start with `_` or `.` are skipped. Executors list and read the files.
Only streaming reads, and file systems that Arrow cannot open, use Spark's built-in file source,
which holds the whole listing in driver memory.
"""

import gzip
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    get,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from ratelake import files
from ratelake.functions.paths import key_date, key_source
from ratelake.operators.balance import coalesce_small_files
from ratelake.schemas import BRONZE_FILES, PAGE_SNAPSHOTS
from ratelake.sources.file_tree import arrow_uri, list_files, read_files
from ratelake.workspace import ship_module_with_tasks

ship_module_with_tasks(__name__)

_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"
_SCHEME_AND_HOST = r"\A[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?"


def relative_path(spark: SparkSession, root: str) -> Column:
    """Return the path of each row's input file, relative to `root`."""
    _, root_path = files.get_fs_and_path(spark, files.qualify_path(spark, root))
    prefix = root_path.toUri().getPath().rstrip("/") + "/"
    encoded_path = regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(decoded_path, lit(len(prefix) + 1))


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List the files under a lake's root as the `lake_objects` table, without opening them."""
    uri = arrow_uri(spark, root)
    listing = list_files(spark, uri) if uri else _scan_binary_files(spark, root)
    prefix = regexp_extract("path", r"\A(?:html/|silver/)?(?:[^/]+/)?", 0)
    return listing.select("path", prefix.alias("prefix"), "size", "modified_at")


def _scan_binary_files(
    spark: SparkSession, root: str, name_pattern: str = "*", streaming: bool = False
) -> DataFrame:
    reader = (spark.readStream if streaming else spark.read).format("binaryFile")
    files_df = reader.schema(_FILE_COLUMNS).load(
        root, recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    return files_df.select(
        relative_path(spark, root).alias("path"),
        col("length").alias("size"),
        col("modificationTime").alias("modified_at"),
        "content",
    )


def _read_file_contents(
    spark: SparkSession, root: str, name_pattern: str, streaming: bool
) -> DataFrame:
    uri = None if streaming else arrow_uri(spark, root)
    if uri is None:
        return coalesce_small_files(
            _scan_binary_files(spark, root, name_pattern, streaming)
        )
    matches_pattern = substring_index("path", "/", -1).rlike(
        files.glob_to_regex(spark, name_pattern)
    )
    return read_files(list_files(spark, uri).filter(matches_pattern), uri)


def read_snapshots(
    spark: SparkSession, root: str, name_pattern: str = "*", streaming: bool = False
) -> DataFrame:
    """Recursively read each UTF-8 file under `root` as one row, decompressing `.gz` files.

    Returns `path`, `source`, `snapshot_date`, `packed`, `modified_at` and `body`, for paths such
    as `html/<source>/<date>/<name>`. Invalid UTF-8 bytes become replacement characters. A corrupt
    gzip file yields a null body, whereas Spark's text source would fail the whole job.
    """
    is_gzipped = col("path").endswith(".gz")
    content = col("content")
    gunzip_udf = arrow_udf(_gunzip, BinaryType())
    decompressed = when(is_gzipped, gunzip_udf(when(is_gzipped, content))).otherwise(
        content
    )
    return _read_file_contents(spark, root, name_pattern, streaming).select(
        "path",
        get(split("path", "/"), 1).alias("source"),
        key_date("path", "dashed").alias("snapshot_date"),
        is_gzipped.alias("packed"),
        "modified_at",
        make_valid_utf8(decompressed.cast("string")).alias("body"),
    )


def _gunzip(archives: pa.Array) -> pa.Array:
    def try_decompress(archive: bytes | None) -> bytes | None:
        try:
            return archive and gzip.decompress(archive)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            return None

    return pa.array(map(try_decompress, archives.to_pylist()), archives.type)


def snapshot_digests(snapshots: DataFrame) -> DataFrame:
    """Replace each document's body with its length and SHA-256, for verifying delivered files."""
    return snapshots.drop("modified_at").selectExpr(
        "* EXCEPT (body)",
        "bigint(length(body)) AS n_chars",
        "sha2(body, 256) AS body_sha256",
    )


def read_landed_pages(
    spark: SparkSession, root: str, institutions: DataFrame, streaming: bool = False
) -> DataFrame:
    """Read the landed pages of known sources as the `page_snapshots` table.

    `doc_id` is a hash of the file's path, and `fetched_at` is its modification time.
    """
    return (
        read_snapshots(spark, root, "*.{html,html.gz}", streaming)
        .join(institutions.select("source", "layout", "source_url"), "source")
        .withColumns({"doc_id": xxhash64("path"), "fetched_at": col("modified_at")})
        .select(*PAGE_SNAPSHOTS.names)
    )


def read_landed_csv(
    spark: SparkSession, root: str, streaming: bool = False
) -> DataFrame:
    """Read the CSV files under `<root>/<source>/` as the `bronze_files` table."""
    derived_columns = {
        "file_id": xxhash64("path", "modified_at"),
        "source": key_source("path"),
        "content": col("body"),
    }
    snapshots = read_snapshots(spark, root, "*.csv", streaming)
    return snapshots.withColumns(derived_columns).select(*BRONZE_FILES.names)
