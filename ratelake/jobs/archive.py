"""Archive all captured documents so they can be reprocessed after a fix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ratelake.functions.dates import utc_day
from ratelake.sources.lake import ARCHIVE, Lake


def pages_to_archive_items(pages: DataFrame) -> DataFrame:
    """Map pages to the archive schema, using the snapshot date or, if null, the fetch date."""
    archive_cols = {
        "kind": lit("page"),
        "item_id": col("doc_id"),
        "address": col("source_url"),
        "archive_date": coalesce("snapshot_date", utc_day("fetched_at")),
    }
    return pages.withColumns(archive_cols).select(*ARCHIVE.names)


def frames_to_archive_items(frames: DataFrame) -> DataFrame:
    """Map frames and responses to the archive schema, using the fetch date as `archive_date`."""
    archive_cols = {
        "kind": lit("frame"),
        "item_id": col("frame_id"),
        "address": col("url"),
        "archive_date": utc_day("fetched_at"),
    }
    return frames.withColumns(archive_cols).select(*ARCHIVE.names)


def archive_items(items: DataFrame, lake: Lake) -> None:
    """Append items that are not already in the archive."""
    lake.archive.append_new(items, ["kind", "item_id"])


def read_archive_digests(lake: Lake) -> DataFrame:
    """Return each archived item's metadata with the size and SHA-256 of its body."""
    return lake.archive.read().selectExpr(
        "kind",
        "item_id",
        "source",
        "archive_date",
        "fetched_at",
        "bigint(octet_length(body)) AS n_bytes",
        "sha2(body, 256) AS body_sha256",
    )
