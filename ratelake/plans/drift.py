"""Detect page layout drift before it breaks extraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros

from ratelake.operators.balance import ensure_min_partitions
from ratelake.operators.sequences import with_previous
from ratelake.operators.slices import Slices
from ratelake.sources.html import select_classes


def page_slices(pages: DataFrame) -> Slices:
    """Slice pages by modification time, then by path to split uploads that share a timestamp."""
    return Slices.of_order(pages, unix_micros("modified_at"), col("path"))


def layout_drift(pages: DataFrame) -> DataFrame:
    """List the pages whose set of CSS classes differs from their source's previous page."""
    documents_df = pages.filter("body != ''").select(
        "doc_id", "source", "modified_at", "path", "body"
    )
    lagged_df = with_previous(
        select_classes(ensure_min_partitions(documents_df)),
        keys=["source"],
        order=["modified_at", "path"],
        columns=["doc_id", "classes"],
        slices=page_slices(pages),
    )
    return lagged_df.filter("classes != previous.classes").selectExpr(
        "doc_id",
        "source",
        "modified_at",
        "previous.doc_id AS previous_doc_id",
        "array_except(classes, previous.classes) AS added",
        "array_except(previous.classes, classes) AS removed",
        "array_size(array_intersect(classes, previous.classes)) AS shared",
    )
