"""Bronze-to-silver jobs. All silver rows for a source and date are replaced by its latest file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ratelake.plans import conform
from ratelake.plans.conform import SOURCE_DAY_KEY
from ratelake.plans.layouts import BILL_LAYOUT_NAME, YIELD_LAYOUT_NAMES
from ratelake.sources.lake import Lake
from ratelake.workspace import cached

Days = Sequence[str] | None


def clean_yield_files(
    files: DataFrame,
    institutions: DataFrame,
    rules: DataFrame,
    lake: Lake,
    days: Days = None,
) -> DataFrame:
    """Conform deposit-yield files to silver and report record counts per source and date."""
    with cached(
        conform.get_latest_files(files, institutions, YIELD_LAYOUT_NAMES, days)
    ) as latest_files:
        return _write_silver(
            latest_files, conform.conform_yield_files(latest_files, rules), lake
        )


def clean_bill_files(
    files: DataFrame,
    institutions: DataFrame,
    rules: DataFrame,
    lake: Lake,
    days: Days = None,
) -> DataFrame:
    """Conform treasury-bill files to silver and report record counts per source and date."""
    with cached(
        conform.get_latest_files(files, institutions, [BILL_LAYOUT_NAME], days)
    ) as latest_files:
        return _write_silver(
            latest_files, conform.conform_bill_files(latest_files, rules), lake
        )


def _write_silver(
    latest_files: DataFrame, silver_df: DataFrame, lake: Lake
) -> DataFrame:
    with cached(silver_df):
        lake.silver.replace_groups(silver_df, latest_files.select(*SOURCE_DAY_KEY))
        report = latest_files.join(
            silver_df.groupBy(*SOURCE_DAY_KEY).count(), list(SOURCE_DAY_KEY), "left"
        ).select(
            *SOURCE_DAY_KEY,
            "file_id",
            col("path").alias("source_file"),
            coalesce("count", lit(0)).alias("records"),
            lake.silver.destination.alias("destination"),
        )
        return lake.write_report("cleaned_files", report)
