"""Wire each streaming query to its input tables and output paths in the lake."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ratelake.sources.catalog import TableName
from ratelake.sources.lake import Lake
from ratelake.sources.lake_table import LakeTable
from ratelake.sources.tables import read_table, stream_table, table_path
from ratelake.streaming import ingest, quotes, rates


@dataclass(frozen=True)
class Deployment:
    """Streaming configuration: the input directory, target lake and fact table name.

    The gold stream reads `silver_path` if set (e.g. the lake's silver layer), else the input table.
    """

    data_dir: str
    lake: Lake
    name: TableName
    max_files_per_batch: int | None = None
    silver_path: str | None = None

    def writer(self, stream: str) -> DataStreamWriter:
        """Build the writer for a stream in `STREAM_BUILDERS`, checkpointed under the lake root."""
        return STREAM_BUILDERS[stream](self, f"{self.lake.root}/checkpoints/{stream}")

    def arriving(self, table_name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(
            self.lake.spark, self.data_dir, table_name, self.max_files_per_batch
        )

    def static(self, table_name: str) -> DataFrame:
        """Read a static snapshot of an input table at stream startup."""
        return read_table(self.lake.spark, self.data_dir, table_name)

    def output(
        self, table_factory: Callable[[SparkSession, str], LakeTable], folder: str
    ) -> LakeTable:
        """Return an output table located under the lake's `live` directory."""
        return table_factory(self.lake.spark, f"{self.lake.root}/live/{folder}")


def _build_pages_stream(site: Deployment, checkpoint: str) -> DataStreamWriter:
    path = f"{site.lake.root}/bronze/page_rows"
    return ingest.ingest_new_snapshots(
        site.arriving("page_snapshots"), path, checkpoint
    )


def _build_silver_stream(site: Deployment, checkpoint: str) -> DataStreamWriter:
    lookups = site.static("institutions"), site.static("product_rules")
    return ingest.clean_new_files(
        site.arriving("bronze_files"), *lookups, site.lake, checkpoint
    )


def _build_gold_stream(site: Deployment, checkpoint: str) -> DataStreamWriter:
    path = site.silver_path or table_path(site.data_dir, "silver_rates")
    silver_stream = ingest.stream_silver(
        site.lake.spark, path, site.max_files_per_batch
    )
    return ingest.refresh_gold(
        silver_stream, path, site.lake.gold_path, site.name, checkpoint
    )


def _build_latest_rates_stream(site: Deployment, checkpoint: str) -> DataStreamWriter:
    table = site.output(rates.board_table, "board")
    return rates.track_latest_rates(site.arriving("silver_rates"), table, checkpoint)


def _build_rate_changes_stream(site: Deployment, checkpoint: str) -> DataStreamWriter:
    state = rates.RateMemory.under(site.lake.spark, f"{site.lake.root}/live")
    changes = site.output(rates.changes_table, "changes")
    return rates.track_rate_changes(
        site.arriving("silver_rates"), state, changes, checkpoint
    )


def _build_quotes_stream(site: Deployment, checkpoint: str) -> DataStreamWriter:
    table = site.output(quotes.landed_quotes_table, "quotes")
    return quotes.append_deduplicated_quotes(
        site.arriving("bank_quotes"), table, checkpoint
    )


def _build_candles_stream(site: Deployment, checkpoint: str) -> DataStreamWriter:
    table = site.output(quotes.candles_table, "candles")
    return quotes.track_candles(site.arriving("pair_quotes"), table, checkpoint)


def _build_sessions_stream(site: Deployment, checkpoint: str) -> DataStreamWriter:
    table = site.output(quotes.sessions_table, "sessions")
    return quotes.track_sessions(site.arriving("bank_quotes"), table, checkpoint)


def _build_markups_stream(site: Deployment, checkpoint: str) -> DataStreamWriter:
    quote_streams = site.arriving("bank_quotes"), site.arriving("pair_quotes")
    table = site.output(quotes.market_hours_table, "markups")
    return quotes.track_markups(
        *quote_streams, site.static("currency_labels"), table, checkpoint
    )


STREAM_BUILDERS = {
    "pages": _build_pages_stream,
    "silver": _build_silver_stream,
    "gold": _build_gold_stream,
    "board": _build_latest_rates_stream,
    "changes": _build_rate_changes_stream,
    "quotes": _build_quotes_stream,
    "candles": _build_candles_stream,
    "sessions": _build_sessions_stream,
    "markups": _build_markups_stream,
}
