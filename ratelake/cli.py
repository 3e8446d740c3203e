"""Run the jobs, streams and reports of a rate lake."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ratelake.jobs import (
    clean,
    gold,
    load_series,
    maintenance,
    marts,
    raw_to_gold,
    scrape,
)
from ratelake.jobs.daily import run_increment
from ratelake.jobs.fx_gold import build_fx_gold
from ratelake.jobs.publish import fetch_source_day, publish_files
from ratelake.jobs.restate import restate_facts
from ratelake.operators.days import filter_by_utc_dates, filter_by_dates
from ratelake.plans.captures import filter_visits_by_dates
from ratelake.plans.delivery import render_source_files
from ratelake.plans.inventory import snapshot_inventory
from ratelake.plans.layouts import QUOTE_FEEDS
from ratelake.queries import currencies, fact_table, ingestion, models, yields
from ratelake.session import build_session
from ratelake.sources.catalog import TableName, register_table
from ratelake.sources.lake import Lake, gold_table, read_silver, silver_table
from ratelake.sources.landing import list_objects, read_landed_csv, read_landed_pages
from ratelake.sources.tables import read_table, read_tables
from ratelake.streaming.deployment import STREAM_BUILDERS, Deployment
from ratelake.streaming.sinks import run_available_now

Args = argparse.Namespace

QUERIES = {
    name: query
    for module in (fact_table, ingestion, yields, currencies, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def _day_text(text: str) -> str:
    return date.fromisoformat(text).isoformat()


OPTIONS = {
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": list(STREAM_BUILDERS), "help": "the table to keep current"},
    "feed": {
        "choices": ["cetes", "fx_daily", "fx_month"],
        "help": "the answers to load",
    },
    "folder": {"help": "root of the files to list"},
    "source": {"help": "the source whose files to fetch"},
    "day": {"type": _day_text, "help": "their yyyy-mm-dd day"},
    "--data": {"required": True, "help": "folder of input tables"},
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--landing": {
        "help": "read loose files under this folder instead of the input table"
    },
    "--scraped": {
        "action": "store_true",
        "help": "read the lake's bronze, not the input table",
    },
    "--silver-path": {"required": True, "help": "folder of silver Parquet"},
    "--gold-path": {
        "required": True,
        "help": "folder of the fact table and its quarantine",
    },
    "--database": {
        "default": "rates",
        "help": "catalog database (default: %(default)s)",
    },
    "--table": {
        "default": "fact_rates",
        "help": "catalog table (default: %(default)s)",
    },
    "--fx-table": {
        "default": "fact_fx_rates",
        "help": "catalog table (default: %(default)s)",
    },
    "--run-day": {
        "type": date.fromisoformat,
        "help": "day to build (default: today in UTC)",
    },
    "--mode": {
        "choices": ["replace", "append"],
        "default": "replace",
        "help": "what a rerun does",
    },
    "--legacy-silver": {
        "action": "store_true",
        "help": "silver lies in <source>/<day>/ folders",
    },
    "--start": {"type": date.fromisoformat, "help": "first day for fx_month"},
    "--end": {"type": date.fromisoformat, "help": "last day for fx_month"},
    "--stages": {
        "nargs": "+",
        "choices": raw_to_gold.STAGES,
        "default": raw_to_gold.STAGES,
    },
    "--days": {"nargs": "+", "type": _day_text, "help": "only these yyyy-mm-dd days"},
    "--progress": {
        "required": True,
        "help": "folder that records this reload's finished days",
    },
    "--max-days": {"type": int, "help": "stop after this many days"},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "--follow": {"help": "silver folder for the gold stream, such as <lake>/silver"},
    "--max-files": {"type": int, "help": "most input files per batch"},
    "--output": {
        "help": "write Parquet to this new folder instead of showing the first rows"
    },
}


def _table_name(args: Args) -> TableName:
    return TableName(args.database, args.table)


def _show_totals(report: DataFrame, group_col: str) -> None:
    totals = count("*").alias("count"), F.sum("records").alias("records")
    report.groupBy(group_col).agg(*totals).orderBy(group_col).show(truncate=False)


def _write_or_show(result: DataFrame, args: Args) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def run_scrape(spark: SparkSession, args: Args) -> None:
    """Extract stored pages of every layout into bronze."""
    if args.landing:
        pages = read_landed_pages(
            spark, args.landing, read_table(spark, args.data, "institutions")
        )
    else:
        pages = read_table(spark, args.data, "page_snapshots")
    lake = Lake(spark, args.lake)
    _show_totals(
        scrape.scrape_yields(filter_by_dates(pages, "snapshot_date", args.days), lake),
        "reason",
    )
    fetched_pages = filter_by_utc_dates(pages, "fetched_at", args.days)
    for feed, layouts in QUOTE_FEEDS.items():
        _show_totals(
            scrape.scrape_quote_pages(fetched_pages, lake, layouts, feed), "reason"
        )


def run_captures(spark: SparkSession, args: Args) -> None:
    """Extract quotes from browser captures into bronze."""
    frames = filter_visits_by_dates(
        read_table(spark, args.data, "capture_frames"), args.days
    )
    _show_totals(scrape.scrape_captures(frames, Lake(spark, args.lake)), "reason")


def run_series(spark: SparkSession, args: Args) -> None:
    """Flatten central bank API payloads into bronze."""
    payloads = filter_by_utc_dates(
        read_table(spark, args.data, "series_payloads"), "fetched_at", args.days
    )
    lake = Lake(spark, args.lake)
    if args.feed == "fx_month":
        report = load_series.load_fx_range(payloads, lake, args.start, args.end)
    elif args.feed == "fx_daily":
        report = load_series.load_fx_daily(payloads, lake)
    else:
        report = load_series.load_bills(payloads, lake)
    _show_totals(report.runs, "state")


def run_clean(spark: SparkSession, args: Args) -> None:
    """Conform bronze yield and bill files to silver."""
    if args.landing:
        files = read_landed_csv(spark, args.landing)
    else:
        files = read_table(spark, args.data, "bronze_files")
    lookups = read_tables(spark, args.data, "institutions", "product_rules")
    for job in (clean.clean_yield_files, clean.clean_bill_files):
        _show_totals(
            job(files, *lookups, Lake(spark, args.lake), args.days), "destination"
        )


def run_publish(spark: SparkSession, args: Args) -> None:
    """Publish one bronze file per yield page and bill payload, plus its cleaned silver output."""
    pages = filter_by_dates(
        read_table(spark, args.data, "page_snapshots"), "snapshot_date", args.days
    )
    payloads = filter_by_utc_dates(
        read_table(spark, args.data, "series_payloads"), "fetched_at", args.days
    )
    lookups = read_tables(spark, args.data, "institutions", "product_rules")
    publish_files(
        render_source_files(pages, payloads), *lookups, Lake(spark, args.lake)
    )


def run_fetch(spark: SparkSession, args: Args) -> None:
    """Fetch the files published for one source and day."""
    _write_or_show(
        fetch_source_day(Lake(spark, args.lake), args.source, args.day), args
    )


def run_build_gold(spark: SparkSession, args: Args) -> None:
    """Build and register one date partition of the fact table."""
    run_date = args.run_day or datetime.now(UTC).date()
    facts = gold.build_gold_day(
        spark,
        args.silver_path,
        args.gold_path,
        _table_name(args),
        run_date,
        args.mode,
        args.legacy_silver,
    )
    print(f"{_table_name(args)} holds {facts.count()} facts for {run_date}")


def run_backfill(spark: SparkSession, args: Args) -> None:
    """Backfill and register all date partitions of the fact table."""
    silver = read_silver(spark, args.silver_path)
    table = silver_table(spark, args.silver_path)
    facts = gold.backfill_gold(
        silver, args.gold_path, _table_name(args), table.partitions()
    )
    print(f"{_table_name(args)} holds {facts.count()} facts")


def run_fx_gold(spark: SparkSession, args: Args) -> None:
    """Build and register the exchange rate fact table."""
    table_name = TableName(args.database, args.fx_table)
    facts = build_fx_gold(args.data, Lake(spark, args.lake), table_name, args.days)
    print(f"{table_name} holds {facts.count()} facts")


def run_daily(spark: SparkSession, args: Args) -> None:
    """Incrementally load unprocessed documents into bronze, silver and gold."""
    print(
        f"Processed {run_increment(args.data, Lake(spark, args.lake), _table_name(args))} documents"
    )


def run_restate(spark: SparkSession, args: Args) -> None:
    """Restate facts that the lenient product rules mapped to the wrong product."""
    lake = Lake(spark, args.lake)
    tables = read_tables(
        spark, args.data, "bronze_files", "institutions", "product_rules"
    )
    restate_facts(*tables, lake).groupBy("action").count().show()
    register_table(gold_table(spark, lake.gold_path), _table_name(args))


def run_all_stages(spark: SparkSession, args: Args) -> None:
    """Process yield pages and bill payloads through bronze, silver and gold."""
    raw_to_gold.run_stages(
        args.data, Lake(spark, args.lake), _table_name(args), args.stages, args.days
    )
    print(f"Finished {', '.join(args.stages)} under {args.lake}")


def run_reload(spark: SparkSession, args: Args) -> None:
    """Reload the fact table from silver by date; rerun to resume."""
    silver = read_silver(spark, args.silver_path)
    table = gold_table(spark, args.gold_path)
    days = maintenance.reload_gold(
        silver, table, args.progress, _table_name(args), args.max_days
    )
    print(f"Reloaded {len(days)} days")


def run_compact(spark: SparkSession, args: Args) -> None:
    """Deduplicate the fact table after append-mode reruns."""
    table = gold_table(spark, args.gold_path)
    removed_count = (
        maintenance.compact(table, args.days).agg(F.sum("removed")).first()[0]
    )
    register_table(table, _table_name(args), table.partitions())
    print(f"Removed {removed_count or 0} rows")


def run_marts(spark: SparkSession, args: Args) -> None:
    """Merge silver into the current rates. Without --days, also rebuild the rate history."""
    lake = Lake(spark, args.lake)
    current_rates = marts.current_rates_table(spark, f"{lake.root}/current_rates")
    marts.merge_silver(lake.silver.read(args.days), current_rates).groupBy(
        "action"
    ).count().show()
    if args.days is None:
        facts = gold_table(spark, lake.gold_path).read()
        marts.write_rate_history(facts, f"{lake.root}/rate_history")


def run_quotes(spark: SparkSession, args: Args) -> None:
    """Validate bank quotes and route them to the quote table or quarantine."""
    lake = Lake(spark, args.lake)
    if args.scraped:
        quotes = lake.scraped_bank_quotes(args.days)
    else:
        quotes = filter_by_utc_dates(
            read_table(spark, args.data, "bank_quotes"), "fetched_at", args.days
        )
    labels = read_table(spark, args.data, "currency_labels")
    marts.conform_quotes(quotes, labels, lake).groupBy("verdict").count().show()


def run_stream(spark: SparkSession, args: Args) -> None:
    """Process the input files that have landed since the stream last ran."""
    deployment = Deployment(
        args.data,
        Lake(spark, args.lake),
        _table_name(args),
        args.max_files,
        args.follow,
    )
    writer = deployment.writer(args.stream)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def run_inventory(spark: SparkSession, args: Args) -> None:
    """List the files under a directory with their layer, source, size and snapshot date."""
    _write_or_show(snapshot_inventory(list_objects(spark, args.folder)), args)


def run_query(spark: SparkSession, args: Args) -> None:
    """Execute a report, model or trial job run against the input tables."""
    _write_or_show(QUERIES[args.query](spark, args.data), args)


_PATH_OPTIONS = ("--data", "--lake")
_CATALOG_OPTIONS = ("--database", "--table")
_GOLD_OPTIONS = ("--silver-path", "--gold-path", *_CATALOG_OPTIONS)
COMMANDS: dict[str, tuple[Callable[[SparkSession, Args], None], Sequence[str]]] = {
    "daily": (run_daily, [*_PATH_OPTIONS, *_CATALOG_OPTIONS]),
    "scrape": (run_scrape, [*_PATH_OPTIONS, "--landing", "--days"]),
    "scrape-captures": (run_captures, [*_PATH_OPTIONS, "--days"]),
    "load-series": (run_series, ["feed", *_PATH_OPTIONS, "--start", "--end", "--days"]),
    "clean": (run_clean, [*_PATH_OPTIONS, "--landing", "--days"]),
    "publish": (run_publish, [*_PATH_OPTIONS, "--days"]),
    "fetch": (run_fetch, ["source", "day", "--lake", "--output"]),
    "build-gold": (
        run_build_gold,
        [*_GOLD_OPTIONS, "--run-day", "--mode", "--legacy-silver"],
    ),
    "build-fx-gold": (
        run_fx_gold,
        [*_PATH_OPTIONS, "--database", "--fx-table", "--days"],
    ),
    "backfill": (run_backfill, _GOLD_OPTIONS),
    "raw-to-gold": (
        run_all_stages,
        [*_PATH_OPTIONS, *_CATALOG_OPTIONS, "--stages", "--days"],
    ),
    "reload": (run_reload, [*_GOLD_OPTIONS, "--progress", "--max-days"]),
    "compact": (run_compact, ["--gold-path", *_CATALOG_OPTIONS, "--days"]),
    "restate": (run_restate, [*_PATH_OPTIONS, *_CATALOG_OPTIONS]),
    "marts": (run_marts, ["--lake", "--days"]),
    "conform-quotes": (run_quotes, [*_PATH_OPTIONS, "--scraped", "--days"]),
    "stream": (
        run_stream,
        [
            "stream",
            *_PATH_OPTIONS,
            *_CATALOG_OPTIONS,
            "--follow",
            "--every",
            "--max-files",
        ],
    ),
    "inventory": (run_inventory, ["folder", "--output"]),
    "query": (run_query, ["query", "--data", "--output"]),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="ratelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)
