"""The command line: `python -m plantspark <command> ...`."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from plantspark.config import DEFAULT_CONFIG, PlantConfig
from plantspark.incremental import keys, orders, readings, work_orders
from plantspark.jobs import ingest
from plantspark.jobs.assessment import assess_quality
from plantspark.jobs.bundle import KpiBundle, export_tables
from plantspark.jobs.export import export_feeds
from plantspark.jobs.full_run import run_everything
from plantspark.jobs.medallion import run_medallion, served_inventory
from plantspark.jobs.scheduled import LOADED_FILES, ScheduledJob
from plantspark.models import repair_search
from plantspark.queries.catalog import QUERIES
from plantspark.queries.plant import Plant
from plantspark.session import build_session
from plantspark.sources import feeds
from plantspark.sources.csv_feeds import CsvOptions
from plantspark.sources.layers import Lake, Layer
from plantspark.sources.parquet_feeds import read_parquet
from plantspark.sources.scratch import scratch_scope
from plantspark.sources.store import TableStore
from plantspark.streaming import STREAM_JOBS

Arguments = argparse.Namespace

_PATH_ARG_HELP = {
    "raw": "the folder of the raw feeds",
    "landing": "the folder in which files land, with a subfolder <feed name>.csv or .parquet per feed",
    "feeds": "the folder of the Parquet feeds",
    "output": "the folder of the bronze, silver and gold layers",
    "silver": "the folder of the silver tables",
    "gold": "the folder of the gold tables",
    "target": "the folder to export to",
    "lines": "a table of ingest_seq, file_name and raw_text",
    "messages": "a table of message_seq, received_at, topic and payload",
    "delivery": "a table of raw records of one feed",
    "load": "a table of raw sensor readings",
    "updates": "a table of work orders, each with the ingest_seq of its version",
    "extract": "a table of all production orders",
    "inbox": "the folder in which files land, with one subfolder per feed",
    "folder": "the layer to keep the table in",
    "store": "a layer or, for a merged or streamed table, its folder within the layer",
    "index": "the folder of the search index",
}


def _show(df: DataFrame, args: Arguments) -> None:
    df.show(args.rows, truncate=False)


def _read_feed(spark: SparkSession, path: str, feed: feeds.Feed) -> DataFrame:
    """One delivery of a feed. Its files alone cannot tell where it falls in the order of arrival."""
    return feeds.parse_times(
        read_parquet(spark, path, feed, derive_arrival=False).select(*feed.all_columns),
        feed,
    )


def _build_csv_options(args: Arguments) -> CsvOptions:
    return CsvOptions(
        multiline=False if args.single_line else None, missing_text=args.missing_text
    )


def run(spark: SparkSession, args: Arguments) -> None:
    """Refine and score the raw CSV or Parquet feeds, and summarise each line."""
    summary = run_everything(
        spark, args.raw, args.output, args.config, _build_csv_options(args)
    )
    _show(summary.orderBy("line_id"), args)


def refine(spark: SparkSession, args: Arguments) -> None:
    """Build the bronze, silver and gold tables from the raw CSV or Parquet feeds."""
    built = run_medallion(
        spark, args.raw, args.output, args.config, _build_csv_options(args)
    )
    _show(built.inventory(), args)


def status(spark: SparkSession, args: Arguments) -> None:
    """Count the rows of the silver and gold tables that are being served."""
    _show(served_inventory(Lake(spark, args.output)), args)


def update(spark: SparkSession, args: Arguments) -> None:
    """Load the newly delivered CSV and Parquet files, and bring all layers and the quality scores up to date."""
    job = ScheduledJob(
        spark,
        args.landing,
        args.output,
        args.config,
        _build_csv_options(args),
        settle_seconds=args.settle,
    )
    if completed := job.run():
        loaded = job.bronze.read(LOADED_FILES.name)
        _show(
            loaded.filter(loaded.run_no.isin(completed)).orderBy("run_no", "file"), args
        )
    else:
        print("Nothing new.")


def assess(spark: SparkSession, args: Arguments) -> None:
    """Score the saved silver tables, and publish scores, issues and outliers to gold."""
    report = assess_quality(spark, args.silver, args.gold, args.config)
    for table in (
        report.scores,
        report.issues.select("domain", "message"),
        report.outliers,
    ):
        if table is not None:
            _show(table, args)
    print(f"Mean composite score: {report.mean_composite}")


def kpis(spark: SparkSession, args: Arguments) -> None:
    """Export the seven KPI families and the dashboard's tables."""
    bundle = KpiBundle(spark, args.gold, args.silver, args.config)
    export_tables(spark, bundle.families() | bundle.reports(), args.target, args.format)


def export_csv(spark: SparkSession, args: Arguments) -> None:
    """Write the Parquet feeds as raw CSV feeds with a manifest."""
    print(
        json.dumps(
            export_feeds(spark, Plant(spark, args.feeds).raw_tables(), args.raw),
            indent=2,
        )
    )


def ingest_lines(spark: SparkSession, args: Arguments) -> None:
    """Parse a Parquet table of logger lines into bronze."""
    lines = _read_feed(spark, args.lines, feeds.LOGGER_LINES)
    ingest.ingest_logger_lines(lines, Lake(spark, args.output).bronze)


def ingest_messages(spark: SparkSession, args: Arguments) -> None:
    """Parse a Parquet table of gateway messages into bronze."""
    messages = _read_feed(spark, args.messages, feeds.MESSAGES)
    ingest.ingest_messages(messages, Lake(spark, args.output).bronze)


def merge_readings(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet load of readings into silver. A path that was merged before is skipped."""
    store = Lake(spark, args.output).silver.store(readings.READINGS.name)
    readings.apply_load(
        store, _read_feed(spark, args.load, feeds.SENSOR), args.load, args.config
    )


def screen_keys(spark: SparkSession, args: Arguments) -> None:
    """Count the keys of a Parquet delivery that are new, known from earlier ones, or repeated within it."""
    feed = feeds.FEEDS_BY_DOMAIN[args.domain]
    store = Layer(spark, args.folder).store(keys.key_index(feed).name)
    _show(
        keys.screen_load(
            store, _read_feed(spark, args.delivery, feed), feed, args.delivery
        ),
        args,
    )


def merge_work_orders(spark: SparkSession, args: Arguments) -> None:
    """Merge Parquet updates into the silver work orders."""
    store = Lake(spark, args.output).silver.store(work_orders.WORK_ORDERS.name)
    if args.start_from:
        work_orders.save_work_orders(
            store, _read_feed(spark, args.start_from, feeds.MAINTENANCE)
        )
    work_orders.upsert_work_orders(
        store, _read_feed(spark, args.updates, feeds.MAINTENANCE_UPDATES)
    )


def load_orders(spark: SparkSession, args: Arguments) -> None:
    """Keep a full Parquet extract of orders in bronze, and refresh weekly attainment from it."""
    lake = Lake(spark, args.output)
    extract = _read_feed(spark, args.extract, feeds.ERP)
    orders.append_extract(
        lake.bronze.store(orders.HISTORY.name), extract, args.load_no, args.extract
    )
    report = orders.refresh_attainment(
        lake.gold.store(orders.ATTAINMENT.name), extract, args.config
    )
    _show(report.groupBy("change_type").count(), args)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table up to date from the Parquet files that land in an inbox."""
    job = STREAM_JOBS[args.name](Layer(spark, args.folder), args.config)
    job.follow(args.inbox, args.every).awaitTermination()


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the tables of an incremental or streaming job, and list the folders still in use."""
    store = TableStore(spark, args.store)
    store.compact()
    print(*store.folders_in_use(), sep="\n")


def expired(spark: SparkSession, args: Arguments) -> None:
    """List the folders that later runs have superseded, so that a retention policy can remove them."""
    print(*TableStore(spark, args.store).expired_folders(), sep="\n")


def search(spark: SparkSession, args: Arguments) -> None:
    """Find the past repairs that match a description."""
    index = Layer(spark, args.index)
    if args.build_from:
        saved = Layer(spark, args.build_from).require(feeds.MAINTENANCE.domain)
        repair_search.build_index(saved, index)
    _show(repair_search.search(index, args.text, args.rows), args)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of Parquet feeds, with the default plant settings."""
    with scratch_scope(spark):
        result = QUERIES[args.name](spark, args.feeds)
        if args.target:
            export_tables(spark, {args.name: result}, args.target, args.format)
        else:
            _show(result, args)


def _config_file(path: str) -> PlantConfig:
    return PlantConfig(**json.loads(Path(path).read_text("utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "plantspark", description="Manufacturing analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--config",
        type=_config_file,
        default=DEFAULT_CONFIG,
        help="JSON file of plant settings",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *positional: str, menu: Mapping | None = None
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        sub.set_defaults(action=action)
        if menu:
            sub.add_argument("name", choices=menu, metavar="name")
            sub.formatter_class = argparse.RawDescriptionHelpFormatter
            sub.epilog = "\n".join(
                f"{key}: {item.__doc__.splitlines()[0]}" for key, item in menu.items()
            )
        for argument in positional:
            sub.add_argument(argument, help=_PATH_ARG_HELP[argument])
        return sub

    batch_commands = command(run, "raw", "output"), command(refine, "raw", "output")
    updater = command(update, "landing", "output")
    updater.add_argument(
        "--settle",
        type=int,
        default=0,
        help="seconds for which a file must be unchanged to load",
    )
    for sub in (*batch_commands, updater):
        sub.add_argument(
            "--single-line", action="store_true", help="take each line for one record"
        )
        sub.add_argument(
            "--missing-text", nargs="+", default=(), help="texts that mean missing"
        )
    command(status, "output")
    command(assess, "silver", "gold")
    exporter = command(kpis, "gold", "silver", "target")
    runner = command(query, "feeds", menu=QUERIES)
    runner.add_argument(
        "--target", help="a folder to save the result in, instead of printing it"
    )
    for sub in (exporter, runner):
        sub.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    command(export_csv, "feeds", "raw")
    command(ingest_lines, "lines", "output")
    command(ingest_messages, "messages", "output")
    command(merge_readings, "load", "output")
    command(screen_keys, "delivery", "folder").add_argument(
        "--domain", choices=feeds.FEEDS_BY_DOMAIN, required=True
    )
    command(merge_work_orders, "updates", "output").add_argument(
        "--start-from", help="a full Parquet extract to start the table afresh from"
    )
    command(load_orders, "extract", "output").add_argument(
        "--load-no", type=int, required=True
    )
    command(stream, "inbox", "folder", menu=STREAM_JOBS).add_argument(
        "--every",
        help='an interval such as "30 seconds"; without it, stop when caught up',
    )
    command(compact, "store")
    command(expired, "store")
    finder = command(search, "index")
    finder.add_argument("text", help="a description of the problem")
    finder.add_argument(
        "--build-from", help="a silver folder whose work orders to index first"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.action is query and args.config is not DEFAULT_CONFIG:
        parser.error(
            "query uses the default settings; for figures under --config, use run and then kpis"
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    args.action(build_session(args.master), args)
