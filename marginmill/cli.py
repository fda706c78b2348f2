"""Command-line interface. Every command exits with status 0 on success and 1 on failure."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marginmill.errors import DataError
from marginmill.jobs import checks, views
from marginmill.jobs.database import copy_warehouse
from marginmill.jobs.delivery import check_source_schemas
from marginmill.jobs.exports import export_marts, export_sources
from marginmill.jobs.incremental import IncrementalFact
from marginmill.jobs.landing import LandingZone
from marginmill.jobs.load import load_report, load_warehouse
from marginmill.jobs.refresh import STAGES, RefreshRun
from marginmill.jobs.summary import write_summary
from marginmill.operators.standardize import nullify_missing_markers, normalize_dates
from marginmill.plans.catalog import named_queries
from marginmill.schemas import (
    ALL_SOURCES,
    CUSTOMERS,
    PRODUCTS,
    REGIONS,
    WAREHOUSE_SOURCES,
    Source,
)
from marginmill.session import get_session
from marginmill.sources import csv_files
from marginmill.sources.extracts import Extracts, extract_path, read_extracts
from marginmill.sources.jdbc import DEFAULT_BATCH_SIZE, Database
from marginmill.sources.warehouse import Warehouse
from marginmill.star import Star
from marginmill.streaming.base import read_feed
from marginmill.streaming.daily_sales import DailySales
from marginmill.streaming.feed_quality import FeedQuality
from marginmill.streaming.loss_alerts import LossAlerts
from marginmill.streaming.order_lines import OrderLineUpsert
from marginmill.streaming.unmatched_lines import UnmatchedLines

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100

_STREAM_JOBS = {
    "order-lines": OrderLineUpsert,
    "daily-sales": DailySales,
    "feed-quality": FeedQuality,
    "unmatched-lines": UnmatchedLines,
    "loss-alerts": LossAlerts,
}


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df)


def _source_path(spark: SparkSession, args: Namespace, source: Source) -> str:
    if args.format == "parquet":
        return extract_path(args.sources, source)
    return csv_files.source_path(spark, args.sources, source)


def _load_extracts(spark: SparkSession, args: Namespace) -> Extracts:
    read = read_extracts if args.format == "parquet" else csv_files.read_sources
    extracts = read(spark, args.sources)
    if args.null_text:
        extracts = {
            source: nullify_missing_markers(raw, args.null_text)
            for source, raw in extracts.items()
        }
    if args.any_date_form:
        extracts = {
            source: normalize_dates(raw, source) for source, raw in extracts.items()
        }
    return extracts


def _check_schema(spark: SparkSession, args: Namespace) -> None:
    """Check every file in a delivery for required columns; fails if any are missing."""
    report = check_source_schemas(spark, args.sources, args.format)
    _show(report.orderBy("source_name", "batch_year"))
    if invalid_sources := sorted(
        {row.source_name for row in report.collect() if not row.may_read}
    ):
        raise DataError(f"files of {', '.join(invalid_sources)} lack required columns")


def _load(spark: SparkSession, args: Namespace) -> None:
    """Reload all ten warehouse tables from a delivery."""
    _show(
        load_report(
            load_warehouse(
                spark, _load_extracts(spark, args), args.warehouse, args.strict
            )
        )
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Run the 47 post-load checks; fails unless all of them pass."""
    paths = {source: _source_path(spark, args, source) for source in WAREHOUSE_SOURCES}
    results = checks.validate(Warehouse.current(spark, args.warehouse), paths)
    _show(checks.report(spark, results))
    if failed := checks.failures(results):
        raise DataError(f"{len(failed)} of {len(results)} checks failed")


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Count a warehouse's rows, coverage gaps, dropped order lines and empty orders."""
    _show(checks.audit(Warehouse.current(spark, args.warehouse)))


def _deploy(spark: SparkSession, args: Namespace) -> None:
    """Deploy the six metric views and seven marts to a warehouse so they persist across sessions and loads."""
    _show(
        views.build_view_report(
            spark,
            views.deploy_views(Warehouse.current(spark, args.warehouse), args.database),
        )
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement over a warehouse's tables and views."""
    referenced_views = [name for name in views.VIEWS if name in args.statement.lower()]
    warehouse = Warehouse.current(spark, args.warehouse)
    warehouse.register()
    for name, view in views.get_or_build_views(warehouse, referenced_views).items():
        view.createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.statement), args)


def _export_marts(spark: SparkSession, args: Namespace) -> None:
    """Write the seven marts as CSV and Parquet, with a manifest."""
    _show(
        export_marts(
            spark,
            views.get_or_build_views(
                Warehouse.current(spark, args.warehouse), views.MARTS
            ),
            args.target,
        )
    )


def _export_sources(spark: SparkSession, args: Namespace) -> None:
    """Write a warehouse's five staging tables as CSV sources."""
    export_sources(spark, Warehouse.current(spark, args.warehouse).staging, args.target)


def _export_database(spark: SparkSession, args: Namespace) -> None:
    """Copy a warehouse's ten tables into a relational database."""
    database = Database(
        spark, args.url, batch_size=args.batch_size, connections=args.connections
    )
    _show(copy_warehouse(database, Warehouse.current(spark, args.warehouse)))


def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Write and show the profitability summary of a delivery."""
    for name, section in write_summary(
        spark, Star(_load_extracts(spark, args).get), args.target
    ).items():
        print(name)
        section.show(_MAX_DISPLAY_ROWS, truncate=False, vertical=name == "summary")


def _land(spark: SparkSession, args: Namespace) -> None:
    """Copy the six Parquet extracts unchanged into a landing zone."""
    zone = LandingZone(spark, args.target)
    zone.land(read_extracts(spark, args.extracts, ALL_SOURCES))
    _show(zone.manifest(ALL_SOURCES).orderBy("source_name", "batch_id"))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Land, load, validate, publish and export; reuse a run id to resume an interrupted run."""
    refresh = RefreshRun(
        spark,
        read_extracts(spark, args.extracts),
        args.target,
        args.run_id,
        args.database,
    )
    succeeded = refresh.run(args.stop_after)
    _show(refresh.status())
    if not succeeded:
        raise DataError(f"validation blocked the refresh; see {refresh.report_path}")


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of new and corrected rows into an incrementally maintained fact table."""
    log.info(
        "merged batch %d",
        IncrementalFact(spark, args.target).merge(_load_extracts(spark, args)),
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the Parquet files arriving in <feeds>/orders and <feeds>/order_lines."""
    job_class, lookups = _STREAM_JOBS[args.job], []
    if job_class is DailySales:
        if not args.warehouse:
            raise DataError(
                "daily-sales needs --warehouse for its customers, products and regions"
            )
        lookups = map(
            Warehouse.current(spark, args.warehouse).staged,
            (CUSTOMERS, PRODUCTS, REGIONS),
        )
    job = job_class(spark, args.target, *lookups)
    feeds = {
        source: read_feed(spark, f"{args.feeds}/{source.name}", source)
        for source in job.sources
    }
    job.start(feeds, args.every).awaitTermination()
    _show(job.result())


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of Parquet extracts, or over a loaded warehouse."""
    _write_or_show(named_queries()[args.name](spark, args.extracts), args)


_ARGUMENTS = {
    "sources": {"help": "folder with the five sources"},
    "extracts": {"help": "folder with raw_<source>.parquet"},
    "feeds": {"help": "folder in which the files of the streams arrive"},
    "warehouse": {"help": "folder of the warehouse"},
    "target": {"help": "folder to write to"},
    "url": {"help": "JDBC URL of the database"},
    "run_id": {"help": "name of this run, such as its date"},
    "statement": {"help": "Spark SQL"},
    "job": {"choices": _STREAM_JOBS},
    "name": {
        "choices": named_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--format": {
        "choices": ("csv", "parquet"),
        "default": "csv",
        "help": "format of the sources",
    },
    "--null-text": {
        "action": "append",
        "metavar": "TEXT",
        "help": "read this text, such as NA, as missing",
    },
    "--any-date-form": {
        "action": "store_true",
        "help": "also accept dates such as 31.01.2024",
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse the load for anything worse than an incomplete row",
    },
    "--database": {"help": "also save the views as tables of this catalog database"},
    "--output": {
        "help": "write the result to this new Parquet folder and don't show it"
    },
    "--batch-size": {
        "type": int,
        "default": DEFAULT_BATCH_SIZE,
        "help": "rows per insert",
    },
    "--connections": {
        "type": int,
        "default": Database.connections,
        "help": "connections per table",
    },
    "--stop-after": {"choices": STAGES, "default": STAGES[-1]},
    "--warehouse": {"help": "warehouse with the master data"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every so often, such as '1 minute'",
    },
}

_SOURCE_ARGUMENTS = ("sources", "--format", "--null-text", "--any-date-form")

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str]]
] = {
    "gate": (_check_schema, ("sources", "--format")),
    "load": (_load, (*_SOURCE_ARGUMENTS, "warehouse", "--strict")),
    "validate": (_validate, ("sources", "warehouse", "--format")),
    "audit": (_audit, ("warehouse",)),
    "deploy": (_deploy, ("warehouse", "--database")),
    "sql": (_sql, ("warehouse", "statement", "--output")),
    "export-marts": (_export_marts, ("warehouse", "target")),
    "export-sources": (_export_sources, ("warehouse", "target")),
    "export-database": (
        _export_database,
        ("warehouse", "url", "--batch-size", "--connections"),
    ),
    "summary": (_summarize, (*_SOURCE_ARGUMENTS, "target")),
    "land": (_land, ("extracts", "target")),
    "refresh": (
        _refresh,
        ("extracts", "target", "run_id", "--database", "--stop-after"),
    ),
    "merge": (_merge, (*_SOURCE_ARGUMENTS, "target")),
    "stream": (_stream, ("job", "feeds", "target", "--warehouse", "--every")),
    "query": (_query, ("name", "extracts", "--output")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marginmill", description="Sales and profitability analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("marginmill").setLevel(logging.INFO)
    try:
        args.run(get_session(), args)
    except (DataError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0
