"""Command-line interface with one subcommand per job. Exits with status 1 if the job fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from duebook.catalog import describe_queries, get_query_registry
from duebook.defaults import CALENDAR_DATE_RANGE
from duebook.ml.outputs import output_freshness
from duebook.ml.store import ModelStore
from duebook.plans.daily import run_daily
from duebook.plans.ingest import run_ingest, run_merge
from duebook.plans.morning import run_morning_pipeline
from duebook.plans.refresh import load_published_model, refresh_reports
from duebook.plans.scoring import run_scoring
from duebook.plans.training import run_training
from duebook.plans.verification import freshness_checks, run_verification
from duebook.plans.warehouse import build_warehouse, publish_namespace
from duebook.reports.filters import ReportFilter
from duebook.reports.measures import MEASURES, evaluate_measures
from duebook.reports.periods import GRAINS
from duebook.reports.visuals import VISUALS
from duebook.schemas import OPTIONAL_TABLES, PAGES
from duebook.session import build_session
from duebook.sources import Export, Warehouse
from duebook.sources.pages import read_page_files
from duebook.sources.versions import find_superseded_versions

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50

OPTIONS = {
    "--source": {
        "required": True,
        "help": "folder with each input table as <name>.parquet",
    },
    "--warehouse": {"required": True, "help": "folder of the company's warehouse"},
    "--models": {"required": True, "help": "folder of the saved models"},
    "--with-models": {
        "help": "folder of the saved models; without it, a query trains those that it needs"
    },
    "--reports": {"required": True, "help": "folder of the published report snapshots"},
    "--namespace": {
        "required": True,
        "help": "catalog namespace for the tables and views",
    },
    "--as-of": {
        "required": True,
        "type": date.fromisoformat,
        "help": "reporting day, as 2026-06-30",
    },
    "--run-at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "run time in UTC, as 2026-07-15T05:00",
    },
    "--page-files": {
        "help": "read the pages from <folder>/<entity>/*.json instead of the page table"
    },
    "--dates": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
        "help": "selected dates",
    },
    "--statuses": {"nargs": "+", "help": "selected invoice statuses"},
    "--tiers": {"nargs": "+", "help": "selected risk tiers"},
    "--scenario": {"help": "selected forecast scenario"},
    "--calendar": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
        "default": CALENDAR_DATE_RANGE,
    },
    "--on": {
        "type": datetime.fromisoformat,
        "help": "day or time to run for, instead of the query's default",
    },
    "--by": {"nargs": "+", "default": [], "help": "columns to group by"},
    "--grain": {"choices": GRAINS, "default": "all"},
    "--output": {
        "help": f"write the whole result to this new Parquet folder instead of showing {MAX_DISPLAY_ROWS} rows"
    },
    "measures": {"nargs": "*", "metavar": "MEASURE", "help": "default: all sixty"},
    "folder": {"help": "a warehouse, model or report folder"},
    "visual": {"choices": VISUALS},
    "query": {
        "choices": get_query_registry(),
        "metavar": "QUERY",
        "help": "one of the names below",
    },
}
FILTER_OPTIONS = ("--dates", "--statuses", "--tiers", "--scenario")


def build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create a warehouse from the five input tables and publish it in a namespace."""
    source = Export(spark, args.source)
    warehouse = Warehouse(spark, args.warehouse)
    return build_warehouse(
        source, warehouse, args.namespace, args.as_of, OPTIONAL_TABLES
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the landed pages and the current interest rate."""
    pages = read_page_files(spark, args.page_files) if args.page_files else None
    return run_ingest(
        Export(spark, args.source), Warehouse(spark, args.warehouse), args.run_at, pages
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load an incremental extract: upsert its invoices and append its new payments."""
    pages = (
        read_page_files(spark, args.page_files)
        if args.page_files
        else Export(spark, args.source).read(PAGES)
    )
    return run_merge(pages, Warehouse.existing(spark, args.warehouse), args.run_at)


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save the three models, and record the run."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    return run_training(
        warehouse, warehouse, ModelStore(spark, args.models), args.run_at
    )


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the risk, forecast and anomaly tables using the saved models."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    return run_scoring(
        warehouse, warehouse, ModelStore(spark, args.models), args.run_at
    )


def daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest and score, training first if the classifier is missing, and check freshness."""
    warehouse = Warehouse(spark, args.warehouse)
    return run_daily(
        Export(spark, args.source),
        warehouse,
        ModelStore(spark, args.models),
        args.run_at,
    )


def morning(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score, refresh the snapshots and write the data for all report pages."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    return run_morning_pipeline(
        warehouse, ModelStore(spark, args.models), args.reports, args.run_at
    )


def verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the post-load checks and report stale tables."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    return run_verification(warehouse, args.as_of).unionByName(
        freshness_checks(warehouse, args.as_of)
    )


def freshness(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check that the predictions and forecast are current and match the invoices, even after a failed run."""
    return output_freshness(Warehouse(spark, args.warehouse), args.as_of)


def publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register a warehouse in an additional namespace or a new catalog."""
    return publish_namespace(
        Warehouse.existing(spark, args.warehouse), args.namespace, args.as_of
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a consistent set of report snapshots."""
    return refresh_reports(
        Warehouse.existing(spark, args.warehouse),
        args.reports,
        args.as_of,
        args.calendar,
    )


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute one report visual from the published snapshots."""
    return VISUALS[args.visual](
        load_published_model(spark, args.reports, args.as_of),
        _build_report_filter(args),
    )


def measure(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute measures for any grouping, grain and filter from the published snapshots."""
    model = load_published_model(spark, args.reports, args.as_of)
    return evaluate_measures(
        model,
        args.measures or MEASURES,
        args.by,
        args.grain,
        _build_report_filter(args),
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of tables or on a warehouse."""
    query_fn = get_query_registry()[args.query]
    time_kwargs = (
        {"as_of": args.on.date(), "cutoff": args.on.date(), "run_at": args.on}
        if args.on
        else {}
    )
    kwargs = time_kwargs | {"models": args.with_models}
    query_params = inspect.signature(query_fn).parameters
    return query_fn(
        spark,
        args.source,
        **{name: value for name, value in kwargs.items() if name in query_params},
    )


def superseded(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the superseded version folders that can be deleted once running queries have finished."""
    return spark.createDataFrame(
        [(folder,) for folder in find_superseded_versions(spark, args.folder)],
        "folder string",
    )


def _build_report_filter(args: argparse.Namespace) -> ReportFilter:
    return ReportFilter(
        args.dates and tuple(args.dates), args.statuses, args.tiers, args.scenario
    )


COMMANDS: dict[
    Callable[[SparkSession, argparse.Namespace], DataFrame], tuple[str, ...]
] = {
    build: ("--source", "--warehouse", "--namespace", "--as-of"),
    ingest: ("--source", "--warehouse", "--run-at", "--page-files"),
    merge: ("--source", "--warehouse", "--run-at", "--page-files"),
    train: ("--warehouse", "--models", "--run-at"),
    score: ("--warehouse", "--models", "--run-at"),
    daily: ("--source", "--warehouse", "--models", "--run-at"),
    morning: ("--warehouse", "--models", "--reports", "--run-at"),
    verify: ("--warehouse", "--as-of"),
    freshness: ("--warehouse", "--as-of"),
    publish: ("--warehouse", "--namespace", "--as-of"),
    refresh: ("--warehouse", "--reports", "--as-of", "--calendar"),
    report: ("visual", "--reports", "--as-of", *FILTER_OPTIONS),
    measure: ("measures", "--reports", "--as-of", "--by", "--grain", *FILTER_OPTIONS),
    query: ("query", "--source", "--on", "--with-models"),
    superseded: ("folder",),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="duebook", description="Accounts-receivable analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__,
            help=job.__doc__,
            description=job.__doc__,
            epilog=describe_queries() if job is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for option in (*options, "--output"):
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    try:
        result = args.job(build_session(f"duebook-{args.job.__name__}"), args)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
    except Exception:
        log.exception("%s failed", args.job.__name__)
        return 1
    return 0
