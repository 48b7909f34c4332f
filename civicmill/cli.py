"""Command-line interface. Every command exits with 0 on success and 1 on failure."""

import argparse
import logging
import posixpath
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from civicmill.functions.times import UTC_ZONE
from civicmill.jobs import analyses, directory, full_run, gold, silver, updates
from civicmill.jobs.evidence import RawSource, as_raw_source
from civicmill.jobs.layout import LOT_LOOKUP, SILVER, OutputFolder
from civicmill.operators.gates import QualityGateError, enforce_checks
from civicmill.plans.gold import GOLD_TABLES
from civicmill.plans.reports import REPORTS
from civicmill.queries.catalog import QUERIES
from civicmill.session import build_session
from civicmill.settings import (
    DEFAULT_THRESHOLDS,
    HOLDOUT_YEAR,
    SNAPSHOT_AS_OF,
    Thresholds,
)
from civicmill.sources.csv_exports import CsvExports
from civicmill.sources.raw import write_raw_tables
from civicmill.sources.schemas import LOTS, REQUESTS, Dataset
from civicmill.sources.tables import ParquetTable
from civicmill.streaming import daily_demand, latest, repeat_alerts, validation
from civicmill.streaming.feed import read_feed

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100

OPTIONS = {
    "--requests": {"required": True, "help": "the raw service requests"},
    "--lots": {"required": True, "help": "the raw tax lots"},
    "--updates": {"required": True, "help": "Parquet files of request versions"},
    "--silver": {"required": True, "help": "the published Silver table"},
    "--lookup": {"help": "the published lot lookup (default: the one beside Silver)"},
    "--merges": {
        "help": "a saved, and perhaps edited, result of merge_equivalent_categories to count by"
    },
    "--only": {
        "nargs": "+",
        "default": [*analyses.CONTROL_TOTALS],
        "choices": analyses.ANALYSES,
        "metavar": "NAME",
    },
    "--holdout-year": {
        "type": int,
        "default": HOLDOUT_YEAR,
        "help": "the year that the models predict",
    },
    "--time-zone": {
        "default": UTC_ZONE,
        "help": "the zone in which the exports' times and --as-of are written",
    },
    "--gold": {"required": True, "help": "the folder of the published Gold tables"},
    "--output": {
        "required": True,
        "help": "the folder that the tables are published in",
    },
    "--format": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "of the raw requests and lots",
    },
    "--titled-headers": {
        "action": "store_true",
        "help": "CSV headers read 'Created Date', not 'created_date'",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "later times count as future (default: now)",
    },
    "--age-in-year": {
        "type": int,
        "default": DEFAULT_THRESHOLDS.age_in_year,
        "help": "the year of building ages",
    },
    "--sample-percent": {
        "type": int,
        "help": "use a repeatable sample of the requests",
    },
    "--may-be-empty": {
        "nargs": "+",
        "default": (),
        "choices": GOLD_TABLES,
        "metavar": "TABLE",
    },
    "--exact": {
        "action": "store_true",
        "help": "fail on any difference, not just on a missing required column",
    },
    "--interval": {
        "help": "keep running, with a micro-batch every so often, such as '5 minutes'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "limit each micro-batch to this many files of the feed",
    },
    "--data": {"required": True, "help": "the folder of the raw tables"},
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
    "query": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "report": {"choices": REPORTS, "metavar": "NAME", "help": "one of: %(choices)s"},
    "statement": {"help": "Spark SQL over the Gold tables, by their names"},
}


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish Silver, its audit tables, Gold and the property directory. Reject CSV files missing a required column."""
    job_args = (
        OutputFolder(spark, args.output),
        _resolve_as_of(args),
        _build_thresholds(args),
        args.time_zone,
    )
    if args.format == "csv":
        full_run.rebuild_from_exports(
            _open_exports(spark, args, REQUESTS),
            _open_exports(spark, args, LOTS),
            *job_args,
        )
    else:
        full_run.rebuild(
            _load_source(spark, args, REQUESTS),
            _load_source(spark, args, LOTS),
            *job_args,
        )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all tables from a snapshot and the updates published after it."""
    sources = (
        _load_source(spark, args, REQUESTS),
        spark.read.parquet(args.updates),
        _load_source(spark, args, LOTS),
    )
    full_run.refresh(
        *sources,
        OutputFolder(spark, args.output),
        _resolve_as_of(args),
        _build_thresholds(args),
        args.time_zone,
    )


def publish_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish Silver, its quarantine and audit tables, and the lot lookup."""
    sources = _load_source(spark, args, REQUESTS), _load_source(spark, args, LOTS)
    silver.publish_silver_with_audit(
        *sources, OutputFolder(spark, args.output), _resolve_as_of(args), args.time_zone
    )


def publish_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the Gold tables from Silver."""
    silver_table = ParquetTable(spark, args.silver)
    output = OutputFolder(spark, args.output)
    category_mapping_df = spark.read.parquet(args.merges) if args.merges else None
    gold.publish_gold(
        silver_table,
        output,
        _build_thresholds(args),
        args.may_be_empty,
        args.sample_percent,
        category_mapping_df,
    )


def publish_directory(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the property directory from the lot lookup and the Gold tables in the output folder."""
    output = OutputFolder(spark, args.output)
    directory.publish_directory(output.table(LOT_LOOKUP), output)


def publish_analyses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish additional analyses and models from Silver."""
    inputs = analyses.load_published_inputs(
        *_open_published_tables(spark, args), _resolve_as_of(args), args.holdout_year
    )
    analyses.publish_analyses(inputs, OutputFolder(spark, args.output), args.only)


def answers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the top-ranked results for each of the five analytical questions."""
    _show(
        gold.answer_questions(OutputFolder(spark, args.gold)).orderBy(
            "question", "place"
        )
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a ranking or rate report from the Gold tables."""
    _show(gold.run_report(OutputFolder(spark, args.gold), args.report))


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of an SQL query over the Gold tables."""
    gold.register_gold_views(OutputFolder(spark, args.gold))
    _show(spark.sql(args.statement))


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a batch of request updates into Silver."""
    updates_df = spark.read.parquet(args.updates)
    lots_df = _read_raw(spark, args, LOTS)
    updates.upsert_silver(
        updates_df, lots_df, OutputFolder(spark, args.output), _resolve_as_of(args)
    )


def refresh_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the property profiles after upserts to Silver."""
    output = OutputFolder(spark, args.output)
    updates.refresh_profiles(output, output, _build_thresholds(args))


def check_headers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the CSV export headers for schema drift."""
    for dataset in (REQUESTS, LOTS):
        exports = _open_exports(spark, args, dataset)
        _show(
            exports.check_drift(dataset.columns, strict=args.exact).orderBy(
                "passed", "file_name"
            )
        )
        exports.check_required(dataset.required, strict=True)


def check_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile request totals in the Gold tables against Silver."""
    _show(
        enforce_checks(
            gold.reconcile_totals(
                ParquetTable(spark, args.silver), OutputFolder(spark, args.gold)
            )
        )
    )


def stream_validation(spark: SparkSession, args: argparse.Namespace) -> None:
    """Route each incoming request update to the accepted or quarantine table."""
    _run_stream(validation.start, spark, args, _read_raw(spark, args, LOTS))


def stream_latest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a table with the latest state of each request."""
    _run_stream(latest.start, spark, args)


def stream_demand(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain request counts by day, borough and complaint type."""
    _run_stream(daily_demand.start, spark, args)


def stream_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Emit alerts for newly recurring problems, using Silver in the output folder as history."""
    history_df = OutputFolder(spark, args.output).table(SILVER).read()
    _run_stream(
        repeat_alerts.start, spark, args, history_df, _read_raw(spark, args, LOTS)
    )


def convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert CSV exports to a new folder of raw tables for the predefined queries."""
    requests_df, lots_df = (
        _open_validated_exports(spark, args, dataset).read_complete(dataset)
        for dataset in (REQUESTS, LOTS)
    )
    write_raw_tables(requests_df, lots_df, args.data)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of raw tables, or an analysis on the published Silver table."""
    if args.data:
        result_df = QUERIES[args.query](spark, args.data)
    elif args.query in analyses.ANALYSES:
        result_df = analyses.ANALYSES[args.query](
            analyses.load_published_inputs(
                *_open_published_tables(spark, args), SNAPSHOT_AS_OF
            )
        )
    else:
        raise QualityGateError(
            f"Only these queries can start from Silver: {', '.join(analyses.ANALYSES)}"
        )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        _show(result_df)


_RAW_LOT_OPTIONS = ("--lots", "--format", "--titled-headers")
_TIME_OPTIONS = ("--as-of", "--time-zone")
_STREAM_OPTIONS = (
    "--updates",
    "--output",
    "--as-of",
    "--interval",
    "--files-per-batch",
)

# Command name -> handler and options. A nested tuple is a required, mutually exclusive group.
COMMANDS = {
    "run": (
        run,
        "--requests",
        *_RAW_LOT_OPTIONS,
        "--output",
        *_TIME_OPTIONS,
        "--age-in-year",
    ),
    "refresh": (
        refresh,
        "--requests",
        "--updates",
        *_RAW_LOT_OPTIONS,
        "--output",
        *_TIME_OPTIONS,
        "--age-in-year",
    ),
    "silver": (
        publish_silver,
        "--requests",
        *_RAW_LOT_OPTIONS,
        "--output",
        *_TIME_OPTIONS,
    ),
    "gold": (
        publish_gold,
        "--silver",
        "--output",
        "--age-in-year",
        "--sample-percent",
        "--may-be-empty",
        "--merges",
    ),
    "directory": (publish_directory, "--output"),
    "analyses": (
        publish_analyses,
        "--silver",
        "--lookup",
        "--output",
        "--as-of",
        "--holdout-year",
        "--only",
    ),
    "answers": (answers, "--gold"),
    "report": (report, "report", "--gold"),
    "sql": (sql, "statement", "--gold"),
    "merge": (merge, "--updates", *_RAW_LOT_OPTIONS, "--output", "--as-of"),
    "refresh-profiles": (refresh_profiles, "--output", "--age-in-year"),
    "check-headers": (
        check_headers,
        "--requests",
        "--lots",
        "--titled-headers",
        "--exact",
    ),
    "check-gold": (check_gold, "--silver", "--gold"),
    "stream-validation": (stream_validation, *_STREAM_OPTIONS, *_RAW_LOT_OPTIONS),
    "stream-latest": (stream_latest, *_STREAM_OPTIONS),
    "stream-demand": (stream_demand, *_STREAM_OPTIONS),
    "stream-alerts": (stream_alerts, *_STREAM_OPTIONS, *_RAW_LOT_OPTIONS),
    "convert": (convert, "--requests", "--lots", "--titled-headers", "--data"),
    "query": (query, "query", ("--data", "--silver"), "--lookup", "--save"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="civicmill", description="Clean and analyse service requests and tax lots."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, *options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options:
            if isinstance(option, str):
                subparser.add_argument(option, **OPTIONS[option])
            else:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for choice in option:
                    exclusive_group.add_argument(choice, help=OPTIONS[choice]["help"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("civicmill").setLevel(logging.INFO)
    try:
        args.action(build_session(f"civicmill {args.command}"), args)
    except QualityGateError as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("The command %s failed.", args.command)
        return 1
    return 0


def _open_exports(
    spark: SparkSession, args: argparse.Namespace, dataset: Dataset
) -> CsvExports:
    return CsvExports(spark, getattr(args, dataset.name), args.titled_headers)


def _open_validated_exports(
    spark: SparkSession, args: argparse.Namespace, dataset: Dataset
) -> CsvExports:
    exports = _open_exports(spark, args, dataset)
    exports.check_required(dataset.required, strict=True)
    return exports


def _load_source(
    spark: SparkSession, args: argparse.Namespace, dataset: Dataset
) -> RawSource:
    if args.format == "parquet":
        return as_raw_source(spark.read.parquet(getattr(args, dataset.name)))
    return full_run.load_exports(_open_validated_exports(spark, args, dataset), dataset)


def _read_raw(
    spark: SparkSession, args: argparse.Namespace, dataset: Dataset
) -> DataFrame:
    return _load_source(spark, args, dataset).rows


def _open_published_tables(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[ParquetTable, ParquetTable]:
    default_lookup_path = posixpath.join(
        posixpath.dirname(args.silver.rstrip("/")), LOT_LOOKUP
    )
    return ParquetTable(spark, args.silver), ParquetTable(
        spark, args.lookup or default_lookup_path
    )


def _resolve_as_of(args: argparse.Namespace) -> datetime:
    as_of = args.as_of or datetime.now(UTC).replace(microsecond=0)
    log.info("Times are judged as of %s.", as_of.isoformat())
    return as_of


def _build_thresholds(args: argparse.Namespace) -> Thresholds:
    return Thresholds(age_in_year=args.age_in_year)


def _run_stream(
    start_query: Callable,
    spark: SparkSession,
    args: argparse.Namespace,
    *static_dfs: DataFrame,
) -> None:
    stream_df = read_feed(spark, args.updates, args.files_per_batch)
    output = OutputFolder(spark, args.output)
    start_query(
        stream_df, *static_dfs, output, args.as_of or "published_at", args.interval
    ).awaitTermination()


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
