"""Command-line interface for writing the fraud report and running predefined queries and streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.reporting import report_on_exports
from tillwatch.models import classifier
from tillwatch.plans.index import get_all_queries
from tillwatch.schema import FEED_SCHEMA, VERDICT_SCHEMA
from tillwatch.session import build_session
from tillwatch.sources import catalog
from tillwatch.sources.feeds import read_parquet_stream, read_file_path_stream
from tillwatch.sources.storage import write_tables
from tillwatch.streaming.cards import CardSessions, CardTestingAlerts, VelocityAlerts
from tillwatch.streaming.ingest import CleanIngest, CsvIngest
from tillwatch.streaming.rates import CategoryRiskAggregator, HourlyStateRateAggregator
from tillwatch.streaming.scoring import FraudScorer
from tillwatch.streaming.verdicts import TransactionLabelJoiner

log = logging.getLogger("tillwatch")

_FORMATS = ("parquet", "csv", "json", "orc")
_DISPLAY_TABLES = (
    "overview",
    "category_risk_table",
    "amount_summary",
    "state_ranking",
    "hourly_report",
    "key_findings",
)
_MAX_DISPLAY_ROWS = 30
_STREAM_JOBS = {
    "csv_ingest": CsvIngest,
    "clean_ingest": CleanIngest,
    "category_risk": CategoryRiskAggregator,
    "hourly_state_rates": HourlyStateRateAggregator,
    "velocity_alerts": VelocityAlerts,
    "card_sessions": CardSessions,
    "card_testing_alerts": CardTestingAlerts,
    "label_match": TransactionLabelJoiner,
    "fraud_scoring": FraudScorer,
}


def _run_report(args: argparse.Namespace) -> None:
    tables = report_on_exports(
        build_session(), args.input, args.output, args.sample_fraction, args.format
    )
    for name in _DISPLAY_TABLES:
        print(name.replace("_", " ").capitalize())
        tables[name].orderBy(tables[name].columns[0]).show(
            _MAX_DISPLAY_ROWS, truncate=False
        )


def _restore_exports(args: argparse.Namespace) -> None:
    catalog.read_export_archive(build_session(), args.data).restore(args.output)


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in get_all_queries().items():
        print(f"{name:30}{inspect.getdoc(query)}")


def _run_query(args: argparse.Namespace) -> None:
    result_df = get_all_queries()[args.name](build_session(), args.data)
    if args.output:
        write_tables({args.name: result_df}, args.output, args.format)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _train_model(args: argparse.Namespace) -> None:
    spark = build_session()
    model = classifier.train(catalog.transactions(spark, args.data))
    model.save(spark, args.model)
    log.info("Saved a model of %d transactions to %s", model.training_rows, args.model)


def _read_input_streams(
    spark: SparkSession, args: argparse.Namespace
) -> list[DataFrame]:
    if args.name == "csv_ingest":
        return [read_file_path_stream(spark, args.feed)]
    transactions_df = read_parquet_stream(spark, args.feed, FEED_SCHEMA)
    if args.name == "label_match":
        return [
            transactions_df,
            read_parquet_stream(spark, args.verdicts, VERDICT_SCHEMA),
        ]
    return [transactions_df]


def _run_stream(args: argparse.Namespace) -> None:
    spark = build_session()
    options = {"model_path": args.model} if args.name == "fraud_scoring" else {}
    job = _STREAM_JOBS[args.name](spark, args.output, **options)
    if args.every:
        job.run(*_read_input_streams(spark, args), processingTime=args.every)
    else:
        job.catch_up(*_read_input_streams(spark, args)).result().show(
            _MAX_DISPLAY_ROWS, truncate=False
        )


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        "tillwatch", description="Fraud analytics for labelled card payments."
    )
    subparsers = parser.add_subparsers(required=True, dest="command")

    report_parser = subparsers.add_parser(
        "report", help="write the fraud report for a folder of CSV exports"
    )
    report_parser.add_argument("input", help="folder of CSV exports")
    report_parser.add_argument(
        "output", help="folder for the report's tables; a rerun replaces them"
    )
    report_parser.add_argument(
        "--sample-fraction",
        type=float,
        help="analyse only this share of the clean rows, from 0 to 1",
    )
    report_parser.add_argument("--format", choices=_FORMATS, default="parquet")
    report_parser.set_defaults(run=_run_report)

    restore_parser = subparsers.add_parser(
        "restore", help="turn the archived exports back into CSV files"
    )
    restore_parser.add_argument("data", help="folder with the input tables")
    restore_parser.add_argument("output", help="new folder for the files")
    restore_parser.set_defaults(run=_restore_exports)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )

    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="one of the names that 'list' prints",
    )
    query_parser.add_argument("data", help="folder with the input tables")
    query_parser.add_argument(
        "--output",
        help="write the whole result under this folder instead of showing its first rows",
    )
    query_parser.add_argument("--format", choices=_FORMATS, default="parquet")
    query_parser.set_defaults(run=_run_query)

    train_parser = subparsers.add_parser(
        "train", help="learn a fraud model from all labelled transactions"
    )
    train_parser.add_argument("data", help="folder with the input tables")
    train_parser.add_argument("model", help="new path for the model")
    train_parser.set_defaults(run=_train_model)

    stream_parser = subparsers.add_parser(
        "stream", help="run a streaming job, resuming where it last stopped"
    )
    stream_parser.add_argument("name", choices=_STREAM_JOBS)
    stream_parser.add_argument(
        "feed",
        help="folder in which Parquet files of the feed arrive (CSV exports for csv_ingest)",
    )
    stream_parser.add_argument(
        "output", help="folder for the job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--verdicts",
        help="folder in which Parquet files of verdicts arrive, for label_match",
    )
    stream_parser.add_argument(
        "--model", help="model saved by 'train', for fraud_scoring"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running with this interval, such as '1 minute'; default: catch up once",
    )
    stream_parser.set_defaults(run=_run_stream)

    args = parser.parse_args(argv)
    for name, option in (("label_match", "verdicts"), ("fraud_scoring", "model")):
        if (
            args.command == "stream"
            and args.name == name
            and getattr(args, option) is None
        ):
            stream_parser.error(f"{name} needs --{option}")
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success, or 1 after logging the error."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except Exception:
        log.exception("The %s command failed", args.command)
        return 1
    return 0
