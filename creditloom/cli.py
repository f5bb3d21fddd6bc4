"""Credit-risk features and default scores on Apache Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.build import FeatureStore
from creditloom.model.registry import SavedModels
from creditloom.model.settings import BoostingSettings
from creditloom.plans.catalog import reports
from creditloom.plans.intake.audits import ingest_delivery
from creditloom.plans.modelling.matrices import complete_feature_build
from creditloom.plans.modelling.predictions import (
    score_applicants,
    score_new_applicants,
)
from creditloom.plans.modelling.validation import complete_training
from creditloom.session import build_session
from creditloom.storage.versioned import StoredTable, save_result
from creditloom.streaming import applications, histories
from creditloom.streaming.runner import read_table_stream

# Maps each history stream's name to its source table and streaming job.
_HISTORY_STREAMS = {
    "latest-reports": ("bureau_updates", histories.track_latest_reports),
    "daily-reports": ("bureau_updates", histories.track_daily_reports),
    "instalment-features": (
        "installments_payments",
        histories.track_instalment_features,
    ),
    "card-conduct": ("credit_card_balance", histories.track_card_conduct),
}


def _settings_from_args(args: argparse.Namespace) -> BoostingSettings:
    return BoostingSettings(
        **{field.name: getattr(args, field.name) for field in fields(BoostingSettings)}
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert a CSV delivery into typed Parquet tables."""
    return ingest_delivery(spark, args.input, args.output)


def _features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the feature matrices, or resume an interrupted build."""
    return complete_feature_build(spark, args.input, args.output)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build features, train the fold models, and write predictions and reports."""
    score_applicants(spark, args.input, args.output, _settings_from_args(args))
    return StoredTable(spark, f"{args.output}/reports/summary").read().orderBy("fold")


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cross-validate the fold models, or resume an interrupted training run."""
    return complete_training(spark, args.input, args.output, _settings_from_args(args))


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a new delivery with the models from a previous run."""
    return score_new_applicants(spark, args.input, args.run, args.output)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one report and store its result."""
    report = reports()[args.name]
    all_options = {"out_dir": args.output, "settings": _settings_from_args(args)}
    options = {
        name: value
        for name, value in all_options.items()
        if name in inspect.signature(report).parameters
    }
    return save_result(
        report(spark, args.input, **options), args.name, f"{args.output}/results"
    )


def _track(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a table from the history files that land in the input directory."""
    table, job = _HISTORY_STREAMS[args.name]
    return job(
        read_table_stream(spark, args.input, table), args.output, args.interval
    ).finish()


def _score_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score applications as they land in the input directory, using the models from a previous run."""
    models = SavedModels.current(spark, f"{args.run}/models")
    store = FeatureStore(spark, f"{args.run}/features")
    stream_df = read_table_stream(spark, args.input, "application_test")
    return applications.score_applications(
        stream_df, models, store.histories(), args.output, args.interval
    ).finish()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="creditloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the reports.")

    job_parsers = {}
    for job in (
        _ingest,
        _features,
        _train,
        _score,
        _predict,
        _report,
        _track,
        _score_stream,
    ):
        job_parsers[job] = commands.add_parser(
            job.__name__.strip("_").replace("_", "-"), help=job.__doc__
        )
        job_parsers[job].set_defaults(job=job)
        job_parsers[job].add_argument("--input", required=True, help="folder to read")
        job_parsers[job].add_argument("--output", required=True, help="folder to write")

    job_parsers[_report].add_argument(
        "name", choices=reports(), metavar="name", help="one of the listed reports"
    )
    job_parsers[_track].add_argument("name", choices=_HISTORY_STREAMS)
    for job in (_predict, _score_stream):
        job_parsers[job].add_argument(
            "--run",
            required=True,
            help="output folder of the run that trained the models",
        )
    for job in (_track, _score_stream):
        job_parsers[job].add_argument(
            "--interval", help='such as "1 minute"; without it, stop when caught up'
        )
    for job in (_train, _score, _report):
        for field in fields(BoostingSettings):
            option = "--" + field.name.replace("_", "-")
            job_parsers[job].add_argument(
                option,
                type=type(field.default),
                default=field.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:34}{inspect.getdoc(report).splitlines()[0]}"
                for name, report in reports().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or build_session(), args).show(truncate=40)
