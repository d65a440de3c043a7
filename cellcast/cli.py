"""The command line: the end-to-end workflows on files, and any single job on a data folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cellcast.models.boosting import ENSEMBLE, Ensemble
from cellcast.operators.audit import row_counts
from cellcast.plans import (
    audit,
    cleaning,
    exploration,
    features,
    ingestion,
    modeling,
    preparation,
    retraining,
    scoring,
    study,
)
from cellcast.schema import (
    FIT_DAY,
    SUBMISSION_SCHEMA,
    TEST_SCHEMA,
    TRAIN_SCHEMA,
    VALIDATION_DAY,
)
from cellcast.session import build_session
from cellcast.sources.deliveries import read_deliveries
from cellcast.sources.tables import load, save_table
from cellcast.streaming import current, enrichment, monitors
from cellcast.streaming.feed import Pace

_BATCH_MODULES = (
    ingestion,
    audit,
    cleaning,
    exploration,
    features,
    preparation,
    modeling,
    retraining,
    scoring,
)
_JOB_MODULES = (*_BATCH_MODULES, current, enrichment, monitors)
_MAX_DISPLAY_ROWS = 30

# A command returns the tables to print, by title.
DisplayTables = Mapping[str, DataFrame]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function that runs on a session and a data folder, by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_ensemble(options: argparse.Namespace) -> Ensemble:
    return ENSEMBLE.rescheduled(trees=options.trees, rate=options.rate)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DisplayTables:
    """Load a folder of delivered CSV files into train and test tables, setting broken lines aside."""
    tables = ingestion.run_ingestion(
        read_deliveries(spark, options.files), options.output
    )
    return {"tables": row_counts(tables, "table")}


def _audit(spark: SparkSession, options: argparse.Namespace) -> DisplayTables:
    """Audit raw readings and a draft submission."""
    train = load(spark, options.train, TRAIN_SCHEMA)
    test = load(spark, options.test, TEST_SCHEMA)
    return audit.run_audit(
        train, test, load(spark, options.draft, SUBMISSION_SCHEMA), options.output
    )


def _explore(spark: SparkSession, options: argparse.Namespace) -> DisplayTables:
    """Save the exploration reports."""
    reports = exploration.run_exploration(
        spark, options.train, options.test, options.output
    )
    return {"reports": row_counts(reports, "report")}


def _prepare(spark: SparkSession, options: argparse.Namespace) -> DisplayTables:
    """Export the training-ready matrices as CSV, and save the record of each stage."""
    return {
        "record": preparation.run_recorded_preparation(
            spark, options.train, options.test, options.output
        )
    }


def _forecast(spark: SparkSession, options: argparse.Namespace) -> DisplayTables:
    """Train the ensemble and write the submission."""
    days = options.fit_day, options.validation_day
    return modeling.run_forecast(
        spark,
        options.train,
        options.test,
        options.output,
        _build_ensemble(options),
        *days,
    ).reports


def _study(spark: SparkSession, options: argparse.Namespace) -> DisplayTables:
    """Audit, explore, prepare and forecast in one run."""
    inputs = options.train, options.test, options.draft
    return {
        "manifest": study.run_study(
            spark, *inputs, options.output, _build_ensemble(options)
        )
    }


def _job(spark: SparkSession, options: argparse.Namespace) -> DisplayTables:
    """Run one job on a folder of Parquet tables, and save what it returns as the table "result"."""
    job = discover_jobs()[options.name]
    offered = {
        "output_dir": options.output,
        "boosters": _build_ensemble(options),
        "pace": Pace(options.watch),
    }
    accepted = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(job).parameters
    }
    return {
        options.name: save_table(
            job(spark, options.data, **accepted), options.output, "result"
        )
    }


_PATH_ARG_HELP = {
    "files": "folder of delivered CSV files",
    "train": "labelled readings, as CSV or Parquet",
    "test": "readings to forecast, as CSV or Parquet",
    "draft": "a file in the submission format",
    "data": "folder that holds train_readings.parquet and the other input tables",
    "output": "folder for the results; results of an earlier run in it are replaced",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cellcast", description="Road-demand forecasting on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[..., DisplayTables], *paths: str, trains: bool = False
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for path in (*paths, "output"):
            subparser.add_argument(
                f"--{path}", required=True, help=_PATH_ARG_HELP[path]
            )
        if trains:
            subparser.add_argument(
                "--trees",
                type=int,
                help="most trees per booster; the data may choose fewer",
            )
            subparser.add_argument("--rate", type=float, help="learning rate")
        return subparser

    add(_ingest, "files")
    add(_audit, "train", "test", "draft")
    add(_explore, "train", "test")
    add(_prepare, "train", "test")
    forecast = add(_forecast, "train", "test", trains=True)
    forecast.add_argument(
        "--fit-day",
        type=int,
        default=FIT_DAY,
        help="day of the history and of the first fit",
    )
    forecast.add_argument(
        "--validation-day",
        type=int,
        default=VALIDATION_DAY,
        help="day that the blend is tuned on",
    )
    add(_study, "train", "test", "draft", trains=True)
    job = add(_job, "data", trains=True)
    job.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="one of: %(choices)s"
    )
    job.add_argument(
        "--watch",
        metavar="INTERVAL",
        help='keep a streaming job running, for example "1 minute"',
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and print the start of its reports."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cellcast").setLevel(logging.INFO)
    for title, table in options.command(
        SparkSession.getActiveSession() or build_session(), options
    ).items():
        print(title)
        table.show(_MAX_DISPLAY_ROWS, truncate=40)
