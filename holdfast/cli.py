"""Customer-retention analytics on Spark. Any failure ends the command with a non-zero status."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast import plans, streaming
from holdfast.learning.examples import MAX_FIT_ROWS
from holdfast.learning.families import Candidate
from holdfast.learning.preparation import Preparation
from holdfast.learning.tuning import DEFAULT_GRID
from holdfast.plans.end_to_end import churn_end_to_end
from holdfast.plans.extracts import prepare_folder
from holdfast.plans.features import customer_features
from holdfast.plans.preparation import run_preparation_stage
from holdfast.plans.scoring import MODEL_FOLDER, score_table
from holdfast.plans.training import run_training_stage
from holdfast.plans.workbooks import (
    describe_folder,
    features_from_folder,
    ingest_folder,
)
from holdfast.runtime.scratch import materialize
from holdfast.runtime.session import build_session
from holdfast.sources.csv_tables import read_csv, write_csv
from holdfast.sources.tables import EXPORT_HEADERS, with_dates_parsed, write_table
from holdfast.streaming.features import (
    start_model_accuracy,
    start_monthly_activity,
    start_service_features,
    start_transaction_features,
)
from holdfast.streaming.replay import read_feed_stream
from holdfast.streaming.scoring import start_scoring
from holdfast.streaming.workbooks import (
    GrowingWorkbookStore,
    WorkbookStore,
    start_workbook_ingest,
)

Options = argparse.Namespace
_STREAM_JOBS = ("spend", "complaints", "activity", "accuracy", "scoring", "workbooks")


def _is_report(function: object) -> bool:
    if not inspect.isfunction(function) or function.__name__.startswith("_"):
        return False
    parameters = inspect.signature(function).parameters.values()
    return [each.name for each in parameters if each.default is each.empty] == [
        "spark",
        "data_dir",
    ]


def reports() -> dict[str, Callable[..., DataFrame]]:
    """By name, every public function of the job modules that needs nothing but ``(spark, data_dir)``."""
    found = {}
    for package in (plans, streaming):
        for entry in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            found.update(
                inspect.getmembers(importlib.import_module(entry.name), _is_report)
            )
    return dict(sorted(found.items()))


def _read_input_csv(spark: SparkSession, path: str, options: Options) -> DataFrame:
    if options.format == "parquet":
        return spark.read.parquet(path).withColumnsRenamed(EXPORT_HEADERS)
    return materialize(
        read_csv(spark, path, line_breaks=not options.single_line)
    ).withColumnsRenamed(EXPORT_HEADERS)


def _columns(spark: SparkSession, options: Options) -> None:
    """Report each workbook column's type, and the cells that do not fit it."""
    report = describe_folder(
        spark, options.workbooks, options.output, options.date_format
    )
    write_csv(report.orderBy("sheet", "column_name"), f"{options.output}/columns")


def _ingest(spark: SparkSession, options: Options) -> None:
    """Decode workbooks into five typed Parquet tables."""
    ingest_folder(
        spark,
        options.workbooks,
        options.output,
        not options.standard_columns,
        options.date_format,
    )


def _features(spark: SparkSession, options: Options) -> None:
    """Stage 1: build the customer feature table from workbooks or raw tables."""
    if options.workbooks:
        own_columns = not options.standard_columns
        features_from_folder(
            spark, options.workbooks, options.output, own_columns, options.date_format
        )
    else:
        customer_features(spark, options.tables, options.output, options.date_format)


def _prepare(spark: SparkSession, options: Options) -> None:
    """Stage 2: impute and one-hot encode a feature table or a folder of extracts."""
    if options.extracts:
        prepare_folder(
            spark, options.extracts, options.output, options.as_of, options.date_format
        )
    else:
        reading = {
            "date_formats": options.date_format,
            "line_breaks": not options.single_line,
        }
        run_preparation_stage(
            spark, options.input, options.output, options.as_of, **reading
        )


def _train(spark: SparkSession, options: Options) -> None:
    """Stage 3: tune and compare the classifier families, and keep the best."""
    preparation = Preparation.load(options.preparation) if options.preparation else None
    table = _read_input_csv(spark, options.input, options)
    validation = (
        _read_input_csv(spark, options.validation, options)
        if options.validation
        else None
    )
    settings = {
        "grid": options.grid,
        "max_fit_rows": options.max_fit_rows or None,
        "validation": validation,
    }
    run_training_stage(
        table, options.output, options.model_dir, preparation, **settings
    ).show()


def _run(spark: SparkSession, options: Options) -> None:
    """All three stages, continuing after the last one that an earlier run finished."""
    as_of = options.as_of or datetime.now().replace(
        hour=0, minute=0, second=0, microsecond=0
    )
    settings = {
        "max_fit_rows": options.max_fit_rows or None,
        "date_formats": options.date_format,
    }
    churn_end_to_end(
        spark, options.tables, options.output, as_of, options.grid, **settings
    ).show()


def _score(spark: SparkSession, options: Options) -> None:
    """Score a table with a saved model."""
    score_table(
        _read_input_csv(spark, options.input, options), options.model, options.output
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Bring a streaming job's tables up to date with the files that have arrived since it last ran."""

    def feed(name: str) -> DataFrame:
        return with_dates_parsed(
            read_feed_stream(spark, f"{options.inbox}/{name}", name),
            options.date_format,
        )

    def workbook_store() -> WorkbookStore:
        store = GrowingWorkbookStore if options.own_columns else WorkbookStore
        return store(spark, options.output, options.date_format)

    job = {"output_dir": options.output, "interval": options.every}
    model = options.model or f"{options.output}/{MODEL_FOLDER}"
    starts = {
        "spend": lambda: start_transaction_features(feed("transaction_history"), **job),
        "complaints": lambda: start_service_features(feed("customer_service"), **job),
        "activity": lambda: start_monthly_activity(
            feed("transaction_history"), feed("customer_service"), **job
        ),
        "accuracy": lambda: start_model_accuracy(feed("score_log"), **job),
        "scoring": lambda: start_scoring(feed("scoring_requests"), model, **job),
        "workbooks": lambda: start_workbook_ingest(
            spark, options.inbox, store=workbook_store(), **job
        ),
    }
    starts[options.job]().finish().show()


def _report(spark: SparkSession, options: Options) -> None:
    """Run one report, store its rows as Parquet and show the first of them."""
    report = reports()[options.name]
    folder = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(report).parameters
        else {}
    )
    write_table(
        report(spark, options.tables, **folder),
        f"{options.output}/{options.name}.parquet",
    ).show()


def _grid(text: str) -> list[Candidate]:
    return [Candidate(**settings) for settings in json.loads(text)]


_OPTIONS = {
    "--workbooks": {"help": "a workbook, or a folder of workbooks"},
    "--tables": {"help": "the folder of the input tables, each stored as NAME.parquet"},
    "--extracts": {
        "help": "a folder of labelled CSV extracts, each with its own header"
    },
    "--input": {"help": "a table: one file, or a folder of files"},
    "--model": {"help": "the folder of a saved model"},
    "--output": {"help": "the folder in which the command replaces its own subfolders"},
    "--format": {
        "choices": ["csv", "parquet"],
        "default": "csv",
        "help": "the format of --input (default: csv)",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time to which login recency counts (default: today)",
    },
    "--inbox": {
        "help": "where workbooks arrive, or where Parquet files arrive in a subfolder named after their table"
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep looking for new files every INTERVAL, such as '1 minute'",
    },
    "--standard-columns": {
        "action": "store_true",
        "help": "read only the standard workbook columns, with numeric ids",
    },
    "--own-columns": {
        "action": "store_true",
        "help": "let the workbook tables gain whichever columns arrive",
    },
    "--date-format": {
        "action": "append",
        "default": [],
        "metavar": "PATTERN",
        "help": "a further form of dates, such as MM/dd/yyyy; may be repeated",
    },
    "--single-line": {
        "action": "store_true",
        "help": "no CSV field holds a line break, so large files can be split",
    },
    "--validation": {
        "help": "a labelled table from another source, to measure the models on"
    },
    "--max-fit-rows": {
        "type": int,
        "default": MAX_FIT_ROWS,
        "help": "the most rows to fit on, or 0 for all (default: %(default)s)",
    },
    "--model-dir": {
        "help": "where to save the best model (default: the output folder)"
    },
    "--preparation": {
        "help": "the saved preparation that made the input, to be saved with the model"
    },
    "--grid": {
        "type": _grid,
        "default": DEFAULT_GRID,
        "help": 'candidates as JSON: [{"model": "SVM", "c": 1}]',
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="holdfast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable,
        required: Sequence[str] = (),
        one_of: Sequence[str] = (),
        optional: Sequence[str] = (),
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(action=action)
        choice = own.add_mutually_exclusive_group(required=True) if one_of else None
        for name in one_of:
            choice.add_argument(name, **_OPTIONS[name])
        for name in (*required, "--output", *optional):
            own.add_argument(name, required=name not in optional, **_OPTIONS[name])
        return own

    reading = ["--format", "--single-line"]
    fitting = ["--grid", "--max-fit-rows"]
    command(_columns, required=["--workbooks"], optional=["--date-format"])
    command(
        _ingest,
        required=["--workbooks"],
        optional=["--standard-columns", "--date-format"],
    )
    command(
        _features,
        one_of=["--workbooks", "--tables"],
        optional=["--standard-columns", "--date-format"],
    )
    command(
        _prepare,
        one_of=["--input", "--extracts"],
        optional=["--as-of", "--date-format", "--single-line"],
    )
    command(
        _train,
        required=["--input"],
        optional=[*reading, *fitting, "--model-dir", "--preparation", "--validation"],
    )
    command(
        _run, required=["--tables"], optional=["--as-of", "--date-format", *fitting]
    )
    command(_score, required=["--model", "--input"], optional=reading)
    stream = command(
        _stream,
        required=["--inbox"],
        optional=["--every", "--model", "--own-columns", "--date-format"],
    )
    stream.add_argument("job", choices=_STREAM_JOBS)
    names = list(reports())
    command(_report, required=["--tables"]).add_argument(
        "name", choices=names, metavar="NAME", help=", ".join(names)
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, by default that of the command line in a session of its own."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    options.action(spark or build_session(), options)
