"""Command-line interface to predict, evaluate, train, score, release, import and export."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from starcast.functions.text import AS_OF_DATE
from starcast.models.hybrid import DEFAULT_HYBRID, HybridSettings
from starcast.models.releases import TOLERANCE, ReleaseStore
from starcast.models.trees import BoostingSettings
from starcast.operators.rating_index import BY_BUSINESS, BY_USER
from starcast.plans import hybrid, ingest, modelling, releases
from starcast.session import build_session
from starcast.sources.input_files import Layout, export_tables
from starcast.sources.text_output import write_predictions
from starcast.storage import materialize

AXES = {"user": BY_USER, "business": BY_BUSINESS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(build_session(f"starcast-{arguments.command}"), arguments)


def _run_predict(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Predict ratings for the pairs in a CSV file, using a folder of input files."""
    result = hybrid.predict_files(
        spark,
        arguments.data_folder,
        arguments.pairs_file,
        arguments.output,
        _build_hybrid_settings(arguments),
        Layout(dict(arguments.file), dict(arguments.field)),
        arguments.as_of,
        with_log=arguments.curve,
        single_file=arguments.single_file,
        with_report=arguments.report,
        journal=arguments.journal,
    )
    if arguments.report:
        result.show()


def _run_evaluate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Evaluate published predictions against the ratings in a pairs file."""
    report = hybrid.evaluate_files(spark, arguments.predictions, arguments.pairs_file)
    report.show()


def _run_train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Train the rating model on Parquet tables and save it."""
    options = (
        _build_boosting_settings(arguments),
        arguments.as_of,
        arguments.curve,
        arguments.journal,
    )
    modelling.train_and_save(spark, arguments.tables, arguments.model, *options)


def _run_score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Score the pairs in the Parquet tables with a saved model."""
    predictions = modelling.score_with_saved(spark, arguments.tables, arguments.model)
    write_predictions(materialize(predictions), arguments.output)


def _run_release(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Train a hybrid on Parquet tables and promote it if its holdout error is within tolerance."""
    tolerance = None if arguments.force else arguments.tolerance
    options = (_build_hybrid_settings(arguments), tolerance, arguments.with_delivery)
    record = releases.train_and_offer(
        spark, arguments.tables, arguments.store, *options
    ).record
    print(
        f"Release {record.release_no} is {record.status}, with an RMSE of {record.rmse}"
    )
    if record.rival_rmse is not None:
        print(f"It was compared with an RMSE of {record.rival_rmse}")


def _history(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show the history of releases, rejections and rollbacks, and the path of the live release."""
    store = ReleaseStore(spark, arguments.store)
    print(
        store.history().toPandas().to_string(index=False), store.live().folder, sep="\n"
    )


def _run_restore(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Roll back to a retired release."""
    ReleaseStore(spark, arguments.store).restore(arguments.release_no)


def _run_score_live(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Score the pairs in the Parquet tables with the live release."""
    predictions = releases.score_with_live(
        spark, arguments.tables, arguments.store, arguments.fresh
    )
    write_predictions(predictions, arguments.output)


def _run_import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load a folder of CSV and JSON input files as Parquet tables."""
    layout = Layout(dict(arguments.file), dict(arguments.field))
    ingest.import_folder(spark, arguments.data_folder, arguments.tables, layout)


def _run_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the Parquet tables as a new folder of CSV and JSON input files."""
    export_tables(spark, arguments.tables, arguments.data_folder)


def _build_hybrid_settings(arguments: argparse.Namespace) -> HybridSettings:
    axis = AXES[arguments.compare]
    return HybridSettings(
        axis, arguments.neighbours, arguments.alpha, _build_boosting_settings(arguments)
    )


def _build_boosting_settings(arguments: argparse.Namespace) -> BoostingSettings:
    return BoostingSettings(
        *(getattr(arguments, field.name) for field in fields(BoostingSettings))
    )


def _parse_assignment(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not (name and value):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starcast", description="Predict star ratings on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, *path_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    def add_option(
        subparser: argparse.ArgumentParser, name: str, default, **kwargs
    ) -> None:
        kwargs = {"type": type(default), "help": "default: %(default)s", **kwargs}
        subparser.add_argument(f"--{name.replace('_', '-')}", default=default, **kwargs)

    def add_flag(subparser: argparse.ArgumentParser, name: str, help_text: str) -> None:
        subparser.add_argument(f"--{name}", action="store_true", help=help_text)

    predict_cmd = add_command(
        "predict", _run_predict, "data_folder", "pairs_file", "output"
    )
    add_command("evaluate", _run_evaluate, "predictions", "pairs_file")
    train_cmd = add_command("train", _run_train, "tables", "model")
    add_command("score", _run_score, "tables", "model", "output")
    release_cmd = add_command("release", _run_release, "tables", "store")
    add_command("history", _history, "store")
    add_command("restore", _run_restore, "store").add_argument("release_no", type=int)
    score_live_cmd = add_command(
        "score-live", _run_score_live, "tables", "store", "output"
    )
    import_cmd = add_command("import", _run_import, "data_folder", "tables")
    add_command("export", _run_export, "tables", "data_folder")

    add_flag(
        predict_cmd, "single-file", "write one plain file instead of a folder of parts"
    )
    add_flag(
        predict_cmd,
        "report",
        "print the RMSE and five error bins of the labelled pairs",
    )
    add_flag(
        release_cmd, "with-delivery", "add the delivered lines to the tables first"
    )
    add_flag(
        release_cmd, "force", "go live whatever the error, as when no pair has stars"
    )
    add_flag(
        score_live_cmd,
        "fresh",
        "use the tables' ratings and features instead of the release's own",
    )
    add_option(release_cmd, "tolerance", TOLERANCE)
    for cmd in (predict_cmd, release_cmd):
        add_option(cmd, "compare", "user", choices=list(AXES))
        add_option(cmd, "neighbours", DEFAULT_HYBRID.neighbours)
        add_option(cmd, "alpha", DEFAULT_HYBRID.alpha)
    mapping_kwargs = {"type": _parse_assignment, "action": "append"}
    for cmd in (predict_cmd, import_cmd):
        add_option(
            cmd,
            "file",
            [],
            metavar="TABLE=NAME",
            help="an input's file name",
            **mapping_kwargs,
        )
        add_option(
            cmd,
            "field",
            [],
            metavar="COLUMN=NAME",
            help="a JSON field's name",
            **mapping_kwargs,
        )
    for cmd in (predict_cmd, train_cmd):
        add_flag(cmd, "curve", "also write the training curve")
        add_option(
            cmd, "journal", None, type=str, help="a folder from which a rerun continues"
        )
        add_option(cmd, "as_of", AS_OF_DATE, type=date.fromisoformat)
    for cmd in (predict_cmd, train_cmd, release_cmd):
        for field in fields(BoostingSettings):
            add_option(cmd, field.name, field.default)
    return parser
