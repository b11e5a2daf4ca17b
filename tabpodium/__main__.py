"""Command-line interface: ``python -m tabpodium train | report | score``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabpodium.operators.splitting import Split
from tabpodium.plans.csv_run import score_csv, train_from_csv
from tabpodium.plans.training_run import TrainingRun
from tabpodium.session import session_builder
from tabpodium.sources.tables import write_table

log = logging.getLogger("tabpodium")

REPORTS = {
    "nulls": TrainingRun.nulls,
    "treatments": TrainingRun.treatments,
    "minimum": TrainingRun.minimum,
    "preview": TrainingRun.preview,
    "leaderboard": TrainingRun.leaderboard,
    "grid": TrainingRun.grid_scores,
    "diagnostics": TrainingRun.diagnostics,
}


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and rank the configured classifiers on CSV files, or resume an interrupted run."""
    run = train_from_csv(
        spark,
        options.settings,
        options.csv,
        options.run,
        split=Split(key=options.id, seed=options.seed),
        fit_on_train=options.fit_on_train,
        drop_unlabelled=options.drop_unlabelled,
        parallelism=options.parallelism,
        ids=[options.id] if options.id else [],
        inputs=options.inputs,
        exclude=options.exclude,
        treat_skew=options.treat_skew,
        scale=not options.unscaled,
        keep_fractions=options.keep_fractions,
        text_as_categories=options.categories,
    )
    for report_df in (run.nulls(), run.treatments(), run.preview()):
        if not report_df.isEmpty():
            _show_table(report_df)
    _show_table(
        run.leaderboard().select(
            "classifier", "result", "weighted_f1", "params", "skip_reason"
        )
    )


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a saved report on a run's input data, grid search or models."""
    _show_table(REPORTS[options.table](TrainingRun.load(spark, options.run)))


def score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score CSV records with a run's model and write them to Parquet with the predicted class."""
    scorer = TrainingRun.load(spark, options.run).scorer(options.classifier)
    scored_df = write_table(score_csv(scorer, options.csv), options.output)
    log.info(
        "%s scored %d records into %s",
        scorer.classifier,
        scored_df.count(),
        options.output,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    options.command(session_builder().getOrCreate(), options)


def _show_table(df: DataFrame) -> None:
    """Print all rows. Reports grow with classifiers, features and classes, not with input rows."""
    df.show(df.count(), truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabpodium")
    subparsers = parser.add_subparsers(required=True)
    add_argument_by_command = {}
    for command in (train, report, score):
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--run", required=True, help="the folder that keeps the run"
        )
        add_argument_by_command[command] = subparser.add_argument

    add = add_argument_by_command[train]
    add(
        "--settings",
        required=True,
        help="a JSON file with the target and the classifiers",
    )
    add("--csv", required=True, help="a headered CSV file, or a folder of them")
    add("--id", help="a column that identifies and splits the rows and is not an input")
    add(
        "--inputs",
        nargs="+",
        metavar="COLUMN",
        help="the inputs; by default all other columns",
    )
    add(
        "--exclude",
        nargs="+",
        metavar="COLUMN",
        default=[],
        help="columns that are no inputs",
    )
    add(
        "--seed",
        type=int,
        default=Split().seed,
        help="the seed of the split and the fits",
    )
    add("--treat-skew", action="store_true", help="clip and straighten skewed numbers")
    add("--unscaled", action="store_true", help="do not map the inputs to 0..1")
    add(
        "--categories",
        action="store_true",
        help="with --unscaled, trees split text as categories",
    )
    add("--keep-fractions", action="store_true", help="do not cut doubles to integers")
    add(
        "--drop-unlabelled",
        action="store_true",
        help="leave out records without a target",
    )
    add(
        "--fit-on-train",
        action="store_true",
        help="learn the preparation from training rows only",
    )
    add(
        "--parallelism",
        type=int,
        help="the fits that run at once; by default as the size allows",
    )

    add_argument_by_command[report]("table", choices=REPORTS)

    add = add_argument_by_command[score]
    add(
        "--csv",
        required=True,
        help="records with the inputs that the run was trained on",
    )
    add("--output", required=True, help="a new folder for the predictions")
    add("--classifier", help="the model to use; by default the most accurate")
    return parser


if __name__ == "__main__":
    main()
