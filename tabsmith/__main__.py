"""Command-line interface: ``python -m tabsmith train|test|train_test|delete``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from tabsmith.errors import TabsmithError
from tabsmith.plans.job import BUDGET_RANGES, Budget, TrainingJob
from tabsmith.plans.prediction import RUN_TYPES, run
from tabsmith.plans.trained import ModelStore
from tabsmith.session import get_session
from tabsmith.sources.delimited import read_delimited, write_delimited


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabsmith",
        description="Train on a table, or predict with what was trained.",
    )
    parser.add_argument("run_type", choices=[*RUN_TYPES, "delete"])
    parser.add_argument(
        "--store",
        required=True,
        help="shared folder for models, reports and predictions",
    )
    parser.add_argument(
        "--dataset", required=True, help="the name that the models are kept under"
    )
    parser.add_argument("--target", help="the column to predict")
    parser.add_argument("--train", metavar="PATH", help="the training table")
    parser.add_argument("--test", metavar="PATH", help="the table to predict")
    parser.add_argument(
        "--format", choices=["delimited", "parquet"], default="delimited"
    )
    parser.add_argument(
        "--task", help="classification or regression; detected if not given"
    )
    parser.add_argument("--metric", help="defaults to f1_weighted or r2")
    parser.add_argument("--id-column", help="a unique integer column")
    parser.add_argument(
        "--ignore",
        nargs="*",
        default=[],
        metavar="COLUMN",
        help="columns that are no features",
    )
    parser.add_argument(
        "--models", nargs="+", metavar="MODEL", help="try only these models"
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on test rows with a missing or unknown target",
    )
    for name, (min_value, max_value) in BUDGET_RANGES.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=int,
            help=f"part of the budget, {min_value} to {max_value}",
        )
    return parser


def _read(spark: SparkSession, path: str | None, file_format: str) -> DataFrame | None:
    if path is None:
        return None
    return (
        spark.read.parquet(path)
        if file_format == "parquet"
        else read_delimited(spark, path)
    )


def _run_scoring(args: argparse.Namespace) -> None:
    spark = get_session()
    store = ModelStore(spark, args.store)
    if args.run_type == "delete":
        print(f"withdrawn; {store.delete(args.dataset)} can be purged")
        return
    budget = {name: getattr(args, name) for name in BUDGET_RANGES}
    job = TrainingJob(
        args.dataset,
        args.target,
        args.task,
        args.metric,
        args.id_column,
        args.ignore,
        stop_words=StopWordsRemover.loadDefaultStopWords("english"),
        budget=Budget(
            **{name: value for name, value in budget.items() if value is not None}
        ),
        models=args.models,
        explain=True,
    )
    input_dfs = (_read(spark, path, args.format) for path in (args.train, args.test))
    training, scoring = run(args.run_type, job, store, *input_dfs, strict=args.strict)
    if training:
        print(
            f"{training.model.method}: held-out {training.model.metric} {training.score}"
        )
    if scoring:
        if args.format == "delimited":
            write_delimited(scoring.rows, f"{scoring.folder}/predictions-delimited")
        print(
            f"run {scoring.number}: {scoring.metric} {scoring.score}, written to {scoring.folder}"
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    try:
        _run_scoring(parser.parse_args(argv))
    except TabsmithError as exc:
        parser.error(str(exc))


if __name__ == "__main__":
    main()
