"""CLI commands for building training sets, training models and batch scoring."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugeline.cli.options import INPUT_OPTION, OUTPUT_OPTION, Commands, option
from gaugeline.jobs import training
from gaugeline.ml import training_sets
from gaugeline.ml.boosting import Boosting
from gaugeline.sources.inputs import read_paths

commands = Commands()

TRAINING_SETS = {
    "prefailure": training_sets.FAILURE_SET,
    "short-horizon": training_sets.SHORT_HORIZON_SET,
    "remaining-life": training_sets.RUL_SET,
}
BOOSTED_TRAINERS = {
    "prefailure": (training.train_prefailure_classifier, training.PREFAILURE_BOOSTING),
    "short-horizon": (
        training.train_short_horizon_classifier,
        training.SHORT_HORIZON_BOOSTING,
    ),
    "short-horizon-by-product": (
        partial(training.train_short_horizon_classifier, by_product=True),
        training.SHORT_HORIZON_BOOSTING,
    ),
    "remaining-life": (training.train_rul_regressor, training.RUL_BOOSTING),
}

TRAINING_OPTIONS = (
    option("--input", "the CSV training set", required=True),
    OUTPUT_OPTION,
    option("--trees", "the most trees to grow", type=int, dest="max_trees"),
    option("--depth", "the greatest depth of a tree", type=int, dest="max_depth"),
    option(
        "--patience",
        "rounds without gain after which a classifier stops",
        type=int,
        default=Boosting.patience,
    ),
)


@commands.add(
    "export-set",
    option("kind", "the model that the set is for", choices=list(TRAINING_SETS)),
    INPUT_OPTION,
    OUTPUT_OPTION,
)
def _export_set(spark: SparkSession, args: Namespace) -> None:
    """Label test-rig sensor sequences and export them as a CSV training set."""
    training.export_training_set(
        read_paths(spark, args.input, "sensor_runs"),
        TRAINING_SETS[args.kind],
        args.output,
    )


@commands.add(
    "train",
    option("kind", "the model to train", choices=[*BOOSTED_TRAINERS, "failure-type"]),
    *TRAINING_OPTIONS,
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save a model."""
    if args.kind in BOOSTED_TRAINERS:
        trainer, defaults = BOOSTED_TRAINERS[args.kind]
        boosting_params = replace(
            defaults, patience=args.patience, **_tree_size_params(args)
        )
        result = trainer(spark, args.input, args.output, boosting_params)
    else:
        result = training.train_failure_type_forest(
            spark, args.input, args.output, **_tree_size_params(args)
        )
    for name, report in result.reports.items():
        print(name)
        report.show(truncate=False)


@commands.add("trace-training", *TRAINING_OPTIONS)
def _trace_training(spark: SparkSession, args: Namespace) -> None:
    """Train the pre-failure model, print its test ROC-AUC per boosting iteration and save the best iteration."""
    boosting_params = replace(
        training.PREFAILURE_BOOSTING, patience=args.patience, **_tree_size_params(args)
    )
    training.trace_early_stopping(spark, args.input, args.output, boosting_params).show(
        boosting_params.max_trees
    )


@commands.add(
    "rescore",
    INPUT_OPTION,
    OUTPUT_OPTION,
    option("--model", "a saved pre-failure model", required=True),
)
def _rescore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score stored readings with a saved model."""
    return training.rescore_metrics(
        read_paths(spark, args.input, "hvac_metrics"), args.model, args.output
    )


def _tree_size_params(args: Namespace) -> dict[str, int]:
    return {
        name: getattr(args, name)
        for name in ("max_trees", "max_depth")
        if getattr(args, name)
    }
