"""Model evaluation metrics, computed exactly and without sampling.

Classification metrics read ``label``, ``prediction`` and ``probability``. Each aggregates its input to a few
counts in one pass and builds the report from those, so the report has all its rows even for empty input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from gaugeline.functions.exact import ratio
from gaugeline.operators.history import History, total
from gaugeline.session import checkpointed

THRESHOLDS = (0.3, 0.35, 0.4, 0.5, 0.6, 0.7)
PREFAILURE_CLASSES = {0: "Normal", 1: "Pre-failure"}

# Edges of the remaining useful life (RUL) buckets, in seconds.
RUL_BUCKET_EDGES = (0, 60, 300, 600, 1200, 9999)

_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def report_row(**values: Column | str | float) -> Column:
    """Build one report row as a struct of literals and aggregates."""
    return struct(*(lit(value).alias(name) for name, value in values.items()))


def compute_report(df: DataFrame, report_rows: Sequence[Column]) -> DataFrame:
    """Compute all rows of a report in one pass."""
    return df.select(array(*report_rows).alias("lines")).select(inline("lines"))


def outcome_counts(predicted_positive: Column) -> dict[str, Column]:
    """Return aggregates that count true positives, false positives and false negatives."""
    positive = col("label") == 1
    return {
        "tp": count_if(predicted_positive & positive),
        "fp": count_if(predicted_positive & ~positive),
        "fn": count_if(~predicted_positive & positive),
    }


def with_precision_recall(counts: DataFrame) -> DataFrame:
    """Add precision and recall to outcome counts; each is null where its denominator is 0."""
    tp = col("tp")
    return counts.withColumns(
        {
            "precision_score": ratio(tp, tp + col("fp")),
            "recall_score": ratio(tp, tp + col("fn")),
        }
    )


def confusion_matrix(df: DataFrame, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Count the rows for every pair of actual and predicted class."""

    def build_cell(actual: int, predicted: int) -> Column:
        n_rows = count_if((col("label") == actual) & (col("prediction") == predicted))
        return report_row(actual=actual, predicted=predicted, n_rows=n_rows)

    return compute_report(
        df,
        [build_cell(actual, predicted) for actual in classes for predicted in classes],
    )


def class_report(
    df: DataFrame, class_names: Mapping[int, str] = PREFAILURE_CLASSES
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with macro and weighted averages. Division by zero gives 0."""

    def build_class_row(label: int, name: str) -> Column:
        actual = col("label") == label
        predicted = col("prediction") == label
        tp = count_if(actual & predicted)
        support = count_if(actual)
        n_predicted = count_if(predicted)
        scores = (
            ratio(tp, n_predicted),
            ratio(tp, support),
            ratio(2 * tp, n_predicted + support),
        )
        return report_row(
            class_name=name,
            **dict(zip(_SCORE_COLUMNS, map(zeroifnull, scores))),
            support=support,
        )

    class_rows = [col(f"class_{label}") for label in class_names]
    supports = [row["support"] for row in class_rows]

    def build_average_row(name: str, weights: Sequence[Column]) -> Column:
        sums = {
            s: reduce(
                add, (row[s] * weight for row, weight in zip(class_rows, weights))
            )
            for s in _SCORE_COLUMNS
        }
        means = {
            score: zeroifnull(ratio(weighted_sum, reduce(add, weights)))
            for score, weighted_sum in sums.items()
        }
        return report_row(class_name=name, **means, support=reduce(add, supports))

    per_class = df.agg(
        *(
            build_class_row(label, name).alias(f"class_{label}")
            for label, name in class_names.items()
        )
    )
    average_rows = [
        build_average_row("macro avg", [lit(1)] * len(class_rows)),
        build_average_row("weighted avg", supports),
    ]
    return compute_report(per_class, [*class_rows, *average_rows])


def precision_recall_at(
    df: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute precision and recall per threshold, predicting positive where ``probability`` is at or above it."""
    report_rows = [
        report_row(threshold=t, **outcome_counts(col("probability") >= t))
        for t in thresholds
    ]
    return with_precision_recall(compute_report(df, report_rows))


def recall_by_group(df: DataFrame, group_col: str) -> DataFrame:
    """Compute true positives, false negatives and recall per group."""
    predicted_positive = col("prediction") == 1
    return (
        df.where(col("label") == 1)
        .groupBy(group_col)
        .agg(
            count_if(predicted_positive).alias("tp"),
            count_if(~predicted_positive).alias("fn"),
        )
        .withColumn("recall_score", ratio(col("tp"), col("tp") + col("fn")))
    )


def roc_auc(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC: the fraction of (positive, negative) pairs ranked correctly, with ties counting as half.

    The AUC is null if either class is absent. No pairs are materialized and no scores are binned: each distinct score
    needs only the cumulative count of negatives.
    """
    positive = col("label") == 1
    score_counts = checkpointed(
        df.groupBy(*group_cols, "probability").agg(
            count_if(positive).alias("pos"), count_if(~positive).alias("neg")
        )
    )
    cumulative = History(score_counts, group_cols, ["probability"]).running(
        score_counts, neg_up_to=total(col("neg"))
    )
    # Sum twice the Mann-Whitney U statistic as exact integers, so the AUC does not depend on task completion order.
    doubled_u = col("pos").cast("decimal(18,0)") * (
        2 * col("neg_up_to") - col("neg")
    ).cast("decimal(18,0)")
    return cumulative.groupBy(*group_cols).agg(
        zeroifnull(F.sum("pos")).alias("positives"),
        zeroifnull(F.sum("neg")).alias("negatives"),
        ratio(F.sum(doubled_u), 2.0 * F.sum("pos") * F.sum("neg")).alias("roc_auc"),
    )


def rul_errors(df: DataFrame, edges: Sequence[int] = RUL_BUCKET_EDGES) -> DataFrame:
    """Compute the test-set MAE and RMSE of ``predicted_seconds``, per bucket of actual RUL and overall."""
    actual = col("rul_seconds")
    abs_error = when(col("split") == "test", F.abs(col("predicted_seconds") - actual))
    buckets = {
        f"{low}-{high}": (actual >= low) & (actual < high)
        for low, high in zip(edges, edges[1:])
    }

    def build_bucket_row(name: str, in_bucket: Column) -> Column:
        errors = when(in_bucket, abs_error)
        # RMSE is never below MAE mathematically; clamp it because floating-point rounding could make it so.
        rmse = greatest(sqrt(avg(errors * errors)), avg(errors))
        counts = {"n_rows": count_if(in_bucket), "test_rows": count(errors)}
        return report_row(bucket=name, **counts, mae=avg(errors), rmse=rmse)

    return compute_report(
        df,
        [
            build_bucket_row(name, in_bucket)
            for name, in_bucket in {**buckets, "all": lit(True)}.items()
        ],
    )
