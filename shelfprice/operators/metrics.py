"""Exact evaluation metrics for risk scores and discounts produced by rules or models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sqrt,
    try_divide,
    when,
)

from shelfprice.functions.money import ratio_or_zero
from shelfprice.operators.ordering import with_running_total

# A risk score at or above this threshold classifies the item as about to expire.
RISK_THRESHOLD = 0.5


def classification_metrics(df: DataFrame, label: Column, score: Column) -> DataFrame:
    """Return one row with the confusion matrix counts, derived metrics and score range."""
    return _with_class_weights(df, label, score).agg(*_confusion_matrix_metrics())


def compute_ranking_metrics(df: DataFrame, label: Column, score: Column) -> DataFrame:
    """Compute ``classification_metrics`` plus the class counts and exact ROC AUC."""
    return _aggregate_by_score(_with_class_weights(df, label, score), []).agg(
        *_confusion_matrix_metrics(), *_roc_auc_metrics()
    )


def compute_roc_auc(
    df: DataFrame, label: Column, scores: Mapping[str, Column]
) -> DataFrame:
    """Compute the exact ROC AUC of each named score, ignoring rows where that score is null."""
    wide_df = df.select(
        label.alias("label"),
        *(score.cast("double").alias(name) for name, score in scores.items()),
    )
    long_df = wide_df.unpivot("label", list(scores), "score_name", "value").dropna(
        subset="value"
    )
    score_counts = _aggregate_by_score(
        _with_class_weights(long_df, col("label"), col("value")), ["score_name"]
    )
    # Ensure that an all-null score still gets an output row.
    score_names = df.sparkSession.range(1).select(
        explode(lit(list(scores))).alias("score_name")
    )
    by_name = score_counts.unionByName(score_names, allowMissingColumns=True).groupBy(
        "score_name"
    )
    return by_name.agg(*_roc_auc_metrics())


def regression_metrics(df: DataFrame, target: Column, prediction: Column) -> DataFrame:
    """Return one row of error metrics and value ranges, ignoring rows with a null target.

    ``baseline_mae`` is the MAE of never discounting. ``margin_recovery`` is the prediction's
    relative reduction of that error, not a monetary amount.
    """
    pairs = df.select(
        target.cast("double").alias("target"),
        prediction.cast("double").alias("prediction"),
    ).dropna(subset="target")
    error = col("prediction") - col("target")
    mae = avg(F.abs(error))
    baseline_mae = avg(F.abs("target"))
    return pairs.agg(
        count("*").alias("item_count"),
        mae.alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        when(baseline_mae == 0, 0.0)
        .otherwise(1 - mae / baseline_mae)
        .alias("margin_recovery"),
        F.min("target").alias("target_min"),
        F.max("target").alias("target_max"),
        F.min("prediction").alias("prediction_min"),
        F.max("prediction").alias("prediction_max"),
        baseline_mae.alias("baseline_mae"),
    )


def _with_class_weights(df: DataFrame, label: Column, score: Column) -> DataFrame:
    return df.withColumns(
        {"score": score.cast("double"), "positives": label, "negatives": 1 - label}
    )


def _aggregate_by_score(weighted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate class counts per distinct score, so ties cost one row in the running total."""
    score_counts = weighted_df.groupBy(*keys, "score").agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )
    return with_running_total(
        score_counts, keys, ["score"], col("negatives"), "negatives_so_far"
    )


def _sum_weights(weight_col: str, condition: Column | None = None) -> Column:
    weight = col(weight_col) if condition is None else when(condition, col(weight_col))
    return coalesce(F.sum(weight), lit(0))


def _confusion_matrix_metrics() -> list[Column]:
    predicted_positive = col("score") >= RISK_THRESHOLD
    tp = _sum_weights("positives", predicted_positive)
    fp = _sum_weights("negatives", predicted_positive)
    fn = _sum_weights("positives", ~predicted_positive)
    tn = _sum_weights("negatives", ~predicted_positive)
    return [
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        ratio_or_zero(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision_score"),
        ratio_or_zero(tp, tp + fn).alias("recall_score"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    ]


def _roc_auc_metrics() -> list[Column]:
    """Return class count and ROC AUC aggregates (Mann-Whitney U, with ties counting as half)."""
    negatives_outranked = col("negatives_so_far") - col("negatives") / 2
    positives = _sum_weights("positives")
    negatives = _sum_weights("negatives")
    pair_count = positives.cast("double") * negatives
    return [
        positives.alias("positive_count"),
        negatives.alias("negative_count"),
        try_divide(F.sum(col("positives") * negatives_outranked), pair_count).alias(
            "auc"
        ),
    ]
