"""Holdout evaluation and cross-validation for the models.

Splits are based on a hash of the item id, so they are deterministic across runs and task retries.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfprice.errors import EmptyInputError
from shelfprice.models.boosting import (
    STACKED_FEATURES,
    Boosting,
    MarkdownModels,
    fit_classifier,
    fit_models,
    build_training_set,
    with_risk,
)
from shelfprice.operators import metrics
from shelfprice.operators.ordering import with_row_number
from shelfprice.operators.pricing import Scorer
from shelfprice.session import checkpointed, run_concurrently
from shelfprice.sources.folders import Folder

TEST_PERCENT = 20


def is_test_item(percent: int = TEST_PERCENT) -> Column:
    """Return a predicate that is true for items in the holdout set."""
    return pmod(xxhash64(lit("holdout"), "item_id"), lit(100)) < percent


def with_folds(df: DataFrame, fold_count: int | None) -> DataFrame:
    """Assign a ``fold`` based only on item id. If ``fold_count`` is None, use leave-one-out."""
    if fold_count is None:
        return with_row_number(df, [], ["item_id"], "fold")
    if fold_count < 2:
        raise ValueError("cross-validation needs at least two folds")
    return df.withColumn("fold", pmod(xxhash64("item_id"), lit(fold_count)))


def predict_out_of_fold(
    folds_df: DataFrame, fit: Callable[[DataFrame], Scorer]
) -> DataFrame:
    """Score each ``fold`` with a model that ``fit`` trains on the remaining folds.

    A few folds run concurrently. Predictions are written to Parquet so the models can be released.
    """
    spark = folds_df.sparkSession
    df = checkpointed(folds_df)
    predictions_dir = Folder.given_or_new(spark, None) / "out_of_fold"

    def score_fold(fold: int) -> None:
        scored_df = fit(df.filter(col("fold") != fold))(df.filter(col("fold") == fold))
        scored_df.drop("fold").write.parquet((predictions_dir / f"fold={fold}").path)

    folds = [fold for (fold,) in df.select("fold").distinct().collect()]
    if len(folds) < 2:
        raise EmptyInputError("there are too few labelled items to fill two folds")
    run_concurrently(spark, [partial(score_fold, fold) for fold in folds])
    return spark.read.parquet(predictions_dir.path)


def cross_validate_risk(
    folds_df: DataFrame, boosting: Boosting = Boosting()
) -> DataFrame:
    """Compute classifier metrics on pooled out-of-fold predictions rather than averaging by fold."""

    def fit(train_df: DataFrame) -> Scorer:
        return partial(
            with_risk, classifier=fit_classifier(train_df, boosting.classifier())
        )

    predictions_df = predict_out_of_fold(folds_df, fit)
    return metrics.compute_ranking_metrics(
        predictions_df, col("expiry_label"), col("expiry_risk")
    )


def cross_validate_discount(
    folds_df: DataFrame, boosting: Boosting = Boosting()
) -> DataFrame:
    """Compute regression metrics on pooled out-of-fold predictions, refitting both models per fold."""
    labelled_df = folds_df.filter(col("discount_label").isNotNull())
    predictions_df = predict_out_of_fold(
        labelled_df, partial(fit_models, boosting=boosting)
    )
    return metrics.regression_metrics(
        predictions_df, col("discount_label"), col("predicted_discount")
    )


def evaluate_holdout(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute the expiry risk ROC AUC and the discount MAE on the holdout set."""
    test_df = scored_df.filter(is_test_item())
    ranking_df = metrics.compute_ranking_metrics(
        test_df, col("expiry_label"), col("expiry_risk")
    )
    errors_df = metrics.regression_metrics(
        test_df, col("discount_label"), col("predicted_discount")
    )
    return {"auc": ranking_df.first()["auc"], "mae": errors_df.first()["mae"]}


def boosting_curve(df: DataFrame, models: MarkdownModels) -> DataFrame:
    """Compute the regressor's train and test RMSE after each boosting iteration."""
    spark = df.sparkSession
    labelled_df = checkpointed(
        with_risk(df.dropna(subset="discount_label"), models.classifier)
    )
    tree_count = models.regressor.getNumTrees

    def compute_rmse_curve(split_filter: Column) -> list[float | None]:
        examples_df = build_training_set(
            labelled_df.filter(split_filter), STACKED_FEATURES, "discount_label"
        )
        if examples_df.isEmpty():
            return [None] * tree_count
        return [
            sqrt(loss)
            for loss in models.regressor.evaluateEachIteration(examples_df, "squared")
        ]

    train_rmse = compute_rmse_curve(~is_test_item())
    test_rmse = compute_rmse_curve(is_test_item())
    best_iteration = min(range(tree_count), key=lambda i: test_rmse[i] or 0.0)
    iteration = col("id").cast("int")
    return spark.range(tree_count, numPartitions=1).select(
        (iteration + 1).alias("tree_count"),
        lit(labelled_df.count()).cast("long").alias("labelled_count"),
        lit(train_rmse).cast("array<double>")[iteration].alias("train_rmse"),
        lit(test_rmse).cast("array<double>")[iteration].alias("test_rmse"),
        (iteration == best_iteration).alias("is_best"),
    )
