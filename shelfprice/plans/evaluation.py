"""Jobs that evaluate the models on held-out items.

For small pilot datasets, ``fold_count=None`` runs leave-one-out cross-validation, which requires
one fit per item.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shelfprice.models import validation
from shelfprice.models.boosting import Boosting, predicted_label, with_risk
from shelfprice.models.store import ModelStore
from shelfprice.plans.features import feature_matrix
from shelfprice.session import checkpointed

__all__ = [
    "cross_validate_risk",
    "cross_validate_discount",
    "holdout_evaluation",
    "boosting_curve",
]

log = logging.getLogger(__name__)


def cross_validate_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    fold_count: int | None = 3,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Compute the classifier's metrics on pooled out-of-fold predictions."""
    folds = validation.with_folds(feature_matrix(spark, data_dir), fold_count)
    item_count = col("positive_count") + col("negative_count")
    return validation.cross_validate_risk(folds, boosting).select(
        coalesce(lit(fold_count), item_count).cast("int").alias("fold_count"),
        item_count.alias("item_count"),
        "positive_count",
        "tp",
        "fp",
        "fn",
        "tn",
        "precision_score",
        "recall_score",
        "f1_score",
        "auc",
    )


def cross_validate_discount(
    spark: SparkSession,
    data_dir: str,
    *,
    fold_count: int | None = 3,
    boosting: Boosting = Boosting(),
    model_dir: str | None = None,
    true_labels: bool = False,
) -> DataFrame:
    """Compute the stacked regressor's pooled out-of-fold errors, refitting both models per fold.

    By default, each fold's classifier is trained on predictions from the saved classifier, which
    has seen every item, causing slight data leakage. Set ``true_labels`` to train on the
    ground-truth labels and avoid it.
    """
    matrix = feature_matrix(spark, data_dir)
    if not true_labels:
        store = ModelStore.open(model_dir, matrix, boosting)
        if not store.saved_classifier():
            store.train_classifier(matrix, boosting)
        scored = with_risk(matrix, store.load_classifier())
        matrix = scored.withColumn("expiry_label", predicted_label())
    folds = validation.with_folds(matrix, fold_count)
    return validation.cross_validate_discount(folds, boosting).select(
        coalesce(lit(fold_count), "item_count").cast("int").alias("fold_count"),
        "item_count",
        "target_min",
        "target_max",
        "baseline_mae",
        "mae",
        "rmse",
        "margin_recovery",
        "prediction_min",
        "prediction_max",
    )


def holdout_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train on 80% of the items, score all items and evaluate on the held-out 20%.

    The holdout ROC AUC and mean absolute error are logged and saved with the models.
    """
    matrix = checkpointed(feature_matrix(spark, data_dir))
    store, training = _prepare_holdout_store(model_dir, matrix, boosting)
    store.train(training, boosting)
    scored = checkpointed(
        store.load()(matrix).select(
            "item_id",
            validation.is_test_item().alias("is_test"),
            "expiry_label",
            "discount_label",
            "expiry_risk",
            "predicted_discount",
        )
    )
    metrics = validation.evaluate_holdout(scored)
    log.info("On the held-out items: %s", metrics)
    store.evaluations.record(**metrics)
    return scored


def boosting_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Compute the holdout regressor's errors per boosting iteration, for tuning the tree count.

    Uses the models saved by ``holdout_evaluation``, training them first if they are missing.
    """
    matrix = checkpointed(feature_matrix(spark, data_dir))
    store, training = _prepare_holdout_store(model_dir, matrix, boosting)
    store.train_if_incomplete(training, boosting)
    return validation.boosting_curve(matrix, store.load())


def _prepare_holdout_store(
    model_dir: str | None, matrix: DataFrame, boosting: Boosting
) -> tuple[ModelStore, DataFrame]:
    """Return a model store separate from the pricing models, along with the training split."""
    training = matrix.filter(~validation.is_test_item())
    holdout_dir = f"{model_dir}/holdout" if model_dir else None
    return ModelStore.open(holdout_dir, training, boosting), training
