"""Retraining on the discounts that stores applied, with champion/challenger model promotion."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from shelfprice.errors import MissingModelError
from shelfprice.functions.money import clipped_discount
from shelfprice.models.boosting import Boosting, fit_regressor, with_predicted_discount
from shelfprice.operators import decisions, pricing, signals
from shelfprice.operators.features import FEATURES
from shelfprice.operators.joins import copartitioned_join
from shelfprice.operators.keys import ITEM_STORE
from shelfprice.session import checkpointed, run_concurrently
from shelfprice.sources.folders import Folder, Version, VersionedFolder

log = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """Test metrics for a model version and for a baseline that predicts the mean training label."""

    model_version: int
    train_rows: int
    test_rows: int
    constant_mae: float | None
    mae: float | None


class ModelRegistry:
    """Versioned storage for retrained regressors and their promotion history."""

    def __init__(self, folder: Folder) -> None:
        self._models = VersionedFolder(folder / "retrained")
        self._promotions = VersionedFolder(folder / "production")

    def production_version(self) -> int | None:
        """Return the most recently promoted version number, if any."""
        promotion = self._promotions.newest()
        return promotion.notes["model_version"] if promotion else None

    def version(self, number: int) -> Version:
        """Look up a version's folder and saved metrics."""
        for version in self._models.newest_first():
            if version.number == number:
                return version
        raise MissingModelError(
            f"there is no version {number} in {self._models.folder.path}"
        )

    def load(self, number: int) -> GBTRegressionModel:
        """Load a model version, whether or not it is in production."""
        return GBTRegressionModel.load(self.version(number).path)

    def add(self, model: GBTRegressionModel, **metrics: float | None) -> int:
        """Save a model as the next version and return its version number."""
        return self._models.publish(
            lambda target: model.save(target.path), **metrics
        ).number

    def promote(self, number: int) -> None:
        """Promote a version to production. Promote an earlier version to roll back."""
        self._promotions.record(model_version=self.version(number).number)
        log.info("Version %d of the discount regressor is in production", number)


def build_discount_examples(events_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Build an example per applied markdown: point-in-time features labelled with the discount."""
    applied_df = signals.with_point_in_time_features(
        decisions.get_queued_approvals(events_df), snapshots_df
    )
    label = clipped_discount(col("discount_pct")).cast("double")
    return applied_df.filter(col("snapshot_date").isNotNull()).select(
        "decision_date", *FEATURES, label.alias("discount_label")
    )


def retrain(
    examples_df: DataFrame,
    registry: ModelRegistry,
    cutoffs: Sequence[date],
    boosting: Boosting = Boosting(),
) -> list[EvaluationResult]:
    """Train a version on the examples before each cutoff and evaluate all on a shared test set.

    The test set is the examples on or after the latest cutoff. Each version in turn is promoted if
    its test MAE is strictly lower than the production model's, or if no model is in production.
    """
    examples_df = checkpointed(examples_df)
    test_df = examples_df.filter(col("decision_date") >= max(cutoffs))
    train_dfs = [
        examples_df.filter(col("decision_date") < cutoff) for cutoff in cutoffs
    ]
    fit_tasks = [partial(fit_regressor, df, boosting, FEATURES) for df in train_dfs]

    champion_version = registry.production_version()
    champion_mae = (
        _compute_test_mae(test_df, registry.load(champion_version))
        if champion_version
        else None
    )
    results = []
    for train_df, model in zip(
        train_dfs, run_concurrently(examples_df.sparkSession, fit_tasks)
    ):
        metrics = _evaluate_model(train_df, test_df, model)
        result = EvaluationResult(registry.add(model, **metrics), **metrics)
        if champion_version is None or (
            result.mae is not None and result.mae < champion_mae
        ):
            champion_version = result.model_version
            champion_mae = result.mae
            registry.promote(champion_version)
        results.append(result)
    return results


def reprice_with_production_model(
    recommendations_df: DataFrame, snapshots_df: DataFrame, registry: ModelRegistry
) -> DataFrame:
    """Reprice a single day's recommendations using that day's features and the production model."""
    version = registry.production_version()
    features_df = snapshots_df.select(*ITEM_STORE, *FEATURES)
    joined_df = copartitioned_join(
        recommendations_df.drop(*FEATURES), features_df, ITEM_STORE
    )
    scored_df = with_predicted_discount(joined_df, registry.load(version), FEATURES)
    return pricing.repriced(
        scored_df, col("raw_discount"), lit(version).alias("model_version")
    )


def _evaluate_model(
    train_df: DataFrame, test_df: DataFrame, model: GBTRegressionModel
) -> dict:
    label = col("discount_label")
    train_rows, mean_label = train_df.agg(count("*"), avg(label)).first()
    test_rows, constant_mae = test_df.agg(
        count("*"), avg(F.abs(label - mean_label))
    ).first()
    return {
        "train_rows": train_rows,
        "test_rows": test_rows,
        "constant_mae": constant_mae,
        "mae": _compute_test_mae(test_df, model),
    }


def _compute_test_mae(test_df: DataFrame, model: GBTRegressionModel) -> float | None:
    # Aggregate as decimals so identical models get the same MAE regardless of task completion order.
    abs_error = F.abs(col("predicted_discount") - col("discount_label")).cast(
        "decimal(18,17)"
    )
    return (
        with_predicted_discount(test_df, model, FEATURES)
        .agg(avg(abs_error).cast("double"))
        .first()[0]
    )
