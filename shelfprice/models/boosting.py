"""Training and scoring for the two MLlib gradient-boosted tree models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from shelfprice.errors import EmptyInputError
from shelfprice.functions.money import clipped_discount
from shelfprice.operators.features import FEATURES
from shelfprice.operators.metrics import RISK_THRESHOLD
from shelfprice.session import checkpointed

# The regressor uses the classifier's risk score as a seventh feature.
STACKED_FEATURES = (*FEATURES, "expiry_risk")

# MLlib trees don't support missing values. A sentinel far below any real value lets them split on
# missingness, needs no fitted imputer, and works even for an all-null feature.
MISSING_SENTINEL = -1e30

# Each task scans its examples (up to 300 bytes each) once per level of every tree.
EXAMPLES_PER_PARTITION = 200_000

# Duplicate examples are distributed in chunks, sized so that this many fill a partition.
_CHUNKS_PER_PARTITION = 10


@dataclass(frozen=True)
class Boosting:
    """Training configuration for a gradient-boosted model.

    Examples are hash-partitioned by content. The partition count is the smallest multiple of
    ``partitions`` that averages at most ``EXAMPLES_PER_PARTITION`` examples per partition. MLlib
    samples split thresholds per partition, so the count is independent of the number of cores:
    the same data and configuration produce the same model on any cluster.
    """

    trees: int = 50
    depth: int = 3
    learning_rate: float = 0.1
    seed: int = 42
    bins: int = 64
    partitions: int = 4

    def classifier(self) -> GBTClassifier:
        """Create an unfitted classifier with this configuration."""
        return GBTClassifier(**self._parameters())

    def regressor(self) -> GBTRegressor:
        """Create an unfitted regressor with this configuration."""
        return GBTRegressor(**self._parameters())

    def _parameters(self) -> dict[str, Any]:
        return {
            "maxIter": self.trees,
            "maxDepth": self.depth,
            "stepSize": self.learning_rate,
            "seed": self.seed,
            "maxBins": self.bins,
        }


@dataclass(frozen=True)
class MarkdownModels:
    """A classifier and its stacked regressor, usable as a scorer for ``pricing.recommend``."""

    classifier: Model
    regressor: GBTRegressionModel

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Add ``expiry_risk``, ``raw_discount`` and the clipped ``predicted_discount``."""
        return with_predicted_discount(with_risk(rows, self.classifier), self.regressor)


def feature_array(names: Sequence[str]) -> Column:
    """Assemble the features into an array, replacing null, NaN and infinity with the sentinel."""
    values = (col(name).cast("double") for name in names)
    return array(
        *(
            when(F.abs(value) < -MISSING_SENTINEL, value).otherwise(MISSING_SENTINEL)
            for value in values
        )
    )


def build_training_set(rows: DataFrame, names: Sequence[str], label: str) -> DataFrame:
    """Return the labelled rows as MLlib ``features`` and ``label`` columns."""
    return rows.filter(col(label).isNotNull()).select(
        array_to_vector(feature_array(names)).alias("features"),
        col(label).cast("double").alias("label"),
    )


def fit_classifier(
    rows: DataFrame, classifier: Estimator, partitions: int = Boosting.partitions
) -> Model:
    """Fit any probabilistic MLlib classifier on the six base features."""
    return _fit_deterministic(
        classifier, build_training_set(rows, FEATURES, "expiry_label"), partitions
    )


def fit_regressor(
    rows: DataFrame,
    boosting: Boosting = Boosting(),
    names: Sequence[str] = STACKED_FEATURES,
    label: str = "discount_label",
) -> GBTRegressionModel:
    """Fit a discount regressor. The default features require an ``expiry_risk`` column."""
    return _fit_deterministic(
        boosting.regressor(),
        build_training_set(rows, names, label),
        boosting.partitions,
    )


def fit_models(matrix: DataFrame, boosting: Boosting = Boosting()) -> MarkdownModels:
    """Fit the classifier, then fit the regressor using its in-sample risk scores."""
    classifier = fit_classifier(matrix, boosting.classifier(), boosting.partitions)
    return MarkdownModels(
        classifier, fit_regressor(with_risk(matrix, classifier), boosting)
    )


def with_risk(rows: DataFrame, classifier: Model) -> DataFrame:
    """Add ``expiry_risk``, the probability that the item is about to expire."""
    risk = vector_to_array(col("probability"))[1]
    return _with_model_output(rows, classifier, FEATURES, "expiry_risk", risk)


def with_predicted_discount(
    rows: DataFrame,
    regressor: GBTRegressionModel,
    names: Sequence[str] = STACKED_FEATURES,
) -> DataFrame:
    """Add the regressor's ``raw_discount`` and the clipped ``predicted_discount``."""
    scored_df = _with_model_output(
        rows, regressor, names, "raw_discount", col("prediction")
    )
    return scored_df.withColumn(
        "predicted_discount", clipped_discount(col("raw_discount"))
    )


def predicted_label() -> Column:
    """Threshold ``expiry_risk`` into a binary class label."""
    return (col("expiry_risk") >= RISK_THRESHOLD).cast("int")


def _fit_deterministic(
    estimator: Estimator, examples_df: DataFrame, partitions: int
) -> Any:
    """Fit the estimator on examples partitioned and sorted by content hash.

    MLlib samples split thresholds by row position. This layout makes the model independent of
    input order and partitioning, and larger inputs produce more tasks rather than larger ones.
    """
    counts_df = checkpointed(
        examples_df.groupBy("features", "label").agg(count("*").alias("copies"))
    )
    (example_count,) = counts_df.agg(F.sum("copies")).first()
    if not example_count:
        raise EmptyInputError("there are no labelled rows to fit a model on")
    multiplier = ceil(example_count / (partitions * EXAMPLES_PER_PARTITION))
    return estimator.fit(
        checkpointed(_repartition_examples(counts_df, partitions * multiplier))
    )


def _repartition_examples(counts_df: DataFrame, partitions: int) -> DataFrame:
    """Repartition and expand counts back into rows, salting frequent examples to avoid skew."""
    chunk_size = lit(EXAMPLES_PER_PARTITION // _CHUNKS_PER_PARTITION)
    copies, start = col("copies"), col("start")
    partition_key = xxhash64("features", "label").bitwiseXOR(start)
    return (
        counts_df.withColumn("start", explode(sequence(lit(0), copies - 1, chunk_size)))
        .repartition(partitions, partition_key)
        .sortWithinPartitions(partition_key)
        .withColumn(
            "copy", explode(sequence(start, least(start + chunk_size, copies) - 1))
        )
        .select("features", "label")
    )


def _with_model_output(
    rows: DataFrame, model: Model, names: Sequence[str], name: str, output: Column
) -> DataFrame:
    scored_df = model.transform(
        rows.withColumn("features", array_to_vector(feature_array(names)))
    )
    # The explode blocks predicate pushdown, which would rerun the model for each reference in a filter.
    computed_once = explode(array(output))
    return scored_df.select(*rows.drop(name).columns, computed_once.alias(name))
