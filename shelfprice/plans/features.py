"""Jobs that load and profile the item feature table and evaluate the rule-based baseline."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from shelfprice.clock import DEFAULT_AS_OF
from shelfprice.errors import EmptyInputError
from shelfprice.operators import features, metrics
from shelfprice.operators.pricing import compute_same_day_markdowns
from shelfprice.plans.upstream import get_table_provider
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.schemas import FEATURE_UPDATES, INVENTORY_FEATURES
from shelfprice.sources.tables import VersionedTable
from shelfprice.sources.warehouse import Warehouse

__all__ = [
    "upsert_features",
    "feature_matrix",
    "label_profile",
    "feature_quantiles",
    "feature_drift",
    "classification_metrics",
    "roc_auc",
    "regression_metrics",
]


def upsert_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert item updates into the feature table and quarantine those with a null ``item_id``."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    updates = inputs.read(FEATURE_UPDATES)
    warehouse.refused_updates.upsert(updates.filter(col("item_id").isNull()).distinct())
    table = get_or_create_feature_table(inputs, warehouse)
    upserted = table.upsert(features.build_latest_feature_rows(updates))
    merged = table.read()
    source_count = updates.agg(count_distinct("item_id")).first()[0]
    target_count = merged.count()
    if target_count < source_count:
        raise RuntimeError(
            f"{source_count} items were sent, but the table holds {target_count}"
        )
    return features.with_merge_result(merged, inputs.read(INVENTORY_FEATURES), upserted)


def feature_matrix(
    spark: SparkSession, data_dir: str, *, tables_dir: str | None = None
) -> DataFrame:
    """Return the six model features and two training labels per item.

    Raises ``EmptyInputError`` if there are no items.
    """
    items = get_table_provider(Inputs(spark, data_dir), tables_dir).items()
    if items.isEmpty():
        raise EmptyInputError(f"{INVENTORY_FEATURES.name} has no rows")
    return features.feature_matrix(items)


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and the exact distribution of the discount label."""
    return features.label_profile(_load_feature_matrix(Inputs(spark, data_dir)))


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, range and approximate quartiles for each feature and the discount label."""
    return features.compute_column_quantiles(
        _load_feature_matrix(Inputs(spark, data_dir))
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    tables_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    current_state: bool = False,
) -> DataFrame:
    """Measure drift between the training features and the ledger's serving features."""
    provider = get_table_provider(Inputs(spark, data_dir), tables_dir, current_state)
    return features.compute_drift(
        features.feature_matrix(provider.items()), provider.ledger(as_of)
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the same-day rule's risk against the expiry label, as the classifier baseline."""
    scored = _compute_rule_scores(Inputs(spark, data_dir))
    return metrics.classification_metrics(
        scored, features.expiry_label(), col("expiry_risk")
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the same-day rule's risk and of each stored feature."""
    scores = {name: col(name) for name in features.STORED_FEATURES}
    scores["rule_risk"] = col("expiry_risk")
    return metrics.compute_roc_auc(
        _compute_rule_scores(Inputs(spark, data_dir)), features.expiry_label(), scores
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the same-day rule against the discount label, as the regressor baseline."""
    scored = _compute_rule_scores(Inputs(spark, data_dir))
    errors = metrics.regression_metrics(
        scored, features.discount_label(), col("discount_pct")
    )
    return errors.drop("baseline_mae")


def get_or_create_feature_table(inputs: Inputs, warehouse: Warehouse) -> VersionedTable:
    """Return the stored feature table, initializing it from the input table if it is missing."""
    if not warehouse.items.exists():
        warehouse.items.replace(inputs.read_for_parsing(INVENTORY_FEATURES))
    return warehouse.items


def _load_feature_matrix(inputs: Inputs) -> DataFrame:
    return features.feature_matrix(inputs.read_for_parsing(INVENTORY_FEATURES))


def _compute_rule_scores(inputs: Inputs) -> DataFrame:
    """Add the same-day rule's risk and discount (0 if null), preserving the stored features."""
    items = inputs.read(INVENTORY_FEATURES).withColumn(
        "own_velocity", col("sales_velocity_7d")
    )
    return compute_same_day_markdowns(items).withColumns(
        {
            "expiry_risk": coalesce("expiry_risk", lit(0)),
            "discount_pct": coalesce("discount_pct", lit(0)),
            "sales_velocity_7d": col("own_velocity"),
        }
    )
