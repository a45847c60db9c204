"""SHAP explanations for the discount regressor's predictions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, get, lit, sort_array, struct

from shelfprice.functions.labels import LANGUAGES, format_feature_reasons
from shelfprice.models import shapley
from shelfprice.models.boosting import STACKED_FEATURES, feature_array
from shelfprice.models.shapley import Leaf, TreeNode, contributions, extract_leaves
from shelfprice.operators.features import FEATURES

cloudpickle.register_pickle_by_value(shapley)

REASON_COLUMNS = tuple(f"reason_{lang}" for lang in LANGUAGES)


def load_leaves(
    spark: SparkSession, regressor_dir: str, tree_weights: Sequence[float]
) -> list[Leaf]:
    """Collect a saved regressor's leaves. Their count is bounded by hyperparameters, not data size."""
    nodes_df = spark.read.parquet(f"{regressor_dir}/data").select(
        "treeID", "nodeData.*"
    )
    trees: dict[int, dict[int, TreeNode]] = defaultdict(dict)
    for tree_id, node_id, *fields in nodes_df.select(
        "treeID",
        "id",
        "prediction",
        "rawCount",
        "leftChild",
        "rightChild",
        "split.featureIndex",
        get("split.leftCategoriesOrThreshold", 0),
    ).collect():
        trees[tree_id][node_id] = TreeNode(*fields)
    return [
        leaf
        for i, weight in enumerate(tree_weights)
        for leaf in extract_leaves(trees[i], weight)
    ]


def explain(scored_df: DataFrame, leaves: list[Leaf], top_k: int = 3) -> DataFrame:
    """Add each row's SHAP values, top features and localized reasons for store staff.

    The stacked risk score also gets a SHAP value, but is excluded from the reasons because staff
    can't act on it.
    """
    explained_df = scored_df.select(
        "*",
        lit(sum(leaf.expected for leaf in leaves)).alias("base_value"),
        _compute_shap_values(leaves, feature_array(STACKED_FEATURES)).alias(
            "contributions"
        ),
    )
    candidates = [
        struct(
            (-F.abs(col("contributions")[index])).alias("weakness"),
            lit(index).alias("place"),
            lit(name).alias("name"),
        )
        for index, name in enumerate(FEATURES)
    ]
    top_features = F.slice(sort_array(array(*candidates)), 1, top_k)["name"]
    return explained_df.withColumn("top_features", top_features).withColumns(
        {
            f"reason_{lang}": format_feature_reasons(col("top_features"), lang)
            for lang in LANGUAGES
        }
    )


def _compute_shap_values(leaves: list[Leaf], features: Column) -> Column:
    feature_count = len(STACKED_FEATURES)

    @arrow_udf("array<double>")
    def shap_values(batch: pa.Array) -> pa.Array:
        values = contributions(
            leaves, batch.flatten().to_numpy().reshape(-1, feature_count)
        )
        return pa.ListArray.from_arrays(
            range(0, values.size + 1, feature_count), values.ravel()
        )

    return shap_values(features)
