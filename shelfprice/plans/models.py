"""Training and scoring jobs for the expiry classifier and the discount regressor.

Models are saved in ``model_dir``. If it is omitted, jobs with the same feature table and
settings share a folder (see ``ModelStore.open``), so only the first job needs to train.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfprice.clock import DEFAULT_AS_OF, get_business_date
from shelfprice.models import explanations, scoring
from shelfprice.models.boosting import Boosting, predicted_label, with_risk
from shelfprice.models.explanations import REASON_COLUMNS
from shelfprice.models.store import ModelStore
from shelfprice.operators import features, pricing, serving
from shelfprice.plans.features import feature_matrix, get_or_create_feature_table
from shelfprice.plans.upstream import get_table_provider
from shelfprice.session import checkpointed
from shelfprice.sources.folders import Folder
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.warehouse import Warehouse

__all__ = [
    "train_expiry_risk",
    "train_discount",
    "load_or_fit_models",
    "score_markdowns",
    "scored_item_records",
    "cache_model_scores",
    "model_recommended_prices",
    "explain_markdowns",
]


def train_expiry_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    tables_dir: str | None = None,
    boosting: Boosting = Boosting(),
    classifier: Estimator | None = None,
) -> DataFrame:
    """Fit and save the expiry classifier, and return the saved model's prediction for each item.

    To override the default, pass any probabilistic MLlib ``classifier`` along with a ``model_dir``.
    """
    if classifier and not model_dir:
        raise ValueError("a classifier of your own needs a model_dir of its own")
    features_df = checkpointed(feature_matrix(spark, data_dir, tables_dir=tables_dir))
    model_store = ModelStore.open(model_dir, features_df, boosting)
    model_store.train_classifier(features_df, boosting, classifier)
    return with_risk(features_df, model_store.load_classifier()).select(
        "item_id",
        "expiry_label",
        "expiry_risk",
        predicted_label().alias("predicted_label"),
    )


def train_discount(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    tables_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Fit and save the discount regressor, and score each item.

    Uses the saved classifier's risk score as a feature, and fails if no classifier is saved.
    """
    features_df = checkpointed(feature_matrix(spark, data_dir, tables_dir=tables_dir))
    model_store = ModelStore.open(model_dir, features_df, boosting)
    model_store.train_regressor(features_df, boosting)
    scored_df = model_store.load()(features_df)
    return scored_df.select(
        "item_id", "discount_label", "expiry_risk", "predicted_discount"
    )


def load_or_fit_models(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    tables_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Score every item with the saved models, fitting and saving both if either is missing."""
    features_df = checkpointed(feature_matrix(spark, data_dir, tables_dir=tables_dir))
    model_store = ModelStore.open(model_dir, features_df, boosting)
    fitted_col = lit(model_store.train_if_incomplete(features_df, boosting)).alias(
        "fitted"
    )
    return model_store.load()(features_df).select(
        "item_id", fitted_col, "expiry_risk", "predicted_discount"
    )


def score_markdowns(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    tables_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Return the markdowns recommended by the saved models, most urgent first."""
    items_df = get_table_provider(Inputs(spark, data_dir), tables_dir).items()
    if items_df.isEmpty():
        score_cols = ("expiry_risk", "raw_discount", "predicted_discount")
        return scoring.build_markdown_list(
            items_df.withColumns(dict.fromkeys(score_cols, lit(0.0)))
        )
    models = load_or_train_models(items_df, model_dir, boosting).load()
    return scoring.build_markdown_list(scoring.score_items(items_df, models))


def scored_item_records(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    tables_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Return the models' markdown list as nested records for the store app."""
    markdowns_df = score_markdowns(
        spark, data_dir, model_dir=model_dir, tables_dir=tables_dir, boosting=boosting
    )
    records_df = serving.build_app_records(
        markdowns_df.withColumn("expiry_risk", col("expiry_risk").cast("double")),
        "recommended",
        "expiry_risk",
        "sales_velocity_7d",
    )
    return records_df.select("list_position", "item", "rec")


def cache_model_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Write the saved models' risk and discount predictions to the stored feature table."""
    table = get_or_create_feature_table(
        Inputs(spark, data_dir), Warehouse(spark, output_dir)
    )
    items_df = table.read()
    models = load_or_train_models(items_df, model_dir, boosting).load()
    return table.replace(scoring.with_cached_scores(items_df, models))


def model_recommended_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    tables_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    current_state: bool = False,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Write the day's recommendations using the saved models instead of the rule-based tiers.

    Check ``feature_drift`` first: ledger features are computed differently from item features.
    """
    provider = get_table_provider(Inputs(spark, data_dir), tables_dir, current_state)
    models = load_or_train_models(provider.items(), model_dir, boosting).load()
    recommendations_df = pricing.recommend(provider.ledger(as_of), models)
    return (
        Warehouse(spark, output_dir)
        .model_recommendations(get_business_date(as_of))
        .replace(recommendations_df)
    )


def explain_markdowns(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    tables_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Return each item's SHAP values and its top three reasons in French and Dutch."""
    items_df = features.parse_items(
        get_table_provider(Inputs(spark, data_dir), tables_dir).items()
    )
    model_store = load_or_train_models(items_df, model_dir, boosting)
    models = model_store.load()
    regressor_folder = model_store.saved_regressor()
    leaves = explanations.load_leaves(
        spark, regressor_folder.path, models.regressor.treeWeights
    )
    return explanations.explain(scoring.score_items(items_df, models), leaves).select(
        "item_id",
        "raw_discount",
        "base_value",
        "contributions",
        "top_features",
        *REASON_COLUMNS,
    )


def load_or_train_models(
    items_df: DataFrame, model_dir: str | None, boosting: Boosting
) -> ModelStore:
    """Return the model store, fitting both models on the feature table if either is missing."""
    if (
        model_dir
        and (
            model_store := ModelStore(Folder(items_df.sparkSession, model_dir))
        ).saved_regressor()
    ):
        return model_store
    features_df = features.feature_matrix(features.parse_items(items_df))
    model_store = ModelStore.open(model_dir, features_df, boosting)
    model_store.train_if_incomplete(features_df, boosting)
    return model_store
