"""Daily model-based pricing: prices and explanations for every item and store.

These models are trained on the stores' observed daily features. They are saved in ``by_store``
under ``model_dir``, separately from the models trained on the item table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfprice.clock import DEFAULT_WEEK, DateRange
from shelfprice.functions.money import DISCOUNT_TYPE
from shelfprice.models import explanations, measured
from shelfprice.models.boosting import Boosting
from shelfprice.models.explanations import REASON_COLUMNS
from shelfprice.models.store import ModelStore
from shelfprice.operators import pricing, serving
from shelfprice.plans.upstream import get_table_provider
from shelfprice.session import checkpointed
from shelfprice.sources.folders import Folder
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.schemas import INVENTORY_FEATURES, UNIT_COSTS
from shelfprice.sources.warehouse import Warehouse

__all__ = ["explained_store_prices", "serve_model_markdowns"]

TRAINING_DAYS = 6


def explained_store_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    tables_dir: str | None = None,
    day: date = DEFAULT_WEEK.last,
    training_days: int = TRAINING_DAYS,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Write a day's predicted price per item and store, with explanations in French and Dutch.

    Unless both models are saved, they are first trained on the morning snapshots of the preceding
    ``training_days`` days.
    """
    tables = get_table_provider(Inputs(spark, data_dir), tables_dir)
    model_path = f"{model_dir}/by_store" if model_dir else None
    is_saved = model_path and ModelStore(Folder(spark, model_path)).saved_regressor()
    dates = DateRange.ending(day, 1 if is_saved else 1 + training_days)
    ledgers = checkpointed(tables.morning_ledgers(dates))
    snapshots = tables.feature_snapshots(dates, ledgers)
    features = checkpointed(measured.with_price_and_hours(snapshots, ledgers))

    training_matrix = measured.build_training_matrix(
        features.filter(col("snapshot_date") < day)
    )
    model_store = ModelStore.open(model_path, training_matrix, boosting)
    model_store.train_if_incomplete(training_matrix, boosting)
    models = model_store.load()
    saved_regressor = model_store.saved_regressor()
    leaves = explanations.load_leaves(
        spark, saved_regressor.path, models.regressor.treeWeights
    )

    predictions = measured.predict_markdowns(
        features.filter(col("snapshot_date") == day), models
    )
    table = Warehouse(spark, output_dir).explained_prices(day)
    stored = table.replace(explanations.explain(predictions, leaves))
    return stored.drop("uom", "stock", "sales_velocity_7d", "recommendation_date")


def serve_model_markdowns(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    tables_dir: str | None = None,
    day: date = DEFAULT_WEEK.last,
    store_id: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Publish a day's store lists from predicted prices, and return them for one or all stores.

    Markdowns below the margin floor are held for manager review instead of being listed. A store's
    upload overrides its list and is never held.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    options = {
        "model_dir": model_dir,
        "tables_dir": tables_dir,
        "day": day,
        "boosting": boosting,
    }
    explained_store_prices(spark, data_dir, output_dir=warehouse.folder.path, **options)

    recommendations = warehouse.explained_prices(day).read().filter("recommended")
    rounded = recommendations.withColumn(
        "discount_pct", F.round("discount_pct", 4).cast(DISCOUNT_TYPE)
    )
    checked = checkpointed(pricing.check_margin_floor(rounded, inputs.read(UNIT_COSTS)))
    is_held = col("status") == pricing.HELD
    warehouse.held_model_markdowns(day).replace(checked.filter(is_held))

    uploads = get_table_provider(inputs, tables_dir).uploads_in_force(day)
    catalogue = inputs.read(INVENTORY_FEATURES)
    lists = serving.store_lists(
        checked.filter(~is_held), uploads, catalogue, "model", REASON_COLUMNS
    )
    return (
        warehouse.model_lists(day)
        .replace(lists)
        .filter(serving.matches_store(store_id))
    )
