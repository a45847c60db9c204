"""Training data and predictions for the stacked models built on measured daily store features.

Training and scoring both read the daily feature table to avoid training-serving skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from shelfprice.models.boosting import MarkdownModels
from shelfprice.operators.features import FEATURES
from shelfprice.operators.joins import copartitioned_join
from shelfprice.operators.keys import ITEM_STORE
from shelfprice.operators.pricing import TieredRuleScorer, with_markdown
from shelfprice.policy import HORIZON_HOURS

# Stock with fewer hours of shelf life than this is labelled as expiring.
EXPIRING_HOURS = 72

_ITEM_STORE_DATE_KEYS = [*ITEM_STORE, "snapshot_date"]


def with_price_and_hours(snapshots_df: DataFrame, ledgers_df: DataFrame) -> DataFrame:
    """Join feature snapshots to that day's price and shelf life, shared across units of measure."""
    inventory_df = ledgers_df.groupBy(*_ITEM_STORE_DATE_KEYS).agg(
        F.max("current_price").alias("current_price"),
        F.max("shelf_life_hours").alias("hours_to_close"),
        max_by("uom", struct("stock", "uom")).alias("uom"),
    )
    return copartitioned_join(
        snapshots_df, inventory_df, _ITEM_STORE_DATE_KEYS, "inner"
    )


def build_training_matrix(snapshots_df: DataFrame) -> DataFrame:
    """Return the features with an expiry label and the rule-based tier discount as a second label."""
    return TieredRuleScorer()(snapshots_df).select(
        *FEATURES,
        (col("hours_to_close") < EXPIRING_HOURS).cast("int").alias("expiry_label"),
        col("raw_discount").alias("discount_label"),
    )


def predict_markdowns(snapshots_df: DataFrame, models: MarkdownModels) -> DataFrame:
    """Predict a markdown for every row, recommending it only within ``HORIZON_HOURS`` of expiry."""
    in_horizon = col("hours_to_close") < HORIZON_HOURS
    markdowns_df = with_markdown(models(snapshots_df)).withColumn(
        "recommended", col("recommended") & in_horizon
    )
    return markdowns_df.withColumnRenamed("snapshot_date", "recommendation_date")
