"""Model scoring for store markdown lists, the feature table and item updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from shelfprice.functions.dates import utc_date
from shelfprice.functions.money import DISCOUNT_TYPE, SCORE_TYPE
from shelfprice.models.boosting import MarkdownModels
from shelfprice.operators.features import STORED_FEATURES, with_price_mean
from shelfprice.operators.ordering import with_row_number
from shelfprice.operators.pricing import with_markdown
from shelfprice.policy import Guardrails
from shelfprice.session import checkpointed


def score_items(items_df: DataFrame, models: MarkdownModels) -> DataFrame:
    """Score feature table rows. Cached scores are never used as model inputs."""
    return models(with_price_mean(items_df))


def build_markdown_list(scored_df: DataFrame) -> DataFrame:
    """Return the items with a recommended markdown, ranked by shortest remaining shelf life.

    Price and confidence are computed from unrounded scores, which are then rounded for display.
    """
    clipped_df = scored_df.withColumn("raw_discount", col("predicted_discount"))
    recommended_df = (
        with_markdown(clipped_df)
        .filter("recommended")
        .select(
            "item_id",
            "name_fr",
            "name_nl",
            "current_price",
            "stock",
            col("shelf_life_hours").alias("hours_to_close"),
            col("sales_velocity_7d").cast("double"),
            col("expiry_risk").alias("raw_risk"),
            "raw_discount",
            F.round("expiry_risk", 2).cast(SCORE_TYPE).alias("expiry_risk"),
            F.round("discount_pct", 4).cast(DISCOUNT_TYPE).alias("discount_pct"),
            "recommended_price",
            "confidence",
            "manager_required",
            "recommended",
        )
    )
    urgency_order = [asc_nulls_last("hours_to_close"), "item_id"]
    # Row numbering reads its input twice, so checkpoint to avoid rerunning the models.
    ranked_df = with_row_number(
        checkpointed(recommended_df), [], urgency_order, "list_position"
    )
    return ranked_df.select("item_id", "list_position", *recommended_df.columns[1:])


def with_cached_scores(items_df: DataFrame, models: MarkdownModels) -> DataFrame:
    """Refresh the feature table's two cached score columns, leaving the others unchanged."""
    refreshed_df = score_items(items_df, models).withColumns(
        {
            "expiry_risk": F.round("expiry_risk", 4).cast(DISCOUNT_TYPE),
            "discount_pct": F.round("predicted_discount", 4).cast(DISCOUNT_TYPE),
        }
    )
    return refreshed_df.select(*items_df.columns)


def score_updates(updates_df: DataFrame, models: MarkdownModels) -> DataFrame:
    """Deduplicate and score item updates. They lack history, so the current price is used as the mean."""
    price_mean = col("current_price").alias("price_history_mean")
    deduplicated_df = (
        updates_df.filter(col("item_id").isNotNull())
        .select("update_id", "item_id", "sent_ts", *STORED_FEATURES, price_mean)
        .distinct()
    )
    discount = col("predicted_discount")
    return models(deduplicated_df).select(
        "update_id",
        "item_id",
        "sent_ts",
        "expiry_risk",
        discount.alias("discount_pct"),
        (discount >= Guardrails().min_discount).alias("recommended"),
        utc_date("sent_ts").alias("sent_date"),
    )
