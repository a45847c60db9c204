"""Build model features and labels, and maintain the item feature table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    avg,
    col,
    count,
    count_if,
    format_string,
    inline,
    lit,
    max_by,
    percentile,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from shelfprice.functions.json_text import array_mean, number_array
from shelfprice.functions.money import DISCOUNT_TYPE, clipped_discount
from shelfprice.session import checkpointed

# Model input features. Saved models depend on these names and their order.
FEATURES = (
    "inventory_age_days",
    "stock_pressure",
    "hour_of_day",
    "sales_velocity_7d",
    "weather_signal",
    "price_history_mean",
)

# Features stored directly on the item row; the last feature is derived from its price history.
STORED_FEATURES = FEATURES[:-1]

# An item with fewer hours left than this is labelled as about to expire.
EXPIRING_HOURS = 6
HISTORY_DAYS = 7

_QUARTILES = (0.25, 0.5, 0.75)


def expiry_label() -> Column:
    """Return 1 for an item about to expire and 0 otherwise, including when shelf life is null."""
    return when(col("shelf_life_hours") < EXPIRING_HOURS, 1).otherwise(0)


def discount_label() -> Column:
    """Return the target discount, rising with stock pressure and urgency; null if either is null."""
    urgency = 1 - col("shelf_life_hours") * Decimal("0.1")
    raw_discount = col("stock_pressure") * Decimal("0.3") + urgency * Decimal("0.2")
    return clipped_discount(raw_discount).cast("decimal(6,5)")


def with_price_mean(items: DataFrame) -> DataFrame:
    """Add ``price_history_mean`` from the JSON price history; null if the history is unusable."""
    if _is_parsed(items):
        return items
    parsed = items.withColumn("_prices", number_array(col("price_history_7d")))
    return parsed.withColumn("price_history_mean", array_mean(col("_prices"))).drop(
        "_prices"
    )


def parse_items(items: DataFrame) -> DataFrame:
    """Checkpoint the columns the models need, replacing the price history with its mean.

    Parsing costs far more than reading, so jobs that make multiple passes should reuse the result.
    """
    if _is_parsed(items):
        return items
    return checkpointed(
        with_price_mean(items).select("item_id", *FEATURES, "shelf_life_hours")
    )


def feature_matrix(items: DataFrame) -> DataFrame:
    """Return the six features, cast to double, and the two labels for each item."""
    return with_price_mean(items).select(
        "item_id",
        *(col(name).cast("double") for name in FEATURES),
        expiry_label().alias("expiry_label"),
        discount_label().alias("discount_label"),
    )


def build_latest_feature_rows(updates: DataFrame) -> DataFrame:
    """Build a new feature table row from each item's latest update.

    The item has no history yet, so its current price is repeated for the week. Scores are null.
    """
    value_cols = [
        name
        for name in updates.columns
        if name not in ("item_id", "sent_ts", "update_id")
    ]
    latest_updates = (
        updates.filter(col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(max_by(struct(*value_cols), struct("sent_ts", "update_id")).alias("sent"))
    )
    price = col("current_price")
    price_history = array_join(array_repeat(price.cast("string"), HISTORY_DAYS), ", ")
    return latest_updates.select("item_id", "sent.*").withColumns(
        {
            "price_history_7d": when(
                price.isNotNull(), format_string("[%s]", price_history)
            ),
            "expiry_risk": lit(None).cast(DISCOUNT_TYPE),
            "discount_pct": lit(None).cast(DISCOUNT_TYPE),
        }
    )


def with_merge_result(
    merged: DataFrame, existing: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add ``merge_result``, marking each item as ``inserted``, ``replaced`` or ``kept``."""
    flagged = merged.join(
        existing.select("item_id", lit(True).alias("_known")), "item_id", "left"
    ).join(updates.select("item_id", lit(True).alias("_sent")), "item_id", "left")
    result = when(col("_sent").isNull(), "kept").when(col("_known"), "replaced")
    return flagged.select(
        *merged.columns, result.otherwise("inserted").alias("merge_result")
    )


def label_profile(matrix: DataFrame) -> DataFrame:
    """Return one row with the class balance and the exact distribution of the discount label.

    The label has five decimal places and lies in [0, 0.5], so the exact percentile tracks at
    most 50,001 distinct values regardless of the number of items.
    """
    label = col("discount_label").cast("double")
    quartiles = percentile(label, _QUARTILES)
    return matrix.agg(
        count("*").alias("item_count"),
        count_if(col("expiry_label") == 1).alias("positive_count"),
        count_if(col("expiry_label") == 0).alias("negative_count"),
        count(label).alias("label_count"),
        avg(label).alias("label_mean"),
        stddev_samp(label).alias("label_std"),
        F.min(label).alias("label_min"),
        quartiles[0].alias("label_q1"),
        quartiles[1].alias("label_median"),
        quartiles[2].alias("label_q3"),
        F.max(label).alias("label_max"),
    )


def compute_column_quantiles(matrix: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute counts, range and approximate quartiles for each feature and the discount label.

    The quartiles have a relative rank error of ``1 / accuracy``.
    """

    def profile_column(name: str) -> Column:
        value = col(name).cast("double")
        quartiles = percentile_approx(value, _QUARTILES, accuracy)
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("value_count"),
            count_if(value.isNull()).alias("null_count"),
            F.min(value).alias("min_value"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("median_value"),
            quartiles[2].alias("q3"),
            F.max(value).alias("max_value"),
        )

    profiles = array(*map(profile_column, (*FEATURES, "discount_label")))
    return matrix.agg(profiles.alias("profiles")).select(inline("profiles"))


def compute_drift(matrix: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute each feature's mean shift from training to ledger, in training standard deviations."""
    training = matrix.select(*FEATURES, lit(True).alias("is_training"))
    serving = ledger.withColumnRenamed("price_history_7d", "price_history_mean").select(
        *FEATURES, lit(False).alias("is_training")
    )

    def compute_moments(name: str) -> Column:
        training_value = when(col("is_training"), col(name))
        serving_value = when(~col("is_training"), col(name))
        return struct(
            lit(name).alias("feature"),
            count(training_value).alias("train_count"),
            avg(training_value).alias("train_mean"),
            stddev_samp(training_value).alias("train_std"),
            count(serving_value).alias("serve_count"),
            avg(serving_value).alias("serve_mean"),
        )

    summary = training.unionByName(serving).agg(
        array(*map(compute_moments, FEATURES)).alias("moments")
    )
    mean_shift = try_divide(col("serve_mean") - col("train_mean"), "train_std")
    return summary.select(inline("moments")).withColumn("mean_shift", mean_shift)


def _is_parsed(items: DataFrame) -> bool:
    return (
        "price_history_mean" in items.columns
        and "price_history_7d" not in items.columns
    )
