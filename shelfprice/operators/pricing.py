"""Derive discounts and markdown prices from remaining shelf life. Pricing itself never shuffles."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from shelfprice.functions.dates import utc_date
from shelfprice.functions.money import (
    DISCOUNT_TYPE,
    PRICE_TYPE,
    SCORE_TYPE,
    clipped_discount,
    display_score,
    apply_discount,
    risk_confidence,
    lookup_step_value,
)
from shelfprice.operators.joins import as_of_join
from shelfprice.operators.keys import ITEM_STORE, ITEM_STORE_UNIT
from shelfprice.policy import (
    CONFIDENCE_BANDS,
    DISCOUNT_BANDS,
    DISCOUNT_BY_RISK,
    HORIZON_HOURS,
    MIN_MARKUP,
    RISK_BANDS,
    RISK_BY_HOURS,
    Guardrails,
    SameDayRule,
    StepFunction,
)

# Adds ``expiry_risk`` and ``raw_discount`` to rows that have ``hours_to_close``.
Scorer = Callable[[DataFrame], DataFrame]

# The status of a markdown priced below the margin floor.
HELD = "held_for_manager"


@dataclass(frozen=True)
class TieredRuleScorer:
    """Rule-based scorer that maps remaining hours to an expiry risk, and that risk to a discount.

    Set ``discount_by_hours`` to look up the discount in a custom tier table instead of by risk.
    """

    risk_by_hours: StepFunction = RISK_BY_HOURS
    discount_by_risk: StepFunction = DISCOUNT_BY_RISK
    discount_by_hours: StepFunction | None = None

    def __call__(self, df: DataFrame) -> DataFrame:
        hours = col("hours_to_close")
        if self.discount_by_hours:
            discount = lookup_step_value(hours, self.discount_by_hours)
        else:
            discount = lookup_step_value(col("expiry_risk"), self.discount_by_risk)
        risk = lookup_step_value(hours, self.risk_by_hours)
        with_risk = df.withColumn("expiry_risk", risk.cast(SCORE_TYPE))
        return with_risk.withColumn("raw_discount", discount.cast(DISCOUNT_TYPE))


def with_markdown(
    scored_df: DataFrame, guardrails: Guardrails = Guardrails()
) -> DataFrame:
    """Clip the raw discount to the guardrails and add the new price, confidence and flags."""
    raw_discount = col("raw_discount")
    discount = col("discount_pct")
    return scored_df.withColumn(
        "discount_pct", clipped_discount(raw_discount, guardrails)
    ).withColumns(
        {
            "recommended_price": apply_discount(col("current_price"), discount),
            "confidence": risk_confidence(col("expiry_risk")),
            "manager_required": raw_discount > guardrails.max_discount,
            "recommended": discount >= guardrails.min_discount,
        }
    )


def recommend(
    ledger: DataFrame,
    scorer: Scorer = TieredRuleScorer(),
    horizon_hours: int = HORIZON_HOURS,
    guardrails: Guardrails = Guardrails(),
) -> DataFrame:
    """Price the ledger rows that expire within the horizon, as of the ledger timestamp.

    Rows with a null discount are dropped. Rows below the minimum discount are kept, with
    ``recommended`` set to false.
    """
    near_expiry = ledger.filter(
        col("shelf_life_hours") < horizon_hours
    ).withColumnsRenamed(
        {
            "shelf_life_hours": "hours_to_close",
            "price_history_7d": "price_history_mean",
            "silver_ts": "gold_ts",
        }
    )
    markdowns = with_markdown(scorer(near_expiry), guardrails).filter(
        col("discount_pct").isNotNull()
    )
    return markdowns.withColumn("recommendation_date", utc_date("gold_ts"))


def repriced(
    recommendations: DataFrame, discount: Column, *extra_cols: Column | str
) -> DataFrame:
    """Reprice at a new discount, clipped to the guardrails, keeping the original for comparison."""
    new_discount = F.round(clipped_discount(discount), 4).cast(DISCOUNT_TYPE)
    return recommendations.select(
        *ITEM_STORE_UNIT,
        "recommendation_date",
        "hours_to_close",
        "current_price",
        col("discount_pct").cast(DISCOUNT_TYPE).alias("tier_discount_pct"),
        new_discount.alias("discount_pct"),
        apply_discount(col("current_price"), new_discount).alias("recommended_price"),
        (new_discount >= Guardrails().min_discount).alias("recommended"),
        *extra_cols,
    )


def compute_same_day_markdowns(
    items: DataFrame, rule: SameDayRule = SameDayRule()
) -> DataFrame:
    """Price items by the hours remaining today. Markdown columns are null for ineligible items."""
    hours = col("shelf_life_hours")
    stock = col("stock")
    is_eligible = coalesce(
        (hours < rule.window_hours) & (stock > rule.stock_above), lit(False)
    )
    hours_elapsed = rule.window_hours - greatest(hours, lit(0))

    def weighted_ratio(weight: str, amount: Column, cap: int) -> Column:
        # Divide last so that halfway values stay exact for the subsequent rounding.
        return least(amount, lit(cap)) * Decimal(weight) / cap

    confidence = (
        Decimal("0.60")
        + weighted_ratio("0.28", hours_elapsed, rule.window_hours)
        + weighted_ratio("0.12", stock, rule.confident_stock)
    )
    risk = weighted_ratio("0.6", hours_elapsed, rule.window_hours) + weighted_ratio(
        "0.4", stock, rule.risky_stock
    )
    discount = lookup_step_value(hours, rule.discount_by_hours).cast(DISCOUNT_TYPE)
    velocity = coalesce(
        col("sales_velocity_7d").cast("double"), lit(rule.default_velocity)
    )
    markdown_cols = {
        "discount_pct": discount,
        "recommended_price": apply_discount(col("current_price"), discount),
        "confidence": display_score(confidence),
        "expiry_risk": display_score(risk),
        "manager_required": discount > Guardrails().max_discount,
        "sales_velocity_7d": velocity,
    }
    return items.withColumns(
        {"recommended": is_eligible}
        | {name: when(is_eligible, value) for name, value in markdown_cols.items()}
    )


def review_bands(markdowns: DataFrame) -> DataFrame:
    """Assign bands to recommended markdowns and flag low-confidence ones for review."""
    return markdowns.filter("recommended").select(
        "item_id",
        lookup_step_value(col("discount_pct"), DISCOUNT_BANDS).alias("discount_band"),
        lookup_step_value(col("confidence"), CONFIDENCE_BANDS).alias("confidence_band"),
        lookup_step_value(col("expiry_risk"), RISK_BANDS).alias("risk_band"),
        (col("confidence") < CONFIDENCE_BANDS.bounds[0]).alias("needs_review"),
    )


def build_price_ladder(
    recommendations: DataFrame, scorer: TieredRuleScorer = TieredRuleScorer()
) -> DataFrame:
    """Project each recommendation's daily price until expiry, always discounting today's price."""
    days_left = (col("hours_to_close") / 24).cast("int")
    daily_rows = recommendations.withColumn(
        "days_ahead", explode(sequence(lit(0), days_left))
    )
    projected = daily_rows.select(
        *ITEM_STORE_UNIT,
        date_add("recommendation_date", "days_ahead").alias("price_date"),
        date_add("recommendation_date", days_left).alias("expiry_date"),
        "current_price",
        (col("hours_to_close") - 24 * col("days_ahead")).alias("hours_to_close"),
    )
    return with_markdown(scorer(projected)).select(
        *ITEM_STORE_UNIT,
        "price_date",
        "expiry_date",
        "discount_pct",
        "recommended_price",
    )


def with_label_changes(daily_recommendations: DataFrame) -> DataFrame:
    """Add the previous day's recommended price and the type of shelf label change."""
    previous_day_window = (
        Window.partitionBy(*ITEM_STORE_UNIT)
        .orderBy(unix_date("recommendation_date"))
        .rangeBetween(-1, -1)
    )
    previous_price = col("previous_price")
    change_type = (
        when(previous_price.isNull(), "new")
        .when(previous_price == col("recommended_price"), "same")
        .otherwise("repriced")
    )
    return daily_recommendations.withColumn(
        "previous_price", F.max("recommended_price").over(previous_day_window)
    ).withColumn("label_change", change_type)


def with_margin_floor(
    df: DataFrame, unit_costs: DataFrame, day: str, min_markup: Decimal = MIN_MARKUP
) -> DataFrame:
    """Add the ``unit_cost`` effective on each row's ``day`` and the resulting minimum price.

    The effective cost is the positive cost with the latest ``valid_from``; ties use the highest.
    ``floor_price`` is that cost plus the markup, rounded up to a cent, or null if there is no cost.
    """
    grouped_costs = unit_costs.filter(col("unit_cost") > 0).groupBy(
        *ITEM_STORE, "valid_from"
    )
    daily_costs = grouped_costs.agg(F.max("unit_cost").alias("unit_cost"))
    with_cost = as_of_join(df, daily_costs, ITEM_STORE, day, "valid_from").drop(
        "valid_from"
    )
    floor_price = ceil(col("unit_cost") * (1 + min_markup), 2)
    return with_cost.withColumn("floor_price", floor_price.cast(PRICE_TYPE))


def check_margin_floor(
    recommendations: DataFrame, unit_costs: DataFrame, min_markup: Decimal = MIN_MARKUP
) -> DataFrame:
    """Release each markdown, or hold it for a manager if its price is below the margin floor.

    Items without a cost can't be checked and are marked ``no_cost``. ``max_discount_pct`` is the
    largest discount that would pass the check.
    """
    price = col("current_price")
    floor_price = col("floor_price")
    max_discount = when(
        price > floor_price, floor((price - floor_price) / price, 4)
    ).when(floor_price.isNotNull(), 0)
    status = (
        when(floor_price.isNull(), "no_cost")
        .when(col("recommended_price") < floor_price, HELD)
        .otherwise("released")
    )
    with_floor = with_margin_floor(
        recommendations, unit_costs, "recommendation_date", min_markup
    )
    return with_floor.withColumns(
        {"max_discount_pct": max_discount.cast(DISCOUNT_TYPE), "status": status}
    )
