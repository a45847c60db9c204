"""Price arithmetic. All monetary values are decimals, with ties rounded away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    isnan,
    least,
    lit,
    try_divide,
    when,
)

from shelfprice.policy import Guardrails, StepFunction

PRICE_TYPE = "decimal(15,2)"
QUANTITY_TYPE = "decimal(23,3)"
DISCOUNT_TYPE = "decimal(5,4)"
SCORE_TYPE = "decimal(3,2)"

# Preserves every digit of a model's discount and multiplies by a price without precision loss.
_EXACT_FRACTION_TYPE = "decimal(20,19)"


def lookup_step_value(value: Column, steps: StepFunction) -> Column:
    """Evaluate a step function at ``value``; return null for null input."""
    result = when(value.isNull(), lit(None))
    for upper_bound, step_value in zip(steps.bounds, steps.values):
        result = result.when(value < lit(upper_bound), lit(step_value))
    return result.otherwise(lit(steps.values[-1]))


def clipped_discount(raw: Column, guardrails: Guardrails = Guardrails()) -> Column:
    """Clip a discount to ``[0, max_discount]``; return null for null or NaN input."""
    clipped = least(greatest(raw, lit(Decimal(0))), lit(guardrails.max_discount))
    return when(raw.isNotNull() & ~isnan(raw), clipped)


def apply_discount(price: Column, discount: Column) -> Column:
    """Return the discounted price, computed exactly and rounded to cents."""
    return F.round(price * (1 - discount.cast(_EXACT_FRACTION_TYPE)), 2).cast(
        PRICE_TYPE
    )


def display_score(value: Column) -> Column:
    """Round a score to two decimals for display, capped at 0.99 to avoid implying certainty."""
    max_score = lit(Decimal("0.99"))
    return F.round(when(value > max_score, max_score).otherwise(value), 2).cast(
        SCORE_TYPE
    )


def risk_confidence(risk: Column) -> Column:
    """Return a markdown's displayed confidence. It increases with risk and is not a probability."""
    return display_score(Decimal("0.60") + risk * Decimal("0.39"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double if the denominator is positive; otherwise null."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
