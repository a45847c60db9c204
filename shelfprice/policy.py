"""Pricing rule thresholds, passed to operators as parameters."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

# Fallback for requests and sheets that don't specify a store.
DEFAULT_STORE = "BE01"

# Stock with this many hours of shelf life or more is not marked down.
HORIZON_HOURS = 96

# A markdown needs manager approval if it leaves less than this markup on the item's cost.
MIN_MARKUP = Decimal("0.05")


def decimals(*values: str) -> tuple[Decimal, ...]:
    """Parse strings into exact ``Decimal`` values."""
    return tuple(Decimal(value) for value in values)


@dataclass(frozen=True)
class StepFunction:
    """A step function: ``values[i]`` applies below ``bounds[i]``, otherwise the last value."""

    bounds: tuple[int | Decimal, ...]
    values: tuple[Decimal | str, ...]

    def __post_init__(self) -> None:
        if len(self.values) != len(self.bounds) + 1:
            raise ValueError("steps need one more value than bounds")
        if any(lower >= upper for lower, upper in pairwise(self.bounds)):
            raise ValueError("step bounds must rise")


# Day tiers: remaining shelf life in hours maps to an expiry risk, which maps to a discount.
RISK_BY_HOURS = StepFunction((24, 48, 72), decimals("0.95", "0.75", "0.55", "0.20"))
DISCOUNT_BY_RISK = StepFunction(
    decimals("0.50", "0.70", "0.90"), decimals("0.05", "0.20", "0.30", "0.40")
)

# Bands used to group recommendations for manual review.
BAND_NAMES = ("low", "medium", "high")
DISCOUNT_BANDS = StepFunction(decimals("0.30", "0.40"), BAND_NAMES)
CONFIDENCE_BANDS = StepFunction(decimals("0.50", "0.75"), BAND_NAMES)
RISK_BANDS = StepFunction(decimals("0.50", "0.75"), BAND_NAMES)


@dataclass(frozen=True)
class Guardrails:
    """Discount limits: the minimum worth relabeling and the maximum without manager approval."""

    min_discount: Decimal = Decimal("0.05")
    max_discount: Decimal = Decimal("0.50")


@dataclass(frozen=True)
class LedgerDefaults:
    """Defaults for ledger values that the three feeds don't provide."""

    price: Decimal = Decimal("3.49")
    stock_pressure: float = 1.0
    sales_velocity: float = 5.0
    weather_signal: float = 0.5


@dataclass(frozen=True)
class SameDayRule:
    """Markdown rule for well-stocked items within hours of expiry.

    Confidence increases with stock up to ``confident_stock``, and risk up to ``risky_stock``.
    """

    window_hours: int = 8
    stock_above: int = 10
    discount_by_hours: StepFunction = StepFunction(
        (4, 6), decimals("0.40", "0.30", "0.20")
    )
    confident_stock: int = 25
    risky_stock: int = 30
    default_velocity: float = 4.0
