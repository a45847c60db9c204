"""Silver-layer jobs that build base prices and the freshness ledger."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfprice.clock import DEFAULT_AS_OF, DEFAULT_WEEK, DateRange, get_business_date
from shelfprice.operators import prices
from shelfprice.operators.features import HISTORY_DAYS
from shelfprice.operators.ledger import build_ledger, ledger_by_morning
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.schemas import PRICE_CONDITIONS
from shelfprice.sources.warehouse import Warehouse

__all__ = [
    "base_prices",
    "price_history_arrays",
    "freshness_ledger",
    "current_ledger",
    "backfill_ledger",
]


def base_prices(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the latest base price and trailing mean for each priced item and store."""
    return prices.price_book(
        Inputs(spark, data_dir).read(PRICE_CONDITIONS), get_business_date(as_of)
    )


def price_history_arrays(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the feature table's seven-day price history arrays from the nightly deltas."""
    week = DateRange.ending(get_business_date(as_of), HISTORY_DAYS)
    return prices.build_price_history_arrays(
        Inputs(spark, data_dir).read(PRICE_CONDITIONS), week
    )


def freshness_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite the ledger from all non-delete CDC records. Use for insert-only feeds."""
    ledger_df = build_ledger(Inputs(spark, data_dir).feeds(), as_of)
    return Warehouse(spark, output_dir).ledger.replace(ledger_df, current_state=False)


def current_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite the ledger from current stock and bins. Use for feeds with updates and deletes."""
    ledger_df = build_ledger(Inputs(spark, data_dir).feeds().current(), as_of)
    return Warehouse(spark, output_dir).ledger.replace(ledger_df, current_state=True)


def backfill_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    dates: DateRange = DEFAULT_WEEK,
) -> DataFrame:
    """Backfill a point-in-time ledger snapshot for each morning, partitioned by date.

    Each pass over the feeds writes one week. Late-arriving data never changes a past snapshot,
    so a rerun resumes at the first missing date.
    """
    feeds = Inputs(spark, data_dir).feeds()
    history_table = Warehouse(spark, output_dir).ledger_history
    for week in dates.weeks():
        if missing_dates := history_table.missing_parts(week):
            backfill_range = DateRange(missing_dates[0], missing_dates[-1])
            history_table.replace_parts(
                ledger_by_morning(feeds, backfill_range), backfill_range
            )
    return history_table.read_parts(dates)
