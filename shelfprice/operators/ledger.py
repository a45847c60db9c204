"""Build the freshness ledger: sellable stock, remaining shelf life and price for each store.

Each feed is aggregated by item and store before joining, so the joins see only a few rows per
key, even for items with many changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, try_divide

from shelfprice.clock import DateRange, get_business_date
from shelfprice.functions.dates import (
    compact_date,
    timestamp_literal,
    refresh_timestamp,
    shelf_life_hours,
    utc_hour,
)
from shelfprice.operators.changes import (
    BINS_FEED,
    LOCATIONS_FEED,
    get_current_rows_by_date,
    drop_tombstones,
    newest_changes,
)
from shelfprice.operators.history import element_at_snapshot_date
from shelfprice.operators.joins import copartitioned_join
from shelfprice.operators.keys import ERP_ITEM_STORE, FROM_ERP_NAMES, ITEM_STORE
from shelfprice.operators.prices import price_book, build_price_book_by_date
from shelfprice.policy import LedgerDefaults


class Feeds(NamedTuple):
    """The ERP input feeds: price conditions, stock changes and expiry changes."""

    prices: DataFrame
    stock: DataFrame
    expiry: DataFrame

    def current(self) -> Feeds:
        """Return the feeds with only the latest CDC record per storage location and bin."""
        stock = newest_changes(self.stock, LOCATIONS_FEED)
        expiry = newest_changes(self.expiry, BINS_FEED)
        # Repartition by item and store so the per-unit aggregation and the joins share one shuffle.
        return Feeds(self.prices, stock.repartition(*ERP_ITEM_STORE), expiry)


def stock_on_hand(changes: DataFrame, grain: Sequence[str] = ITEM_STORE) -> DataFrame:
    """Sum unrestricted stock per item, store and unit over all non-delete CDC records."""
    stock_levels = drop_tombstones(changes).withColumnsRenamed(FROM_ERP_NAMES)
    return stock_levels.groupBy(*grain, "uom").agg(
        F.sum("labst").alias("stock"),
        count("*").alias("location_count"),
        F.max("cdc_ts").alias("last_stock_update"),
    )


def earliest_expiry(changes: DataFrame, grain: Sequence[str] = ITEM_STORE) -> DataFrame:
    """Return the earliest parseable expiry date per item and store, including empty bins."""
    bins = drop_tombstones(changes).withColumnsRenamed(FROM_ERP_NAMES)
    return bins.groupBy(*grain).agg(
        count("*").alias("bin_count"),
        F.min(compact_date(col("vfdat"))).alias("earliest_expiry"),
        F.max("cdc_ts").alias("last_sled_update"),
    )


def build_ledger(
    feeds: Feeds, as_of: datetime, defaults: LedgerDefaults = LedgerDefaults()
) -> DataFrame:
    """Build the ledger at ``as_of`` from all supplied CDC records.

    This assumes insert-only feeds. If they also contain updates and deletes, pass
    ``feeds.current()``; otherwise an update is added to the stock level it should replace.
    """
    prices = price_book(feeds.prices, get_business_date(as_of))
    return build_ledger_from_price_book(
        feeds.stock, feeds.expiry, prices, as_of, defaults
    )


def build_ledger_from_price_book(
    stock: DataFrame,
    expiry: DataFrame,
    prices: DataFrame,
    as_of: datetime,
    defaults: LedgerDefaults = LedgerDefaults(),
) -> DataFrame:
    """Build the ledger like ``build_ledger``, using a precomputed price book."""
    sellable = get_sellable_stock(stock, expiry, timestamp_literal(as_of), ITEM_STORE)
    priced_stock = copartitioned_join(sellable, prices, ITEM_STORE)
    return _with_features(priced_stock, timestamp_literal(as_of), ITEM_STORE, defaults)


def ledger_by_morning(
    feeds: Feeds, dates: DateRange, defaults: LedgerDefaults = LedgerDefaults()
) -> DataFrame:
    """Build a point-in-time ledger snapshot for each morning's refresh in a single pass."""
    grain = ("snapshot_date", *ITEM_STORE)
    refresh_ts = refresh_timestamp("snapshot_date")
    stock = get_current_rows_by_date(feeds.stock, LOCATIONS_FEED, dates)
    # A bin's other value columns only break ties between changes with the same expiry date.
    expiry = get_current_rows_by_date(
        feeds.expiry, replace(BINS_FEED, values=("vfdat",)), dates
    )
    price_books = build_price_book_by_date(feeds.prices, dates)
    priced_stock = copartitioned_join(
        get_sellable_stock(stock, expiry, refresh_ts, grain), price_books, ITEM_STORE
    )
    snapshot_cols = {
        name: element_at_snapshot_date(name, dates)
        for name in price_books.drop(*ITEM_STORE).columns
    }
    return _with_features(
        priced_stock.withColumns(snapshot_cols), refresh_ts, grain, defaults
    )


def get_sellable_stock(
    stock: DataFrame, expiry: DataFrame, as_of: Column, grain: Sequence[str]
) -> DataFrame:
    """Return in-stock, unexpired items with their remaining shelf life in hours."""
    shelf_life = earliest_expiry(expiry, grain).withColumn(
        "shelf_life_hours", shelf_life_hours("earliest_expiry", as_of)
    )
    in_stock = stock_on_hand(stock, grain).filter(col("stock") > 0)
    unexpired = shelf_life.filter(col("shelf_life_hours") > 0).withColumnRenamed(
        "snapshot_date", "day"
    )
    joined = copartitioned_join(in_stock, unexpired, ITEM_STORE, "inner")
    if "snapshot_date" not in grain:
        return joined
    # Match dates with a filter: using the date as a join key would reshuffle both sides.
    return joined.filter(datediff("snapshot_date", "day") == 0).drop("day")


def _with_features(
    priced_stock: DataFrame,
    as_of: Column,
    grain: Sequence[str],
    defaults: LedgerDefaults,
) -> DataFrame:
    """Derive the model features and select the ledger's output columns.

    The feeds have no sales, receipts or weather data, so these features are placeholders: age is
    the remaining shelf life in days, and pressure is stock divided by mean price. The ``signals``
    module computes the measured features.
    """
    stock_pressure = try_divide(col("stock").cast("double"), "price_history_mean")
    return priced_stock.select(
        *grain,
        "uom",
        coalesce("latest_price", lit(defaults.price)).alias("current_price"),
        "stock",
        "shelf_life_hours",
        (col("shelf_life_hours") / 24).cast("int").alias("inventory_age_days"),
        coalesce(stock_pressure, lit(defaults.stock_pressure)).alias("stock_pressure"),
        utc_hour(as_of).alias("hour_of_day"),
        lit(defaults.sales_velocity).alias("sales_velocity_7d"),
        lit(defaults.weather_signal).alias("weather_signal"),
        coalesce("price_history_mean", lit(float(defaults.price))).alias(
            "price_history_7d"
        ),
        "last_sled_update",
        "last_stock_update",
        as_of.alias("silver_ts"),
    )
