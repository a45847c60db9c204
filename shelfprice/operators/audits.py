"""Audit reports for ledger exclusions, feed reconciliation and markdown exposure."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from shelfprice.functions.dates import compact_date, timestamp_literal, shelf_life_hours
from shelfprice.operators.changes import BINS_FEED, LOCATIONS_FEED, get_current_rows
from shelfprice.operators.joins import copartitioned_join, lookup_join
from shelfprice.operators.keys import (
    ERP_ITEM_STORE,
    FROM_ERP_NAMES,
    ITEM_STORE,
    ITEM_STORE_UNIT,
)
from shelfprice.operators.ledger import earliest_expiry, stock_on_hand


def ledger_exclusions(
    stock_changes: DataFrame, bin_changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return item-store pairs in the CDC feeds with no ledger row, with the first matching reason."""
    feed_keys = stock_changes.select(*ERP_ITEM_STORE).union(
        bin_changes.select(*ERP_ITEM_STORE)
    )
    stock_counts = (
        stock_on_hand(get_current_rows(stock_changes, LOCATIONS_FEED))
        .groupBy(*ITEM_STORE)
        .agg(count_if(col("stock") > 0).alias("units_in_stock"))
    )
    with_stock = copartitioned_join(
        feed_keys.toDF(*ITEM_STORE).distinct(), stock_counts, ITEM_STORE
    )
    with_expiry = copartitioned_join(
        with_stock,
        earliest_expiry(get_current_rows(bin_changes, BINS_FEED)),
        ITEM_STORE,
    )
    reason = (
        when(col("units_in_stock").isNull(), "no_stock_record")
        .when(col("bin_count").isNull(), "no_bin_record")
        .when(col("earliest_expiry").isNull(), "no_valid_date")
        .when(
            shelf_life_hours("earliest_expiry", timestamp_literal(as_of)) <= 0,
            "expired",
        )
        .when(col("units_in_stock") == 0, "out_of_stock")
    )
    with_reason = with_expiry.select(
        *ITEM_STORE, reason.alias("reason"), "earliest_expiry"
    )
    return with_reason.filter(col("reason").isNotNull())


def expired_bins(bins: DataFrame, today: date) -> DataFrame:
    """Return the current bins that have expired, with the unexpired quantity each one blocks.

    A single expired bin excludes the whole item from the ledger, and therefore the markdown list.
    """
    with_expiry = bins.select(
        *BINS_FEED.key, "anzme", compact_date(col("vfdat")).alias("expiry_date")
    )
    unexpired_stock = (
        with_expiry.filter((col("expiry_date") >= today) & (col("anzme") > 0))
        .groupBy(*ERP_ITEM_STORE)
        .agg(F.sum("anzme").alias("good_quantity"))
    )
    return lookup_join(
        with_expiry.filter(col("expiry_date") < today), unexpired_stock, ERP_ITEM_STORE
    ).select(
        *with_expiry.columns,
        datediff(lit(today), "expiry_date").alias("days_overdue"),
        _null_to_zero("good_quantity").alias("blocked_quantity"),
    )


def reconcile_stock_with_bins(stock_levels: DataFrame, bins: DataFrame) -> DataFrame:
    """Compare current book stock with bin quantities per item, store and unit."""
    book_stock = stock_levels.select(
        *FROM_ERP_NAMES, _null_to_zero("labst").alias("stock")
    )
    bin_stock = bins.select(
        *FROM_ERP_NAMES, _null_to_zero("anzme").alias("bin_quantity")
    )
    totals = (
        book_stock.unionByName(bin_stock, allowMissingColumns=True)
        .withColumnsRenamed(FROM_ERP_NAMES)
        .groupBy(*ITEM_STORE_UNIT)
        .agg(F.sum("stock").alias("stock"), F.sum("bin_quantity").alias("bin_quantity"))
    )
    difference = _null_to_zero("stock") - _null_to_zero("bin_quantity")
    status = (
        when(col("bin_quantity").isNull(), "no_bins")
        .when(col("stock").isNull(), "no_stock")
        .when(difference == 0, "match")
        .otherwise("mismatch")
    )
    return totals.withColumns({"difference": difference, "status": status})


def markdown_exposure(recommendations: DataFrame) -> DataFrame:
    """Aggregate marked-down stock value and markdown value by store and tier, including totals."""
    stock = col("stock")
    price = col("current_price")

    def sum_money(amount: Column) -> Column:
        return F.round(F.sum(amount), 2).cast("decimal(38,2)")

    return recommendations.cube("store_id", "discount_pct").agg(
        count("*").alias("row_count"),
        count_distinct("item_id").alias("item_count"),
        sum_money(stock * price).alias("stock_value"),
        sum_money(stock * (price - col("recommended_price"))).alias("markdown_value"),
    )


def _null_to_zero(column: str) -> Column:
    return coalesce(column, lit(0))
