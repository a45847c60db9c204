"""Compute the cost of markdowns at the point of sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from shelfprice.functions.money import apply_discount
from shelfprice.operators.joins import as_of_join, lookup_join
from shelfprice.operators.keys import ITEM_STORE
from shelfprice.operators.prices import get_price_changes
from shelfprice.operators.sales import filter_valid_lines
from shelfprice.session import checkpointed

_ITEM_STORE_DATE = [*ITEM_STORE, "sale_date"]


def compute_price_variance(
    till_lines: DataFrame, conditions: DataFrame, confirmed_markdowns: DataFrame
) -> DataFrame:
    """Compute sales value at base prices and revenue lost to markdowns, per store and date."""
    sales = checkpointed(_aggregate_sales_by_markdown(till_lines, confirmed_markdowns))
    priced_sales = as_of_join(
        sales, get_price_changes(conditions), ITEM_STORE, "sale_date", "price_date"
    )
    base_price = col("base_price")
    discount = col("discount_pct")

    def count_lines(predicate: Column) -> Column:
        return F.sum(when(predicate, col("lines")).otherwise(0))

    def sum_value(price: Column) -> Column:
        total = coalesce(F.sum(col("units") * price), lit(0))
        return F.round(total, 2).cast("decimal(38,2)")

    return priced_sales.groupBy("store_id", "sale_date").agg(
        F.sum("lines").alias("line_count"),
        count_lines(discount.isNotNull()).alias("marked_lines"),
        count_lines(base_price.isNull()).alias("unpriced_lines"),
        sum_value(base_price).alias("base_value"),
        sum_value(base_price - apply_discount(base_price, discount)).alias(
            "price_variance"
        ),
    )


def _aggregate_sales_by_markdown(
    till_lines: DataFrame, confirmed_markdowns: DataFrame
) -> DataFrame:
    """Aggregate lines and units by item, store, date and the discount active at the time of sale.

    An item has at most one confirmed markdown per day. A sale uses that day's markdown if it was
    already approved, and otherwise one carried over, so no range join is needed.
    """
    is_first_day = col("sale_date") == col("valid_from")
    markdown = struct("ts", "discount_pct")
    daily_markdowns = (
        confirmed_markdowns.withColumn(
            "sale_date", explode(sequence("valid_from", "valid_to"))
        )
        .groupBy(*_ITEM_STORE_DATE)
        .agg(
            F.max(when(is_first_day, markdown)).alias("new"),
            F.max(when(~is_first_day, markdown)).alias("carried"),
        )
    )
    active_markdown = when(col("new.ts") <= col("sold_ts"), col("new")).otherwise(
        col("carried")
    )
    return (
        lookup_join(
            filter_valid_lines(till_lines).distinct(), daily_markdowns, _ITEM_STORE_DATE
        )
        .groupBy(
            *_ITEM_STORE_DATE, active_markdown["discount_pct"].alias("discount_pct")
        )
        .agg(count("*").alias("lines"), F.sum("units").alias("units"))
    )
