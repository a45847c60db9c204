"""Sales velocity from till lines. Resent lines are deduplicated and returns are subtracted."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    sequence,
    unix_date,
    when,
)

from shelfprice.clock import DateRange
from shelfprice.functions.dates import (
    end_of_day,
    is_in_date_range,
    timestamp_literal,
    utc_date,
)
from shelfprice.functions.money import DISCOUNT_TYPE, QUANTITY_TYPE
from shelfprice.operators import decisions
from shelfprice.operators.erp import last_valid_date
from shelfprice.operators.joins import lookup_join
from shelfprice.operators.keys import ITEM_STORE
from shelfprice.operators.ordering import with_running_total
from shelfprice.session import checkpointed

VELOCITY_DAYS = 7


def filter_valid_lines(
    till_lines: DataFrame, dates: DateRange | None = None
) -> DataFrame:
    """Keep lines with a non-null item and quantity and add ``sale_date``. Does not deduplicate."""
    lines = till_lines.filter(col("item_id").isNotNull() & col("units").isNotNull())
    if dates:
        lines = lines.filter(is_in_date_range(col("sold_ts"), dates))
    return lines.withColumn("sale_date", utc_date("sold_ts"))


def daily_sales(till_lines: DataFrame) -> DataFrame:
    """Compute ``day_units`` for each item, store and date with sales."""
    by_day = filter_valid_lines(till_lines).distinct().groupBy(*ITEM_STORE, "sale_date")
    return by_day.agg(F.sum("units").alias("day_units"))


def update_recent_totals(
    totals: DataFrame, distinct_lines: DataFrame, today: date
) -> DataFrame:
    """Merge lines into the daily totals needed to compute sales velocity from ``today`` onwards.

    Older dates are only needed for the last sale timestamp. They are compacted into one row with
    a null date, so an item's row count doesn't grow with its history.
    """
    increments = distinct_lines.withColumnsRenamed(
        {"units": "day_units", "sold_ts": "last_sold_ts"}
    )
    is_recent = col("sale_date") >= DateRange.ending(today, VELOCITY_DAYS).first
    return (
        totals.unionByName(increments.select(totals.columns))
        .groupBy(*ITEM_STORE, when(is_recent, col("sale_date")).alias("sale_date"))
        .agg(
            F.sum(when(is_recent, col("day_units"))).alias("day_units"),
            F.max("last_sold_ts").alias("last_sold_ts"),
        )
    )


def week_units(till_lines: DataFrame, end_date: date) -> DataFrame:
    """Compute ``units_7d`` per item and store with sales in the week ending on ``end_date``."""
    lines = filter_valid_lines(
        till_lines, DateRange.ending(end_date, VELOCITY_DAYS)
    ).distinct()
    return lines.groupBy(*ITEM_STORE).agg(F.sum("units").alias("units_7d"))


def velocity(units_7d: Column) -> Column:
    """Return average units sold per day. Days without sales and null totals count as 0."""
    return coalesce(units_7d.cast("double"), lit(0.0)) / VELOCITY_DAYS


def with_rolling_velocity(daily_totals: DataFrame) -> DataFrame:
    """Add the trailing 7-day units and sales velocity to each daily total."""
    rolling_window = (
        Window.partitionBy(*ITEM_STORE)
        .orderBy(unix_date("sale_date"))
        .rangeBetween(1 - VELOCITY_DAYS, Window.currentRow)
    )
    units_7d = F.sum("day_units").over(rolling_window).cast(QUANTITY_TYPE)
    rolling_totals = daily_totals.select(
        *ITEM_STORE, "sale_date", "day_units", units_7d.alias("units_7d")
    )
    return rolling_totals.withColumn("sales_velocity_7d", velocity(col("units_7d")))


def compute_current_rates(daily_totals: DataFrame, today: date) -> DataFrame:
    """Compute today's units, 7-day units and velocity per item and store with any sales history."""

    def sum_trailing_units(days: int) -> Column:
        dates = DateRange.ending(today, days)
        units_in_range = when(
            col("sale_date").between(dates.first, dates.last), col("day_units")
        )
        return coalesce(F.sum(units_in_range), lit(0)).cast(QUANTITY_TYPE)

    return daily_totals.groupBy(*ITEM_STORE).agg(
        sum_trailing_units(1).alias("units_today"),
        sum_trailing_units(VELOCITY_DAYS).alias("units_7d"),
        velocity(sum_trailing_units(VELOCITY_DAYS)).alias("sales_velocity_7d"),
        F.max("last_sold_ts").alias("last_sold_ts"),
    )


def decision_feedback(
    events: DataFrame, till_lines: DataFrame, as_of: datetime
) -> DataFrame:
    """Return applied and rejected markdowns with the units sold from decision to validity end."""
    approvals = decisions.get_queued_approvals(events).withColumn(
        "status", lit(decisions.QUEUED)
    )
    rejections = decisions.rejections(events).filter(
        col("status") == decisions.REJECTED
    )
    rejection_defaults = {
        "manager_override": lit(False),
        "discount_pct": lit(0).cast(DISCOUNT_TYPE),
    }
    decision_periods = checkpointed(
        approvals.unionByName(
            rejections.drop("reason_code").withColumns(rejection_defaults)
        ).withColumn("period_end", end_of_day(last_valid_date()))
    )
    return decision_periods.join(
        _sum_units_by_period(decision_periods, till_lines), "decision_id"
    ).select(
        "decision_id",
        "ts",
        *ITEM_STORE,
        "status",
        "manager_override",
        col("discount_pct").alias("actual_discount_pct"),
        col("units").cast(QUANTITY_TYPE).alias("units_sold_post_markdown"),
        (col("period_end") <= timestamp_literal(as_of)).alias("period_complete"),
    )


def _sum_units_by_period(
    decision_periods: DataFrame, till_lines: DataFrame
) -> DataFrame:
    """Sum the ``units`` sold from each decision's ``ts`` until its ``period_end``.

    A range join would pair every decision on a hot key with each of its sales. Instead, union the
    period boundaries with the sales and subtract the running total at the start from the one at
    the end.
    """
    covered_dates = decision_periods.select(
        *ITEM_STORE,
        explode(sequence("decision_date", last_valid_date())).alias("sale_date"),
    ).distinct()
    lines = lookup_join(
        filter_valid_lines(till_lines),
        covered_dates,
        [*ITEM_STORE, "sale_date"],
        "left_semi",
    )
    sales = lines.select(
        *ITEM_STORE, col("sold_ts").alias("at"), "line_id", "units"
    ).distinct()
    boundaries = decision_periods.select(
        *ITEM_STORE,
        "decision_id",
        lit(0).alias("units"),
        explode(create_map(lit(-1), "ts", lit(1), "period_end")).alias("sign", "at"),
    )
    # Boundary rows have a null line_id, so they sort before sales with the same timestamp.
    timeline = with_running_total(
        sales.unionByName(boundaries, allowMissingColumns=True),
        ITEM_STORE,
        ["at", "line_id", "decision_id"],
        col("units"),
        "sold_before",
    )
    return (
        timeline.filter(col("decision_id").isNotNull())
        .groupBy("decision_id")
        .agg(F.sum(col("sign") * col("sold_before")).alias("units"))
    )
