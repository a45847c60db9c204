"""Update per-item sales rates from the point-of-sale (POS) stream."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from shelfprice.operators import sales
from shelfprice.operators.joins import filter_by_batch_keys
from shelfprice.operators.keys import ITEM_STORE
from shelfprice.session import checkpointed
from shelfprice.sources.warehouse import Warehouse
from shelfprice.streaming.running import refresh_if_time_changed, start_merge_stream


def count_till_lines(warehouse: Warehouse, till_lines: DataFrame, today: date) -> None:
    """Idempotently merge a batch of POS lines, including late arrivals and duplicates.

    A redelivered line has the same date, item and store as the original, so deduplication only
    scans the batch's dates and store buckets. Totals are recomputed rather than incremented,
    so retrying a partially applied batch cannot double-count a line.
    """
    valid_df = sales.filter_valid_lines(till_lines).withColumn(
        "bucket", warehouse.daily_sales.part()
    )
    dates, buckets = valid_df.agg(
        collect_set("sale_date"), collect_set("bucket")
    ).first()
    candidates_df = warehouse.counted_lines.read(dates).filter(
        col("bucket").isin(buckets)
    )
    existing_df = checkpointed(
        filter_by_batch_keys(candidates_df, valid_df, ITEM_STORE)
    )
    new_df = valid_df.distinct().join(existing_df, "line_id", "left_anti")
    warehouse.counted_lines.append(new_df)

    combined_df = existing_df.unionByName(new_df)
    is_batch_date = coalesce(col("sale_date").isin(dates), lit(False))
    other_days_df = warehouse.daily_sales.read(valid_df).filter(~is_batch_date)
    daily_df = warehouse.daily_sales.upsert(
        sales.update_recent_totals(other_days_df, combined_df, today)
    )
    warehouse.sales_rates.upsert(sales.compute_current_rates(daily_df, today))


def start_sales_rates(
    warehouse: Warehouse,
    till_lines: DataFrame,
    today: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream updates to ``warehouse.sales_rates``. Restarting on a later date recomputes all rates."""

    def refresh_rates() -> None:
        if warehouse.daily_sales.exists():
            warehouse.sales_rates.replace(
                sales.compute_current_rates(warehouse.daily_sales.read(), today)
            )

    checkpoint_dir = warehouse.stream_folder("sales_rates")
    refresh_if_time_changed(checkpoint_dir, today, refresh_rates)
    merge_batch = partial(count_till_lines, warehouse, today=today)
    return start_merge_stream(till_lines, merge_batch, checkpoint_dir, trigger_interval)
