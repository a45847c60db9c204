"""Jobs that ingest the ERP feeds and derive current state from the CDC feeds.

Each feed is streamed directly from its source directory, and each run processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators import prices
from shelfprice.operators.changes import (
    BINS_FEED,
    LOCATIONS_FEED,
    get_current_rows,
    drop_tombstones,
)
from shelfprice.sources.inputs import MAX_FILES_PER_BATCH, Inputs
from shelfprice.sources.schemas import (
    EXPIRY_CHANGES,
    PRICE_CONDITIONS,
    STOCK_CHANGES,
    InputTable,
)
from shelfprice.sources.warehouse import Warehouse
from shelfprice.streaming.bronze import start_ingest
from shelfprice.streaming.inventory import merge_changes

__all__ = [
    "ingest_stock_changes",
    "ingest_expiry_changes",
    "ingest_new_price_batches",
    "current_stock",
    "current_expiry",
]


def ingest_stock_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream stock changes into their bronze table, exactly once across restarts."""
    return _load_to_bronze(
        Inputs(spark, data_dir), output_dir, STOCK_CHANGES, files_per_batch
    )


def ingest_expiry_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream expiry changes into their bronze table, exactly once across restarts."""
    return _load_to_bronze(
        Inputs(spark, data_dir), output_dir, EXPIRY_CHANGES, files_per_batch
    )


def ingest_new_price_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally load new price files and return control totals for each stored batch."""
    bronze_df = _load_to_bronze(
        Inputs(spark, data_dir), output_dir, PRICE_CONDITIONS, files_per_batch
    )
    return prices.compute_control_totals(bronze_df)


def current_stock(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of stock changes and return the current stock per storage location."""
    table = Warehouse(spark, output_dir).newest_changes(LOCATIONS_FEED)
    merge_changes(table, LOCATIONS_FEED, Inputs(spark, data_dir).read(STOCK_CHANGES))
    return drop_tombstones(table.read()).drop("cdc_op")


def current_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current expiry date and quantity of each bin, excluding deleted bins."""
    return get_current_rows(
        Inputs(spark, data_dir).read(EXPIRY_CHANGES), BINS_FEED
    ).drop("cdc_op")


def _load_to_bronze(
    inputs: Inputs, output_dir: str | None, table: InputTable, files_per_batch: int
) -> DataFrame:
    warehouse = Warehouse(inputs.spark, output_dir)
    stream_df = inputs.stream(
        table, warehouse.stream_folder(f"ingest_{table.name}"), files_per_batch
    )
    start_ingest(warehouse, table, stream_df).awaitTermination()
    return warehouse.bronze.read(table)
