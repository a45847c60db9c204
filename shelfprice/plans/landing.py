"""Jobs that read files from landing directories rather than tables in an input folder.

For the ``follow_`` jobs, ``landing_dir`` has one subfolder per table, named after the table, where
Parquet files arrive. These jobs return the active streaming query. By default it processes the
available new files and terminates; if ``every`` sets a trigger interval, it runs until stopped.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelfprice.clock import DEFAULT_AS_OF, get_business_date
from shelfprice.models.store import ModelStore
from shelfprice.operators import decisions, prices
from shelfprice.plans.uploads import store_files
from shelfprice.sources import schemas, sheets
from shelfprice.sources.extracts import load_price_extracts
from shelfprice.sources.folders import Folder
from shelfprice.sources.inputs import MAX_FILES_PER_BATCH, read_stream, read_table
from shelfprice.sources.warehouse import Warehouse
from shelfprice.streaming import (
    approvals,
    bronze,
    inventory,
    reply_watch,
    sales,
    scores,
)
from shelfprice.streaming.running import start_merge_stream

__all__ = [
    "load_nightly_prices",
    "load_upload_folder",
    "flag_overdue_requests",
    "follow_price_conditions",
    "follow_stock_changes",
    "follow_expiry_changes",
    "follow_stock_on_hand",
    "follow_earliest_expiry",
    "follow_markdowns",
    "follow_uploads",
    "follow_approvals",
    "follow_replies",
    "follow_sales",
    "follow_item_updates",
]


def load_nightly_prices(
    spark: SparkSession,
    extracts_dir: str,
    *,
    output_dir: str,
    nights: list[str] | None = None,
) -> DataFrame:
    """Load price extracts partitioned by ``batch_date``; return control totals per stored batch."""
    prices_df = load_price_extracts(Warehouse(spark, output_dir), extracts_dir, nights)
    return prices.compute_control_totals(prices_df)


def load_upload_folder(
    spark: SparkSession, uploads_dir: str, *, output_dir: str
) -> DataFrame:
    """Price the spreadsheets in ``store_id=<store>`` partitions and return the active rows."""
    warehouse = Warehouse(spark, output_dir)
    store_files(warehouse, sheets.read_upload_folder(spark, uploads_dir))
    return warehouse.manual_uploads.read()


def flag_overdue_requests(
    spark: SparkSession,
    landing_dir: str,
    *,
    output_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh the managers' list of requests overdue at ``as_of``, even without new ERP replies."""
    warehouse = Warehouse(spark, output_dir)
    table = schemas.ERP_REPLIES
    requests_df = warehouse.approvals.read().filter(col("status") == decisions.QUEUED)
    path = f"{landing_dir}/{table.name}"
    replies_df = read_table(spark, table, path=path, recursiveFileLookup="true")
    reply_watch.reconcile_requests(warehouse, requests_df, replies_df, as_of)
    return warehouse.overdue_requests.read()


def follow_price_conditions(
    spark: SparkSession, landing_dir: str, *, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append new price files to the bronze price table."""
    return _start_ingest(
        Warehouse(spark, output_dir), landing_dir, schemas.PRICE_CONDITIONS, every
    )


def follow_stock_changes(
    spark: SparkSession, landing_dir: str, *, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append new stock changes to their bronze table."""
    return _start_ingest(
        Warehouse(spark, output_dir), landing_dir, schemas.STOCK_CHANGES, every
    )


def follow_expiry_changes(
    spark: SparkSession, landing_dir: str, *, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append new expiry changes to their bronze table."""
    return _start_ingest(
        Warehouse(spark, output_dir), landing_dir, schemas.EXPIRY_CHANGES, every
    )


def follow_stock_on_hand(
    spark: SparkSession, landing_dir: str, *, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the stock on hand per item and store."""
    changes_df = _read_landing_stream(spark, landing_dir, schemas.STOCK_CHANGES)
    return inventory.start_stock_on_hand(
        Warehouse(spark, output_dir), changes_df, every
    )


def follow_earliest_expiry(
    spark: SparkSession, landing_dir: str, *, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the earliest expiry date per item and store."""
    changes_df = _read_landing_stream(spark, landing_dir, schemas.EXPIRY_CHANGES)
    return inventory.start_earliest_expiry(
        Warehouse(spark, output_dir), changes_df, every
    )


def follow_markdowns(
    spark: SparkSession,
    landing_dir: str,
    *,
    output_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the ledger and recommendations using prices from the bronze table."""
    warehouse = Warehouse(spark, output_dir)
    job = inventory.StreamingMarkdownJob(
        warehouse, warehouse.bronze.read(schemas.PRICE_CONDITIONS), as_of
    )
    stock_changes_df = _read_landing_stream(spark, landing_dir, schemas.STOCK_CHANGES)
    return job.start(
        stock_changes_df,
        _read_landing_stream(spark, landing_dir, schemas.EXPIRY_CHANGES),
        every,
    )


def follow_uploads(
    spark: SparkSession, uploads_dir: str, *, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Price new spreadsheets in ``store_id=<store>`` partitions, parsing each file only once."""
    warehouse = Warehouse(spark, output_dir)
    files_df = sheets.read_upload_folder(spark, uploads_dir, stream=True)
    checkpoint_folder = warehouse.stream_folder("uploads")
    return start_merge_stream(
        files_df, partial(store_files, warehouse), checkpoint_folder, every
    )


def follow_approvals(
    spark: SparkSession, landing_dir: str, *, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Determine the approval status of decision events as they arrive."""
    events_df = _read_landing_stream(spark, landing_dir, schemas.DECISION_EVENTS)
    return approvals.start_approvals_stream(
        Warehouse(spark, output_dir), events_df, every
    )


def follow_replies(
    spark: SparkSession,
    landing_dir: str,
    *,
    output_dir: str,
    every: str | None = None,
    disorder: str = reply_watch.DEFAULT_WATERMARK_DELAY,
) -> StreamingQuery:
    """Monitor ERP replies to the requests queued by ``follow_approvals``."""
    warehouse = Warehouse(spark, output_dir)
    requests_df = approvals.read_queued_requests(warehouse)
    replies_df = _read_landing_stream(spark, landing_dir, schemas.ERP_REPLIES)
    return reply_watch.start_reply_monitor(
        warehouse, requests_df, replies_df, every, disorder
    )


def follow_sales(
    spark: SparkSession,
    landing_dir: str,
    *,
    output_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update each item's sales rate."""
    till_lines_df = _read_landing_stream(spark, landing_dir, schemas.TILL_LINES)
    return sales.start_sales_rates(
        Warehouse(spark, output_dir), till_lines_df, get_business_date(as_of), every
    )


def follow_item_updates(
    spark: SparkSession,
    landing_dir: str,
    *,
    output_dir: str,
    model_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score item updates with the saved models."""
    models = ModelStore(Folder(spark, model_dir)).load()
    updates_df = _read_landing_stream(spark, landing_dir, schemas.FEATURE_UPDATES)
    return scores.start_scoring(Warehouse(spark, output_dir), models, updates_df, every)


def _start_ingest(
    warehouse: Warehouse, landing_dir: str, table: schemas.InputTable, every: str | None
) -> StreamingQuery:
    stream_df = _read_landing_stream(warehouse.spark, landing_dir, table)
    return bronze.start_ingest(warehouse, table, stream_df, every)


def _read_landing_stream(
    spark: SparkSession, landing_dir: str, table: schemas.InputTable
) -> DataFrame:
    path = f"{landing_dir}/{table.name}"
    return read_stream(
        spark, table.schema, path, maxFilesPerTrigger=str(MAX_FILES_PER_BATCH)
    )
