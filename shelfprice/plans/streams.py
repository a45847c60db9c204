"""Streaming jobs that process all available data in an input folder's tables, then stop.

Tables are streamed in place, oldest file first, and each run processes only new files. The
``landing`` jobs can resume from the same output folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfprice.clock import DEFAULT_AS_OF, get_business_date
from shelfprice.functions.dates import timestamp_literal, shelf_life_hours
from shelfprice.models.boosting import Boosting
from shelfprice.models.store import ModelStore
from shelfprice.operators.decisions import QUEUED
from shelfprice.operators.keys import ITEM_STORE
from shelfprice.plans.models import load_or_train_models
from shelfprice.sources import schemas
from shelfprice.sources.folders import Folder, VersionedFolder
from shelfprice.sources.inputs import MAX_FILES_PER_BATCH, Inputs
from shelfprice.sources.warehouse import Warehouse
from shelfprice.streaming import approvals, inventory, reply_watch, sales, scores

__all__ = [
    "stream_stock_on_hand",
    "stream_earliest_expiry",
    "stream_markdowns",
    "stream_approvals",
    "stream_reply_watch",
    "stream_sales_velocity",
    "stream_model_scores",
]


def stream_stock_on_hand(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain stock on hand per item and store, handling late changes, deletes and restarts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    stream_folder = warehouse.stream_folder("stock_on_hand")
    changes = inputs.stream(schemas.STOCK_CHANGES, stream_folder, files_per_batch)
    inventory.start_stock_on_hand(warehouse, changes).awaitTermination()
    return warehouse.stock_on_hand.read()


def stream_earliest_expiry(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the earliest expiry date per item and store, computing shelf life on read."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    stream_folder = warehouse.stream_folder("earliest_expiry")
    changes = inputs.stream(schemas.EXPIRY_CHANGES, stream_folder, files_per_batch)
    inventory.start_earliest_expiry(warehouse, changes).awaitTermination()
    return warehouse.earliest_expiry.read().select(
        *ITEM_STORE,
        "bin_count",
        "earliest_expiry",
        shelf_life_hours("earliest_expiry", timestamp_literal(as_of)).alias(
            "shelf_life_hours"
        ),
        "last_sled_update",
    )


def stream_markdowns(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Update the ledger and the recommendations as stock and expiry changes arrive."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    job = inventory.StreamingMarkdownJob(
        warehouse, inputs.read(schemas.PRICE_CONDITIONS), as_of
    )
    stock, expiry = (
        inputs.stream(table, warehouse.stream_folder("markdowns"), files_per_batch)
        for table in (schemas.STOCK_CHANGES, schemas.EXPIRY_CHANGES)
    )
    job.start(stock, expiry).awaitTermination()
    return job.recommendations.read()


def stream_approvals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Validate approvals as they arrive, tracking applied items in state that survives restarts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    stream_folder = warehouse.stream_folder("approvals")
    events = inputs.stream(schemas.DECISION_EVENTS, stream_folder, files_per_batch)
    approvals.start_approvals_stream(warehouse, events).awaitTermination()
    return warehouse.approvals.read().drop("decision_date")


def stream_reply_watch(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    disorder: str = reply_watch.DEFAULT_WATERMARK_DELAY,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Match queued requests with ERP replies, and flag those unanswered for 30 seconds."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    approval_statuses = stream_approvals(
        spark,
        data_dir,
        output_dir=warehouse.folder.path,
        files_per_batch=files_per_batch,
    )
    requests = approvals.read_queued_requests(warehouse)
    stream_folder = warehouse.stream_folder("reply_watch")
    replies = inputs.stream(schemas.ERP_REPLIES, stream_folder, files_per_batch)
    reply_watch.start_reply_monitor(
        warehouse, requests, replies, None, disorder
    ).awaitTermination()
    queued = approval_statuses.filter(col("status") == QUEUED)
    return reply_watch.reconcile_requests(
        warehouse, queued, inputs.read(schemas.ERP_REPLIES)
    )


def stream_sales_velocity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each item's seven-day sales velocity, including late records but not duplicates."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    stream_folder = warehouse.stream_folder("sales_rates")
    till_lines = inputs.stream(schemas.TILL_LINES, stream_folder, files_per_batch)
    sales.start_sales_rates(
        warehouse, till_lines, get_business_date(as_of)
    ).awaitTermination()
    return warehouse.sales_rates.read()


def stream_model_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    boosting: Boosting = Boosting(),
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Score item updates as they arrive, with saved models that are loaded once.

    Without a ``model_dir``, locating the models requires a full scan of the items. This happens
    only on the first run: restarts reuse the same models, even if items or settings have changed.
    If those models are missing from the shared folder, the job locates or trains replacements as
    on a first run.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    items = inputs.read_for_parsing(schemas.INVENTORY_FEATURES)
    stream_folder = warehouse.stream_folder("update_scores")
    model_refs = VersionedFolder(stream_folder / "models")
    previous_ref = None if model_dir else model_refs.newest()
    if (
        previous_ref
        and ModelStore(Folder(spark, previous_ref.notes["folder"])).saved_regressor()
    ):
        model_dir = previous_ref.notes["folder"]
    model_store = load_or_train_models(items, model_dir, boosting)
    if not model_dir:
        model_refs.record(folder=model_store.folder.path)
    models = model_store.load()
    updates = inputs.stream(schemas.FEATURE_UPDATES, stream_folder, files_per_batch)
    scores.start_scoring(warehouse, models, updates).awaitTermination()
    return warehouse.update_scores.read().drop("sent_date")
