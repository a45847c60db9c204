"""Streaming processing of approval requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelfprice.operators import decisions
from shelfprice.operators.joins import filter_by_batch_keys
from shelfprice.sources.inputs import MAX_FILES_PER_BATCH, read_stream
from shelfprice.sources.warehouse import Warehouse
from shelfprice.streaming.running import start_merge_stream


def decide_new_requests(warehouse: Warehouse, events: DataFrame) -> None:
    """Append an outcome for each unprocessed approval request. Outcomes are never revised.

    The outcome table itself tracks which approvals have been applied. Only the date partitions
    of the incoming requests are read, filtered to the items in those requests.
    """
    table = warehouse.approvals
    requests = decisions.normalize_requests(events)
    existing = filter_by_batch_keys(
        table.read_dates_of(requests), requests, decisions.ITEM_STORE_DAY
    )
    queued = existing.filter(col("status") == decisions.QUEUED)
    outcomes = decisions.assign_approval_status(events, queued_before=queued)
    table.append(outcomes.join(existing, "decision_id", "left_anti"))


def start_approvals_stream(
    warehouse: Warehouse, events: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``warehouse.approvals`` from the decision event stream."""
    merge_batch = partial(decide_new_requests, warehouse)
    return start_merge_stream(
        events, merge_batch, warehouse.stream_folder("approvals"), trigger_interval
    )


def read_queued_requests(warehouse: Warehouse) -> DataFrame:
    """Read the requests queued by ``start_approvals_stream`` as a stream."""
    table = warehouse.approvals
    options = {"maxFilesPerTrigger": str(MAX_FILES_PER_BATCH)}
    table.folder.create()
    outcomes = read_stream(warehouse.spark, table.schema, table.folder.path, **options)
    return outcomes.filter(col("status") == decisions.QUEUED)
