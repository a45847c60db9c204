"""Deadline monitoring for ERP replies to queued requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from shelfprice.functions.dates import timestamp_literal, seconds_between
from shelfprice.operators.erp import (
    DEADLINE_SECONDS,
    OVERDUE,
    WAITING,
    get_reply_status,
)
from shelfprice.operators.keys import ITEM_STORE
from shelfprice.session import checkpointed
from shelfprice.sources.tables import create_empty_df
from shelfprice.sources.warehouse import Warehouse
from shelfprice.streaming.running import create_checkpointed_writer, state_partitions

# How far a row may lag behind the latest event time and still be processed by the monitor.
DEFAULT_WATERMARK_DELAY = "2 minutes"

_REQUEST_STATUS_SCHEMA = """
    decision_id bigint, item_id string, store_id string, ts timestamp, timely_replies bigint,
    first_reply_ts timestamp, status string"""


def start_reply_monitor(
    warehouse: Warehouse,
    requests: DataFrame,
    replies: DataFrame,
    every: str | None = None,
    disorder: str = DEFAULT_WATERMARK_DELAY,
    partitions: int | None = None,
) -> StreamingQuery:
    """Write each request's status and evict its state once both streams pass its deadline.

    ``disorder`` is the watermark delay for both streams. The ``status=overdue`` partition of
    ``warehouse.reply_watch`` is an early warning; ``reconcile_requests`` maintains the
    authoritative list.
    """

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        events = checkpointed(batch)
        # Each request falls in two sliding windows. Match it in the one containing its deadline.
        due_requests = events.filter(
            seconds_between("window.start", "request.ts") < DEADLINE_SECONDS
        )
        if due_requests.isEmpty():
            return
        statuses = get_reply_status(
            due_requests.select("request.*"), events.select("reply.*")
        )
        _store_batch(warehouse, statuses, batch_number)

    closed_windows = _aggregate_closed_windows(requests, replies, disorder)
    writer = create_checkpointed_writer(
        closed_windows, warehouse.stream_folder("reply_watch"), every
    )
    with state_partitions(requests.sparkSession, partitions):
        return writer.foreachBatch(process_batch).start()


def read_finalized_requests(warehouse: Warehouse) -> DataFrame:
    """Read the requests that the monitor has finalized."""
    if not warehouse.reply_watch.exists():
        return create_empty_df(warehouse.spark, _REQUEST_STATUS_SCHEMA)
    return (
        warehouse.spark.read.schema(_REQUEST_STATUS_SCHEMA)
        .parquet(warehouse.reply_watch.path)
        .drop("batch")
    )


def reconcile_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    replies: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the status of all stored requests and overwrite the managers' overdue list.

    The watermark only advances when newer rows arrive, so the most recent requests stay in the
    monitor's state, as do all requests while the ERP sends no replies. These are resolved here:
    an unanswered request is ``waiting`` until its deadline is before ``as_of``. Without
    ``as_of``, no request is ``waiting``.

    Requests the monitor marked overdue are rechecked, since an on-time reply may have been
    dropped as late data.
    """
    finalized = read_finalized_requests(warehouse).filter(col("status") != OVERDUE)
    reconciled = get_reply_status(
        requests.join(finalized, "decision_id", "left_anti"), replies
    )
    if as_of:
        within_deadline = (
            seconds_between("ts", timestamp_literal(as_of)) <= DEADLINE_SECONDS
        )
        waiting_status = when(within_deadline & (col("status") == OVERDUE), WAITING)
        reconciled = reconciled.withColumn("status", coalesce(waiting_status, "status"))
    statuses = finalized.unionByName(checkpointed(reconciled))
    warehouse.overdue_requests.replace(statuses.filter(col("status") == OVERDUE))
    return statuses


def _aggregate_closed_windows(
    requests: DataFrame, replies: DataFrame, disorder: str
) -> DataFrame:
    """Buffer each ``request`` and ``reply`` until both watermarks have passed its ``window``.

    A request and its on-time replies share a window twice as long as the deadline, so they are
    emitted in the same batch. Unlike a stream-stream join, this keys the state by the whole row:
    duplicates are removed before the shuffle, and a request's replies are spread across all
    partitions, which avoids skew.
    """
    request_events = requests.select(
        col("ts").alias("at"), struct("decision_id", *ITEM_STORE, "ts").alias("request")
    )
    reply_events = replies.select(
        col("reply_ts").alias("at"),
        struct("decision_id", "reply_id", "reply_ts").alias("reply"),
    )
    events = request_events.withWatermark("at", disorder).unionByName(
        reply_events.withWatermark("at", disorder), allowMissingColumns=True
    )
    windows = window(
        "at", f"{2 * DEADLINE_SECONDS} seconds", f"{DEADLINE_SECONDS} seconds"
    )
    return events.groupBy(windows, "request", "reply").count()


def _store_batch(warehouse: Warehouse, standing: DataFrame, batch_number: int) -> None:
    """Write a batch to its own partitions. A replayed batch appends only the missing rows."""
    # A stateful query's session can't split skewed joins, so the union uses the warehouse session.
    df = create_empty_df(warehouse.spark, _REQUEST_STATUS_SCHEMA).unionByName(standing)
    folder = warehouse.reply_watch
    batch_folders = (
        folder / name / f"batch={batch_number}"
        for name in folder.names_descending("status=*")
    )
    if paths := [
        batch_folder.path for batch_folder in batch_folders if batch_folder.exists()
    ]:
        existing = warehouse.spark.read.schema("decision_id bigint").parquet(*paths)
        df = df.join(existing, "decision_id", "left_anti")
    writer = df.withColumn("batch", lit(batch_number)).hint("rebalance").write
    writer.parquet(folder.path, mode="append", partitionBy=["status", "batch"])
