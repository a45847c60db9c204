"""Helpers for starting streaming queries that can resume from a checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfprice.sources.folders import Folder, VersionedFolder


def create_checkpointed_writer(
    df: DataFrame, state_folder: Folder, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints its progress under ``state_folder``."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = (state_folder / "checkpoint").path
    return df.writeStream.trigger(**trigger).option(
        "checkpointLocation", checkpoint_path
    )


def start_merge_stream(
    df: DataFrame,
    merge_batch: Callable[[DataFrame], object],
    state_folder: Folder,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``merge_batch`` on each micro-batch. A batch may be replayed after a failure."""
    return (
        create_checkpointed_writer(df, state_folder, trigger_interval)
        .foreachBatch(lambda batch, _: merge_batch(batch))
        .start()
    )


@contextmanager
def state_partitions(spark: SparkSession, count: int | None = None) -> Iterator[None]:
    """Set the state partition count for queries started in this context (default: one per core).

    Every state store is opened and committed in each batch, and the count is fixed on first
    start. The session's shuffle partition count, sized for the largest batch job, is far too high.
    """
    config_key = "spark.sql.shuffle.partitions"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, count or spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def refresh_if_time_changed(
    state_folder: Folder, as_of: date, refresh: Callable[[], object]
) -> None:
    """Call ``refresh`` unless the job's tables were last refreshed for this date or timestamp.

    Prices and rates go stale even when no rows arrive, and a batch updates only its own keys.
    ``as_of`` cannot move backwards because the job stores only the current state.
    """
    refresh_log = VersionedFolder(state_folder / "refreshes")
    requested_time = as_of.isoformat()
    last_refresh = refresh_log.newest()
    last_time = last_refresh.notes["clock"] if last_refresh else ""
    if requested_time < last_time:
        raise ValueError(
            f"the job has reached {last_time} and can't go back to {requested_time}"
        )
    if requested_time > last_time:
        refresh()
        refresh_log.record(clock=requested_time)
