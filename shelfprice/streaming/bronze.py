"""Streaming ingestion of a feed into its bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfprice.sources.inputs import prepare_bronze_rows
from shelfprice.sources.schemas import InputTable
from shelfprice.sources.warehouse import Warehouse
from shelfprice.streaming.running import create_checkpointed_writer


def start_ingest(
    warehouse: Warehouse,
    table: InputTable,
    df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each raw row exactly once with its ingest timestamp, without a merge or shuffle.

    The checkpoint tracks processed input files, and Spark's file sink tracks committed output.
    """
    state_folder = warehouse.stream_folder(f"ingest_{table.name}")
    target_path = warehouse.bronze.location(table).path
    return create_checkpointed_writer(
        prepare_bronze_rows(df, table), state_folder, trigger_interval
    ).start(target_path, "parquet")
