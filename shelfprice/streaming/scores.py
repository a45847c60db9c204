"""Score item updates as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfprice.models.boosting import MarkdownModels
from shelfprice.models.scoring import score_updates
from shelfprice.session import checkpointed
from shelfprice.sources.warehouse import Warehouse
from shelfprice.streaming.running import start_merge_stream


def start_scoring(
    warehouse: Warehouse,
    models: MarkdownModels,
    updates_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends scores to ``warehouse.update_scores``, deduplicated by update ID."""

    def merge_batch(batch_df: DataFrame) -> None:
        scores_df = checkpointed(score_updates(batch_df, models))
        warehouse.update_scores.append_new(scores_df, "update_id")

    return start_merge_stream(
        updates_df,
        merge_batch,
        warehouse.stream_folder("update_scores"),
        trigger_interval,
    )
