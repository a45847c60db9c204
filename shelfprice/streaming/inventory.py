"""Incremental updates of stock, expiry dates and markdowns from the two CDC feeds.

Each micro-batch rewrites only the item-store keys it contains.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfprice.clock import get_business_date, to_utc
from shelfprice.operators import ledger, prices, pricing
from shelfprice.operators.changes import (
    BINS_FEED,
    LOCATIONS_FEED,
    ChangeFeed,
    newest_changes,
)
from shelfprice.operators.keys import ERP_ITEM_STORE, ITEM_STORE
from shelfprice.session import run_concurrently
from shelfprice.sources.tables import VersionedTable
from shelfprice.sources.warehouse import Warehouse
from shelfprice.streaming.running import refresh_if_time_changed, start_merge_stream


def merge_changes(
    table: VersionedTable,
    feed: ChangeFeed,
    changes: DataFrame,
    scope: DataFrame | None = None,
) -> DataFrame:
    """Merge a batch into a table of latest CDC records. Idempotent and order-independent.

    Returns all stored rows, including deletes, for the item-store keys in ``scope``, which must
    cover every key in ``changes`` and defaults to ``changes``.
    """
    existing = table.read(changes if scope is None else scope)
    return table.upsert(
        newest_changes(existing.unionByName(changes.select(existing.columns)), feed)
    )


def start_stock_on_hand(
    warehouse: Warehouse, changes: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``warehouse.stock_on_hand`` from the stock CDC stream."""
    job_name = "stock_on_hand"

    def merge_batch(batch: DataFrame) -> None:
        locations = merge_changes(
            warehouse.newest_changes(LOCATIONS_FEED, job_name), LOCATIONS_FEED, batch
        )
        warehouse.stock_on_hand.upsert(
            ledger.stock_on_hand(locations), _select_item_store_keys(locations)
        )

    return start_merge_stream(
        changes, merge_batch, warehouse.stream_folder(job_name), trigger_interval
    )


def start_earliest_expiry(
    warehouse: Warehouse, changes: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``warehouse.earliest_expiry`` from the bin CDC stream."""
    job_name = "earliest_expiry"

    def merge_batch(batch: DataFrame) -> None:
        bins = merge_changes(
            warehouse.newest_changes(BINS_FEED, job_name), BINS_FEED, batch
        )
        warehouse.earliest_expiry.upsert(
            ledger.earliest_expiry(bins), _select_item_store_keys(bins)
        )

    return start_merge_stream(
        changes, merge_batch, warehouse.stream_folder(job_name), trigger_interval
    )


class StreamingMarkdownJob:
    """Streaming alternative to the daily refresh of the ledger and the day's recommendations.

    The job runs with a fixed ``as_of``. Restart it with a later value at least daily to reload
    the prices and reprice everything it has received.
    """

    _JOB = "markdowns"

    def __init__(
        self, warehouse: Warehouse, conditions: DataFrame, as_of: datetime
    ) -> None:
        self.warehouse = warehouse
        self.conditions = conditions
        self.as_of = to_utc(as_of)
        self.recommendations = warehouse.recommendations(get_business_date(as_of))
        self._stored = {
            feed: warehouse.newest_changes(feed, self._JOB)
            for feed in (LOCATIONS_FEED, BINS_FEED)
        }

    def start(
        self,
        stock_changes: DataFrame,
        expiry_changes: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Consume both CDC streams in one query, so that every table has a single writer."""
        state_folder = self.warehouse.stream_folder(self._JOB)
        refresh_if_time_changed(state_folder, self.as_of, self.refresh)
        changes = stock_changes.withColumn(
            "feed", lit(LOCATIONS_FEED.name)
        ).unionByName(
            expiry_changes.withColumn("feed", lit(BINS_FEED.name)),
            allowMissingColumns=True,
        )
        return start_merge_stream(changes, self._merge, state_folder, trigger_interval)

    def refresh(self) -> None:
        """Reload the prices and fully rebuild both tables. The stream must not be running."""
        warehouse = self.warehouse
        business_date = get_business_date(self.as_of)
        price_book = warehouse.price_book.replace(
            prices.price_book(self.conditions, business_date)
        )
        locations, bins = (table.read() for table in self._stored.values())
        ledger_rows = ledger.build_ledger_from_price_book(
            locations, bins, price_book, self.as_of
        )
        ledger_rows = warehouse.ledger.replace(ledger_rows, current_state=True)
        self.recommendations.replace(pricing.recommend(ledger_rows), current_state=True)

    def _merge(self, batch: DataFrame) -> None:
        merge_tasks = [
            partial(
                merge_changes,
                table,
                feed,
                batch.filter(col("feed") == feed.name),
                batch,
            )
            for feed, table in self._stored.items()
        ]
        locations, bins = run_concurrently(batch.sparkSession, merge_tasks)
        affected_keys = _select_item_store_keys(locations)
        price_book = self.warehouse.price_book.read(affected_keys)
        ledger_rows = ledger.build_ledger_from_price_book(
            locations, bins, price_book, self.as_of
        )
        upserted = self.warehouse.ledger.upsert(ledger_rows, affected_keys)
        self.recommendations.upsert(pricing.recommend(upserted), affected_keys)


def _select_item_store_keys(changes: DataFrame) -> DataFrame:
    return changes.select(*ERP_ITEM_STORE).toDF(*ITEM_STORE)
