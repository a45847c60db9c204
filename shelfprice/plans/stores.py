"""Store-facing outputs: markdown lists, shelf labels and review queues.

With ``current_state``, recommendations use the latest change per key, as in ``current_markdowns``.
Stored recommendations must have been built in the requested mode.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfprice.clock import DEFAULT_AS_OF, get_business_date
from shelfprice.operators import serving
from shelfprice.plans.upstream import get_table_provider
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.schemas import INVENTORY_FEATURES
from shelfprice.sources.warehouse import Warehouse

__all__ = [
    "store_lists",
    "store_list_feed",
    "shelf_labels",
    "display_names",
    "pending_queue",
    "urgency_ranking",
]


def store_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    tables_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    current_state: bool = False,
    store_id: str | None = None,
) -> DataFrame:
    """Return today's list for one or all stores, with a store's upload overriding its gold rows.

    A missing upload table is treated as empty. Unless there are recommendations for the exact
    ``store_id``, its non-alphanumeric characters are ignored: ``BE-01`` matches ``BE01``.
    """
    inputs = Inputs(spark, data_dir)
    tables = get_table_provider(inputs, tables_dir, current_state)
    recommendations = tables.recommendations(as_of)
    store_filter = serving.matches_store(store_id)
    if store_id and not (store_id.isascii() and store_id.isalnum()):
        exact_match = col("store_id") == store_id
        store_filter = (
            store_filter
            if recommendations.filter(exact_match).isEmpty()
            else exact_match
        )
    return serving.store_lists(
        recommendations.filter(store_filter),
        tables.uploads_in_force(get_business_date(as_of)).filter(store_filter),
        inputs.read(INVENTORY_FEATURES),
    )


def store_list_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    current_state: bool = False,
) -> DataFrame:
    """Publish the lists as nested JSON for the store app, overwriting the previous export."""
    lists = store_lists(
        spark, data_dir, tables_dir=tables_dir, as_of=as_of, current_state=current_state
    )
    return Warehouse(spark, output_dir).store_feed.replace(
        serving.build_app_records(lists)
    )


def shelf_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    tables_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    current_state: bool = False,
) -> DataFrame:
    """Build French and Dutch label text for every listed markdown."""
    lists = store_lists(
        spark, data_dir, tables_dir=tables_dir, as_of=as_of, current_state=current_state
    )
    return serving.shelf_labels(lists)


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalogue name in French and Dutch, truncated to fit a display card."""
    return serving.display_names(Inputs(spark, data_dir).read(INVENTORY_FEATURES))


def pending_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    tables_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    current_state: bool = False,
) -> DataFrame:
    """Return each store's items pending review today, after approvals, rejections and undos."""
    lists = store_lists(
        spark, data_dir, tables_dir=tables_dir, as_of=as_of, current_state=current_state
    )
    return serving.pending_queue(
        lists, Inputs(spark, data_dir).decisions(), get_business_date(as_of)
    )


def urgency_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    tables_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    current_state: bool = False,
) -> DataFrame:
    """Rank each store's recommendations by expiry, earliest first."""
    tables = get_table_provider(Inputs(spark, data_dir), tables_dir, current_state)
    return serving.urgency_ranking(tables.recommendations(as_of))
