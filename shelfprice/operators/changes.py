"""Deduplicate a change data capture (CDC) feed to its current rows.

Every change is a full row image. Feeds have no sequence number, and changes arrive late,
duplicated and out of order, so the latest change is selected by content alone: by change time,
with ties going to deletes and then to the greatest values. As a max aggregate, this supports
partial aggregation before the shuffle and gives the same result however the feed is batched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shelfprice.clock import DateRange
from shelfprice.functions.dates import first_refresh_date
from shelfprice.operators.history import get_max_as_of_dates
from shelfprice.operators.keys import ERP_ITEM_STORE, key_hash

DELETE_OP = "D"


@dataclass(frozen=True)
class ChangeFeed:
    """A CDC feed definition: its name, primary key columns and mutable value columns."""

    name: str
    key: tuple[str, ...]
    values: tuple[str, ...]


LOCATIONS_FEED = ChangeFeed(
    "locations",
    ("mandt", "matnr", "werks", "lgort"),
    ("labst", "insme", "einme", "meinh"),
)
BINS_FEED = ChangeFeed(
    "bins",
    ("mandt", "lgnum", "lgtyp", "lgpla", "matnr", "werks"),
    ("vfdat", "anzme", "meinh"),
)


def drop_tombstones(changes: DataFrame) -> DataFrame:
    """Filter out deletes and changes with a null ``cdc_op``."""
    return changes.filter(col("cdc_op") != DELETE_OP)


def newest_changes(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest change for each key. Also supports streaming in update mode.

    Tombstones are retained so that the result can be merged with later batches without a
    late-arriving update restoring a deleted key.
    """
    by_key = _with_row_image(changes, feed).groupBy(key_hash(feed.key), *feed.key)
    return _flatten_row_image(
        by_key.agg(F.max("image").alias("image")).select(*feed.key, "image"), feed
    )


def get_current_rows(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest change for each key, excluding deleted keys."""
    return drop_tombstones(newest_changes(changes, feed))


def get_current_rows_by_date(
    changes: DataFrame, feed: ChangeFeed, dates: DateRange
) -> DataFrame:
    """Return current rows per ``snapshot_date``, from changes ingested by that morning's refresh."""
    arrival_date = first_refresh_date("ingest_ts")
    images = _with_row_image(changes, feed)
    # Ordering by store and item keeps similar rows adjacent, which improves shuffle compression.
    keys = list(dict.fromkeys(("werks", "matnr", *feed.key)))
    latest_images = get_max_as_of_dates(
        images, keys, "image", arrival_date, dates, ERP_ITEM_STORE
    )
    return drop_tombstones(_flatten_row_image(latest_images, feed))


def _with_row_image(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    is_delete = (col("cdc_op") == DELETE_OP).alias("is_delete")
    image = struct("cdc_ts", is_delete, *feed.values, "cdc_op")
    return changes.filter(col("cdc_op").isNotNull()).withColumn("image", image)


def _flatten_row_image(df: DataFrame, feed: ChangeFeed) -> DataFrame:
    fields = (f"image.{name}" for name in (*feed.values, "cdc_op", "cdc_ts"))
    return df.select("*", *fields).drop("image")
