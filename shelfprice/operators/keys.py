"""Shared join and grouping keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import xxhash64

ITEM_STORE = ("item_id", "store_id")

# An item stocked in multiple units of measure has one row per unit.
ITEM_STORE_UNIT = (*ITEM_STORE, "uom")

# Item and store columns in the ERP feeds, and the mapping from ERP to internal column names.
ERP_ITEM_STORE = ("matnr", "werks")
FROM_ERP_NAMES = {"matnr": "item_id", "werks": "store_id", "meinh": "uom"}


def key_hash(keys: Sequence[str]) -> Column:
    """Return a hash of ``keys`` to use as the leading grouping column; the groups are unchanged.

    Taking the max of a struct makes Spark use sort-based aggregation. Zero-padded IDs share a
    prefix and are slow to compare, whereas the hash resolves nearly every comparison immediately.
    """
    return xxhash64(*keys).alias("_key_hash")
