"""Explicit schemas for all inputs. Nothing is inferred, as IDs are strings with leading zeros.

The three ERP feeds keep the ERP's column names: ``matnr`` is the item, ``werks`` the store,
``kschl`` the condition type, ``kbetr`` its amount, ``labst`` the unrestricted stock, ``meinh``
the unit, ``vfdat`` the expiry date and ``anzme`` the quantity in a bin.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class InputTable:
    """An input table's name, DDL schema and required (non-null) columns."""

    name: str
    schema: str
    required: tuple[str, ...] = ()


# Columns of the ERP's nightly price extract; the load adds ingest_ts and batch_date.
PRICE_EXTRACT_COLUMNS = """
    knumv string, kposn string, stunr string, zaehk string, kschl string, kbetr decimal(15,2),
    waers string, kmein string, datab string, datbi string, matnr string, werks string,
    vkorg string, vtweg string"""

PRICE_CONDITIONS = InputTable(
    "price_conditions",
    f"{PRICE_EXTRACT_COLUMNS}, ingest_ts timestamp, batch_date string",
    required=("knumv", "kposn", "stunr", "zaehk"),
)

STOCK_CHANGES = InputTable(
    "stock_changes",
    """mandt string, matnr string, werks string, lgort string, labst decimal(13,3),
    insme decimal(13,3), einme decimal(13,3), meinh string, cdc_op string, cdc_ts timestamp,
    ingest_ts timestamp""",
    required=("mandt", "matnr", "werks"),
)

EXPIRY_CHANGES = InputTable(
    "expiry_changes",
    """mandt string, lgnum string, lgtyp string, lgpla string, matnr string, werks string,
    vfdat string, anzme decimal(13,3), meinh string, cdc_op string, cdc_ts timestamp,
    ingest_ts timestamp""",
    required=("mandt", "lgnum", "lgtyp", "lgpla", "matnr", "werks"),
)

_ITEM_COLUMNS = """
    item_id string, name_fr string, name_nl string, current_price decimal(10,2), stock int,
    shelf_life_hours int, sales_velocity_7d decimal(10,4), inventory_age_days int,
    stock_pressure decimal(5,4), hour_of_day int, weather_signal decimal(5,2)"""

INVENTORY_FEATURES = InputTable(
    "inventory_features",
    f"""{_ITEM_COLUMNS}, price_history_7d string, expiry_risk decimal(5,4),
    discount_pct decimal(5,4)""",
)

FEATURE_UPDATES = InputTable(
    "feature_updates", f"update_id bigint, sent_ts timestamp, {_ITEM_COLUMNS}"
)

# Column headers of a store's item sheet.
SHEET_COLUMNS = (
    "item_id",
    "name_fr",
    "name_nl",
    "current_price",
    "stock",
    "expiry_date",
    "sales_velocity_7d",
)
SHEET_SCHEMA = ", ".join(f"{name} string" for name in SHEET_COLUMNS)

UPLOAD_ROWS = InputTable(
    "upload_rows",
    f"upload_id bigint, line_no int, upload_ts timestamp, store_id string, {SHEET_SCHEMA}",
)

UPLOAD_FILES = InputTable(
    "upload_files",
    "file_id bigint, upload_ts timestamp, store_id string, file_name string, file_bytes binary",
)

DECISION_EVENTS = InputTable(
    "decision_events",
    """decision_id bigint, ts timestamp, action_type string, item_id string, store_id string,
    discount_pct decimal(5,4), manager_override boolean, reason_code string""",
)

ERP_REPLIES = InputTable(
    "erp_replies",
    "reply_id bigint, decision_id bigint, reply_ts timestamp, http_status int, reply_body string",
)

TILL_LINES = InputTable(
    "till_lines",
    "line_id bigint, sold_ts timestamp, item_id string, store_id string, units decimal(13,3)",
)

STORE_WEATHER = InputTable(
    "store_weather",
    "store_id string, reading_date date, temperature decimal(4,1), reported_ts timestamp",
)

GOODS_RECEIPTS = InputTable(
    "goods_receipts", "item_id string, store_id string, receipt_date date"
)

UNIT_COSTS = InputTable(
    "unit_costs",
    "item_id string, store_id string, unit_cost decimal(13,4), valid_from date",
)
