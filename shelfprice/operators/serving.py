"""Store-facing outputs: markdown lists, shelf labels and the pending review queue."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    length,
    lit,
    struct,
)

from shelfprice.clock import DateRange
from shelfprice.functions import labels
from shelfprice.functions.cells import strip_non_alphanumeric
from shelfprice.functions.dates import is_in_date_range, seconds_between
from shelfprice.operators import decisions
from shelfprice.operators.joins import lookup_join
from shelfprice.operators.keys import ITEM_STORE
from shelfprice.operators.ordering import with_row_number

# Time limit for undoing an approval in the store app.
UNDO_SECONDS = 30

_NAME_COLUMNS = ("name_fr", "name_nl")
_ITEM_NUMERIC_COLUMNS = (
    "current_price",
    "stock",
    "hours_to_close",
    "sales_velocity_7d",
)
_RECOMMENDATION_NUMERIC_COLUMNS = ("discount_pct", "recommended_price", "confidence")
_VALUE_COLUMNS = (
    *_ITEM_NUMERIC_COLUMNS,
    *_RECOMMENDATION_NUMERIC_COLUMNS,
    "manager_required",
)
_STORE_LIST_COLUMNS = ("item_id", *_NAME_COLUMNS, *_VALUE_COLUMNS)


def with_names(markdowns: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Fill null item names from the catalogue, falling back to the item ID."""
    catalogue_names = catalogue.select(
        "item_id", struct(*_NAME_COLUMNS).alias("listed")
    )
    name_cols = {
        name: coalesce(name, f"listed.{name}", "item_id") for name in _NAME_COLUMNS
    }
    return (
        markdowns.join(catalogue_names, "item_id", "left")
        .withColumns(name_cols)
        .drop("listed")
    )


def matches_store(store_id: str | None) -> Column:
    """Return a predicate matching the sanitized ``store_id``, or all rows if it is None."""
    if store_id is None:
        return lit(True)
    return col("store_id") == strip_non_alphanumeric(lit(store_id))


def store_lists(
    recommendations: DataFrame,
    todays_uploads: DataFrame,
    catalogue: DataFrame,
    source: str = "gold",
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Build each store's list, largest discount first. A store's upload replaces its whole list.

    Recommendations are tagged with ``source`` and keep their ``passthrough_cols``. Item names can
    be long, so they are joined after ranking to keep them out of its shuffles.
    """
    stores_with_uploads = todays_uploads.select("store_id").distinct()
    not_overridden = lookup_join(
        recommendations, stores_with_uploads, ["store_id"], "left_anti"
    )
    recommended = not_overridden.filter("recommended").select(
        "store_id",
        lit(source).alias("source"),
        "item_id",
        *_VALUE_COLUMNS,
        "uom",
        *passthrough_cols,
    )
    uploaded = todays_uploads.select(
        "store_id", lit("upload").alias("source"), *_STORE_LIST_COLUMNS, "line_no"
    )
    ranked = with_row_number(
        recommended.unionByName(uploaded, allowMissingColumns=True),
        ["store_id"],
        [desc("discount_pct"), "item_id", "line_no", "uom"],
        "list_position",
    )
    return with_names(ranked, catalogue).select(
        "store_id",
        col("list_position").cast("int"),
        "source",
        *_STORE_LIST_COLUMNS,
        *passthrough_cols,
    )


def urgency_ranking(recommendations: DataFrame) -> DataFrame:
    """Rank each store's recommendations by time to expiry, soonest first."""
    output_cols = [
        "item_id",
        "uom",
        "hours_to_close",
        "stock",
        "discount_pct",
        "recommended_price",
    ]
    ranked = with_row_number(
        recommendations.select("store_id", *output_cols),
        ["store_id"],
        ["hours_to_close", "item_id", "uom"],
        "urgency_position",
    )
    return ranked.select("store_id", col("urgency_position").cast("int"), *output_cols)


def build_app_records(list_rows: DataFrame, *extra_rec_cols: str) -> DataFrame:
    """Add the ``item`` and ``rec`` structs that the store app reads, with numbers as doubles."""
    item_numeric_cols, rec_numeric_cols = (
        [col(name).cast("double").alias(name) for name in names]
        for names in (_ITEM_NUMERIC_COLUMNS, _RECOMMENDATION_NUMERIC_COLUMNS)
    )
    return list_rows.withColumns(
        {
            "item": struct("item_id", *_NAME_COLUMNS, *item_numeric_cols),
            "rec": struct(*rec_numeric_cols, "manager_required", *extra_rec_cols),
        }
    )


def shelf_labels(list_rows: DataFrame) -> DataFrame:
    """Format the shelf label text for each store list row, with one output row per language."""
    lang = col("lang")
    hours = col("hours_to_close")
    stock = labels.plain_number(col("stock"))
    expected_sales = labels.nearest_whole(col("sales_velocity_7d"))
    discount = labels.to_whole_percent(col("discount_pct"))
    confidence = labels.to_whole_percent(col("confidence"))
    return list_rows.withColumn("lang", explode(lit(list(labels.LANGUAGES)))).select(
        "store_id",
        "list_position",
        "lang",
        "item_id",
        labels.format_label("reason", lang, stock, expected_sales, hours).alias(
            "reason"
        ),
        labels.format_label("discount", lang, discount).alias("discount_label"),
        labels.format_label("confidence", lang, confidence).alias("confidence_label"),
        labels.format_label("expiry", lang, hours).alias("expiry_label"),
        labels.format_label("stock", lang, stock).alias("stock_label"),
        labels.format_euros(col("current_price")).alias("old_price_label"),
        labels.format_euros(col("recommended_price")).alias("new_price_label"),
    )


def display_names(catalogue: DataFrame, width: int = labels.NAME_WIDTH) -> DataFrame:
    """Return each item's display name per language, truncated to fit an item card."""
    by_language = catalogue.select(
        "item_id",
        *(coalesce(f"name_{lang}", "item_id").alias(lang) for lang in labels.LANGUAGES),
    )
    return by_language.unpivot(
        "item_id", list(labels.LANGUAGES), "lang", "name"
    ).select(
        "item_id",
        "lang",
        labels.shortened_name(col("name"), width).alias("display_name"),
        (length("name") > width).alias("shortened"),
    )


def pending_queue(
    list_rows: DataFrame,
    events: DataFrame,
    today: date,
    undo_seconds: int = UNDO_SECONDS,
) -> DataFrame:
    """Return the list rows not yet approved or rejected today, plus those restored by an undo.

    An item is approved at most once a day, so it is restored if and only if that approval was
    undone in time and no rejection followed the approval. This avoids replaying its events.
    """
    todays_events = decisions.normalize_requests(
        events.filter(is_in_date_range(col("ts"), DateRange(today, today)))
    )
    approval = col("applied")
    last_rejection = col("last_rejection")
    reviewed = decisions.summarize_daily_decisions(todays_events).filter(
        approval.isNotNull() | last_rejection.isNotNull()
    )
    unrejected_approvals = reviewed.filter(
        last_rejection.isNull() | (last_rejection < approval)
    ).select(*ITEM_STORE, approval)
    undos = lookup_join(
        todays_events.filter(decisions.is_action(decisions.UNDO)),
        unrejected_approvals,
        ITEM_STORE,
        "inner",
    )
    valid_undos = undos.filter(
        (decisions.decision_sort_key() > approval)
        & (seconds_between("applied.ts", "ts") <= undo_seconds)
    )
    outcomes = (
        reviewed.select(*ITEM_STORE, lit(False).alias("restored"))
        .unionByName(valid_undos.select(*ITEM_STORE, lit(True).alias("restored")))
        .groupBy(*ITEM_STORE)
        .agg(bool_or("restored").alias("restored"))
    )
    pending = lookup_join(list_rows, outcomes, ITEM_STORE).filter(
        coalesce("restored", lit(True))
    )
    return pending.select(
        "store_id",
        "list_position",
        "item_id",
        "discount_pct",
        "recommended_price",
        coalesce("restored", lit(False)).alias("restored"),
    )
