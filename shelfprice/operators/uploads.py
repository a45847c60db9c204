"""Item sheets uploaded by stores: line validation, pricing and selection of the active upload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from shelfprice.functions.cells import (
    cell_date,
    parse_cell_number,
    clean_store_id,
    is_blank,
    is_number,
    text_or_default,
)
from shelfprice.functions.dates import upload_shelf_life_hours, utc_date
from shelfprice.functions.money import PRICE_TYPE
from shelfprice.operators.joins import lookup_join, filter_by_batch_keys
from shelfprice.operators.pricing import TieredRuleScorer, with_markdown
from shelfprice.policy import LedgerDefaults

STORE_DAY = ("store_id", "upload_date")

# Sort key for a store's uploads; the maximum is the latest upload.
_UPLOAD_ORDER_COLUMNS = ("upload_ts", "upload_id")


def refused_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines, each with its first validation error and the raw cell value."""
    errors = lines.select(
        "upload_id", "line_no", _first_validation_error().alias("fault")
    )
    return errors.filter(col("fault").isNotNull()).select(
        "upload_id", "line_no", "fault.*"
    )


def price_valid_lines(
    lines: DataFrame, scorer: TieredRuleScorer = TieredRuleScorer()
) -> DataFrame:
    """Price each valid line as of its upload time. Unlike in the ledger, no horizon applies."""
    item_id = col("item_id")
    velocity = parse_cell_number(col("sales_velocity_7d"), "double")
    velocity_or_default = when(velocity != 0, velocity).otherwise(
        LedgerDefaults().sales_velocity
    )
    parsed = lines.filter(_first_validation_error().isNull()).select(
        "upload_id",
        "line_no",
        clean_store_id(col("store_id")).alias("store_id"),
        item_id,
        text_or_default(col("name_fr"), item_id).alias("name_fr"),
        text_or_default(col("name_nl"), item_id).alias("name_nl"),
        parse_cell_number(col("current_price"), PRICE_TYPE).alias("current_price"),
        parse_cell_number(col("stock"), "decimal(13,3)").alias("stock"),
        upload_shelf_life_hours(cell_date(col("expiry_date")), "upload_ts").alias(
            "hours_to_close"
        ),
        velocity_or_default.alias("sales_velocity_7d"),
        "upload_ts",
    )
    priced = with_markdown(scorer(parsed))
    output_columns = priced.drop("raw_discount", "upload_ts").columns
    return priced.select(
        *output_columns, "upload_ts", utc_date("upload_ts").alias("upload_date")
    )


def get_active_lines(priced: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Return the lines of the latest upload that has a priced line, per store and day.

    No lines are returned for a store and day if ``existing`` contains a newer upload for it.
    """
    uploads = priced.select(*STORE_DAY, *_UPLOAD_ORDER_COLUMNS)
    if existing is not None:
        uploads = uploads.unionByName(existing.select(uploads.columns))
    latest = uploads.groupBy(*STORE_DAY).agg(
        F.max(struct(*_UPLOAD_ORDER_COLUMNS)).alias("sheet")
    )
    return lookup_join(
        priced, latest.select(*STORE_DAY, "sheet.*"), uploads.columns, "left_semi"
    )


def compute_daily_counts(lines: DataFrame) -> DataFrame:
    """Count uploads and submitted, invalid and active lines per store and day."""
    uploads = lines.groupBy(
        clean_store_id(col("store_id")).alias("store_id"), *_UPLOAD_ORDER_COLUMNS
    ).agg(
        count("*").alias("sent"),
        count_if(_first_validation_error().isNull()).alias("accepted"),
    )
    accepted = col("accepted")
    latest_accepted = F.max(
        when(accepted > 0, struct(*_UPLOAD_ORDER_COLUMNS, accepted))
    )["accepted"]
    return uploads.groupBy("store_id", utc_date("upload_ts").alias("upload_date")).agg(
        count_distinct("upload_id").alias("upload_count"),
        F.sum("sent").alias("lines_sent"),
        F.sum(col("sent") - accepted).alias("lines_refused"),
        coalesce(latest_accepted, lit(0)).alias("lines_in_force"),
        F.max("upload_ts").alias("last_upload_ts"),
    )


def compare_with_recommendations(
    todays_uploads: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Compare each active upload, item by item, with the recommendations it overrides."""
    overridden = filter_by_batch_keys(recommendations, todays_uploads, ["store_id"])
    joined = _get_max_discounts(todays_uploads, "upload").join(
        _get_max_discounts(overridden, "gold"), ["store_id", "item_id"], "full"
    )
    return joined.withColumn(
        "status",
        when(col("gold_discount").isNull(), "upload_only")
        .when(col("upload_discount").isNull(), "gold_only")
        .when(col("upload_discount") != col("gold_discount"), "discount_differs")
        .when(col("upload_price") != col("gold_price"), "price_differs")
        .otherwise("same"),
    )


def _get_max_discounts(markdowns: DataFrame, prefix: str) -> DataFrame:
    sort_key = struct(-col("discount_pct"), "recommended_price")
    return markdowns.groupBy("store_id", "item_id").agg(
        F.max("discount_pct").alias(f"{prefix}_discount"),
        min_by("recommended_price", sort_key).alias(f"{prefix}_price"),
    )


def _first_validation_error() -> Column:
    """Return a ``(reason, bad_value)`` struct for the first failed check, or null if all pass."""
    checks = [
        ("missing_item", "item_id", is_blank),
        ("bad_price", "current_price", lambda cell: ~is_number(cell)),
        ("bad_stock", "stock", lambda cell: ~is_number(cell)),
        ("bad_date", "expiry_date", lambda cell: cell_date(cell).isNull()),
        (
            "bad_velocity",
            "sales_velocity_7d",
            lambda cell: ~(is_blank(cell) | is_number(cell)),
        ),
    ]
    errors = [
        when(
            is_invalid(col(column)),
            struct(lit(reason).alias("reason"), col(column).alias("bad_value")),
        )
        for reason, column, is_invalid in checks
    ]
    return coalesce(*errors)
