from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from shelfprice.operators import pricing
from shelfprice.operators.ledger import build_ledger
from shelfprice.plans.markdowns import margin_floor_check
from shelfprice.policy import StepFunction, decimals
from shelfprice.sources.schemas import (
    EXPIRY_CHANGES,
    INVENTORY_FEATURES,
    PRICE_CONDITIONS,
    STOCK_CHANGES,
    UNIT_COSTS,
)
from tests.builders import AS_OF, utc_timestamp, format_compact_date, day, write_input
from tests.support import collect_by_key, collect_sorted_column, collect_records

LEDGER_SCHEMA = """
    item_id string, store_id string, uom string, current_price decimal(15,2),
    shelf_life_hours bigint, silver_ts timestamp"""


def ledger_of(make, prices_and_hours):
    rows = [(str(n), "S1", "ST", *row, AS_OF) for n, row in enumerate(prices_and_hours)]
    return make.frame(LEDGER_SCHEMA, rows)


def test_prices_each_tier_end_to_end(make):
    prices = {
        "today": 2.99,
        "tomorrow": 4.49,
        "in two": 5.99,
        "in three": 8.49,
        "in four": 1,
    }
    feeds = make.feeds(
        prices=[
            {"matnr": item_id, "kbetr": price} for item_id, price in prices.items()
        ],
        stock=[{"matnr": item_id} for item_id in prices],
        expiry=[
            {"matnr": item_id, "vfdat": format_compact_date(days)}
            for days, item_id in enumerate(prices)
        ],
    )
    priced_df = pricing.recommend(build_ledger(feeds, utc_timestamp("17:00")))
    result_cols = [
        "hours_to_close",
        "expiry_risk",
        "discount_pct",
        "recommended_price",
        "confidence",
    ]
    assert collect_by_key(priced_df, "item_id", *result_cols) == {
        "today": (7, *decimals("0.95", "0.40", "1.79", "0.97")),
        "tomorrow": (31, *decimals("0.75", "0.30", "3.14", "0.89")),
        "in two": (55, *decimals("0.55", "0.20", "4.79", "0.81")),
        "in three": (79, *decimals("0.20", "0.05", "8.07", "0.68")),
    }


def test_discounts_at_tier_boundaries(make):
    expected_pct = {1: 40, 23: 40, 24: 30, 47: 30, 48: 20, 71: 20, 72: 5, 95: 5}
    priced_df = pricing.recommend(
        ledger_of(make, [(1, hours) for hours in (*expected_pct, 96)])
    )
    discounts = collect_by_key(priced_df, "hours_to_close", "discount_pct")
    assert {
        hours: discount * 100 for hours, discount in discounts.items()
    } == expected_pct


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.decimals(0, 10**9, places=2), st.integers(1, 95)), min_size=20
    )
)
def test_discount_never_increases_with_shelf_life_and_prices_round_half_up(make, rows):
    priced_rows = collect_records(
        pricing.recommend(ledger_of(make, rows)).orderBy("hours_to_close")
    )
    discounts = [row["discount_pct"] for row in priced_rows]
    assert discounts == sorted(discounts, reverse=True)
    for row in priced_rows:
        unrounded_price = row["current_price"] * (1 - row["discount_pct"])
        assert row["recommended_price"] == unrounded_price.quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_guardrails_clip_and_flag_custom_tiers(make):
    tiers = StepFunction(
        (2, 3, 4, 5), decimals("0.65", "0.50", "0.05", "0.0499", "-0.05")
    )
    ledger_df = ledger_of(make, [(10, hours) for hours in range(1, 6)])
    priced_df = pricing.recommend(
        ledger_df, pricing.TieredRuleScorer(discount_by_hours=tiers)
    )
    actual = collect_by_key(
        priced_df,
        "hours_to_close",
        "recommended_price",
        "manager_required",
        "recommended",
    )
    assert actual == {
        1: (5, True, True),
        2: (5, False, True),
        3: (Decimal("9.50"), False, True),
        4: (Decimal("9.50"), False, False),
        5: (10, False, False),
    }


def test_drops_rows_with_null_or_nan_discount(make):
    def scorer(df):
        hours = col("hours_to_close")
        raw_discount = when(hours == 1, 0.25).when(hours == 2, float("nan"))
        return df.withColumns({"expiry_risk": lit(1.0), "raw_discount": raw_discount})

    priced_df = pricing.recommend(ledger_of(make, [(4, 1), (4, 2), (4, 3)]), scorer)
    assert collect_by_key(
        priced_df, "hours_to_close", "recommended_price", "confidence"
    ) == {1: (3, Decimal("0.99"))}


def test_same_day_markdowns_with_exact_ties(make):
    eligible = {
        "a": (3.49, 17, 6),
        "b": (2.89, 24, 5),
        "c": (5.99, 12, 7),
        "d": (1, 99, -3),
    }
    ineligible = {
        "low stock": (1, 10, 3),
        "enough time": (1, 11, 8),
        "unknown": (1, None, 3),
    }
    items_df = make(
        INVENTORY_FEATURES,
        *(
            {
                "item_id": item_id,
                "current_price": price,
                "stock": stock,
                "shelf_life_hours": hours,
            }
            for item_id, (price, stock, hours) in (eligible | ineligible).items()
        ),
    )
    result_cols = [
        "recommended",
        "discount_pct",
        "recommended_price",
        "confidence",
        "expiry_risk",
    ]
    assert collect_by_key(
        pricing.compute_same_day_markdowns(items_df), "item_id", *result_cols
    ) == {
        "a": (True, *decimals("0.20", "2.79", "0.75", "0.38")),
        "b": (True, *decimals("0.30", "2.02", "0.82", "0.55")),
        "c": (True, *decimals("0.20", "4.79", "0.69", "0.24")),
        "d": (True, *decimals("0.40", "0.60", "0.99", "0.99")),
        **dict.fromkeys(ineligible, (False, None, None, None, None)),
    }


def test_low_confidence_requires_review(make):
    markdowns_df = make.frame(
        "item_id string, recommended boolean, discount_pct decimal(5,4), confidence decimal(3,2),"
        " expiry_risk decimal(3,2)",
        [("unsure", True, 0.29, 0.49, 0.75), ("sure enough", True, 0.3, 0.5, 0.5)],
    )
    result_cols = ["discount_band", "confidence_band", "risk_band", "needs_review"]
    assert collect_by_key(
        pricing.review_bands(markdowns_df), "item_id", *result_cols
    ) == {
        "unsure": ("low", "low", "high", True),
        "sure enough": ("medium", "medium", "medium", False),
    }


def test_price_ladder_discounts_current_price_without_compounding(make):
    ladder_df = pricing.build_price_ladder(
        pricing.recommend(ledger_of(make, [(10, 54)]))
    )
    assert collect_by_key(ladder_df, "price_date", "recommended_price") == {
        day(0): 8,
        day(1): 7,
        day(2): 6,
    }
    assert set(collect_sorted_column(ladder_df, "expiry_date")) == {day(2)}


def test_markdowns_below_margin_floor_are_held(make):
    priced_df = pricing.recommend(ledger_of(make, [(10, 5)] * 5))
    unit_costs = [("0", 5.71), ("1", 1), ("1", 5.72), ("2", 12), ("3", 0)]
    costs_df = make(
        UNIT_COSTS,
        *({"item_id": item_id, "unit_cost": cost} for item_id, cost in unit_costs),
    )
    checked_df = pricing.check_margin_floor(priced_df, costs_df)
    assert collect_by_key(
        checked_df, "item_id", "floor_price", "max_discount_pct", "status"
    ) == {
        "0": (*decimals("6.00", "0.4"), "released"),
        "1": (*decimals("6.01", "0.399"), "held_for_manager"),
        "2": (*decimals("12.60", "0"), "held_for_manager"),
        "3": (None, None, "no_cost"),
        "4": (None, None, "no_cost"),
    }


def test_only_held_markdowns_are_written_for_manager_review(spark, warehouse, tmp_path):
    for table in (PRICE_CONDITIONS, STOCK_CHANGES, EXPIRY_CHANGES):
        write_input(tmp_path, table, {}, {"matnr": "ham"})
    write_input(
        tmp_path, UNIT_COSTS, {"unit_cost": 1}, {"item_id": "ham", "unit_cost": 1.5}
    )
    checked_df = margin_floor_check(spark, tmp_path, output_dir=warehouse.folder.path)
    assert collect_by_key(checked_df, "item_id", "status") == {
        "milk": "released",
        "ham": "held_for_manager",
    }
    held_by_item = collect_by_key(
        warehouse.held_markdowns.read(), "item_id", "floor_price", "max_discount_pct"
    )
    assert held_by_item == {"ham": decimals("1.58", "0.21")}
