import random
from datetime import timedelta
from decimal import Decimal

import pytest

from shelfprice.models import reinforcement, retraining
from shelfprice.models.boosting import Boosting, fit_regressor
from shelfprice.operators.features import FEATURES
from shelfprice.plans import learning
from shelfprice.plans.decisions_sql import QUEUED_APPROVALS
from shelfprice.plans.markdowns_sql import DAILY_MARKDOWN_SNAPSHOTS
from shelfprice.plans.signals_sql import DECISION_FEATURES, FEATURE_SNAPSHOTS
from shelfprice.policy import decimals
from shelfprice.sources.folders import Folder
from shelfprice.sources.schemas import (
    DECISION_EVENTS,
    EXPIRY_CHANGES,
    PRICE_CONDITIONS,
    STOCK_CHANGES,
    TILL_LINES,
)
from tests.builders import TODAY, utc_timestamp, format_compact_date, day, write_input
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    collect_sorted_column,
    collect_records,
    run_duckdb_query,
)

SINGLE_TREE_PARAMS = Boosting(trees=1)
EXAMPLES_SCHEMA = (
    f"decision_date date, {' double, '.join(FEATURES)} double, discount_label double"
)


def test_retraining_uses_applied_markdowns_with_features(spark, awkward_dir):
    counts = run_duckdb_query(
        f"""SELECT count(*) FILTER (decision_date < DATE '{day(-3)}') AS early,
                   count(*) FILTER (decision_date < DATE '{day(-1)}') AS later, count(*) AS total
            FROM ({DECISION_FEATURES}) SEMI JOIN ({QUEUED_APPROVALS}) USING (decision_id)
            WHERE snapshot_date IS NOT NULL""",
        awkward_dir,
    )
    v1_train_count, v2_train_count, total = counts.to_pylist()[0].values()
    trials_df = learning.retrain_and_promote(
        spark, awkward_dir, boosting=SINGLE_TREE_PARAMS
    )
    split_sizes = collect_by_key(trials_df, "model_version", "train_rows", "test_rows")
    assert split_sizes == {
        1: (v1_train_count, total - v2_train_count),
        2: (v2_train_count, total - v2_train_count),
    }
    mae_by_version = collect_by_key(trials_df, "model_version", "mae")
    best_version = 2 if mae_by_version[2] < mae_by_version[1] else 1
    assert collect_sorted_column(
        trials_df.filter("in_production"), "model_version"
    ) == [best_version]


def test_only_a_strictly_better_version_is_promoted(spark, make, tmp_path):
    labels = {1: 0.0, 2: 0.5, 4: 0.0, 5: 0.5}
    examples_df = make.frame(
        EXAMPLES_SCHEMA,
        [{"decision_date": day(n), "discount_label": labels[n]} for n in labels],
    )
    registry = retraining.ModelRegistry(Folder(spark, tmp_path))

    trials = retraining.retrain(
        examples_df, registry, [day(2), day(3), day(4), day(5)], SINGLE_TREE_PARAMS
    )
    assert [trial.mae for trial in trials] == pytest.approx([0.5, 0.25, 0.25, 1 / 3])
    assert registry.production_version() == 2
    retraining.retrain(examples_df, registry, [day(5)], SINGLE_TREE_PARAMS)
    assert registry.production_version() == 2

    assert registry.version(5).notes["mae"] == pytest.approx(1 / 3)
    assert registry.load(1).getNumTrees == 1
    registry.promote(1)
    assert registry.production_version() == 1


def test_production_model_prices_from_same_day_feature_snapshot(
    spark, make, awkward_dir, tmp_path
):
    labels = {0.0: 0.45, 2.0: 0.02}
    examples_df = make.frame(
        EXAMPLES_SCHEMA,
        [
            {"sales_velocity_7d": rate, "discount_label": labels[rate]}
            for rate in labels
        ],
    )
    registry = retraining.ModelRegistry(Folder(spark, tmp_path))
    registry.promote(
        registry.add(fit_regressor(examples_df, SINGLE_TREE_PARAMS, FEATURES))
    )
    registry.add(fit_regressor(examples_df.limit(1), SINGLE_TREE_PARAMS, FEATURES))

    expected_sql = f"""
        SELECT item_id, store_id, uom, recommendation_date, hours_to_close, current_price,
               m.discount_pct AS tier_discount_pct,
               if(sales_velocity_7d <= 1, 0.45, 0.02) AS discount_pct,
               round(current_price * if(sales_velocity_7d <= 1, 0.55, 0.98), 2)
                   AS recommended_price,
               sales_velocity_7d <= 1 AS recommended, 1 AS model_version
        FROM ({DAILY_MARKDOWN_SNAPSHOTS}) m JOIN ({FEATURE_SNAPSHOTS}) USING (item_id, store_id)
        WHERE recommendation_date = DATE '{TODAY}' AND snapshot_date = recommendation_date"""
    markdowns_df = learning.retrained_markdowns(spark, awkward_dir, model_dir=tmp_path)
    assert_matches_sql(markdowns_df, expected_sql, awkward_dir)


def test_policy_selects_highest_reward_discount_per_state(spark, tmp_path):
    rng = random.Random(11)
    demand_by_item = {"fish": {0: 2, 0.2: 4, 0.4: 30}, "jam": {0: 20, 0.2: 21, 0.4: 22}}
    events, till_lines = [], []
    for store in range(120):
        for item, demand in demand_by_item.items():
            discount = rng.choice(list(demand))
            ts = utc_timestamp("08:00", -3)
            item_store_key = {"item_id": item, "store_id": str(store)}
            action = "approve" if discount else "reject"
            events.append(
                {
                    **item_store_key,
                    "ts": ts,
                    "action_type": action,
                    "discount_pct": discount,
                }
            )
            units = demand[discount] + rng.choice([-1, 0, 1])
            till_lines.append(
                {**item_store_key, "sold_ts": ts + timedelta(hours=2), "units": units}
            )
    write_input(tmp_path, DECISION_EVENTS, *events)
    write_input(tmp_path, TILL_LINES, *till_lines)
    inventory_rows = [
        {
            "matnr": item,
            "werks": str(store),
            "vfdat": format_compact_date(days),
            "ingest_ts": utc_timestamp("01:00", -5),
        }
        for store in range(120)
        for item, days in {"fish": -3, "jam": 90}.items()
    ]
    for table in (PRICE_CONDITIONS, STOCK_CHANGES, EXPIRY_CHANGES):
        write_input(tmp_path, table, *inventory_rows)

    policy_df = learning.learn_pricing_policy(spark, tmp_path)
    assert sum(collect_sorted_column(policy_df, "step_count")) == len(events)
    chosen_discounts = collect_by_key(
        policy_df.filter("chosen"), "shelf_life", "discount_pct"
    )
    assert chosen_discounts == {"today": Decimal("0.4"), "longer": 0}


def test_policy_accounts_for_future_reward_and_penalizes_uncertainty(make):
    schema = """shelf_life string, stock_pressure string, marked_down_before boolean, action bigint,
        reward double, next_shelf_life string, next_stock_pressure string,
        next_marked_down_before boolean"""
    initial = ("days", "low", False)
    marked_down = ("days", "low", True)
    terminal = (None, None, None)
    transitions_df = make.frame(
        schema,
        [
            (*initial, 0, 1.0, *terminal),
            (*initial, 8, 2.0, *marked_down),
            (*marked_down, 0, -3.0, *terminal),
        ]
        * 200
        + [(*initial, 2, 3.0, *terminal)],
    )

    def get_chosen_discount(**overrides):
        policy_df = reinforcement.learn_policy(
            transitions_df, reinforcement.PolicyConfig(**overrides)
        )
        (row,) = collect_records(policy_df.filter("chosen AND NOT marked_down_before"))
        return row["discount_pct"]

    assert get_chosen_discount() == 0
    assert get_chosen_discount(future_weight=0) == Decimal("0.4")
    assert get_chosen_discount(caution=0) == Decimal("0.1")
    assert reinforcement.learn_policy(transitions_df.limit(0)).count() == 0


def test_transitions_use_state_as_of_decision_date(spark, tmp_path):
    original = {
        "vfdat": format_compact_date(-2),
        "cdc_ts": utc_timestamp("01:00", -5),
        "ingest_ts": utc_timestamp("01:00", -5),
    }
    corrected_today = {"vfdat": format_compact_date(30)}
    for table in (PRICE_CONDITIONS, STOCK_CHANGES, EXPIRY_CHANGES):
        write_input(tmp_path, table, original, corrected_today)
    write_input(
        tmp_path,
        DECISION_EVENTS,
        *({"ts": utc_timestamp("08:00", days)} for days in (-4, -3, -2)),
    )
    write_input(
        tmp_path, TILL_LINES, {"units": 70, "sold_ts": utc_timestamp("10:00", -3)}
    )
    policy_df = learning.learn_pricing_policy(spark, tmp_path)
    assert collect_by_key(
        policy_df, "shelf_life", "stock_pressure", "marked_down_before"
    ) == {
        "two days": ("high", False),
        "tomorrow": ("high", True),
        "today": ("low", True),
    }


def test_policy_uses_full_history_unless_training_days_is_set(spark, tmp_path):
    original = {
        "vfdat": format_compact_date(-82),
        "cdc_ts": utc_timestamp("01:00", -95),
        "ingest_ts": utc_timestamp("01:00", -95),
    }
    restocked = {
        "vfdat": format_compact_date(-2),
        "cdc_ts": utc_timestamp("01:00", -9),
        "ingest_ts": utc_timestamp("01:00", -9),
    }
    for table in (PRICE_CONDITIONS, STOCK_CHANGES, EXPIRY_CHANGES):
        write_input(tmp_path, table, original, restocked)
    events = ({"ts": utc_timestamp("08:00", days)} for days in (-89, -83, -82, -4))
    write_input(tmp_path, DECISION_EVENTS, *events)
    write_input(tmp_path, TILL_LINES)

    def get_step_counts(**options):
        policy_df = learning.learn_pricing_policy(spark, tmp_path, **options)
        return collect_by_key(
            policy_df, "shelf_life", "marked_down_before", "step_count"
        )

    recent = {"two days": (False, 1)}
    assert get_step_counts() == {
        "longer": (False, 1),
        "tomorrow": (False, 1),
        "today": (True, 1),
        **recent,
    }
    assert get_step_counts(training_days=6) == recent
    assert get_step_counts(training_days=0) == {}


def test_markdowns_use_stored_policy_with_fallback_for_unseen_states(
    spark, make, warehouse, tmp_path
):
    days_to_expiry = {"fresh": 0, "marked": 0, "later": 3}
    inventory_rows = [
        {"werks": store, "vfdat": format_compact_date(days)}
        for store, days in days_to_expiry.items()
    ]
    for table in (PRICE_CONDITIONS, STOCK_CHANGES, EXPIRY_CHANGES):
        write_input(tmp_path, table, *inventory_rows)
    write_input(tmp_path, TILL_LINES)
    prior_approval = {"store_id": "marked", "ts": utc_timestamp("08:00", -1)}
    write_input(tmp_path, DECISION_EVENTS, {"store_id": "fresh"}, prior_approval)
    state_actions = [(False, 0.1, 7, True), (False, 0.4, 2, False), (True, 0, 5, True)]
    policy_rows = [
        ("today", "high", *fields, 0.0, 0.0, chosen)
        for *fields, chosen in state_actions
    ]
    policy_rows.append(("longer", "high", False, 0.5, 1, 0.0, 0.0, True))
    warehouse.pricing_policy.replace(
        make.frame(warehouse.pricing_policy.schema, policy_rows)
    )

    markdowns_df = learning.learned_markdowns(
        spark, tmp_path, output_dir=warehouse.folder.path
    )
    columns = (
        "shelf_life",
        "discount_pct",
        "recommended_price",
        "recommended",
        "step_count",
    )
    assert collect_by_key(markdowns_df, "store_id", *columns) == {
        "fresh": ("today", *decimals("0.1", "1.80"), True, 7),
        "marked": ("today", *decimals("0", "2.00"), False, 5),
        "later": ("longer", *decimals("0.05", "1.90"), True, 0),
    }
