"""Tests for prices and explanations per item and store from models trained on measured features."""

from collections import Counter

import pytest

from shelfprice.models.boosting import Boosting
from shelfprice.models.store import ModelStore
from shelfprice.plans import store_models
from shelfprice.plans.ledger_sql import DAILY_LEDGER_SNAPSHOTS
from shelfprice.plans.markdowns_sql import FLOOR_CENTS, with_cost
from shelfprice.plans.signals_sql import FEATURE_SNAPSHOTS
from shelfprice.plans.stores_sql import STORE_LISTS
from shelfprice.sources.warehouse import Warehouse
from tests.builders import TODAY
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    run_duckdb_query,
)
from tests.test_models import assert_pricing_matches_predictions, round_half_up


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    base_dir = str(tmp_path_factory.mktemp("served"))
    return {"output_dir": base_dir, "model_dir": base_dir}


@pytest.fixture(scope="module")
def lists(spark, medium_dir, folders):
    return store_models.serve_model_markdowns(
        spark, medium_dir, boosting=Boosting(3), **folders
    )


@pytest.fixture(scope="module")
def prices(spark, medium_dir, folders, lists):
    return store_models.explained_store_prices(spark, medium_dir, **folders)


def index_by_item_and_store(rows):
    return {(row["item_id"], row["store_id"]): row for row in rows}


def test_both_models_train_on_all_prior_snapshots_in_small_tasks(
    spark, awkward_dir, fit_tasks, tmp_path
):
    store_models.explained_store_prices(
        spark, awkward_dir, model_dir=tmp_path, boosting=Boosting(trees=1, partitions=1)
    )
    training_sql = (
        f"SELECT * FROM ({FEATURE_SNAPSHOTS}) WHERE snapshot_date < DATE '{TODAY}'"
    )
    assert (
        list(map(sum, fit_tasks))
        == [run_duckdb_query(training_sql, awkward_dir).num_rows] * 2
    )
    assert max(map(max, fit_tasks)) <= 25


def test_every_stocked_item_has_price_and_explanation(medium_dir, prices):
    expected_sql = f"""SELECT DISTINCT item_id, store_id, current_price, shelf_life_hours AS hours_to_close
        FROM ({DAILY_LEDGER_SNAPSHOTS}) WHERE snapshot_date = DATE '{TODAY}'"""
    assert_matches_sql(
        prices.dropna().select(prices.columns[:4]), expected_sql, medium_dir
    )
    for row in collect_records(prices):
        assert row["discount_pct"] == min(max(row["raw_discount"], 0), 0.5)
        assert row["recommended"] == (
            row["discount_pct"] >= 0.05 and row["hours_to_close"] < 96
        )
        assert_pricing_matches_predictions(row, row["expiry_risk"], row["discount_pct"])
        assert row["base_value"] + sum(row["contributions"]) == pytest.approx(
            row["raw_discount"]
        )
        assert row["reason_fr"].count(" · ") == row["reason_nl"].count(" · ") == 2


def test_lists_contain_only_recommendations_meeting_margin_floor(
    spark, medium_dir, folders, prices, lists
):
    snapshot_sql = f"FROM ({FEATURE_SNAPSHOTS}) WHERE snapshot_date = DATE '{TODAY}'"
    floor_sql = f"SELECT *, {FLOOR_CENTS} AS cents FROM ({with_cost(snapshot_sql, 'snapshot_date')})"
    features = index_by_item_and_store(
        run_duckdb_query(floor_sql, medium_dir).to_pylist()
    )
    recommended = index_by_item_and_store(collect_records(prices.filter("recommended")))
    below_floor_keys = {
        key
        for key, row in recommended.items()
        if features[key]["cents"]
        and 100 * row["recommended_price"] < features[key]["cents"]
    }
    review_df = (
        Warehouse(spark, folders["output_dir"]).held_model_markdowns(TODAY).read()
    )
    assert below_floor_keys and below_floor_keys == set(
        index_by_item_and_store(collect_records(review_df))
    )

    upload_store_ids = {
        row["store_id"] for row in collect_records(lists.filter("source = 'upload'"))
    }
    model_rows = index_by_item_and_store(
        collect_records(lists.filter("source = 'model'"))
    )
    assert model_rows and set(model_rows) == {
        key
        for key in set(recommended) - below_floor_keys
        if key[1] not in upload_store_ids
    }
    for key, row in model_rows.items():
        assert row["discount_pct"] == round_half_up(recommended[key]["discount_pct"], 4)
        assert all(
            row[column] == recommended[key][column]
            for column in ("recommended_price", "reason_nl")
        )
        assert row["stock"] == features[key]["stock"]


def test_store_upload_is_served_unchanged(medium_dir, lists):
    uploads_df = lists.filter("source = 'upload' AND reason_fr IS NULL").drop(
        "reason_fr", "reason_nl"
    )
    assert_matches_sql(
        uploads_df, f"FROM ({STORE_LISTS}) WHERE source = 'upload'", medium_dir
    )


def test_serves_single_store_without_retraining(
    spark, medium_dir, folders, lists, monkeypatch
):
    model_rows = collect_records(lists.filter("source = 'model'"))
    ((store_id, _),) = Counter(row["store_id"] for row in model_rows).most_common(1)
    monkeypatch.delattr(ModelStore, "train")
    served_df = store_models.serve_model_markdowns(
        spark, medium_dir, store_id=f"-{store_id} ", **folders
    )
    rows = sorted(
        collect_records(served_df),
        key=lambda row: (-row["discount_pct"], row["item_id"]),
    )
    assert [row["list_position"] for row in rows] == list(range(1, len(rows) + 1))
    assert_same_rows(rows, [row for row in model_rows if row["store_id"] == store_id])
