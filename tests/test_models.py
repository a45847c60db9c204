"""Model tests use few trees for speed; the models must still meet the accuracy thresholds."""

import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import spark_partition_id

from shelfprice.errors import EmptyInputError, MissingModelError
from shelfprice.functions.labels import FEATURE_PHRASES
from shelfprice.models import scoring
from shelfprice.models.boosting import Boosting, fit_classifier, with_risk
from shelfprice.models.store import ModelStore
from shelfprice.operators.features import FEATURES
from shelfprice.plans import landing, markdowns, models, streams
from shelfprice.plans.features import feature_matrix, upsert_features
from shelfprice.sources.folders import Folder, VersionedFolder
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.schemas import FEATURE_UPDATES, INVENTORY_FEATURES
from tests.builders import write_landing_file, write_input
from tests.support import (
    assert_same_frames,
    collect_by_key,
    collect_sorted_column,
    collect_records,
)

FEW_TREES_PARAMS = Boosting(trees=5)
SINGLE_TREE_PARAMS = Boosting(trees=1)


@pytest.fixture(scope="module")
def model_dir(spark, medium_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models"))
    models.train_expiry_risk(
        spark, medium_dir, model_dir=folder, boosting=FEW_TREES_PARAMS
    )
    models.train_discount(
        spark, medium_dir, model_dir=folder, boosting=FEW_TREES_PARAMS
    )
    return folder


@pytest.fixture(scope="module")
def saved(spark, model_dir):
    return ModelStore(Folder(spark, model_dir)).load()


@pytest.fixture(scope="module")
def items_dir(spark, small_dir, awkward_dir, tmp_path_factory):
    """Input directory combining regular items (some needing no discount) with edge cases."""
    regular_items, edge_case_items = (
        collect_records(Inputs(spark, folder).read(INVENTORY_FEATURES))
        for folder in (small_dir, awkward_dir)
    )
    return write_input(
        tmp_path_factory.mktemp("items"),
        INVENTORY_FEATURES,
        *regular_items,
        *edge_case_items,
    )


@pytest.fixture(scope="module")
def scores(spark, items_dir, saved):
    scored_df = saved(feature_matrix(spark, items_dir))
    return collect_by_key(scored_df, "item_id", "expiry_risk", "predicted_discount")


def round_half_up(value, places):
    return Decimal(str(value)).quantize(Decimal(10) ** -places, ROUND_HALF_UP)


def assert_pricing_matches_predictions(row, risk, discount):
    price = row["current_price"]
    expected_price = (
        None
        if price is None
        else round_half_up(price * (1 - Decimal(str(discount))), 2)
    )
    assert row["recommended_price"] == expected_price
    assert row["confidence"] == round_half_up(min(0.60 + 0.39 * risk, 0.99), 2)


def test_models_beat_constant_baseline_and_report_metrics(
    spark, medium_dir, model_dir, saved
):
    rows = collect_records(saved(feature_matrix(spark, medium_dir)))
    base_rate = fmean(row["expiry_label"] for row in rows)
    log_loss = -fmean(
        math.log(abs(1 - row["expiry_label"] - row["expiry_risk"])) for row in rows
    )
    assert log_loss <= -0.8 * (
        base_rate * math.log(base_rate) + (1 - base_rate) * math.log(1 - base_rate)
    )

    labelled_rows = [row for row in rows if row["discount_label"] is not None]
    labels = [float(row["discount_label"]) for row in labelled_rows]
    mae = fmean(
        abs(label - row["predicted_discount"])
        for label, row in zip(labels, labelled_rows)
    )
    mean_label = fmean(labels)
    assert mae <= 0.75 * fmean(abs(label - mean_label) for label in labels)

    store = ModelStore(Folder(spark, model_dir))
    assert store.saved_classifier().notes["report"]["positive_count"] == round(
        base_rate * len(rows)
    )
    assert store.saved_regressor().notes["report"]["mae"] == pytest.approx(mae)


def test_default_hyperparameters_apply_to_both_estimators(spark):
    for estimator in (Boosting().classifier(), Boosting().regressor()):
        params = (
            estimator.getMaxIter(),
            estimator.getMaxDepth(),
            estimator.getStepSize(),
            estimator.getSeed(),
        )
        assert params == (50, 3, 0.1, 42)


def test_model_is_independent_of_input_partitioning(spark):
    feature_exprs = [
        f"pmod(xxhash64(id, {n}), 1000) AS {name}" for n, name in enumerate(FEATURES)
    ]
    features_df = spark.range(15_000).selectExpr("id", *feature_exprs)
    train_df = features_df.selectExpr(
        "*", "int(stock_pressure > weather_signal) AS expiry_label"
    )
    first_df, second_df = (
        with_risk(
            train_df, fit_classifier(partitioned_df, SINGLE_TREE_PARAMS.classifier())
        )
        for partitioned_df in (train_df.coalesce(1), train_df.repartition(5))
    )
    assert collect_by_key(first_df, "id", "expiry_risk") == collect_by_key(
        second_df, "id", "expiry_risk"
    )


def test_model_is_independent_of_default_parallelism(spark, monkeypatch):
    def fit_and_dump_trees(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        return fit_classifier(
            train_df, SINGLE_TREE_PARAMS.classifier()
        ).toDebugString.split("\n", 1)[1]

    feature_exprs = [
        f"pmod(xxhash64(id, {n}), 1000) AS {name}" for n, name in enumerate(FEATURES)
    ]
    label_expr = "int(stock_pressure > weather_signal) AS expiry_label"
    train_df = spark.range(45_000).selectExpr(*feature_exprs, label_expr)
    assert fit_and_dump_trees(4) == fit_and_dump_trees(8)


@pytest.mark.parametrize(
    ("count", "distinct"), [(2_000, 2_000), (8_000, 8_000), (8_003, 2)]
)
def test_fit_receives_all_rows_in_bounded_partitions(
    spark, small_fits, count, distinct
):
    feature_exprs = [f"id % {distinct} AS {name}" for name in FEATURES]
    train_df = spark.range(count).selectExpr(*feature_exprs, "id % 2 AS expiry_label")
    partitioned_df = fit_classifier(train_df, SimpleNamespace(fit=lambda df: df))
    rows = partitioned_df.withColumn("task", spark_partition_id()).collect()
    expected_counts = Counter((n % distinct, n % 2) for n in range(count))
    assert Counter((row.features[0], row.label) for row in rows) == expected_counts
    assert max(Counter(row.task for row in rows).values()) <= 2.5 * small_fits


def test_filter_on_scores_does_not_duplicate_model_udfs(
    spark, small_dir, saved, capsys
):
    def count_udf_calls(df):
        df.explain("formatted")
        return capsys.readouterr().out.count("UDF(")

    scored_df = saved(feature_matrix(spark, small_dir))
    assert (
        count_udf_calls(scored_df.filter("predicted_discount > 0.05"))
        == count_udf_calls(scored_df)
        > 0
    )


def test_custom_classifier_is_saved_and_loaded(spark, small_dir, tmp_path):
    tree = DecisionTreeClassifier()
    scored_df = models.train_expiry_risk(
        spark, small_dir, model_dir=tmp_path, classifier=tree
    )
    features_df = feature_matrix(spark, small_dir)
    expected_df = with_risk(features_df, fit_classifier(features_df, tree))
    assert collect_by_key(scored_df, "item_id", "expiry_risk") == collect_by_key(
        expected_df, "item_id", "expiry_risk"
    )
    assert set(collect_sorted_column(scored_df, "predicted_label")) == {0, 1}
    assert all(
        row["predicted_label"] == (row["expiry_risk"] >= 0.5)
        for row in collect_records(scored_df)
    )


def test_infinite_feature_is_scored_as_missing(spark, tmp_path):
    histories = {"infinite": "[1e999]", "missing": None, "known": "[2]"}
    items = [
        {
            "item_id": item_id,
            "price_history_7d": history,
            "shelf_life_hours": 9 * (item_id == "known"),
        }
        for item_id, history in histories.items()
    ]
    input_dir = write_input(tmp_path, INVENTORY_FEATURES, *items)
    scored_df = models.train_expiry_risk(spark, input_dir, boosting=SINGLE_TREE_PARAMS)
    risks = collect_by_key(scored_df, "item_id", "expiry_risk")
    assert risks["infinite"] == risks["missing"] > risks["known"]


def test_upserted_features_are_used_for_training_and_scoring(
    spark, warehouse, tmp_path
):
    write_input(tmp_path, INVENTORY_FEATURES, {})
    write_input(tmp_path, FEATURE_UPDATES, {"item_id": "ham", "stock_pressure": 1})
    upsert_features(spark, tmp_path, output_dir=warehouse.folder.path)
    markdowns_df = models.score_markdowns(
        spark, tmp_path, tables_dir=warehouse.folder.path, boosting=SINGLE_TREE_PARAMS
    )
    discounts = collect_by_key(markdowns_df, "item_id", "discount_pct")
    assert discounts == {"milk": Decimal("0.25"), "ham": Decimal("0.4")}


def test_regressor_training_requires_saved_classifier(spark, small_dir, tmp_path):
    with pytest.raises(MissingModelError):
        models.train_discount(spark, small_dir, model_dir=tmp_path)


def test_empty_input_fails_training_and_yields_no_markdowns(
    spark, awkward_dir, model_dir, tmp_path
):
    empty_input_dir = write_input(tmp_path, INVENTORY_FEATURES)
    with pytest.raises(EmptyInputError):
        models.train_expiry_risk(spark, empty_input_dir)
    markdowns_df = models.score_markdowns(spark, empty_input_dir)
    assert markdowns_df.count() == 0
    assert (
        markdowns_df.dtypes
        == models.score_markdowns(spark, awkward_dir, model_dir=model_dir).dtypes
    )


def test_fitting_is_skipped_only_when_both_models_are_saved(
    spark, awkward_dir, tmp_path
):
    def run_and_check(fitted):
        scored_df = models.load_or_fit_models(
            spark, awkward_dir, model_dir=tmp_path, boosting=SINGLE_TREE_PARAMS
        )
        item_count = feature_matrix(spark, awkward_dir).count()
        assert (
            collect_sorted_column(scored_df.dropna(), "fitted") == [fitted] * item_count
        )
        return scored_df.drop("fitted")

    assert_same_frames(run_and_check(fitted=True), run_and_check(fitted=False))
    store = ModelStore(Folder(spark, tmp_path))
    store.save_classifier(store.load_classifier())
    run_and_check(fitted=True)


def test_saving_classifier_invalidates_previous_regressor(spark, small_dir, tmp_path):
    items_df = Inputs(spark, small_dir).read(INVENTORY_FEATURES)
    store = models.load_or_train_models(items_df, tmp_path, SINGLE_TREE_PARAMS)
    store.save_classifier(store.load_classifier())
    with pytest.raises(MissingModelError, match="no regressor"):
        store.load()


def test_model_version_stays_pinned_while_another_job_retrains(
    spark, small_dir, tmp_path
):
    items_df = Inputs(spark, small_dir).read(INVENTORY_FEATURES)
    store = models.load_or_train_models(items_df, tmp_path, SINGLE_TREE_PARAMS)
    ModelStore(store.folder).save_classifier(store.load_classifier())
    assert store.load().regressor.getNumTrees == 1


def test_models_are_shared_only_for_same_data_and_config(spark, small_dir):
    def get_store_path(df, boosting=SINGLE_TREE_PARAMS):
        return ModelStore.open(None, df, boosting).folder.path

    features_df = feature_matrix(spark, small_dir)
    assert get_store_path(features_df.repartition(3)) == get_store_path(features_df)
    assert get_store_path(features_df.fillna(0.0)) != get_store_path(features_df)
    assert get_store_path(features_df, FEW_TREES_PARAMS) != get_store_path(features_df)


def test_markdown_list_matches_model_scores(spark, items_dir, model_dir, scores):
    markdowns_df = models.score_markdowns(spark, items_dir, model_dir=model_dir)
    eligible_scores = {
        item_id: pair for item_id, pair in scores.items() if pair[1] >= 0.05
    }
    assert 0 < len(eligible_scores) < len(scores)
    assert (
        collect_by_key(markdowns_df, "item_id", "raw_risk", "raw_discount")
        == eligible_scores
    )

    def urgency_sort_key(row):
        return row["hours_to_close"] is None, row["hours_to_close"] or 0, row["item_id"]

    for position, row in enumerate(
        sorted(collect_records(markdowns_df), key=urgency_sort_key), start=1
    ):
        assert row["list_position"] == position
        assert row["discount_pct"] == round_half_up(row["raw_discount"], 4)
        assert row["expiry_risk"] == round_half_up(row["raw_risk"], 2)
        assert (row["recommended"], row["manager_required"]) == (True, False)
        assert_pricing_matches_predictions(row, row["raw_risk"], row["raw_discount"])


def test_scored_item_records_match_markdown_list(spark, awkward_dir, model_dir):
    markdown_rows = collect_records(
        models.score_markdowns(spark, awkward_dir, model_dir=model_dir)
    )
    nested_df = models.scored_item_records(spark, awkward_dir, model_dir=model_dir)
    records_by_position = collect_by_key(nested_df, "list_position", "item", "rec")
    assert len(records_by_position) == len(markdown_rows)
    for row in markdown_rows:
        item, recommendation = records_by_position[row["list_position"]]
        assert len(item) == len(recommendation) == 7
        for name, value in (item | recommendation).items():
            assert value == (
                float(row[name]) if isinstance(row[name], Decimal) else row[name]
            )


def test_caching_scores_updates_only_score_columns(
    spark, items_dir, model_dir, scores, tmp_path
):
    items_df = Inputs(spark, items_dir).read(INVENTORY_FEATURES)
    score_cols = ("expiry_risk", "discount_pct")
    expected = {
        item_id: tuple(round_half_up(score, 4) for score in pair)
        for item_id, pair in scores.items()
    }
    for _ in range(2):
        result_df = models.cache_model_scores(
            spark, items_dir, output_dir=tmp_path, model_dir=model_dir
        )
        assert_same_frames(result_df.drop(*score_cols), items_df.drop(*score_cols))
        assert collect_by_key(result_df, "item_id", *score_cols) == expected


def test_model_and_tiered_pricing_cover_same_rows(spark, awkward_dir, model_dir):
    priced_df = models.model_recommended_prices(spark, awkward_dir, model_dir=model_dir)
    passthrough_cols = [
        "item_id",
        "store_id",
        "uom",
        "current_price",
        "stock",
        "hours_to_close",
    ]
    tiered_df = markdowns.recommended_prices(spark, awkward_dir)
    assert_same_frames(
        priced_df.select(passthrough_cols), tiered_df.select(passthrough_cols)
    )
    for row in collect_records(priced_df):
        assert row["discount_pct"] == min(max(row["raw_discount"], 0), 0.5)
        assert row["manager_required"] == (row["raw_discount"] > 0.5)
        assert row["recommended"] == (row["discount_pct"] >= 0.05)
        assert_pricing_matches_predictions(row, row["expiry_risk"], row["discount_pct"])


def test_contributions_sum_to_prediction(spark, data_dir, model_dir):
    explanations = collect_records(
        models.explain_markdowns(spark, data_dir, model_dir=model_dir)
    )
    assert len(explanations) == feature_matrix(spark, data_dir).count()
    for row in explanations:
        total = row["base_value"] + sum(row["contributions"])
        assert total == pytest.approx(row["raw_discount"], abs=1e-12)
        abs_contributions = dict(zip(FEATURES, map(abs, row["contributions"])))
        assert (
            row["top_features"]
            == sorted(FEATURES, key=abs_contributions.get, reverse=True)[:3]
        )
        for lang in ("fr", "nl"):
            phrases = [
                FEATURE_PHRASES[feature][lang] for feature in row["top_features"]
            ]
            assert row[f"reason_{lang}"] == " · ".join(phrases)


def test_explanations_account_for_all_rows_in_multi_partition_fit(
    spark, fit_tasks, tmp_path
):
    items = [{"item_id": str(n), "stock_pressure": int(n < 30)} for n in range(120)]
    input_dir = write_input(tmp_path, INVENTORY_FEATURES, *items)
    rows = collect_records(
        models.explain_markdowns(
            spark, input_dir, model_dir=input_dir, boosting=SINGLE_TREE_PARAMS
        )
    )
    assert [(len(task_sizes), sum(task_sizes)) for task_sizes in fit_tasks] == [
        (12, 120)
    ] * 2
    assert sorted(Counter(row["raw_discount"] for row in rows).values()) == [30, 90]
    mean_discount = fmean(row["raw_discount"] for row in rows)
    for row in rows:
        assert row["base_value"] == pytest.approx(mean_discount)
        assert sum(row["contributions"]) == pytest.approx(
            row["raw_discount"] - mean_discount
        )
        assert row["top_features"][0] == "stock_pressure"


def test_fitting_and_explaining_parse_each_item_once(spark, parsed_histories, tmp_path):
    items = [
        {"item_id": f"explained-{n}", "price_history_7d": f"[{n}, 2]"}
        for n in range(20)
    ]
    input_dir = write_input(tmp_path, INVENTORY_FEATURES, *items)
    explanations = collect_records(
        models.explain_markdowns(spark, input_dir, boosting=SINGLE_TREE_PARAMS)
    )
    assert len(explanations) == parsed_histories.value == len(items)


def test_streaming_scores_match_batch_scores(spark, awkward_dir, model_dir, saved):
    updates_df = Inputs(spark, awkward_dir).read(FEATURE_UPDATES)
    streamed_df = streams.stream_model_scores(spark, awkward_dir, model_dir=model_dir)
    assert_same_frames(
        streamed_df, scoring.score_updates(updates_df, saved).drop("sent_date").dropna()
    )
    valid_ids_df = updates_df.dropna(subset="item_id").select("update_id").distinct()
    assert collect_sorted_column(streamed_df, "update_id") == collect_sorted_column(
        valid_ids_df, "update_id"
    )


def test_stream_trains_in_bounded_partitions_and_restarts_without_reading_items(
    spark, warehouse, fit_tasks, tmp_path
):
    def run_stream():
        return streams.stream_model_scores(
            spark,
            tmp_path,
            output_dir=warehouse.folder.path,
            boosting=SINGLE_TREE_PARAMS,
        )

    items = [{"item_id": f"streamed-{n}", "inventory_age_days": n} for n in range(120)]
    write_input(tmp_path, INVENTORY_FEATURES, *items)
    write_input(tmp_path, FEATURE_UPDATES, {})
    (scored_row,) = collect_records(run_stream())
    assert list(map(sum, fit_tasks)) == [120, 120]
    assert max(map(max, fit_tasks)) <= 25

    # Deliberately corrupt the file so that any scan of the items fails.
    (tmp_path / f"{INVENTORY_FEATURES.name}.parquet").write_text("not a table")
    assert collect_records(run_stream()) == [scored_row]
    assert len(fit_tasks) == 2


def test_stream_parses_each_item_once_across_restarts(
    spark, warehouse, parsed_histories, tmp_path
):
    items = [
        {"item_id": f"parsed-{n}", "price_history_7d": f"[{n}, 2]"} for n in range(20)
    ]
    write_input(tmp_path, INVENTORY_FEATURES, *items)
    write_input(tmp_path, FEATURE_UPDATES, {})
    for _ in range(2):
        scored_df = streams.stream_model_scores(
            spark,
            tmp_path,
            output_dir=warehouse.folder.path,
            boosting=SINGLE_TREE_PARAMS,
        )
        assert (scored_df.count(), parsed_histories.value) == (1, len(items))


def test_stream_does_not_recreate_missing_model_dir(spark, warehouse, tmp_path):
    write_input(tmp_path, INVENTORY_FEATURES, {})
    write_input(tmp_path, FEATURE_UPDATES, {})
    missing_dir = tmp_path / "models_of_earlier_items"
    VersionedFolder(warehouse.stream_folder("update_scores") / "models").record(
        folder=str(missing_dir)
    )
    scored_df = streams.stream_model_scores(
        spark, tmp_path, output_dir=warehouse.folder.path, boosting=SINGLE_TREE_PARAMS
    )
    assert scored_df.count() == 1
    assert not missing_dir.exists()


def test_redelivered_update_is_scored_once(spark, warehouse, model_dir, tmp_path):
    for updates in ([{}], [{}, {"current_price": None}]):
        write_landing_file(tmp_path, FEATURE_UPDATES, *updates)
        landing.follow_item_updates(
            spark, tmp_path, output_dir=warehouse.folder.path, model_dir=model_dir
        ).awaitTermination()
    assert collect_sorted_column(warehouse.update_scores.read(), "update_id") == [1, 2]
