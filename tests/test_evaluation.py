import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from shelfprice.models import validation
from shelfprice.models.boosting import (
    STACKED_FEATURES,
    Boosting,
    fit_models,
    build_training_set,
    with_risk,
)
from shelfprice.models.store import ModelStore
from shelfprice.plans import evaluation, features
from shelfprice.sources.folders import Folder
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.schemas import INVENTORY_FEATURES
from tests.builders import write_input
from tests.support import (
    assert_same_frames,
    collect_by_key,
    collect_sorted_column,
    collect_records,
)

FEW_TREES_PARAMS = Boosting(trees=4)
SINGLE_TREE_PARAMS = Boosting(trees=1)


def get_best_single_feature_auc(spark, data_dir):
    return max(
        collect_sorted_column(
            features.roc_auc(spark, data_dir).filter("score_name <> 'rule_risk'"), "auc"
        )
    )


@pytest.mark.parametrize(
    "asked, fold_count", [(3, 3), (None, 9)], ids=["hashed", "leave one out"]
)
def test_each_item_is_scored_out_of_fold(make, asked, fold_count):
    def fit_stub_model(train_df):
        train_ids = collect_sorted_column(train_df, "item_id")
        return lambda df: df.withColumn("seen", lit(train_ids))

    items = list("abcdefghi")
    folds_df = validation.with_folds(make.frame("item_id string", zip(items)), asked)
    train_ids_by_item = collect_by_key(
        validation.predict_out_of_fold(folds_df, fit_stub_model), "item_id", "seen"
    )
    assert sorted(train_ids_by_item) == items
    assert all(item not in train_ids_by_item[item] for item in items)
    assert len(set(map(tuple, train_ids_by_item.values()))) == fold_count


@pytest.mark.parametrize("asked, fold_count", [(250, 250), (None, 5000)])
def test_with_folds_supports_large_fold_counts(spark, asked, fold_count):
    folds_df = validation.with_folds(
        spark.range(5000).selectExpr("string(id) AS item_id"), asked
    )
    assert folds_df.select("fold").distinct().count() == fold_count


def test_leave_one_out_uses_one_fold_per_item(spark, tmp_path):
    items = [
        {"item_id": str(n), "shelf_life_hours": hours, "inventory_age_days": -hours}
        for n, hours in enumerate([2, 2, 9, 9])
    ]
    data_dir = write_input(tmp_path, INVENTORY_FEATURES, *items)
    row = evaluation.cross_validate_risk(
        spark, data_dir, fold_count=None, boosting=SINGLE_TREE_PARAMS
    ).first()
    assert (row["fold_count"], row["tp"], row["tn"], row["auc"]) == (4, 2, 2, 1)


def test_cross_validated_classifier_beats_best_single_feature_auc(spark, medium_dir):
    (row,) = collect_records(
        evaluation.cross_validate_risk(spark, medium_dir, boosting=FEW_TREES_PARAMS)
    )
    profile = features.label_profile(spark, medium_dir).first()
    assert row["tp"] + row["fn"] == row["positive_count"] == profile["positive_count"]
    assert row["fp"] + row["tn"] == profile["negative_count"]
    assert row["auc"] > get_best_single_feature_auc(spark, medium_dir)


@pytest.mark.parametrize("true_labels", [False, True])
def test_cross_validated_regressor_beats_mean_baseline(spark, medium_dir, true_labels):
    (row,) = collect_records(
        evaluation.cross_validate_discount(
            spark, medium_dir, boosting=SINGLE_TREE_PARAMS, true_labels=true_labels
        )
    )
    profile = features.label_profile(spark, medium_dir).first()
    assert row["item_count"] == profile["label_count"]
    assert row["baseline_mae"] == pytest.approx(profile["label_mean"])
    abs_deviation = F.abs(col("discount_label") - profile["label_mean"])
    (mean_baseline_mae,) = (
        features.feature_matrix(spark, medium_dir).agg(avg(abs_deviation)).first()
    )
    assert row["mae"] <= 0.75 * mean_baseline_mae
    assert 0 <= row["prediction_min"] < row["prediction_max"] <= 0.5


def test_holdout_items_do_not_leak_into_training(spark, medium_dir, tmp_path):
    scored_df = evaluation.holdout_evaluation(
        spark, medium_dir, model_dir=tmp_path, boosting=FEW_TREES_PARAMS
    )
    assert 0.15 < scored_df.filter("is_test").count() / scored_df.count() < 0.25
    metrics = ModelStore(Folder(spark, tmp_path / "holdout")).evaluations.newest().notes
    assert metrics["auc"] > get_best_single_feature_auc(spark, medium_dir)
    mae_expr = avg(F.abs(col("predicted_discount") - col("discount_label")))
    assert metrics["mae"] == pytest.approx(
        scored_df.filter("is_test").agg(mae_expr).first()[0]
    )

    items_df = Inputs(spark, medium_dir).read(INVENTORY_FEATURES)
    perturbed_age = when(validation.is_test_item(), 99).otherwise(
        col("inventory_age_days")
    )
    perturbed_df = items_df.withColumn("inventory_age_days", perturbed_age)
    write_input(tmp_path, INVENTORY_FEATURES, *collect_records(perturbed_df))
    rescored_df = evaluation.holdout_evaluation(
        spark, tmp_path, boosting=FEW_TREES_PARAMS
    )
    assert_same_frames(
        rescored_df.filter("NOT is_test"), scored_df.filter("NOT is_test")
    )


def test_boosting_curve_reduces_train_rmse_and_flags_best_iteration(spark, medium_dir):
    curve = collect_records(
        evaluation.boosting_curve(spark, medium_dir, boosting=FEW_TREES_PARAMS)
    )
    assert [row["tree_count"] for row in curve] == [1, 2, 3, 4]
    training_errors = [row["train_rmse"] for row in curve]
    assert training_errors == sorted(training_errors, reverse=True)
    assert [row for row in curve if row["is_best"]] == [
        min(curve, key=lambda r: r["test_rmse"])
    ]


def test_boosting_curve_matches_rmse_of_staged_predictions(spark, small_dir):
    features_df = features.feature_matrix(spark, small_dir)
    models = fit_models(features_df, FEW_TREES_PARAMS)
    weighted_trees = list(zip(models.regressor.treeWeights, models.regressor.trees))
    holdout_df = with_risk(
        features_df.filter(validation.is_test_item()), models.classifier
    )
    residuals = [
        np.cumsum(
            [weight * tree.predict(row.features) for weight, tree in weighted_trees]
        )
        - row.label
        for row in build_training_set(
            holdout_df, STACKED_FEATURES, "discount_label"
        ).collect()
    ]
    curve = [
        row["test_rmse"]
        for row in collect_records(validation.boosting_curve(features_df, models))
    ]
    assert curve == pytest.approx(np.sqrt(np.mean(np.square(residuals), axis=0)))
