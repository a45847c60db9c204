"""Compare models trained with default hyperparameters against a mean-label baseline."""

import numpy as np
import pytest

from shelfprice.plans import learning, models, store_models
from shelfprice.plans.ledger_sql import DAILY_LEDGER_SNAPSHOTS
from tests.builders import TODAY
from tests.support import collect_records, run_duckdb_query

pytestmark = pytest.mark.slow


def log_loss(labels, probabilities):
    return -np.log(np.abs(1 - labels - probabilities)).mean()


def mean_absolute_error(labels, predictions):
    return np.abs(labels - predictions).mean()


def test_item_models_beat_mean_baseline(spark, medium_dir, tmp_path):
    risk_pdf = models.train_expiry_risk(
        spark, medium_dir, model_dir=tmp_path
    ).toPandas()
    labels = risk_pdf["expiry_label"]
    assert log_loss(labels, risk_pdf["expiry_risk"]) <= 0.8 * log_loss(
        labels, labels.mean()
    )
    discount_pdf = (
        models.train_discount(spark, medium_dir, model_dir=tmp_path).dropna().toPandas()
    )
    labels = discount_pdf["discount_label"].astype(float)
    mae = mean_absolute_error(labels, discount_pdf["predicted_discount"])
    assert mae <= 0.75 * mean_absolute_error(labels, labels.mean())


def test_store_models_beat_mean_baseline(spark, large_dir):
    def derive_labels(hours):
        return hours < 72, np.array([0.4, 0.3, 0.2, 0.05])[np.minimum(hours // 24, 3)]

    train_sql = f"""SELECT DISTINCT item_id, store_id, snapshot_date, shelf_life_hours
        FROM ({DAILY_LEDGER_SNAPSHOTS}) WHERE snapshot_date < DATE '{TODAY}'"""
    train_hours = run_duckdb_query(train_sql, large_dir)["shelf_life_hours"].to_numpy()
    mean_risk, mean_discount = map(np.mean, derive_labels(train_hours))
    prices_pdf = store_models.explained_store_prices(spark, large_dir).toPandas()
    expiry_labels, discount_labels = derive_labels(
        prices_pdf["hours_to_close"].to_numpy()
    )
    assert log_loss(expiry_labels, prices_pdf["expiry_risk"]) <= 0.9 * log_loss(
        expiry_labels, mean_risk
    )
    mae = mean_absolute_error(discount_labels, prices_pdf["discount_pct"])
    assert mae <= 0.9 * mean_absolute_error(discount_labels, mean_discount)


def test_retrained_regressor_beats_mean_baseline(spark, large_dir):
    (trial,) = collect_records(
        learning.retrain_and_promote(spark, large_dir).where("model_version = 2")
    )
    assert trial["mae"] < trial["constant_mae"]
