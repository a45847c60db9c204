"""Training, saving and loading the classifier and regressor."""

from __future__ import annotations

import hashlib
import logging
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml import classification as classifiers
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64

from shelfprice.errors import MissingModelError
from shelfprice.models.boosting import (
    Boosting,
    MarkdownModels,
    fit_classifier,
    fit_regressor,
    with_predicted_discount,
    with_risk,
)
from shelfprice.operators import metrics
from shelfprice.session import run_concurrently
from shelfprice.sources.folders import Folder, Version, VersionedFolder

log = logging.getLogger(__name__)


class ModelStore:
    """Versioned storage for classifiers, regressors and their training reports.

    Each regressor is stored under the classifier whose risk scores it was trained on, so a partial
    or repeated training run can never pair it with a different classifier. An instance is pinned to
    the classifier version it first resolved or last saved, regardless of writes by other jobs.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._classifiers = VersionedFolder(folder / "classifier")
        self._classifier: Version | None = None
        self.evaluations = VersionedFolder(folder / "evaluations")

    @classmethod
    def open(
        cls, model_dir: str | None, train_df: DataFrame, boosting: Boosting = Boosting()
    ) -> ModelStore:
        """Open the store in ``model_dir``, defaulting to the shared store for this training set.

        Shared stores are keyed by a hash of the training data and configuration. Jobs with the same
        inputs reuse each other's models, and changed data never resolves to stale models.
        """
        spark = train_df.sparkSession
        if model_dir:
            return cls(Folder(spark, model_dir))
        row_hash = xxhash64(*train_df.columns, *map(isnull, train_df.columns))
        fingerprint = train_df.agg(
            count("*"), F.sum(row_hash.cast("decimal(38,0)"))
        ).first()
        cache_key = hashlib.sha256(
            repr((tuple(fingerprint), boosting)).encode()
        ).hexdigest()[:24]
        return cls(Folder.shared(spark) / "models" / cache_key)

    def saved_classifier(self) -> Version | None:
        """Return the pinned classifier version, if any, resolving to the latest on first use."""
        self._classifier = self._classifier or self._classifiers.newest()
        return self._classifier

    def saved_regressor(self) -> Version | None:
        """Return the latest regressor version for the pinned classifier, if any."""
        classifier = self.saved_classifier()
        return self._regressors(classifier).newest() if classifier else None

    def save_classifier(self, model: Model, report: dict | None = None) -> None:
        """Save and pin a new classifier version. It has no regressor yet."""
        self._classifier = self._classifiers.publish(
            lambda target: model.save(target.path),
            kind=type(model).__name__,
            report=report,
        )

    def load_classifier(self) -> Model:
        """Load the pinned classifier."""
        return _load_classifier(self._required(self.saved_classifier(), "classifier"))

    def load(self) -> MarkdownModels:
        """Load the pinned classifier and its latest regressor."""
        classifier = self._required(self.saved_classifier(), "classifier")
        regressor = self._required(self._regressors(classifier).newest(), "regressor")
        load_tasks = [
            partial(_load_classifier, classifier),
            partial(GBTRegressionModel.load, regressor.path),
        ]
        return MarkdownModels(*run_concurrently(self.folder.spark, load_tasks))

    def train_classifier(
        self,
        train_df: DataFrame,
        boosting: Boosting = Boosting(),
        estimator: Estimator | None = None,
    ) -> None:
        """Fit and save a classifier, reporting its accuracy, class counts and score range."""
        model = fit_classifier(
            train_df, estimator or boosting.classifier(), boosting.partitions
        )
        metrics_df = metrics.classification_metrics(
            with_risk(train_df, model), col("expiry_label"), col("expiry_risk")
        )
        report = metrics_df.first().asDict()
        report["positive_count"] = report["tp"] + report["fn"]
        report["negative_count"] = report["fp"] + report["tn"]
        log.info("Trained the expiry classifier: %s", report)
        self.save_classifier(model, report)

    def train_regressor(
        self, train_df: DataFrame, boosting: Boosting = Boosting()
    ) -> None:
        """Fit and save a regressor stacked on the saved classifier, reporting its error and ranges."""
        classifier = self._required(self.saved_classifier(), "classifier")
        stacked_df = with_risk(train_df, _load_classifier(classifier))
        model = fit_regressor(stacked_df, boosting)
        metrics_df = metrics.regression_metrics(
            with_predicted_discount(stacked_df, model),
            col("discount_label"),
            col("predicted_discount"),
        )
        report = metrics_df.first().asDict()
        log.info("Trained the discount regressor: %s", report)
        self._regressors(classifier).publish(
            lambda target: model.save(target.path), report=report
        )

    def train(self, train_df: DataFrame, boosting: Boosting = Boosting()) -> None:
        """Fit and save the classifier, then the regressor stacked on its risk scores.

        Every fit and report reads ``train_df``, so it should be checkpointed first.
        """
        self.train_classifier(train_df, boosting)
        self.train_regressor(train_df, boosting)

    def train_if_incomplete(
        self, train_df: DataFrame, boosting: Boosting = Boosting()
    ) -> bool:
        """Fit and save both models if either is missing. Return whether training ran."""
        needs_training = self.saved_regressor() is None
        if needs_training:
            self.train(train_df, boosting)
        return needs_training

    def _regressors(self, classifier: Version) -> VersionedFolder:
        return VersionedFolder(self.folder / "regressor" / f"on-{classifier.name}")

    def _required(self, version: Version | None, model_type: str) -> Version:
        if version is None:
            raise MissingModelError(f"no {model_type} is saved in {self.folder.path}")
        return version


def _load_classifier(version: Version) -> Model:
    return getattr(classifiers, version.notes["kind"]).load(version.path)
