"""Text quality classifier trained with positive-unlabelled (PU) learning.

With no labelled negatives, the negative risk is estimated as the loss from treating all unlabelled
texts as negative, minus the contribution of the positives among them. Training minimises the
resulting unbiased risk with that estimate clamped at zero (nnPU; Kiryo et al., 2017). The class
prior, the fraction of high-quality texts, is estimated over the whole corpus (Garg et al., 2021).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfprice.llm.batches import (
    make_nondeterministic_udf,
    apply_text_udf,
    matrix_to_list_array,
    sum_segments,
)
from shelfprice.llm.fitting import fit_logistic_regression, minimise_with_adam, sigmoid
from shelfprice.llm.frames import sample_by_hash
from shelfprice.llm.words import (
    NON_BLANK,
    to_code_points,
    count_duplicate_lines,
    split_words,
    map_code_points,
)
from shelfprice.session import checkpointed

SAMPLE_SIZE = 20_000

_WEIGHT_DECAY = 1e-3
# Convergence tolerance: stop when a step's predicted risk reduction is no more than this.
_MIN_IMPROVEMENT = 1e-7
# Corpus-wide sums use fixed-point arithmetic so that results don't depend on summation order.
_FIXED_POINT_UNIT = 2.0**-32

_CHARACTER_KINDS = "lower upper digit space break stop emphasis pause other".split()
_PUNCTUATION = {"\n": "break", ".": "stop", "!": "emphasis", "?": "emphasis"}
_PAUSE_CHARS = ",;:'\"()-’“”«»"
_WORD_KINDS = ("short", "long", "same as the last", "same as a recent one")

# A profile holds a text's character, word and line totals, followed by counts that are each divided
# by one of those totals. The ratios are smoothed with pseudocounts of typical characters, words and
# lines so that very short texts don't produce extreme values.
_DENOMINATOR_INDEX = [0] * len(_CHARACTER_KINDS) + [1] * len(_WORD_KINDS) + [2]
_SMOOTHING = np.array([100.0, 20.0, 5.0])[_DENOMINATOR_INDEX]


@dataclass(frozen=True)
class QualityModel:
    """Linear model over each ratio's deviation above or below its median among the positives."""

    typical: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def features(self, profiles: np.ndarray) -> np.ndarray:
        """Return one feature row per profile: intercept, positive deviations, negative deviations."""
        deviation = np.arcsinh(
            _smoothed_deviations(profiles, self.typical) / (3 * self.spread)
        )
        return np.c_[
            np.ones(len(profiles)), np.maximum(deviation, 0), np.maximum(-deviation, 0)
        ]

    def scores(self, profiles: np.ndarray) -> np.ndarray:
        """Return the quality score of each profile, or 0 for a text with no words."""
        return sigmoid(self.features(profiles) @ self.weights) * (profiles[:, 1] > 0)


def with_profile(docs: DataFrame) -> DataFrame:
    """Add a ``profile`` column of document-level counts, which are the model's only input."""
    return docs.withColumn("profile", apply_text_udf(_compute_profiles, "array<int>"))


def fit_quality_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> QualityModel:
    """Fit on all distinct unlabelled profiles and at most ``sample_size`` positive profiles.

    Both DataFrames must come from ``with_profile``. Weights are initialised using at most
    ``sample_size`` unlabelled profiles. If omitted, ``prior`` is estimated from all distinct
    unlabelled profiles. With fewer than two distinct positives or no unlabelled text, every
    non-blank text scores 0.5.
    """
    unlabelled = _distinct_profiles(unlabelled)
    pos_sample, unl_sample = (
        _profiles_to_matrix(
            sample_by_hash(df, sample_size).toArrow()["profile"].combine_chunks()
        )
        for df in (_distinct_profiles(positives), unlabelled)
    )
    n_ratios = len(_DENOMINATOR_INDEX)
    model = QualityModel(
        np.zeros(n_ratios), np.ones(n_ratios), np.zeros(1 + 2 * n_ratios), 0.5
    )
    if len(pos_sample) < 2 or not len(unl_sample):
        return model

    medians = np.median(pos_sample[:, 3:] / pos_sample[:, _DENOMINATOR_INDEX], axis=0)
    model = replace(
        model,
        typical=medians,
        spread=_smoothed_deviations(pos_sample, medians).std(axis=0) + 0.002,
    )
    # A positive-vs-unlabelled classifier ranks texts by quality regardless of the class prior.
    labels = np.repeat([1.0, 0.0], [len(pos_sample[::2]), len(unl_sample)])
    sample_weights = np.where(labels, 1, len(pos_sample[::2]) / len(unl_sample))
    coefs = fit_logistic_regression(
        model.features(np.vstack([pos_sample[::2], unl_sample])), labels, sample_weights
    )
    if prior is None:
        prior = _estimate_best_bin_prior(
            replace(model, weights=coefs), pos_sample[1::2], unlabelled
        )
    # The risk is non-convex. Warm-start with a lower prior so that no type of low-quality text gets
    # stuck in the saturated region of the loss, where its gradient vanishes.
    weights = coefs
    features = (model.features(pos_sample), model.features(unl_sample))
    for stage_prior in (0.9 * prior, prior):
        weights = minimise_with_adam(
            make_nnpu_gradient(*features, stage_prior), weights
        )
    model = replace(model, weights=weights, prior=prior)
    is_fully_sampled = len(unl_sample) == unlabelled.count()
    return model if is_fully_sampled else _fit_full_batch(model, *features, unlabelled)


def score_quality(profiled: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 (low quality) to 1 (high quality) to the output of ``with_profile``.

    Null, empty or blank texts score 0. Identical texts get identical scores, duplicate rows are
    preserved, and existing ``profile`` or ``score`` columns are overwritten by the two steps.
    """
    return profiled.withColumn("score", _apply_profile_udf(model.scores, "double"))


def make_nnpu_gradient(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    decay: float = _WEIGHT_DECAY,
    correction: np.ndarray | None = None,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return the gradient function of the non-negative PU risk under sigmoid loss.

    The risk is ``prior * R_p(+) + max(0, R_u(-) - prior * R_p(-))``. ``correction`` is an affine
    term added to ``R_u(-)``: an intercept followed by one coefficient per weight.
    """
    affine = np.zeros(1 + positives.shape[1]) if correction is None else correction

    def gradient(weights: np.ndarray) -> np.ndarray:
        pos_scores = sigmoid(positives @ weights)
        unl_scores = sigmoid(unlabelled @ weights)
        pos_grad = prior * (pos_scores * (1 - pos_scores)) @ positives / len(pos_scores)
        unl_grad = (unl_scores * (1 - unl_scores)) @ unlabelled / len(
            unl_scores
        ) + affine[1:]
        negative_risk = (
            unl_scores.mean()
            + affine[0]
            + affine[1:] @ weights
            - prior * pos_scores.mean()
        )
        return decay * weights - pos_grad + (negative_risk > 0) * (unl_grad - pos_grad)

    return gradient


def _fit_full_batch(
    model: QualityModel,
    positives: np.ndarray,
    sample: np.ndarray,
    unlabelled: DataFrame,
) -> QualityModel:
    """Minimise the risk over all unlabelled profiles, using one full pass per step.

    Each pass computes the exact risk and gradient. The sample only approximates the curvature,
    which allows larger steps (Shamir et al., 2014). A step that falls well short of its predicted
    improvement is retried with more damping.
    """

    def compute_risk(weights: np.ndarray, unl_risk: float) -> float:
        pos_term = model.prior * sigmoid(positives @ weights).mean()
        return (
            model.prior
            - pos_term
            + max(0, unl_risk - pos_term)
            + _WEIGHT_DECAY / 2 * weights @ weights
        )

    def propose_step(
        initial: np.ndarray, risk_and_grad: np.ndarray, damping: float
    ) -> tuple[np.ndarray, float]:
        correction = risk_and_grad - _scores_and_gradients(sample, initial).mean(axis=0)
        correction[0] -= correction[1:] @ initial
        gradient = make_nnpu_gradient(
            positives, sample, model.prior, correction=correction
        )
        updated = minimise_with_adam(
            lambda weights: gradient(weights) + damping * (weights - initial), initial
        )
        return updated, compute_risk(
            updated,
            sigmoid(sample @ updated).mean() + correction[0] + correction[1:] @ updated,
        )

    risk_and_grad, damping = (
        _compute_unlabelled_risk(model, unlabelled),
        _WEIGHT_DECAY / 4,
    )
    while True:
        weights, predicted_risk = propose_step(model.weights, risk_and_grad, damping)
        current_risk = compute_risk(model.weights, risk_and_grad[0])
        if not current_risk - predicted_risk > _MIN_IMPROVEMENT:
            return model
        trial_model = replace(model, weights=weights)
        trial_risk_and_grad = _compute_unlabelled_risk(trial_model, unlabelled)
        if (
            current_risk - compute_risk(weights, trial_risk_and_grad[0])
            > (current_risk - predicted_risk) / 4
        ):
            model, risk_and_grad, damping = (
                trial_model,
                trial_risk_and_grad,
                damping / 2,
            )
        else:
            damping = max(4 * damping, _WEIGHT_DECAY)


def _compute_unlabelled_risk(model: QualityModel, unlabelled: DataFrame) -> np.ndarray:
    """Return ``R_u(-)`` over all unlabelled profiles, followed by its gradient."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = _scores_and_gradients(
                model.features(_profiles_to_matrix(batch["profile"])), model.weights
            )
            fixed_point_sums = (
                np.rint(terms / _FIXED_POINT_UNIT).astype(np.int64).sum(axis=0)
            )
            yield pa.record_batch(
                [matrix_to_list_array(np.r_[len(batch), fixed_point_sums][None])],
                ["sums"],
            )

    parallelism = unlabelled.sparkSession.sparkContext.defaultParallelism
    partial_sums = unlabelled.coalesce(parallelism).mapInArrow(
        compute_partial_sums, "sums array<long>"
    )
    sum_cols = (
        col("sums")[i].cast("decimal(38, 0)") for i in range(2 + len(model.weights))
    )
    count, *totals = map(float, partial_sums.agg(*map(F.sum, sum_cols)).first())
    return np.array(totals) * _FIXED_POINT_UNIT / count


def _scores_and_gradients(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scores = sigmoid((features * weights).sum(axis=1))
    return np.c_[scores, (scores * (1 - scores))[:, None] * features]


def _estimate_best_bin_prior(
    ranker: QualityModel, holdout: np.ndarray, unlabelled: DataFrame
) -> float:
    """Estimate the class prior using best bin estimation (BBE).

    Nearly all texts above a high score threshold are positive, so the ratio of the unlabelled tail
    probability to the positive one approximates the prior.
    """
    pos_scores = ranker.scores(holdout)
    thresholds = np.unique(
        np.quantile(pos_scores, np.linspace(0, 0.9, 91), method="lower")
    )
    bin_idx = _apply_profile_udf(
        lambda profiles: thresholds.searchsorted(ranker.scores(profiles), "right"),
        "long",
    )
    counts = np.zeros(len(thresholds) + 1)
    for row in (
        unlabelled.select(bin_idx.alias("passed")).groupBy("passed").count().collect()
    ):
        counts[row["passed"]] = row["count"]
    unl_tail = 1 - np.cumsum(counts)[:-1] / counts.sum()
    pos_tail = (pos_scores[:, None] >= thresholds).mean(axis=0)
    uncertainty = 1.4 * (len(pos_scores) ** -0.5 + counts.sum() ** -0.5)
    best_bin = np.argmin((unl_tail + uncertainty) / pos_tail)
    return float(np.clip(unl_tail[best_bin] / pos_tail[best_bin], 0.001, 0.999))


def _distinct_profiles(profiled: DataFrame) -> DataFrame:
    return checkpointed(
        profiled.select("profile").filter(col("profile")[1] > 0).distinct()
    )


def _smoothed_deviations(profiles: np.ndarray, medians: np.ndarray) -> np.ndarray:
    totals = profiles[:, _DENOMINATOR_INDEX]
    return (profiles[:, 3:] - medians * totals) / (totals + _SMOOTHING)


def _apply_profile_udf(
    func: Callable[[np.ndarray], np.ndarray], return_type: str
) -> Column:
    def apply(profiles: pa.Array) -> pa.Array:
        return pa.array(func(_profiles_to_matrix(profiles)))

    return make_nondeterministic_udf(apply, return_type)("profile")


def _profiles_to_matrix(profiles: pa.Array) -> np.ndarray:
    return profiles.flatten().to_numpy().reshape(-1, 3 + len(_DENOMINATOR_INDEX))


def _compute_profiles(texts: pa.Array) -> pa.Array:
    code_points, offsets = to_code_points(texts.to_pylist())
    n_kinds = len(_CHARACTER_KINDS)
    bin_ids = np.repeat(np.arange(len(texts)) * n_kinds, np.diff(offsets))
    bin_ids += map_code_points(
        code_points[:-1],
        lambda character: _CHARACTER_KINDS.index(_classify_char(character)),
    )
    char_counts = np.bincount(bin_ids, minlength=len(texts) * n_kinds).reshape(
        -1, n_kinds
    )

    words = split_words(texts, NON_BLANK, lower=True)
    word_ids = words.ids + words.owners * len(words.vocabulary)
    lengths = words.lengths
    padded_ids = np.concatenate([np.full(4, -1), word_ids])
    lag_matches = [
        word_ids == padded_ids[4 - lag : len(padded_ids) - lag] for lag in (1, 2, 3, 4)
    ]
    word_masks = (
        lengths <= 3,
        lengths >= 15,
        lag_matches[0],
        np.logical_or.reduce(lag_matches[1:]),
    )
    counts = np.column_stack(
        [
            np.diff(offsets),
            words.counts,
            pc.count_substring(texts, "\n").to_numpy() + 1,
            char_counts,
            *(sum_segments(mask, words.bounds) for mask in word_masks),
            count_duplicate_lines(texts),
        ]
    )
    return matrix_to_list_array(counts.astype(np.int32))


def _classify_char(character: str) -> str:
    if character.isupper():
        return "upper"
    if unicodedata.category(character)[0] in "LM":
        return "lower"
    if character.isdigit():
        return "digit"
    if character in _PAUSE_CHARS:
        return "pause"
    return _PUNCTUATION.get(character, "space" if character.isspace() else "other")
