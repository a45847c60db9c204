"""Language identification by averaged subword embeddings and a linear softmax (Joulin, 2017).

Subwords are character n-grams (n = 1 to 4) of a word, including its boundaries, hashed into
buckets. Holdout passages are used to calibrate the probabilities, which depend on text length,
and to set the confidence threshold below which a prediction is rejected.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from shelfprice.llm.batches import apply_text_udf, to_struct_array, sanitize_text
from shelfprice.llm.fitting import softmax
from shelfprice.llm.frames import sample_by_hash, join_sample_texts, with_struct_fields
from shelfprice.llm.words import to_code_points, map_code_points
from shelfprice.session import checkpointed

UNDETERMINED = "und"

_BUCKET_BITS = 17
_MAX_SUBWORD_LENGTH = 4
_SUBWORD_BATCH_SIZE = 1 << 14
_PASSAGE_PATTERN = r"(?s).{1,160}\S{0,40}"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    At most ``documents`` labelled documents are split into passages of up to 200 characters, and at
    most ``passages`` of those are used; both samples are balanced by language. A 20% holdout set
    determines the lowest confidence threshold that achieves the target ``precision``.
    """

    documents: int = 8_000
    passages: int = 16_000
    dimensions: int = 16
    epochs: int = 4
    rate: float = 1.0
    precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with length-dependent calibration.

    Logits are scaled by ``sharpness * n / (n + half_length)`` for a text of n subwords.
    """

    languages: Sequence[str]
    alphabet: frozenset[int]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 1.0
    threshold: float = 0.5

    def logits(self, subwords: np.ndarray) -> np.ndarray:
        """Apply the linear layer to the mean embedding of a text's subwords."""
        embedding_sum = np.zeros(self.embeddings.shape[1])
        for start in range(0, len(subwords), _SUBWORD_BATCH_SIZE):
            vectors = self.embeddings.take(
                subwords[start : start + _SUBWORD_BATCH_SIZE], axis=0
            )
            embedding_sum += np.ones(len(vectors), np.float32) @ vectors
        return embedding_sum @ self.weights / max(len(subwords), 1)

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, given one row of logits and a subword count per text."""
        return softmax(
            logits * (self.sharpness * counts / (counts + self.half_length))[:, None]
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language (``lang_pred``), its probability (``score``) and ``rejected``.

    The score is discounted by the fraction of letters unseen in training, and predictions below
    the model's threshold are rejected. Null texts and texts without letters are ``UNDETERMINED``
    with score 0, as are all texts if the model has no languages. Ties are broken by language name.
    Duplicate rows are preserved and existing columns with these names are overwritten. Does not
    shuffle.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        docs, apply_text_udf(partial(_predict_language, model), schema, 1 << 18)
    )


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit the classifier on a bounded sample of rows with ``doc_id``, ``text`` and ``lang``."""
    sample_ids = sample_by_hash(
        labelled_docs.select("doc_id", "lang"), config.documents, balanced_by="lang"
    )
    passage_col = explode(
        regexp_extract_all(sanitize_text(), lit(_PASSAGE_PATTERN), 0)
    ).alias("passage")
    passages = (
        join_sample_texts(labelled_docs, sample_ids)
        .select("lang", passage_col)
        .filter(col("passage").rlike(r"\p{L}"))
    )
    rows = sample_by_hash(
        checkpointed(passages), config.passages, balanced_by="lang"
    ).collect()

    languages = sorted({row.lang for row in rows})
    rng = np.random.default_rng(config.seed)
    model = LanguageModel(
        languages,
        frozenset(
            map(
                _normalise_char,
                {character for row in rows for character in row.passage},
            )
        )
        - {0},
        np.zeros((1 << _BUCKET_BITS, config.dimensions), np.float32),
        rng.standard_normal((config.dimensions, len(languages)), np.float32),
    )
    labels = (languages.index(row.lang) for row in rows)
    examples = list(zip(hash_subwords([row.passage for row in rows]), labels))
    holdout = examples[4::5]
    del examples[4::5]
    _run_sgd(model, [example for example in examples if len(example[0])], config, rng)
    return _calibrate(model, holdout, config.precision, rng) if holdout else model


def hash_subwords(texts: Sequence[str]) -> Iterator[np.ndarray]:
    """Yield each text's subword hash buckets, or an empty array if it has no letters."""
    code_points, bounds = to_code_points(texts)
    letters = np.pad(
        map_code_points(code_points, _normalise_char), (0, _MAX_SUBWORD_LENGTH)
    ).astype(np.uint32)
    size, in_word = len(code_points), letters > 0
    buckets = np.empty((_MAX_SUBWORD_LENGTH, size), np.uint32)
    is_valid = np.empty((_MAX_SUBWORD_LENGTH, size), bool)
    hashes = np.ones(size, np.uint32)
    in_same_word = in_word[:size] | in_word[1 : size + 1]
    for offset in range(_MAX_SUBWORD_LENGTH):
        hashes = (hashes ^ (hashes >> 15)) + letters[offset : size + offset]
        hashes *= np.uint32(0x9E3779B1)
        if offset >= 2:
            in_same_word &= in_word[offset - 1 : size + offset - 1]
        buckets[offset] = hashes >> (32 - _BUCKET_BITS)
        is_valid[offset] = in_same_word if offset else in_word[:size]
    for text, (start, end) in zip(texts, pairwise(bounds)):
        end = end if any(map(str.isalpha, text)) else start
        yield buckets[:, start:end][is_valid[:, start:end]]


def _normalise_char(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _run_sgd(
    model: LanguageModel,
    examples: list[tuple[np.ndarray, int]],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Minimise log loss in place with per-passage SGD and a decaying learning rate."""
    sparse_examples = [
        (*np.unique(subwords, return_counts=True), label)
        for subwords, label in examples
    ]
    order = np.concatenate(
        [rng.permutation(len(sparse_examples)) for _ in range(config.epochs)]
    )
    for step, index in enumerate(order):
        buckets, counts, label = sparse_examples[index]
        # Lower the rate for very short passages so their few subwords don't get oversized updates.
        frequencies = (counts / counts.sum()).astype(np.float32)
        learning_rate = (
            config.rate * (1 - step / len(order)) * min(1.0, len(buckets) / 100)
        )
        vectors = model.embeddings[buckets]
        hidden = frequencies @ vectors
        error = softmax(hidden @ model.weights)
        error[label] -= 1
        model.embeddings[buckets] = vectors - np.outer(
            learning_rate * frequencies, model.weights @ error
        )
        model.weights[:] -= learning_rate * np.outer(hidden, error)


def _calibrate(
    model: LanguageModel,
    examples: list[tuple[np.ndarray, int]],
    target_precision: float,
    rng: np.random.Generator,
) -> LanguageModel:
    """Tune logit scaling on holdout log loss, then choose the rejection threshold.

    Passages are randomly subsampled to cover text lengths down to a single word.
    """
    sizes = np.exp(rng.uniform(np.log(8), np.log(800), len(examples))).astype(int)
    subsamples = [
        rng.permutation(subwords)[:size] for (subwords, _), size in zip(examples, sizes)
    ]
    labels = np.array([label for _, label in examples])
    logits = np.array(list(map(model.logits, subsamples)))
    counts = np.array(list(map(len, subsamples)))

    def compute_log_loss(candidate: LanguageModel) -> float:
        true_class_probs = candidate.probabilities(logits, counts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(true_class_probs + 1e-4).mean()

    grid = product(np.geomspace(0.25, 4, 17), np.geomspace(1, 256, 9))
    model = min(
        (replace(model, sharpness=a, half_length=b) for a, b in grid),
        key=compute_log_loss,
    )

    probabilities = model.probabilities(logits, counts)
    confidence_order = np.argsort(-probabilities.max(axis=1), kind="stable")
    is_correct = (probabilities.argmax(axis=1) == labels)[confidence_order]
    meets_precision = np.cumsum(is_correct) >= target_precision * np.arange(
        1, len(is_correct) + 1
    )
    min_confidence = probabilities.max(axis=1)[confidence_order][meets_precision].min(
        initial=1.0
    )
    return replace(model, threshold=max(0.5, float(min_confidence)))


def _predict_language(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        subwords = list(hash_subwords(texts.to_pylist()))
        counts = np.array(list(map(len, subwords)))
        probabilities = model.probabilities(
            np.array(list(map(model.logits, subwords))), counts
        )
        has_subwords = counts > 0
        predictions[has_subwords] = np.array(model.languages, object)[
            probabilities.argmax(axis=1)[has_subwords]
        ]
        scores[has_subwords] = (
            probabilities.max(axis=1) * _known_letter_ratios(model, texts)
        )[has_subwords]
    return to_struct_array(
        lang_pred=pa.array(predictions, pa.string()),
        score=scores,
        rejected=scores < model.threshold,
    )


def _known_letter_ratios(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's letters that were seen in training."""
    code_points, bounds = to_code_points(texts.to_pylist())
    char_classes = map_code_points(
        code_points,
        lambda char: bool(_normalise_char(char))
        + (_normalise_char(char) in model.alphabet),
    )
    n_letters, n_known = (
        np.add.reduceat(char_classes > cutoff, bounds[:-1]) for cutoff in (0, 1)
    )
    return n_known / np.maximum(n_letters, 1)
