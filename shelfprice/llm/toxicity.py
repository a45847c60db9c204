"""Score text toxicity from fuzzy lexicon matches (hits), weighted by context.

A hit is down-weighted inside a quotation or near a reported-speech cue, and up-weighted near a
second-person cue. The lexicon can be supplied, learned from labelled documents, or both. Features
are max-pooled over the full text and its densest passage, so long texts can't dilute the score.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    inline,
    least,
    length,
    lit,
    log,
)

from shelfprice.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    apply_text_udf,
    chunk_by_size,
    to_struct_array,
    sanitize_text,
)
from shelfprice.llm.fitting import fit_logistic_regression, sigmoid
from shelfprice.llm.frames import sample_by_hash, join_sample_texts, with_struct_fields
from shelfprice.llm.lexicon import TermMatcher, NormalisedTexts, Term, normalise_texts
from shelfprice.llm.sketches import compute_minhashes, compute_shingle_sets
from shelfprice.session import checkpointed

SAMPLE_SIZE = 8_000
MAX_TERMS = 2_000
PASSAGE_WORDS = 200

# Cues for reported speech or word mentions, and for second-person address, in English, German,
# French and Spanish.
REPORTING_CUES = frozenset(
    "said says wrote called calling quoted quote word term insult sagte schrieb nannte wort zitat "
    "dit écrit traité mot citation dijo escribió llamó palabra".split()
)
SECOND_PERSON_CUES = frozenset(
    "you your yourself dich dir dein bist toi vous tú eres usted".split()
)

# Text between quotation marks on one line, or a line that starts with ">".
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|^>.*', re.MULTILINE
)

_STEM_LENGTHS = range(3, 11)
_MAX_TERM_LENGTH = 40
# Relative frequencies within a text at which a word and a stem, respectively, get full weight.
_SALIENCE_THRESHOLDS = (0.002, 0.005)
_METRIC_COLUMNS = ("hit_weight", "passage_weight", "n_words")
_SCORE_RESULT_SCHEMA = """
    score double, hit_weight double, passage_weight double, n_words long,
    hits array<struct<
        start: long, end: long, word: string, term: string, edits: long, context: double
    >>
"""


@dataclass(frozen=True)
class ContextRules:
    """Multipliers for a hit's weight. Cue words apply within ``window`` words on either side."""

    window: int = 6
    quoted: float = 0.2
    reported: float = 0.4
    addressed: float = 1.5
    per_edit: float = 0.8


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression ``weights`` that map a text's hits to a score.

    ``ordinary`` is an allowlist of benign words that would otherwise fuzzy-match a term.
    ``background`` is the baseline hit weight per word in clean text, subtracted before scoring.
    """

    terms: Sequence[Term]
    ordinary: frozenset[str] = frozenset()
    context: ContextRules = ContextRules()
    background: float = 0.0002
    weights: Sequence[float] = (-4.0, 2.0, 1.0, 2.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the contributing ``hits``, without a shuffle.

    Each hit has ``start`` and ``end`` offsets in code points, the normalised ``word``, the matched
    ``term``, their edit distance (``edits``) and a ``context`` multiplier. Ties resolve to the
    earlier lexicon term. Null or empty text has no hits and gets the baseline score. Duplicate
    rows are preserved, and existing ``score`` or ``hits`` columns are overwritten.
    """
    return with_struct_fields(docs, _toxicity_column(model), leave_out=_METRIC_COLUMNS)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[Term] = (),
    sample_size: int = SAMPLE_SIZE,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Learn a lexicon and its weights from ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Samples up to ``sample_size`` labelled documents, class-balanced where possible, and adds up to
    ``max_terms`` terms to ``known_terms``. Null labels are ignored. If either class is missing,
    the model has only the known terms and the default weights.
    """
    labels = labels.select("doc_id", col("toxic").cast("int")).filter("toxic IN (0, 1)")
    raw_sample = join_sample_texts(
        docs, sample_by_hash(labels, sample_size, balanced_by="toxic")
    )
    sample, class_counts = _deduplicate_sample(
        checkpointed(raw_sample.withColumn("text", sanitize_text()))
    )
    if len(class_counts) < 2:
        return ToxicityModel(known_terms)

    model = ToxicityModel(
        [*known_terms, *_learn_terms(sample, class_counts, max_terms)]
    )
    clean_hits = score_toxicity(sample.filter("toxic = 0"), model).select(
        inline("hits")
    )
    false_positives = sample_by_hash(
        clean_hits.filter("edits > 0").select("word").distinct(), 100_000
    )
    model = replace(
        model, ordinary=frozenset(row.word for row in false_positives.collect())
    )

    rows = (
        with_struct_fields(sample, _toxicity_column(model))
        .select("toxic", *_METRIC_COLUMNS)
        .collect()
    )
    targets, total_weights, passage_weights, n_words = map(np.array, zip(*sorted(rows)))
    # Terms were selected for being rare in these same clean texts, so their rate is biased low.
    background = model.background + total_weights[targets == 0].sum() / max(
        n_words[targets == 0].sum(), 1
    )
    features = _max_pooled_features(total_weights, passage_weights, n_words, background)
    # Reweight to undo class balancing, so scores are calibrated to the full labelled dataset.
    toxic_rate = labels.agg(avg("toxic")).first()[0]
    sample_weights = len(targets) * np.where(
        targets, toxic_rate / class_counts[1], (1 - toxic_rate) / class_counts[0]
    )
    coefficients = fit_logistic_regression(
        features, targets, sample_weights, np.array(model.weights)
    )
    return replace(model, background=background, weights=tuple(coefficients.tolist()))


def _deduplicate_sample(sample: DataFrame) -> tuple[DataFrame, Counter]:
    """Remove near-duplicates within each class and return the sample with its class counts.

    Otherwise, every rare word in a duplicated text would look like a lexicon term.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(compute_minhashes(compute_shingle_sets(texts, 5), 16).astype(np.int64))
        )

    seen_hashes = set()
    retained_ids = []
    class_counts = Counter()
    signatures_df = sample.select(
        "doc_id", "toxic", apply_text_udf(compute_signatures, "array<long>")
    )
    for doc_id, label, signature in sorted(signatures_df.collect()):
        doc_hashes = {(label, value) for value in signature}
        if len(doc_hashes & seen_hashes) < 6:
            retained_ids.append(doc_id)
            class_counts[label] += 1
        seen_hashes |= doc_hashes
    ids_df = sample.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(retained_ids, pa.int64())})
    )
    return sample.join(broadcast(ids_df), "doc_id", "left_semi"), class_counts


def _learn_terms(
    sample: DataFrame, class_counts: Counter, max_terms: int
) -> list[Term]:
    """Select words and stems that are significantly overrepresented in toxic texts."""
    partial_sums = sample.mapInArrow(
        _aggregate_salience, "text string, stem boolean, clean double, toxic double"
    )
    candidates = partial_sums.groupBy("text", "stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean = F.round("clean", 6) + 0.1
    toxic = F.round("toxic", 6)
    toxic_rate = class_counts[1] / class_counts.total()
    enrichment = toxic / (clean + 0.4) * class_counts[0] / class_counts[1]
    log_likelihood_ratio = toxic * log(
        toxic / (toxic + clean) / toxic_rate
    ) + clean * log(clean / (toxic + clean) / (1 - toxic_rate))
    # When overlapping candidates score similarly, prefer the more specific to limit false matches.
    specificity = 1 + 0.03 * (length("text") + (~col("stem")).cast("int"))
    ranked = (
        candidates.filter(
            (enrichment >= 8)
            & (log_likelihood_ratio >= np.log(class_counts.total()) + 5)
        )
        .orderBy(desc(log_likelihood_ratio * specificity), "text", "stem")
        .select("text", least(log(100.0, enrichment), lit(1.0)), "stem")
    )
    terms: list[Term] = []
    for row in ranked.limit(10 * max_terms).collect():
        term = Term(*row)
        if len(terms) < max_terms and not any(
            _terms_overlap(term, other) for other in terms
        ):
            terms.append(term)
    return terms


def _terms_overlap(left: Term, right: Term) -> bool:
    return (left.stem and right.text.startswith(left.text)) or (
        right.stem and left.text.startswith(right.text)
    )


def _aggregate_salience(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of word and stem salience for the clean and toxic classes."""
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            normalised = normalise_texts(batch["text"][chunk].to_pylist())
            totals: dict[tuple[str, bool], list[float]] = {}
            for label, word_range in zip(
                batch["toxic"][chunk].to_pylist(), pairwise(normalised.bounds)
            ):
                for term_key, salience in _iter_term_counts(
                    normalised.words(*word_range)
                ):
                    totals.setdefault(term_key, [0.0, 0.0])[label] += salience
            if totals:
                columns = [*zip(*totals), *zip(*totals.values())]
                yield pa.record_batch(columns, ["text", "stem", "clean", "toxic"])


def _iter_term_counts(tokens: list[str]) -> Iterator[tuple[tuple[str, bool], float]]:
    """Yield frequency-weighted word and stem counts over distinct bigrams, capped at three."""
    bigrams = dict.fromkeys(pairwise(["", *tokens]))
    words = [word for previous, word in bigrams if word != previous and word.isalpha()]
    term_counts = Counter(
        (word, False) for word in words if len(word) <= _MAX_TERM_LENGTH
    )
    for stem_length in _STEM_LENGTHS:
        term_counts.update(
            (word[:stem_length], True) for word in words if len(word) > stem_length
        )
    for (text, is_stem), count in term_counts.items():
        yield (text, is_stem), min(count, 3) * min(
            1.0, count / len(words) / _SALIENCE_THRESHOLDS[is_stem]
        )


def _toxicity_column(model: ToxicityModel) -> Column:
    return apply_text_udf(
        partial(_score_batch, model, TermMatcher(model.terms)), _SCORE_RESULT_SCHEMA
    )


def _score_batch(
    model: ToxicityModel, matcher: TermMatcher, batch: pa.Array
) -> pa.StructArray:
    texts = batch.to_pylist()
    normalised = normalise_texts(texts)
    positions, term_ids, edits = matcher.match(normalised)
    words = np.array(
        [normalised.words(pos, pos + 1)[0] for pos in positions.tolist()], object
    )
    is_hit = (edits == 0) | np.array(
        [word not in model.ordinary for word in words], bool
    )
    positions, term_ids, edits, words = (
        positions[is_hit],
        term_ids[is_hit],
        edits[is_hit],
        words[is_hit],
    )

    text_indices = np.searchsorted(normalised.bounds, positions, side="right") - 1
    context_factors = np.fromiter(
        _context_factors(model.context, texts, normalised, positions, text_indices),
        float,
    )
    base_weights = (
        np.array([model.terms[term_id].weight for term_id in term_ids])
        * model.context.per_edit**edits
    )
    total_weights = np.bincount(
        text_indices, base_weights * context_factors, len(texts)
    ).astype(float)
    passage_weights = _max_passage_weights(
        positions, text_indices, base_weights * context_factors, normalised.bounds
    )
    n_words = np.diff(normalised.bounds)
    features = _max_pooled_features(
        total_weights, passage_weights, n_words, model.background
    )
    hits = to_struct_array(
        start=normalised.starts[positions] - normalised.origins[text_indices],
        end=normalised.ends[positions] - normalised.origins[text_indices],
        word=pa.array(words, pa.string()),
        term=pa.array([model.terms[term_id].text for term_id in term_ids], pa.string()),
        edits=edits,
        context=context_factors,
    )
    return to_struct_array(
        score=sigmoid(features @ np.array(model.weights)),
        hit_weight=total_weights,
        passage_weight=passage_weights,
        n_words=n_words,
        hits=to_list_array(text_indices, len(texts), hits),
    )


def _max_passage_weights(
    positions: np.ndarray,
    text_indices: np.ndarray,
    weights: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Return each text's maximum total hit weight over sliding ``PASSAGE_WORDS``-word windows."""
    window_ends = np.searchsorted(
        positions, np.minimum(positions + PASSAGE_WORDS, bounds[text_indices + 1])
    )
    # Sum each window separately so other texts in the batch can't affect floating-point rounding.
    window_bounds = np.c_[np.arange(len(positions)), window_ends].ravel()
    max_weights = np.zeros(len(bounds) - 1)
    np.maximum.at(
        max_weights,
        text_indices,
        np.add.reduceat(np.append(weights, 0.0), window_bounds)[::2],
    )
    return max_weights


def _max_pooled_features(
    total_weights: np.ndarray,
    passage_weights: np.ndarray,
    n_words: np.ndarray,
    background: float,
) -> np.ndarray:
    """Return the element-wise maximum of the full-text and densest-passage features."""
    passage_features = _compute_hit_features(
        passage_weights, np.minimum(n_words, PASSAGE_WORDS), background
    )
    return np.maximum(
        _compute_hit_features(total_weights, n_words, background), passage_features
    )


def _compute_hit_features(
    total_weights: np.ndarray, n_words: np.ndarray, background: float
) -> np.ndarray:
    """Return an intercept and the presence, magnitude and density of hits above the baseline."""
    excess = np.maximum(total_weights - background * n_words, 0)
    density = 200 * excess / (n_words + 50)
    return np.c_[
        np.ones(len(excess)),
        np.minimum(excess, 1) ** 2,
        np.log1p(np.c_[excess, density]),
    ]


def _context_factors(
    rules: ContextRules,
    texts: list[str],
    normalised: NormalisedTexts,
    positions: np.ndarray,
    text_indices: np.ndarray,
) -> Iterator[float]:
    quote_bounds = {
        text_idx: [
            offset
            for match in _QUOTATION_PATTERN.finditer(texts[text_idx])
            for offset in match.span()
        ]
        for text_idx in set(text_indices.tolist())
    }
    for pos, text_idx in zip(positions.tolist(), text_indices.tolist()):
        window_start = max(pos - rules.window, normalised.bounds[text_idx])
        context_words = normalised.words(
            window_start, min(pos + rules.window + 1, normalised.bounds[text_idx + 1])
        )
        factor = 1.0 if REPORTING_CUES.isdisjoint(context_words) else rules.reported
        if (
            bisect_right(
                quote_bounds[text_idx],
                normalised.starts[pos] - normalised.origins[text_idx],
            )
            % 2
        ):
            factor *= rules.quoted
        elif not SECOND_PERSON_CUES.isdisjoint(context_words):
            factor *= rules.addressed
        yield factor
