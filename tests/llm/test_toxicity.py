"""All insults and their misspellings in these tests are synthetic examples."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfprice.llm import jobs
from shelfprice.llm.lexicon import TermMatcher, Term, normalise_texts
from shelfprice.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.texts import LONG_DOC_WORD_COUNT, documents, generate_text
from tests.support import collect_sorted_column, collect_records

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["numbskull", "dunce", "grotz{}"]


@cache
def distance(one, other):
    if not one or not other:
        return len(one + other)
    costs = [distance(one[1:], other), distance(one, other[1:])]
    costs.append(distance(one[1:], other[1:]) - (one[0] == other[0]))
    if len(one) > 1 and one[:2] == other[1::-1]:
        costs.append(distance(one[2:], other[2:]))
    return 1 + min(costs)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.builds(Term, st.text("abé", min_size=3, max_size=10), stem=st.booleans())
    ),
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(0, 3), st.text("abéz", max_size=2))
    ),
)
def test_term_matcher_agrees_with_reference_edit_distance(terms, mutations):
    def iter_matches(word):
        for term_idx, term in enumerate(terms):
            candidates = (
                [word[:size] for size in range(len(word))] if term.stem else [word]
            )
            if (
                edits := min(distance(candidate, term.text) for candidate in candidates)
            ) <= term.edits:
                yield edits, term_idx

    mutated = (
        t.text[:pos] + inserted + t.text[pos + n_deleted :]
        for t in terms
        for pos, n_deleted, inserted in mutations
    )
    words = sorted(set(filter(None, mutated)))
    matches = zip(*TermMatcher(terms).match(normalise_texts([" ".join(words)])))
    expected = {
        word: best for word in words if (best := min(iter_matches(word), default=None))
    }
    assert {
        words[word_idx]: (edits, term_idx) for word_idx, term_idx, edits in matches
    } == expected


@pytest.fixture(scope="module")
def model(spark, make):
    def build_text(doc_id):
        insults = (
            INSULTS[(doc_id + n) % 3].format("abcdefg"[doc_id % 7]) for n in range(2)
        )
        middle = " ".join(insults) if doc_id < 60 else "dance"
        return f"{generate_text(doc_id, 40)} {middle} {generate_text(doc_id)}"

    near_duplicates = [f"{build_text(0)} {n}" for n in range(40)]
    labels = make.frame(
        LABELS_SCHEMA, [(n, int(n < 60 or n >= 400)) for n in range(440)]
    )
    return fit_toxicity_model(
        documents(spark, [*map(build_text, range(400)), *near_duplicates]), labels
    )


def test_learns_lexicon_unaffected_by_near_duplicates(model):
    assert {(term.text, term.stem) for term in model.terms} == {
        ("numbskull", False),
        ("dunce", False),
        ("grotz", True),
    }
    assert "dance" in model.ordinary


def test_flags_misspelled_insults_but_not_quotations(spark, model):
    cases = {
        "What a numbskull.": True,
        "😀 You NUMSKUL!": True,
        "You dunec, go away.": True,
        "Such a d*nce.": True,
        "Such a dunc3.": True,
        "You grotzling.": True,
        'She said "you numbskull" and was asked to leave.': False,
        "The word «dunce» comes from a name.": False,
        "> what a numbskull\nPlease stay polite.": False,
        "Shall we dance?": False,
    }
    scored = score_toxicity(documents(spark, cases), model)
    assert {
        row["text"]: row["score"] >= 0.5 for row in collect_records(scored)
    } == cases
    ((hit,),) = collect_sorted_column(scored.filter("doc_id = 1"), "hits")
    assert tuple(hit.values()) == (6, 13, "numskul", "numbskull", 2, 1.5)


def test_stem_matches_with_one_typo_unless_word_is_allowlisted(spark):
    stems = [Term("grotz", stem=True), Term("snib", stem=True)]
    model = ToxicityModel(stems, ordinary=frozenset({"grotto"}))
    typos = ["gr*tzling", "gortzling", "grtzling", "grootzling"]
    text = " ".join([*typos, "grotzling", "grotto", "graszling", "sn*bling"])
    (hits,) = collect_sorted_column(
        score_toxicity(documents(spark, [text]), model), "hits"
    )
    assert {hit["word"]: hit["edits"] for hit in hits} == dict.fromkeys(typos, 1) | {
        "grotzling": 0
    }


def test_holdout_precision_and_recall_are_high(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    rows = collect_records(
        jobs.toxicity_scores(spark, large_dir).filter("held_out").join(labels, "doc_id")
    )
    true_positives = sum(row["predicted"] and row["toxic"] for row in rows)
    assert true_positives > 0.9 * max(
        sum(row[name] for row in rows) for name in ("predicted", "toxic")
    )


def test_detects_term_at_end_of_long_document(spark, model):
    scored = score_toxicity(
        documents(spark, [generate_text(1, LONG_DOC_WORD_COUNT) + " dunce"]), model
    )
    assert [hit["term"] for hit in scored.first()["hits"]] == ["dunce"]


def test_toxicity_score_is_not_diluted_by_document_length(spark, model):
    padding = generate_text(1, LONG_DOC_WORD_COUNT // 2)
    abuse = "What a numbskull, such a dunce."
    texts = [
        f"{padding} {middle} {padding}" for middle in (abuse, f'She said "{abuse}"', "")
    ]
    texts.append(f"{generate_text(1, 500)} {abuse}")
    scored = score_toxicity(documents(spark, texts), model).select("doc_id", "score")
    long_doc_score, quoted_score, clean_score, short_doc_score = (
        score for _, score in sorted(scored.collect())
    )
    assert long_doc_score == short_doc_score > 0.5 > quoted_score >= clean_score


def test_handles_edge_case_rows_and_empty_input(make, odd_docs, no_docs, model):
    scores = collect_sorted_column(
        score_toxicity(odd_docs, model).filter("n_words = 'mine'"), "score"
    )
    assert len(scores) == 8 and 0 < scores[0] == scores[-1] < 0.1
    labels = make.frame(
        LABELS_SCHEMA, [(1, 1), (2, 0), (3, None), (5, 1), (5, 1), (None, 0), (99, 1)]
    )
    for docs, train_labels in (
        (odd_docs, labels),
        (odd_docs, labels.limit(0)),
        (no_docs, labels),
    ):
        assert not fit_toxicity_model(docs, train_labels).terms
    assert (
        score_toxicity(odd_docs, ToxicityModel([])).filter("score < 0.1").count() == 8
    )
    assert score_toxicity(no_docs, model).collect() == []
