import random
from hashlib import sha256
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest

from shelfprice.llm import decontamination, jobs
from shelfprice.llm.decontamination import drop_contaminated, find_contamination
from shelfprice.session import checkpointed
from tests.builders import build_arrow_table
from tests.llm.texts import LONG_DOC_WORD_COUNT, documents, table, words
from tests.support import (
    assert_same_frames,
    collect_by_key,
    collect_sorted_column,
    collect_records,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def find_maximal_matches(doc_words, items, window_size):
    for item_id, item_words in items.items():
        for doc_start in range(len(doc_words)):
            for item_start in range(len(item_words)):
                length = len(
                    commonprefix([doc_words[doc_start:], item_words[item_start:]])
                )
                extends_left = (
                    doc_start
                    and item_start
                    and doc_words[doc_start - 1] == item_words[item_start - 1]
                )
                if length >= min(window_size, len(item_words)) and not extends_left:
                    yield doc_start, length, str(item_id), item_start


@pytest.mark.parametrize("block_bytes", [1000, 40], ids=["one block", "several blocks"])
def test_matches_equal_brute_force(spark, make, block_bytes):
    rng = random.Random(2)
    items = {size: rng.choices("abc", k=size) for size in (0, 3, 4, 9, 12, 20)}
    texts = [" ".join(rng.choices("abc", k=size)) for size in range(40)]
    benchmark_df = make.frame(
        BENCHMARK_SCHEMA,
        [(item_id, " ".join(tokens)) for item_id, tokens in items.items()],
    )
    docs_df = documents(spark, [*texts, " ".join(items[20] * 2)])
    for row in collect_records(
        find_contamination(docs_df, benchmark_df, 4, block_bytes)
    ):
        expected = sorted(find_maximal_matches(row["text"].split(), items, 4))
        assert [tuple(match.values()) for match in row["matches"]] == expected
        matched_positions = {
            start + n for start, length, *_ in expected for n in range(length)
        }
        assert row["n_hit"] == len(matched_positions)
        assert row["item_ids"] == sorted({item_id for _, _, item_id, _ in expected})


def test_additional_blocks_checkpoint_one_row_per_matching_text(
    make, odd_docs, monkeypatch
):
    def checkpoint_spy(df):
        checkpointed_df = checkpointed(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    row_counts = []
    monkeypatch.setattr(decontamination, "checkpointed", checkpoint_spy)
    benchmark_df = make.frame(
        BENCHMARK_SCHEMA, [(n, " ".join(words(5, 10 * n)[-10:])) for n in (1, 2, 3)]
    )
    contamination_df = find_contamination(odd_docs, benchmark_df, block_bytes=1)
    assert (
        collect_sorted_column(contamination_df, "item_ids")
        == [[]] * 6 + [["1", "2", "3"]] * 2
    )
    assert row_counts == [1, 1]
    clean_df = drop_contaminated(odd_docs, benchmark_df, block_bytes=1)
    assert_same_frames(clean_df, odd_docs.filter("NOT doc_id <=> 5"))


def test_overlap_report_ignores_only_ascii_case_and_punctuation(spark, tmp_path):
    passage = words(1, 10)
    items = [
        (9, " ".join(passage)),
        *[(10, "été 42")] * 2,
        (None, "nameless"),
        (11, None),
    ]
    texts = [
        "!_".join(passage).upper() + " été, 42",
        " ".join(passage[:9]),
        passage[9] + " ÉTÉ 42",
        "a nameless one",
    ]
    pq.write_table(
        build_arrow_table(BENCHMARK_SCHEMA, items), tmp_path / "benchmark.parquet"
    )
    pq.write_table(table(texts), tmp_path / "documents.parquet")
    report_df = jobs.benchmark_overlap(spark, tmp_path)
    both_ids_digest = sha256(b"10,9").hexdigest()
    empty_digest = sha256().hexdigest()
    assert collect_by_key(report_df, *report_df.columns) == {
        0: (12, 12, 2, both_ids_digest, True, 10),
        1: (9, 0, 0, empty_digest, False, 0),
        2: (3, 0, 0, empty_digest, False, 0),
        3: (3, 1, 0, empty_digest, True, 1),
    }


def test_handles_edge_cases(make, odd_docs, no_docs):
    benchmark_df = make.frame(
        BENCHMARK_SCHEMA, [(1, " ".join(words(4, LONG_DOC_WORD_COUNT)[-12:]))]
    )
    assert collect_sorted_column(
        find_contamination(odd_docs, benchmark_df), "n_hit"
    ) == [0] * 7 + [12]
    assert_same_frames(
        drop_contaminated(odd_docs, benchmark_df), odd_docs.filter("NOT doc_id <=> 4")
    )
    assert_same_frames(drop_contaminated(odd_docs, benchmark_df.limit(0)), odd_docs)
    assert find_contamination(no_docs, benchmark_df).collect() == []
