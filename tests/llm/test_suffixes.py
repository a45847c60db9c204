import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfprice.llm import suffixes
from shelfprice.llm.words import NON_BLANK, split_words

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
token_sequences_strategy = st.lists(
    st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=4
)


def concatenate_with_terminators(sequences):
    token_ids = np.array(sum(sequences, []), np.int64)
    return suffixes.append_sentinels(token_ids, np.cumsum([0, *map(len, sequences)]))[0]


@deterministic_settings
@given(token_sequences_strategy)
def test_suffix_and_lcp_arrays_match_brute_force(sequences):
    symbols = concatenate_with_terminators(sequences)
    suffix_array = suffixes.build_suffix_array(symbols)
    sorted_suffixes = [symbols[start:].tolist() for start in suffix_array]
    assert sorted_suffixes == sorted(
        symbols[start:].tolist() for start in range(len(symbols))
    )
    expected_lcp = [
        0,
        *(
            len(commonprefix(pair))
            for pair in zip(sorted_suffixes, sorted_suffixes[1:])
        ),
    ]
    assert suffixes.build_lcp_array(symbols, suffix_array).tolist() == expected_lcp


@deterministic_settings
@given(
    token_sequences_strategy,
    st.lists(st.integers(suffixes.ABSENT, 3), min_size=1, max_size=4),
)
def test_find_ranges_returns_all_occurrences(sequences, pattern):
    symbols = concatenate_with_terminators(sequences)
    suffix_array = suffixes.build_suffix_array(symbols)
    starts = np.array([0])
    lengths = np.array([len(pattern)])
    (low,), (high,) = suffixes.find_ranges(
        symbols, suffix_array, np.array(pattern), starts, lengths
    )
    expected = [
        pos
        for pos in range(len(symbols))
        if [*symbols[pos : pos + len(pattern)]] == pattern
    ]
    assert sorted(suffix_array[low:high]) == expected


@deterministic_settings
@given(st.lists(st.text("aAé😀\0\x1c\xa0 \t\n\x0b\r", max_size=12), max_size=4))
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(texts, pa.string()), NON_BLANK)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.vocabulary.take(words.ids).to_pylist() == sum(expected, [])
