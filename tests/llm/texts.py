"""Synthetic documents for tests."""

import random

import pyarrow as pa

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa".split()
SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)


def words(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed, n_words=80, syllables=SYLLABLES):
    """Generate `n_words` synthetic words, grouped into sentences of up to nine words."""
    tokens = words(seed, n_words, syllables)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def table(rows):
    """Build an Arrow table from texts (assigned IDs from 0) or tuples in schema order."""
    row_tuples = (
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    )
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in row_tuples], SCHEMA
    )


def documents(spark, rows):
    return spark.createDataFrame(table(rows))


LONG_DOC_WORD_COUNT = 250_000
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "", ""),
    (3, " \t\r\n", "en", "web"),
    (4, generate_text(4, LONG_DOC_WORD_COUNT), "en", "web"),
    (5, generate_text(5), "en", "web"),
    (5, generate_text(5), "en", "web"),
    (-6, "İ\0😀 ß é " + "x" * 50_000, None, "web"),
    (None, generate_text(7), "de", None),
]
