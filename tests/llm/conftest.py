import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import EDGE_CASE_ROWS, documents

# Names that collide with the operators' intermediate and output columns, or are hard to quote.
CONFLICTING_COLUMNS = (
    "id root group score spans hits evidence kept n_words matches profile sections n_tokens digest "
    "leaf epoch count n_rows shard_id code _ ___________ a.b"
).split()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return documents with nulls, empty and very long texts, a duplicate row and conflicting columns."""
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
