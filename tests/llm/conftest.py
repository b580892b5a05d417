import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from docketry.llm.corpus import read_corpus
from tests.llm.support import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def corpus(spark: SparkSession, data_dir: str) -> list[Row]:
    """Return the provided documents, left-joined with their labels."""
    labels = read_corpus(spark, data_dir, "labels")
    return (
        read_corpus(spark, data_dir, "documents")
        .join(labels, "doc_id", "left")
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return edge-case documents with nulls in every column, a duplicate row, and column names that could collide."""
    rows = [
        (i, text, ["en", None][i % 2], [None, "a", "b"][i % 3])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return documents(
        spark, [*rows, rows[-1], (None, "a text without an id", "en", "a")]
    )


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
