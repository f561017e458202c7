"""Fixtures for corpus tests: a session and small documents made up for the tests."""

import pytest

from ringledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def odd_docs(spark):
    """Made-up rows: null, empty and blank texts, repeated rows, a missing id, a long text, clashing columns."""
    rows = [(1, None, "a"), (2, "", "b"), (3, " \n\t", None), (4, "one", "c"), (4, "one", "c"), (None, "one two", "d"),
            (5, "x" * 60_000, "e"), (6, "ÀÉ word " * 3_000, "f"), (7, "one two three four five six", "score")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.where("false")
