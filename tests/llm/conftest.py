"""Small corpus fixtures for testing the corpus operators."""

import pytest

from quayside.llm.queries import read_documents
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA


@pytest.fixture(scope="session")
def small_dir(data_dir):
    """The directory containing the 1,000-document test corpus."""
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def documents(spark, small_dir):
    """The test corpus as a DataFrame."""
    return read_documents(spark, small_dir)


@pytest.fixture(scope="session")
def texts(documents):
    """The texts of the test corpus, keyed by document ID."""
    return dict(documents.select("doc_id", "text").collect())


@pytest.fixture
def corpus(table):
    """A factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda *texts: table("doc_id long, text string", *enumerate(texts))


@pytest.fixture
def odd(table):
    """Edge cases: nulls, empty and very long texts, duplicate rows, and collisions with internal column names."""
    return table(EDGE_CASE_SCHEMA, *EDGE_CASE_ROWS)
