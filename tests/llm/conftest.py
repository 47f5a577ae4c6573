"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Return documents covering nulls, empty and very long texts, duplicate rows and conflicting column names."""
    return with_conflicting_columns(make_documents_df(spark, *EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark)
