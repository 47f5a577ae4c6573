"""Tests that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from meterlake.analytics import queries as analytics
from meterlake.corrections import queries as corrections
from meterlake.layout import queries as layout
from meterlake.plans import queries as plans
from meterlake.quality import queries as quality
from meterlake.storage import queries as storage
from meterlake.streaming import queries as streaming
from tests.comparison import assert_matches_sql, queries_with_sql

CASES = queries_with_sql(
    plans, storage, layout, quality, corrections, streaming, analytics
)


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir", "rejected_dir"])
@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_sql(spark, request, query, sql, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
