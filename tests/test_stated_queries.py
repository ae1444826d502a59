"""Compare each query with its reference SQL on typical and edge-case datasets."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.stated_queries import QUERIES_WITH_SQL


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)
def test_query_matches_reference_sql(spark, query, sql, folder):
    expected = run_sql(sql, folder)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, folder), expected)
