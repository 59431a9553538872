"""Tests that each query with reference SQL returns exactly the same rows, columns and types as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chatledger.queries.catalog import all_queries, get_reference_sql
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""

    def compare(query) -> None:
        assert_matches_sql(
            query(spark, awkward_dir), get_reference_sql(query), awkward_dir
        )

    selected_names = [
        item.callspec.id
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(compare, QUERIES_WITH_SQL[name])
            for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
