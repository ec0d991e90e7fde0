"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from commitlake.catalogue import discover_queries
from tests.comparing import assert_tables_equal, run_sql, get_reference_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {
            (name, data_set): pool.submit(
                run_query, name, request.getfixturevalue(data_set)
            )
            for name, data_set in ((case["name"], case["data_set"]) for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_set", ["awkward_data", "sample_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, results, name, data_set):
    expected = run_sql(
        get_reference_sql(QUERIES[name]), request.getfixturevalue(data_set)
    )
    assert expected.num_rows > 0
    assert_tables_equal(results[name, data_set].result(), expected)
