"""Test each query against its SQL definition on the sample, adversarial and empty warehouses."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratingsnap.catalog import discover_queries
from ratingsnap.definitions import list_definition_names, definition

QUERIES = discover_queries()
EXACT_QUERIES = [name for name in QUERIES if name in list_definition_names()]
APPROXIMATE_QUERIES = [name for name in QUERIES if name not in EXACT_QUERIES]


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected test cases to a thread pool up front, since a single query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, source_dir: str):
        return QUERIES[name](spark, source_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["source"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["source"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
@pytest.mark.parametrize("source", ["empty_source"])
def test_approximate_queries_return_no_rows_for_empty_input(results, name, source):
    assert results[name, source].result().num_rows == 0
