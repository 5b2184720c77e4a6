"""Test each query against its reference SQL on the sample, edge-case and empty datasets."""

import pytest

from faultlake.registry import QUERIES
from faultlake.statements import STATEMENTS, statement
from tests.support import assert_matches_sql, run_concurrently

# Queries that compute another query's result in a different way and share its reference SQL.
STATEMENT_ALIASES = {
    "silver_failures_load": "failures",
    "stream_silver_failures": "failures",
    "database_gold_overwrite": "gold_failures_summary",
    "stream_gold_summary": "gold_failures_summary",
}
QUERIES_WITH_REFERENCE_SQL = [
    name for name in QUERIES if STATEMENT_ALIASES.get(name, name) in STATEMENTS
]
FIXTURES_BY_DATASET = {
    "sample": ("spark", "sample_dir"),
    "odd": ("crowded_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module", params=FIXTURES_BY_DATASET)
def comparisons(request):
    """Run the comparisons selected for one dataset and return their futures by query name."""
    spark, data_dir = map(request.getfixturevalue, FIXTURES_BY_DATASET[request.param])

    def compare_with_reference(name):
        sql = statement(STATEMENT_ALIASES.get(name, name))
        row_count = assert_matches_sql(QUERIES[name](spark, data_dir), sql, data_dir)
        assert row_count or request.param == "empty", "an empty result proves nothing"

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    )
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    return run_concurrently(compare_with_reference, query_names)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
