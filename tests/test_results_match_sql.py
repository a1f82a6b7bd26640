"""Test that every deterministic query returns the same rows as its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from seclog import plans
from seclog.plans import sql
from tests.helpers import to_multiset, run_sql

STATEMENTS = sql.statements()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, as their time on small tables is mostly idle."""

    def run_query(name):
        return plans.queries()[name](spark, data_dir).toArrow()

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_items = (item for item in module_items if "results" in item.fixturenames)
    query_names = {item.callspec.params["name"] for item in selected_items}
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}


@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_sql(results, data_dir, name):
    result = results[name].result()
    expected = run_sql(data_dir, STATEMENTS[name])
    assert result.column_names == expected.column_names
    actual_rows = to_multiset(result)
    expected_rows = to_multiset(expected)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == ({}, {})


@pytest.mark.parametrize(
    "name", ["top_source_ips", "latest_classified", "summary_by_sourcetype"]
)
def test_row_order_matches_sql(results, data_dir, name):
    assert (
        results[name].result().to_pylist()
        == run_sql(data_dir, STATEMENTS[name]).to_pylist()
    )


@pytest.mark.parametrize(
    "name, order",
    [
        ("raw_sourcetype_distribution", ["cnt"]),
        ("threat_mix", ["cnt"]),
        ("suspicious_status_trend", ["hr", "cnt"]),
    ],
)
def test_rows_are_sorted_descending(spark, sample_dir, name, order):
    rows = plans.queries()[name](spark, sample_dir).collect()
    sort_keys = [
        [row[column] for column in order] for row in rows if row[order[0]] is not None
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)
