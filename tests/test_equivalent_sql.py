"""Check that every plan with an equivalent SQL query returns the same result as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pawledger.plans.catalog import discover_plans
from pawledger.plans.equivalent_sql import get_equivalent_sql, list_plans_with_sql
from tests.support import to_multiset, connect_duckdb


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future of (columns, rows) per selected case. Plans run concurrently since one leaves most cores idle."""

    def run_plan(plan, data_dir):
        result_df = plan(spark, data_dir)
        return result_df.columns, result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    plans = discover_plans()
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_plan, plans[case["name"]], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", list_plans_with_sql())
def test_plan_matches_equivalent_sql(request, results, name, folder):
    with connect_duckdb(request.getfixturevalue(folder)) as connection:
        relation = connection.sql(get_equivalent_sql(name))
        expected_columns = relation.columns
        expected_rows = to_multiset(relation.fetchall())
    columns, rows = results[name, folder].result()
    assert columns == expected_columns
    assert (to_multiset(rows) - expected_rows, expected_rows - to_multiset(rows)) == (
        {},
        {},
    )
