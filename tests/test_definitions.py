"""Check every query that can be expressed in SQL against its reference SQL on DuckDB."""

import pytest

from tests.comparing import assert_matches_sql
from tillwatch.plans.index import get_all_queries, get_reference_sql, has_reference_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_reference_sql(name)]
ORDERED_QUERIES = {
    "fraud_by_category",
    "fraud_by_state",
    "fraud_by_hour",
    "hourly_report",
    "amount_bands",
}
EMPTY_INPUT_RESULTS = {
    "sampled_fraud_report": [("overall", "all", 0, 0, 0.0)],
    "spending_limit_replay": [
        (limit, 0, 0, 0, 0, 0) for limit in (500, 1000, 2000, 5000)
    ],
}


def assert_matches_definition(spark, name: str, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(
        result, get_reference_sql(name), data_dir, ordered=name in ORDERED_QUERIES
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
        if node in plan
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_sample_data(spark, small_data, name):
    assert_matches_definition(spark, name, small_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_edge_case_data_with_large_scale_plans(
    spark, awkward_data, large_scale_plans, name
):
    assert_matches_definition(spark, name, awkward_data)


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_tables(spark, empty_data, name):
    if name in QUERIES_WITH_SQL:
        assert_matches_definition(spark, name, empty_data)
    else:
        assert sorted(
            QUERIES[name](spark, empty_data).collect()
        ) == EMPTY_INPUT_RESULTS.get(name, [])
