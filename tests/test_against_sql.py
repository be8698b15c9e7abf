"""Compare every query that has a SQL equivalent against its reference SQL on DuckDB."""

import pytest

from chainmart.cli import available_queries
from chainmart.plain_sql import get_standalone_sql, statements
from chainmart.plans.build import build
from chainmart.session import run_concurrently
from tests.comparing import assert_matches_sql

QUERIES = available_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in statements()]

# Physical operators that compare all row pairs of two tables or evaluate Python UDFs row by row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def test_only_estimates_lack_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        "approx_raw_column_profile",
        "approx_distinct_buyers",
        "approx_transit_percentiles",
        "pos_demand_forecast",
        "late_delivery_risk",
        "marketing_sales_attribution",
    }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_adversarial_extracts(spark, hostile_dir, name):
    result = QUERIES[name](spark, hostile_dir)
    assert_matches_sql(result, get_standalone_sql(name), hostile_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_built_warehouse(spark, sample_dir, sample_build, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_build.warehouse.path),
        get_standalone_sql(name),
        sample_dir,
    )


def test_matches_sql_on_samples_with_nulls_and_duplicates(spark, odd_dir, tmp_path):
    def assert_query_matches(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, str(tmp_path)), get_standalone_sql(name), odd_dir
        )

    build(spark, odd_dir, str(tmp_path), report=False)
    run_concurrently(spark, assert_query_matches, QUERIES_WITH_SQL)
