"""Plan shape: built-in expressions only, no cartesian products, filters at the scan."""

import os

import pytest

from pricelake.plans import jobs
from pricelake.plans.incremental import incremental_listing_prices
from pricelake.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES = ["weekly_drops_from_bronze", "scd_listing_prices", "fct_product_daily", "dim_seller", "price_as_of",
           "check_scd_no_overlap", "check_scd_coverage", "market_mix", "overview", "recent_price_changes",
           "search_candidates", "match_watchlist", "run_coverage", "fold_run_log", "product_trends"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_pairwise_joins(spark, small, name):
    plan = plan_text(getattr(jobs, name)(spark, small))
    assert not [n for n in PYTHON_NODES if n in plan], plan
    assert not [n for n in PAIRWISE if n in plan], plan


def test_listing_scan_prunes_columns_and_pushes_the_endpoint_filter(spark, small):
    plan = plan_text(jobs.stg_listing_prices(spark, small))
    assert "PushedFilters: [IsNotNull(endpoint), EqualTo(endpoint,/products/{id}/items)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "loaded_at" not in scan and "params" not in scan


def test_latest_response_is_cut_before_the_shuffle(spark, small):
    plan = plan_text(jobs.latest_daily_response(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_incremental_window_reaches_the_scan(spark, small):
    bronze = read_table(spark, small, "api_responses")
    target = jobs.stg_listing_prices(spark, small)
    plan = plan_text(incremental_listing_prices(bronze, target))
    assert "GreaterThanOrEqual(snapshot_date" in plan
