"""Plan checks: no Python in the hot path, no Cartesian products, filters reach the scan."""

import pytest

from rxflow.operators import allocation, analysis, orders
from rxflow.plans import jobs
from rxflow.sources import requests
from rxflow.sources.tables import load_tables

QUERIES = [
    jobs.medicine_catalog, jobs.special_offers, jobs.stock_kpis, jobs.top_stock_alerts, jobs.orders_with_items,
    jobs.pending_orders, jobs.user_profiles, jobs.dashboard_summary, jobs.constraint_violations, jobs.orphan_rows,
    jobs.normalize_order_lines, jobs.clean_inventory_feed, jobs.attach_users, jobs.check_stock,
    jobs.allocate_batches, jobs.apply_payments,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_cartesian(spark, sf_small, job):
    plan = plan_text(job(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert bad not in plan


def test_route_filter_reaches_parquet_scan(spark, sf_small):
    plan = plan_text(jobs.normalize_order_lines(spark, sf_small))
    assert "PushedFilters: [IsNotNull(method), IsNotNull(path), EqualTo(method,POST), EqualTo(path,/api/orders)]" in plan


def test_catalog_scan_is_pruned(spark, sf_small):
    plan = plan_text(jobs.stock_kpis(spark, sf_small))
    assert "ReadSchema: struct<current_stock:int,status:string,total_quantity:int>" in plan


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_request_bodies_are_parsed_once(spark, sf_small):
    t = load_tables(spark, sf_small)
    assert "from_json" not in optimized(allocation.allocate_batches(t.api_requests, t.medicine_batches))
    # One use for bodies declared as JSON and one for undeclared ones.
    assert optimized(t.api_requests.select(requests.body_map().alias("fields"))).count("from_json(") == 2


def test_sales_levels_are_not_multiplied_by_orders(spark, sf_small):
    plan = optimized(analysis.sales_report(load_tables(spark, sf_small)))
    assert not [line for line in plan.splitlines() if "Expand" in line and "order_id" in line]
