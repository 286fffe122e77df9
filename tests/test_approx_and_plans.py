"""Approximate aggregates stay within their stated error, and plans have the
shape that scales: filters reach the scan, partitions are pruned, top-k is a
bounded sort, dedup combines before the shuffle, and no plan pairs all rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from vitrine import specs
from vitrine.jobs import access, history, products, reports, serving
from vitrine.plans import ingest, insights, publish
from vitrine.plans import history as history_plans
from vitrine.plans import products as product_plans
from vitrine.sources.landing import Sources
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import Warehouse
from vitrine.sources.workspace import new_run_dir


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def plan_of(df) -> str:
    """The physical plan as ``explain("formatted")`` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_approx_buyers_within_five_percent(spark, mid_dir):
    got = {r.month: (r.orders, r.buyers) for r in reports.approx_buyers_by_month(spark, mid_dir).collect()}
    orders = ingest.current_orders(Sources(spark, mid_dir).order_landing())
    exact = {
        r.month: (r.orders, r.buyers)
        for r in orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("buyers"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for m, (n, b) in exact.items():
        assert got[m][0] == n
        assert abs(got[m][1] - b) <= 0.05 * b


def test_approx_persons_within_five_percent(spark, mid_dir):
    got = {r.customer_state: (r.customers, r.persons)
           for r in reports.approx_persons_by_state(spark, mid_dir).collect()}
    customers = ingest.current_customers(Sources(spark, mid_dir).customer_landing())
    exact = {r.customer_state: (r.c, r.p) for r in customers.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("c"), F.count_distinct("customer_unique_id").alias("p")).collect()}
    assert got.keys() == exact.keys()
    for s, (c, p) in exact.items():
        assert got[s][0] == c and abs(got[s][1] - p) <= 0.05 * p and p <= c


def test_latency_percentiles_rank_within_one_percent(spark, mid_dir):
    got = serving.api_latency_percentiles(spark, mid_dir).collect()
    lat = duck(mid_dir).execute(
        "SELECT route, CAST(date_trunc('month', called_at) AS DATE), latency_ms "
        "FROM (SELECT DISTINCT * FROM api_calls) WHERE latency_ms IS NOT NULL").fetchall()
    groups: dict = {}
    for route, month, v in lat:
        groups.setdefault((route, month), []).append(v)
    for r in got:
        values = sorted(groups.get((r.route, r.month), []))
        if not values:
            assert r.p50 is None and r.over_goal_share is None
            continue
        n = len(values)
        assert r.over_goal_share == pytest.approx(sum(v > 5000 for v in values) / n)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_dedup_combines_before_the_shuffle(spark, small_dir):
    plan = plan_of(ingest.current_orders(Sources(spark, small_dir).order_landing()))
    assert "partial_min" in plan


def test_known_at_filter_reaches_the_scan(spark, small_dir):
    landing = Sources(spark, small_dir).order_landing()
    df = history_plans.landed_by(landing, dt.datetime(2025, 10, 1, 6))
    assert "PushedFilters: [IsNotNull(landed_at), LessThanOrEqual(landed_at" in plan_of(df)


def test_published_products_prune_partitions_and_push_filters(spark, small_dir):
    src = Sources(spark, small_dir)
    wh = Warehouse(new_run_dir(spark, "test-plans"))
    customers, _ = ingest.ingest_customers(
        src.customer_landing(), wh.path(specs.CUSTOMER), wh.quarantine(specs.CUSTOMER))
    orders, _ = ingest.ingest_orders(
        src.order_landing(), wh.path(specs.ORDERS), wh.quarantine(specs.ORDERS))
    active = product_plans.active_customers(
        read_table(spark, specs.CUSTOMER, wh.path(specs.CUSTOMER)),
        read_table(spark, specs.ORDERS, wh.path(specs.ORDERS)),
    )
    assert "GreaterThanOrEqual(order_purchase_timestamp" in plan_of(active)
    publish.publish_active_customers(customers, orders, wh)
    table = read_table(spark, specs.CLIENTES_ATIVOS, wh.path(specs.CLIENTES_ATIVOS))
    plan = plan_of(insights.campaign_audience(table, "RJ"))
    pruned = [line for line in plan.split("\n") if "PartitionFilters" in line]
    assert any("customer_state" in line and "= RJ)" in line for line in pruned), plan


def test_top_k_is_a_bounded_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(products.most_recent(spark, small_dir))
    assert "TakeOrderedAndProject" in plan_of(products.top_states(spark, small_dir))


# Not the access matrix: its result is every principal with every table.
@pytest.mark.parametrize(
    "job",
    [
        products.active_customers, products.state_coverage, reports.orphan_orders,
        reports.landing_file_audit, access.audit_access, access.grant_usage,
        serving.answer_logged_calls, history.daily_active_counts,
        history.active_customers_diff,
    ],
)
def test_no_plan_pairs_all_rows(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
