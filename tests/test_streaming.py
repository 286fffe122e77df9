"""Streaming jobs: a stream drained in several runs, with late and repeated
rows, ends equal to the batch job over the same rows. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame

from tests.helpers import landing_customers, landing_orders, rows_of
from vitrine import specs
from vitrine.plans import access, api_usage, ingest, products
from vitrine.sources.warehouse import Warehouse
from vitrine.sources.workspace import new_run_dir
from vitrine.streaming.active import maintain_active
from vitrine.streaming.audit import audit_requests, latency_breaches
from vitrine.streaming.current import ingest_stream
from vitrine.streaming.runner import read_stream
from vitrine.streaming.state_counts import count_states


def _sorted(df: DataFrame):
    return sorted(rows_of(df), key=repr)


def _drop(df: DataFrame, folder: str) -> None:
    """One arriving file."""
    df.coalesce(1).write.mode("append").parquet(folder)


C1 = [
    ("c1", "u1", "01310", "a", "SP", "f1.csv", dt.datetime(2024, 1, 1)),
    ("c2", "u2", "20000", "b", "RJ", "f1.csv", dt.datetime(2024, 1, 1)),
    ("c3", None, "30000", "c", "MG", "f1.csv", dt.datetime(2024, 1, 1)),
]
C2 = [
    ("c1", "u1", "01310", "a", "RJ", "f2.csv", dt.datetime(2024, 2, 1)),
    ("c2", "u2", "20000", "b", "RJ", "f1.csv", dt.datetime(2024, 1, 1)),
    ("c4", "u4", "40000", "d", "SP", "f2.csv", dt.datetime(2024, 2, 1)),
]
# Arrives last but landed earliest: must not replace c1's newer row.
C3 = [("c1", "u1", "01310", "z", "BA", "f0.csv", dt.datetime(2023, 12, 1))]


def test_stream_ingest_resumes_and_matches_batch(spark):
    wh = Warehouse(new_run_dir(spark, "test-stream"))
    folder = new_run_dir(spark, "test-landing")
    schema = specs.CUSTOMER_LANDING.schema

    def run():
        stream = read_stream(spark, folder, schema, max_files_per_trigger=1)
        return ingest_stream(
            stream, specs.CUSTOMER, ingest.customer_is_bad(), ingest.customer_reasons(),
            ingest.CUSTOMER_ORDER, lambda r: r.select(*specs.CUSTOMER.columns), wh,
        )

    _drop(landing_customers(spark, C1), folder)
    run()
    _drop(landing_customers(spark, C2), folder)
    _drop(landing_customers(spark, C3), folder)
    table = run()
    everything = landing_customers(spark, C1 + C2 + C3)
    assert _sorted(table) == _sorted(ingest.current_customers(everything))
    quarantined = ingest.read_quarantine(spark, specs.CUSTOMER_LANDING, wh.quarantine(specs.CUSTOMER))
    assert [r.customer_id for r in quarantined.collect()] == ["c3"]


def test_stream_state_counts_move_customers(spark):
    wh = Warehouse(new_run_dir(spark, "test-stream"))
    folder = new_run_dir(spark, "test-landing")
    schema = specs.CUSTOMER_LANDING.schema
    _drop(landing_customers(spark, C1), folder)
    count_states(read_stream(spark, folder, schema, 1), wh).collect()
    _drop(landing_customers(spark, C2), folder)
    _drop(landing_customers(spark, C3), folder)
    got = count_states(read_stream(spark, folder, schema, 1), wh)
    everything = ingest.current_customers(landing_customers(spark, C1 + C2 + C3))
    assert _sorted(got) == _sorted(products.customers_by_state(everything))


def test_only_changed_customers_are_passed_on(spark):
    wh = Warehouse(new_run_dir(spark, "test-stream"))
    folder = new_run_dir(spark, "test-landing")
    store = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    for rows in (C1, C2, C3):
        _drop(landing_customers(spark, rows), folder)
        count_states(read_stream(spark, folder, specs.CUSTOMER_LANDING.schema, 1), wh)
    entries = spark.read.parquet(f"{wh.root}/_current/customers")
    assert _sorted(entries) == [("c1", "RJ", 1), ("c1", "SP", 0), ("c2", "RJ", 0), ("c4", "SP", 1)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == store


O1 = [
    ("o1", "c1", "created", "2024-06-01 10:00:00", None, None, None, "2024-06-09 00:00:00",
     "a.csv", dt.datetime(2024, 6, 1)),
    ("o2", "c2", "created", "2024-06-20 10:00:00", None, None, None, "2024-06-29 00:00:00",
     "a.csv", dt.datetime(2024, 6, 20)),
]
# o1 lands again with an earlier purchase time: the customer's last purchase
# must move back; o2 lands again with the same values (a repeat).
O2 = [
    ("o1", "c1", "delivered", "2024-01-01 10:00:00", None, None, None, "2024-06-09 00:00:00",
     "b.csv", dt.datetime(2024, 7, 1)),
    ("o2", "c2", "created", "2024-06-20 10:00:00", None, None, None, "2024-06-29 00:00:00",
     "a.csv", dt.datetime(2024, 6, 20)),
    ("o3", "c1", "created", "2024-05-01 10:00:00", None, None, None, "2024-06-09 00:00:00",
     "b.csv", dt.datetime(2024, 7, 1)),
]


def test_incremental_active_matches_batch(spark):
    wh = Warehouse(new_run_dir(spark, "test-stream"))
    folder = new_run_dir(spark, "test-landing")
    customers = ingest.current_customers(landing_customers(spark, C1 + C2))
    as_of = dt.date(2024, 6, 30)
    schema = specs.ORDER_LANDING.schema
    _drop(landing_orders(spark, O1), folder)
    maintain_active(read_stream(spark, folder, schema, 1), customers, wh, as_of, 90).collect()
    _drop(landing_orders(spark, O2), folder)
    got = maintain_active(read_stream(spark, folder, schema, 1), customers, wh, as_of, 90)
    orders = ingest.current_orders(landing_orders(spark, O1 + O2))
    want = products.active_customers(customers, orders, as_of, 90)
    assert _sorted(got) == _sorted(want)
    assert {r.customer_id: r.ultima_compra for r in got.collect()}["c1"] == dt.datetime(
        2024, 5, 1, 10)


def test_order_that_leaves_the_window_no_longer_counts(spark):
    wh = Warehouse(new_run_dir(spark, "test-stream"))
    folder = new_run_dir(spark, "test-landing")
    customers = ingest.current_customers(landing_customers(spark, C1))
    for day, purchase in ((1, "2024-06-01 10:00:00"), (2, "2023-01-01 10:00:00")):
        landed = ("a.csv", dt.datetime(2024, 7, day))
        rows = [("o1", "c1", "created", purchase, None, None, None, None, *landed),
                ("o2", "c2", "created", "2022-01-01 10:00:00", None, None, None, None, *landed)]
        _drop(landing_orders(spark, rows), folder)
        stream = read_stream(spark, folder, specs.ORDER_LANDING.schema, 1)
        got = maintain_active(stream, customers, wh, dt.date(2024, 6, 30), 90)
        assert [r.customer_id for r in got.collect()] == (["c1"] if day == 1 else [])
    # The old order of c2 never came near the window, so it is not read again.
    entries = spark.read.parquet(f"{wh.root}/_current/orders")
    assert [r.order_id for r in entries.collect()] == ["o1", "o1"]


def _requests(spark, rows):
    return spark.createDataFrame(rows, specs.ACCESS_REQUESTS.schema)


def test_stream_audit_dedups_within_disorder(spark):
    wh = Warehouse(new_run_dir(spark, "test-stream"))
    folder = new_run_dir(spark, "test-landing")
    t = dt.datetime(2025, 3, 1, 12)
    grants = spark.createDataFrame(
        [("crm", "clientes_ativos_v1", "SELECT", None, t)], specs.LAKE_GRANTS.schema)
    first = [(1, t, "crm", "clientes_ativos_v1", "SELECT", "s1"),
             (2, t + dt.timedelta(hours=5), "crm", "clientes_ativos_v1", "INSERT", "s1")]
    second = [(1, t, "crm", "clientes_ativos_v1", "SELECT", "s1"),
              (3, t + dt.timedelta(hours=2, minutes=30), "api", "clientes_ativos_v1", "SELECT", None)]
    _drop(_requests(spark, first), folder)
    _drop(_requests(spark, second), folder)
    got = audit_requests(read_stream(spark, folder, specs.ACCESS_REQUESTS.schema, 1), grants, wh)
    want = access.audit_access(_requests(spark, first + second), grants).distinct()
    assert _sorted(got) == _sorted(want)
    assert sorted(r.request_id for r in got.collect()) == [1, 2, 3]


@pytest.mark.parametrize("files_per_trigger", [1, 2, 4])
def test_stream_audit_keeps_requests_of_any_age(spark, odd_dir, files_per_trigger):
    requests = spark.read.parquet(f"{odd_dir}/access_requests.parquet")
    grants = spark.read.parquet(f"{odd_dir}/lake_grants.parquet")
    folder = new_run_dir(spark, "test-landing")
    requests.repartition(4).write.parquet(folder)
    stream = read_stream(spark, folder, specs.ACCESS_REQUESTS.schema, files_per_trigger)
    got = audit_requests(stream, grants, Warehouse(new_run_dir(spark, "test-stream")))
    assert got.count() == requests.select("request_id").distinct().count()


def test_stream_latency_counts_each_call_once(spark):
    wh = Warehouse(new_run_dir(spark, "test-stream"))
    folder = new_run_dir(spark, "test-landing")
    t = dt.datetime(2025, 3, 1, 12)
    rows = [(1, t, "/clientes/ativos", None, "k", 6000), (2, t, "/clientes/ativos", "SP", "k", None),
            (3, t, "/clientes/por-estado", None, "k", 100)]
    calls = spark.createDataFrame(rows, specs.API_CALLS.schema)
    _drop(calls, folder)
    _drop(calls.where("call_id = 1"), folder)
    got = latency_breaches(read_stream(spark, folder, specs.API_CALLS.schema, 1), wh)
    assert _sorted(got) == _sorted(api_usage.latency_goal_breaches(calls))
