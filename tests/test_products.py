"""Ingest rules, the two products and the consumer queries on hand-made rows.

Every identifier and value below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import landing_customers, landing_orders, rows_of
from vitrine.plans import ingest, insights, products, quality, serving

AS_OF = dt.date(2024, 6, 30)

CUSTOMERS = [
    ("k1", "u1", "00042", "alpha", "SP"),
    ("k1", "u1", "00042", "zulu", "SP"),
    ("k2", "u2", "11111", "bravo", "SP"),
    ("k3", "u3", None, None, "RJ"),
    ("k4", "u4", "22222", "delta", "RJ"),
    ("k5", "u1", "33333", "echo", "MG"),
    ("k6", "u6", "44444", "golf", "MG"),
    ("k7", "u7", "55555", "hotel", "BA"),
    ("k8", "u8", "66666", "india", "SP"),
    ("k9", "u9", "77777", "kilo", "PR"),
]

ORDERS = [
    ("n1", "k1", "delivered", "2023-12-01 08:00:00"),
    ("n2", "k1", "delivered", "2024-06-29 23:59:59"),
    ("n2", "k1", "delivered", "2024-06-29 23:59:59"),
    ("n3", "k2", "delivered", "2024-04-01 00:00:00"),
    ("n4", "k3", "delivered", "2024-03-31 23:59:59"),
    ("n5", "k4", "canceled", "2024-05-31 12:00:00"),
    ("n6", "k5", None, "2024-05-30 12:00:00"),
    ("n7", "k6", "delivered", "2022-01-15 09:00:00"),
    ("n8", "k8", "created", None),
    ("n9", "k9", "delivered", "2024-07-02 10:00:00"),
    ("n10", "k0", "delivered", "2024-06-15 10:00:00"),
]


@pytest.fixture(scope="module")
def tables(spark):
    customers = ingest.current_customers(landing_customers(spark, CUSTOMERS))
    orders = ingest.current_orders(landing_orders(spark, ORDERS))
    return customers, orders


def test_dedup_keeps_smallest_tie_and_leading_zeros(tables):
    customers, orders = tables
    assert customers.count() == 9
    assert orders.count() == 10
    k1 = customers.where("customer_id = 'k1'").first()
    assert (k1.customer_city, k1.customer_zip_code_prefix) == ("alpha", "00042")


def test_latest_landing_wins_over_smaller_values(spark):
    rows = [
        ("c1", "u1", "01310", "old", "SP", "a.csv", dt.datetime(2024, 1, 1)),
        ("c1", "u1", "20000", "new", "RJ", "b.csv", dt.datetime(2024, 2, 1)),
        ("c1", "u1", "00000", "aaa", "AC", "c.csv", dt.datetime(2023, 1, 1)),
        ("c2", None, "11111", "x", "SP", "a.csv", dt.datetime(2025, 1, 1)),
        ("c2", "u2", "11111", "y", " sp ", "a.csv", dt.datetime(2024, 1, 1)),
    ]
    got = rows_of(ingest.current_customers(landing_customers(spark, rows)).orderBy("customer_id"))
    assert got == [("c1", "u1", "20000", "new", "RJ"), ("c2", "u2", "11111", "y", " sp ")]


def test_order_rules_quarantine_bad_times(spark):
    rows = [
        ("o1", "c1", "delivered", "2025-02-30 10:00:00"),
        ("o2", "c1", "delivered", ""),
        ("o3", "c1", "", "2024-01-01 10:00:00"),
        ("o4", None, "delivered", "2024-01-01 10:00:00"),
        (None, "c1", "delivered", "2024-01-01 10:00:00"),
        ("o5", "c1", "Delivered ", None),
    ]
    landing = landing_orders(spark, rows)
    got = rows_of(ingest.current_orders(landing).select("order_id", "order_status").orderBy("order_id"))
    assert got == [("o3", None), ("o5", "Delivered ")]
    bad = rows_of(ingest.quarantined_orders(landing).select("order_id", "reasons").orderBy("order_id"))
    assert bad == [(None, ("null_order_id",)), ("o1", ("bad_time",)), ("o2", ("bad_time",)),
                   ("o4", ("null_customer_id",))]


def test_a_bad_later_row_does_not_hide_a_good_earlier_one(spark):
    rows = [
        ("o1", "c1", "created", "2024-01-01 10:00:00", None, None, None, "2024-01-05 00:00:00",
         "a.csv", dt.datetime(2024, 1, 1)),
        ("o1", "c1", "delivered", "2024-01-01 10:00:00", "bad", None, None, "2024-01-05 00:00:00",
         "b.csv", dt.datetime(2024, 2, 1)),
    ]
    got = ingest.current_orders(landing_orders(spark, rows)).first()
    assert got.order_status == "created"


def test_by_state_counts_rows(tables):
    customers, _ = tables
    got = dict(rows_of(products.customers_by_state(customers, AS_OF).select(
        "customer_state", "total_clientes")))
    assert got == {"SP": 3, "MG": 2, "RJ": 2, "BA": 1, "PR": 1}


def test_active_customers_rule(tables):
    customers, orders = tables
    active = products.active_customers(customers, orders, AS_OF, 90)
    got = dict(rows_of(active.select("customer_id", "dias_desde_ultima_compra")))
    assert got == {"k1": 1, "k2": 90, "k4": 30, "k5": 31, "k9": -2}
    row = active.where("customer_id = 'k1'").first()
    assert row.ativo is True and row.data_referencia == AS_OF
    assert row.ultima_compra == dt.datetime(2024, 6, 29, 23, 59, 59)


def test_retention_audience_order(tables):
    customers, orders = tables
    active = products.active_customers(customers, orders, AS_OF, 90)
    got = [r.customer_id for r in insights.retention_audience(active, 30).collect()]
    assert got == ["k9", "k1", "k4"]


def test_state_coverage_keeps_states_without_active(tables):
    customers, orders = tables
    by_state = products.customers_by_state(customers, AS_OF)
    active = products.active_customers(customers, orders, AS_OF, 90)
    got = rows_of(insights.state_coverage(by_state, active))
    assert got == [("SP", 3, 2), ("MG", 2, 1), ("RJ", 2, 1), ("BA", 1, 0), ("PR", 1, 1)]


def test_contract_reports_future_purchase(tables):
    customers, orders = tables
    by_state = products.customers_by_state(customers, AS_OF)
    active = products.active_customers(customers, orders, AS_OF, 90)
    got = {
        (r.product, r.rule, r.column_name): r.violations
        for r in quality.contract(by_state, active, 90).collect()
    }
    assert len(got) == 17
    assert {k: v for k, v in got.items() if v} == {
        ("clientes_ativos_v1", "minimum", "dias_desde_ultima_compra"): 1
    }


def test_checks_pass_on_consistent_tables_and_fail_on_faults(spark, tables):
    customers, orders = tables
    active = products.active_customers(customers, orders, AS_OF, 90)
    assert quality.references(active, customers).first().passed
    assert quality.last_purchase(active, orders).first().passed
    assert quality.active_count(active, customers, orders, AS_OF, 90).first().passed
    broken = active.withColumn(
        "ultima_compra",
        F.when(F.col("customer_id") == "k1", F.lit(None)).otherwise(F.col("ultima_compra")),
    ).withColumn("ativo", F.col("customer_id") != "k2")
    assert quality.last_purchase(broken, orders).first().mismatches == 1
    assert quality.window(broken, 90).first().not_active == 1
    orphan = active.unionByName(active.where("customer_id = 'k1'").withColumn(
        "customer_id", F.lit("ghost")))
    assert quality.references(orphan, customers).first().orphans == 1
    assert not quality.active_count(orphan, customers, orders, AS_OF, 90).first().passed


def test_serving_orders_by_number_and_validates_state(spark, tables):
    customers, orders = tables
    by_state = products.customers_by_state(
        customers.unionByName(customers.where("customer_state = 'SP'").withColumn(
            "customer_id", F.concat("customer_id", F.lit("x")))), AS_OF)
    got = [r.total_clientes for r in serving.serve_by_state(by_state).collect()]
    assert got == sorted(got, reverse=True)
    active = products.active_customers(customers, orders, AS_OF, 90)
    same = [rows_of(serving.serve_active(active, e)) for e in (" sp ", "sp", "SP")]
    assert same[0] == same[1] == same[2]
    assert [r.customer_id for r in serving.serve_active(active, "SP").collect()] == ["k1", "k2"]
    assert serving.serve_active(active, None, limit=2).count() == 2
    for bad in ("", "ZZ", "XXX"):
        with pytest.raises(serving.InvalidRequest):
            serving.serve_active(active, bad)


def test_json_records_keep_nulls_and_iso_times(spark, tables):
    import json

    customers, orders = tables
    active = products.active_customers(customers, orders, AS_OF, 90)
    lines = [json.loads(r.json) for r in serving.serve_active_json(active).collect()]
    first = lines[0]
    assert list(first) == ["customer_id", "customer_unique_id", "customer_state",
                           "ultima_compra", "dias_desde_ultima_compra", "ativo"]
    assert first["customer_id"] == "k9" and first["ultima_compra"] == "2024-07-02T10:00:00Z"
    nulls = serving.to_json_records(spark.createDataFrame([("a", None)], "x string, y string"))
    assert json.loads(nulls.first().json) == {"x": "a", "y": None}
