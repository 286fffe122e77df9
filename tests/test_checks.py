"""Quality checks find faults that were put into small tables by hand."""

from __future__ import annotations

import datetime as dt

from tests.helpers import landing_customers, landing_orders
from vitrine.plans import ingest, products, quality

CUSTOMERS = [
    ("c1", "u1", None, None, "SP"),
    ("c1", "u1", None, None, "SP"),
    ("c2", "u2", None, None, "RJ"),
    ("c3", None, None, None, "RJ"),
]
ORDERS = [("o1", "c1", "x", "2024-01-01 00:00:00"), ("o2", "c1", "x", "soon")]


def test_row_count_notices_a_lost_and_a_repeated_row(spark):
    landing, order_landing = landing_customers(spark, CUSTOMERS), landing_orders(spark, ORDERS)
    customers, orders = ingest.current_customers(landing), ingest.current_orders(order_landing)

    def passed(customers, orders):
        return {r.entity: r.passed for r in quality.row_count(landing, customers, order_landing, orders).collect()}

    assert passed(customers, orders) == {"customers": True, "orders": True}
    assert passed(customers.where("customer_id <> 'c2'"), orders.union(orders)) == {"customers": False, "orders": False}


def test_unique_notices_repeated_and_missing_keys(spark):
    tables = {"good": ["a", "b"], "repeated": ["a", "a"], "missing": ["a", None], "empty": []}
    subjects = {n: (spark.createDataFrame([(k,) for k in keys], "k string"), "k") for n, keys in tables.items()}
    got = {tuple(r) for r in quality.unique(subjects).collect()}
    assert got == {
        ("good", 2, 2, 0, True), ("repeated", 2, 1, 0, False), ("missing", 2, 1, 1, False), ("empty", 0, 0, 0, True)
    }


def test_total_notices_a_state_that_is_missing_from_the_product(spark):
    customers = ingest.current_customers(landing_customers(spark, CUSTOMERS))
    by_state = products.customers_by_state(customers, dt.date(2024, 1, 1))
    assert tuple(quality.total(by_state, customers).first()) == (2, 2, True)
    assert tuple(quality.total(by_state.where("customer_state <> 'RJ'"), customers).first()) == (1, 2, False)
    assert not quality.total(by_state.where("false"), customers).first().passed


def test_populated_needs_rows_with_a_state(spark):
    tables = {"good": ["SP", "SP", None], "stateless": [None], "empty": []}
    subjects = {n: spark.createDataFrame([(s,) for s in states], "customer_state string") for n, states in tables.items()}
    got = {tuple(r) for r in quality.populated(subjects).collect()}
    assert got == {("good", 3, 1, True), ("stateless", 1, 0, False), ("empty", 0, 0, False)}
