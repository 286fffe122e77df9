"""Sales analyses on small inputs with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.helpers import landing_customers, landing_orders
from vitrine import specs
from vitrine.plans import ingest, sales

CUSTOMERS = [("c1", "ana", None, None, "SP"), ("c2", "ana", None, None, "RJ"), ("c3", "bo", None, None, "SP")]
ORDERS = [
    ("o1", "c1", "delivered", "2024-01-05 10:00:00"),
    ("o2", "c2", " Canceled ", "2024-03-01 00:00:00"),
    ("o3", "c3", None, "2024-01-31 23:59:59"),
    ("o4", "unknown", "shipped", None),
]


def _items(spark, rows):
    full = [(*r, "f.csv", dt.datetime(2024, 1, landed)) for *r, landed in rows]
    return spark.createDataFrame(full, specs.ORDER_ITEM_LANDING.schema)


def _orders_and_customers(spark):
    return (
        ingest.current_orders(landing_orders(spark, ORDERS)),
        ingest.current_customers(landing_customers(spark, CUSTOMERS)),
    )


def test_only_the_latest_readable_item_row_stays(spark):
    rows = [
        ("o1", 1, "p", "10.00", "1.00", 1),
        ("o1", 1, "p", "9.00", None, 2),
        ("o1", 1, "p", "8,00", "1.00", 3),
        ("o1", 2, "p", "-1.00", None, 1),
        ("o1", 3, "p", None, "", 1),
        ("o1", 4, None, None, "0.00", 1),
    ]
    got = {tuple(r) for r in ingest.current_order_items(_items(spark, rows)).collect()}
    assert got == {("o1", 1, "p", Decimal("9.00"), None), ("o1", 4, None, None, Decimal("0.00"))}


def test_average_ticket_leaves_out_canceled_orders_and_keeps_unknown_buyers(spark):
    rows = [
        ("o1", 1, "p", "10.00", "1.00", 1),
        ("o1", 2, "p", "20.00", None, 1),
        ("o2", 1, "p", "99.00", "1.00", 1),
        ("o3", 1, "p", "6.00", "0.50", 1),
        ("o4", 1, "p", "5.00", "0.00", 1),
        ("no order", 1, "p", "7.00", "0.00", 1),
    ]
    items = ingest.current_order_items(_items(spark, rows))
    got = {tuple(r) for r in sales.average_ticket(items, *_orders_and_customers(spark)).collect()}
    assert got == {
        (dt.date(2024, 1, 1), "SP", 2, Decimal("36.00"), Decimal("1.50"), 18.0),
        (None, None, 1, Decimal("5.00"), Decimal("0.00"), 5.0),
    }


def test_a_person_with_two_ids_returns_in_one_cohort(spark):
    got = {tuple(r) for r in sales.purchase_cohorts(*_orders_and_customers(spark)).collect()}
    assert got == {(dt.date(2024, 1, 1), 0, 2, 2, 1.0), (dt.date(2024, 1, 1), 2, 1, 2, 0.5)}


def test_a_return_to_an_earlier_address_is_a_new_version(spark):
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    states = ["SP", "SP", "RJ", "SP"]
    rows = [("c", "u", None, None, s, "f.csv", d) for s, d in zip(states, days, strict=True)]
    got = sales.customer_history(landing_customers(spark, rows * 2)).orderBy("valid_from").collect()
    assert [(r.customer_state, r.valid_from, r.valid_to, r.is_current) for r in got] == [
        ("SP", days[0], days[2], False),
        ("RJ", days[2], days[3], False),
        ("SP", days[3], None, True),
    ]
