"""Standard addresses, rescued orders and sales facts on small inputs worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.helpers import landing_customers, landing_orders
from vitrine import specs
from vitrine.plans import addresses, cycle, erasure, ingest, replay, sales, upsert
from vitrine.sources.tables import current_folders, last_commit, read_folder, read_registered, read_table, stage
from vitrine.sources.warehouse import Warehouse
from vitrine.sources.workspace import new_run_dir


def test_addresses_take_the_usual_spelling_and_the_state_of_their_zip(spark):
    rows = [
        ("c1", "u1", " 1310 ", "São  Paulo", "sp "),
        ("c2", "u2", "01310", "SAO PAULO", "??"),
        ("c3", "u3", "01310", "são paulo", "SP"),
        ("c4", "u4", "1310-000", "\t", ""),
        ("c5", "u5", None, None, "xx"),
        ("c6", "u6", "01310", "sao paulo do sul", "RJ"),
    ]
    customers = ingest.current_customers(landing_customers(spark, rows))
    once = addresses.standard_addresses(customers)
    got = {tuple(r) for r in once.collect()}
    assert got == {
        ("c1", "u1", "01310", "são paulo", "SP"),
        ("c2", "u2", "01310", "são paulo", "SP"),
        ("c3", "u3", "01310", "são paulo", "SP"),
        ("c4", "u4", None, None, None),
        ("c5", "u5", None, None, None),
        ("c6", "u6", "01310", "sao paulo do sul", "RJ"),
    }
    assert {tuple(r) for r in addresses.standard_addresses(once).collect()} == got


def _merged(spark, rows, warehouse):
    return upsert.apply_batches(
        landing_orders(spark, rows), specs.ORDERS, warehouse, ingest.order_is_bad(), ingest.ORDER_ORDER,
        ingest.type_orders, [], ingest.order_reasons(),
    )


def _order(order_id, purchase, landed, estimated="2024-12-31 00:00:00", customer="c1"):
    return (order_id, customer, "shipped", purchase, None, None, None, estimated, "f.csv", dt.datetime(2024, 7, landed))


def test_replay_merges_what_can_be_read_and_keeps_the_rest(spark):
    warehouse = Warehouse(new_run_dir(spark, "replay"))
    before = _merged(
        spark,
        [
            _order("newer", "2024-01-01 00:00:00", 1),
            _order("newer", " 2024-1-2 3:04:05", 2),
            _order("older", "3/2/2024 10:00:00", 1),
            _order("older", "2024-01-01 00:00:00", 2),
            _order("iso", "2024-03-01T10:00:00Z", 1, "N/A"),
            _order("no day", "2025-02-30 10:00:00", 1),
            _order("half", "2024-03-01T10:00:00Z", 1, "soon"),
            _order("nobody", "2024-03-01T10:00:00Z", 1, customer=None),
        ],
        warehouse,
    )
    assert before.count() == 2
    for _ in range(2):
        orders = replay.replay_quarantined_orders(spark, warehouse)
        got = {r.order_id: (r.order_purchase_timestamp, r.order_estimated_delivery_date) for r in orders.collect()}
        assert got == {
            "newer": (dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 12, 31)),
            "older": (dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 31)),
            "iso": (dt.datetime(2024, 3, 1, 10), None),
        }
        left = read_table(spark, specs.quarantine_of(specs.ORDER_LANDING), warehouse.quarantine(specs.ORDERS))
        assert {r.order_id for r in left.collect()} == {"no day", "half", "nobody"}
        log = read_table(spark, specs.ORDER_REPAIRS, warehouse.path(specs.ORDER_REPAIRS)).collect()
        assert sorted((r.order_id, r.landed_text, r.repaired) for r in log if r.order_id != "iso") == [
            ("newer", " 2024-1-2 3:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)),
            ("older", "3/2/2024 10:00:00", dt.datetime(2024, 2, 3, 10)),
        ]
        assert {(r.column_name, r.landed_text) for r in log if r.order_id == "iso"} == {
            ("order_purchase_timestamp", "2024-03-01T10:00:00Z"),
            ("order_estimated_delivery_date", "N/A"),
        }


def test_facts_hold_the_address_at_the_time_of_purchase(spark):
    landing = landing_customers(
        spark, [("c", "u", None, city, "SP", "f.csv", dt.datetime(2024, m, 1)) for city, m in (("a", 2), ("b", 4))]
    )
    orders = landing_orders(
        spark,
        [
            ("early", "c", "x", "2024-01-01 00:00:00"),
            ("first", "c", "x", "2024-03-31 23:59:59"),
            ("second", "c", "x", "2024-04-01 00:00:00"),
            ("timeless", "c", "x", None),
            ("stranger", "nobody", "x", "2024-04-01 00:00:00"),
        ],
    )
    keys = ["early", "first", "second", "timeless", "stranger", "unknown order"]
    items = spark.createDataFrame([(k, n, "p", Decimal(1), None) for k in keys for n in (1, 2)], specs.ORDER_ITEMS.schema)
    facts = sales.sales_facts(items, ingest.current_orders(orders), sales.customer_history(landing))
    assert facts.columns == specs.SALES_FACTS.columns
    assert sorted((r.order_id, r.item_number, r.customer_city) for r in facts.collect()) == sorted(
        (k, n, city)
        for k, city in {"early": "a", "first": "a", "second": "b", "timeless": "b", "stranger": None}.items()
        for n in (1, 2)
    )


def test_inactive_persons_leave_no_trace(spark):
    """Made-up customers: ana has been silent for three years, bo and cy came back in one way each."""
    warehouse = Warehouse(new_run_dir(spark, "erasure"))
    old, new = dt.datetime(2022, 12, 1), dt.datetime(2024, 1, 1)
    customers = landing_customers(
        spark,
        [
            ("a1", "ana", None, "x", "SP", "f.csv", old),
            ("a2", "ana", None, "x", "RJ", "f.csv", old),
            ("a2", None, None, "x", "RJ", "f.csv", old),
            ("b1", "bo", None, "x", "SP", "f.csv", old),
            ("b2", "bo", None, "x", None, "f.csv", old),
            ("b2", "bo", None, "x", "SP", "f.csv", new),
            ("c1", "cy", None, "x", "SP", "f.csv", old),
        ],
    )
    orders = landing_orders(
        spark,
        [
            ("o1", "a1", "delivered", "2023-12-31 23:59:59"),
            ("o2", "c1", "canceled", "2024-01-01 00:00:00"),
            ("o3", "a2", "delivered", "soon"),
        ],
    )
    copies = [
        stage(rows, spec, warehouse.path(spec)).commit(spark)
        for rows, spec in ((customers, specs.CUSTOMER_LANDING), (orders, specs.ORDER_LANDING))
    ]
    cycle.publish_from_landing(*copies, warehouse, dt.date(2025, 12, 31), 3000)

    for changed in ({"customer_landing": 3, "customer": 2, "orders": 1}, {"customer_landing": 0, "customer": 0, "orders": 0}):
        kept = erasure.erase_inactive_persons(spark, warehouse, dt.date(2025, 12, 31))
        assert {r.customer_id for r in kept.collect()} == {"b1", "b2", "c1"}
        for spec, path in erasure.personal_tables(warehouse):
            if last_commit(spark, path):
                assert read_table(spark, spec, path).where("customer_id IN ('a1', 'a2')").isEmpty(), spec.name
        report = read_folder(spark, specs.ERASURES, current_folders(spark, warehouse.path(specs.ERASURES))[-1])
        counts = {r.table_name: r.changed_rows for r in report.collect()}
        assert changed.items() <= counts.items()

    assert read_registered(spark, specs.CUSTOMER).count() == 3
    stored = read_table(spark, specs.ORDERS, warehouse.path(specs.ORDERS))
    assert {r.order_id: r.customer_id for r in stored.collect()} == {"o1": "erased-o1", "o2": "c1"}
    again = ingest.current_customers(read_table(spark, specs.CUSTOMER_LANDING, warehouse.path(specs.CUSTOMER_LANDING)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, kept.collect()))
