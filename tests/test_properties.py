"""Core operators equal brute-force references on generated rows.

Rows are generated with few distinct values so keys repeat, order values tie
and nulls appear in every column.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from vitrine.operators.dedupe import first_per_key

SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("t", T.TimestampNTZType()),
        T.StructField("a", T.StringType()),
        T.StructField("b", T.StringType()),
    ]
)
ORDER = [("t", "desc"), ("a", "asc"), ("b", "asc")]

keys = st.sampled_from(["k1", "k2", "k3", None])
times = st.sampled_from([dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), None])
texts = st.sampled_from(["", "a", "B", "b", "é", None])
rows = st.lists(st.tuples(keys, times, texts, texts), min_size=1, max_size=25)


def brute_force(data: list[tuple]) -> set[tuple]:
    def rank(r):
        _, t, a, b = r
        return (
            t is None, -(t.timestamp() if t else 0),
            a is None, (a or "").encode(),
            b is None, (b or "").encode(),
        )

    best: dict = {}
    for r in data:
        if r[0] not in best or rank(r) < rank(best[r[0]]):
            best[r[0]] = r
    return set(best.values())


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_first_per_key_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = {tuple(r) for r in first_per_key(df, ["k"], ORDER).collect()}
    assert got == brute_force(data)


CUSTOMERS_SCHEMA = "customer_id string, customer_state string"
ORDERS_SCHEMA = "customer_id string, order_purchase_timestamp timestamp_ntz"
START, END, WINDOW = dt.date(2025, 1, 1), dt.date(2025, 1, 20), 3

purchases = st.lists(
    st.tuples(
        st.sampled_from(["c1", "c2", "c3", "c4", "ghost"]),
        st.integers(min_value=-8, max_value=25),
        st.integers(min_value=0, max_value=23),
    ),
    max_size=30,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=purchases)
def test_daily_active_counts_matches_brute_force(spark, data):
    from vitrine.plans.history import daily_active_counts

    customers = spark.createDataFrame(
        [("c1", "SP"), ("c2", "SP"), ("c3", "RJ"), ("c4", " sp ")], CUSTOMERS_SCHEMA
    )
    state = {"c1": "SP", "c2": "SP", "c3": "RJ", "c4": " sp "}
    rows = [
        (c, dt.datetime.combine(START + dt.timedelta(days=d), dt.time(h))) for c, d, h in data
    ]
    orders = spark.createDataFrame(rows, ORDERS_SCHEMA)
    got = {
        (r.snapshot_date, r.customer_state): r.active
        for r in daily_active_counts(customers, orders, START, END, WINDOW).collect()
    }
    want: dict = {}
    day = START
    while day <= END:
        for c, s in state.items():
            if any(
                cid == c and day - dt.timedelta(days=WINDOW) <= ts.date() <= day
                for cid, ts in rows
            ):
                want[(day, s)] = want.get((day, s), 0) + 1
        day += dt.timedelta(days=1)
    assert got == want


LANDINGS = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
landed_customers = st.lists(
    st.tuples(
        st.sampled_from(["c1", "c2", "c3"]),
        st.sampled_from(["u1", "u2", None]),
        st.sampled_from(["SP", "RJ", " sp ", ""]),
        st.sampled_from(LANDINGS),
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=landed_customers, cuts=st.sets(st.sampled_from(LANDINGS[:-1])))
def test_merging_any_split_equals_ingest(spark, data, cuts):
    from vitrine import specs
    from vitrine.plans import ingest, upsert
    from vitrine.sources.warehouse import Warehouse
    from vitrine.sources.workspace import new_run_dir

    rows = [(c, u, "01310", "x", s, "f.csv", t) for c, u, s, t in data]
    landing = spark.createDataFrame(rows, specs.CUSTOMER_LANDING.schema)
    if landing.where(~ingest.customer_is_bad()).isEmpty():
        return
    merged = upsert.apply_batches(
        landing, specs.CUSTOMER, Warehouse(new_run_dir(spark, "test-merge")),
        ingest.customer_is_bad(), ingest.CUSTOMER_ORDER,
        lambda r: r.select(*specs.CUSTOMER.columns), sorted(cuts),
    )
    want = {tuple(r) for r in ingest.current_customers(landing).collect()}
    assert {tuple(r) for r in merged.collect()} == want
