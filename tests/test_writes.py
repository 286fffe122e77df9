"""Writing jobs: reruns change nothing, failures keep the previous table,
replacements drop vanished partitions, merges follow arrival order.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import landing_customers, landing_orders, rows_of
from vitrine import specs
from vitrine.jobs import cycle as jobs
from vitrine.plans import cycle, ingest, products, publish, serving, upsert
from vitrine.plans.partitions import append_runs
from vitrine.sources.landing import read_landing_csv
from vitrine.sources.tables import (
    EmptyResultError,
    current_folders,
    read_table,
    register_table,
    replace_table,
    retired_folders,
    table_history,
)
from vitrine.sources.warehouse import Warehouse
from vitrine.sources.workspace import new_run_dir

CUSTOMERS = [
    ("c1", "u1", "01310", "sao paulo", "SP", "a.csv", dt.datetime(2024, 1, 1)),
    ("c2", "u2", "20000", "rio", "RJ", "a.csv", dt.datetime(2024, 1, 1)),
    ("c3", "u3", "30000", "bh", "MG", "a.csv", dt.datetime(2024, 1, 1)),
    ("c4", "u4", "40000", "x", "", "a.csv", dt.datetime(2024, 1, 1)),
    ("c5", "u5", "50000", "y", " sp ", "a.csv", dt.datetime(2024, 1, 1)),
]

ORDERS = [
    ("o1", "c1", "delivered", "2024-06-01 10:00:00"),
    ("o2", "c2", "shipped", "2024-06-20 10:00:00"),
    ("o3", "c3", "", "2024-01-01 10:00:00"),
]


def _wh(spark) -> Warehouse:
    return Warehouse(new_run_dir(spark, "test-warehouse"))


def _sorted(df):
    return sorted(rows_of(df), key=repr)


def _partitions(spark, table: str) -> list[str]:
    """Partition folders of the table's current rows."""
    [folder] = current_folders(spark, table)
    return sorted(p for p in os.listdir(folder.removeprefix("file:")) if "=" in p)


def _files(folder: str) -> dict[str, float]:
    """Every data file below a folder with its time of change."""
    found = {}
    for where, _, names in os.walk(folder.removeprefix("file:")):
        found |= {os.path.join(where, n): os.path.getmtime(os.path.join(where, n)) for n in names if n.endswith(".parquet")}
    return found


def test_ingest_rerun_and_relanding_change_nothing(spark):
    wh = _wh(spark)
    landing = landing_customers(spark, CUSTOMERS)
    path, q = wh.path(specs.CUSTOMER), wh.quarantine(specs.CUSTOMER)
    first, report = ingest.ingest_customers(landing, path, q)
    once = _sorted(first)
    again, _ = ingest.ingest_customers(landing.unionByName(landing), path, q)
    assert _sorted(again) == once
    assert report.rows_read == 5 and report.rows_written == 5
    assert ("c4", "u4", "40000", "x", "") in once and ("c5", "u5", "50000", "y", " sp ") in once
    assert _sorted(read_table(spark, specs.CUSTOMER, path)) == once


def test_failed_ingest_keeps_previous_table(spark):
    wh = _wh(spark)
    path, q = wh.path(specs.CUSTOMER), wh.quarantine(specs.CUSTOMER)
    ingest.ingest_customers(landing_customers(spark, CUSTOMERS), path, q)
    before = _sorted(read_table(spark, specs.CUSTOMER, path))
    only_bad = landing_customers(spark, [("c9", None, "1", "z", "SP")])
    with pytest.raises(EmptyResultError):
        ingest.ingest_customers(only_bad, path, q)
    assert _sorted(read_table(spark, specs.CUSTOMER, path)) == before


def test_failed_quarantine_keeps_previous_table(spark):
    wh = Warehouse(new_run_dir(spark, "test-warehouse"))
    path = wh.path(specs.CUSTOMER)
    first = landing_customers(spark, [("c1", "u1", "01310", "a", "SP")])
    ingest.ingest_customers(first, path, wh.quarantine(specs.CUSTOMER))
    second = landing_customers(spark, [("c2", "u2", "20000", "b", "RJ")])
    with pytest.raises(Exception):
        ingest.ingest_customers(second, path, "nosuchscheme://quarantine")
    assert [r.customer_id for r in ingest.read_customers(spark, path).collect()] == ["c1"]


def test_orders_are_typed_and_an_empty_status_reads_back_null(spark):
    wh = _wh(spark)
    table, report = ingest.ingest_orders(
        landing_orders(spark, ORDERS + [("o4", "c1", "created", "2024-02-30 00:00:00")]),
        wh.path(specs.ORDERS), wh.quarantine(specs.ORDERS),
    )
    got = {r.order_id: (r.order_status, r.order_purchase_timestamp) for r in table.collect()}
    assert got["o3"] == (None, dt.datetime(2024, 1, 1, 10))
    assert "o4" not in got and report.rows_quarantined == 1
    rejected = ingest.read_quarantine(spark, specs.ORDER_LANDING, wh.quarantine(specs.ORDERS))
    assert [(r.order_id, r.reasons) for r in rejected.collect()] == [("o4", ["bad_time"])]


def test_publish_replaces_snapshot_and_refuses_empty(spark):
    wh = _wh(spark)
    customers = ingest.current_customers(landing_customers(spark, CUSTOMERS))
    orders = ingest.current_orders(landing_orders(spark, ORDERS))
    first, report = publish.publish_active_customers(
        customers, orders, wh, dt.date(2024, 6, 30), 90)
    assert report.rows == 2
    folder = wh.path(specs.CLIENTES_ATIVOS)
    assert _partitions(spark, folder) == ["customer_state=RJ", "customer_state=SP"]
    # A later snapshot in which SP has no active customer drops its partition.
    second, _ = publish.publish_active_customers(customers, orders, wh, dt.date(2024, 9, 10), 90)
    assert [r.customer_id for r in second.collect()] == ["c2"]
    assert _partitions(spark, folder) == ["customer_state=RJ"]
    assert [r.customer_id for r in spark.table("clientes_domain.clientes_ativos_v1").collect()] == ["c2"]
    before = _sorted(second)
    with pytest.raises(EmptyResultError):
        publish.publish_active_customers(customers, orders, wh, dt.date(2026, 6, 1), 90)
    assert _sorted(read_table(spark, specs.CLIENTES_ATIVOS, folder)) == before
    props = {r.key: r.value for r in spark.sql(
        "SHOW TBLPROPERTIES clientes_domain.clientes_ativos_v1").collect()}
    assert props["dias_atividade"] == "90" and props["data_product"] == "clientes_ativos_v1"


def test_landing_csv_checks_header_by_name(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    good = os.path.join(folder, "good")
    os.makedirs(good)
    with open(os.path.join(good, "customers.csv"), "w") as f:
        f.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n")
        f.write("c1,u1,01310,sao paulo,SP\n")
    df = read_landing_csv(spark, good, specs.CUSTOMER_COLUMNS)
    row = df.first()
    assert row.customer_zip_code_prefix == "01310" and row.source_file.endswith("customers.csv")
    assert isinstance(row.landed_at, dt.datetime)
    swapped = os.path.join(folder, "swapped")
    os.makedirs(swapped)
    with open(os.path.join(swapped, "customers.csv"), "w") as f:
        f.write("customer_unique_id,customer_id,customer_zip_code_prefix,customer_city,customer_state\n")
        f.write("u1,c1,01310,sao paulo,SP\n")
    with pytest.raises(Exception):
        read_landing_csv(spark, swapped, specs.CUSTOMER_COLUMNS).collect()


def test_append_runs_store_a_customer_twice(spark):
    rows = [
        ("c1", "u1", "1", "a", "SP", "a.csv", dt.datetime(2024, 5, 1)),
        ("c1", "u1", "1", "a", "RJ", "b.csv", dt.datetime(2025, 5, 1)),
        ("c2", "u2", "2", "b", "SP", "b.csv", dt.datetime(2025, 6, 1)),
    ]
    got = dict(rows_of(append_runs(landing_customers(spark, rows), _wh(spark),
                                   dt.datetime(2025, 1, 1))))
    assert got == {"SP": 2, "RJ": 1}


def _upsert(spark, landing, wh, boundaries):
    return upsert.apply_batches(
        landing, specs.ORDERS, wh, ingest.order_is_bad(), ingest.ORDER_ORDER,
        ingest.type_orders, boundaries,
    )


def test_upsert_follows_arrival_order_and_any_split(spark):
    rows = [
        ("o1", "c1", "created", "2024-01-01 10:00:00", None, None, None, "2024-01-09 00:00:00",
         "a.csv", dt.datetime(2024, 1, 1)),
        ("o1", "c1", "delivered", "2024-01-01 10:00:00", None, None, None, "2024-01-09 00:00:00",
         "b.csv", dt.datetime(2024, 3, 1)),
        ("o2", "c2", "", "2024-01-02 10:00:00", None, None, None, "2024-01-09 00:00:00",
         "a.csv", dt.datetime(2024, 1, 1)),
        ("o2", "c2", "shipped", "2024-01-02 10:00:00", None, None, None, "2024-01-09 00:00:00",
         "c.csv", dt.datetime(2024, 6, 1)),
        ("o3", "c3", "created", "2024-01-03 10:00:00", None, None, None, "2024-01-09 00:00:00",
         "c.csv", dt.datetime(2024, 6, 1)),
    ]
    landing = landing_orders(spark, rows)
    expected = _sorted(ingest.current_orders(landing))
    one_go = _upsert(spark, landing, _wh(spark), [])
    split = _upsert(spark, landing, _wh(spark),
                    [dt.datetime(2024, 1, 31), dt.datetime(2024, 3, 31)])
    assert _sorted(one_go) == expected == _sorted(split)
    statuses = {r.order_id: r.order_status for r in split.collect()}
    assert statuses == {"o1": "delivered", "o2": "shipped", "o3": "created"}


def test_upsert_reapplying_changes_nothing_and_resumes(spark):
    rows = [("o1", "c1", "created", "2024-01-01 10:00:00", None, None, None,
             "2024-01-09 00:00:00", "a.csv", dt.datetime(2024, 1, 1))]
    landing = landing_orders(spark, rows)
    wh = _wh(spark)
    first = _sorted(_upsert(spark, landing, wh, []))
    assert upsert.last_applied(spark, wh, specs.ORDERS) == dt.datetime(2024, 1, 1)
    assert _sorted(_upsert(spark, landing, wh, [])) == first
    later = landing.unionByName(landing_orders(spark, [(
        "o1", "c1", "delivered", "2024-01-01 10:00:00", None, None, None,
        "2024-01-09 00:00:00", "b.csv", dt.datetime(2024, 2, 1))]))
    after = _upsert(spark, later, wh, [])
    assert [r.order_status for r in after.collect()] == ["delivered"]


def _csv(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(path)
    with open(os.path.join(path, "orders.csv"), "w") as f:
        f.write(text)
    return path


ORDER_HEADER = ",".join(specs.ORDER_COLUMNS) + "\n"


def test_order_csv_to_typed_table(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    # Made-up order rows; the second has an impossible date and is quarantined.
    path = _csv(folder, "good", ORDER_HEADER
                + "o1,c1,delivered,2024-06-01 10:00:00,,,,2024-06-09 00:00:00\n"
                + "o2,c1,created,2024-02-30 10:00:00,,,,2024-03-09 00:00:00\n")
    wh = _wh(spark)
    table, report = ingest.ingest_orders(
        read_landing_csv(spark, path, specs.ORDER_COLUMNS),
        wh.path(specs.ORDERS), wh.quarantine(specs.ORDERS))
    row = table.first()
    assert (row.order_id, row.order_purchase_timestamp) == ("o1", dt.datetime(2024, 6, 1, 10))
    assert report.rows_quarantined == 1 and table.count() == 1
    before = _sorted(table)
    header_only = _csv(folder, "header_only", ORDER_HEADER)
    with pytest.raises(EmptyResultError):
        ingest.ingest_orders(read_landing_csv(spark, header_only, specs.ORDER_COLUMNS),
                             wh.path(specs.ORDERS), wh.quarantine(specs.ORDERS))
    short = _csv(folder, "short", ORDER_HEADER + "o3,c1,delivered\n")
    with pytest.raises(Exception):
        ingest.ingest_orders(read_landing_csv(spark, short, specs.ORDER_COLUMNS),
                             wh.path(specs.ORDERS), wh.quarantine(specs.ORDERS))
    assert _sorted(read_table(spark, specs.ORDERS, wh.path(specs.ORDERS))) == before


def test_a_small_merge_leaves_earlier_files_and_repeats_no_bad_row(spark):
    def order(key, day, landed, buyer="c1"):
        return (key, buyer, "created", f"2024-01-{day:02d} 10:00:00", None, None, None,
                "2024-01-09 00:00:00", "a.csv", dt.datetime(2024, landed, 1))

    first = [order(f"o{i}", i, 1) for i in range(1, 9)] + [order("bad", 1, 1, buyer=None)]
    wh = _wh(spark)
    _upsert(spark, landing_orders(spark, first), wh, [])
    before = _files(wh.root)
    landing = landing_orders(spark, first + [order("o1", 20, 2)])
    table = _upsert(spark, landing, wh, [])
    after = _files(wh.root)
    assert {f: t for f, t in after.items() if f in before} == before
    assert {r.order_id: r.order_purchase_timestamp.day for r in table.collect()}["o1"] == 20
    _upsert(spark, landing, wh, [])
    rejected = ingest.read_quarantine(spark, specs.ORDER_LANDING, wh.quarantine(specs.ORDERS))
    assert [r.order_id for r in rejected.collect()] == ["bad"]


def test_many_merges_are_folded_without_changing_the_table(spark, monkeypatch):
    monkeypatch.setattr(upsert, "MOST_PARTS", 2)
    rows = [(f"o{i % 3}", "c1", "created", f"2024-01-0{i} 10:00:00", None, None, None, "2024-01-09 00:00:00",
             "a.csv", dt.datetime(2024, i, 1)) for i in range(1, 6)]
    landing, wh = landing_orders(spark, rows), _wh(spark)
    table = _upsert(spark, landing, wh, [dt.datetime(2024, i, 2) for i in range(1, 6)])
    assert len(current_folders(spark, wh.path(upsert.changes_of(specs.ORDERS)))) <= 2
    assert _sorted(table) == _sorted(ingest.current_orders(landing))
    assert upsert.last_applied(spark, wh, specs.ORDERS) == dt.datetime(2024, 5, 1)


def test_a_failing_write_leaves_the_old_table_to_every_reader(spark):
    wh, spec = _wh(spark), specs.CUSTOMER
    path = wh.path(spec)
    old = ingest.current_customers(landing_customers(spark, CUSTOMERS[:2]))
    held = replace_table(old, spec, path)
    register_table(spark, spec, path, wh.database_location(spec))
    want = _sorted(held)
    breaks = F.when(F.col("customer_id") == "c3", F.raise_error(F.lit("disk lost"))).otherwise(F.col("customer_city"))
    new = ingest.current_customers(landing_customers(spark, CUSTOMERS)).withColumn("customer_city", breaks.cast("string"))
    with pytest.raises(Exception, match="disk lost"):
        replace_table(new, spec, path)
    assert _sorted(read_table(spark, spec, path)) == want == _sorted(spark.table(spec.qualified_name))
    # The next good write switches both, and rows read before it stay readable.
    replace_table(ingest.current_customers(landing_customers(spark, CUSTOMERS)), spec, path)
    register_table(spark, spec, path, wh.database_location(spec))
    assert read_table(spark, spec, path).count() == 5 == spark.table(spec.qualified_name).count()
    assert _sorted(held) == want and len(retired_folders(spark, path)) == 1


def test_ingest_counts_are_kept_with_the_table(spark):
    wh = _wh(spark)
    rows = [*CUSTOMERS, CUSTOMERS[0], ("c9", None, "1", "z", "SP", "a.csv", dt.datetime(2024, 1, 1))]
    ingest.ingest_customers(landing_customers(spark, rows), wh.path(specs.CUSTOMER), wh.quarantine(specs.CUSTOMER))
    [run] = table_history(spark, wh.path(specs.CUSTOMER)).collect()
    assert run.counts == {"rows_read": 7, "rows_quarantined": 1, "duplicates_removed": 1, "rows_written": 5}


# Made-up values that a CSV dialect could alter.
AWKWARD = ["plain", "", None, " outer ", "a,b", 'say "hi"', '"', '""', "back\\", '\\"', "line\nbreak", "cr\r\nlf",
           "\ttab\t", "São João", "007", "NULL", "#x", "'", "\\N"]


def test_every_text_survives_the_landing_files(spark):
    folder = f"{tempfile.mkdtemp(prefix='landing-')}/customers"
    rows = [(f"c{i}", v, v, "x", v) for i, v in enumerate(AWKWARD)]
    with_header = [specs.CUSTOMER_COLUMNS, *rows]

    def field(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'

    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w", newline="", encoding="utf-8") as f:
        f.write("".join(",".join(map(field, r)) + "\n" for r in with_header))
    got = read_landing_csv(spark, folder, specs.CUSTOMER_COLUMNS).select(*specs.CUSTOMER_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(rows)


def _land(spark, folder, customers, orders):
    """Both landings as CSV files, each row in a file of its own; texts here need no quotes."""
    for name, df, columns in (("customers", customers, specs.CUSTOMER_COLUMNS), ("orders", orders, specs.ORDER_COLUMNS)):
        df.select(*columns).repartition(3).write.option("header", True).csv(f"{folder}/{name}")


def test_publish_from_csv_equals_the_product_and_fails_before_replacing(spark):
    customers, orders = landing_customers(spark, CUSTOMERS[:3]), landing_orders(spark, ORDERS[:2])
    folder, wh = new_run_dir(spark, "test-csv"), new_run_dir(spark, "test-warehouse")
    _land(spark, folder, customers, orders)
    as_of = dt.date(2024, 6, 30)
    got = jobs.publish_from_csv(spark, folder, wh, as_of)
    want = products.active_customers(ingest.current_customers(customers), ingest.current_orders(orders), as_of)
    assert _sorted(got) == _sorted(want) and got.count() == 2
    # An orders file without one of its columns: the customers file is good, yet nothing changes.
    broken = new_run_dir(spark, "test-csv")
    _land(spark, broken, landing_customers(spark, CUSTOMERS[:1]), orders)
    orders.select(*specs.ORDER_COLUMNS[:-1]).coalesce(1).write.mode("append").option("header", True).csv(f"{broken}/orders")
    with pytest.raises(Exception):
        jobs.publish_from_csv(spark, broken, wh, as_of)
    assert read_table(spark, specs.CUSTOMER, Warehouse(wh).path(specs.CUSTOMER)).count() == 3


def test_a_stopped_backfill_resumes_and_a_repeat_adds_no_date(spark, monkeypatch):
    customers = landing_customers(spark, CUSTOMERS[:3])
    orders = landing_orders(spark, [
        (f"o{i}", f"c{i}", "created", f"2024-06-0{i} 10:00:00", None, None, None, "2024-06-30 00:00:00",
         "a.csv", dt.datetime(2024, 6, i, 5)) for i in range(1, 4)])
    wh, ran = _wh(spark), []
    whole_cycle = cycle.run_cycle

    def counted(*args):
        ran.append(args[3].day)
        if len(ran) == 3:
            raise RuntimeError("stopped")
        return whole_cycle(*args, with_checks=False)

    monkeypatch.setattr(cycle, "run_cycle", counted)
    first, last = dt.date(2024, 6, 1), dt.date(2024, 6, 3)
    with pytest.raises(RuntimeError):
        cycle.backfill(customers, orders, wh, first, last, 90)
    log = cycle.backfill(customers, orders, wh, first, last, 90)
    assert ran == [1, 2, 3, 3]
    want = [(first, 1), (dt.date(2024, 6, 2), 2), (last, 3)]
    assert sorted((r.data_referencia, r.active_customers) for r in log.collect()) == want
    table = wh.path(specs.CLIENTES_ATIVOS)
    before = _sorted(read_table(spark, specs.CLIENTES_ATIVOS, table))
    again = cycle.backfill(customers, orders, wh, first, last, 90)
    assert ran[4:] == [1, 2, 3]
    assert sorted((r.data_referencia, r.active_customers) for r in again.collect()) == want
    assert _sorted(read_table(spark, specs.CLIENTES_ATIVOS, table)) == before


def test_later_dates_of_a_backfill_ingest_only_what_landed_since(spark):
    def at(day):
        return dt.datetime(2024, 6, day, 5)

    def order(key, buyer, status, time, day):
        return (key, buyer, status, time, None, None, None, "2024-06-30 00:00:00", "a.csv", at(day))

    # Made-up rows: keys that land again, good after bad and bad after good, and new ones.
    customers = landing_customers(spark, [
        ("c1", "u1", "1", "a", "SP", "a.csv", at(1)), ("c2", "u2", "2", "b", "", "a.csv", at(1)),
        ("c1", "u1", "1", "a", "RJ", "b.csv", at(2)), ("c2", "u2", "2", "b", None, "b.csv", at(2)),
        ("c3", "u3", "3", "c", "MG", "c.csv", at(2)), ("c3", "u3", "3", "c", "MG", "c.csv", at(2)),
    ])
    orders = landing_orders(spark, [
        order("o1", "c1", "created", "2024-05-01 10:00:00", 1), order("o2", "c2", "", "2024-02-30 10:00:00", 1),
        order("o1", "c1", "shipped", "2024-05-02 10:00:00", 2), order("o2", "c2", "", "2024-05-03 10:00:00", 2),
        order("o1", None, "delivered", "2024-05-02 10:00:00", 2), order("o3", "c3", None, "2024-05-04 10:00:00", 2),
    ])
    wh, alone, days = _wh(spark), _wh(spark), [dt.date(2024, 6, 1), dt.date(2024, 6, 2)]
    log = {r.data_referencia: tuple(r) for r in cycle.backfill(customers, orders, wh, *days).collect()}
    assert log[days[1]] == tuple(cycle.run_cycle(customers, orders, alone, days[1]).first())
    for spec in (specs.CUSTOMER, specs.ORDERS, specs.CLIENTES_ATIVOS, specs.CLIENTES_POR_ESTADO, specs.RUN_CHECKS):
        assert _sorted(read_table(spark, spec, wh.path(spec))) == _sorted(read_table(spark, spec, alone.path(spec)))
    for spec in (specs.CUSTOMER, specs.ORDERS):
        counts = [table_history(spark, w.path(spec)).orderBy(F.desc("number")).first().counts for w in (wh, alone)]
        assert counts[0] == counts[1]
        landing = specs.LANDING_OF[spec.name]
        rejected = [ingest.read_quarantine(spark, landing, w.quarantine(spec)) for w in (wh, alone)]
        assert _sorted(rejected[0]) == _sorted(rejected[1])
        # One part per date, each with the rows that this date rejected.
        assert len(current_folders(spark, wh.quarantine(spec))) == len(days)
    checks = cycle.read_checks(spark, wh).where("check_name = 'check_row_count'").collect()
    assert [r.passed for r in checks] == [True, True]


def test_prepared_answers_equal_the_endpoint_and_are_read_alone(spark, small_dir):
    folder = new_run_dir(spark, "test-warehouse")
    answers = jobs.prepare_active_answers(spark, small_dir, folder)
    active = read_table(spark, specs.CLIENTES_ATIVOS, Warehouse(folder).path(specs.CLIENTES_ATIVOS))
    rows = answers.cache().collect()
    published = active.cache()
    for estado in [None, *specs.STATE_CODES]:
        mine = sorted((r for r in rows if r.estado == estado), key=lambda r: r.position)
        assert [r.position for r in mine] == list(range(1, len(mine) + 1))
        assert [tuple(r)[2:] for r in mine] == rows_of(serving.serve_active(published, estado))
    answers.unpersist(), published.unpersist()
    for estado, condition in (("SP", "(estado#"), (None, "isnull(estado#")):
        plan = serving.read_answer(answers, estado)._jdf.queryExecution().toString()
        assert any("PartitionFilters: [" in line and condition in line for line in plan.split("\n"))
    # Each task keeps the head of each state before anything is shuffled.
    plan = serving.active_answers(active)._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_register_product_tables_from_registry(spark, small_dir):
    folder = new_run_dir(spark, "test-warehouse")
    rows = {r.table_name: r for r in jobs.register_product_tables(spark, small_dir, folder).collect()}
    registry = {r.table_name: r for r in spark.read.parquet(
        f"{small_dir}/product_registry.parquet").collect()}
    listed = {t for t, r in registry.items() if r.kind in ("product", "internal")}
    assert set(rows) == listed == {t for t, r in rows.items() if r.registered} and len(listed) == 8
    for t in listed:
        assert rows[t].properties["product_owner"] == registry[t].owner
        table = spark.table(f"{rows[t].database}.{t}")
        assert table.count() > 0
        assert registry[t].partition_key is None or registry[t].partition_key in table.columns
    # Registering again writes nothing.
    files = _files(folder)
    jobs.register_product_tables(spark, small_dir, folder)
    assert _files(folder) == files


def test_source_without_a_declared_column_fails_by_name(spark):
    from vitrine.sources.landing import MissingColumnsError, Sources

    folder = new_run_dir(spark, "test-sources")
    landing_customers(spark, CUSTOMERS).drop("customer_state").write.parquet(
        f"{folder}/customer_landing.parquet")
    with pytest.raises(MissingColumnsError, match="customer_state"):
        Sources(spark, folder).customer_landing()
