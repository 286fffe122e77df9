"""The scheduled cycle: ingest both landings, publish both products, run the checks.

The date is taken once per run and passed to every step. Both landings are read
whole before either table is switched to its new rows, so a failing ingest
changes nothing; a failed publish leaves that product's previous snapshot.
Products are built from the written tables, so their filters reach the Parquet
scans. Rerunning with the same inputs leaves the same tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vitrine import specs
from vitrine.operators.dedupe import first_per_key
from vitrine.plans import ingest, publish, quality
from vitrine.plans.history import landed_by
from vitrine.sources.tables import append_table, last_commit, read_table, register_table, replace_table
from vitrine.sources.warehouse import Warehouse
from vitrine.sources.workspace import path_exists

#: Landings up to this time of the day belong to a day's publication.
PUBLISH_TIME = _dt.time(6)


def today_utc() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


def all_checks(
    landed_customers: DataFrame,
    landed_orders: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    by_state: DataFrame,
    active: DataFrame,
    as_of: _dt.date,
    days: int,
) -> dict[str, DataFrame]:
    """Every data check of a cycle, keyed by check name; the landings come as their figures."""
    return {
        "check_row_count": quality.reconciled(landed_customers, customers, landed_orders, orders),
        "check_unique": quality.unique(
            {
                "ingest_customers": (customers, "customer_id"),
                "ingest_orders": (orders, "order_id"),
                "customers_by_state": (by_state, "customer_state"),
                "active_customers": (active, "customer_id"),
            }
        ),
        "check_total": quality.total(by_state, customers),
        "check_populated": quality.populated(
            {
                "ingest_customers": customers,
                "customers_by_state": by_state,
                "active_customers": active,
            }
        ),
        "check_window": quality.window(active, days),
        "check_references": quality.references(active, customers),
        "check_last_purchase": quality.last_purchase(active, orders),
        "check_active_count": quality.active_count(active, customers, orders, as_of, days),
        "check_contract": quality.contract(by_state, active, days),
    }


def _rows(landing: DataFrame | ingest.Arrivals) -> DataFrame:
    return landing.new if isinstance(landing, ingest.Arrivals) else landing


def ingest_both(
    customer_landing: DataFrame | ingest.Arrivals,
    order_landing: DataFrame | ingest.Arrivals,
    warehouse: Warehouse,
) -> tuple[ingest.StagedIngest, ingest.StagedIngest]:
    """Replace the customer and orders tables together; return what was written.

    Both landings are read to their end first. An unreadable file, a missing column
    or a landing without good rows therefore leaves both tables as they were.
    """

    def staged_from(landing, spec, stage_all, stage_new) -> ingest.StagedIngest:
        paths = warehouse.path(spec), warehouse.quarantine(spec)
        if isinstance(landing, ingest.Arrivals):
            return stage_new(landing, *paths) if landing.held else stage_all(landing.new, *paths)
        return stage_all(landing, *paths)

    customers = staged_from(customer_landing, specs.CUSTOMER, ingest.stage_customers, ingest.stage_new_customers)
    orders = staged_from(order_landing, specs.ORDERS, ingest.stage_orders, ingest.stage_new_orders)
    spark = _rows(customer_landing).sparkSession
    for staged in (customers, orders):
        staged.commit(spark)
        spec = staged.table.spec
        register_table(spark, spec, warehouse.path(spec), warehouse.database_location(spec))
    return customers, orders


def publish_from_landing(
    customer_landing: DataFrame,
    order_landing: DataFrame,
    warehouse: Warehouse,
    as_of: _dt.date = specs.DEFAULT_AS_OF,
    days: int = specs.DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Ingest both landings, publish the active-customer product and return it."""
    spark = customer_landing.sparkSession
    customers, orders = ingest_both(customer_landing, order_landing, warehouse)
    table, _ = publish.publish_active_customers(
        customers.table.rows(spark), orders.table.rows(spark), warehouse, as_of, days
    )
    return table


def run_cycle(
    customer_landing: DataFrame | ingest.Arrivals,
    order_landing: DataFrame | ingest.Arrivals,
    warehouse: Warehouse,
    as_of: _dt.date | None = None,
    days: int = specs.DEFAULT_WINDOW_DAYS,
    with_checks: bool = True,
) -> DataFrame:
    """Run one cycle and return its metrics as a one-row DataFrame."""
    spark: SparkSession = _rows(customer_landing).sparkSession
    as_of = as_of or today_utc()
    c_ingest, o_ingest = ingest_both(customer_landing, order_landing, warehouse)
    customers, orders = c_ingest.table.rows(spark), o_ingest.table.rows(spark)
    by_state, s_report = publish.publish_customers_by_state(customers, warehouse, as_of)
    active, a_report = publish.publish_active_customers(customers, orders, warehouse, as_of, days)
    if with_checks:
        landed = [
            landing.figures if isinstance(landing, ingest.Arrivals) else figures(landing)
            for landing, figures in (
                (customer_landing, quality.customer_figures), (order_landing, quality.order_figures)
            )
        ]
        checks = quality.run_checks(all_checks(*landed, customers, orders, by_state, active, as_of, days))
        replace_table(
            checks.withColumn("data_referencia", F.lit(as_of)), specs.RUN_CHECKS, warehouse.path(specs.RUN_CHECKS)
        )
    row = (
        as_of,
        days,
        c_ingest.report.rows_written,
        o_ingest.report.rows_written,
        s_report.rows,
        s_report.total_clientes,
        a_report.rows,
    )
    return spark.createDataFrame([row], specs.RUN_METRICS)


def read_checks(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The check results of the last cycle."""
    return read_table(spark, specs.RUN_CHECKS, warehouse.path(specs.RUN_CHECKS))


def _backfill_entries(spark: SparkSession, path: str) -> list:
    """The backfill log, oldest entry first: one short row per date and run."""
    if not path_exists(spark, path):
        return []
    return read_table(spark, specs.BACKFILL_LOG, path).orderBy("number").collect()


def _arrivals(
    landing: DataFrame,
    until: _dt.datetime,
    figures: Callable[..., DataFrame],
    since: _dt.datetime | None = None,
    before: ingest.Arrivals | None = None,
    held: Row | None = None,
) -> ingest.Arrivals:
    """What had landed by ``until``, given the arrivals ``before`` up to ``since`` and the commit that holds them."""
    spark, landed = landing.sparkSession, landed_by(landing, until)
    if before is None:
        return ingest.Arrivals(landed, _kept(spark, figures(landed).first()))
    # Later steps read the few new rows several times, and join by their true size.
    new = landed.where(F.col("landed_at") > F.lit(since).cast("timestamp_ntz")).persist()
    new.count()
    added, known = figures(new, landed_by(landing, since)).first(), before.figures.first()
    return ingest.Arrivals(new, _kept(spark, [a + b for a, b in zip(known, added, strict=True)]), held)


def _kept(spark: SparkSession, figures: Iterable[int]) -> DataFrame:
    """Figures of a landing as a DataFrame that computes nothing anew."""
    return spark.createDataFrame([tuple(figures)], "landed_rows bigint, bad_rows bigint, good_keys bigint")


def backfill(
    customer_landing: DataFrame,
    order_landing: DataFrame,
    warehouse: Warehouse,
    first: _dt.date,
    last: _dt.date,
    days: int = specs.DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Run the cycle for every date from ``first`` to ``last``, in one warehouse.

    Each date sees only what had landed by its publish time. The first one reads all
    of that; each later one adds what landed since to the tables of the date before,
    which gives the same rows. A date is logged once
    its cycle is complete, so a stopped backfill, started again with the same dates
    and window, goes on at the first unfinished date; one that was complete runs
    anew. Returns the log: one row per date with that run's metrics. The tables
    hold what the last date's run wrote.
    """
    spark, path = customer_landing.sparkSession, warehouse.path(specs.BACKFILL_LOG)
    log = _backfill_entries(spark, path)
    newest = log[-1] if log else None
    date = first
    if newest and (newest.first_date, newest.last_date, newest.window_days) == (first, last, days) and newest.data_referencia < last:
        date = newest.data_referencia + _dt.timedelta(days=1)
    number = newest.number if newest else 0
    sources = (
        (customer_landing, quality.customer_figures, specs.CUSTOMER),
        (order_landing, quality.order_figures, specs.ORDERS),
    )
    since, arrived = None, [None, None]
    while date <= last:
        publish_time = _dt.datetime.combine(date, PUBLISH_TIME)
        arrived = [
            _arrivals(
                landing, publish_time, figures, since, before, last_commit(spark, warehouse.path(spec)) if before else None
            )
            for (landing, figures, spec), before in zip(sources, arrived, strict=True)
        ]
        try:
            metrics = run_cycle(*arrived, warehouse, date, days)
        finally:
            for landing in arrived:
                landing.new.unpersist()
        since = publish_time
        number += 1
        entry = metrics.withColumns(
            {"number": F.lit(number).cast("bigint"), "first_date": F.lit(first), "last_date": F.lit(last)}
        )
        append_table(entry.coalesce(1), specs.BACKFILL_LOG, path)
        date += _dt.timedelta(days=1)
    mine = (F.col("first_date") == F.lit(first)) & (F.col("last_date") == F.lit(last)) & (F.col("window_days") == days)
    newest_of_date = first_per_key(
        read_table(spark, specs.BACKFILL_LOG, path).where(mine), ["data_referencia"], [("number", "desc")]
    )
    return newest_of_date.select(*specs.RUN_METRICS.names)
