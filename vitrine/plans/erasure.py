"""Erasing persons who have been inactive for longer than their data may be kept.

Rows about a customer are deleted from landings, quarantines, the customer table and
the products. Orders stay for the sales figures, but nothing in them leads to the
person any more. All tables are rewritten and searched for erased ids before the
first of them changes, so a run that fails leaves everything as it was.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import specs
from vitrine.functions.times import days_between
from vitrine.plans.upsert import changes_of
from vitrine.sources.tables import last_commit, read_table, register_table, stage
from vitrine.sources.warehouse import Warehouse

#: Columns that lead from an order to its buyer.
BUYER_COLUMNS = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")


def personal_tables(warehouse: Warehouse) -> list[tuple[specs.TableSpec, str]]:
    """Every table that may hold a customer id, with its place."""
    found = [
        (spec, warehouse.path(spec))
        for spec in (
            specs.CUSTOMER_LANDING, specs.ORDER_LANDING, specs.CUSTOMER, specs.ORDERS, specs.CLIENTES_ATIVOS,
            specs.ACTIVE_ANSWERS, specs.PEDIDOS_ATRASADOS, specs.SALES_FACTS, changes_of(specs.CUSTOMER),
            changes_of(specs.ORDERS),
        )
    ]
    for spec in (specs.CUSTOMER, specs.ORDERS):
        found.append((specs.quarantine_of(specs.LANDING_OF[spec.name]), warehouse.quarantine(spec)))
    return found


def customers_to_erase(
    landing: DataFrame, customers: DataFrame, orders: DataFrame, as_of: _dt.date, keep_days: int
) -> DataFrame:
    """``customer_id`` of every customer whose person was last active over ``keep_days`` days before ``as_of``.

    A person is one ``customer_unique_id`` with all its customers. Landing again and
    purchasing count as activity. A customer of whom no landed row is left belongs to an
    erasure that stopped halfway, and goes too.
    """
    seen = landing.groupBy("customer_id").agg(F.max("landed_at").alias("at"))
    bought = orders.groupBy("customer_id").agg(F.max("order_purchase_timestamp").alias("at"))
    latest = seen.union(bought).groupBy("customer_id").agg(F.max("at").alias("at"))
    known = customers.select("customer_id", F.col("customer_unique_id").alias("person"))
    last = known.join(latest.withColumn("traced", F.lit(True)), "customer_id", "left").groupBy("person").agg(
        F.max("at").alias("at"), F.max("traced").alias("traced")
    )
    gone = (days_between(as_of, "at") > keep_days) | F.col("traced").isNull()
    return known.join(last.where(gone), "person", "left_semi").select("customer_id")


def without_customers(rows: DataFrame, spec: specs.TableSpec, erased: DataFrame) -> DataFrame:
    """``rows`` without the erased customers; orders stay, each with a buyer of its own whom nobody knows."""
    if "order_id" not in spec.columns:
        return rows.join(erased, "customer_id", "left_anti").select(*spec.columns)
    marked = rows.join(erased.withColumn("erased", F.lit(True)), "customer_id", "left")
    gone = F.col("erased").isNotNull()
    unknown = {c: F.when(~gone, F.col(c)) for c in BUYER_COLUMNS if c in spec.columns}
    nobody = F.concat(F.lit("erased-"), F.coalesce("order_id", F.lit("")))
    return marked.withColumns({**unknown, "customer_id": F.when(gone, nobody).otherwise(F.col("customer_id"))}).select(
        *spec.columns
    )


def erase_inactive_persons(
    spark: SparkSession, warehouse: Warehouse, as_of: _dt.date = specs.DEFAULT_AS_OF, keep_days: int = 730
) -> DataFrame:
    """Erase inactive persons from every table of the warehouse; return the customers who stay.

    The table ``erasures`` gets the number of rows changed in each table, without ids.
    Folders of replaced rows are no longer read; ``retired_folders`` names them for the
    retention rule of the storage, which has to delete them.
    """
    held = [(spec, path, last_commit(spark, path)) for spec, path in personal_tables(warehouse)]
    held = [(spec, path, last) for spec, path, last in held if last is not None]
    landing, customers, orders = (
        read_table(spark, spec, warehouse.path(spec)) for spec in (specs.CUSTOMER_LANDING, specs.CUSTOMER, specs.ORDERS)
    )
    # Kept in memory only: a stored list of the erased would be personal data too.
    erased = customers_to_erase(landing, customers, orders, as_of, keep_days).persist()
    staged, counts = [], []
    for spec, path, last in held:
        rows = read_table(spark, spec, path)
        changed = rows.join(erased, "customer_id", "left_semi").count()
        counts.append((as_of, keep_days, spec.name, changed))
        if changed:
            new = stage(without_customers(rows, spec, erased), spec, path)
            if not new.rows(spark).join(erased, "customer_id", "left_semi").isEmpty():
                raise RuntimeError(f"{spec.name}: erased customers are left; no table was changed")
            staged.append((new, last))
    erased.unpersist()
    # The customer table, from which the erased are known, changes last: a run that stops
    # between two tables finds the same persons again.
    for new, last in sorted(staged, key=lambda s: s[0].spec.name == specs.CUSTOMER.name):
        new.commit(spark, mark=last.mark)
        if spark.catalog.tableExists(new.spec.qualified_name):
            register_table(spark, new.spec, new.path, warehouse.database_location(new.spec))
    report = spark.createDataFrame(counts, specs.ERASURES.schema)
    stage(report, specs.ERASURES, warehouse.path(specs.ERASURES)).commit(spark, replaces=False)
    return read_table(spark, specs.CUSTOMER, warehouse.path(specs.CUSTOMER))
