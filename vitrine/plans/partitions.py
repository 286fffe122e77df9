"""Appending ingestion runs, keeping catalog partitions in sync, and registering
the tables a product registry describes."""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import specs
from vitrine.plans.cycle import ingest_both
from vitrine.plans.ingest import current_customers
from vitrine.plans.publish import PRODUCTS, publish
from vitrine.sources.tables import (
    append_table,
    current_folders,
    read_registered,
    read_table,
    register_table,
    sync_partitions,
)
from vitrine.sources.warehouse import Warehouse

#: Live tables by the name under which the registry lists them.
KNOWN_TABLES = {s.name: s for s in (specs.CUSTOMER, specs.ORDERS, *[p.spec for p in PRODUCTS.values()])}

#: Customer rows of appended runs, under a name of their own: a customer may occur in each run.
CUSTOMER_RUNS = replace(specs.CUSTOMER, name="customer_runs")


def append_runs(landing: DataFrame, warehouse: Warehouse, split: _dt.datetime) -> DataFrame:
    """Append two deduplicated runs (landed before ``split``, then the rest).

    Earlier rows are never removed, so a customer present in both runs is
    stored twice. After each append the catalog partitions are synchronised:
    new folders are added and partitions whose folders are gone are dropped.
    Returns the stored rows per partition, read through the catalog.
    """
    spark = landing.sparkSession
    spec, path = CUSTOMER_RUNS, warehouse.path(CUSTOMER_RUNS)
    before = F.coalesce(F.col("landed_at") < F.lit(split).cast("timestamp_ntz"), F.lit(False))
    append_table(current_customers(landing.where(before)), spec, path)
    register_table(spark, spec, path, warehouse.database_location(spec), stored_partitions=True)
    append_table(current_customers(landing.where(~before)), spec, path)
    sync_partitions(spark, spec)
    return (
        read_registered(spark, spec)
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def make_missing_tables(
    customer_landing: DataFrame,
    order_landing: DataFrame,
    warehouse: Warehouse,
    as_of: _dt.date = specs.DEFAULT_AS_OF,
    days: int = specs.DEFAULT_WINDOW_DAYS,
) -> None:
    """Ingest or publish the live tables that the warehouse does not hold yet."""
    spark = customer_landing.sparkSession

    def missing(spec: specs.TableSpec) -> bool:
        return not current_folders(spark, warehouse.path(spec))

    if missing(specs.CUSTOMER) or missing(specs.ORDERS):
        ingest_both(customer_landing, order_landing, warehouse)
    customers, orders = (
        read_table(spark, spec, warehouse.path(spec)) for spec in (specs.CUSTOMER, specs.ORDERS)
    )
    for product in PRODUCTS.values():
        if missing(product.spec):
            publish(product, customers, orders, warehouse, as_of, days)


def register_registry(registry: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Register each live table of the registry that the warehouse holds in the catalog.

    The registry is catalog metadata (a handful of rows), so it is read on the
    driver to issue the DDL. Registry facts (owner, version, domain, partition
    key) become table properties. Returns one row per registry table with its
    location, whether it was registered, and the properties now on the table.
    """
    spark = registry.sparkSession
    rows = registry.where(F.col("kind").isin("product", "internal")).collect()
    out = []
    for r in sorted(rows, key=lambda x: x.table_name):
        spec = KNOWN_TABLES.get(r.table_name)
        folders = current_folders(spark, warehouse.path(spec)) if spec else []
        if not folders:
            out.append((r.table_name, r.domain, None, r.partition_key, r.kind, False, {}))
            continue
        props = {
            "product_owner": r.owner,
            "domain": r.domain,
            "kind": r.kind,
            "partition_key": r.partition_key or "",
        }
        if r.product_version is not None:
            props["product_version"] = str(r.product_version)
        path = warehouse.path(spec)
        name = register_table(spark, spec, path, warehouse.database_location(spec), props)
        shown = {p.key: p.value for p in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        out.append((r.table_name, spec.database, folders[-1], r.partition_key, r.kind, True, shown))
    return spark.createDataFrame(
        out,
        "table_name string, database string, location string, partition_key string, "
        "kind string, registered boolean, properties map<string,string>",
    )
