"""Jobs that write: ingestion, publication, the daily cycle and partition sync.

``warehouse`` names the folder that holds the tables, products and run reports;
give the same one each time to keep them. Without it a job writes to a fresh
folder under the session's shared folder (``spark.checkpoint.dir``). Every job
returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from vitrine import specs
from vitrine.jobs.base import (
    CURRENT_CUSTOMERS_SQL,
    CURRENT_ORDER_ITEMS_SQL,
    CURRENT_ORDERS_SQL,
    STATE_CODES_SQL,
    WITH_ACTIVE,
    WITH_BOTH,
    WITH_BY_STATE,
    active_sql,
    by_state_sql,
    current_customers,
    current_customers_sql,
    current_orders,
    current_orders_sql,
)
from vitrine.plans import cycle, ingest, insights, publish, serving, upsert
from vitrine.plans.partitions import append_runs, make_missing_tables, register_registry
from vitrine.sources.landing import Sources, read_landing_csv
from vitrine.sources.tables import current_folders, read_table, replace_table
from vitrine.sources.warehouse import Warehouse
from vitrine.sources.workspace import new_run_dir


def open_warehouse(spark: SparkSession, folder: str | None) -> Warehouse:
    """The warehouse at ``folder``, or a fresh one under the shared folder."""
    return Warehouse(folder.rstrip("/") if folder else new_run_dir(spark, "warehouse"))


def ingest_customers(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ingest the customer landing and return the written table."""
    wh = open_warehouse(spark, warehouse)
    table, _ = ingest.ingest_customers(
        Sources(spark, source_dir).customer_landing(),
        wh.path(specs.CUSTOMER),
        wh.quarantine(specs.CUSTOMER),
    )
    return table


def ingest_orders(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ingest the order landing and return the written table."""
    wh = open_warehouse(spark, warehouse)
    table, _ = ingest.ingest_orders(
        Sources(spark, source_dir).order_landing(),
        wh.path(specs.ORDERS),
        wh.quarantine(specs.ORDERS),
    )
    return table


def ingest_order_items(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ingest the order item landing and return the written table."""
    wh = open_warehouse(spark, warehouse)
    table, _ = ingest.ingest_order_items(
        Sources(spark, source_dir).order_item_landing(),
        wh.path(specs.ORDER_ITEMS),
        wh.quarantine(specs.ORDER_ITEMS),
    )
    return table


def publish_from_csv(
    spark: SparkSession,
    landing_dir: str,
    warehouse: str | None = None,
    as_of: _dt.date = specs.DEFAULT_AS_OF,
    days: int = specs.DEFAULT_WINDOW_DAYS,
    stamped: bool = False,
) -> DataFrame:
    """Ingest landed CSV files and publish the active-customer product.

    ``<landing_dir>/customers`` and ``<landing_dir>/orders`` hold the files; see
    ``read_landing_csv`` for their form and ``stamped``. Returns the published table.
    """
    folder = landing_dir.rstrip("/")
    return cycle.publish_from_landing(
        read_landing_csv(spark, f"{folder}/customers", specs.CUSTOMER_COLUMNS, stamped),
        read_landing_csv(spark, f"{folder}/orders", specs.ORDER_COLUMNS, stamped),
        open_warehouse(spark, warehouse),
        as_of,
        days,
    )


def publish_customers_by_state(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    as_of: _dt.date = specs.DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the by-state snapshot and return the published table."""
    table, _ = publish.publish_customers_by_state(
        current_customers(spark, source_dir), open_warehouse(spark, warehouse), as_of
    )
    return table


def publish_active_customers(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    as_of: _dt.date = specs.DEFAULT_AS_OF,
    days: int = specs.DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Publish the active-customer snapshot and return the published table."""
    table, _ = publish.publish_active_customers(
        current_customers(spark, source_dir),
        current_orders(spark, source_dir),
        open_warehouse(spark, warehouse),
        as_of,
        days,
    )
    return table


def publish_active_persons(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    as_of: _dt.date = specs.DEFAULT_AS_OF,
    days: int = specs.DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Publish the active product per person and return the published table."""
    table, _ = publish.publish_active_persons(
        current_customers(spark, source_dir),
        current_orders(spark, source_dir),
        open_warehouse(spark, warehouse),
        as_of,
        days,
    )
    return table


def snapshot_counts(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Active customers per snapshot date held in the published product."""
    return insights.snapshot_counts(publish_active_customers(spark, source_dir, warehouse))


def prepare_active_answers(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Prepare every answer of the active-customer endpoint from the published product.

    A product that the warehouse holds is read as it is; otherwise it is published
    first. The answers are laid out by filter, so that a call reads its own alone.
    """
    wh = open_warehouse(spark, warehouse)
    if not current_folders(spark, wh.path(specs.CLIENTES_ATIVOS)):
        publish_active_customers(spark, source_dir, wh.root)
    published = read_table(spark, specs.CLIENTES_ATIVOS, wh.path(specs.CLIENTES_ATIVOS))
    return replace_table(
        serving.active_answers(published), specs.ACTIVE_ANSWERS, wh.path(specs.ACTIVE_ANSWERS)
    )


def publish_metrics(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Metrics of one ingest-and-publish cycle, from the passes that wrote the tables."""
    src = Sources(spark, source_dir)
    return cycle.run_cycle(
        src.customer_landing(),
        src.order_landing(),
        open_warehouse(spark, warehouse),
        specs.DEFAULT_AS_OF,
        specs.DEFAULT_WINDOW_DAYS,
        with_checks=False,
    )


def daily_cycle(
    spark: SparkSession,
    source_dir: str,
    as_of: _dt.date | None = specs.DEFAULT_AS_OF,
    days: int = specs.DEFAULT_WINDOW_DAYS,
    warehouse: str | None = None,
) -> DataFrame:
    """The scheduled entry point; ``as_of=None`` takes today's UTC date once."""
    src = Sources(spark, source_dir)
    return cycle.run_cycle(
        src.customer_landing(), src.order_landing(), open_warehouse(spark, warehouse), as_of, days
    )


def backfill_cycle(
    spark: SparkSession,
    source_dir: str,
    first: _dt.date = specs.DEFAULT_AS_OF - _dt.timedelta(days=6),
    last: _dt.date = specs.DEFAULT_AS_OF,
    days: int = specs.DEFAULT_WINDOW_DAYS,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the cycle for each of a range of past dates, resuming where a run stopped."""
    src = Sources(spark, source_dir)
    return cycle.backfill(
        src.customer_landing(), src.order_landing(), open_warehouse(spark, warehouse), first, last, days
    )


def append_and_sync_partitions(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append two ingestion runs split at 2025-01-01, sync partitions, count per partition."""
    return append_runs(
        Sources(spark, source_dir).customer_landing(),
        open_warehouse(spark, warehouse),
        _dt.datetime(2025, 1, 1),
    )


def register_product_tables(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Register every live table of the product registry in the catalog.

    Tables that the warehouse holds are registered as they are; only those it lacks
    are ingested or published first.
    """
    src, wh = Sources(spark, source_dir), open_warehouse(spark, warehouse)
    make_missing_tables(src.customer_landing(), src.order_landing(), wh)
    return register_registry(src.product_registry(), wh)


# Reference SQL (DuckDB) for the jobs whose result can be stated: a written
# table read back equals the rows it was written from.

INGEST_CUSTOMERS_SQL = "WITH " + CURRENT_CUSTOMERS_SQL + "\nSELECT * FROM current_customers"

INGEST_ORDERS_SQL = "WITH " + CURRENT_ORDERS_SQL + "\nSELECT * FROM current_orders"

INGEST_ORDER_ITEMS_SQL = "WITH " + CURRENT_ORDER_ITEMS_SQL + "\nSELECT * FROM current_order_items"

PUBLISH_CUSTOMERS_BY_STATE_SQL = WITH_BY_STATE + "\nSELECT * FROM by_state"

PUBLISH_ACTIVE_CUSTOMERS_SQL = WITH_ACTIVE + "\nSELECT * FROM active"

PUBLISH_ACTIVE_PERSONS_SQL = (
    WITH_ACTIVE
    + """
SELECT customer_unique_id, customer_state, ultima_compra, dias_desde_ultima_compra, ativo, data_referencia
FROM active
QUALIFY row_number() OVER (
    PARTITION BY customer_unique_id ORDER BY ultima_compra DESC, customer_id) = 1"""
)

SNAPSHOT_COUNTS_SQL = (
    WITH_ACTIVE
    + "\nSELECT data_referencia, CAST(count(*) AS BIGINT) AS total_ativos FROM active GROUP BY 1"
)

PUBLISH_METRICS_SQL = (
    WITH_BOTH
    + """
SELECT DATE '2025-12-31' AS data_referencia, 90 AS window_days,
       CAST((SELECT count(*) FROM current_customers) AS BIGINT) AS customers_ingested,
       CAST((SELECT count(*) FROM current_orders) AS BIGINT) AS orders_ingested,
       CAST((SELECT count(*) FROM by_state) AS BIGINT) AS states,
       CAST((SELECT sum(total_clientes) FROM by_state) AS BIGINT) AS total_clientes,
       CAST((SELECT count(*) FROM active) AS BIGINT) AS active_customers"""
)

DAILY_CYCLE_SQL = PUBLISH_METRICS_SQL


def _metrics_sql(date: str, days: int = specs.DEFAULT_WINDOW_DAYS) -> str:
    """DuckDB query: the metrics of the cycle of one date, on what had landed by its publish time."""
    landed = f"landed_at <= TIMESTAMP '{date} 06:00:00'"
    fragments = ",".join(
        [
            current_customers_sql(where=landed),
            current_orders_sql(where=landed),
            active_sql(date, days),
            by_state_sql(date),
        ]
    )
    return f"""
SELECT * FROM (
    WITH {fragments}
    SELECT DATE '{date}' AS data_referencia, {days} AS window_days,
           CAST((SELECT count(*) FROM current_customers) AS BIGINT) AS customers_ingested,
           CAST((SELECT count(*) FROM current_orders) AS BIGINT) AS orders_ingested,
           CAST((SELECT count(*) FROM by_state) AS BIGINT) AS states,
           CAST((SELECT sum(total_clientes) FROM by_state) AS BIGINT) AS total_clientes,
           CAST((SELECT count(*) FROM active) AS BIGINT) AS active_customers)"""


BACKFILL_CYCLE_SQL = "\nUNION ALL".join(_metrics_sql(f"2025-12-{day}") for day in range(25, 32))

PREPARE_ACTIVE_ANSWERS_SQL = (
    WITH_ACTIVE
    + f""",
asked AS (
    SELECT customer_state AS estado, * FROM active WHERE customer_state IN {STATE_CODES_SQL}
    UNION ALL SELECT NULL AS estado, * FROM active
)
SELECT estado,
       CAST(row_number() OVER (PARTITION BY estado ORDER BY ultima_compra DESC, customer_id) AS INTEGER) AS position,
       customer_id, customer_unique_id, customer_state, ultima_compra, dias_desde_ultima_compra, ativo
FROM asked QUALIFY position <= {specs.SERVE_ACTIVE_LIMIT}"""
)

APPEND_AND_SYNC_PARTITIONS_SQL = (
    "WITH "
    + current_customers_sql("run1", "landed_at < TIMESTAMP '2025-01-01 00:00:00'")
    + ","
    + current_customers_sql("run2", "NOT (landed_at < TIMESTAMP '2025-01-01 00:00:00')")
    + """
SELECT customer_state, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT * FROM run1 UNION ALL SELECT * FROM run2) GROUP BY customer_state"""
)


def upsert_customers(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge customer landing batches in landed_at order; return the table."""
    landing = Sources(spark, source_dir).customer_landing()
    return upsert.apply_batches(
        landing,
        specs.CUSTOMER,
        open_warehouse(spark, warehouse),
        ingest.customer_is_bad(),
        ingest.CUSTOMER_ORDER,
        lambda rows: rows.select(*specs.CUSTOMER.columns),
        upsert.yearly_boundaries(landing),
        ingest.customer_reasons(),
    )


def upsert_orders(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge order landing batches in landed_at order; return the table."""
    landing = Sources(spark, source_dir).order_landing()
    return upsert.apply_batches(
        landing,
        specs.ORDERS,
        open_warehouse(spark, warehouse),
        ingest.order_is_bad(),
        ingest.ORDER_ORDER,
        ingest.type_orders,
        upsert.yearly_boundaries(landing),
        ingest.order_reasons(),
    )


UPSERT_CUSTOMERS_SQL = INGEST_CUSTOMERS_SQL

UPSERT_ORDERS_SQL = INGEST_ORDERS_SQL
