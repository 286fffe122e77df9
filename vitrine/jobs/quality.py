"""Jobs running the data checks of a cycle over the landed tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from vitrine import specs
from vitrine.jobs.base import (
    CURRENT_CUSTOMERS_SQL,
    CURRENT_ORDERS_SQL,
    WITH_BOTH,
    bad_order_sql,
    by_state_sql,
)
from vitrine.plans import ingest, products, quality
from vitrine.sources.landing import Sources


class CycleInputs:
    """The landed tables and everything derived from them, built once per job.

    Reusing the same DataFrames lets Spark reuse their shuffles when several
    checks are combined in one plan.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        as_of: _dt.date = specs.DEFAULT_AS_OF,
        days: int = specs.DEFAULT_WINDOW_DAYS,
    ):
        self.sources = Sources(spark, source_dir)
        self.as_of, self.days = as_of, days
        self.customer_landing = self.sources.customer_landing()
        self.order_landing = self.sources.order_landing()
        self.customers = ingest.current_customers(self.customer_landing)
        self.orders = ingest.current_orders(self.order_landing)
        self.by_state = products.customers_by_state(self.customers, as_of)
        self.active = products.active_customers(self.customers, self.orders, as_of, days)


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landing table carries every declared column by exact name."""
    src = Sources(spark, source_dir)
    present = {
        s.name: src.stored_columns(s) for s in (specs.CUSTOMER_LANDING, specs.ORDER_LANDING)
    }
    declared = {
        specs.CUSTOMER_LANDING.name: specs.CUSTOMER_COLUMNS,
        specs.ORDER_LANDING.name: specs.ORDER_COLUMNS,
    }
    return quality.required_columns(spark, present, declared)


def check_non_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both landings and both products have rows."""
    c = CycleInputs(spark, source_dir)
    return quality.non_empty(
        {
            "customer_landing": c.customer_landing,
            "order_landing": c.order_landing,
            "customers_by_state": c.by_state,
            "active_customers": c.active,
        }
    )


def _row_count(c: CycleInputs) -> DataFrame:
    return quality.row_count(c.customer_landing, c.customers, c.order_landing, c.orders)


def _unique(c: CycleInputs) -> DataFrame:
    return quality.unique(
        {
            "ingest_customers": (c.customers, "customer_id"),
            "ingest_orders": (c.orders, "order_id"),
            "customers_by_state": (c.by_state, "customer_state"),
            "active_customers": (c.active, "customer_id"),
        }
    )


def _populated(c: CycleInputs) -> DataFrame:
    return quality.populated(
        {
            "ingest_customers": c.customers,
            "customers_by_state": c.by_state,
            "active_customers": c.active,
        }
    )


def _all_checks(c: CycleInputs) -> dict[str, DataFrame]:
    return {
        "check_row_count": _row_count(c),
        "check_unique": _unique(c),
        "check_total": quality.total(c.by_state, c.customers),
        "check_populated": _populated(c),
        "check_window": quality.window(c.active, c.days),
        "check_references": quality.references(c.active, c.customers),
        "check_last_purchase": quality.last_purchase(c.active, c.orders),
        "check_active_count": quality.active_count(
            c.active, c.customers, c.orders, c.as_of, c.days
        ),
        "check_contract": quality.contract(c.by_state, c.active, c.days),
    }


def check_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows reconcile with table rows, per entity."""
    return _row_count(CycleInputs(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of the ingested tables and products occur once."""
    return _unique(CycleInputs(spark, source_dir))


def check_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """The by-state product sums to the number of customers."""
    c = CycleInputs(spark, source_dir)
    return quality.total(c.by_state, c.customers)


def check_populated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer table and both products hold rows and states."""
    return _populated(CycleInputs(spark, source_dir))


def check_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """No active row lies outside the window or is marked inactive."""
    c = CycleInputs(spark, source_dir)
    return quality.window(c.active, c.days)


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every active row belongs to a customer."""
    c = CycleInputs(spark, source_dir)
    return quality.references(c.active, c.customers)


def check_last_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored last purchases equal a fresh maximum over the orders."""
    c = CycleInputs(spark, source_dir)
    return quality.last_purchase(c.active, c.orders)


def check_active_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """The active product's size equals the rule recomputed from the tables."""
    c = CycleInputs(spark, source_dir)
    return quality.active_count(c.active, c.customers, c.orders, c.as_of, c.days)


def check_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of each product's row contract, rule by rule."""
    c = CycleInputs(spark, source_dir)
    return quality.contract(c.by_state, c.active, c.days)


def run_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every check of a cycle reduced to pass or fail."""
    return quality.run_checks(_all_checks(CycleInputs(spark, source_dir)))


# Reference SQL (DuckDB) stating what each check returns.

_WITH_ALL = WITH_BOTH

CHECK_NON_EMPTY_SQL = (
    _WITH_ALL
    + """
SELECT 'customer_landing' AS subject, CAST(count(*) AS BIGINT) AS row_count, count(*) > 0 AS passed FROM customer_landing
UNION ALL SELECT 'order_landing', count(*), count(*) > 0 FROM order_landing
UNION ALL SELECT 'customers_by_state', count(*), count(*) > 0 FROM by_state
UNION ALL SELECT 'active_customers', count(*), count(*) > 0 FROM active"""
)

CHECK_ROW_COUNT_SQL = (
    "WITH "
    + CURRENT_CUSTOMERS_SQL
    + ","
    + CURRENT_ORDERS_SQL
    + f""",
c AS (
    SELECT CAST(count(*) AS BIGINT) AS landed_rows,
           CAST(count(*) FILTER (WHERE customer_id IS NULL OR customer_unique_id IS NULL
                                 OR customer_state IS NULL) AS BIGINT) AS bad_rows,
           CAST(count(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL
                 AND customer_unique_id IS NOT NULL AND customer_state IS NOT NULL) AS BIGINT) AS keys
    FROM customer_landing
),
o AS (
    SELECT CAST(count(*) AS BIGINT) AS landed_rows,
           CAST(count(*) FILTER (WHERE {bad_order_sql()}) AS BIGINT) AS bad_rows,
           CAST(count(DISTINCT order_id) FILTER (WHERE NOT {bad_order_sql()}) AS BIGINT) AS keys
    FROM order_landing
)
SELECT 'customers' AS entity, landed_rows, bad_rows, landed_rows - bad_rows - keys AS duplicates_removed,
       (SELECT CAST(count(*) AS BIGINT) FROM current_customers) AS table_rows,
       keys = (SELECT count(*) FROM current_customers) AS passed FROM c
UNION ALL
SELECT 'orders', landed_rows, bad_rows, landed_rows - bad_rows - keys,
       (SELECT CAST(count(*) AS BIGINT) FROM current_orders),
       keys = (SELECT count(*) FROM current_orders) FROM o"""
)

CHECK_UNIQUE_SQL = (
    _WITH_ALL
    + """
SELECT 'ingest_customers' AS subject, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_keys,
       count(*) = count(DISTINCT customer_id) AND count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed
FROM current_customers
UNION ALL
SELECT 'ingest_orders', count(*), count(DISTINCT order_id), count(*) FILTER (WHERE order_id IS NULL),
       count(*) = count(DISTINCT order_id) AND count(*) FILTER (WHERE order_id IS NULL) = 0
FROM current_orders
UNION ALL
SELECT 'customers_by_state', count(*), count(DISTINCT customer_state),
       count(*) FILTER (WHERE customer_state IS NULL),
       count(*) = count(DISTINCT customer_state) AND count(*) FILTER (WHERE customer_state IS NULL) = 0
FROM by_state
UNION ALL
SELECT 'active_customers', count(*), count(DISTINCT customer_id), count(*) FILTER (WHERE customer_id IS NULL),
       count(*) = count(DISTINCT customer_id) AND count(*) FILTER (WHERE customer_id IS NULL) = 0
FROM active"""
)

CHECK_TOTAL_SQL = (
    "WITH "
    + CURRENT_CUSTOMERS_SQL
    + ","
    + by_state_sql()
    + """
SELECT CAST((SELECT sum(total_clientes) FROM by_state) AS BIGINT) AS product_total,
       CAST((SELECT count(*) FROM current_customers) AS BIGINT) AS source_rows,
       coalesce((SELECT sum(total_clientes) FROM by_state) = (SELECT count(*) FROM current_customers), FALSE)
           AS passed"""
)

CHECK_POPULATED_SQL = (
    _WITH_ALL
    + """
SELECT 'ingest_customers' AS subject, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT customer_state) AS BIGINT) AS states,
       count(*) > 0 AND count(DISTINCT customer_state) > 0 AS passed FROM current_customers
UNION ALL
SELECT 'customers_by_state', count(*), count(DISTINCT customer_state),
       count(*) > 0 AND count(DISTINCT customer_state) > 0 FROM by_state
UNION ALL
SELECT 'active_customers', count(*), count(DISTINCT customer_state),
       count(*) > 0 AND count(DISTINCT customer_state) > 0 FROM active"""
)

CHECK_WINDOW_SQL = (
    _WITH_ALL
    + """
SELECT CAST(count(*) FILTER (WHERE dias_desde_ultima_compra IS NULL OR dias_desde_ultima_compra > 90) AS BIGINT)
           AS outside_window,
       CAST(count(*) FILTER (WHERE ativo IS NOT TRUE) AS BIGINT) AS not_active,
       count(*) FILTER (WHERE dias_desde_ultima_compra IS NULL OR dias_desde_ultima_compra > 90) = 0
       AND count(*) FILTER (WHERE ativo IS NOT TRUE) = 0 AS passed
FROM active"""
)

CHECK_REFERENCES_SQL = (
    _WITH_ALL
    + """
SELECT CAST(count(*) AS BIGINT) AS orphans, count(*) = 0 AS passed FROM active a
WHERE NOT EXISTS (SELECT 1 FROM current_customers c WHERE c.customer_id = a.customer_id)"""
)

CHECK_LAST_PURCHASE_SQL = (
    _WITH_ALL
    + """,
fresh AS (SELECT customer_id, max(order_purchase_timestamp) AS fresh FROM current_orders GROUP BY customer_id)
SELECT CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE a.ultima_compra IS DISTINCT FROM f.fresh) AS BIGINT) AS mismatches,
       count(*) FILTER (WHERE a.ultima_compra IS DISTINCT FROM f.fresh) = 0 AS passed
FROM active a LEFT JOIN fresh f USING (customer_id)"""
)

CHECK_ACTIVE_COUNT_SQL = (
    _WITH_ALL
    + """,
latest AS (SELECT customer_id, max(order_purchase_timestamp) AS latest FROM current_orders GROUP BY customer_id),
expected AS (
    SELECT count(*) AS n FROM current_customers JOIN latest USING (customer_id)
    WHERE date_diff('day', CAST(latest AS DATE), DATE '2025-12-31') <= 90
)
SELECT CAST((SELECT n FROM expected) AS BIGINT) AS expected,
       CAST((SELECT count(*) FROM active) AS BIGINT) AS actual,
       (SELECT n FROM expected) = (SELECT count(*) FROM active) AS passed"""
)

CHECK_CONTRACT_SQL = (
    _WITH_ALL
    + """
SELECT 'clientes_por_estado_v1' AS product, 'required' AS rule, 'customer_state' AS column_name,
       CAST(count(*) FILTER (WHERE customer_state IS NULL) AS BIGINT) AS violations FROM by_state
UNION ALL SELECT 'clientes_por_estado_v1', 'required', 'total_clientes',
       count(*) FILTER (WHERE total_clientes IS NULL) FROM by_state
UNION ALL SELECT 'clientes_por_estado_v1', 'required', 'data_referencia',
       count(*) FILTER (WHERE data_referencia IS NULL) FROM by_state
UNION ALL SELECT 'clientes_por_estado_v1', 'pattern', 'customer_state',
       count(*) FILTER (WHERE customer_state IS NOT NULL
                        AND NOT regexp_full_match(customer_state, '[A-Z]{2}')) FROM by_state
UNION ALL SELECT 'clientes_por_estado_v1', 'minimum', 'total_clientes',
       count(*) FILTER (WHERE total_clientes < 0) FROM by_state
UNION ALL SELECT 'clientes_por_estado_v1', 'additionalProperties', NULL, 0
"""
    + "".join(
        f"""UNION ALL SELECT 'clientes_ativos_v1', 'required', '{c}',
       count(*) FILTER (WHERE {c} IS NULL) FROM active
"""
        for c in specs.CLIENTES_ATIVOS.columns
    )
    + """UNION ALL SELECT 'clientes_ativos_v1', 'pattern', 'customer_state',
       count(*) FILTER (WHERE customer_state IS NOT NULL
                        AND NOT regexp_full_match(customer_state, '[A-Z]{2}')) FROM active
UNION ALL SELECT 'clientes_ativos_v1', 'minimum', 'dias_desde_ultima_compra',
       count(*) FILTER (WHERE dias_desde_ultima_compra < 0) FROM active
UNION ALL SELECT 'clientes_ativos_v1', 'maximum', 'dias_desde_ultima_compra',
       count(*) FILTER (WHERE dias_desde_ultima_compra > 90) FROM active
UNION ALL SELECT 'clientes_ativos_v1', 'const', 'ativo',
       count(*) FILTER (WHERE ativo IS NOT TRUE) FROM active"""
)

CHECK_REQUIRED_COLUMNS_SQL = (
    "SELECT table_name, column_name, present FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"(SELECT count(*) FROM (DESCRIBE {t}) WHERE column_name = '{c}') > 0 AS present"
        for t, cols in (
            ("customer_landing", specs.CUSTOMER_COLUMNS),
            ("order_landing", specs.ORDER_COLUMNS),
        )
        for c in cols
    )
    + ")"
)


def _reduced(name: str, sql: str, subject: str, passed: str = "passed") -> str:
    return f"SELECT '{name}' AS check_name, {subject} AS subject, {passed} AS passed FROM ({sql})"


RUN_CHECKS_SQL = "\nUNION ALL\n".join(
    [
        _reduced("check_row_count", CHECK_ROW_COUNT_SQL, "entity"),
        _reduced("check_unique", CHECK_UNIQUE_SQL, "subject"),
        _reduced("check_total", CHECK_TOTAL_SQL, "CAST(NULL AS VARCHAR)"),
        _reduced("check_populated", CHECK_POPULATED_SQL, "subject"),
        _reduced("check_window", CHECK_WINDOW_SQL, "CAST(NULL AS VARCHAR)"),
        _reduced("check_references", CHECK_REFERENCES_SQL, "CAST(NULL AS VARCHAR)"),
        _reduced("check_last_purchase", CHECK_LAST_PURCHASE_SQL, "CAST(NULL AS VARCHAR)"),
        _reduced("check_active_count", CHECK_ACTIVE_COUNT_SQL, "CAST(NULL AS VARCHAR)"),
        _reduced(
            "check_contract",
            CHECK_CONTRACT_SQL,
            "product || '/' || rule || '/' || coalesce(column_name, '')",
            "violations = 0",
        ),
    ]
)
