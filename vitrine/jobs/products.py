"""Jobs that build the products and the consumer queries run on them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from vitrine import specs
from vitrine.jobs.base import (
    CURRENT_CUSTOMERS_SQL,
    CURRENT_ORDERS_SQL,
    WITH_ACTIVE,
    WITH_BOTH,
    WITH_BY_STATE,
    active,
    active_sql,
    by_state,
    current_customers,
    current_orders,
)
from vitrine.plans import insights, products, registry_products


def last_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest purchase time of every buyer over the current orders."""
    return products.last_purchase(current_orders(spark, source_dir))


def customers_by_state(
    spark: SparkSession, source_dir: str, as_of: _dt.date = specs.DEFAULT_AS_OF
) -> DataFrame:
    """The by-state product for ``as_of``."""
    return by_state(spark, source_dir, as_of)


def active_customers(
    spark: SparkSession,
    source_dir: str,
    as_of: _dt.date = specs.DEFAULT_AS_OF,
    days: int = specs.DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """The active-customer product for ``as_of`` over a ``days`` window."""
    return active(spark, source_dir, as_of, days)


def active_customers_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    """The active-customer product with a 30-day window."""
    return active(spark, source_dir, specs.DEFAULT_AS_OF, 30)


def state_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """All states with their customer counts, largest first (ties by state)."""
    return insights.state_distribution(by_state(spark, source_dir))


def total_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """National customer total of the by-state product, as one row."""
    return insights.total_customers(by_state(spark, source_dir))


def top_states(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k states with the most customers, in order."""
    return insights.top_states(by_state(spark, source_dir), k)


def most_recent(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The k active customers with the fewest days since purchase, in order."""
    return insights.most_recent(active(spark, source_dir), k)


def active_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of active customers, as one row."""
    return insights.active_total(active(spark, source_dir))


def active_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per state, largest first."""
    return insights.active_by_state(active(spark, source_dir))


def campaign_audience(spark: SparkSession, source_dir: str, state: str = "RJ") -> DataFrame:
    """Active customers of one state, newest purchase first."""
    return insights.campaign_audience(active(spark, source_dir), state)


def retention_audience(spark: SparkSession, source_dir: str, recent: int = 30) -> DataFrame:
    """Active customers who bought within ``recent`` days, newest first."""
    return insights.retention_audience(active(spark, source_dir), recent)


def state_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state, total customers beside active customers (0 when none)."""
    return insights.state_coverage(by_state(spark, source_dir), active(spark, source_dir))


def preview_customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved preview: the first 100 by-state rows by state descending."""
    return insights.preview(by_state(spark, source_dir), "customer_state")


def preview_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved preview: the first 100 active rows by state descending."""
    return insights.preview(active(spark, source_dir), "customer_state", key="customer_id")


def active_persons_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customer ids and distinct persons behind them, per state."""
    return insights.active_persons_by_state(active(spark, source_dir))


# Reference SQL (DuckDB) stating what each job above returns.

LAST_PURCHASE_SQL = (
    "WITH "
    + CURRENT_ORDERS_SQL
    + """
SELECT customer_id, max(order_purchase_timestamp) AS ultima_compra
FROM current_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY customer_id"""
)

CUSTOMERS_BY_STATE_SQL = WITH_BY_STATE + "\nSELECT * FROM by_state"

ACTIVE_CUSTOMERS_SQL = WITH_ACTIVE + "\nSELECT * FROM active"

ACTIVE_CUSTOMERS_30D_SQL = (
    "WITH "
    + ",".join([CURRENT_CUSTOMERS_SQL, CURRENT_ORDERS_SQL, active_sql(days=30)])
    + "\nSELECT * FROM active"
)

STATE_DISTRIBUTION_SQL = (
    WITH_BY_STATE
    + "\nSELECT customer_state, total_clientes FROM by_state ORDER BY total_clientes DESC, customer_state"
)

TOTAL_CUSTOMERS_SQL = (
    WITH_BY_STATE + "\nSELECT CAST(sum(total_clientes) AS BIGINT) AS total_geral FROM by_state"
)

TOP_STATES_SQL = STATE_DISTRIBUTION_SQL + "\nLIMIT 5"

MOST_RECENT_SQL = (
    WITH_ACTIVE
    + "\nSELECT * FROM active ORDER BY dias_desde_ultima_compra, customer_id LIMIT 100"
)

ACTIVE_TOTAL_SQL = (
    WITH_ACTIVE + "\nSELECT CAST(count(*) AS BIGINT) AS total_clientes_ativos FROM active"
)

ACTIVE_BY_STATE_SQL = (
    WITH_ACTIVE
    + """
SELECT customer_state, CAST(count(*) AS BIGINT) AS total_ativos FROM active
GROUP BY customer_state ORDER BY total_ativos DESC, customer_state"""
)

_AUDIENCE = "customer_id, customer_unique_id, customer_state, ultima_compra, dias_desde_ultima_compra"

CAMPAIGN_AUDIENCE_SQL = (
    WITH_ACTIVE
    + f"""
SELECT {_AUDIENCE} FROM active WHERE customer_state = 'RJ'
ORDER BY ultima_compra DESC, customer_id"""
)

RETENTION_AUDIENCE_SQL = (
    WITH_ACTIVE
    + f"""
SELECT {_AUDIENCE} FROM active WHERE dias_desde_ultima_compra <= 30
ORDER BY ultima_compra DESC, customer_id"""
)

STATE_COVERAGE_SQL = (
    WITH_BOTH
    + """
SELECT s.customer_state, s.total_clientes,
       CAST(count(a.customer_id) AS BIGINT) AS clientes_ativos
FROM by_state s LEFT JOIN active a ON a.customer_state = s.customer_state
GROUP BY s.customer_state, s.total_clientes
ORDER BY s.total_clientes DESC, s.customer_state"""
)

PREVIEW_CUSTOMERS_BY_STATE_SQL = (
    WITH_BY_STATE + "\nSELECT * FROM by_state ORDER BY customer_state DESC LIMIT 100"
)

PREVIEW_ACTIVE_CUSTOMERS_SQL = (
    WITH_ACTIVE + "\nSELECT * FROM active ORDER BY customer_state DESC, customer_id LIMIT 100"
)

ACTIVE_PERSONS_BY_STATE_SQL = (
    WITH_ACTIVE
    + """
SELECT customer_state, CAST(count(*) AS BIGINT) AS active_ids,
       CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS persons
FROM active GROUP BY customer_state"""
)


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders that arrived after the promised date, with the buyer's state."""
    return registry_products.late_deliveries(
        current_orders(spark, source_dir), current_customers(spark, source_dir)
    )


def customers_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per state and city."""
    return registry_products.customers_by_city(current_customers(spark, source_dir))


def orders_by_status_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per status and purchase month."""
    return registry_products.orders_by_status_month(current_orders(spark, source_dir))


LATE_DELIVERIES_SQL = (
    "WITH "
    + CURRENT_CUSTOMERS_SQL
    + ","
    + CURRENT_ORDERS_SQL
    + """
SELECT o.order_id, o.customer_id, c.customer_state, o.order_status, o.order_purchase_timestamp,
       o.order_estimated_delivery_date, o.order_delivered_customer_date,
       CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                      CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS dias_atraso,
       DATE '2025-12-31' AS data_referencia
FROM current_orders o LEFT JOIN current_customers c USING (customer_id)
WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
  AND date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                CAST(o.order_delivered_customer_date AS DATE)) > 0"""
)

CUSTOMERS_BY_CITY_SQL = (
    "WITH "
    + CURRENT_CUSTOMERS_SQL
    + """
SELECT customer_state, customer_city, CAST(count(*) AS BIGINT) AS total_clientes,
       DATE '2025-12-31' AS data_referencia
FROM current_customers GROUP BY customer_state, customer_city"""
)

ORDERS_BY_STATUS_MONTH_SQL = (
    "WITH "
    + CURRENT_ORDERS_SQL
    + """
SELECT order_status, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS orders
FROM current_orders GROUP BY 1, 2"""
)
