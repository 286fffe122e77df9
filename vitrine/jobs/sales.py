"""Sales jobs for finance, marketing and logistics, each with its reference SQL."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from vitrine import specs
from vitrine.jobs.base import (
    CURRENT_CUSTOMERS_SQL,
    CURRENT_ORDER_ITEMS_SQL,
    CURRENT_ORDERS_SQL,
    active_sql,
    current_customers,
    current_order_items,
    current_orders,
)
from vitrine.plans import sales, scoring
from vitrine.sources.landing import Sources
from vitrine.sources.tables import replace_table
from vitrine.sources.warehouse import Warehouse
from vitrine.sources.workspace import new_run_dir


def average_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and average ticket per purchase month and buyer state."""
    return sales.average_ticket(
        current_order_items(spark, source_dir),
        current_orders(spark, source_dir),
        current_customers(spark, source_dir),
    )


def purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many persons return in the months after their first purchase."""
    return sales.purchase_cohorts(current_orders(spark, source_dir), current_customers(spark, source_dir))


def fulfilment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long orders take at each stage, per purchase month and buyer state."""
    return sales.fulfilment_times(current_orders(spark, source_dir), current_customers(spark, source_dir))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's successive addresses and when each was current."""
    return sales.customer_history(Sources(spark, source_dir).customer_landing())


def sales_facts(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write every item sold, with its order and the buyer's address at the time; return the table.

    The previous table stays when the job fails or finds nothing sold.
    """
    wh = Warehouse(warehouse or new_run_dir(spark, "warehouse"))
    facts = sales.sales_facts(
        current_order_items(spark, source_dir), current_orders(spark, source_dir), customer_history(spark, source_dir)
    )
    return replace_table(facts, specs.SALES_FACTS, wh.path(specs.SALES_FACTS))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every active customer scored on recency, frequency and spending."""
    return scoring.customer_segments(
        current_customers(spark, source_dir),
        current_orders(spark, source_dir),
        current_order_items(spark, source_dir),
    )


def repurchase_scores(
    spark: SparkSession,
    source_dir: str,
    cutoff: _dt.datetime = _dt.datetime(2025, 10, 2),
    warehouse: str | None = None,
) -> DataFrame:
    """How likely each earlier buyer is to purchase within 90 days of the cutoff."""
    return scoring.repurchase_scores(
        current_customers(spark, source_dir),
        current_orders(spark, source_dir),
        Warehouse(warehouse or new_run_dir(spark, "warehouse")),
        cutoff,
    )


_WITH_ORDERS = "WITH " + CURRENT_CUSTOMERS_SQL + "," + CURRENT_ORDERS_SQL

AVERAGE_TICKET_SQL = (
    _WITH_ORDERS
    + ","
    + CURRENT_ORDER_ITEMS_SQL
    + """
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
       c.customer_state, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(sum(i.price) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(coalesce(i.freight_value, 0)) AS DECIMAL(22,2)) AS freight,
       CAST(sum(i.price) AS DOUBLE) / count(DISTINCT o.order_id) AS average_ticket
FROM current_order_items i JOIN current_orders o USING (order_id)
LEFT JOIN current_customers c USING (customer_id)
WHERE i.price IS NOT NULL
  AND coalesce(lower(trim(o.order_status)), '') NOT IN ('canceled', 'unavailable')
GROUP BY 1, 2"""
)

PURCHASE_COHORTS_SQL = (
    _WITH_ORDERS
    + """,
bought AS (
    SELECT c.customer_unique_id AS person,
           CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
    FROM current_orders o JOIN current_customers c USING (customer_id)
    WHERE o.order_purchase_timestamp IS NOT NULL
),
firsts AS (SELECT person, min(month) AS cohort_month FROM bought GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       CAST(count(DISTINCT person) AS BIGINT) AS persons, CAST(cohort_size AS BIGINT) AS cohort_size,
       count(DISTINCT person) / cohort_size AS share
FROM bought JOIN firsts USING (person) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size"""
)

FULFILMENT_TIMES_SQL = (
    _WITH_ORDERS
    + ",\ntimed AS ("
    + " UNION ALL ".join(
        f"SELECT customer_id, order_purchase_timestamp, '{stage}' AS stage, "
        f"epoch({end}) - epoch({start}) AS seconds FROM current_orders"
        for stage, (start, end) in sales.STAGES.items()
    )
    + """)
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month, customer_state,
       stage, CAST(count(*) AS BIGINT) AS orders, quantile_cont(seconds, 0.5) / 3600 AS median_hours,
       quantile_cont(seconds, 0.9) / 3600 AS p90_hours
FROM timed LEFT JOIN current_customers USING (customer_id)
WHERE seconds IS NOT NULL GROUP BY 1, 2, 3"""
)

CUSTOMER_HISTORY_SQL = """
WITH landed AS (
    SELECT * FROM customer_landing
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL AND customer_state IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, landed_at
        ORDER BY customer_unique_id NULLS LAST, customer_zip_code_prefix NULLS LAST,
                 customer_city NULLS LAST, customer_state NULLS LAST, source_file NULLS LAST) = 1
),
versions AS (
    SELECT * FROM landed
    WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at)
    QUALIFY row_number() OVER w = 1
         OR customer_unique_id IS DISTINCT FROM lag(customer_unique_id) OVER w
         OR customer_zip_code_prefix IS DISTINCT FROM lag(customer_zip_code_prefix) OVER w
         OR customer_city IS DISTINCT FROM lag(customer_city) OVER w
         OR customer_state IS DISTINCT FROM lag(customer_state) OVER w
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to, lead(landed_at) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at)"""

SALES_FACTS_SQL = (
    "WITH "
    + CURRENT_ORDERS_SQL
    + ","
    + CURRENT_ORDER_ITEMS_SQL
    + f""",
history AS ({CUSTOMER_HISTORY_SQL}),
firsts AS (SELECT customer_id, min(valid_from) AS first_from FROM history GROUP BY customer_id)
SELECT i.*, o.customer_id, o.order_status, o.order_purchase_timestamp,
       h.customer_unique_id, h.customer_city, h.customer_state
FROM current_order_items i JOIN current_orders o USING (order_id)
LEFT JOIN firsts f ON f.customer_id = o.customer_id
LEFT JOIN history h ON h.customer_id = o.customer_id AND CASE
    WHEN o.order_purchase_timestamp IS NULL THEN h.is_current
    WHEN o.order_purchase_timestamp < f.first_from THEN h.valid_from = f.first_from
    ELSE h.valid_from <= o.order_purchase_timestamp
         AND (h.valid_to IS NULL OR o.order_purchase_timestamp < h.valid_to) END"""
)

CUSTOMER_SEGMENTS_SQL = (
    _WITH_ORDERS
    + ","
    + CURRENT_ORDER_ITEMS_SQL
    + ","
    + active_sql()
    + """,
bought AS (
    SELECT customer_id, count(order_purchase_timestamp) AS orders FROM current_orders GROUP BY 1
),
paid AS (
    SELECT customer_id, sum(price) AS spent
    FROM current_orders JOIN current_order_items USING (order_id)
    WHERE coalesce(lower(trim(order_status)), '') NOT IN ('canceled', 'unavailable') GROUP BY 1
),
measured AS (
    SELECT customer_id, customer_state, dias_desde_ultima_compra, CAST(orders AS BIGINT) AS orders,
           CAST(coalesce(spent, 0) AS DECIMAL(22,2)) AS spent
    FROM active JOIN bought USING (customer_id) LEFT JOIN paid USING (customer_id)
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY dias_desde_ultima_compra DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM measured"""
)
