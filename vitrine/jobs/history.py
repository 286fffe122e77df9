"""Jobs over the active-customer product through time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from vitrine import specs
from vitrine.jobs.base import (
    CURRENT_CUSTOMERS_SQL,
    CURRENT_ORDERS_SQL,
    active_sql,
    current_customers,
    current_customers_sql,
    current_orders,
    current_orders_sql,
)
from vitrine.plans import history, ingest, products
from vitrine.sources.landing import Sources

# Daily publish time: a snapshot dated D can only use rows landed by D 06:00.
PUBLISH_HOUR = 6


def daily_active_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per state for every day of 2025 (90-day window)."""
    return history.daily_active_counts(
        current_customers(spark, source_dir),
        current_orders(spark, source_dir),
        _dt.date(2025, 1, 1),
        _dt.date(2025, 12, 31),
        specs.DEFAULT_WINDOW_DAYS,
    )


def active_customers_known_at(
    spark: SparkSession, source_dir: str, as_of: _dt.date = _dt.date(2025, 10, 1)
) -> DataFrame:
    """The active product as it could have been published on ``as_of``."""
    src = Sources(spark, source_dir)
    cutoff = _dt.datetime(as_of.year, as_of.month, as_of.day, PUBLISH_HOUR)
    customers = ingest.current_customers(history.landed_by(src.customer_landing(), cutoff))
    orders = ingest.current_orders(history.landed_by(src.order_landing(), cutoff))
    return products.active_customers(customers, orders, as_of, specs.DEFAULT_WINDOW_DAYS)


def active_customers_diff(
    spark: SparkSession,
    source_dir: str,
    d1: _dt.date = _dt.date(2025, 12, 1),
    d2: _dt.date = _dt.date(2025, 12, 31),
) -> DataFrame:
    """Customers who entered or left the active set between two dates."""
    return history.active_diff(
        current_customers(spark, source_dir), current_orders(spark, source_dir), d1, d2
    )


# Reference SQL (DuckDB) stating what each job above returns.

DAILY_ACTIVE_COUNTS_SQL = (
    "WITH "
    + CURRENT_CUSTOMERS_SQL
    + ","
    + CURRENT_ORDERS_SQL
    + """,
days AS (SELECT CAST(d AS DATE) AS d
         FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)),
p AS (SELECT DISTINCT c.customer_id, c.customer_state, CAST(o.order_purchase_timestamp AS DATE) AS pd
      FROM current_orders o JOIN current_customers c USING (customer_id)
      WHERE o.order_purchase_timestamp IS NOT NULL)
SELECT d AS snapshot_date, customer_state, CAST(count(DISTINCT customer_id) AS BIGINT) AS active
FROM days JOIN p ON p.pd BETWEEN d - 90 AND d
GROUP BY 1, 2"""
)

_KNOWN = "2025-10-01 06:00:00"

ACTIVE_CUSTOMERS_KNOWN_AT_SQL = (
    "WITH "
    + ",".join(
        [
            current_customers_sql(where=f"landed_at <= TIMESTAMP '{_KNOWN}'"),
            current_orders_sql(where=f"landed_at <= TIMESTAMP '{_KNOWN}'"),
            active_sql(as_of="2025-10-01"),
        ]
    )
    + "\nSELECT * FROM active"
)

ACTIVE_CUSTOMERS_DIFF_SQL = (
    "WITH "
    + ",".join(
        [
            CURRENT_CUSTOMERS_SQL,
            CURRENT_ORDERS_SQL,
            active_sql(as_of="2025-12-01").replace("active AS", "a AS").replace(
                "last_purchase AS", "lp1 AS").replace("JOIN last_purchase", "JOIN lp1"),
            active_sql(as_of="2025-12-31").replace("active AS", "b AS").replace(
                "last_purchase AS", "lp2 AS").replace("JOIN last_purchase", "JOIN lp2"),
        ]
    )
    + """
SELECT customer_id, customer_state, 'entered' AS change FROM b
WHERE customer_id NOT IN (SELECT customer_id FROM a)
UNION ALL
SELECT customer_id, customer_state, 'left' FROM a
WHERE customer_id NOT IN (SELECT customer_id FROM b)"""
)
