"""Jobs reporting on the landing area and the ingested tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.jobs.base import (
    CURRENT_CUSTOMERS_SQL,
    CURRENT_ORDERS_SQL,
    STATE_CODES_SQL,
    TIME_COLUMNS,
    bad_order_sql,
    current_customers,
    current_orders,
    parsed_time_sql,
)
from vitrine.plans import ingest, reports
from vitrine.sources.landing import Sources


def validate_customer_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed customer row that breaks a declared rule, with the rule."""
    return ingest.validate_customer_landing(Sources(spark, source_dir).customer_landing())


def validate_order_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed order row that breaks a declared rule, with rule and value."""
    return ingest.validate_order_landing(Sources(spark, source_dir).order_landing())


def landing_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order landing file: rows landed, quarantined, repeated, distinct orders."""
    return reports.landing_file_audit(Sources(spark, source_dir).order_landing())


def duplicate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys landed more than once in either landing table."""
    src = Sources(spark, source_dir)
    return reports.duplicate_keys_report(src.customer_landing(), src.order_landing())


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders whose buyer is not a current customer."""
    return reports.orphan_orders(
        current_orders(spark, source_dir), current_customers(spark, source_dir)
    )


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers that no current order refers to."""
    return reports.customers_without_orders(
        current_customers(spark, source_dir), current_orders(spark, source_dir)
    )


def orders_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per status partition of the orders table."""
    return reports.rows_by(current_orders(spark, source_dir), "order_status")


def late_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders land late, per landing month, and how late."""
    return reports.late_order_report(Sources(spark, source_dir).order_landing())


def state_value_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored state value, whether it is valid and what it cleans to."""
    return reports.state_value_audit(current_customers(spark, source_dir))


def approx_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and estimated distinct buyers per purchase month."""
    return reports.approx_buyers_by_month(current_orders(spark, source_dir))


def approx_persons_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and estimated distinct persons per state."""
    return reports.approx_persons_by_state(current_customers(spark, source_dir))


# Reference SQL (DuckDB) stating what each exact job above returns.

_STATE_CODES_SQL = STATE_CODES_SQL

VALIDATE_CUSTOMER_LANDING_SQL = f"""
SELECT customer_id, source_file, landed_at, 'null_customer_id' AS rule, CAST(NULL AS VARCHAR) AS value
FROM customer_landing WHERE customer_id IS NULL
UNION ALL
SELECT customer_id, source_file, landed_at, 'null_customer_unique_id', NULL
FROM customer_landing WHERE customer_unique_id IS NULL
UNION ALL
SELECT customer_id, source_file, landed_at, 'null_customer_state', NULL
FROM customer_landing WHERE customer_state IS NULL
UNION ALL
SELECT customer_id, source_file, landed_at, 'state_not_code', customer_state
FROM customer_landing
WHERE customer_state IS NOT NULL AND customer_state NOT IN {_STATE_CODES_SQL}
UNION ALL
SELECT customer_id, source_file, landed_at, 'zip_not_five_digits', customer_zip_code_prefix
FROM customer_landing
WHERE customer_zip_code_prefix IS NOT NULL
  AND NOT regexp_full_match(customer_zip_code_prefix, '[0-9]{{5}}')"""

VALIDATE_ORDER_LANDING_SQL = (
    """
SELECT order_id, source_file, landed_at, 'null_order_id' AS rule,
       CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS value
FROM order_landing WHERE order_id IS NULL
UNION ALL
SELECT order_id, source_file, landed_at, 'null_customer_id', NULL, NULL
FROM order_landing WHERE customer_id IS NULL"""
    + "".join(
        f"""
UNION ALL
SELECT order_id, source_file, landed_at, 'bad_time', '{c}', {c}
FROM order_landing WHERE {c} IS NOT NULL AND ({parsed_time_sql(c)}) IS NULL"""
        for c in TIME_COLUMNS
    )
)

LANDING_FILE_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_landing)
SELECT l.source_file,
       CAST(count(*) AS BIGINT) AS rows_landed,
       CAST(count(*) FILTER (WHERE {bad_order_sql()}) AS BIGINT) AS rows_bad,
       CAST(count(*) - (SELECT count(*) FROM d WHERE d.source_file = l.source_file) AS BIGINT)
           AS repeated_rows,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM order_landing l GROUP BY l.source_file"""

DUPLICATE_KEYS_REPORT_SQL = """
SELECT 'customer_landing' AS table_name, customer_id AS key_value,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM customer_landing d
             WHERE d.customer_id = c.customer_id)) AS BIGINT) AS distinct_rows,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM customer_landing c WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'order_landing', order_id, CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_landing d
             WHERE d.order_id = o.order_id)) AS BIGINT),
       min(landed_at), max(landed_at)
FROM order_landing o WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1"""

ORPHAN_ORDERS_SQL = (
    "WITH "
    + CURRENT_CUSTOMERS_SQL
    + ","
    + CURRENT_ORDERS_SQL
    + """
SELECT order_id, customer_id, order_status, order_purchase_timestamp FROM current_orders o
WHERE NOT EXISTS (SELECT 1 FROM current_customers c WHERE c.customer_id = o.customer_id)"""
)

CUSTOMERS_WITHOUT_ORDERS_SQL = (
    "WITH "
    + CURRENT_CUSTOMERS_SQL
    + ","
    + CURRENT_ORDERS_SQL
    + """
SELECT customer_id, customer_unique_id, customer_state FROM current_customers c
WHERE NOT EXISTS (SELECT 1 FROM current_orders o WHERE o.customer_id = c.customer_id)"""
)

ORDERS_BY_STATUS_SQL = (
    "WITH "
    + CURRENT_ORDERS_SQL
    + "\nSELECT order_status, CAST(count(*) AS BIGINT) AS row_count FROM current_orders GROUP BY order_status"
)

LATE_ORDER_REPORT_SQL = f"""
WITH good AS (
    SELECT DISTINCT * FROM order_landing WHERE NOT {bad_order_sql()}
), timed AS (
    SELECT landed_at, {parsed_time_sql('order_purchase_timestamp')} AS purchased FROM good
)
SELECT CAST(date_trunc('month', landed_at) AS DATE) AS landed_month,
       CAST(count(*) AS BIGINT) AS landed,
       CAST(count(*) FILTER (WHERE date_diff('day', CAST(purchased AS DATE), CAST(landed_at AS DATE)) > 30) AS BIGINT) AS late,
       CAST(max(date_diff('day', CAST(purchased AS DATE), CAST(landed_at AS DATE))) AS INTEGER) AS max_lag_days
FROM timed WHERE purchased IS NOT NULL GROUP BY 1"""

STATE_VALUE_AUDIT_SQL = (
    "WITH "
    + CURRENT_CUSTOMERS_SQL
    + f"""
SELECT customer_state, CAST(count(*) AS BIGINT) AS customers,
       customer_state IN {_STATE_CODES_SQL} AS valid,
       CASE WHEN upper(regexp_replace(customer_state, '^[\\t\\n\\x0B\\f\\r\\x{{85}}\\pZ]+|[\\t\\n\\x0B\\f\\r\\x{{85}}\\pZ]+$', '', 'g'))
                 IN {_STATE_CODES_SQL}
            THEN upper(regexp_replace(customer_state, '^[\\t\\n\\x0B\\f\\r\\x{{85}}\\pZ]+|[\\t\\n\\x0B\\f\\r\\x{{85}}\\pZ]+$', '', 'g'))
       END AS cleaned
FROM current_customers GROUP BY customer_state"""
)
