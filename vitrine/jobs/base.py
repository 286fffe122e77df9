"""Shared inputs of the jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from vitrine import specs
from vitrine.plans import ingest, products
from vitrine.sources.landing import Sources


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current customer rows built from the customer landing."""
    return ingest.current_customers(Sources(spark, source_dir).customer_landing())


def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current typed order rows built from the order landing."""
    return ingest.current_orders(Sources(spark, source_dir).order_landing())


def current_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current typed order items built from the order item landing."""
    return ingest.current_order_items(Sources(spark, source_dir).order_item_landing())


def by_state(
    spark: SparkSession, source_dir: str, as_of: _dt.date = specs.DEFAULT_AS_OF
) -> DataFrame:
    """The by-state product over the current customers."""
    return products.customers_by_state(current_customers(spark, source_dir), as_of)


def active(
    spark: SparkSession,
    source_dir: str,
    as_of: _dt.date = specs.DEFAULT_AS_OF,
    days: int = specs.DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """The active-customer product over the current customers and orders."""
    return products.active_customers(
        current_customers(spark, source_dir), current_orders(spark, source_dir), as_of, days
    )


# Reference SQL (DuckDB) for the current customer and order rows. Queries
# over them start with ``WITH`` + one or both of these fragments; every source
# table is a view under its own name.

def current_customers_sql(name: str = "current_customers", where: str = "TRUE") -> str:
    """DuckDB fragment: the current customer rows among landing rows matching ``where``."""
    return f"""
{name} AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
           customer_city, customer_state
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY landed_at DESC NULLS LAST,
                     customer_unique_id ASC NULLS LAST,
                     customer_zip_code_prefix ASC NULLS LAST,
                     customer_city ASC NULLS LAST,
                     customer_state ASC NULLS LAST,
                     source_file ASC NULLS LAST) AS rn
        FROM customer_landing
        WHERE customer_id IS NOT NULL
          AND customer_unique_id IS NOT NULL
          AND customer_state IS NOT NULL
          AND ({where})
    ) WHERE rn = 1
)"""


CURRENT_CUSTOMERS_SQL = current_customers_sql()

TIME_COLUMNS = specs.ORDER_TIME_COLUMNS

# The state codes as a DuckDB list literal.
STATE_CODES_SQL = "(" + ", ".join(f"'{c}'" for c in specs.STATE_CODES) + ")"


def parsed_time_sql(column: str) -> str:
    """DuckDB expression: a landing time text parsed, or null when it does not parse."""
    return (
        f"CASE WHEN regexp_full_match({column}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-5][0-9]:[0-5][0-9]') "
        f"THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END"
    )


def bad_order_sql() -> str:
    """DuckDB predicate: the landed order row is quarantined."""
    parts = ["order_id IS NULL", "customer_id IS NULL"]
    parts += [f"({c} IS NOT NULL AND ({parsed_time_sql(c)}) IS NULL)" for c in TIME_COLUMNS]
    return "(" + " OR ".join(parts) + ")"


def current_orders_sql(name: str = "current_orders", where: str = "TRUE") -> str:
    """DuckDB fragment: the current typed order rows among landing rows matching ``where``."""
    times = ", ".join(f"{parsed_time_sql(c)} AS {c}" for c in TIME_COLUMNS)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in TIME_COLUMNS)
    return f"""
{name} AS (
    SELECT order_id, customer_id, NULLIF(order_status, '') AS order_status, {times}
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY landed_at DESC NULLS LAST, customer_id ASC NULLS LAST,
                     order_status ASC NULLS LAST, {order},
                     source_file ASC NULLS LAST) AS rn
        FROM order_landing
        WHERE NOT {bad_order_sql()} AND ({where})
    ) WHERE rn = 1
)"""


CURRENT_ORDERS_SQL = current_orders_sql()

CURRENT_ORDER_ITEMS_SQL = """
current_order_items AS (
    SELECT order_id, item_number, product_id, CAST(price AS DECIMAL(12,2)) AS price,
           CAST(freight_value AS DECIMAL(12,2)) AS freight_value
    FROM (
        SELECT * FROM order_item_landing
        WHERE order_id IS NOT NULL AND item_number IS NOT NULL
          AND coalesce(regexp_full_match(price, '[0-9]{1,10}[.][0-9]{2}'), TRUE)
          AND coalesce(regexp_full_match(freight_value, '[0-9]{1,10}[.][0-9]{2}'), TRUE)
        QUALIFY row_number() OVER (
            PARTITION BY order_id, item_number
            ORDER BY landed_at DESC NULLS LAST, product_id NULLS LAST, price NULLS LAST,
                     freight_value NULLS LAST, source_file NULLS LAST) = 1
    )
)"""


def active_sql(as_of: str = "2025-12-31", days: int = specs.DEFAULT_WINDOW_DAYS) -> str:
    """DuckDB fragment ``active`` (needs both fragments above in the same WITH)."""
    return f"""
last_purchase AS (
    SELECT customer_id, max(order_purchase_timestamp) AS ultima_compra
    FROM current_orders WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY customer_id
),
active AS (
    SELECT c.customer_id, c.customer_unique_id, c.customer_state, l.ultima_compra,
           CAST(date_diff('day', CAST(l.ultima_compra AS DATE), DATE '{as_of}') AS INTEGER)
               AS dias_desde_ultima_compra,
           TRUE AS ativo, DATE '{as_of}' AS data_referencia
    FROM current_customers c JOIN last_purchase l USING (customer_id)
    WHERE date_diff('day', CAST(l.ultima_compra AS DATE), DATE '{as_of}') <= {days}
)"""


def by_state_sql(as_of: str = "2025-12-31") -> str:
    """DuckDB fragment ``by_state`` (needs the customers fragment)."""
    return f"""
by_state AS (
    SELECT customer_state, CAST(count(*) AS BIGINT) AS total_clientes,
           DATE '{as_of}' AS data_referencia
    FROM current_customers GROUP BY customer_state
)"""


WITH_ACTIVE = "WITH " + ",".join([CURRENT_CUSTOMERS_SQL, CURRENT_ORDERS_SQL, active_sql()])
WITH_BY_STATE = "WITH " + ",".join([CURRENT_CUSTOMERS_SQL, by_state_sql()])
WITH_BOTH = "WITH " + ",".join(
    [CURRENT_CUSTOMERS_SQL, CURRENT_ORDERS_SQL, active_sql(), by_state_sql()]
)
