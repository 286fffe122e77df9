"""Jobs that look after stored data: standard addresses, orders rescued from the quarantine, erasure."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from vitrine import specs
from vitrine.jobs.base import CURRENT_CUSTOMERS_SQL, CURRENT_ORDERS_SQL, STATE_CODES_SQL, TIME_COLUMNS, current_customers
from vitrine.jobs.cycle import open_warehouse
from vitrine.plans import addresses, cycle, erasure, ingest, replay, upsert
from vitrine.sources.landing import Sources
from vitrine.sources.tables import stage


def standard_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current customers with zip codes, cities and states in one standard form."""
    return addresses.standard_addresses(current_customers(spark, source_dir))


def replay_quarantined_orders(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge newly landed orders, then those whose times are readable in another notation.

    The second kind comes from the stored quarantine, which keeps only what stays
    unreadable. Returns the merged orders.
    """
    wh = open_warehouse(spark, warehouse)
    upsert.apply_batches(
        Sources(spark, source_dir).order_landing(),
        specs.ORDERS,
        wh,
        ingest.order_is_bad(),
        ingest.ORDER_ORDER,
        ingest.type_orders,
        [],
        ingest.order_reasons(),
    )
    return replay.replay_quarantined_orders(spark, wh)


def erase_inactive_persons(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    as_of: _dt.date = specs.DEFAULT_AS_OF,
    keep_days: int = 730,
) -> DataFrame:
    """Ingest and publish from a copy of the landings, then erase persons inactive for two years everywhere.

    The landings themselves are left alone. Returns the customer table of those who stay.
    """
    wh = open_warehouse(spark, warehouse)
    source = Sources(spark, source_dir)
    copies = [
        stage(rows, spec, wh.path(spec)).commit(spark)
        for rows, spec in (
            (source.customer_landing(), specs.CUSTOMER_LANDING), (source.order_landing(), specs.ORDER_LANDING)
        )
    ]
    cycle.publish_from_landing(*copies, wh, as_of, specs.DEFAULT_WINDOW_DAYS)
    return erasure.erase_inactive_persons(spark, wh, as_of, keep_days)


# Reference SQL (DuckDB) stating what each job above returns.

_WS = r"[\t\n\v\f\r\x{85}\p{Z}]"


def _stripped(value: str) -> str:
    return rf"regexp_replace({value}, '\A{_WS}+|{_WS}+\z', '', 'g')"


STANDARD_ADDRESSES_SQL = (
    "WITH "
    + CURRENT_CUSTOMERS_SQL
    + f""",
plain AS (
    SELECT customer_id, customer_unique_id,
           CASE WHEN regexp_full_match({_stripped('customer_zip_code_prefix')}, '[0-9]{{1,5}}')
                THEN lpad({_stripped('customer_zip_code_prefix')}, 5, '0') END AS zip,
           nullif(regexp_replace({_stripped('lower(customer_city)')}, '{_WS}+', ' ', 'g'), '') AS city,
           CASE WHEN upper({_stripped('customer_state')}) IN {STATE_CODES_SQL}
                THEN upper({_stripped('customer_state')}) END AS state
    FROM current_customers
),
spellings AS (
    SELECT city, first_value(city) OVER (
        PARTITION BY strip_accents(city) ORDER BY count(*) DESC, city) AS usual_city
    FROM plain WHERE city IS NOT NULL GROUP BY city
),
zip_states AS (
    SELECT zip, state AS usual_state FROM plain WHERE zip IS NOT NULL AND state IS NOT NULL
    GROUP BY zip, state QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, state) = 1
)
SELECT customer_id, customer_unique_id, zip AS customer_zip_code_prefix, usual_city AS customer_city,
       coalesce(state, usual_state) AS customer_state
FROM plain LEFT JOIN spellings USING (city) LEFT JOIN zip_states USING (zip)"""
)


def _any_time_sql(column: str) -> str:
    """DuckDB expression: a time text in any notation that a replay reads, or null."""
    text = _stripped(column)
    clock = "[0-9]{1,2}:[0-5]?[0-9]:[0-5]?[0-9]"
    return f"""CASE
        WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} {clock}')
            THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
            THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ')
        WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} {clock}')
            THEN try_strptime({text}, '%d/%m/%Y %H:%M:%S') END"""


REPLAY_QUARANTINED_ORDERS_SQL = f"""
WITH readable AS (
    SELECT order_id, customer_id, order_status, source_file, landed_at,
           {", ".join(f"{_any_time_sql(c)} AS {c}" for c in TIME_COLUMNS)}
    FROM order_landing
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
      AND {" AND ".join(
          f"(coalesce(lower({_stripped(c)}), '') IN ('', 'n/a') OR ({_any_time_sql(c)}) IS NOT NULL)"
          for c in TIME_COLUMNS)}
)
SELECT order_id, customer_id, nullif(order_status, '') AS order_status, {", ".join(TIME_COLUMNS)}
FROM readable
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY landed_at DESC NULLS LAST, customer_id NULLS LAST, order_status NULLS LAST,
             {", ".join(f"{c} NULLS LAST" for c in TIME_COLUMNS)}, source_file NULLS LAST) = 1"""


ERASE_INACTIVE_PERSONS_SQL = (
    "WITH "
    + CURRENT_CUSTOMERS_SQL
    + ","
    + CURRENT_ORDERS_SQL
    + """,
activity AS (
    SELECT customer_id, landed_at AS seen_at FROM customer_landing
    UNION ALL SELECT customer_id, order_purchase_timestamp FROM current_orders
),
persons AS (
    SELECT customer_unique_id FROM current_customers JOIN activity USING (customer_id)
    GROUP BY customer_unique_id HAVING date_diff('day', CAST(max(seen_at) AS DATE), DATE '2025-12-31') <= 730
)
SELECT * FROM current_customers WHERE customer_unique_id IN (SELECT customer_unique_id FROM persons)"""
)
