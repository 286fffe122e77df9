"""The two data products and the last-purchase aggregate they rest on.

``clientes_por_estado_v1`` counts customers per stored state value.
``clientes_ativos_v1`` lists customers whose last purchase lies within
``days`` calendar days of the snapshot date, bound included; purchases after
the snapshot date give negative day counts and are kept.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import specs
from vitrine.functions.times import days_between, midnight
from vitrine.operators.dedupe import first_per_key


def last_purchase(orders: DataFrame, since: _dt.date | None = None) -> DataFrame:
    """Latest non-null purchase time per buyer, as ``(customer_id, ultima_compra)``.

    With ``since``, only purchases on or after that date are considered. A
    maximum reaches a date exactly when some purchase does, so this gives the
    same rows as filtering on the maximum afterwards, but the filter runs
    before the shuffle (and reaches the Parquet scan when ``orders`` is a table).
    """
    ts = F.col("order_purchase_timestamp")
    rows = orders.where(ts.isNotNull())
    if since is not None:
        rows = rows.where(ts >= F.lit(midnight(since)).cast("timestamp_ntz"))
    return rows.groupBy("customer_id").agg(F.max(ts).alias("ultima_compra"))


def customers_by_state(customers: DataFrame, as_of: _dt.date = specs.DEFAULT_AS_OF) -> DataFrame:
    """Rows per stored ``customer_state``, stamped with the snapshot date."""
    return customers.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_clientes"),
    ).select(
        "customer_state",
        "total_clientes",
        F.lit(as_of).alias("data_referencia"),
    )


def active_customers(
    customers: DataFrame,
    orders: DataFrame,
    as_of: _dt.date = specs.DEFAULT_AS_OF,
    days: int = specs.DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Customers whose last purchase is at most ``days`` calendar days before ``as_of``.

    Every order counts whatever its status, the grain is ``customer_id``, and
    only customers present in both inputs appear.
    """
    since = as_of - _dt.timedelta(days=days)
    recent = last_purchase(orders, since=since)
    joined = customers.select("customer_id", "customer_unique_id", "customer_state").join(
        recent, "customer_id", "inner"
    )
    dias = days_between(as_of, "ultima_compra")
    return joined.select(
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "ultima_compra",
        dias.alias("dias_desde_ultima_compra"),
        F.lit(True).alias("ativo"),
        F.lit(as_of).alias("data_referencia"),
    ).where(F.col("dias_desde_ultima_compra") <= days)


def active_persons(
    customers: DataFrame,
    orders: DataFrame,
    as_of: _dt.date = specs.DEFAULT_AS_OF,
    days: int = specs.DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """The active product per person, who may hold several customer ids.

    A person is active when one of its customers is, and takes time and state from
    the customer who bought last (at equal times the smallest id).
    """
    active = active_customers(customers, orders, as_of, days)
    latest = first_per_key(active, ["customer_unique_id"], [("ultima_compra", "desc"), ("customer_id", "asc")])
    return latest.select(*specs.CLIENTES_ATIVOS_V2.columns)
