"""Further products named in the product registry, built on the same tables.

- ``late_deliveries``: delivered orders that reached the customer after the
  promised date, with the buyer's state (partition key) and the days late.
- ``customers_by_city``: customers per state and city as stored.
- ``orders_by_status_month``: orders per status and purchase month.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import specs
from vitrine.functions.times import month_start


def late_deliveries(
    orders: DataFrame, customers: DataFrame, as_of: _dt.date = specs.DEFAULT_AS_OF
) -> DataFrame:
    """Orders delivered on a later calendar day than estimated, with the buyer's state.

    Orders of unknown buyers are kept with a null state, so no late delivery
    is lost; the filter runs before the join, so only late orders are shuffled
    to meet the customer table.
    """
    delivered = F.col("order_delivered_customer_date")
    promised = F.col("order_estimated_delivery_date")
    days_late = F.datediff(F.to_date(delivered), F.to_date(promised))
    late = orders.where(delivered.isNotNull() & promised.isNotNull() & (days_late > 0)).select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        promised.alias("order_estimated_delivery_date"),
        delivered.alias("order_delivered_customer_date"),
        days_late.alias("dias_atraso"),
    )
    return late.join(customers.select("customer_id", "customer_state"), "customer_id", "left").select(
        "order_id",
        "customer_id",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
        "order_delivered_customer_date",
        "dias_atraso",
        F.lit(as_of).alias("data_referencia"),
    )


def customers_by_city(
    customers: DataFrame, as_of: _dt.date = specs.DEFAULT_AS_OF
) -> DataFrame:
    """Customer rows per stored (state, city); a null city is a group of its own."""
    return (
        customers.groupBy("customer_state", "customer_city")
        .agg(F.count(F.lit(1)).alias("total_clientes"))
        .withColumn("data_referencia", F.lit(as_of))
    )


def orders_by_status_month(orders: DataFrame) -> DataFrame:
    """Orders per stored status and purchase month (null status and month are groups)."""
    return orders.groupBy(
        "order_status", month_start("order_purchase_timestamp").alias("month")
    ).agg(F.count(F.lit(1)).alias("orders"))
