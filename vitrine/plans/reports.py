"""Reports over the landing area and the ingested tables.

Several reports need "distinct whole rows" next to plain row counts. They
first group by the whole row (counting copies), then aggregate those groups,
so each distinct count is a plain count and no single task ever holds a whole
file or key: every stage is a partial-then-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.states import clean_state, is_state_code
from vitrine.functions.times import days_between, month_start, parse_landing_time
from vitrine.plans.ingest import good_order_rows, order_is_bad


def _copies(df: DataFrame) -> DataFrame:
    """Distinct whole rows with their number of copies in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def landing_file_audit(order_landing: DataFrame) -> DataFrame:
    """Per landing file: rows landed and quarantined, exact repeats, distinct orders."""
    rows = _copies(order_landing).withColumn("bad", order_is_bad())
    per_order = rows.groupBy("source_file", "order_id").agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("bad"), F.col("copies")).otherwise(0)).alias("bad"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return per_order.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("rows_landed"),
        F.sum("bad").cast("bigint").alias("rows_bad"),
        (F.sum("copies") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.count("order_id").alias("distinct_orders"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def duplicate_keys(landing: DataFrame, table_name: str, key: str) -> DataFrame:
    """Keys of one landing table that occur in more than one row."""
    per_row = _copies(landing.where(F.col(key).isNotNull()))
    return (
        per_row.groupBy(key)
        .agg(
            F.sum("copies").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("row_count") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).alias("key_value"),
            "row_count",
            "distinct_rows",
            "first_landed_at",
            "last_landed_at",
        )
    )


def duplicate_keys_report(customer_landing: DataFrame, order_landing: DataFrame) -> DataFrame:
    """Keys landed more than once in either landing table."""
    return duplicate_keys(customer_landing, "customer_landing", "customer_id").unionByName(
        duplicate_keys(order_landing, "order_landing", "order_id")
    )


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose buyer is not a customer of the customer table.

    Buyers are reduced to distinct ids first (combined map-side, so a buyer
    with a third of all orders becomes one row), checked against the customer
    table, and only then are the orders matched to the few unknown buyers.
    Adaptive execution broadcasts that set when it is small. Otherwise both sides
    are shuffled for the join itself, which lets it split a hot buyer's orders.
    """
    buyers = orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    unknown = buyers.join(customers.select("customer_id"), "customer_id", "left_anti")
    # As a new expression the key no longer counts as partitioned; only a shuffle made for the
    # join can be split.
    unknown = unknown.select(F.concat("customer_id", F.lit("")).alias("customer_id"))
    return orders.join(unknown, "customer_id", "left_semi").select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    )


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers that no order refers to, whatever its status or time."""
    buyers = orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return customers.join(buyers, "customer_id", "left_anti").select(
        "customer_id", "customer_unique_id", "customer_state"
    )


def rows_by(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` as stored; null is one group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def late_order_report(order_landing: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per landing month: good distinct rows with a purchase time, how many were late."""
    good = (
        good_order_rows(order_landing)
        .withColumn("purchased", parse_landing_time("order_purchase_timestamp"))
        .where(F.col("purchased").isNotNull())
        .distinct()
    )
    lag = days_between(F.to_date("landed_at"), "purchased")
    return (
        good.select(month_start("landed_at").alias("landed_month"), lag.alias("lag_days"))
        .groupBy("landed_month")
        .agg(
            F.count(F.lit(1)).alias("landed"),
            F.count_if(F.col("lag_days") > late_after_days).alias("late"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )


def state_value_audit(customers: DataFrame) -> DataFrame:
    """Every stored state value, whether it is a code, and what it cleans to."""
    return (
        customers.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(
            "customer_state",
            "customers",
            F.coalesce(is_state_code("customer_state"), F.lit(False)).alias("valid"),
            clean_state("customer_state").alias("cleaned"),
        )
    )


def approx_buyers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and estimated distinct buyers per purchase month (HyperLogLog++)."""
    ts = F.col("order_purchase_timestamp")
    return (
        orders.where(ts.isNotNull())
        .groupBy(month_start(ts).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("buyers"),
        )
    )


def approx_persons_by_state(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact customers and estimated distinct persons per stored state."""
    return customers.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("persons"),
    )
