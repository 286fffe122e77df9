"""Sales analyses over the current orders, order items and customers.

- ``average_ticket``: revenue and average order value per month and buyer state.
- ``purchase_cohorts``: persons who return in the months after their first purchase.
- ``fulfilment_times``: hours that orders take at each stage up to delivery.
- ``customer_history``: the successive addresses of every customer.
- ``sales_facts``: every item sold, with its order and the buyer's address at the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine import specs
from vitrine.functions.times import month_start
from vitrine.operators.dedupe import first_per_key
from vitrine.plans.ingest import CUSTOMER_ORDER, good_customer_rows

MONEY = "decimal(22,2)"
UNSOLD_STATUSES = ("canceled", "unavailable")
# Each stage with the times that begin and end it.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handover": ("order_approved_at", "order_delivered_carrier_date"),
    "delivery": ("order_delivered_carrier_date", "order_delivered_customer_date"),
    "total": ("order_purchase_timestamp", "order_delivered_customer_date"),
}


def average_ticket(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, revenue, freight and revenue per order, by purchase month and buyer state.

    Items without a price and orders that were canceled or unavailable do not
    count. Orders without a purchase time have a null month, those of unknown
    buyers a null state. Sales are summed per buyer and month before they meet
    the customers, so a hot buyer brings few rows to that join.
    """
    per_order = items.where("price IS NOT NULL").groupBy("order_id").agg(
        F.sum("price").alias("revenue"), F.sum(F.coalesce("freight_value", F.lit(0))).alias("freight")
    )
    status = F.coalesce(F.lower(F.trim("order_status")), F.lit(""))
    sold = orders.where(~status.isin(*UNSOLD_STATUSES)).select(
        "order_id", "customer_id", month_start("order_purchase_timestamp").alias("purchase_month")
    )
    sums = [F.sum(c).cast(MONEY).alias(c) for c in ("revenue", "freight")]
    per_buyer = sold.join(per_order, "order_id").groupBy("customer_id", "purchase_month").agg(
        F.count(F.lit(1)).alias("orders"), *sums
    )
    return (
        per_buyer.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .groupBy("purchase_month", "customer_state")
        .agg(F.sum("orders").alias("orders"), *sums)
        .withColumn("average_ticket", F.col("revenue").cast("double") / F.col("orders"))
    )


def purchase_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons who purchased so many months after their first purchase, per first month.

    A person is one ``customer_unique_id`` with all its customer ids. Orders
    without a purchase time or of unknown buyers are left out. Purchases are
    reduced to the distinct months of each buyer before they meet the customers.
    """
    months = (
        orders.where("order_purchase_timestamp IS NOT NULL")
        .select("customer_id", month_start("order_purchase_timestamp").alias("month"))
        .distinct()
    )
    persons = (
        months.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.collect_set("month").alias("months"))
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    )
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = persons.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("persons"))
    # Everyone in a cohort purchased in its first month, which therefore has the largest count.
    size = F.max("persons").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("persons") / F.col("cohort_size"))


def fulfilment_times(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and the median and 90th percentile of their hours, per month, buyer state and stage.

    An order counts in each stage that it has both times of, whatever its
    status; negative durations count as they are. Equal durations are counted
    together before the shuffle, so a group's size is bounded by its distinct seconds.
    """
    stages = F.array(
        *[
            F.struct(F.lit(stage).alias("stage"), F.timestamp_diff("SECOND", F.col(start), F.col(end)).alias("seconds"))
            for stage, (start, end) in STAGES.items()
        ]
    )
    timed = orders.select(
        "customer_id", month_start("order_purchase_timestamp").alias("purchase_month"), F.inline(stages)
    ).where("seconds IS NOT NULL")
    return (
        timed.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .groupBy("purchase_month", "customer_state", "stage")
        .agg(F.count(F.lit(1)).alias("orders"), F.percentile("seconds", [0.5, 0.9]).alias("seconds"))
        .select(
            "purchase_month",
            "customer_state",
            "stage",
            "orders",
            (F.col("seconds")[0] / 3600).alias("median_hours"),
            (F.col("seconds")[1] / 3600).alias("p90_hours"),
        )
    )


def customer_history(landing: DataFrame) -> DataFrame:
    """Every version of each customer's row, with the period in which it was current.

    Landings that repeat the current values begin no version; a return to earlier
    values does. Rows that landed together are reduced to one first, so a
    customer's window holds one row per landing time.
    """
    landed = first_per_key(good_customer_rows(landing), ["customer_id", "landed_at"], CUSTOMER_ORDER)
    in_order = Window.partitionBy("customer_id").orderBy("landed_at")
    values = F.struct(*[c for c in specs.CUSTOMER_COLUMNS if c != "customer_id"])
    versions = landed.withColumn("same", values.eqNullSafe(F.lag(values).over(in_order))).where("NOT same")
    valid_to = F.lead("landed_at").over(in_order)
    return versions.select(
        *specs.CUSTOMER_COLUMNS, F.col("landed_at").alias("valid_from"), valid_to.alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())


def sales_facts(items: DataFrame, orders: DataFrame, history: DataFrame) -> DataFrame:
    """One row per item of a current order, with the buyer as known when the order was placed.

    ``history`` holds the versions that ``customer_history`` gives. A purchase before the
    buyer's first version takes the first, an order without a purchase time the last, and
    an unknown buyer gives nulls. A buyer's versions meet its orders as one row, so the
    orders of a hot buyer can be split over tasks and none is repeated for each version.
    """
    buyer = ["customer_unique_id", "customer_city", "customer_state"]
    # The id is taken from the rows: Spark then deals both sides out for the join, which lets it split them.
    versions = history.groupBy("customer_id").agg(
        F.max("customer_id").alias("id"), F.sort_array(F.collect_list(F.struct("valid_from", *buyer))).alias("versions")
    ).select(F.col("id").alias("customer_id"), "versions")
    purchased = F.col("order_purchase_timestamp")
    begun = F.size(F.filter("versions", lambda v: v.valid_from <= purchased))
    place = F.when(purchased.isNull(), F.size("versions")).otherwise(F.greatest(begun, F.lit(1)))
    placed = orders.join(versions, "customer_id", "left").select(
        "order_id", "customer_id", "order_status", purchased, F.get("versions", place - 1).alias("version")
    )
    return items.join(placed, "order_id").select(
        *specs.ORDER_ITEM_COLUMNS, "customer_id", "order_status", purchased, *[F.col("version")[c].alias(c) for c in buyer]
    )
