"""The active-customer product seen over time.

``daily_active_counts`` answers "how many customers per state were active on
each day of a period" without materialising customers x days. Each purchase
covers the days [purchase, purchase + window]; per customer those intervals
are merged into islands, clipped to the period, and turned into +1/-1 events
per state. A running sum over the events gives the count on each event day,
which holds until the next event. Work grows with the number of purchase days,
not with customers times days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine import specs
from vitrine.functions.times import days_between, midnight
from vitrine.plans.products import last_purchase


def active_islands(
    customers: DataFrame, orders: DataFrame, start: _dt.date, end: _dt.date, days: int
) -> DataFrame:
    """Per customer, the maximal runs of days in [start, end] on which it is active."""
    first_useful = start - _dt.timedelta(days=days)
    ts = F.col("order_purchase_timestamp")
    purchase_days = (
        orders.where(
            (ts >= F.lit(midnight(first_useful)).cast("timestamp_ntz"))
            & (ts < F.lit(midnight(end + _dt.timedelta(days=1))).cast("timestamp_ntz"))
        )
        .select("customer_id", F.to_date(ts).alias("day"))
        # One row per customer and day: a buyer with a third of all orders
        # shrinks to at most one row per day of the period here, map-side.
        .distinct()
    )
    by_customer = Window.partitionBy("customer_id").orderBy("day")
    prev = F.lag("day").over(by_customer)
    islands = (
        purchase_days.withColumn(
            "starts", F.when(prev.isNull() | (F.datediff("day", prev) > days + 1), 1).otherwise(0)
        )
        .withColumn("island", F.sum("starts").over(by_customer))
        .groupBy("customer_id", "island")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .select(
            "customer_id",
            F.greatest(F.col("first_day"), F.lit(start)).alias("from_day"),
            F.least(F.date_add(F.col("last_day"), days), F.lit(end)).alias("to_day"),
        )
        .where(F.col("from_day") <= F.col("to_day"))
    )
    return islands.join(customers.select("customer_id", "customer_state"), "customer_id")


def daily_active_counts(
    customers: DataFrame,
    orders: DataFrame,
    start: _dt.date = _dt.date(2025, 1, 1),
    end: _dt.date = _dt.date(2025, 12, 31),
    days: int = specs.DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Active customers per state for every day in [start, end] (days with none omitted)."""
    islands = active_islands(customers, orders, start, end, days)
    events = (
        islands.select(
            "customer_state",
            F.explode(
                F.array(
                    F.struct(F.col("from_day").alias("day"), F.lit(1).alias("delta")),
                    F.struct(F.date_add("to_day", 1).alias("day"), F.lit(-1).alias("delta")),
                )
            ).alias("e"),
        )
        .groupBy("customer_state", F.col("e.day").alias("day"))
        .agg(F.sum("e.delta").alias("delta"))
    )
    # Per state there are at most two events per day of the period.
    by_state = Window.partitionBy("customer_state").orderBy("day")
    levels = events.select(
        "customer_state",
        "day",
        F.sum("delta").over(by_state).alias("active"),
        F.lead("day").over(by_state).alias("next_day"),
    ).where((F.col("active") > 0) & (F.col("day") <= F.lit(end)))
    last = F.least(F.date_sub(F.coalesce("next_day", F.lit(end + _dt.timedelta(days=1))), 1), F.lit(end))
    return levels.select(
        F.explode(F.sequence("day", last)).alias("snapshot_date"),
        "customer_state",
        F.col("active").cast("bigint").alias("active"),
    )


def landed_by(landing: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Landing rows that had landed by ``cutoff`` (pushed down to the scan)."""
    return landing.where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp_ntz"))


def active_diff(
    customers: DataFrame,
    orders: DataFrame,
    d1: _dt.date,
    d2: _dt.date,
    days: int = specs.DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Customers active on exactly one of two snapshot dates: 'entered' or 'left'.

    Both snapshots share one last-purchase aggregate, so the orders are
    shuffled once instead of once per snapshot.
    """
    recent = last_purchase(orders, since=min(d1, d2) - _dt.timedelta(days=days))
    both = customers.select("customer_id", "customer_state").join(recent, "customer_id")
    in_a = days_between(d1, "ultima_compra") <= days
    in_b = days_between(d2, "ultima_compra") <= days
    return both.where(in_a != in_b).select(
        "customer_id",
        "customer_state",
        F.when(in_b, F.lit("entered")).otherwise(F.lit("left")).alias("change"),
    )
