"""Analytics over the serving API's call log.

Rows that share a ``call_id`` are copies of one call, so the log is first
reduced to distinct rows (a hash aggregate that is combined map-side). Every
result is then a grouped aggregate with partial aggregation, so an API key
making a third of all calls is spread over many tasks before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import specs
from vitrine.functions.states import classify_state, clean_state
from vitrine.functions.times import month_start


def distinct_calls(calls: DataFrame) -> DataFrame:
    """Each call once (copies share every column, so whole-row distinct suffices)."""
    return calls.distinct()


def latency_percentiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per route and month, with exact counts.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    1/accuracy of the group's size) and merges sketches across tasks.
    """
    lat = F.col("latency_ms")
    pct = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    return (
        distinct_calls(calls)
        .groupBy("route", month_start("called_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(lat.isNull()).alias("timeouts"),
            pct.alias("p"),
            F.count(lat).alias("timed"),
            F.count_if(lat > specs.LATENCY_GOAL_MS).alias("over"),
        )
        .select(
            "route",
            "month",
            "calls",
            "timeouts",
            F.col("p")[0].cast("int").alias("p50"),
            F.col("p")[1].cast("int").alias("p95"),
            F.col("p")[2].cast("int").alias("p99"),
            F.when(F.col("timed") > 0, F.col("over") / F.col("timed")).alias("over_goal_share"),
        )
    )


def latency_goal_breaches(calls: DataFrame) -> DataFrame:
    """Per route and day: calls, calls slower than the goal, and timeouts."""
    return breach_counts(distinct_calls(calls))


def breach_counts(calls: DataFrame) -> DataFrame:
    """Per route and day counts over calls that are already distinct."""
    lat = F.col("latency_ms")
    return (
        calls.groupBy("route", F.to_date("called_at").alias("call_date"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(lat > specs.LATENCY_GOAL_MS).alias("slow"),
            F.count_if(lat.isNull()).alias("timed_out"),
        )
    )


def calls_by_state(calls: DataFrame) -> DataFrame:
    """Daily active-endpoint calls per requested state; invalid requests left out."""
    active_calls = distinct_calls(calls).where(F.col("route") == specs.ROUTE_ACTIVE)
    return (
        active_calls.where(classify_state("estado") != "invalid")
        .groupBy(
            F.to_date("called_at").alias("call_date"),
            clean_state("estado").alias("estado_clean"),
        )
        .agg(F.count(F.lit(1)).alias("calls"))
    )


def usage_by_key(calls: DataFrame) -> DataFrame:
    """Monthly calls per key, invalid requests, busiest second and throttle breach."""
    invalid = (F.col("route") == specs.ROUTE_ACTIVE) & (classify_state("estado") == "invalid")
    per_second = (
        distinct_calls(calls)
        .groupBy(
            "api_key",
            month_start("called_at").alias("month"),
            F.substring(F.col("called_at").cast("string"), 1, 19).alias("second"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(invalid).alias("invalid"))
    )
    return (
        per_second.groupBy("api_key", "month")
        .agg(
            F.sum("n").cast("bigint").alias("calls"),
            F.sum("invalid").cast("bigint").alias("invalid"),
            F.max("n").alias("peak_per_second"),
        )
        .withColumn("over_throttle", F.col("peak_per_second") > specs.THROTTLE_PER_SECOND)
    )
