"""Consumer queries on the published products.

Sorts always end in the table key so results are reproducible, and every
top-k is a sort plus limit, which Spark plans as a per-partition top-k
(``TakeOrderedAndProject``) instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import specs

AUDIENCE_COLUMNS = [
    "customer_id",
    "customer_unique_id",
    "customer_state",
    "ultima_compra",
    "dias_desde_ultima_compra",
]



def _by_size() -> list:
    return [F.col("total_clientes").desc(), F.col("customer_state").asc()]


def _newest() -> list:
    return [F.col("ultima_compra").desc_nulls_last(), F.col("customer_id").asc()]


def state_distribution(by_state: DataFrame) -> DataFrame:
    """All states with their customer counts, largest first."""
    return by_state.select("customer_state", "total_clientes").orderBy(*_by_size())


def total_customers(by_state: DataFrame) -> DataFrame:
    """National total as one row; null on an empty product."""
    return by_state.agg(F.sum("total_clientes").cast("bigint").alias("total_geral"))


def top_states(by_state: DataFrame, k: int = 5) -> DataFrame:
    """The k states with the most customers."""
    return state_distribution(by_state).limit(k)


def most_recent(active: DataFrame, k: int = 100) -> DataFrame:
    """The k active customers with the fewest days since their last purchase."""
    return active.orderBy(
        F.col("dias_desde_ultima_compra").asc_nulls_last(), F.col("customer_id").asc()
    ).limit(k)


def active_total(active: DataFrame) -> DataFrame:
    """Number of active customers, as one row (0 when empty)."""
    return active.agg(F.count(F.lit(1)).alias("total_clientes_ativos"))


def active_by_state(active: DataFrame) -> DataFrame:
    """Active customers per state, largest first."""
    return (
        active.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("total_ativos"))
        .orderBy(F.col("total_ativos").desc(), F.col("customer_state").asc())
    )


def campaign_audience(active: DataFrame, state: str = "RJ") -> DataFrame:
    """Active customers of one state, newest purchase first.

    The equality is on the bare partition column, so on the published table
    only that state's folder is read.
    """
    return (
        active.where(F.col("customer_state") == F.lit(state))
        .select(*AUDIENCE_COLUMNS)
        .orderBy(*_newest())
    )


def retention_audience(active: DataFrame, recent: int = 30) -> DataFrame:
    """Active customers who bought within ``recent`` days, newest purchase first."""
    return (
        active.where(F.col("dias_desde_ultima_compra") <= recent)
        .select(*AUDIENCE_COLUMNS)
        .orderBy(*_newest())
    )


def snapshot_counts(active: DataFrame) -> DataFrame:
    """Active customers per snapshot date held in the product."""
    return active.groupBy("data_referencia").agg(F.count(F.lit(1)).alias("total_ativos"))


def state_coverage(by_state: DataFrame, active: DataFrame) -> DataFrame:
    """Per state, total customers beside active customers (0 when none).

    Active rows are counted per state before the join, so the join sees one
    row per state on each side instead of the whole active product.
    """
    active_counts = active.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("clientes_ativos")
    )
    return (
        by_state.select("customer_state", "total_clientes")
        .join(active_counts, "customer_state", "left")
        .select(
            "customer_state",
            "total_clientes",
            F.coalesce(F.col("clientes_ativos"), F.lit(0)).cast("bigint").alias("clientes_ativos"),
        )
        .orderBy(*_by_size())
    )


def preview(df: DataFrame, order_col: str | None = "customer_state", key: str | None = None,
            n: int = specs.PREVIEW_ROWS) -> DataFrame:
    """Saved preview: the first n rows by ``order_col`` descending (any n without one)."""
    if order_col is None:
        return df.limit(n)
    order = [F.col(order_col).desc()]
    if key is not None:
        order.append(F.col(key).asc())
    return df.orderBy(*order).limit(n)


def active_persons_by_state(active: DataFrame) -> DataFrame:
    """Active customer ids and the distinct persons behind them, per state."""
    return active.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("active_ids"),
        F.count_distinct("customer_unique_id").alias("persons"),
    )
