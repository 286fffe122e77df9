"""Data checks of an ingest-and-publish cycle.

Each check returns a small DataFrame of measured values with a ``passed``
flag; nothing is collected to the driver. Values are computed again from the
ingested tables independently of the product code where that is the point of
the check (last purchase, active count), so a bug in the product plan shows up
as a failed check instead of being repeated by it.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine import specs
from vitrine.functions.states import is_two_capitals
from vitrine.functions.times import days_between
from vitrine.plans.ingest import customer_is_bad, order_is_bad


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Put one-row aggregates side by side as a single row.

    Each column is filled by exactly one of the frames, so stacking them and
    taking the maximum per column lines the values up without a join.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def required_columns(
    spark: SparkSession, present: dict[str, list[str]], declared: dict[str, tuple[str, ...]]
) -> DataFrame:
    """One row per table and declared column: is a column of exactly that name present."""
    rows = [
        (table, column, column in present[table])
        for table, columns in declared.items()
        for column in columns
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def non_empty(subjects: dict[str, DataFrame]) -> DataFrame:
    """Row count of each subject and whether it has any row."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("subject"),
                "row_count",
                (F.col("row_count") > 0).alias("passed"),
            )
            for name, df in subjects.items()
        ]
    )


def landed_figures(landing: DataFrame, bad: Column, key: str) -> DataFrame:
    """One row: landed rows, bad rows and distinct keys among the good ones."""
    judged = landing.select(key, bad.alias("bad"))
    return judged.agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if("bad").alias("bad_rows"),
        F.count_distinct(F.when(~F.col("bad"), F.col(key))).alias("good_keys"),
    )


def added_figures(new: DataFrame, earlier: DataFrame, bad: Column, key: str) -> DataFrame:
    """What ``new`` rows add to the figures of the ``earlier`` ones of a landing.

    A key counts only if no earlier good row has it. Of the earlier rows, just those
    with a key that landed again are judged.
    """
    good_key = F.when(~bad, F.col(key))
    again = earlier.join(new.where(~bad).select(key).distinct(), key, "left_semi")
    known = again.agg(F.count_distinct(good_key).alias("known_keys"))
    return _one_row(landed_figures(new, bad, key), known).select(
        "landed_rows", "bad_rows", (F.col("good_keys") - F.col("known_keys")).alias("good_keys")
    )


def customer_figures(landing: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Figures of landed customer rows, or what they add to those of ``earlier`` rows."""
    args = (customer_is_bad(), "customer_id")
    return landed_figures(landing, *args) if earlier is None else added_figures(landing, earlier, *args)


def order_figures(landing: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Figures of landed order rows, or what they add to those of ``earlier`` rows."""
    args = (order_is_bad(), "order_id")
    return landed_figures(landing, *args) if earlier is None else added_figures(landing, earlier, *args)


def _reconcile(entity: str, landed: DataFrame, table: DataFrame) -> DataFrame:
    stored = table.agg(F.count(F.lit(1)).alias("table_rows"))
    good = F.col("landed_rows") - F.col("bad_rows")
    return (
        _one_row(landed, stored)
        .select(
            F.lit(entity).alias("entity"),
            "landed_rows",
            "bad_rows",
            (good - F.col("good_keys")).alias("duplicates_removed"),
            "table_rows",
        )
        .withColumn(
            "passed",
            F.col("landed_rows") - F.col("bad_rows") - F.col("duplicates_removed")
            == F.col("table_rows"),
        )
    )


def reconciled(
    landed_customers: DataFrame, customers: DataFrame, landed_orders: DataFrame, orders: DataFrame
) -> DataFrame:
    """``row_count`` from the figures of both landings."""
    return _reconcile("customers", landed_customers, customers).unionByName(
        _reconcile("orders", landed_orders, orders)
    )


def row_count(
    customer_landing: DataFrame,
    customers: DataFrame,
    order_landing: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Landed rows minus quarantined minus duplicates equals table rows, per entity."""
    return reconciled(customer_figures(customer_landing), customers, order_figures(order_landing), orders)


def unique(subjects: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per subject: rows, distinct non-null keys, null keys; passes when keys are unique."""
    frames = []
    for name, (df, key) in subjects.items():
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.col(key)).alias("distinct_keys"),
                F.count_if(F.col(key).isNull()).alias("null_keys"),
            ).select(
                F.lit(name).alias("subject"),
                "row_count",
                "distinct_keys",
                "null_keys",
                (
                    (F.col("row_count") == F.col("distinct_keys")) & (F.col("null_keys") == 0)
                ).alias("passed"),
            )
        )
    return _union(frames)


def total(by_state: DataFrame, customers: DataFrame) -> DataFrame:
    """The by-state product sums to the customer table's row count."""
    product = by_state.agg(F.sum("total_clientes").cast("bigint").alias("product_total"))
    source = customers.agg(F.count(F.lit(1)).alias("source_rows"))
    return _one_row(product, source).select(
        "product_total",
        "source_rows",
        F.coalesce(F.col("product_total") == F.col("source_rows"), F.lit(False)).alias("passed"),
    )


def populated(subjects: dict[str, DataFrame]) -> DataFrame:
    """Per subject: rows and distinct non-null states; passes when both are positive."""
    return _union(
        [
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct("customer_state").alias("states"),
            ).select(
                F.lit(name).alias("subject"),
                "row_count",
                "states",
                ((F.col("row_count") > 0) & (F.col("states") > 0)).alias("passed"),
            )
            for name, df in subjects.items()
        ]
    )


def window(active: DataFrame, days: int) -> DataFrame:
    """No active row lies beyond the window (or lacks a day count) or is inactive."""
    dias = F.col("dias_desde_ultima_compra")
    return active.agg(
        F.count_if(dias.isNull() | (dias > days)).alias("outside_window"),
        F.count_if(~F.coalesce(F.col("ativo"), F.lit(False))).alias("not_active"),
    ).select(
        "outside_window",
        "not_active",
        ((F.col("outside_window") == 0) & (F.col("not_active") == 0)).alias("passed"),
    )


def references(active: DataFrame, customers: DataFrame) -> DataFrame:
    """Every active row belongs to a customer of the customer table."""
    orphans = active.select("customer_id").join(
        customers.select("customer_id"), "customer_id", "left_anti"
    )
    return orphans.agg(F.count(F.lit(1)).alias("orphans")).select(
        "orphans", (F.col("orphans") == 0).alias("passed")
    )


def last_purchase(active: DataFrame, orders: DataFrame) -> DataFrame:
    """Each stored last purchase equals a fresh maximum over the orders (null-safe)."""
    # Aggregate before joining: the maximum is combined map-side, so a buyer
    # with a third of all orders reaches the join as one row.
    fresh = orders.groupBy("customer_id").agg(F.max("order_purchase_timestamp").alias("fresh"))
    compared = active.select("customer_id", "ultima_compra").join(fresh, "customer_id", "left")
    return compared.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(~F.col("ultima_compra").eqNullSafe(F.col("fresh"))).alias("mismatches"),
    ).select("checked", "mismatches", (F.col("mismatches") == 0).alias("passed"))


def active_count(
    active: DataFrame, customers: DataFrame, orders: DataFrame, as_of: _dt.date, days: int
) -> DataFrame:
    """The product's size equals the rule recomputed without the product's early filter."""
    latest = orders.groupBy("customer_id").agg(F.max("order_purchase_timestamp").alias("latest"))
    expected = (
        customers.select("customer_id")
        .join(latest, "customer_id")
        .where(days_between(as_of, "latest") <= days)
        .agg(F.count(F.lit(1)).alias("expected"))
    )
    actual = active.agg(F.count(F.lit(1)).alias("actual"))
    return _one_row(expected, actual).select(
        "expected", "actual", (F.col("expected") == F.col("actual")).alias("passed")
    )


def _contract_counts(
    df: DataFrame, product: str, rules: list[tuple[str, str | None, Column]]
) -> DataFrame:
    """Count each rule's violations in one pass, then turn the counts into rows."""
    measured = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    entries = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column).cast("string").alias("column_name"),
            F.col(f"r{i}").alias("violations"),
        )
        for i, (rule, column, _) in enumerate(rules)
    ]
    return measured.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(product).alias("product"), "e.rule", "e.column_name", "e.violations"
    )


def contract(by_state: DataFrame, active: DataFrame, days: int) -> DataFrame:
    """Violations of each product's row contract, rule by rule (17 rules)."""
    by_state_cols = specs.CLIENTES_POR_ESTADO.columns
    extra = len([c for c in by_state.columns if c not in by_state_cols])
    s_rules: list[tuple[str, str | None, Column]] = [
        ("required", c, F.col(c).isNull()) for c in by_state_cols
    ]
    s_rules += [
        ("pattern", "customer_state", F.col("customer_state").isNotNull()
         & ~is_two_capitals("customer_state")),
        ("minimum", "total_clientes", F.col("total_clientes") < 0),
    ]
    s = _contract_counts(by_state, specs.CLIENTES_POR_ESTADO.name, s_rules).unionByName(
        by_state.sparkSession.createDataFrame(
            [(specs.CLIENTES_POR_ESTADO.name, "additionalProperties", None, extra)],
            "product string, rule string, column_name string, violations bigint",
        )
    )
    dias = F.col("dias_desde_ultima_compra")
    a_rules: list[tuple[str, str | None, Column]] = [
        ("required", c, F.col(c).isNull()) for c in specs.CLIENTES_ATIVOS.columns
    ]
    a_rules += [
        ("pattern", "customer_state", F.col("customer_state").isNotNull()
         & ~is_two_capitals("customer_state")),
        ("minimum", "dias_desde_ultima_compra", dias < 0),
        ("maximum", "dias_desde_ultima_compra", dias > days),
        ("const", "ativo", ~F.coalesce(F.col("ativo") == F.lit(True), F.lit(False))),
    ]
    a = _contract_counts(active, specs.CLIENTES_ATIVOS.name, a_rules)
    return s.unionByName(a)


def run_checks(results: dict[str, DataFrame]) -> DataFrame:
    """Reduce every check's rows to ``(check_name, subject, passed)``."""
    frames = []
    for name, df in results.items():
        if name == "check_contract":
            subject = F.concat_ws(
                "/", "product", "rule", F.coalesce(F.col("column_name"), F.lit(""))
            )
            passed = F.col("violations") == 0
        elif "entity" in df.columns:
            subject, passed = F.col("entity"), F.col("passed")
        elif "subject" in df.columns:
            subject, passed = F.col("subject"), F.col("passed")
        else:
            subject, passed = F.lit(None).cast(T.StringType()), F.col("passed")
        frames.append(
            df.select(
                F.lit(name).alias("check_name"), subject.alias("subject"), passed.alias("passed")
            )
        )
    return _union(frames)
