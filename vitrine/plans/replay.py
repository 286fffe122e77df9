"""Second chance for quarantined orders whose times are readable in another notation.

Ingestion accepts one layout of times. A row with another one waits in the
quarantine; a replay reads it, merges it into the orders like a newly landed row,
and leaves in the quarantine only what stays unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import specs
from vitrine.functions.times import is_landing_time, means_no_time, read_any_time
from vitrine.operators.dedupe import first_per_key
from vitrine.plans.ingest import ORDER_ORDER, type_orders
from vitrine.plans.upsert import changes_of, read_merged
from vitrine.sources.tables import last_commit, read_table, stage
from vitrine.sources.warehouse import Warehouse


def is_repairable() -> Column:
    """True for a quarantined order row that has its ids and only times that can be read."""
    ok = F.lit(True)
    for c in specs.ORDER_REQUIRED:
        ok = ok & F.col(c).isNotNull()
    for c in specs.ORDER_TIME_COLUMNS:
        ok = ok & (means_no_time(c) | read_any_time(c).isNotNull())
    return ok


def repaired_rows(quarantined: DataFrame) -> DataFrame:
    """The repairable rows as they would have landed in the accepted layout of times."""
    # A zone-less time has the accepted layout as its text, in every session.
    times = {c: read_any_time(c).cast("string") for c in specs.ORDER_TIME_COLUMNS}
    return quarantined.where(is_repairable()).withColumns(times).select(*specs.ORDER_LANDING.columns)


def repair_log(quarantined: DataFrame) -> DataFrame:
    """One row for each time that was repaired, with the text that had landed."""
    entries = F.array(
        *[
            F.when(
                ~is_landing_time(c),
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("landed_text"), read_any_time(c).alias("repaired")),
            )
            for c in specs.ORDER_TIME_COLUMNS
        ]
    )
    return quarantined.where(is_repairable()).select(
        "order_id", "source_file", "landed_at", F.inline(F.filter(entries, lambda e: e.isNotNull()))
    )


def replay_quarantined_orders(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Merge what can be repaired in the order quarantine into the merged orders; return these.

    Steps of a replay that stopped are repeated without effect: a row merged twice counts
    once, and the log of one state of the quarantine is written once.
    """
    rejected = specs.quarantine_of(specs.ORDER_LANDING)
    held = last_commit(spark, warehouse.quarantine(specs.ORDERS))
    if held is not None:
        quarantined = read_table(spark, rejected, warehouse.quarantine(specs.ORDERS))
        if not quarantined.where(is_repairable()).isEmpty():
            _replay(spark, warehouse, quarantined, held)
    return read_merged(spark, specs.ORDERS, warehouse, ORDER_ORDER, type_orders)


def _replay(spark: SparkSession, warehouse: Warehouse, quarantined: DataFrame, held) -> None:
    log = warehouse.path(specs.ORDER_REPAIRS)
    logged = last_commit(spark, log)
    if logged is None or logged.mark < held.number:
        stage(repair_log(quarantined), specs.ORDER_REPAIRS, log).commit(spark, replaces=False, mark=held.number)
    # The marks tell how far the landing was read, which a replay doesn't change.
    merged = changes_of(specs.ORDERS)
    last = last_commit(spark, warehouse.path(merged))
    repaired = first_per_key(repaired_rows(quarantined), specs.ORDERS.key, ORDER_ORDER)
    stage(repaired, merged, warehouse.path(merged)).commit(spark, replaces=False, mark=last.mark if last else None)
    rest = quarantined.where(~is_repairable())
    stage(rest, specs.quarantine_of(specs.ORDER_LANDING), warehouse.quarantine(specs.ORDERS)).commit(spark, mark=held.mark)
