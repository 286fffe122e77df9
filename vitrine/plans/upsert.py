"""Merging landing batches into the customer and orders tables.

A batch is reduced to one row per key and added to the table as a part of its
own; files written earlier stay as they are, so the cost of a merge follows the
size of the batch. Readers take the newest landed row of every key (ties by the
ingest rule), which makes the result independent of how the rows were batched.
Parts are folded into one from time to time, which keeps reads cheap.

Each part is committed together with how far the source had been read. A batch
that was already merged is skipped, for the table and its quarantine alike, so a
stopped run resumes where it was and repeats nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import specs
from vitrine.operators.dedupe import first_per_key
from vitrine.sources.tables import current_folders, last_commit, read_table, stage
from vitrine.sources.warehouse import Warehouse

#: Parts that a table may have before they are folded into one.
MOST_PARTS = 24

_EPOCH = _dt.datetime(1970, 1, 1)
_MICROSECOND = _dt.timedelta(microseconds=1)


def changes_of(spec: specs.TableSpec) -> specs.TableSpec:
    """The table that keeps the landed rows behind ``spec``'s current rows."""
    landing = specs.LANDING_OF[spec.name]
    return specs.TableSpec(f"{spec.name}_changes", spec.database, landing.schema, spec.key)


def merge_batch(
    rows: DataFrame,
    spec: specs.TableSpec,
    warehouse: Warehouse,
    is_bad: Column,
    reasons: Column,
    order: list[tuple[str, str]],
    mark: int,
) -> None:
    """Merge landed rows into the table of ``spec``; bad ones go to the quarantine.

    ``mark`` grows from batch to batch and says how far the source has been read.
    """
    spark = rows.sparkSession
    rejected = specs.quarantine_of(specs.LANDING_OF[spec.name])
    merged = changes_of(spec)
    for target, path, made in (
        (rejected, warehouse.quarantine(spec), lambda: rows.where(is_bad).withColumn("reasons", reasons)),
        (merged, warehouse.path(merged), lambda: first_per_key(rows.where(~is_bad), spec.key, order)),
    ):
        last = last_commit(spark, path)
        if last is None or last.mark < mark:
            stage(made(), target, path).commit(spark, replaces=False, mark=mark)
    if len(current_folders(spark, warehouse.path(merged))) > MOST_PARTS:
        fold_parts(spark, spec, warehouse, order)


def fold_parts(
    spark: SparkSession, spec: specs.TableSpec, warehouse: Warehouse, order: list[tuple[str, str]]
) -> None:
    """Replace the parts of a merged table by one with the current row of every key."""
    merged = changes_of(spec)
    path = warehouse.path(merged)
    last = last_commit(spark, path)
    newest = first_per_key(read_table(spark, merged, path), spec.key, order)
    stage(newest, merged, path).commit(spark, mark=last.mark)


def read_merged(
    spark: SparkSession,
    spec: specs.TableSpec,
    warehouse: Warehouse,
    order: list[tuple[str, str]],
    shape: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """The current rows of a merged table: the newest landed row of every key."""
    merged = changes_of(spec)
    path = warehouse.path(merged)
    if not current_folders(spark, path):
        return spark.createDataFrame([], spec.schema)
    return shape(first_per_key(read_table(spark, merged, path), spec.key, order))


def last_applied(spark: SparkSession, warehouse: Warehouse, spec: specs.TableSpec) -> _dt.datetime | None:
    """The last ``landed_at`` merged into ``spec``'s table, or None before the first merge."""
    last = last_commit(spark, warehouse.path(changes_of(spec)))
    return _EPOCH + last.mark * _MICROSECOND if last else None


def apply_batches(
    landing: DataFrame,
    spec: specs.TableSpec,
    warehouse: Warehouse,
    is_bad: Column,
    order: list[tuple[str, str]],
    shape: Callable[[DataFrame], DataFrame],
    boundaries: list[_dt.datetime],
    reasons: Column | None = None,
) -> DataFrame:
    """Merge landing rows in chunks ending at each boundary (increasing), then the rest.

    Resumes after the recorded last ``landed_at``. Returns the table read back.
    """
    spark = landing.sparkSession
    reasons = F.lit(None).cast("array<string>") if reasons is None else reasons
    lower = last_applied(spark, warehouse, spec)
    ends: list[_dt.datetime | None] = [b for b in boundaries if lower is None or b > lower]
    ts = F.col("landed_at")
    for end in [*ends, None]:
        chunk = landing
        if lower is not None:
            chunk = chunk.where(ts > F.lit(lower).cast("timestamp_ntz"))
        if end is not None:
            chunk = chunk.where(ts <= F.lit(end).cast("timestamp_ntz"))
        newest = chunk.agg(F.max("landed_at")).first()[0]
        if newest is None:
            continue
        merge_batch(chunk, spec, warehouse, is_bad, reasons, order, (newest - _EPOCH) // _MICROSECOND)
        lower = newest
    return read_merged(spark, spec, warehouse, order, shape)


def yearly_boundaries(landing: DataFrame) -> list[_dt.datetime]:
    """Ends of each calendar year that has landed rows (a few values per decade)."""
    years = sorted(
        r[0] for r in landing.select(F.year("landed_at")).distinct().collect() if r[0] is not None
    )
    return [_dt.datetime(y, 12, 31, 23, 59, 59, 999999) for y in years]
