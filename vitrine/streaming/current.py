"""Continuous ingestion: every micro-batch is merged into the table as it lands.

The merge is that of ``vitrine.plans.upsert``: a batch becomes a part of its own,
readers take the newest landed row of every key, and late rows count by their
``landed_at`` whenever they arrive. The table is thus current after each
micro-batch, and the stream keeps no state but its place in the source. A
replayed batch is recognised by its number and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitrine import specs
from vitrine.plans.upsert import merge_batch, read_merged
from vitrine.sources.warehouse import Warehouse
from vitrine.streaming.runner import run_to_end, start


def merge_stream(
    landing: DataFrame,
    spec: specs.TableSpec,
    is_bad: Column,
    reasons: Column,
    order: list[tuple[str, str]],
    warehouse: Warehouse,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging a landing stream into the table of ``spec`` and its quarantine."""

    def merge(batch: DataFrame, number: int) -> None:
        merge_batch(batch, spec, warehouse, is_bad, reasons, order, number)

    return start(
        landing.writeStream.foreachBatch(merge), warehouse.checkpoint(f"{spec.name}/current"), available_now
    )


def ingest_stream(
    landing: DataFrame,
    spec: specs.TableSpec,
    is_bad: Column,
    reasons: Column,
    order: list[tuple[str, str]],
    shape: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
) -> DataFrame:
    """Drain a landing stream into the table and return the table read back."""
    run_to_end([merge_stream(landing, spec, is_bad, reasons, order, warehouse)])
    return read_merged(landing.sparkSession, spec, warehouse, order, shape)
