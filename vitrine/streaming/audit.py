"""Continuous audit of table requests, and continuous latency counts of API calls."""

from __future__ import annotations

from pyspark.sql import DataFrame

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.plans.access import audit_access
from vitrine.plans.api_usage import breach_counts
from vitrine.sources.warehouse import Warehouse
from vitrine.streaming.runner import run_to_end, start


def utc_instant(column: str) -> Column:
    """A zone-less time read as UTC, as the zoned timestamp that watermarks need."""
    epoch = F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(column)))


def audit_requests(
    requests: DataFrame,
    grants: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Label each distinct request as it arrives; return the audited requests.

    Requests may repeat and arrive in any order. An audit may not lose any, so
    every request id stays in the checkpointed state: it grows with the log, by
    one id per request.
    """
    distinct = requests.dropDuplicates(["request_id"])
    audited = audit_access(distinct, grants)
    out = f"{warehouse.root}/audit/access"
    run_to_end(
        [
            start(
                audited.writeStream.format("parquet").option("path", out),
                warehouse.checkpoint("audit_access"),
            )
        ]
    )
    return requests.sparkSession.read.parquet(out)


def latency_breaches(
    calls: DataFrame, warehouse: Warehouse, disorder: str | None = None
) -> DataFrame:
    """Maintain per-route daily counts of calls, slow calls and timeouts.

    Each call id is counted once. Without ``disorder`` every id seen is kept
    in state (exact for any arrival order); with it, ids are forgotten once
    the watermark passes them and calls arriving later than that are dropped.
    The result table (routes x days) is rewritten at each trigger.
    """
    if disorder is None:
        distinct = calls.dropDuplicates(["call_id"])
    else:
        distinct = (
            calls.withColumn("event_time", utc_instant("called_at"))
            .withWatermark("event_time", disorder)
            .dropDuplicatesWithinWatermark(["call_id"])
            .drop("event_time")
        )
    counts = breach_counts(distinct)
    out = f"{warehouse.root}/serving/latency_goal_breaches"

    def write(batch, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    run_to_end(
        [
            start(
                counts.writeStream.outputMode("complete").foreachBatch(write),
                warehouse.checkpoint("latency_goal_breaches"),
            )
        ]
    )
    return calls.sparkSession.read.parquet(out)
