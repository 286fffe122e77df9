"""The current version of every key, kept in streaming state as rows land.

The state is a plain grouped minimum under the ingest order, so Spark reduces the
rows of a key before they are shuffled. Each micro-batch adds the keys whose current
version it changed to a folder, with its number; the newest entry of a key counts.
A replayed batch has the same number and entries, and so changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.dedupe import order_key
from vitrine.sources.workspace import path_exists
from vitrine.streaming.runner import run_to_end, start

_STORE = "spark.sql.streaming.stateStore"
#: State grows with the number of keys, so it is kept on disk, with a bound on its memory.
_STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Settings for queries started within; the caller's are put back."""
    before = {k: spark.conf.get(k, None) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def keep_versions(
    rows: DataFrame,
    key: str,
    order: list[tuple[str, str]],
    columns: list[str],
    folder: str,
    checkpoint: str,
    ever: Column | None = None,
) -> DataFrame:
    """Drain a stream of landed rows; return ``key`` and ``columns`` of each key's current version.

    ``columns`` are ascending columns of ``order``, which decides between versions. With
    ``ever``, only keys are returned for which it held in some landed version.
    """
    place = {name: i for i, (name, _) in enumerate(order)}
    # Of equal versions the one seen first stays, so a repeat changes nothing.
    version = F.struct(order_key(rows, order).alias("k"), "since")
    changed = (
        rows.withColumn("since", F.current_timestamp())
        .groupBy(key)
        .agg(F.min(version).alias("best"), F.max(F.lit(True) if ever is None else ever).alias("ever"))
        .where((F.col("best.since") == F.current_timestamp()) & F.col("ever"))
        .select(key, *[F.col("best.k")[f"v{place[c]}"].alias(c) for c in columns])
    )

    def add(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number).cast("bigint")).write.mode("append").parquet(folder)

    spark = rows.sparkSession
    with _settings(spark, _STATE_ON_DISK):
        query = start(changed.writeStream.outputMode("update").foreachBatch(add), checkpoint)
    run_to_end([query])
    schema = changed.withColumn("batch", F.lit(0).cast("bigint")).schema
    entries = spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)
    newest = F.max(F.struct("batch", *columns)).alias("newest")
    return entries.groupBy(key).agg(newest).select(key, *[f"newest.{c}" for c in columns])
