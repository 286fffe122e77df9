"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from vitrine import specs


def landing_customers(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Customer landing rows: (id, unique_id, zip, city, state[, source_file, landed_at])."""
    full = []
    for r in rows:
        r = tuple(r)
        if len(r) == 5:
            r = r + ("f0.csv", dt.datetime(2024, 1, 1))
        full.append(r)
    return spark.createDataFrame(full, specs.CUSTOMER_LANDING.schema)


def landing_orders(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Order landing rows: (order_id, customer_id, status, purchase[, 4 times, file, landed_at])."""
    full = []
    for r in rows:
        r = tuple(r)
        if len(r) == 4:
            r = r + (None, None, None, "2024-12-31 00:00:00", "f0.csv", dt.datetime(2024, 7, 1))
        full.append(r)
    return spark.createDataFrame(full, specs.ORDER_LANDING.schema)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return [norm(tuple(r)) for r in df.collect()]
