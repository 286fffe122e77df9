"""Keep one whole row per key, chosen by an explicit total order.

The survivor is picked by a grouped ``min`` over a struct whose leading fields
encode the order. Unlike ``row_number()`` over a window, an aggregate is
combined map-side before the shuffle, so a key that holds a third of all rows
is reduced to one row per input partition instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = _dt.datetime(1970, 1, 1)


def _descending(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", c, F.lit(_EPOCH).cast(T.TimestampNTZType()))
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.NumericType):
        return -c
    raise TypeError(f"descending order is not supported for {dtype.simpleString()}")


def order_key(df: DataFrame, order: list[tuple[str, str]]) -> Column:
    """Struct that sorts ascending in ``order``, nulls last for every column."""
    fields = []
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        value = _descending(c, df.schema[name].dataType) if direction == "desc" else c
        fields += [c.isNull().alias(f"n{i}"), value.alias(f"v{i}")]
    return F.struct(*fields)


def first_per_key(
    df: DataFrame, key: list[str] | tuple[str, ...], order: list[tuple[str, str]]
) -> DataFrame:
    """The first row of each key under ``order`` (pairs of column and 'asc'/'desc').

    Columns not named in ``order`` break remaining ties, so the survivor is
    deterministic whenever ``order`` plus the row itself is.
    """
    # Ascending columns are whole in the order key already, so the row carries only the others.
    # The key travels in the row, which leaves later joins on it free to split a hot key.
    place = {c: i for i, (c, direction) in enumerate(order) if direction == "asc" and c not in key}
    row = F.struct(*[F.col(c) for c in df.columns if c not in place])
    best = F.min(F.struct(order_key(df, order).alias("k"), row.alias("row")))
    values = [
        F.col("best.k")[f"v{place[c]}"] if c in place else F.col("best.row")[c] for c in df.columns
    ]
    return df.groupBy(*key).agg(best.alias("best")).select(
        *[value.alias(c) for value, c in zip(values, df.columns, strict=True)]
    )
