"""Groups of rows that are compared with each other, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, member: str, size: Column, most: int) -> DataFrame:
    """``rows`` with ``block_a`` and ``block_b``, such that any two rows of a group meet in some pair of blocks.

    ``size`` is the size of a row's group, the same for all its rows. A group of up to
    ``most`` is one block; a larger one is dealt into blocks by a hash of ``member``, and
    each row goes to every pair that its block is part of.
    """
    blocks = F.greatest(F.ceil(size / most), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64(member), blocks).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.struct(F.least(own, other).alias("block_a"), F.greatest(own, other).alias("block_b")),
    )
    return rows.select("*", F.inline(pairs))


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups of about ``rows`` rows, with the groups' bounds."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table) - 1, bool)
        for key in keys:
            column = table[key].to_numpy()
            new |= column[1:] != column[:-1]
        return np.concatenate([[0], np.flatnonzero(new) + 1, [len(table)]])

    waiting = 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            waiting += batch.num_rows
        if waiting >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            bounds = cut(table)
            last = int(bounds[-2])  # the last group may go on
            if last:
                yield table.slice(0, last), bounds[:-1]
            held, waiting = table.slice(last).to_batches(), 0
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, cut(table)


def map_groups(df: DataFrame, keys: list[str], compare: Callable[[pa.Table, np.ndarray], pa.RecordBatch], schema: str, rows: int = 20_000) -> DataFrame:
    """What ``compare`` makes of whole groups of rows with equal keys, many groups at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _whole_groups(batches, keys, rows):
            yield compare(table, bounds)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
