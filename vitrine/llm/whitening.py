"""Whitening of embeddings by exact principal components.

Vectors are turned into whole numbers, so that their scatter matrix is exact
whatever the number and order of rows. Its characteristic polynomial is computed
exactly, modulo primes that tasks share among themselves; the roots are isolated
to more digits than a double holds, and each component is what inverse iteration
finds in the null space that belongs to its root.

Only the scatter matrix, whose size follows from the dimension of the vectors,
leaves the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import polynomial
from vitrine.llm.frames import written

#: A vector's entries are multiplied by this and rounded down.
SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 16
#: Binary digits of the roots behind the point, and of the numbers in inverse iteration.
BITS = 120
#: Primes that one task works with.
PRIMES_A_TASK = 16


@dataclass(frozen=True)
class Whitening:
    """What whitening learned from the different vectors."""

    n: int
    sums: list[int]  #: of each dimension, over vectors without the shift
    components: np.ndarray  #: unit vectors in columns, by falling variance
    variances: np.ndarray
    explained: np.ndarray  #: share of the whole variance


def whole_vectors(df: DataFrame, vector: str) -> DataFrame:
    """``df`` with ``__x``, its vectors as whole numbers.

    Rows go whose vector is null or empty, or holds a null or an entry that is not finite.
    """
    entry = F.col(vector)
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(entry, lambda c: (F.floor(SCALE * c.cast("double")) + SHIFT).cast("long"))
    return df.filter(F.coalesce(finite & (F.size(entry) > 0), F.lit(False))).withColumn("__x", whole)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, without the shift."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) - SHIFT


def _scatter(y: np.ndarray) -> np.ndarray:
    """Sum of the outer products of all rows, exactly, as Python numbers."""
    digits = [y & 0xFFFFF]  # 20 bits at a time, so that sums of products are exact in doubles
    high = y >> 20
    while ((high != 0) & (high != -1)).any():
        digits.append(high & 0xFFFFF)
        high = high >> 20
    digits[-1] = digits[-1] + (high << 20)  # what is left are signs
    total = np.zeros((y.shape[1],) * 2, object)
    for start in range(0, len(y), 4096):
        parts = [d[start : start + 4096].astype(float) for d in digits]
        for i, a in enumerate(parts):
            for j, b in enumerate(parts):
                total += (a.T @ b).astype(np.int64).astype(object) << 20 * (i + j)
    return total


def _sums(fit: DataFrame, size: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sums and their scatter about zero."""
    above = np.triu_indices(size + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1,) * 2, object)
        for batch in batches:
            if batch.num_rows:
                y = _matrix(batch.column(0))
                total += _scatter(np.hstack([np.ones((len(y), 1), np.int64), y]))
        values = [Decimal(v) for v in total[above]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(values)), pa.int64()), pa.array(values, pa.decimal128(38, 0))], ["cell", "total"]
        )

    cells = fit.mapInArrow(run, "cell long, total decimal(38,0)").groupBy("cell").agg(F.sum("total").alias("total"))
    matrix = np.zeros((size + 1,) * 2, object)
    for row in cells.collect():
        i, j = above[0][row.cell], above[1][row.cell]
        matrix[i, j] = matrix[j, i] = int(row.total)
    return matrix[0, 0], list(matrix[0, 1:]), matrix[1:, 1:]


def _characteristic(fit: DataFrame, matrix: np.ndarray) -> list[int]:
    """The characteristic polynomial of a whole matrix, with the primes dealt out to tasks."""
    spark = fit.sparkSession
    bound = polynomial.coefficient_bound(int(np.trace(matrix)), len(matrix))
    primes = polynomial.primes_beyond(2 * bound)
    tasks = -(-len(primes) // PRIMES_A_TASK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column(0).to_pylist():
                mine = primes[part::tasks]
                found = polynomial.remainders(matrix, mine).tolist()
                yield pa.RecordBatch.from_arrays([pa.array(mine, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["prime", "rest"])

    rows = spark.range(0, tasks, 1, tasks).mapInArrow(run, "prime long, rest array<long>").collect()
    return polynomial.combine([r.rest for r in rows], [r.prime for r in rows])


def _null_space(matrix: np.ndarray, root: int, count: int) -> list[np.ndarray]:
    """Unit vectors that span what ``matrix`` multiplies by ``root`` / 2**BITS.

    Inverse iteration in whole numbers: the matrix less the root is all but singular,
    so solving with it leaves, after two rounds, only the null space.
    """
    size, one = len(matrix), 1 << BITS
    a = matrix * one
    a[np.diag_indices(size)] -= root
    order = np.arange(size)
    for c in range(size):
        pivot = c + max(range(size - c), key=lambda i: abs(a[c + i, c]))
        a[[c, pivot]], order[[c, pivot]] = a[[pivot, c]], order[[pivot, c]]
        a[c, c] = a[c, c] or 1
        a[c + 1 :, c] = a[c + 1 :, c] * one // a[c, c]
        a[c + 1 :, c + 1 :] -= np.outer(a[c + 1 :, c], a[c, c + 1 :]) // one

    def solved(b: np.ndarray) -> np.ndarray:
        x = b[order]
        for c in range(size):
            x[c + 1 :] -= a[c + 1 :, c] * x[c] // one
        for c in reversed(range(size)):
            x[c] = x[c] * one // a[c, c]
            x[:c] -= a[:c, c] * x[c] // one
        return x

    def unit(x: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
        for _ in range(2):
            x = x * one // max(isqrt(int(x @ x)), 1)
            for other in others:
                x = x - other * (int(x @ other) // one) // one
        return x * one // max(isqrt(int(x @ x)), 1)

    found: list[np.ndarray] = []
    start = np.random.default_rng(size).integers(1, 1 << 30, (count, size))
    for k in range(count):
        x = start[k].astype(object) << BITS - 30
        for _ in range(3):
            x = unit(solved(x), found)
        found.append(x)
    return found


def fit(vectors: DataFrame, most: int = COMPONENTS) -> tuple[Whitening, DataFrame]:
    """Learns whitening from the different ``__x`` of ``vectors``; also returns those, written.

    Vectors of another length than most have (of equal numbers: the shorter) don't count.
    Components without variance can't be whitened and are left out.
    """
    different = written(vectors.select("__x").distinct(), "whitening")
    lengths = different.groupBy(F.size("__x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 0
    different = different.filter(F.size("__x") == size)
    none = Whitening(0, [0] * size, np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    if not size:
        return none, different
    n, sums, scatter = _sums(different, size)
    matrix = n * scatter - np.outer(np.array(sums, object), np.array(sums, object))  # n * n times the covariance
    trace = int(np.trace(matrix))
    components, variances, explained = [], [], []
    for root, count in polynomial.largest_roots(_characteristic(different, matrix), most, BITS) if trace else []:
        for x in _null_space(matrix, root, count)[: most - len(components)]:
            components.append([float(Fraction(int(v), 1 << BITS)) for v in x])
            variances.append(float(Fraction(root, n * n << BITS)))
            explained.append(float(Fraction(root, trace << BITS)))
    if not components:
        return Whitening(n, sums, none.components, none.variances, none.explained), different
    return Whitening(n, sums, np.array(components).T, np.array(variances), np.array(explained)), different


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` without ``__x``, with ``whitened`` and ``deviation``.

    ``whitened`` has one number for each component. ``deviation`` is the exact sum of
    squares of n times the vector less the vectors' sum. Rows of another dimension than
    the model's go; columns of ``vectors`` with these two names are replaced.
    """
    kept = [c for c in vectors.columns if c not in ("__x", "whitened", "deviation")]
    source = vectors.filter(F.size("__x") == len(model.sums)).select(*kept, "__x")
    made = "whitened array<double>, deviation decimal(38,0)"
    schema = source.drop("__x").schema
    for field in source.sparkSession.createDataFrame([], made).schema:
        schema = schema.add(field)
    to_unit = model.components / np.sqrt(model.variances)
    wide = max([abs(s) for s in model.sums], default=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            y = _matrix(batch.column(len(kept)))
            most = int(np.abs(y).max()) * model.n + wide
            number = np.int64 if most * most * y.shape[1] < 2**63 else object
            apart = y.astype(number) * model.n - np.array(model.sums, number)
            squares = (apart * apart).sum(1)
            exact = pa.array(squares, pa.int64()).cast(pa.decimal128(38, 0)) if number is np.int64 else pa.array([Decimal(v) for v in squares], pa.decimal128(38, 0))
            found = apart.astype(float) / model.n @ to_unit
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists, exact], names=schema.names)

    return source.mapInArrow(run, schema)


def identity_error(different: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``different`` vectors is from the identity, at most."""
    size = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1,) * 2)
        for batch in batches:
            w = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            w = np.hstack([np.ones((len(w), 1)), w])
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int64()), pa.array(total.ravel())], ["cell", "total"])

    if not size:
        return 0.0
    cells = whiten(different, model).select("whitened").mapInArrow(run, "cell long, total double")
    total = np.zeros((size + 1) ** 2)
    for row in cells.groupBy("cell").agg(F.sum("total").alias("total")).collect():
        total[row.cell] = row.total
    total = total.reshape(size + 1, -1) / model.n
    covariance = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])
    return float(np.abs(covariance - np.eye(size)).max())
