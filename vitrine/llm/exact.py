"""Exact deduplication by composable polynomial fingerprints.

A text is cut into chunks that are hashed independently of each other. The
fingerprint of two joined parts is the first one's, shifted by the length of the
second, plus the second one's; so a text of any length needs only its chunks'
hashes. Texts with equal fingerprints are then compared chunk by chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.flat import byte_groups
from vitrine.llm.frames import map_texts, settled

#: Two primes below 2**40: products of a byte with a power, summed over a chunk, stay below 2**64.
MODULI = (2**40 - 87, 2**40 - 167)
BASE = 1_000_003
CHUNK_BYTES = 4096
#: Characters that are compared at a time.
COMPARED = 1 << 15

SPACES = r"[\x20\x09-\x0D]+"


def _descending_powers(modulus: int) -> np.ndarray:
    out = [1]
    while len(out) < CHUNK_BYTES:
        out.append(out[-1] * BASE % modulus)
    return np.array(out, np.uint64)


_POWERS = {m: _descending_powers(m) for m in MODULI}


def combined(first: int, second: int, second_length: int, modulus: int) -> int:
    """Fingerprint of two joined parts."""
    return (first * pow(BASE, second_length, modulus) + second) % modulus


def fingerprints(data: np.ndarray, bounds: np.ndarray, modulus: int) -> np.ndarray:
    """Fingerprint of each text between two bounds."""
    sizes = np.diff(bounds)
    chunks = -(-sizes // CHUNK_BYTES)
    text = np.repeat(np.arange(len(sizes)), chunks)
    order = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    start = bounds[text] + order * CHUNK_BYTES
    end = np.minimum(start + CHUNK_BYTES, bounds[text + 1])
    out = np.zeros(len(sizes), np.int64)
    if not len(start):
        return out
    left = np.repeat(end, end - start) - np.arange(bounds[0], bounds[-1]) - 1
    sums = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * _POWERS[modulus][left], start - bounds[0])
    for i, h, size in zip(text.tolist(), (sums % np.uint64(modulus)).tolist(), (end - start).tolist(), strict=True):
        out[i] = combined(int(out[i]), h, size, modulus)
    return out


def _fingerprint_columns(texts: pa.Array) -> list[pa.Array]:
    made: list[list[np.ndarray]] = [[], [], []]
    for _, data, bounds in byte_groups(texts):
        for to, values in zip(made, [np.diff(bounds), *(fingerprints(data, bounds, m) for m in MODULI)], strict=True):
            to.append(values)
    return [pa.array(np.concatenate(x), pa.int64()) for x in made]


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def digest(text: Column) -> Column:
    """SHA-256 of the normalised text."""
    return F.sha2(normalised(text), 256)


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after each run of white space became
    one space; a null text counts as empty. ``keep_id`` is the smallest id among
    equal texts (null ids come last). A row that repeats an id with an equal text
    counts in ``group_size`` and shares its verdict. Other columns are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("normal")).withColumn("text_sha256", F.sha2("normal", 256))
    fingerprint = ["n_bytes", "print_1", "print_2"]
    marked = settled(map_texts(rows, "normal", "n_bytes long, print_1 long, print_2 long", lambda: _fingerprint_columns))

    repeated = marked.groupBy(fingerprint).agg(F.count("*").alias("n")).filter("n > 1").select(fingerprint)
    members = marked.join(repeated, fingerprint, "left_semi").select("text_sha256", *fingerprint).distinct()
    # Compares the texts with equal fingerprints: all of them agree in a chunk when its least and
    # greatest value are the same. Each task reduces its own copies first.
    chunks = F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.length("normal") - 1, F.lit(0)) / COMPARED).cast("int")),
        lambda i: F.substring(F.col("normal"), i * COMPARED + 1, F.lit(COMPARED)),
    )
    differing = (
        rows.join(members, "text_sha256")
        .select(*fingerprint, F.posexplode(chunks).alias("place", "chunk"))
        .groupBy(*fingerprint, "place")
        .agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
        .filter("least <> greatest")
        .select(fingerprint)
        .distinct()
        .withColumn("differs", F.lit(True))
    )
    # Different texts with one fingerprint are told apart by their digest.
    classes = marked.join(differing, fingerprint, "left").withColumn(
        "apart", F.when(F.col("differs"), F.col("text_sha256")).otherwise(F.lit(""))
    )
    key = [*fingerprint, "apart"]
    groups = classes.groupBy(key).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return classes.join(groups, key).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
