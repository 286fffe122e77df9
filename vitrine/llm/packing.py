"""Packing of token ids into sequences by power-of-two decomposition.

Each document is cut into pieces whose lengths are the binary digits of its
token count: as many pieces of the longest length as fit, then shorter and
shorter powers of two. Every piece is a sequence of its own. No sequence crosses
documents, nothing is padded, and sequences of equal length form a bucket from
which a trainer draws its batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LENGTH = 4096


def _cuts(tokens: Column, max_length: int) -> Column:
    """Start and length of every piece of a document, longest first."""
    whole = F.floor(tokens / max_length)
    full = F.transform(
        F.when(whole > 0, F.sequence(F.lit(0).cast("long"), whole - 1)).otherwise(F.array().cast("array<long>")),
        lambda i: F.struct((i * max_length).alias("start"), F.lit(max_length).cast("long").alias("length")),
    )
    sizes = [1 << bit for bit in reversed(range(max_length.bit_length() - 1))]
    rest = F.filter(F.array(*[F.lit(size).cast("long") for size in sizes]), lambda size: tokens.bitwiseAND(size) > 0)
    rest = F.transform(
        rest, lambda size: F.struct((tokens - tokens.bitwiseAND(size * 2 - 1)).alias("start"), size.alias("length"))
    )
    return F.concat(full, rest)


def pack(encoded: DataFrame, end: int, ids: str = "ids", max_length: int = MAX_LENGTH) -> DataFrame:
    """One row per piece: the other columns of ``encoded``, then the piece's place and ids.

    ``ids`` holds token ids as little-endian unsigned 32-bit integers; the id
    ``end`` is added to each document. A document with no ids (also null) gives one
    piece with that id. ``max_length`` is a power of two. Columns named like an
    output are replaced. ``sequence_id`` is unique in the result and follows the
    rows' partitions; repeated rows give sequences of their own.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length has to be a power of two")
    made = ["start", "length", "doc_tokens", "sequence_id", "offset", "piece_ids"]
    kept = [c for c in encoded.columns if c != ids and c not in made]
    closed = F.concat(F.coalesce(F.col(ids), F.lit(b"")), F.lit(end.to_bytes(4, "little")))
    documents = encoded.select(*kept, closed.alias("__ids"))
    tokens = F.floor(F.octet_length("__ids") / 4)
    pieces = F.transform(
        _cuts(tokens, max_length),
        lambda cut: F.struct(
            cut["start"].alias("start"),
            cut["length"].alias("length"),
            F.substring(F.col("__ids"), cut["start"].cast("int") * 4 + 1, cut["length"].cast("int") * 4).alias("piece_ids"),
        ),
    )
    return documents.select(*kept, tokens.alias("doc_tokens"), F.inline(pieces)).select(
        *kept,
        "start",
        "length",
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        "piece_ids",
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Writes the sequences of each length into a folder of their own."""
    packed.write.partitionBy("length").parquet(path)
