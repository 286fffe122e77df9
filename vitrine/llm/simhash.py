"""Near-duplicate detection by SimHash, compared in bit slices.

Each text has a fingerprint of 64 bits; texts whose fingerprints differ in few bits
are linked. Fingerprints are cut into blocks of bits: two that differ in at most
``RADIUS`` bits agree in all blocks but that many, so they meet in a group for one
choice of equal blocks. Within a group the fingerprints are stored vertically, one
word for each bit of 64 of them. One instruction then advances 64 distances, kept
in bitwise carry-save counters, and 64 comparisons are dropped as soon as all of
them exceed the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.frames import map_texts, settled
from vitrine.llm.groups import block_pairs, map_groups
from vitrine.llm.links import components

WORDS = 4
SEED = 42
RADIUS = 4
#: Blocks that two near fingerprints surely agree in. One more makes groups 50 to 100 times
#: smaller, and two to three times as many rows.
EQUAL = 2
#: Fingerprints of one group that a task compares at a time, and comparisons of 64 held at once.
MOST_TOGETHER = 20_000
MOST_WORDS = 1 << 18
_ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes) -> int:
    """The bits that are set in over half of the hashes of the text's shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    joined = b" ".join(words)
    first = [0, *ends[:-WORDS].tolist()]
    last = (ends[WORDS - 1 :] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last)], "<u8")
    total = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``fingerprint`` as a signed long; a null text is empty."""

    def start():
        def make(texts: pa.Array) -> list[pa.Array]:
            found = [fingerprint(t) for t in texts.cast(pa.binary()).to_pylist()]
            return [pa.array(np.array(found, np.uint64).view(np.int64))]

        return make

    return map_texts(docs, text, "fingerprint long", start)


def equal_blocks(equal: int = EQUAL) -> list[int]:
    """Bit masks of ``equal`` blocks, one of which any two fingerprints within the radius agree in."""
    edges = [64 * i // (RADIUS + equal) for i in range(RADIUS + equal + 1)]
    blocks = [sum(1 << b for b in range(a, z)) for a, z in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, equal)]


def _near(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in the same group whose fingerprints are within the radius."""
    sizes = np.diff(bounds)
    words = -(-sizes // 64)  # of 64 fingerprints of one group
    first_word = np.cumsum(words) - words
    group = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - bounds[group]
    slot = first_word[group] + place // 64
    bit = np.uint64(1) << (place % 64).astype(np.uint64)
    planes = np.zeros((64, int(words.sum())), np.uint64)
    used = np.zeros(planes.shape[1], np.uint64)
    starts = np.flatnonzero(place % 64 == 0)
    if len(values):
        used[slot[starts]] = np.add.reduceat(bit, starts)
        for b in range(64):
            planes[b, slot[starts]] = np.add.reduceat(np.where(values >> np.uint64(b) & np.uint64(1), bit, np.uint64(0)), starts)
    left, right = [], []
    # A fingerprint is compared with its own word and those before it.
    ahead = place // 64 + 1
    cuts = np.searchsorted(np.cumsum(ahead), np.arange(MOST_WORDS, int(ahead.sum()) + MOST_WORDS, MOST_WORDS))
    begin = 0
    for cut in cuts:
        end = min(int(cut) + 1, len(values))
        if end <= begin:
            continue
        count = ahead[begin:end]
        one = np.repeat(np.arange(begin, end), count)
        word = np.repeat(first_word[group[begin:end]], count) + np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count)
        ones = np.zeros(len(one), np.uint64)
        twos, fours, over = ones.copy(), ones.copy(), ~used[word]
        for b in range(64):
            own = np.where(values[one] >> np.uint64(b) & np.uint64(1), _ALL, np.uint64(0))
            carry = planes[b][word] ^ own
            ones, carry = ones ^ carry, ones & carry
            twos, carry = twos ^ carry, twos & carry
            over |= fours & (ones | twos | carry)  # five or more
            fours |= carry
            if b % 8 == 7:
                live = over != _ALL
                if not live.all():
                    one, word, ones, twos, fours, over = (x[live] for x in (one, word, ones, twos, fours, over))
        hits, slots = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a = one[hits]
        b = bounds[group[a]] + (word[hits] - first_word[group[a]]) * 64 + slots
        left.append(a[b < a])
        right.append(b[b < a])
        begin = end
    nothing = np.zeros(0, np.int64)
    return np.concatenate([nothing, *left]), np.concatenate([nothing, *right])


def _joined(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that each place is linked with."""
    least = np.arange(count)
    while len(a):
        low, high = np.minimum(least[a], least[b]), np.maximum(least[a], least[b])
        apart = low != high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(least, high, low)
        while (least[least] != least).any():
            least = least[least]
    return least


def _links(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
    """Links that join whatever is near each other within the groups, at most one a row."""
    values = table["fingerprint"].to_numpy()
    least = _joined(len(values), *_near(values.view(np.uint64), bounds))
    linked = np.flatnonzero(least != np.arange(len(values)))
    return pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[least[linked]])], ["a", "b"])


def near_fingerprints(found: DataFrame, equal: int = EQUAL) -> DataFrame:
    """Links ``a``, ``b`` that join all different fingerprints within the radius of each other."""
    different = settled(found.select("fingerprint").distinct())
    signed = [m - 2**64 if m >= 2**63 else m for m in equal_blocks(equal)]
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)])
    posted = different.select("fingerprint", F.inline(keys))
    crowded = posted.groupBy("choice", "key").count().filter(F.col("count") > MOST_TOGETHER)
    rows = posted.join(crowded, ["choice", "key"], "left").select("*", F.coalesce("count", F.lit(1)).alias("size"))
    dealt = block_pairs(rows, "fingerprint", F.col("size"), MOST_TOGETHER).drop("size", "count")
    return map_groups(dealt, ["choice", "key", "block_a", "block_b"], _links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ``fingerprint`` and ``component_id``, the smallest id that links lead to.

    Texts without words, or null, have fingerprint zero and are linked like any others. A
    null id doesn't count as smallest, unless the whole component has none. Rows that
    repeat stay. Further columns of ``docs`` are left out.
    """
    found = settled(fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("__body")), "__body"))
    joined = components(near_fingerprints(found))
    least = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(
        joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    smallest = least.groupBy("component").agg(F.min("least").alias("component_id"))
    named = least.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
