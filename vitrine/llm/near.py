"""Near-duplicate detection by a signature-coordinate inverted join.

Every text becomes a set of five-word shingles, and the set a MinHash signature.
Documents are posted under each coordinate and its value. Two sets of similarity
0.75 agree in three quarters of the coordinates, so a document needs to be
posted only under its rarest shared values: two documents that agree in
``MATCHES`` coordinates have one of those in common (prefix), and documents with
fewer shared values are left out altogether (skip). The agreeing coordinates of
documents that are posted together are counted on longer sketches, with one byte
for each coordinate, which tell the pages of one template from near copies. Only
pairs that agree often enough are compared by their full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.flat import PrefixHashes, byte_groups, mixed, words
from vitrine.llm.frames import map_texts, settled
from vitrine.llm.groups import block_pairs, map_groups
from vitrine.llm.links import components

SHINGLE = 5
COORDINATES = 40
#: Fewer agreeing coordinates than this have a chance of one in ten million at similarity 0.75.
MATCHES = 15
#: Coordinates of a sketch, and how many have to agree: 96 % of the pairs of similarity 0.45
#: don't, and one in ten million of similarity 0.75.
SKETCH = 120
CLOSE = 64
PERCENT = 75
#: Documents posted under one value, and shingles of one cluster, that a task compares at a time.
MOST_POSTED = 4000
MOST_SHINGLES = 2_000_000

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64)
_SHORT_FACTORS = _random.integers(0, 2**31, SKETCH - COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHORT_OFFSETS = _random.integers(0, 2**32, SKETCH - COORDINATES, dtype=np.uint32)


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes in order, text by text, and each one's text."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    start, end, text = words(data, bounds)
    each = mixed(PrefixHashes(data).of(start, end))
    count = np.bincount(text, minlength=len(bounds) - 1)
    first = np.cumsum(count) - count
    place = np.arange(len(text)) - first[text]
    begins = np.flatnonzero((place + SHINGLE <= count[text]) | (place == 0))
    joined = np.zeros(len(begins), np.uint64)
    padded = np.append(each, np.zeros(SHINGLE, np.uint64))
    for i in range(SHINGLE):  # a shorter text is one shingle; what it lacks counts as 0
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + np.where(place[begins] + i < count[text[begins]], padded[begins + i], np.uint64(0))
    joined, text = mixed(joined), text[begins]
    order = np.lexsort((joined, text))
    joined, text = joined[order], text[order]
    new = np.ones(len(joined), bool)
    new[1:] = (joined[1:] != joined[:-1]) | (text[1:] != text[:-1])
    return joined[new], text[new]


def _describe(texts: pa.Array) -> list[pa.Array]:
    """Size of each set, two sums that tell sets apart, the signature and the sketch."""
    made: list[list[np.ndarray]] = [[], [], [], [], []]
    for _, data, bounds in byte_groups(texts):
        hashes, text = shingles(data, bounds)
        n = len(bounds) - 1
        size = np.bincount(text, minlength=n)
        full = np.flatnonzero(size)
        first = (np.cumsum(size) - size)[full]
        sums = np.zeros((2, n), np.uint64)
        signature = np.zeros((n, COORDINATES), np.uint32)
        sketch = np.zeros((n, SKETCH), np.uint8)
        if len(full):
            sums[0, full] = np.add.reduceat(hashes, first)
            sums[1, full] = np.add.reduceat(mixed(hashes), first)
            for i in range(COORDINATES):
                values = (hashes * _FACTORS[i] + _OFFSETS[i]) >> np.uint64(32)
                signature[full, i] = np.minimum.reduceat(values, first)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            for i, (factor, offset) in enumerate(zip(_SHORT_FACTORS, _SHORT_OFFSETS, strict=True), COORDINATES):
                sketch[full, i] = np.minimum.reduceat(short * factor + offset, first) & np.uint32(255)
        sketch[:, :COORDINATES] = signature & np.uint32(255)
        for to, values in zip(made, [size, *sums.view(np.int64), signature, sketch], strict=True):
            to.append(values)
    flat = pa.array(np.concatenate(made[3]).view(np.int32).ravel())
    offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * COORDINATES)
    sketches = pa.array([row.tobytes() for part in made[4] for row in part], pa.binary())
    return [*(pa.array(np.concatenate(x), pa.int64()) for x in made[:3]), pa.ListArray.from_arrays(offsets, flat), sketches]


def _sets(texts: pa.Array) -> list[pa.Array]:
    """Each text's shingles, and the sum that tells whose they are."""
    out, sums = [], []
    for _, data, bounds in byte_groups(texts):
        hashes, text = shingles(data, bounds)
        ends = np.searchsorted(text, np.arange(len(bounds)))
        for a, z in zip(ends, ends[1:], strict=False):
            out.append(hashes[a:z].tobytes())
            sums.append(hashes[a:z].sum(dtype=np.uint64))
    return [pa.array(out, pa.binary()), pa.array(np.array(sums, np.uint64).view(np.int64))]


def _spanning_links(n: int, near) -> list[tuple[int, int]]:
    """Links that connect whatever ``near(one, others)`` connects, found without testing joined pairs again."""
    left, links, frontier = np.arange(n), [], []
    while len(left):
        if not frontier:
            frontier.append(int(left[0]))
            left = left[1:]
            continue
        one = frontier.pop()
        hit = near(one, left)
        links += [(one, int(x)) for x in left[hit]]
        frontier += left[hit].tolist()
        left = left[~hit]
    return links


def _link_table(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[ends[:, 0]]), pa.array(ids[ends[:, 1]])], names=["a", "b"])


def _sketches(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(table), SKETCH)


def _compare_sketches(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
    """Links among documents posted together whose sketches agree often enough."""
    sketches = _sketches(table)
    links: list[tuple[int, int]] = []
    # Most groups agree with their first document as a whole.
    first = np.repeat(bounds[:-1], np.diff(bounds))
    agree = (sketches == sketches[first]).sum(1) >= CLOSE
    rest = np.add.reduceat(~agree, bounds[:-1]) > 0
    done = np.flatnonzero(~np.repeat(rest, np.diff(bounds)) & (first != np.arange(len(table))))
    links += zip(first[done].tolist(), done.tolist(), strict=True)
    for g in np.flatnonzero(rest).tolist():
        own = sketches[bounds[g] : bounds[g + 1]]
        found = _spanning_links(len(own), lambda one, others, own=own: (own[others] == own[one]).sum(1) >= CLOSE)
        links += [(int(bounds[g]) + a, int(bounds[g]) + b) for a, b in found]
    return _link_table(table["node"].to_numpy(), links)


def _compare_sets(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
    """Links among the documents of a cluster whose sketches agree and whose full sets are similar enough."""
    links: list[tuple[int, int]] = []
    sketches = _sketches(table)
    sets = table["hashes"].to_pylist()
    for low, high in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
        sizes = np.array([len(s) // 8 for s in sets[low:high]])
        values, member = np.unique(np.frombuffer(b"".join(sets[low:high]), np.uint64), return_inverse=True)
        first = np.cumsum(sizes) - sizes
        inside = np.zeros(len(values), bool)

        def near(one: int, others: np.ndarray, low=low, sizes=sizes, member=member, first=first, inside=inside) -> np.ndarray:
            close = others[100 * np.minimum(sizes[others], sizes[one]) >= PERCENT * np.maximum(sizes[others], sizes[one])]
            close = close[(sketches[low + close] == sketches[low + one]).sum(1) >= CLOSE]
            out = np.zeros(len(others), bool)
            if not len(close):
                return out
            own = member[first[one] : first[one] + sizes[one]]
            inside[own] = True
            lengths = sizes[close]
            starts = np.cumsum(lengths) - lengths
            at = np.arange(int(lengths.sum())) + np.repeat(first[close] - starts, lengths)
            common = np.add.reduceat(inside[member[at]].astype(np.int64), starts)
            inside[own] = False
            out[np.searchsorted(others, close)] = 100 * common >= PERCENT * (lengths + sizes[one] - common)
            return out

        links += [(low + a, low + b) for a, b in _spanning_links(high - low, near)]
    return _link_table(table["node"].to_numpy(), links)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are compared by their sets of five-word shingles, with ASCII letters lowered; a
    shorter text is one shingle. Texts are linked from a similarity of 0.75 on, and
    ``component_id`` is the smallest id that links lead to. A text without words, also
    null, is linked with nothing. Rows that repeat an id with an equal text share their
    result; a null id is never a ``component_id`` unless all equal texts lack an id.
    Other columns are not read.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    key = ["n_shingles", "sum_1", "sum_2"]
    described = settled(
        map_texts(source, "text", "n_shingles long, sum_1 long, sum_2 long, signature array<int>, sketch binary", lambda: _describe)
    )
    # Equal sets are one node, named by their smallest id.
    nodes = described.filter("n_shingles > 0").groupBy(key).agg(
        F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("signature", "sketch")]
    )
    nodes = settled(nodes.filter("node is not null"))

    value = F.shiftleft(F.col("at").cast("long"), 32) + F.col("v").cast("long")
    posted = nodes.select("node", F.posexplode("signature").alias("at", "v")).select("node", value.alias("value"))
    shared = posted.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("n", "value"))), F.lit(1), F.count("*").cast("int") - (MATCHES - 1))
    prefixes = posted.join(shared, "value").groupBy("node").agg(
        F.when(F.count("*") >= MATCHES, rarest).alias("prefix")
    )
    postings = prefixes.filter("prefix is not null").join(nodes.select("node", "sketch"), "node").select(
        "node", "sketch", F.inline("prefix")
    )
    candidates = map_groups(
        block_pairs(postings, "node", F.col("n"), MOST_POSTED), ["value", "block_a", "block_b"], _compare_sketches, "a long, b long"
    )
    clusters = components(candidates)

    members = clusters.join(nodes.select("node", "sketch", *key), "node")
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    members = members.join(sizes, "component").select("component", "size", "node", "sketch", F.col("sum_1").alias("own_sum"))
    texts = source.join(members, source.doc_id == members.node).drop("doc_id")
    # An id may come with several texts; only the one that named the node counts, once.
    sets = map_texts(texts, "text", "hashes binary, sum long", lambda: _sets).filter("sum = own_sum").dropDuplicates(["node"])
    links = map_groups(
        block_pairs(sets, "node", F.col("size"), MOST_SHINGLES), ["component", "block_a", "block_b"], _compare_sets, "a long, b long", rows=2000
    )
    linked = components(links).withColumnsRenamed({"component": "lowest"})

    named = nodes.select("node", *key).join(linked, "node", "left")
    named = named.select(*key, F.coalesce("lowest", "node").alias("component"))
    result = described.drop("signature", "sketch").join(named, key, "left")
    component = F.coalesce("component", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
