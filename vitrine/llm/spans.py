"""Removal of repeated passages with a suffix sort that compares by hashes.

A passage of ``length`` bytes that occurs twice has the same least hash of its
``GRAM``-byte strings both times. So suffixes are only compared with suffixes
that share this minimum, at the same distance from it. Within such a group they
are merge-sorted. Two suffixes are compared through prefix hashes: a binary
search finds how far they agree, and the next byte decides. Neighbours in that
order that agree in ``length`` bytes are repeated passages, once their bytes
have been compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.flat import PrefixHashes, byte_groups, mixed
from vitrine.llm.frames import map_texts, written
from vitrine.llm.groups import block_pairs, map_groups

#: Bytes of the strings whose hashes place a passage.
GRAM = 41
#: Different segments around one minimum that a task sorts at a time.
MOST_SEGMENTS = 2000


def _window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Least of every ``size`` values in a row, by start."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :]) if width < size else values


def runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages that share the place of their minimum.

    Returns the text, first start, number of starts, minimum and hash of all the bytes of
    each run. No run crosses texts.
    """
    nothing = np.zeros(0, np.int64)
    if len(data) < length:
        return nothing, nothing, nothing, nothing.view(np.uint64), nothing.view(np.uint64)
    hashes = PrefixHashes(data)
    grams = mixed(hashes.windows(GRAM))
    least = _window_minimum(grams, length - GRAM + 1)
    n = len(least)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    within = text[:n] == text[length - 1 :]
    first = np.ones(n, bool)
    # A new run begins where a smaller hash comes in, or the (leftmost) minimum drops out.
    first[1:] = (least[1:] != least[:-1]) | (grams[: n - 1] == least[:-1]) | ~within[:-1]
    edges = np.append(np.flatnonzero(first | ~within), n)
    start = edges[:-1]
    end = edges[1:]
    real = within[start]
    start, end = start[real], end[real]
    return text[start], start - bounds[text[start]], end - start, least[start], mixed(hashes.of(start, end - 1 + length))


def _run_lists(length: int):
    def make(texts: pa.Array) -> list[pa.Array]:
        made: list[list[np.ndarray]] = [[] for _ in range(5)]
        for _, data, bounds in byte_groups(texts):
            found = runs(data, bounds, length)
            made[0].append(np.bincount(found[0], minlength=len(bounds) - 1))
            for to, values in zip(made[1:], found[1:], strict=True):
                to.append(values)
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(made[0]))]).astype(np.int32))
        start, count = (np.concatenate(x).astype(np.int32) for x in made[1:3])
        least, whole = (np.concatenate(x).view(np.int64) for x in made[3:])
        rows = pa.StructArray.from_arrays([pa.array(x) for x in (start, count, least, whole)], names=["start", "starts", "least", "whole"])
        return [pa.ListArray.from_arrays(offsets, rows)]

    return make


class _Suffixes:
    """Suffixes of joined segments, compared up to ``length`` bytes through prefix hashes."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length = np.append(data, np.uint8(0)), length
        self.hashes = PrefixHashes(data)

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that each two suffixes have in common, by binary search."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        unknown = np.flatnonzero(self.hashes.of(a, a + self.length) != self.hashes.of(b, b + self.length))
        low[:] = self.length
        if len(unknown):
            a, b = a[unknown], b[unknown]
            least, most = np.zeros(len(a), np.int64), np.full(len(a), self.length - 1)
            while (least < most).any():
                middle = (least + most + 1) >> 1
                same = self.hashes.of(a, a + middle) == self.hashes.of(b, b + middle)
                least, most = np.where(same, middle, least), np.where(same, most, middle - 1)
            low[unknown] = least
        return np.minimum(low, high)

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Negative, 0 or positive, as suffix ``a`` comes before, with or after ``b``."""
        common = self.agreement(a, b)
        order = self.data[a + common].astype(np.int16) - self.data[b + common]
        order[common == self.length] = 0
        return order

    def sort(self, suffix: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Merge sort of every group of suffixes between two bounds, all groups side by side."""
        size = np.diff(bounds)
        first = np.repeat(bounds[:-1], size)
        last = np.repeat(bounds[1:], size)
        width = 1
        while width < size.max(initial=0):
            at = np.arange(len(suffix))
            run = (at - first) // width
            # Each suffix moves past those of the neighbouring run that come before it.
            other = first + (run ^ 1) * width
            low = np.minimum(other, last)
            begin, high = low.copy(), np.minimum(other + width, last)
            left = run % 2 == 0
            open_ = np.flatnonzero(low < high)
            while len(open_):
                middle = (low[open_] + high[open_]) >> 1
                order = self.compare(suffix[middle], suffix[open_])
                before = (order < 0) | (order == 0) & ~left[open_]
                low[open_[before]] = middle[before] + 1
                high[open_[~before]] = middle[~before]
                open_ = open_[low[open_] < high[open_]]
            target = first + (run // 2) * 2 * width + (at - first) % width + (low - begin)
            merged = np.empty_like(suffix)
            merged[target] = suffix
            suffix, width = merged, width * 2
        return suffix

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the bytes themselves are equal."""
        out = np.ones(len(a), bool)
        for i in range(0, len(a), 4096):
            span = np.arange(self.length)
            out[i : i + 4096] = (self.data[a[i : i + 4096, None] + span] == self.data[b[i : i + 4096, None] + span]).all(1)
        return out


def repeated_starts(data: np.ndarray, bounds: np.ndarray, least: np.ndarray, member: np.ndarray, length: int) -> np.ndarray:
    """Starts in joined segments where a passage begins that also begins elsewhere in them.

    ``least`` is each segment's minimum and ``member`` the number of its group; only segments
    of the same group are compared.
    """
    suffixes = _Suffixes(data, length)
    grams = mixed(suffixes.hashes.windows(GRAM))
    segment = np.repeat(np.arange(len(least)), np.diff(bounds))
    starts = np.diff(bounds) - length + 1
    # The minimum's place: the first one that every passage of the segment covers.
    hit = np.flatnonzero(grams == least[segment[: len(grams)]])
    hit = hit[hit - bounds[segment[hit]] >= starts[segment[hit]] - 1]
    _, once = np.unique(segment[hit], return_index=True)
    anchor = hit[once]
    owner = np.repeat(np.arange(len(least)), starts)
    suffix = bounds[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
    group = mixed(((member[owner] << 32) + anchor[owner] - suffix).astype(np.uint64))
    # A suffix whose hash over the whole length is alone in its group agrees with none of them.
    whole = mixed(group ^ suffixes.hashes.of(suffix, suffix + length))
    order = np.argsort(whole)
    same = whole[order][1:] == whole[order][:-1]
    paired = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
    if not len(paired):
        return np.zeros(0, np.int64)
    order = paired[np.argsort(group[paired])]
    suffix, group = suffix[order], group[order]
    sizes = np.diff(np.concatenate([[0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)]]))
    groups = np.concatenate([[0], np.cumsum(sizes)])
    suffix = suffixes.sort(suffix, groups)
    group = np.repeat(np.arange(len(sizes)), sizes)
    pairs = np.flatnonzero(group[1:] == group[:-1])
    a, b = suffix[pairs], suffix[pairs + 1]
    close = np.flatnonzero(suffixes.agreement(a, b) == length)
    close = close[suffixes.equal(a[close], b[close])]
    return np.unique(np.concatenate([a[close], b[close]]))


def _sort_segments(length: int):
    def compare(table: pa.Table, groups: np.ndarray) -> pa.RecordBatch:
        texts = table["segment"].combine_chunks()
        least, whole = table["least"].to_numpy(), table["whole"].to_numpy()
        found: list[list[np.ndarray]] = [[], [], [], []]
        # A segment is in several groups of a minimum with many; it must not meet itself.
        member = np.repeat(np.arange(len(groups) - 1), np.diff(groups))
        low = 0
        while low < len(least):  # whole groups of about 500 segments
            high = int(groups[min(np.searchsorted(groups, low + 500), len(groups) - 1)])
            for _, data, bounds in byte_groups(texts.slice(low, high - low), 1 << 40):
                own = least[low:high]
                starts = repeated_starts(data, bounds, own.view(np.uint64), member[low:high], length)
                if not len(starts):
                    continue
                segment = np.searchsorted(bounds, starts, "right") - 1
                # Neighbouring starts of a segment make one range.
                new = np.ones(len(starts), bool)
                new[1:] = (np.diff(starts) > 1) | (np.diff(segment) > 0)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(starts)) - 1
                at = segment[first]
                for to, values in zip(found, (own[at], whole[low:high][at], starts[first] - bounds[at], starts[last] - bounds[at]), strict=True):
                    to.append(values)
            low = high
        columns = [np.concatenate([np.zeros(0, np.int64), *x]) for x in found]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["least", "whole", "first", "last"])

    return compare


def _segments(length: int):
    """Bytes of the runs that a text's row lists."""

    def run(batches):
        for batch in batches:
            lists = batch.column("wanted")
            owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            rows = lists.flatten()
            start, starts = rows.field("start").to_numpy(), rows.field("starts").to_numpy()
            texts = batch.column("row").field("text").cast(pa.large_binary())
            at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][owner]
            data = memoryview(texts.buffers()[2])
            pieces = [bytes(data[a:z]) for a, z in zip((at + start).tolist(), (at + start + starts - 1 + length).tolist(), strict=True)]
            for i in range(0, len(pieces), 20_000):
                part = rows.slice(i, 20_000)
                yield pa.RecordBatch.from_arrays(
                    [part.field("least"), part.field("whole"), pa.array(pieces[i : i + 20_000], pa.binary())], names=["least", "whole", "segment"]
                )

    return run


def _whole(text: bytes, place: int, step: int) -> int:
    """The nearest start of a character from ``place`` on, in the direction of ``step``."""
    while 0 < place < len(text) and text[place] & 0xC0 == 0x80:
        place += step
    return place


def _removal(others: list[str], whole_characters: bool):
    """Cuts the listed ranges out of each text."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            spans, kept = [], []
            *rest, texts = batch.column("row").flatten()
            for text, ranges in zip(texts.cast(pa.binary()).to_pylist(), batch.column("ranges"), strict=True):
                joined: list[dict] = []
                if ranges.is_valid and len(ranges.values):
                    start, end = (ranges.values.field(i).to_numpy() for i in (0, 1))
                    if whole_characters:
                        start = np.array([_whole(text, x, -1) for x in start.tolist()])
                        end = np.array([_whole(text, x, 1) for x in end.tolist()])
                    order = np.argsort(start, kind="stable")
                    start, reach = start[order], np.maximum.accumulate(end[order])
                    new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
                    ends = reach[np.append(new[1:], len(reach)) - 1]
                    joined = [{"start": a, "end": z} for a, z in zip(start[new].tolist(), ends.tolist(), strict=True)]
                cuts = [0, *(x for span in joined for x in (span["start"], span["end"])), len(text)]
                spans.append(joined)
                kept.append(b"".join(text[a:z] for a, z in zip(cuts[::2], cuts[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([*rest, pa.array(spans, kind), pa.array(kept, pa.binary())], names=[*others, "spans", "kept_bytes"])

    return run


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200, whole_characters: bool = False) -> DataFrame:
    """The other columns of ``docs``, with ``spans`` removed from each text and the ``kept_bytes``.

    Texts are bytes in UTF-8, null counting as empty. A byte goes when a string of
    ``length`` bytes that covers it also starts anywhere else, in the same text or another.
    All copies go; what is left of a text is not looked at again. Rows that repeat an id
    with an equal text are copies of each other. With ``whole_characters`` a character goes
    when one of its bytes does, so that the rest is text. ``length`` is greater than ``GRAM``.
    """
    if length <= GRAM:
        raise ValueError(f"length has to be over {GRAM}")
    others = [c for c in docs.columns if c not in (text, "spans", "kept_bytes")]
    # A text is known by its id and a hash, should an id come with several texts.
    body = F.coalesce(F.col(text), F.lit(""))
    row = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(others)], body.alias("text"))
    keyed = docs.select(F.col(doc_id).alias("id"), F.hash(body).alias("h"), row.alias("row"))
    key = ["id", "h"]
    listed = map_texts(
        keyed.select(*key, F.col("row.text").alias("text")), "text", "runs array<struct<start:int,starts:int,least:long,whole:long>>", lambda: _run_lists(length)
    )
    every = listed.select(*key, F.inline("runs"))

    # Runs whose minimum no other run has are unique. Where all runs of a minimum agree as a
    # whole, they are repeated as a whole. The others are sorted.
    shared = every.groupBy("least").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("differ")).filter("n > 1")
    hits = every.join(shared.drop("n"), "least").select(
        *key, "start", "starts", *[F.when(F.col("differ"), F.col(c)).alias(c) for c in ("least", "whole")]
    )
    hits = written(hits, "repeated_runs")
    unlike = hits.filter("least is not null")

    def of(table: DataFrame) -> Column:
        return rows.id.eqNullSafe(table.id) & (rows.h == table.h)

    # The whole row takes part in both joins, so that Spark deals out the texts once.
    rows = keyed
    wanted = unlike.groupBy(key).agg(F.collect_set(F.struct("start", "starts", "least", "whole")).alias("wanted"))
    segments = rows.join(wanted, of(wanted)).select("row", "wanted").mapInArrow(_segments(length), "least long, whole long, segment binary")
    segments = segments.groupBy("least", "whole").agg(F.first("segment").alias("segment"))
    variants = unlike.select("least", "whole").distinct().groupBy("least").agg(F.count("*").alias("n"))
    found = map_groups(
        block_pairs(segments.join(variants, "least"), "whole", F.col("n"), MOST_SEGMENTS),
        ["least", "block_a", "block_b"],
        _sort_segments(length),
        "least long, whole long, first long, last long",
    )
    copies = unlike.groupBy("least", "whole").agg(F.count("*").alias("n"), F.max("starts").alias("starts")).filter("n > 1")
    found = found.union(copies.select("least", "whole", F.lit(0).cast("long"), F.col("starts").cast("long") - 1))

    start = F.col("start").cast("long")
    alike = hits.filter("least is null").select(*key, start.alias("start"), (start + F.col("starts") - 1 + length).alias("end"))
    partly = unlike.join(found, ["least", "whole"]).select(*key, (start + F.col("first")).alias("start"), (start + F.col("last") + length).alias("end"))
    ranges = alike.union(partly).groupBy(key).agg(F.collect_set(F.struct("start", "end")).alias("ranges"))

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    schema = ", ".join([*kinds, "spans array<struct<start:long,end:long>>", "kept_bytes binary"])
    return rows.join(ranges, of(ranges), "left").select("row", "ranges").mapInArrow(_removal(others, whole_characters), schema)
