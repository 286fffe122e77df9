"""Language identification by cross-parsing entropy.

A text is parsed into the longest phrases that occur in a sample of each
language. A suffix automaton of the sample answers in one step per character
whether a phrase can go on. The text belongs to the language in which it takes
the fewest phrases, normalised by the bits that a phrase costs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.flat import byte_groups
from vitrine.llm.frames import map_texts, prepared

#: Texts are parsed in strips of so many bytes, side by side.
STRIP = 256
#: Length up to which texts are preferred as samples: automata grow with their sample.
MODERATE = 2_000
UNKNOWN = "und"


def training_samples(labelled: DataFrame, text: str = "text", lang: str = "lang", texts: int = 16) -> dict[str, str]:
    """A sample of each language: ``texts`` different whole labelled texts, chosen by hash.

    Texts of more than ``MODERATE`` characters are only taken where there are too few others.
    Rows with a null text or language are left out. The languages come in order of
    how many labelled rows they have.
    """
    marks = [F.col(lang).alias("lang"), F.xxhash64(text).alias("h"), (F.length(text) > MODERATE).alias("long")]
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(*marks, F.lower(text).alias("body"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("long", "h"))
    chosen = rows.select("lang", "h", "long").distinct().withColumn("place", place).filter(F.col("place") <= texts)
    sampled = rows.join(F.broadcast(chosen.select("lang", "h")), ["lang", "h"], "left_semi").select("lang", "body").distinct()
    parts = sampled.groupBy("lang").agg(F.sort_array(F.collect_list("body")).alias("parts"))
    counts = rows.groupBy("lang").count()
    found = parts.join(counts, "lang").orderBy(F.desc("count"), "lang").collect()
    return {r.lang: "\n".join(r.parts) for r in found}


def _build_automaton(symbols: bytes, following: memoryview, width: int, start: int) -> int:
    """Builds the suffix automaton of ``symbols``, which recognises each of their substrings.

    State ``s`` goes on with symbol ``c`` to ``following[s * width + c]``, or nowhere if that is
    zero. ``start`` is the first state and where a parse begins. Returns the state after the last.
    """
    length, link = {start: 0}, {start: -1}
    last, free = start, start + 1
    for c in symbols:
        new, free = free, free + 1
        length[new], link[new] = length[last] + 1, start
        p = last
        while p >= 0 and not following[p * width + c]:
            following[p * width + c] = new
            p = link[p]
        if p >= 0:
            q = following[p * width + c]
            if length[q] != length[p] + 1:
                copy, free = free, free + 1
                following[copy * width : (copy + 1) * width] = following[q * width : (q + 1) * width]
                length[copy], link[copy] = length[p] + 1, link[q]
                link[q] = copy
                while p >= 0 and following[p * width + c] == q:
                    following[p * width + c] = copy
                    p = link[p]
                q = copy
            link[new] = q
        last = new
    return free


class CrossParser:
    """Phrase counts of texts in each of several languages."""

    def __init__(self, samples: dict[str, str]):
        self.languages = list(samples)
        raw = [s.encode() for s in samples.values()]
        # Letters keep their bytes; all other ASCII characters count as one mark.
        self.symbol = np.zeros(256, np.int32)
        marks = [b for b in range(128) if not chr(b).isalpha()]
        letters = sorted({b for r in raw for b in r}.difference(marks))
        self.symbol[marks] = 1
        self.symbol[letters] = np.arange(len(letters)) + 2
        self.width = len(letters) + 2
        # All automata share one table; an automaton has at most two states for each symbol.
        table = np.zeros((2 * sum(map(len, raw)) + len(raw), self.width), np.int32)
        starts, free = [], 0
        for r in raw:
            start, symbols = free, self.symbol[np.frombuffer(r, np.uint8)].astype(np.uint8).tobytes()
            free = _build_automaton(symbols, memoryview(table.reshape(-1)), self.width, start)
            # Where no phrase goes on, a new one starts with the same symbol; the complement marks that.
            again = ~(np.maximum(table[start], start) * self.width)
            own = table[start:free]
            own *= self.width
            np.copyto(own, again, where=own == 0)
            starts.append(start)
        self.table = table[:free].reshape(-1)
        self.starts = (np.array(starts, np.int64) * self.width).astype(np.int32)
        #: Bits to name a place in the sample.
        self.cost = np.log2(np.array([max(len(r), 2) for r in raw]))

    def phrases(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns)."""
        sizes = np.diff(bounds)
        strips = -(-sizes // STRIP)
        text = np.repeat(np.arange(len(sizes)), strips)
        start = bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(strips) - strips, strips)) * STRIP
        length = np.minimum(bounds[text + 1] - start, STRIP)
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        symbols = self.symbol[data]
        state = np.repeat(self.starts[:, None], len(start), 1)
        count = np.ones(state.shape, np.int32)
        live = np.searchsorted(-length, -np.arange(STRIP), "left")  # strips longer than each step
        for step in range(int(length[0]) if len(length) else 0):
            n = live[step]
            now = self.table[state[:, :n] + symbols[start[:n] + step]]
            ended = now >> 31
            count[:, :n] -= ended
            state[:, :n] = now ^ ended
        out = np.zeros((len(sizes), len(self.languages)), np.int64)
        np.add.at(out, text[order], count.T)
        return out


def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(samples))


def identify(docs: DataFrame, samples: dict[str, str], text: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, and without its text unless ``keep_text`` is set.

    ``score`` is the second best language's cost as a share of the best two: from
    0.5 (no difference) to 1. A text that is null or has no letter, or any text if
    there are no samples, is ``und`` with score 0. Of equal costs, the language
    with more labelled rows wins.
    """
    # The samples are much smaller than their automata, which each Python worker makes once.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(samples.items()))

    def start():
        p = prepared(_parser, shared.value)

        def make(texts: pa.Array) -> list[pa.Array]:
            names, scores = [], []
            # Lowered here, so that no second copy of the texts travels to the tasks.
            lower = [t.decode(errors="replace").lower().encode() for t in texts.cast(pa.large_binary()).to_pylist()]
            for _, data, bounds in byte_groups(pa.array(lower, pa.large_binary()), 1 << 20):
                if not p.languages:
                    names += [UNKNOWN] * (len(bounds) - 1)
                    scores += [0.0] * (len(bounds) - 1)
                    continue
                cost = p.phrases(data, bounds) * p.cost
                best = cost.argmin(1)
                least = cost.min(1)
                cost[np.arange(len(cost)), best] = np.inf
                second = cost.min(1) if cost.shape[1] > 1 else np.full(len(cost), np.inf)
                share = np.where(np.isfinite(second), second / np.maximum(least + np.where(np.isfinite(second), second, 0), 1e-9), 1.0)
                names += [p.languages[i] for i in best]
                scores += share.tolist()
            return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

        return make

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    source = docs.withColumn("__letters", letters)
    found = map_texts(source, text, "lang_pred string, score double", start, 1 << 20, keep_text)
    return found.withColumns(
        {
            "lang_pred": F.when(F.col("__letters"), F.col("lang_pred")).otherwise(UNKNOWN),
            "score": F.when(F.col("__letters"), F.col("score")).otherwise(0.0),
        }
    ).drop("__letters")
