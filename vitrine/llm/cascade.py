"""Quality rules as a short-circuit cascade.

Each rule rejects texts. On a sample, every rule's cost and share of rejected
texts are measured; the rules then run in the order of rejections per cost, and
each one only sees texts that no earlier rule rejected. The verdict is the same
in any order, since a text is kept when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.flat import SPACE, PrefixHashes, byte_groups, mixed, words
from vitrine.llm.frames import map_texts

#: Takes the bytes and bounds of texts and tells which of them it rejects.
Rule = Callable[[np.ndarray, np.ndarray], np.ndarray]

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8
LEAST_WORDS = 20
#: Most words in repeated windows, in percent.
MOST_REPEATED = 30


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of marked bytes in each text."""
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _seen_before(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether the same hash occurs earlier in the text, and whether it occurs anywhere else in it."""
    order = np.lexsort((hashes, text))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    earlier, anywhere = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    earlier[order[1:]] = same
    anywhere[order[1:]] = same
    anywhere[order[:-1]] |= same
    return earlier, anywhere


def _duplicate_lines(data: np.ndarray, bounds: np.ndarray, hashes: PrefixHashes) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    start = start[start < len(data)]
    text = np.searchsorted(bounds, start, "right") - 1
    at = np.append(breaks, len(data))
    end = np.minimum(at[np.searchsorted(breaks, start, "left")], bounds[text + 1])
    filled = np.concatenate([[0], np.cumsum(~SPACE[data])])
    full = filled[end] > filled[start]
    start, end, text = start[full], end[full], text[full]
    return np.bincount(text[_seen_before(mixed(hashes.of(start, end)), text)[0]], minlength=len(bounds) - 1)


def base_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, duplicate lines and repeated words of each text."""
    n = len(bounds) - 1
    start, end, text = words(data, bounds)
    hashes = PrefixHashes(data)
    repeated = np.zeros(len(start), bool)
    if len(start) >= WINDOW:
        each = mixed(hashes.of(start, end))
        windows = len(start) - WINDOW + 1
        joined = np.zeros(windows, np.uint64)
        for i in range(WINDOW):
            joined = joined * np.uint64(0x9E3779B97F4A7C15) + each[i : i + windows]
        inside = np.flatnonzero(text[:windows] == text[WINDOW - 1 :])
        again = inside[_seen_before(mixed(joined[inside]), text[inside])[1]]
        for i in range(WINDOW):
            repeated[again + i] = True
    return {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": _per_text(~SPACE[data] & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _per_text(SYMBOLS[data], bounds),
        "n_dup_lines": _duplicate_lines(data, bounds, hashes),
        "n_repeat_words": np.bincount(text[repeated], minlength=n),
    }


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def mostly_capitals(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Over half of the ASCII letters are capitals."""
    capitals = _per_text((data >= 65) & (data <= 90), bounds)
    return _share(capitals, capitals + _per_text((data >= 97) & (data <= 122), bounds)) > 0.5


def many_symbols(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Over one symbol for every five words."""
    return _share(_per_text(SYMBOLS[data], bounds), np.bincount(words(data, bounds)[2], minlength=len(bounds) - 1)) > 0.2


def few_letters(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Under half of what is no white space are letters."""
    letters = (data >= 128) | ((data | 32) >= 97) & ((data | 32) <= 122)
    return _share(_per_text(letters, bounds), _per_text(~SPACE[data], bounds)) < 0.5


def odd_word_length(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words of under 2 or over 20 bytes on average."""
    mean = _share(_per_text(~SPACE[data], bounds), np.bincount(words(data, bounds)[2], minlength=len(bounds) - 1))
    return (mean < 2) | (mean > 20)


def stuttering(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Over a fifth of the words equal the word before."""
    start, end, text = words(data, bounds)
    each = PrefixHashes(data).of(start, end)
    same = np.flatnonzero((each[1:] == each[:-1]) & (text[1:] == text[:-1])) + 1
    n = len(bounds) - 1
    return _share(np.bincount(text[same], minlength=n), np.bincount(text, minlength=n)) > 0.2


def repeated_lines(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Over half of the lines repeat an earlier one."""
    lines = _per_text(data == 10, bounds) + 1
    return _share(_duplicate_lines(data, bounds, PrefixHashes(data)), lines) > 0.5


RULES: dict[str, Rule] = {
    rule.__name__: rule
    for rule in (mostly_capitals, many_symbols, few_letters, odd_word_length, stuttering, repeated_lines)
}


def rules_by_yield(docs: DataFrame, text: str = "text", rules: dict[str, Rule] = RULES, sample: int = 1000) -> list[str]:
    """Names of the rules by rejections per second, on ``sample`` texts chosen by hash."""

    def start():
        def make(texts: pa.Array) -> list[pa.Array]:
            kind = pa.list_(pa.struct([("rule", pa.string()), ("seconds", pa.float64()), ("rejected", pa.int64())]))
            measured = []
            for name, rule in rules.items():
                began, rejected = time.perf_counter(), 0
                for _, data, bounds in byte_groups(texts):
                    rejected += int(rule(data, bounds).sum())
                measured.append({"rule": name, "seconds": time.perf_counter() - began, "rejected": rejected})
            return [pa.array([measured, *[[]] * (len(texts) - 1)], kind)]

        return make

    chosen = docs.select(F.col(text).alias("text")).orderBy(F.xxhash64("text")).limit(sample)
    measured = map_texts(chosen, "text", "measured array<struct<rule:string,seconds:double,rejected:long>>", start, group_bytes=1 << 20)
    totals = measured.select(F.inline("measured")).groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("gain"))
    gain = {r.rule: r.gain for r in totals.collect()}
    return sorted(rules, key=lambda name: -gain.get(name, 0.0))


def apply_rules(docs: DataFrame, order: list[str], text: str = "text", rules: dict[str, Rule] = RULES) -> DataFrame:
    """``docs`` without its text, with its counts, ``base_failed`` and ``kept``.

    The base test rejects texts of under 20 words, or with over 30 % of the words in
    8-word windows that occur again in the text. The rules in ``order`` then run on what
    is left. A null text has no words, and fails like an empty one. Repeated rows get
    equal results.
    """
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def start():
        def make(texts: pa.Array) -> list[pa.Array]:
            made: list[list[np.ndarray]] = [[] for _ in range(len(columns) + 2)]
            for _, data, bounds in byte_groups(texts):
                counts = base_counts(data, bounds)
                failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
                left, own, sizes = np.flatnonzero(~failed), data, np.diff(bounds)
                own, sizes = own[np.repeat(~failed, sizes)], sizes[~failed]
                for name in order:
                    if not len(left):
                        break
                    passed = ~rules[name](own, np.concatenate([[0], np.cumsum(sizes)]))
                    if not passed.all():
                        left, own, sizes = left[passed], own[np.repeat(passed, sizes)], sizes[passed]
                kept = np.zeros(len(failed), bool)
                kept[left] = True
                for to, values in zip(made, [*(counts[c] for c in columns), failed, kept], strict=True):
                    to.append(values)
            return [pa.array(np.concatenate(x)) for x in made]

        return make

    declared = ", ".join(f"{c} long" for c in columns) + ", base_failed boolean, kept boolean"
    return map_texts(docs, text, declared, start)
