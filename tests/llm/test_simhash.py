"""SimHash groups equal those of comparing every two fingerprints. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from vitrine.llm import simhash


def _plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_components(prints: dict[int, int]) -> dict[int, int]:
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def _near_prints(rng: random.Random, centres: int, each: int) -> list[int]:
    found = []
    for _ in range(centres):
        value = rng.getrandbits(64)
        for _ in range(each):
            found.append(value)
            for _ in range(rng.randint(1, 6)):
                value ^= 1 << rng.randrange(64)
    return found


@pytest.mark.parametrize("text", ["", " \t\n", "one", "One two THREE", "a b c d", "a b c d e f É ü\x0bx y z", "w " * 50])
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode()) == _plain_fingerprint(text)


@pytest.mark.parametrize("equal", [1, 2, 3, 4])
def test_masks_leave_no_near_pair_apart(equal):
    masks = simhash.equal_blocks(equal)
    rng = random.Random(equal)
    for _ in range(3000):
        apart = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
        assert any(not m & apart for m in masks)


def test_bit_slices_find_what_comparing_every_two_finds(monkeypatch):
    monkeypatch.setattr(simhash, "MOST_WORDS", 40)
    rng = random.Random(1)
    values = np.array(_near_prints(rng, 12, 30), np.uint64)
    bounds = np.array([0, 1, 66, 66, 130, len(values)])
    a, b = simhash._near(values, bounds)
    got = sorted(zip(a.tolist(), b.tolist()))
    want = sorted(
        (i, j) for s, e in zip(bounds, bounds[1:]) for i in range(s, e) for j in range(s, i)
        if int(values[i] ^ values[j]).bit_count() <= 4
    )
    assert got == want and want


@pytest.mark.parametrize("together", [3, 20_000])
def test_links_join_what_is_near(spark, monkeypatch, together):
    monkeypatch.setattr(simhash, "MOST_TOGETHER", together)
    prints = dict(enumerate(_near_prints(random.Random(2), 15, 12)))
    rows = [(int(np.uint64(v).view(np.int64)),) for v in prints.values()]
    links = simhash.near_fingerprints(spark.createDataFrame(rows, "fingerprint long")).collect()
    group = {v: v for v in {r[0] for r in rows}}
    while True:
        moved = [(a, b) for a, b in links if group[a] != group[b]]
        if not moved:
            break
        for a, b in moved:
            group[a] = group[b] = min(group[a], group[b])
    plain = _plain_components(prints)
    same = {(i, j) for i in prints for j in prints if group[rows[i][0]] == group[rows[j][0]]}
    assert same == {(i, j) for i in prints for j in prints if plain[i] == plain[j]}


def test_documents_with_odd_rows(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    long = [rng.choice(words) for _ in range(900)]
    rows = [(9, " ".join(long)), (4, "\n".join(long[:-1])), (7, " ".join(long).upper()), (3, None), (2, ""), (5, "..."),
            (1, "a b c"), (6, "A  b\tc"), (6, "A  b\tc"), (None, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS fingerprint", "2 AS component_id")
    got = sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=repr)
    prints = {i: _plain_fingerprint(t or "") for i, (_, t) in enumerate(rows)}
    group = _plain_components(prints)
    least = {g: min(rows[i][0] for i in group if group[i] == g and rows[i][0] is not None) for g in set(group.values())}
    want = [(rows[i][0], int(np.uint64(prints[i]).view(np.int64)), least[group[i]]) for i in prints]
    assert got == sorted(want, key=repr)
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
