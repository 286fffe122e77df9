"""The text operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import collections
import hashlib
import json
import os
import random
import re
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from vitrine.llm import bpe, cascade, chat, exact, frames, language, near, packing, quality, spans, stages, toxicity
from vitrine.llm.jobs import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int, words: int) -> str:
    """Prose made up for the test."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeéghilmnorst") for _ in range(r.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = invented(1, 120)
    near_copy = base.split()
    near_copy[60] = "other"
    passage = invented(2, 60)
    return [
        base,
        base.replace(" ", " \t"),
        " ".join(near_copy),
        f"{invented(3, 50)} {passage} {invented(4, 30)}",
        f"{invented(5, 20)} {passage}\n{passage}",
        "la la la " * 90,
        invented(6, 9000),
        "",
        None,
        "Two words",
        "two  WORDS",
        "\x00 <|endoftext|> don't ÀÉ ΣΑΣ 12 漢字!",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The further columns have names that the operators use themselves.
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, component_id int").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.filter("false")


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_encoding_equals_the_library_and_decodes(docs, texts):
    library = Tokenizer.from_file(tokenizer_path())
    got = by_id(bpe.encode(docs, tokenizer_path(), decoded=True))
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == expected
        assert got[i].decoded == library.decode(expected, skip_special_tokens=False)


def test_only_failing_cuts_are_merged(spark):
    with open(tokenizer_path(), encoding="utf-8") as file:
        own = bpe.WordBpe(json.load(file))
    library = Tokenizer.from_file(tokenizer_path())
    words = invented(9, 3000).split() + ["a" * n for n in range(1, 40)]
    for word in words:
        assert np.frombuffer(own.encode([word])[0], "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_packing_keeps_every_id_once(docs, texts):
    encoded = bpe.encode(docs.select("doc_id", "text"), tokenizer_path())
    ids = {i: r.ids for i, r in by_id(encoded).items()}
    pieces = collections.defaultdict(list)
    rows = packing.pack(encoded, 2, max_length=1024).collect()
    for r in rows:
        assert r.length & (r.length - 1) == 0 and r.length <= 1024 and len(r.piece_ids) == 4 * r.length
        pieces[r.doc_id].append(r)
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i in range(len(texts)):
        own = sorted(pieces[i], key=lambda r: r.start)
        assert b"".join(r.piece_ids for r in own) == ids[i] + b"\x02\0\0\0"
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()


def test_pipeline_brings_equal_lengths_together(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("packing", stages.pack_sequences)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    expected = stages.pack_sequences(spark, docs, str(tmp_path))
    assert packed.dtypes == expected.dtypes
    content = ["doc_id", "start", "length", "piece_ids"]
    assert sorted(packed.select(content).collect()) == sorted(expected.select(content).collect())
    files = packed.groupBy(F.input_file_name()).agg(F.count_distinct("length").alias("lengths")).collect()
    assert len(files) > 1 and all(r.lengths == 1 for r in files)


def test_exact_copies(docs, texts):
    got = by_id(exact.exact_copies(docs))
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, text in enumerate(plain):
        keep = plain.index(text)
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, plain.count(text), keep == i)
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_fingerprints_compose():
    data = np.random.default_rng(1).integers(0, 256, 20_000).astype(np.uint8)
    for modulus in exact.MODULI:
        whole, first, second = (int(exact.fingerprints(d, np.array([0, len(d)]), modulus)[0]) for d in (data, data[:7001], data[7001:]))
        assert exact.combined(first, second, len(data) - 7001, modulus) == whole


def test_near_copies(docs, texts):
    sets = []
    for t in texts:
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    lowest = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a | b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(lowest[i], lowest[j]), min(lowest[i], lowest[j])
                lowest = [new if x == old else x for x in lowest]
    got = by_id(near.near_duplicates(docs))
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(sets))] == [(len(s), c) for s, c in zip(sets, lowest, strict=True)]
    assert got[2].component_id == 0


def test_pages_of_one_template(spark):
    """Made-up pages that share about 60 to 85 % of their shingles are grouped as by comparing all sets."""
    r = random.Random(7)
    frame = invented(8, 300).split()
    pages = []
    for i in range(90):
        own = invented(100 + i, r.choice([20, 40, 60, 90])).split()
        start = r.randrange(200)
        pages.append(frame[:start] + own + frame[start + len(own) :])
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in pages]
    lowest = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(lowest[i], lowest[j]), min(lowest[i], lowest[j])
                lowest = [new if x == old else x for x in lowest]
    assert 10 < len(set(lowest)) < 90
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(pages)], "doc_id long, text string")
    got = by_id(near.near_duplicates(docs))
    assert [got[i].component_id for i in range(len(sets))] == lowest


def check_repeats_removed(docs, texts):
    raw = [(t or "").encode() for t in texts]
    found = collections.Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    got = by_id(spans.remove_repeats(docs))
    for i, b in enumerate(raw):
        gone = set()
        for at in range(len(b) - 199):
            if found[b[at : at + 200]] > 1:
                gone.update(range(at, at + 200))
        assert got[i].kept_bytes == bytes(x for at, x in enumerate(b) if at not in gone)
        assert sum(s.end - s.start for s in got[i].spans) == len(gone)


def test_repeated_passages(docs, texts):
    check_repeats_removed(docs, texts)


def test_passage_in_more_texts_than_a_task_sorts(spark, monkeypatch):
    """Unique text beside the passage stays, though its segments are compared in several groups."""
    monkeypatch.setattr(spans, "MOST_SEGMENTS", 4)
    passage = invented(2, 60)
    texts = [f"{invented(100 + i, 50)} {passage} {invented(200 + i, 50)}" for i in range(30)]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        check_repeats_removed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_rules(docs, texts):
    order = cascade.rules_by_yield(docs)
    assert sorted(order) == sorted(cascade.RULES)
    got, other = by_id(cascade.apply_rules(docs, order)), by_id(cascade.apply_rules(docs, order[::-1]))
    assert got == other
    for i, t in enumerate(texts):
        words = WORD.findall(t or "")
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
    assert got[0].kept and got[5].base_failed and not got[8].kept


def test_models_learn(spark):
    """Labels follow marks that were made up for the test."""
    rows = []
    for i in range(400):
        text = ". ".join(invented(1000 * i + k, 8) for k in range(6))
        bad = i % 4 == 0
        rows.append((i, text.replace(". ", ". grumpf ", 1) if bad else text, int(bad), invented(i, 40).upper() if bad else text))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, other string")
    got = by_id(toxicity.score(df.select("doc_id", "toxic", "text"), toxicity.train(df)))
    assert np.mean([(r.score >= 0.5) == r.toxic for r in got.values()]) > 0.95
    assert all(len(r.offending) == 1 for r in got.values() if r.toxic)
    named = df.select("doc_id", (1 - F.col("toxic")).alias("quality"), F.col("other").alias("text"))
    got = by_id(quality.score(named, quality.train(named, rounds=6)))
    assert np.mean([(r.score >= 0.5) == r.quality for r in got.values()]) > 0.95


def test_copies_do_not_fill_the_samples(spark):
    """The text whose hash comes first has more copies than a sample has rows."""
    rows = [(f"{invented(i, 20)}{' grumpf' * (i % 4 == 0)}", int(i % 4 == 0), "xx") for i in range(100)]
    df = spark.createDataFrame(rows, "text string, label int, lang string")
    first = df.orderBy(F.xxhash64("text")).limit(1)
    df = df.union(first.withColumn("text", F.explode(F.array_repeat("text", 200))))
    assert len(toxicity.train(df, label="label", documents=100).hashes)
    assert quality.train(df, label="label", documents=100, rounds=1).output.any()
    assert len(set(language.training_samples(df, texts=10)["xx"].split("\n"))) == 10


def test_language(spark, docs):
    samples = {"en": "the cat and the dog are in the house with them", "de": "der hund und die katze sind in dem haus mit ihnen"}
    rows = spark.createDataFrame([(1, "the dog with the cat"), (2, "die katze mit dem hund"), (3, "12 !"), (4, None)], "doc_id long, text string")
    got = by_id(language.identify(rows, samples))
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(r.lang_pred == "und" for r in language.identify(docs, {}).collect())


def test_phrases_are_the_longest_that_a_sample_holds():
    """Phrase counts of made-up texts equal those of a plain search through each sample."""
    samples = {"a": "abracadabra. la barca", "b": "banana bandana - ban", "c": "zzz"}
    parser = language.CrossParser(samples)
    plain = {k: "".join(c if c.isalpha() else "." for c in v) for k, v in samples.items()}

    def count(text: str, sample: str) -> int:
        phrases, begin = 1, 0
        for end in range(1, len(text) + 1):
            if text[begin:end] not in sample:
                phrases, begin = phrases + 1, end - 1
                if text[begin:end] not in sample:
                    begin = end  # a letter that the sample lacks
        return phrases

    for text in ("abra", "banana barca", "la bandana, ban!", "zzzzzz", "dab" * 20):
        data = np.frombuffer(text.encode(), np.uint8)
        got = parser.phrases(data, np.array([0, len(data)]))[0].tolist()
        assert got == [count("".join(c if c.isalpha() else "." for c in text), s) for s in plain.values()], text


def test_language_stage_corrects_labels(spark, monkeypatch):
    samples = {"en": "the cat and the dog are in the house with them", "de": "der hund und die katze sind in dem haus mit ihnen"}
    monkeypatch.setattr(language, "training_samples", lambda docs: samples)
    rows = [(1, "de", "the dog with the cat"), (2, None, "die katze mit dem hund"), (3, "en", "12 !")]
    found = stages.identify_language(spark, spark.createDataFrame(rows, "doc_id long, lang string, text string"), "unused")
    assert sorted(map(tuple, found.collect())) == [(1, "en", rows[0][2]), (2, "de", rows[1][2])]


def test_preferences(spark):
    """The turns are made up for the test."""
    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 1, "assistant", "Hello"), (1, 2, "user", None), (None, 0, "user", "lost")]
    made = chat.conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert [[(t.role, t.text) for t in r.turns] for r in made] == [[("user", "Hi"), ("assistant", "Hello"), ("user", "")]]
    kind = "array<struct<role:string,text:string>>"
    pairs = [([("user", "Hi"), ("assistant", "Yes")], [("user", "Hi"), ("assistant", "No")]), ([("user", "Hi")], None)]
    first, second = chat.format_preferences(spark.createDataFrame(pairs, f"chosen {kind}, rejected {kind}").coalesce(1)).collect()
    assert first.prompt == "<|user|>\nHi<|end|>\n" and first.prompt_turns == 1
    assert [tuple(s) for s in first.chosen_completion] == [("<|assistant|>\n", False), ("Yes<|end|>\n", True)]
    assert second.prompt == "" and second.rejected_completion == []


def test_empty_tables(none):
    order = list(cascade.RULES)
    results = [near.near_duplicates(none), spans.remove_repeats(none), exact.exact_copies(none), cascade.apply_rules(none, order)]
    assert [r.count() for r in results] == [0] * 4


def test_stages_keep_columns(spark, docs):
    source = os.path.join("unused")
    twice = docs.union(docs.filter("doc_id < 2"))
    once = stages.drop_exact_copies(spark, twice, source)
    assert once.columns == docs.columns
    assert sorted(r.doc_id for r in once.collect()) == [0, 2, 3, 4, 5, 6, 7, 9, 10, 11]
    for stage in (stages.identify_language, stages.drop_near_copies, stages.remove_repeated_passages):
        assert stage(spark, docs.withColumn("lang", F.lit(None).cast("string")), source).columns == [*docs.columns, "lang"]


def test_the_language_stage_sends_each_text_once(spark):
    rows = [(1, "The Dog with the CAT", "en"), (2, "Die Katze ÜBER dem Hund", "de"), (3, "12 !", "de"), (4, None, "en")]
    made = stages.identify_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    sent = re.search(r"MapInArrow run\((.*?)\)", made._jdf.queryExecution().optimizedPlan().toString())[1]
    assert len(re.findall("text|body|lower", sent)) == 1
    assert sorted(map(tuple, made.collect())) == rows[:2]


def test_a_python_worker_keeps_the_tables_of_one_operator_only():
    class Tables(list):
        """Can be watched by a weak reference."""

    def encoder(words):
        return Tables(words)

    def parser(words):
        assert held() is None  # gone before the next are made
        return Tables(words)

    first = frames.prepared(encoder, ("a", "b"))
    assert frames.prepared(encoder, ("a", "b")) is first
    held = weakref.ref(first)
    del first
    assert frames.prepared(parser, ("a", "b")) == ["a", "b"]
