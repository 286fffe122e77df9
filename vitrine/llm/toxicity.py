"""Toxicity by multiple-instance learning.

Only documents are labelled, but a document is toxic because of some sentence.
Each sentence gets a probability from its words; the document's probability is
that at least one sentence is toxic (noisy-or). Training through that formula
teaches the sentence scores from document labels alone, and the scores then
point out the offending sentences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.flat import PrefixHashes, byte_groups, mixed, words
from vitrine.llm.frames import labelled_sample, map_texts

#: Bytes that are no part of a word: ASCII but for letters.
MARKS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Bytes that end a sentence.
STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])
#: Word beginnings of so many bytes count as words too, so that a stem is known in all its forms.
STEMS = (5, 6, 7, 8)
FLOOR = 1e-7
#: A word is learned when this many standard deviations more toxic texts than expected hold it.
DEVIATIONS = 5


def sentences_and_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentence bounds, the text of each sentence, hashes of words and stems, and the sentence of each."""
    cuts = np.flatnonzero(STOPS[data]) + 1
    edges = np.unique(np.concatenate([bounds, cuts]))
    text = np.searchsorted(bounds, edges[:-1], "right") - 1
    start, end, _ = words(data, bounds, MARKS)
    prefix, sentence = PrefixHashes(data), np.searchsorted(edges, start, "right") - 1
    hashes, of = [mixed(prefix.of(start, end))], [sentence]
    for size in STEMS:
        longer = end - start > size
        hashes.append(mixed(prefix.of(start[longer], start[longer] + size) + np.uint64(size)))
        of.append(sentence[longer])
    return edges, text, np.concatenate(hashes), np.concatenate(of)


@dataclass
class ToxicityModel:
    """Weights of the words that matter, by sorted hash, and the weight of any sentence."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_scores(self, hashes: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
        if not len(self.hashes):
            return np.full(n, 1 / (1 + np.exp(-self.bias)))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        hit = np.flatnonzero(self.hashes[at] == hashes)
        total = np.bincount(sentence[hit], self.weights[at[hit]], n) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def noisy_or(scores: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Probability that at least one of a text's sentences is toxic."""
    return 1 - np.exp(np.bincount(text, np.log1p(-np.minimum(scores, 1 - FLOOR)), n))


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", documents: int = 4000, least_documents: int = 8, rounds: int = 300, labels: DataFrame | None = None) -> ToxicityModel:
    """Fits the model on up to ``documents`` different labelled texts, chosen by hash.

    The labels are a column of ``labelled``, or those of ``labels`` by ``doc_id``. Rows with a null label are left out. Tasks send the hashes of each sentence's
    words, each once. Words are learned that ``least_documents`` rows hold and that are
    clearly more frequent in toxic ones.
    """
    sample = labelled_sample(labelled, text, label, documents, labels)

    def start():
        def make(texts: pa.Array) -> list[pa.Array]:
            out = []
            for _, data, bounds in byte_groups(texts):
                edges, of, hashes, sentence = sentences_and_words(data, bounds)
                order = np.argsort(sentence, kind="stable")
                hashes, sentence = hashes[order], sentence[order]
                ends = np.searchsorted(sentence, np.searchsorted(of, np.arange(len(bounds)), "left"))
                for a, z, n in zip(ends, ends[1:], np.bincount(of, minlength=len(bounds) - 1).tolist(), strict=False):
                    own, back = np.unique(hashes[a:z], return_index=True)
                    out.append((own.view(np.int64), (sentence[a:z][back] - (sentence[a] if z > a else 0)).astype(np.int32), n))
            return [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), (pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64()), strict=True)]

        return make

    rows = map_texts(sample, "text", "hashes array<long>, sentences array<int>, n_sentences long", start).toArrow()
    labels = rows["label"].to_numpy()
    if not len(labels) or labels.min() == labels.max():
        share = labels.mean() if len(labels) else 0.5
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log((share + FLOOR) / (1 - share + FLOOR))))
    lists = rows["hashes"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    hashes = lists.flatten().to_numpy().view(np.uint64)
    sentence = rows["sentences"].combine_chunks().flatten().to_numpy()
    doc = np.repeat(np.arange(len(labels)), sizes)
    vocabulary, word, found = np.unique(hashes, return_inverse=True, return_counts=True)
    share = labels.mean()
    expected = found * share
    surplus = np.bincount(word, labels[doc], len(vocabulary)) - expected
    common = (found >= least_documents) & (surplus > DEVIATIONS * np.sqrt(expected * (1 - share)))
    vocabulary, place = vocabulary[common], np.cumsum(common) - 1
    use = common[word]
    word, doc, sentence = place[word[use]], doc[use], sentence[use]
    bags, bag = np.unique(doc * (1 << 32) + sentence, return_inverse=True)
    bag_doc = bags >> 32
    plain = rows["n_sentences"].to_numpy() - np.bincount(bag_doc, minlength=len(labels))  # sentences with no such word
    weights, bias = np.zeros(len(vocabulary)), -5.0
    # A word starts from how much likelier it makes the label.
    with_word = np.bincount(word, labels[doc], len(vocabulary))
    total = np.bincount(word, minlength=len(vocabulary))
    weights = np.maximum(0, np.log((with_word + 4 * share) / (total + 4) / share)) * 1.5
    m, v = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for i in range(1, rounds + 1):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(bag, weights[word], len(bags)) + bias, -30, 30)))
        any_score = 1 / (1 + np.exp(-bias))
        clean = np.bincount(bag_doc, np.log1p(-np.minimum(score, 1 - FLOOR)), len(labels)) + plain * np.log1p(-any_score)
        p = np.clip(1 - np.exp(clean), FLOOR, 1 - FLOOR)
        # The gradient of the log-likelihood with respect to each sentence's logit.
        doc_pull = (labels - p) / np.maximum(p, 1e-3)
        pull = doc_pull[bag_doc] * score
        step = np.append(np.bincount(word, pull[bag], len(vocabulary)) - 0.5 * np.sign(weights), pull.sum() + (doc_pull * plain).sum() * any_score)
        m, v = 0.9 * m + 0.1 * step, 0.99 * v + 0.01 * step**2
        change = 0.05 * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-3)
        weights, bias = weights + change[:-1], bias + change[-1]
    strong = np.abs(weights) > 0.2
    return ToxicityModel(vocabulary[strong], weights[strong], float(bias))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", offending: float = 0.5) -> DataFrame:
    """``docs`` without its text, with ``score`` and ``offending``.

    ``score`` is the probability that the text is toxic. ``offending`` lists the
    byte ranges and scores of sentences that score ``offending`` or more. A null
    or empty text has no sentence: it scores 0. Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def start():
        m = shared.value

        def make(texts: pa.Array) -> list[pa.Array]:
            scores, found = [], []
            for _, data, bounds in byte_groups(texts):
                edges, of, hashes, sentence = sentences_and_words(data, bounds)
                each = m.sentence_scores(hashes, sentence, len(of))
                scores.append(noisy_or(each, of, len(bounds) - 1))
                own = [[] for _ in range(len(bounds) - 1)]
                for i in np.flatnonzero(each >= offending).tolist():
                    begin = bounds[of[i]]
                    own[of[i]].append({"start": int(edges[i] - begin), "end": int(edges[i + 1] - begin), "score": float(each[i])})
                found += own
            return [pa.array(np.clip(np.concatenate(scores), 0, 1), pa.float64()), pa.array(found, spans)]

        return make

    return map_texts(docs.select(*[c for c in docs.columns if c != text], F.lower(text).alias("__lower")), "__lower", "score double, offending array<struct<start:long,end:long,score:double>>", start)
