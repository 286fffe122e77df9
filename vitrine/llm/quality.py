"""Text quality by a small convolutional network over bytes.

Filters of ``WIDTH`` bytes slide over overlapping chunks that cover the whole
text. Each chunk keeps every filter's strongest response; the text's mean and
greatest responses are combined into one probability. The network is trained
here, with numpy, from document labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.flat import byte_groups
from vitrine.llm.frames import labelled_sample, map_texts

WIDTH = 8
FILTERS = 12
CHUNK = 256
#: Stands for the bytes after a text's end.
PAD = 256


def chunked(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of ``CHUNK`` filter positions (with the bytes that the last ones need), and their texts."""
    sizes = np.diff(bounds)
    count = np.maximum(-(-np.maximum(sizes - WIDTH + 1, 1) // CHUNK), 1)
    text = np.repeat(np.arange(len(sizes)), count)
    start = bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * CHUNK
    at = start[:, None] + np.arange(CHUNK + WIDTH - 1)
    padded = np.append(data.astype(np.int16), np.int16(PAD))
    return padded[np.where(at < bounds[text + 1][:, None], at, len(data))], text


@dataclass
class ByteNetwork:
    """``filters``: the weight of each byte value at each place in each filter."""

    filters: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    bias: float

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Every filter's response at every position of every chunk."""
        out = self.filters[0][chunks[:, :CHUNK]]
        for place in range(1, WIDTH):
            out += self.filters[place][chunks[:, place : place + CHUNK]]
        return out

    def features(self, pooled: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        """Mean and maximum over each text's chunks."""
        first = np.searchsorted(text, np.arange(n))
        mean = np.add.reduceat(pooled, first) / np.bincount(text, minlength=n)[:, None]
        return np.hstack([mean, np.maximum.reduceat(pooled, first)])

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        chunks, text = chunked(data, bounds)
        pooled = np.concatenate([self.responses(chunks[i : i + 32]).max(1) for i in range(0, len(chunks), 32)])
        pooled = np.maximum(pooled + self.offsets, 0)
        logit = self.features(pooled, text, len(bounds) - 1) @ self.output + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train(labelled: DataFrame, text: str = "text", label: str = "quality", documents: int = 3000, rounds: int = 8, labels: DataFrame | None = None) -> ByteNetwork:
    """Fits the network on up to ``documents`` different labelled texts, chosen by hash.

    The labels are a column of ``labelled``, or those of ``labels`` by ``doc_id``. Rows with
    a null label are left out. With no rows, or one label only, every text scores the share of label 1.
    """
    rows = labelled_sample(labelled, text, label, documents, labels).toArrow()
    labels = rows["label"].to_numpy()
    random = np.random.default_rng(7)
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    net = ByteNetwork(
        random.normal(0, 0.1, (WIDTH, PAD + 1, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        np.zeros(2 * FILTERS, np.float32),
        float(np.log(share / (1 - share))),
    )
    net.filters[:, PAD] = 0
    if len(set(labels.tolist())) < 2:
        return net
    net.output[:] = random.normal(0, 0.3, 2 * FILTERS)
    texts = rows["text"].combine_chunks()
    memory = [[np.zeros_like(p), np.zeros_like(p)] for p in (net.filters, net.offsets, net.output, np.zeros(1, np.float32))]
    step = 0
    for turn in range(rounds):
        order = random.permutation(len(labels))
        for lo in range(0, len(order), 32):
            batch = order[lo : lo + 32]
            for _, data, bounds in byte_groups(texts.take(pa.array(batch)), 1 << 30):
                chunks, text = chunked(data, bounds)
                n, each = len(bounds) - 1, np.arange(len(chunks))
                response = [net.responses(chunks[i : i + 32]) for i in range(0, len(chunks), 32)]
                where = np.concatenate([r.argmax(1) for r in response])
                raw = np.concatenate([r.max(1) for r in response]) + net.offsets
                pooled = np.maximum(raw, 0)
                features = net.features(pooled, text, n)
                p = 1 / (1 + np.exp(-np.clip(features @ net.output + net.bias, -30, 30)))
                pull = (p - labels[batch]) / n
                # Back through the maximum: only the strongest position of the strongest chunk moves.
                back = pull[text, None] * net.output[:FILTERS] / np.bincount(text, minlength=n)[text, None]
                back += (pooled == features[text, FILTERS:]) * pull[text, None] * net.output[FILTERS:]
                back = (back * (raw > 0)).astype(np.float32)
                place = np.arange(WIDTH)[:, None, None]
                symbol = chunks[each[:, None], where + place].astype(np.int64)
                cell = (place * (PAD + 1) + symbol) * FILTERS + np.arange(FILTERS)
                filters = np.bincount(cell.ravel(), np.broadcast_to(back, cell.shape).ravel(), net.filters.size)
                filters = filters.reshape(net.filters.shape).astype(np.float32)
                filters[:, PAD] = 0
                step += 1
                rate = 0.01 * (1 - turn / rounds)
                changes = []
                for (m, v), g in zip(memory, (filters, back.sum(0), features.T @ pull, np.array([pull.sum()])), strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g**2 - v)
                    changes.append(rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6))
                net.filters -= changes[0]
                net.offsets -= changes[1]
                net.output -= changes[2]
                net.bias -= float(changes[3][0])
    return net


def score(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``score``: the probability of label 1.

    A null text counts as empty; an empty text is one chunk of padding and gets the
    network's score for that. Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def start():
        net = shared.value

        def make(texts: pa.Array) -> list[pa.Array]:
            return [pa.array(np.concatenate([net.score(d, b) for _, d, b in byte_groups(texts)]), pa.float64())]

        return make

    return map_texts(docs, text, "score double", start)
