"""Byte-pair encoding by speculation and verification, and decoding.

A word is first cut greedily into the longest tokens of the vocabulary. Such a
cut is the encoding exactly when every token is the encoding of its own bytes
and no merge would have joined two neighbours before they were complete. Both
are checked for all neighbours of all new words at once. Only words that fail
are merged step by step.
"""

from __future__ import annotations

import json
import re
import unicodedata
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from vitrine.llm.frames import map_texts, prepared

#: Encodings kept by a task; beyond, those not used since go.
KNOWN_PIECES = 700_000
#: Characters outside Latin letters, digits and marks, and controls that libraries split differently.
ODD = re.compile("[^\x00-\x1b\x20-\x84\x86-\u017f\u2010-\u2027\u20ac]|\u0130")
#: The tokenizer's word pattern, for lower-case text without odd characters or white space.
WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ſ]+|[0-9²³¹¼-¾]|[^\\sa-zªµºß-öø-ſ0-9²³¹¼-¾]+")
NEVER = np.iinfo(np.int64).max
#: Ends a word where tokens are looked up; no byte stands for it.
END = "\u0100"


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordBpe:
    """A lower-casing tokenizer file with word-end tokens, read for encoding and decoding."""

    def __init__(self, definition: dict):
        model = definition["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or definition["decoder"]:
            raise ValueError("the tokenizer is not a BPE with word ends")
        end = model["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.own = Tokenizer.from_str(json.dumps(definition))

        self.text_of = np.empty(max([*vocab.values(), *self.special.values()]) + 1, object)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.text_of[i] = token
        characters = _byte_characters()
        self.byte_of = byte_of = {c: b for b, c in enumerate(characters)}
        self.inner = np.array([vocab[c] for c in characters])
        self.last = np.array([vocab[c + end] for c in characters])

        n = len(self.text_of)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocab[p[side]] for p in pairs], np.int64) for side in (0, 1))
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.size = n
        keys = left * n + right
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made[order]
        #: For each token the merge that makes it: its rank (-1: a single byte) and both parts.
        self.rank = np.full(n, -1, np.int64)
        self.left_part, self.right_part = np.arange(n), np.arange(n)
        first = np.arange(len(pairs))[::-1]  # the earliest merge of a token counts
        self.rank[made[first]], self.left_part[made[first]], self.right_part[made[first]] = first, left[first], right[first]

        # Every token by its bytes and, for some, the end of the word. An end alone is no token:
        # it is left over where the longest token took a last byte that has to end the word.
        self.tokens = ahocorasick.Automaton()
        self.tokens.add_word(END, -1)
        self.closes = np.zeros(n + 1, bool)
        self.closes[-1] = True
        own = []
        for token, i in vocab.items():
            ends = token.endswith(end) and len(token) > len(end)
            raw = bytes(byte_of[c] for c in (token[: -len(end)] if ends else token))
            own.append((raw, i, ends))
            self.tokens.add_word(raw.decode("latin-1") + END * ends, i)
            self.closes[i] = ends
        self.tokens.make_automaton()
        #: Tokens that are the encoding of their own bytes.
        self.stable = np.zeros(n + 1, bool)
        for (_, i, _), ids in zip(own, self._merge([w for w, _, _ in own], np.array([e for _, _, e in own])), strict=True):
            self.stable[i] = ids == i.to_bytes(4, "little")
        self.own_tokens = {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}
        self.known: dict[str, bytes] = dict(self.own_tokens)
        self.older: dict[str, bytes] = {}

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the merge of each pair (NEVER: none; a side may be -1) and the token it makes."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NEVER), self.made[at]

    def _merge(self, words: list[bytes], ended: np.ndarray) -> list[bytes]:
        """Ids of each word by exact merging, one merge of each word at a time."""
        lengths = np.array([len(w) for w in words])
        out: list = [None] * len(words)
        by_length = np.argsort(lengths, kind="stable")
        for lo in range(0, len(words), 4096):  # words of like length share a table
            rows = by_length[lo : lo + 4096]
            n = lengths[rows]
            ids = np.full((len(rows), int(n.max()) + 1), -1, np.int64)
            inside = np.arange(ids.shape[1]) < n[:, None]
            raw = np.frombuffer(b"".join(words[r] for r in rows), np.uint8)
            ids[inside] = self.inner[raw]
            tail = np.flatnonzero(ended[rows])
            ids[tail, n[tail] - 1] = self.last[[words[rows[r]][-1] for r in tail]]
            ranks, made = self._pairs(ids[:, :-1], ids[:, 1:])
            live = np.arange(len(rows))
            while len(live):
                best = ranks[live].argmin(1)  # the leftmost of equal ones
                more = ranks[live, best] < NEVER
                live, best = live[more], best[more]
                ids[live, best] = made[live, best]
                for table, last in ((ids, -1), (ranks, NEVER), (made, -1)):  # what follows moves up
                    at = np.arange(table.shape[1])
                    at = at + (at > best[:, None])
                    table[live] = np.where(at < table.shape[1], np.take_along_axis(table[live], np.minimum(at, table.shape[1] - 1), 1), last)
                for at in (best, np.maximum(best - 1, 0)):
                    ranks[live, at], made[live, at] = self._pairs(ids[live, at], ids[live, at + 1])
            left = ids >= 0
            data, ends = ids[left].astype("<u4").tobytes(), (np.cumsum(left.sum(1)) * 4).tolist()
            for row, start, stop in zip(rows.tolist(), [0, *ends[:-1]], ends, strict=True):
                out[row] = data[start:stop]
        return out

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each two neighbouring tokens stay apart when their bytes are merged.

        Goes back through the merges that made the two tokens, latest first. At
        each step the two pieces at the border existed until ``until``; the pair
        is broken if they could have merged with each other before that.
        """
        ok = np.ones(len(left), bool)
        at = np.arange(len(left))
        until = np.full(len(left), NEVER)
        while len(at):
            rank, _ = self._pairs(left, right)
            broken = rank < until
            ok[at[broken]] = False
            go = ~broken & ((self.rank[left] >= 0) | (self.rank[right] >= 0))
            at, left, right = at[go], left[go], right[go]
            undo_left = self.rank[left] > self.rank[right]
            # Equal merges happen from left to right: one that ends at the border comes before
            # a merge across it, and one that starts there comes after.
            until = np.where(undo_left, self.rank[left], self.rank[right] + 1)
            left, right = np.where(undo_left, self.right_part[left], left), np.where(undo_left, right, self.left_part[right])
        return ok

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        # Speculate: the longest token at each place, over all words in one pass.
        raw = [w.encode() for w in words]
        joined = "".join([w.decode("latin-1") + END for w in raw])
        flat = np.fromiter((token for _, token in self.tokens.iter_long(joined)), np.int64)
        closing = np.flatnonzero(self.closes[flat])
        sizes = np.diff(closing, prepend=-1)
        word = np.repeat(np.arange(len(words)), sizes)
        # Verify.
        failed = np.zeros(len(words), bool)
        failed[word[~self.stable[flat]]] = True
        inner = np.flatnonzero((word[1:] == word[:-1]) & (flat[1:] >= 0))
        pairs, back = np.unique(flat[inner] * self.size + flat[inner + 1], return_inverse=True)
        failed[word[inner[~self.compatible(pairs // self.size, pairs % self.size)[back]]]] = True
        data, ends = flat.astype("<u4").tobytes(), np.cumsum(sizes) * 4
        out = {w: data[end - 4 * size : end] for w, end, size in zip(words, ends.tolist(), sizes.tolist(), strict=True)}
        wrong = np.flatnonzero(failed).tolist()
        for i, ids in zip(wrong, self._merge([raw[i] for i in wrong], np.ones(len(wrong), bool)), strict=True):
            out[words[i]] = ids
        return out

    def _pieces(self, text: str) -> list[str]:
        """Lower-case text cut at white space; a piece holds one word or more, marks included."""
        if text.isascii() and not ODD.search(text):
            return text.lower().split()
        if not ODD.search(text := unicodedata.normalize("NFC", text)):
            return text.lower().split()
        # Letters that the libraries here may know from different versions of Unicode: the tokenizer's own steps.
        text = self.own.normalizer.normalize_str(text)
        characters = [c for word, _ in self.own.pre_tokenizer.pre_tokenize_str(text) for c in (word, " ")]
        raw = bytes(map(self.byte_of.__getitem__, "".join(characters).translate({32: "Ġ"})))
        return raw.decode().split(" ")[:-1]

    def learn(self, pieces: list[str]) -> None:
        """Encodes new pieces and keeps the results."""
        odd = ODD.search("".join(pieces))
        marked = [p for p in pieces if not (p.isalpha() or (odd and ODD.search(p)))]
        cut = list(map(WORDS.findall, marked))
        words = {w: self.known.get(w) or self.older.get(w) for w in chain.from_iterable(cut)}
        new = dict.fromkeys(pieces)
        for p in marked:
            del new[p]
        words |= self._encode_words([*new, *(w for w, ids in words.items() if ids is None and w not in new)])
        self.known |= words  # words without their marks come again, too
        self.known.update((p, words[c[0]] if len(c) == 1 else b"".join(map(words.__getitem__, c))) for p, c in zip(marked, cut, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > KNOWN_PIECES:
            # Special tokens stay known through both, since no text is ever encoded to them.
            self.known, self.older = dict(self.own_tokens), self.known
        pieces: list[str] = []
        ends = []
        for text in texts:
            # Special tokens are cut out first, and stand for themselves.
            for part in self.split_special.split(text) if self.split_special else [text]:
                pieces += [part] if part in self.special else self._pieces(part)
            ends.append(len(pieces))
        ids = list(map(self.known.get, pieces))
        missing = [i for i, x in enumerate(ids) if x is None]
        if missing:
            new = {pieces[i] for i in missing}
            self.known.update((p, self.older[p]) for p in new & self.older.keys())
            self.learn(list(new - self.older.keys()))
            for i in missing:
                ids[i] = self.known[pieces[i]]
        return [b"".join(ids[a:z]) for a, z in zip([0, *ends], ends, strict=False)]

    def decode(self, ids: bytes) -> str:
        """The tokens' own text, with a space between tokens."""
        return " ".join(self.text_of[np.frombuffer(ids, "<u4")].tolist())


def load(definition: str) -> WordBpe:
    return WordBpe(json.loads(definition))


def read_definition(path: str) -> str:
    """The tokenizer file, read where the job starts and sent to the tasks with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids`` instead of the text: token ids as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a tokenizer file. With ``decoded`` a column of
    that name holds the text that the ids decode to. A null or empty text has no
    ids and decodes to an empty text. Rows are encoded one by one, so repeated
    rows give equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def start():
        bpe = prepared(load, shared.value)

        def make(texts: pa.Array) -> list[pa.Array]:
            ids = bpe.encode(texts.to_pylist())
            made = [pa.array(ids, pa.binary())]
            return [*made, pa.array(map(bpe.decode, ids), pa.string())] if decoded else made

        return make

    return map_texts(docs, text, "ids binary" + ", decoded string" * decoded, start, group_bytes=1 << 20)
