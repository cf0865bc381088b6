"""Byte-level BPE encoding and decoding with a segment tree over adjacent pairs.

A word's symbols are the leaves of a binary tree; each leaf holds the merge rank of the pair
it starts. The root then names the leftmost pair of the lowest rank. Merging it changes three
leaves, and the tree is repaired upwards from these, until no pair can be merged.

Null texts count as empty and have no ids. Strings of special tokens inside a text become
those tokens. Repeated rows and null ids pass through; an empty table stays empty.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkanalytics.llm.batches import text_slices

MAX_CACHED_WORDS = 300_000
#: Longer words go through the tree one at a time instead of many side by side.
LONGEST_SHARED_WIDTH = 64
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
NO_PAIR = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the others follow from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in visible)
    names = {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(others)}
    return [names[b] for b in range(256)]


def word_pattern(numbers: str, space: str) -> re.Pattern:
    """Contractions, letters, numbers, other signs (each with one blank before) and space.

    ``numbers`` are the numeric characters besides decimal digits.
    """
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_{numbers}]+| ?[\d{numbers}]+"
        rf"| ?(?:[^\w{space}]|_)+|[{space}]+(?![^{space}])|[{space}]+")


class WordSplitter:
    """Splits a text into the words that BPE merges within.

    Python's classes for letters and space differ from Unicode's in a few characters. Only a
    text that has one of them needs the longer pattern, which is much slower.
    """

    def __init__(self):
        numbers = "".join(chr(c) for c in range(128, sys.maxunicode + 1) if unicodedata.category(chr(c)) in ("Nl", "No"))
        basic = "".join(c for c in numbers if ord(c) < 0x10000)
        self.rare = re.compile(f"[{basic}\x1c-\x1f\U00010000-\U0010ffff]")
        self.common = word_pattern("", "\\s")
        self.full = word_pattern(numbers, SPACE)

    def split(self, text: str) -> list[str]:
        return (self.full if self.rare.search(text) else self.common).findall(text)


class ByteBpe:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file's JSON."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        names = byte_characters()
        self.byte_ids = np.array([vocab[c] for c in names], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.by_pair = dict(zip(keys.tolist(), range(len(pairs))))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = WordSplitter()
        self.cache: dict[str, bytes] = {}
        self.long_words: list[str] = []
        values = {c: b for b, c in enumerate(names)}
        pieces = [b""] * self.size
        for token, i in vocab.items():
            pieces[i] = bytes(values[c] for c in token) if all(c in values for c in token) else token.encode()
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self.piece_lengths = np.array([len(p) for p in pieces])
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of ids; NO_PAIR where they can't be merged or one is missing."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], NO_PAIR)

    def merge_side_by_side(self, symbols: np.ndarray) -> np.ndarray:
        """Merge many words at once; rows are words, padded with -1 to a power of two.

        One tree per row; every step applies the root's merge of each row that still has one.
        """
        rows, width = symbols.shape
        ids = symbols.copy()
        place = np.arange(width)
        following = np.where(place + 1 < width, place + 1, -1) * np.ones((rows, 1), dtype=np.int64)
        before = (place - 1) * np.ones((rows, 1), dtype=np.int64)
        tree = np.full((rows, 2 * width), NO_PAIR)

        def leaf(left, right, at):
            rank = self._rank(left, right)
            return np.where(rank == NO_PAIR, NO_PAIR, rank * width + at)

        tree[:, width:2 * width - 1] = leaf(ids[:, :-1], ids[:, 1:], place[:-1])
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        active = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(active):
            best = tree[active, 1]
            at, rank = best % width, best // width
            gone = following[active, at]
            after, prior = following[active, gone], before[active, at]
            ids[active, at] = self.merged[rank]
            ids[active, gone] = -1
            following[active, at] = after
            linked = after >= 0
            before[active[linked], after[linked]] = at[linked]
            right = np.where(linked, ids[active, after], -1)
            left = np.where(prior >= 0, ids[active, prior], -1)
            tree[active, width + gone] = NO_PAIR
            tree[active, width + at] = leaf(ids[active, at], right, at)
            held = prior >= 0
            tree[active[held], width + prior[held]] = leaf(left, ids[active, at], prior)[held]
            for point in (gone, at, np.maximum(prior, 0)):
                node = (width + point) // 2
                while node[0] >= 1:
                    tree[active, node] = np.minimum(tree[active, 2 * node], tree[active, 2 * node + 1])
                    node //= 2
            active = active[tree[active, 1] != NO_PAIR]
        return ids

    def merge_one(self, ids: list[int]) -> list[int]:
        """Merge one long word with the same tree, in time n log n."""
        n = len(ids)
        width = 1 << max(n - 1, 1).bit_length()
        following, before = [*range(1, n), -1], [*range(-1, n - 1)]
        none = (len(self.merged), n)
        pair = lambda i, j: (self.by_pair.get(ids[i] * self.size + ids[j], none[0]), i)
        tree = [none] * (2 * width)
        for i in range(n - 1):
            tree[width + i] = pair(i, i + 1)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1][0] < none[0]:
            rank, i = tree[1]
            gone = following[i]
            ids[i], ids[gone] = int(self.merged[rank]), -1
            after = following[i] = following[gone]
            changed = [(gone, none), (i, pair(i, after) if after >= 0 else none)]
            if after >= 0:
                before[after] = i
            if before[i] >= 0:
                changed.append((before[i], pair(before[i], i)))
            for point, value in changed:
                node = width + point
                tree[node] = value
                while node > 1:
                    node //= 2
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [x for x in ids if x >= 0]

    def _learn(self, words: list[str]) -> None:
        """Put the ids of new words into the cache."""
        groups: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            data = word.encode()
            if len(data) > LONGEST_SHARED_WIDTH:
                ids = self.merge_one(self.byte_ids[np.frombuffer(data, dtype=np.uint8)].tolist())
                self.cache[word] = np.array(ids, dtype="<u4").tobytes()
                self.long_words.append(word)
            else:
                groups.setdefault(max(2, 1 << (len(data) - 1).bit_length()), []).append((word, data))
        for width, members in groups.items():
            for k in range(0, len(members), 1 << 15):
                part = members[k:k + (1 << 15)]
                raw = np.frombuffer(b"".join(d.ljust(width, b"\0") for _, d in part), dtype=np.uint8).reshape(-1, width)
                lengths = np.array([len(d) for _, d in part])
                ids = self.merge_side_by_side(np.where(np.arange(width) < lengths[:, None], self.byte_ids[raw], -1))
                flat = ids[ids >= 0].astype("<u4").tobytes()
                ends = (4 * np.cumsum((ids >= 0).sum(axis=1))).tolist()
                for (word, _), start, end in zip(part, [0, *ends], ends):
                    self.cache[word] = flat[start:end]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.cache) > MAX_CACHED_WORDS:
            self.cache.clear()
        parts = [self.split_special.split(t) if self.split_special else [t] for t in texts]
        found = [[self.words.split(p) if k % 2 == 0 else p for k, p in enumerate(ps)] for ps in parts]
        self._learn(list({w for ps in found for p in ps[::2] for w in p} - self.cache.keys()))
        special = {t: int(i).to_bytes(4, "little") for t, i in self.special.items()}
        out = [b"".join(special[p] if k % 2 else b"".join(map(self.cache.__getitem__, p)) for k, p in enumerate(ps))
               for ps in found]
        for word in self.long_words:
            self.cache.pop(word, None)
        self.long_words.clear()
        return out

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        ids = np.frombuffer(ids, dtype="<u4")
        lengths = self.piece_lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        source = np.repeat(self.piece_starts[ids] - ends + lengths, lengths) + np.arange(total)
        return self.piece_bytes[source].tobytes().decode("utf-8", "replace")


_codecs: dict[int, ByteBpe] = {}


def codec(tokenizer_json: str) -> ByteBpe:
    """This process's codec for a tokenizer; its word cache serves all later tasks."""
    key = hash(tokenizer_json)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = ByteBpe(tokenizer_json)
    return _codecs[key]


def encode_texts(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode whole texts: ``doc_id`` and ``ids`` (little-endian 32-bit integers)."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches):
        bpe = codec(shared.value)
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(bpe.encode_batch(texts), pa.binary())], names=["doc_id", "ids"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode ``ids`` into ``text``, keeping ``doc_id`` and ``ids``. Null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decode(batches):
        bpe = codec(shared.value)
        for batch in batches:
            texts = [bpe.decode(x.as_py() or b"") for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "text"])

    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, text string")
