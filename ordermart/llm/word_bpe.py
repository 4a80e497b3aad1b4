"""Encoding texts with a word-end BPE vocabulary, and decoding them again.

The vocabulary file has the layout of the tokenizers library. A text is
normalised (NFC, lower case), split into words by the file's pattern, and each
word's UTF-8 bytes are merged pair by pair. A segment tree over the ranks of
adjacent pairs finds the next merge: its root is the leftmost pair of lowest
rank, and a merge changes three leaves, so a word of n bytes takes n log n steps.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NONE = 1 << 62
#: Words whose ids a worker remembers before it starts afresh.
_REMEMBERED = 400_000
_ROWS = 500


def _byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordBpe:
    """A vocabulary with its merges; ``encode`` and ``decode`` are exact counterparts of the file's tokenizer."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self._inner = [vocab[c] for c in _byte_characters()]
        self._last = [vocab[c + end] for c in _byte_characters()]
        merges = spec["model"]["merges"]
        self._rank = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(merges)}
        self._merged = [vocab[a + b] for a, b in merges]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._tokens = {i: token for token, i in [*vocab.items(), *self._special.items()]}
        self._words = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._known: dict[str, list[int]] = {}

    def merge(self, ids: list[int]) -> list[int]:
        """The ids of one word after every possible merge, lowest rank first, leftmost first among equals."""
        n = len(ids)
        if n < 2:
            return ids
        rank, ids = self._rank, [*ids, -1]
        size = 1 << (n - 1).bit_length()
        tree = [_NONE] * (2 * size)
        for i in range(n - 1):
            r = rank.get(ids[i] << 32 | ids[i + 1])
            if r is not None:
                tree[size + i] = r * size + i
        for p in range(size - 1, 0, -1):
            a, b = tree[2 * p], tree[2 * p + 1]
            tree[p] = a if a < b else b
        before, after = list(range(-1, n)), list(range(1, n + 2))
        while tree[1] != _NONE:
            r, i = divmod(tree[1], size)
            gone = after[i]
            ids[i], ids[gone] = self._merged[r], -1
            after[i] = following = after[gone]
            before[following if following <= n else n] = i
            changed = [(gone, _NONE)]
            for left, right in ((before[i], i), (i, following)):
                if left >= 0:
                    r = rank.get(ids[left] << 32 | ids[right]) if right < n else None
                    changed.append((left, _NONE if r is None else r * size + left))
            for leaf, value in changed:
                p = size + leaf
                while p and tree[p] != value:
                    tree[p] = value
                    other = tree[p ^ 1]
                    value = other if other < value else value
                    p >>= 1
        return [i for i in ids if i >= 0]

    def _word(self, word: str) -> list[int]:
        data = word.encode("utf-8")
        ids = self.merge([*map(self._inner.__getitem__, data[:-1]), self._last[data[-1]]])
        if len(self._known) >= _REMEMBERED:
            self._known.clear()
        self._known[word] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        """The token ids of a text; none for NULL. The vocabulary's special tokens are recognised in the text."""
        parts = regex.split("(" + "|".join(map(regex.escape, self._special)) + ")", text or "") if self._special else [text or ""]
        known, out = self._known, []
        for k, part in enumerate(parts):
            if k % 2:
                out.append([self._special[part]])
                continue
            # A capital sigma becomes the same letter at the end of a word as elsewhere.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            out += [known.get(w) or self._word(w) for w in regex.findall(self._words, plain)]
        return list(chain.from_iterable(out))

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by spaces, word ends and special tokens included, as the vocabulary has no decoder."""
        return " ".join(map(self._tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, tokenizer: WordBpe, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, decoded)`` for every text: its token ids, and the text that they decode to.

    NULL and blank texts have no ids and decode to an empty text. Every row of
    ``docs`` gives one row, also rows with the same or a NULL id. The vocabulary is
    broadcast once; its size does not depend on the texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.slice(start, _ROWS)
                ids = [bpe.encode(text.as_py()) for text in part["text"]]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
                yield pa.record_batch({
                    "id": part["id"],
                    "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                    "decoded": pa.array([bpe.decode(i) for i in ids], pa.string()),
                })

    out = rows.mapInArrow(encoded, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, decoded string")
    return out.withColumnRenamed("id", id_col)
