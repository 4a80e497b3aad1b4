"""Finding licences in texts: sentences to identifiers, identifier sequences to licences."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_GAP = 3
#: A sentence of so many words is known wherever it stands; a shorter one must stand alone.
LONG = 12
#: "This project is" and the like may stand before a short sentence.
SUBJECTS = frozenset(["this", "the", "our", "all", "these"])

_WORD = re.compile("[a-z0-9]+")
_BREAK = re.compile(r"""[.!?;:]["')\]*_]*\s|\s[-–—]+\s|[\n|<>]""")

Rules = Sequence[tuple[str, Sequence[str]]]
Found = tuple[int, int, int]


class LicenseScanner:
    """Known sentences as a tree of words, and the rules by the number of their first sentence."""

    def __init__(self, rules: Rules):
        self.tree: dict = {}
        self.rules: dict[int, list[tuple[str, list[int]]]] = defaultdict(list)
        number: dict[tuple[str, ...], int] = {}
        for name, sentences in rules:
            ids = [number.setdefault(tuple(_WORD.findall(s.lower())), len(number)) for s in sentences]
            self.rules[ids[0]].append((name, ids))
        for words, n in number.items():
            node = self.tree
            for word in words:
                node = node.setdefault(word, {})
            node[""] = n

    def sentences(self, text: str) -> list[Found]:
        """``(first word, end, number)`` of the known sentences, in order."""
        text = text.lower()
        words, tree, found = _WORD.findall(text), self.tree, []
        for start in [i for i, word in enumerate(words) if word in tree]:
            node, end = tree, start
            while end < len(words) and words[end] in node:
                node, end = node[words[end]], end + 1
                if "" in node:
                    found.append((start, end, node[""]))
        if all(end - start >= LONG for start, end, _ in found):
            return found
        breaks = [0]
        for piece in _BREAK.split(text):
            breaks.append(breaks[-1] + len(_WORD.findall(piece)))
        whole = set(breaks)

        def alone(start: int, end: int) -> bool:
            before = words[breaks[bisect_right(breaks, start) - 1] : start]
            subject = 2 < len(before) <= 5 and before[0] in SUBJECTS and before[-1] in ("is", "are")
            return end in whole and (not before or subject)

        return [f for f in found if f[1] - f[0] >= LONG or alone(f[0], f[1])]

    def licenses(self, text: str | None) -> dict[str, int]:
        """The licences of a text with the number of sentences by which each was found."""
        found = self.sentences(text or "")
        places = defaultdict(list)
        for i, (_, _, n) in enumerate(found):
            places[n].append(i)
        matches = []
        for first in places:
            for name, ids in self.rules.get(first, ()):
                ends = {i: (i,) for i in places[first]}
                for n in ids[1:]:
                    before = {j: next((i for i in range(j - 1, j - 2 - MOST_GAP, -1) if i in ends), None) for j in places.get(n, ())}
                    ends = {j: (*ends[i], j) for j, i in before.items() if i is not None}
                matches += [(name, match) for match in ends.values()]
        around = defaultdict(list)
        for name, match in matches:
            for i in match if len(match) > 1 else ():
                around[i].append((name, match))
        best: dict[str, int] = {}
        for name, match in matches:
            if not any(other != name and set(match) < set(longer) for other, longer in around[match[0]]):
                best[name] = max(best.get(name, 0), len(match))
        return best


def scan_licenses(docs: DataFrame, rules: Rules, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, license, n_sentences)`` for every licence found in a text.

    ``rules`` holds licences with their sentences in order. Case, punctuation and
    line breaks do not matter. Long sentences are found anywhere, since a title
    or copyright line without a full stop often stands before them; short ones
    must fill a sentence or whole lines, but for a subject such as "this project is". A rule matches when its sentences follow
    each other in the text with at most three other known sentences in between.
    A licence is reported once a text, and not where its sentences are part of a longer match
    of another licence.

    Texts without a known licence, also NULL and empty ones, return no row. Rows
    with the same id return one row a licence.
    """
    scanner = LicenseScanner(rules)
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            each = [scanner.licenses(text) for text in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"].repeat([len(x) for x in each]),
                "license": pd.Series([name for x in each for name in x], dtype=object).to_numpy(),
                "n_sentences": pd.Series([n for x in each for n in x.values()], dtype="int64").to_numpy(),
            })

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.mapInPandas(found, f"id {kind}, license string, n_sentences int")
    return rows.groupBy(F.col("id").alias(id_col), "license").agg(F.max("n_sentences").alias("n_sentences"))
