"""Toxicity of texts by a weighted grammar over clauses.

Words become symbols (insult, threat, target, negation, reported speech), and
finite-state transducers rewrite each clause's symbols one after another:
reported speech and negation weaken an insult or threat, a person it is aimed at
strengthens it. What counts for a text is how many clauses end up with each kind
of match. Stems of further insults, in any language, and the weight of each kind
are learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words by the symbol they stand for, in English, German, French and Spanish.
WORDS = {
    "insult": "idiot idiots moron morons stupid loser losers scum trash worthless pathetic disgusting clown "
              "dumb imbecile vermin dumm trottel abschaum connard imbécile débile estúpido imbécil basura",
    "threat": "kill hurt destroy beat burn shoot stab strangle töten umbringen tuer frapper matar golpear",
    "target": "you your yourself he she they them him her these those people du ihr dich euch tu vous toi tú ustedes",
    "negation": "not no never isn't aren't don't nobody nicht kein keine nie pas jamais nunca",
    "report": "said says wrote called reported quoted claimed sagte schrieb nannte dit écrit dijo escribió",
}
SYMBOL = {word: kind for kind, words in WORDS.items() for word in words.split()}
STEM_SIZES = (4, 5, 6)
AROUND_WORDS = ".,;:!?\"'()*#$%&"
CLAUSE_END = re.compile(r"[.!?;:\n]\s")
#: What a clause can end up with, from the most to the least serious.
MATCHES = ("aimed threat", "aimed insult", "insult", "threat", "denied", "reported")


@dataclass(frozen=True)
class Transducer:
    """Arcs ``(state, symbol) -> (next state, symbol written)``; other symbols are copied and keep the state."""

    arcs: dict[tuple[str, str], tuple[str, str]]

    def rewrite(self, symbols: list[str]) -> list[str]:
        state, out = "", []
        for symbol in symbols:
            state, written = self.arcs.get((state, symbol), (state, symbol))
            out.append(written)
        return out


def _after(trigger: str, symbols: dict[str, str]) -> Transducer:
    """Rewrites ``symbols`` wherever they follow ``trigger``."""
    return Transducer({("", trigger): ("on", trigger)} | {("on", s): ("on", to) for s, to in symbols.items()})


_AIMED = _after("target", {"insult": "aimed insult", "threat": "aimed threat"})
REPORTED = _after("report", {"insult": "reported", "threat": "reported"})
DENIED = Transducer({("", "negation"): ("on", "negation"), ("on", "insult"): ("", "denied"), ("on", "threat"): ("", "denied")})


def clause_match(symbols: list[str]) -> str | None:
    """The most serious match of one clause after all transducers."""
    symbols = DENIED.rewrite(REPORTED.rewrite(symbols))
    symbols = _AIMED.rewrite(_AIMED.rewrite(symbols)[::-1])  # the target may stand before or after
    return next((m for m in MATCHES if m in symbols), None)


@dataclass(frozen=True)
class ToxicGrammar:
    stems: frozenset[str]
    weights: np.ndarray
    heads: frozenset[str] = field(init=False)

    def __post_init__(self) -> None:
        serious = [*self.stems, *WORDS["insult"].split(), *WORDS["threat"].split()]
        object.__setattr__(self, "heads", frozenset(w[:4] for w in serious))

    def _symbol(self, word: str) -> str | None:
        if word[:4] in self.stems or word[:5] in self.stems or word[:6] in self.stems:
            return "insult"
        return SYMBOL.get(word.strip(AROUND_WORDS))

    def features(self, text: str | None) -> np.ndarray:
        """How many clauses ended up with each kind of match, on a logarithmic scale, and a constant."""
        found: Counter[str] = Counter()
        text = (text or "").lower()
        heads = self.heads
        if not any(w[:4] in heads or w.strip(AROUND_WORDS)[:4] in heads for w in text.split()):
            text = ""  # no clause can match
        for clause in CLAUSE_END.split(text):
            symbols = [s for s in map(self._symbol, clause.split()) if s]
            if "insult" in symbols or "threat" in symbols:
                found[clause_match(symbols)] += 1
        return np.array([np.log2(1 + found[m]) for m in MATCHES] + [1.0])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def learn_stems(sample: pd.DataFrame, *, least: int = 6, purity: float = 20.0) -> frozenset[str]:
    """Word beginnings that many toxic texts share and hardly any other text has.

    A stem needs ``least`` toxic texts, and ``purity`` times as many as it has
    other texts. It must also stand after ``least`` different words, so that
    copies of one text do not make its rare words look toxic.
    """
    seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    for text, label in zip(sample["text"], sample["label"]):
        words = set(text.lower().split())
        seen[int(label)].update({w[:n] for w in words for n in STEM_SIZES if len(w) >= n})
    stems = {stem for stem, n in seen[1].items() if n >= least and n >= purity * seen[0][stem]}
    before: dict[str, set[str]] = {stem: set() for stem in stems}
    for text in sample["text"][sample["label"] == 1]:
        words = text.lower().split()
        for previous, word in zip(["", *words], words):
            for n in STEM_SIZES:
                if word[:n] in stems:
                    before[word[:n]].add(previous)
    return frozenset(stem for stem in stems if len(before[stem]) >= least)


def learn_grammar(sample: pd.DataFrame, *, steps: int = 400, prior: float = 0.001) -> ToxicGrammar:
    """Learn stems and match weights from ``(text, label)`` rows, label 1 meaning toxic.

    Weights start from, and are held near, what each kind of match means, so
    kinds that the sample lacks still count.
    """
    start = np.array([4.0, 4.0, 3.0, 1.0, 0.3, 0.3, -3.0])
    grammar = ToxicGrammar(learn_stems(sample), start)
    if sample["label"].nunique() < 2:
        return grammar
    x = np.stack([grammar.features(t) for t in sample["text"]])
    y, w = sample["label"].to_numpy(), start.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) / len(y) + prior * (w - start) * (np.arange(len(w)) < len(w) - 1)
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + (prior + 1e-4) * np.eye(len(w))
        move = np.linalg.solve(curve, slope)
        w -= np.clip(move, -1, 1)
        if np.abs(move).max() < 1e-6:
            break
    return ToxicGrammar(grammar.stems, w)


def score_toxicity(docs: DataFrame, grammar: ToxicGrammar, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)``: the probability that each text is toxic; NULL is an empty text."""
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": [grammar.score(t) for t in batch["text"]]})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(scored, f"id {kind}, score double").withColumnRenamed("id", id_col)
