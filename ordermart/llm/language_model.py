"""Scoring texts with a bigram language model held in a log-frequency Bloom filter.

The filter stores each word pair with its count rounded to a power of two: count c is stored as the levels 1 to 1 + floor(log2 c). A count is read by
asking for level 1, 2, ... until one is missing, so a count is never read too
low, and rarely too high. The filter takes about ten bits an entry and is
broadcast in parts of bounded size; a model of one part is read in one pass.

The counts of single words are exact and broadcast in parts too. They smooth the
pairs, and give every text the score of an additive single-word model besides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import stored
from ordermart.llm.words import mix, word_hashes

END = np.uint64(0x5A17E0D)
BITS_PER_ENTRY = 10
ENTRIES_PER_SEGMENT = 1_000_000
GROUP_WORDS = 100_000


def tokens(text: str | None) -> np.ndarray:
    """The hashes of a text's words and of the end mark that follows them."""
    return np.append(word_hashes(text), END)


def pairs(t: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it; the end mark comes before the first."""
    return mix(np.append(END, t[:-1]) * np.uint64(3) + mix(t))


def _groups(texts: pd.Series) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Runs of texts with about ``GROUP_WORDS`` tokens, so that array steps are shared."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(tokens(text))
        size += len(held[-1])
        if size >= GROUP_WORDS or i == len(texts) - 1:
            yield slice(start, i + 1), held
            start, held, size = i + 1, [], 0


def _token_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs, counted within groups of texts before the shuffle."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, group in _groups(batch["text"]):
                value, n = np.unique(np.concatenate(group), return_counts=True)
                yield pd.DataFrame({"gram": value.view(np.int64), "n": n})

    return texts.mapInPandas(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _segment_of(gram: np.ndarray, segments: int) -> np.ndarray:
    """The filter segment of each gram; larger hashes never have an earlier segment."""
    return ((gram >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)


def _packed_counts(texts: DataFrame, segments: int) -> DataFrame:
    """Counts of pairs within groups of texts: a row for each group and segment, with packed arrays."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held: list[np.ndarray] = []
            for rows, group in _groups(batch["text"]):
                held += [pairs(t) for t in group]
                if rows.stop < len(batch) and len(held) < 2000:
                    continue
                value, n = np.unique(np.concatenate(held), return_counts=True)
                held, segment = [], _segment_of(value, segments)
                start = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
                bounds = list(zip(start, [*start[1:], len(value)]))
                n = n.astype(np.uint32)
                yield pd.DataFrame({
                    "segment": segment[start].astype(np.int32),
                    "grams": [value[a:b].tobytes() for a, b in bounds],
                    "counts": [n[a:b].tobytes() for a, b in bounds],
                })

    return texts.mapInPandas(packed, "segment int, grams binary, counts binary")


def _probe(gram: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a gram's level is kept in its segment (to be reduced to its size), and its four bits."""
    x = mix(gram + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    bits = np.zeros(len(x), np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << ((x >> np.uint64(6 * k)) & np.uint64(63))
    return x >> np.uint64(24), bits


def _segment(group: pd.DataFrame) -> pd.DataFrame:
    """One segment of the filter from the summed counts of the grams that fall into it."""
    gram, at = np.unique(np.frombuffer(b"".join(group["grams"]), np.uint64), return_inverse=True)
    counts = np.bincount(at, weights=np.frombuffer(b"".join(group["counts"]), np.uint32))
    levels = 1 + np.log2(counts).astype(np.int64)
    bits = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max() + 1):
        place, mask = _probe(gram[levels >= level], level)
        np.bitwise_or.at(bits, place % np.uint64(len(bits)), mask)
    return pd.DataFrame({"segment": group["segment"].iloc[:1], "bits": [bits.tobytes()]})


@dataclass
class Part:
    """Some consecutive segments of the filter, small enough to broadcast."""

    first: int
    segments: int
    start: np.ndarray
    bits: np.ndarray

    def levels(self, gram: np.ndarray) -> np.ndarray:
        """The stored level of each gram; 0 for grams that are absent or belong to another part."""
        segment = _segment_of(gram, self.segments).astype(np.int64) - self.first
        found = np.zeros(len(gram), np.uint8)
        alive = np.flatnonzero((segment >= 0) & (segment < len(self.start) - 1))
        level = 1
        while len(alive):
            place, mask = _probe(gram[alive], level)
            begin = self.start[segment[alive]]
            size = (self.start[segment[alive] + 1] - begin).astype(np.uint64)
            word = self.bits[begin + (place % np.maximum(size, np.uint64(1))).astype(np.int64)]
            alive = alive[((word & mask) == mask) & (size > 0)]
            found[alive] = level
            level += 1
        return found


@dataclass
class LanguageModel:
    """What was learned from a corpus: token counts, totals and the stored filter."""

    token_counts: DataFrame
    filter_segments: DataFrame
    segments: int
    total: int
    distinct: int


def train(docs: DataFrame, *, text_col: str = "text") -> LanguageModel:
    """Count the words and word pairs of every text; NULL counts as an empty text."""
    texts = docs.select(F.col(text_col).alias("text"))
    counts = stored(_token_counts(texts), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    segments = 1 + total // ENTRIES_PER_SEGMENT
    filled = _packed_counts(texts, segments).groupBy("segment").applyInPandas(_segment, "segment int, bits binary")
    return LanguageModel(counts, stored(filled, "filter"), segments, total, distinct)


def _parts(model: LanguageModel, max_bytes: int) -> Iterator[tuple]:
    """What each ``Part`` is made of; plain arrays travel in broadcasts."""
    sizes = {r.segment: r.size for r in model.filter_segments.select("segment", F.length("bits").alias("size")).collect()}
    first = 0
    while first < model.segments:
        last, held = first, 0
        while last < model.segments and (last == first or held + sizes.get(last, 0) <= max_bytes):
            held, last = held + sizes.get(last, 0), last + 1
        bits = np.zeros(held // 8 + 1, np.uint64)
        start = np.cumsum([0] + [sizes.get(s, 0) // 8 for s in range(first, last)])
        for row in model.filter_segments.where(F.col("segment").between(first, last - 1)).toLocalIterator():
            at = start[row.segment - first]
            bits[at : at + len(row.bits) // 8] = np.frombuffer(row.bits, np.uint64)
        yield first, model.segments, start, bits
        first = last


def _token_parts(model: LanguageModel, max_tokens: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    n = 1 + model.distinct // max_tokens
    for k in range(n):
        part = model.token_counts.where(F.pmod(F.hash("gram"), F.lit(n)) == k) if n > 1 else model.token_counts
        part = part.toArrow()
        gram = part["gram"].to_numpy().view(np.uint64)
        order = np.argsort(gram)
        yield gram[order], part["n"].to_numpy()[order]


Step = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def _chained(steps: list[Step]) -> Step:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for step in steps:
            batches = step(batches)
        return batches

    return run


def next_probability(level: np.ndarray, before: np.ndarray, own: np.ndarray, whole: float, prior: float) -> np.ndarray:
    """The probability of a token after its predecessor, from the level of the pair and both tokens' counts.

    A pair counts with the least that its level stands for, so that the
    probabilities of all tokens after the same one add up to at most 1.
    """
    least = np.where(level > 0, 2.0 ** (level.astype(np.float64) - 1), 0.0)
    pair = np.minimum(least, np.minimum(before, own))
    return (pair + prior * (own + 0.5) / whole) / (before + prior)


def score(
    docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text",
    prior: float = 200.0, max_part_bytes: int = 256 << 20, max_part_tokens: int = 8_000_000,
) -> DataFrame:
    """``(id, n_tokens, n_known, base_score, score)`` for every row of ``docs``.

    ``score`` is the log10 probability of the whole text under the smoothed
    pair model: a token's probability after its predecessor is its pair count
    plus ``prior`` times its own probability, over the predecessor's count plus
    ``prior``. Pair counts come from the filter, rounded down to powers of two. ``base_score`` sums log10((c + 0.5) / (N + 0.5 * (V + 1))) over
    the tokens, with exact counts. ``n_known`` counts the tokens seen in training.

    NULL is an empty text, whose only token is the end mark. Each part of the
    model takes one pass over the texts; larger models take more passes, not
    more memory.
    """
    context = docs.sparkSession.sparkContext
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    now = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_known"),
        F.lit(0.0).alias("base_score"), F.lit(None).cast("binary").alias("counts"), F.lit(None).cast("binary").alias("levels"),
    )
    schema = f"id {kind}, text string, n_known long, base_score double, counts binary, levels binary"
    whole = model.total + 0.5 * (model.distinct + 1)

    def with_tokens(shared):
        def known(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            gram, count = shared.value
            for batch in batches:
                n_known, base = batch["n_known"].to_numpy(copy=True), batch["base_score"].to_numpy(copy=True)
                counts = list(batch["counts"])
                for rows, group in _groups(batch["text"]):
                    t = np.concatenate(group)
                    at = np.minimum(np.searchsorted(gram, t), len(gram) - 1)
                    c = np.where(gram[at] == t, count[at], 0) if len(gram) else np.zeros(len(t), np.int64)
                    begin = np.cumsum([0] + [len(x) for x in group[:-1]])
                    n_known[rows] += np.add.reduceat((c > 0).astype(np.int64), begin)
                    base[rows] += np.add.reduceat(np.log10(c + 0.5) - np.log10(0.5), begin)
                    for i, own in zip(range(rows.start, rows.stop), np.split(c, begin[1:])):
                        before = counts[i]
                        counts[i] = (own if before is None else own + np.frombuffer(before, np.int64)).astype(np.int64).tobytes()
                yield batch.assign(n_known=n_known, base_score=base, counts=counts)

        return known

    def with_levels(shared):
        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            part = Part(*shared.value)
            for batch in batches:
                levels = list(batch["levels"])
                for rows, group in _groups(batch["text"]):
                    gram = np.concatenate([pairs(t) for t in group])
                    each, at = np.unique(gram, return_inverse=True)
                    found, begin = part.levels(each)[at], 0
                    for i, t in zip(range(rows.start, rows.stop), group):
                        own = found[begin : begin + len(t)]
                        before = levels[i]
                        levels[i] = (own if before is None else own | np.frombuffer(before, np.uint8)).tobytes()
                        begin += len(t)
                yield batch.assign(levels=levels)

        return read

    # Steps that follow each other share one Python process, and with it the memory of their parts.
    waiting: list[Step] = []
    for step, parts in ((with_tokens, _token_parts(model, max_part_tokens)), (with_levels, _parts(model, max_part_bytes))):
        for k, part in enumerate(parts):
            if k:  # the part before it need not stay in the same task's memory
                now, waiting = stored(now.mapInPandas(_chained(waiting), schema), "scores"), []
            waiting.append(step(context.broadcast(part)))

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_tokens, scores = [], []
            for counts, levels in zip(batch["counts"], batch["levels"]):
                own = np.frombuffer(counts, np.int64)
                p = next_probability(np.frombuffer(levels, np.uint8), np.append(own[-1:], own[:-1]), own, whole, prior)
                n_tokens.append(len(own))
                scores.append(float(np.log10(p).sum()))
            n = np.array(n_tokens, np.int64)
            yield pd.DataFrame({
                "id": batch["id"], "n_tokens": n, "n_known": batch["n_known"],
                "base_score": batch["base_score"] + n * (np.log10(0.5) - np.log10(whole)), "score": scores,
            })

    out = now.mapInPandas(_chained([*waiting, total]), f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return out.withColumnRenamed("id", id_col)
