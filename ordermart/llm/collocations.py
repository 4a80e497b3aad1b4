"""Phrases of two or three words that occur together far more often than their parts suggest.

Phrases grow word by word. A phrase cannot be more frequent than the phrase it
starts with, so the count of that prefix bounds the score of everything that
grows from it. The most promising pairs are grown first; the others only if their
bound reaches the lowest score that is already sure to be in the result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import compress
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.storage import Sieve, stored
from ordermart.llm.words import mix, word_hashes

#: Scores are shares of a million.
UNIT = 1_000_000
#: Phrases that a worker counts before it passes the counts on.
_HELD = 300_000
#: Bytes of text that a worker splits at once.
_TOGETHER = 1 << 19
_SALTS = 256
#: No word holds a full stop, so one stands for every break between pieces.
_BREAKS = bytes.maketrans(b",;:!?\n\v\f\r", b"." * 9)
_STOP = word_hashes(".")[0]


def _prepared(text: bytes) -> bytes:
    """A text in lower case (A-Z only), with a full stop as a word of its own between pieces."""
    return text.lower().translate(_BREAKS).replace(b".", b" . ")


def _values(lang: str, hashes: list[np.ndarray]) -> np.ndarray:
    """One value for each phrase of a language, from the hashes of its first, second, ... words."""
    out = np.full(len(hashes[0]), crc32(lang.encode()), np.uint64)
    for h in hashes:
        out = mix(out * np.uint64(3) + h)
    return out


def _sieve(phrases: DataFrame, length: int) -> Sieve:
    """A sieve of the given phrases of ``length`` words."""

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_pandas()
            for lang, own in table.groupby("lang")["phrase"]:
                hashes = word_hashes(" ".join(own)).reshape(-1, length)
                yield pa.record_batch({"value": pa.array(_values(lang, list(hashes.T)).view(np.int64))})

    return Sieve(phrases.where("phrase != ''").select("lang", "phrase").mapInArrow(values, "value long"), "value")


def _counts(docs: DataFrame, length: int, least: int, words: Sieve | None = None, parts: Sieve | None = None) -> DataFrame:
    """``(lang, phrase, a)`` for phrases of ``length`` words that occur at least ``least`` times.

    ``words`` may rule out words, and ``parts`` phrases of three words by the
    pairs in them; what they let through by chance is counted exactly too. Single
    words also yield the empty phrase with the number of all words.
    """

    def phrases(lang: str, text: bytes) -> Iterator[bytes]:
        found = text.split()
        if length == 1 or len(found) < length:
            return iter(found if length == 1 else ())
        hashes = word_hashes(text.decode())
        wanted = words.passes(_values(lang, [hashes])) & (hashes != _STOP)
        wanted = np.logical_and.reduce([wanted[k:len(found) - length + 1 + k] for k in range(length)])
        if parts is not None:
            pairs = parts.passes(_values(lang, [hashes[:-1], hashes[1:]]))
            wanted &= pairs[:-1] | pairs[1:]
        return map(b" ".join, compress(zip(*[found[k:] for k in range(length)]), wanted.tolist()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = defaultdict(list)
        held: dict[str, Counter] = defaultdict(Counter)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                counts.pop(b".", None)
                if length == 1:
                    counts[b""] = sum(counts.values())
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(counts), pa.string()),
                    "phrase": pa.array(list(counts), pa.binary()).cast(pa.string()),
                    "n": pa.array(list(counts.values()), pa.int64()),
                })
            held.clear()

        def counted(lang: str) -> Iterator[pa.RecordBatch]:
            held[lang].update(phrases(lang, b" . ".join(waiting.pop(lang))))
            if sum(map(len, held.values())) > _HELD:
                yield from passed_on()

        size: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                waiting[lang].append(_prepared(text))
                size[lang] += len(text)
                if size[lang] > _TOGETHER:
                    size[lang] = 0
                    yield from counted(lang)
        for lang in list(waiting):
            yield from counted(lang)
        yield from passed_on()

    found = docs.mapInArrow(count, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where((F.col("a") >= least) | (F.col("phrase") == ""))


def _scored(phrases: DataFrame, counted: DataFrame) -> DataFrame:
    """Add ``l`` and ``r``, the counts of the two parts at the lowest-scoring cut, and its ``score``."""
    words = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.struct(
        k.alias("k"), F.concat_ws(" ", F.slice(words, 1, k)).alias("first"),
        F.concat_ws(" ", F.slice(words, k + 1, F.size(words) - k)).alias("rest")))
    rows = phrases.select("lang", "phrase", "a", F.inline(cuts))
    for part, name in (("first", "l"), ("rest", "r")):
        rows = rows.join(counted.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)), ["lang", part])
    score = F.expr(f"(cast({UNIT} as decimal(38,0)) * a * a) div (cast(l as decimal(38,0)) * r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return rows.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _level(rows: DataFrame, column: str, n: int) -> DataFrame:
    """``(lang, level)``: the highest value that ``n`` rows of a language reach; 0 if it has fewer.

    Values are at most ``UNIT``, so their counts are few however many rows there are.
    """
    values = rows.groupBy("lang", F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    reached = F.sum("rows").over(Window.partitionBy("lang").orderBy(F.desc("value")))
    values = values.withColumn("reached", reached)
    return values.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("reached") >= n, F.col("value"))), F.lit(0)).alias("level"))


def _surviving(pairs: DataFrame, triples: DataFrame, percent: int) -> DataFrame:
    """All triples, and the pairs that no triple with ``percent`` of their count contains."""
    words = F.split("phrase", " ")
    inside = F.explode(F.array(F.concat_ws(" ", words[0], words[1]), F.concat_ws(" ", words[1], words[2])))
    longer = triples.select("lang", F.col("a").alias("longer"), inside.alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = pairs.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * percent))
    return own.select(triples.columns).union(triples)


def _best(rows: DataFrame, keep: int) -> DataFrame:
    """Each language's first ``keep`` phrases, chosen within parts of a language before all together."""
    order: list[Column] = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_SALTS))
    few = rows.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    few = few.where(F.col("rank") <= keep)
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= keep)


def collocations(docs: DataFrame, *, least: int = 10, percent: int = 50, keep: int = 2000, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)`` of each language's ``keep`` strongest phrases of two or three words.

    Words are runs without blanks, in lower case (A-Z only), and phrases do not
    cross ``.,;:!?`` or line breaks. ``a`` is the number of occurrences, at least
    ``least``; ``l`` and ``r`` are those of the two parts at the cut with the lowest
    score, ``n`` the language's number of words. The score is ``a * a / (l * r)`` in
    millionths, rounded down. A pair is left out if a triple that contains it occurs
    at least ``percent`` as often. Ties go to the more frequent phrase, then by
    name. A NULL language counts as ``und``, a NULL text as empty. Repeated rows
    count each time. A table without frequent phrases gives no rows.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = stored(_counts(rows, 1, least), "phrases")
    frequent = _sieve(words, 1)
    pairs = stored(_counts(rows, 2, least, frequent), "phrases").where("phrase != ''")
    counted = words.union(pairs)
    pairs = stored(_scored(pairs, counted).withColumn("bound", F.expr(f"(cast({UNIT} as decimal(38,0)) * a) div l")), "pairs")
    level, triples, grown = _level(pairs, "bound", 2 * keep), None, pairs.where("false")
    while True:
        reached = stored(pairs.join(level, "lang").where("bound >= level").drop("level"), "frontier")
        frontier = reached.join(grown, ["lang", "phrase"], "left_anti")
        if frontier.isEmpty():
            break
        new = _scored(_counts(rows, 3, least, frequent, _sieve(frontier, 2)), counted)
        triples = stored(new if triples is None else new.union(triples).distinct(), "phrases")
        grown = reached
        level = _level(_surviving(grown, triples, percent), "score", keep)
    if triples is None:
        triples = pairs.drop("bound")
    total = words.where("phrase = ''").select("lang", F.col("a").alias("n"))
    best = _best(_surviving(grown, triples, percent).join(level, "lang").where("score >= level").drop("level"), keep)
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
