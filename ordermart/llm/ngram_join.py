"""Similarity join of texts on word shingles, found through parity sketches.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. Each set is hashed into the words of a sketch by XOR: a shingle
changes one word of it. The number of words in which two sketches differ is
therefore never more than the number of shingles in which the sets differ, and
linked sets whose smaller has m shingles differ in at most ``m * (100 - p) / p``
of them. A sketch with more words than that agrees in at least one word, so an
equi-join on (size band, position, word) finds every link; each candidate is
then verified on the whole texts.

Texts that meet in a key are not paired with each other, but each with one hub.
What is left to find are links between texts that differ from their hub: these
meet again in an equi-join on the shingles by which they differ from it. Two
that meet are compared only if the parity bits of their sets differ in no more
places than the shingles of linked sets can.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.storage import Sieve, stored
from ordermart.llm.words import mix, shingle_set

BAND_RATIO = 1.4
PARITY_BITS = 256
PARITY = [f"parity_{i}" for i in range(PARITY_BITS // 64)]


def set_hash(shingles: np.ndarray) -> int:
    """One 64-bit value for a whole shingle set; equal sets have equal values."""
    return int(mix(np.bitwise_xor.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls into each bit; sets differ in at least as many shingles as bits."""
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


Bands = tuple[np.ndarray, np.ndarray, np.ndarray]


def size_bands(percent: int) -> Bands:
    """First size of each band, how many shingles links in it may differ in, and its sketch words.

    A few words more than the difference leave room for words that no shingle fell into.
    """
    first = [1]
    while first[-1] < 1 << 40:
        first.append(max(first[-1] + 1, int(first[-1] * BAND_RATIO)))
    low, high = np.array(first[:-1]), np.array(first[1:]) - 1
    differ = high * (100 - percent) // percent
    width = differ + 1
    for _ in range(8):
        width = differ + 2 + np.ceil(1.5 * width * np.exp(-low / width)).astype(np.int64)
    return low, differ, np.minimum(width, 2 * (differ + 1))


def sketch_keys(shingles: np.ndarray, percent: int, bands: Bands) -> np.ndarray:
    """The join keys of one set: its sketch words in every band where it may meet a partner.

    Words without a shingle say nothing and are left out. A set with so many
    of them that a link could hide there adds its smallest shingles instead:
    two such sets that link share one of those.
    """
    n = len(shingles)
    low, differ, width = bands
    keys = []
    for band in range(np.searchsorted(low, -(-n * percent // 100), "right") - 1, np.searchsorted(low, n, "right")):
        if not differ[band]:
            continue  # only equal sets link here, and those share one hash
        place = ((shingles >> np.uint64(32)) * np.uint64(width[band])) >> np.uint64(32)  # in order, as the shingles are
        start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        at = place[start]
        keys.append(mix(mix(np.bitwise_xor.reduceat(shingles, start)) + at + (np.uint64(band + 1) << np.uint64(48))))
        if len(at) <= differ[band]:
            shared = shingles[: n - -(-n * percent // 100) + 1]
            keys.append(mix(shared + np.uint64(band + 1)))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def _key_rows(texts: DataFrame, words: int, percent: int, sieve: Sieve | None = None) -> DataFrame:
    bands = size_bands(percent)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                out = []
                for text in batch["text"].iloc[at : at + 256]:
                    s = shingle_set(text, words)
                    keys = sketch_keys(s, percent, bands).view(np.int64) if len(s) else np.empty(0, np.int64)
                    if sieve is not None:
                        keys = keys[sieve.passes(keys)]
                    out.append((keys, set_hash(s) if len(keys) else 0))
                yield pd.DataFrame({
                    "key": np.concatenate([k for k, _ in out]),
                    "node": np.repeat(np.array([x for _, x in out], np.int64), [len(k) for k, _ in out]),
                })

    return texts.mapInPandas(rows, "key long, node long")


def _texts_of(nodes: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``(node, text)``: one text for each of the given set hashes."""
    sieve = Sieve(nodes, "node")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            node = np.array([set_hash(s) if len(s) else 0 for s in sets], np.int64)
            keep = sieve.passes(node)
            yield pd.DataFrame({"node": node[keep], "text": batch["text"][keep]})

    found = texts.mapInPandas(hashed, "node long, text string").join(nodes, "node", "left_semi")
    return stored(found.dropDuplicates(["node"]), "texts")


def differences(hub: np.ndarray, own: np.ndarray, percent: int) -> tuple[bool, np.ndarray, int]:
    """Whether two sets link, and the shingles by which ``own`` must meet others with the same hub.

    Let D be the shingles that only one of hub and text has: first those of the
    text, then those of the hub. Texts x and y differ in |Dx| + |Dy| - 2 |Dx and Dy|
    shingles, so a link needs a number of common shingles in Dx and Dy, and the
    first of these stands early in both. Linked sets x and y differ in at most
    (100 - p) / (100 + p) * (|x| + |y|) shingles, unlinked ones in more. How early
    the first common one stands depends on whether the other text links with the hub: the returned number of shingles, from the start, is
    enough towards one that does not. Shingle 0 stands for links that need none.
    """
    common = np.intersect1d(hub, own, assume_unique=True)
    far = 100 * len(common) < percent * (len(hub) + len(own) - len(common))
    d = np.concatenate([np.setdiff1d(own, common, assume_unique=True), np.setdiff1d(hub, common, assume_unique=True)])
    most = len(own) * (100 - percent) // percent
    near = (len(own) - len(hub)) * (100 - percent) // (100 + percent) + 1
    reach = len(d) - max(1, len(d) - most) + 1
    enough = min(reach, len(d) - max(1, -(-(len(d) - near) // 2)) + 1)
    meets = d[: reach if far else enough]
    if len(d) <= near or far and len(d) <= most:
        meets, enough = np.append(np.uint64(0), meets), enough + 1
    return not far, meets, enough


def _compared(pairs: DataFrame, known: DataFrame, words: int, percent: int, with_differences: bool) -> DataFrame:
    """Compare hub ``a`` and text ``b`` of each pair: a row with ``linked``, and one per difference if asked for."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets = lru_cache(maxsize=32)(lambda text: shingle_set(text, words))
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, found, sketches = batch.iloc[at : at + 256], [], []
                for x, y in zip(part["x"], part["y"]):
                    linked, meets, enough = differences(sets(x), sets(y), percent)
                    found.append((linked, meets if with_differences else meets[:0], enough))
                    sketches.append((len(sets(y)), *parity_bits(sets(y))))
                size = [len(m) + 1 for _, m, _ in found]
                sketch = np.repeat(np.array(sketches, np.int64), size, axis=0)
                # Hub and shingle in one value, which is all that the next join needs of them.
                hub = mix(np.repeat(part["a"].to_numpy().view(np.uint64), size))
                shingle = mix(hub ^ np.concatenate([np.append(np.uint64(0), m) for _, m, _ in found]))
                yield pd.DataFrame({
                    "a": np.repeat(part["a"].to_numpy(), size),
                    "b": np.repeat(part["b"].to_numpy(), size),
                    "linked": np.repeat([linked for linked, _, _ in found], size),
                    "place": np.concatenate([np.arange(-1, n - 1) for n in size]),
                    "enough": np.repeat([enough for _, _, enough in found], size),
                    "shingle": shingle.view(np.int64),
                    **{name: sketch[:, i] for i, name in enumerate(["size", *PARITY])},
                })

    both = pairs.join(known.toDF("a", "x"), "a").join(known.toDF("b", "y"), "b").select("a", "b", "x", "y")
    schema = "a long, b long, linked boolean, place long, enough long, shingle long, size long"
    schema += "".join(f", {name} long" for name in PARITY)
    return stored(both.mapInPandas(rows, schema), "compared")


def _meeting(compared: DataFrame) -> DataFrame:
    """The differences of ``compared`` that can lead from one text to another.

    Most of them occur in a single text, and some only in texts that all link
    with the hub. They are told apart by their values alone, so that the next
    join shuffles whole rows only for the rest.
    """
    rows = compared.where("place >= 0")
    met = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.bool_and("linked").alias("near"))
    sieve = Sieve(met.where("n > 1 and not near"), "shingle")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sieve.passes(batch["shingle"].to_numpy())))

    return stored(rows.mapInArrow(kept, rows.schema), "meeting")


def similarity_classes(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Two texts link when ``100 * |A and B| >= percent * |A or B|`` for their sets
    of ``words``-word shingles; ``component_id`` is the smallest id that can be
    reached over links. Texts with equal sets are one node, so thousands of
    copies cost one set of keys.

    NULL, empty and blank texts have no shingles and link with nothing. A
    repeated id keeps all its rows. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = rows.select("text")
    id_type = rows.schema["id"].dataType.simpleString()

    def sized(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"],
                "n_shingles": np.array([len(s) for s in sets], np.int64),
                "node": np.array([set_hash(s) if len(s) else 0 for s in sets], np.int64),
            })

    members = stored(rows.mapInPandas(sized, f"id {id_type}, n_shingles long, node long"), "members")

    # Keys that only copies share come along here; they have one node, which is its own hub.
    shared = _key_rows(texts, words, percent).groupBy("key").agg(F.count("*").alias("n"))
    shared = stored(shared.where("n > 1").select("key"), "keys")
    met = _key_rows(texts, words, percent, Sieve(shared, "key")).distinct().join(shared, "key", "left_semi")
    met = stored(met, "met")

    # The hub of a key is the text that meets most others anywhere: in a group of edited copies, the least edited.
    company = met.join(met.groupBy("key").agg(F.count("*").alias("n")), "key").groupBy("node").agg(F.sum("n").alias("n"))
    hubs = met.join(company, "node").groupBy("key").agg(F.max(F.struct("n", "node"))["node"].alias("hub"))
    pairs = met.join(hubs, "key").where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    known = _texts_of(met.select("node").distinct(), texts, words)
    first = _compared(stored(pairs, "pairs"), known, words, percent, True)

    meeting = _meeting(first)
    x = meeting.where("not linked").alias("x")
    y = meeting.where("place < enough").alias("y")
    meet = F.expr("x.shingle = y.shingle and (y.linked or x.place < x.enough and x.b < y.b)")
    odd = reduce(add, (F.bit_count(F.col(f"x.{name}").bitwiseXOR(F.col(f"y.{name}"))) for name in PARITY))
    may_link = (100 + percent) * odd <= (100 - percent) * (F.col("x.size") + F.col("y.size"))
    rest = x.join(y, meet & may_link).select(F.col("x.b").alias("a"), F.col("y.b").alias("b")).distinct()
    second = _compared(stored(rest, "pairs"), known, words, percent, False)
    parts = connected_components(first.union(second).where("linked and place = -1").select("a", "b"))

    smallest = members.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("least_id"))
    smallest = smallest.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    of_part = smallest.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = smallest.join(of_part, "component").select("node", "component_id")
    out = members.join(named, "node", "left")
    return out.select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
