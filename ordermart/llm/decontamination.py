"""Finding benchmark items inside documents.

Every document is cut into windows of a few words, scaled to the benchmark's
items, and each gets a 64-bit SimHash. On the benchmark's side, windows start at
every word, so a copied passage lines up with one of them wherever it stands.
Fingerprints within ``RADIUS`` bits agree in at least one of ``RADIUS + 1`` blocks
and meet in an equi-join on the blocks. The item-sized passage around each match
is then compared with the item by the weight of the shingles they share.

The passage must hold ``similarity`` of the item's shingle weight. Such a
passage keeps a run of unchanged words so long that it holds a whole window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import stored

RADIUS = 3
SHINGLE = 5
WINDOWS = (7, 3, 1)
MOST_BROADCAST = 1_000_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _majority(a: Column, b: Column, c: Column) -> Column:
    return a.bitwiseAND(b).bitwiseOR(c.bitwiseAND(a.bitwiseXOR(b)))


def simhash(hashes: list[Column]) -> Column:
    """Each bit as most of 1, 3 or 7 hashes have it, for all 64 bits at once."""
    if len(hashes) == 1:
        return hashes[0]
    if len(hashes) == 3:
        return _majority(*hashes)
    a, b, c, d, e, f, g = hashes
    odd = a.bitwiseXOR(b).bitwiseXOR(c), d.bitwiseXOR(e).bitwiseXOR(f)
    return _majority(_majority(a, b, c), _majority(d, e, f), _majority(*odd, g))


def _shingles(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE))))


def _blocks(hash_: Column) -> Column:
    """The keys by which fingerprints within the radius meet."""
    width = 64 // (RADIUS + 1)
    return F.explode(F.array(*[
        F.shiftright(hash_, width * k).bitwiseAND(F.lit((1 << width) - 1)) + F.lit(k << width) for k in range(RADIUS + 1)
    ]))


def _windows(table: DataFrame, size: int, step: int) -> DataFrame:
    """Add ``at`` and ``simhash`` for each whole window of ``size`` words, ``step`` words apart."""
    long_enough = table.where(F.size("words") >= size).withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    each = long_enough.withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - size, F.lit(step))))
    return each.withColumn("simhash", simhash([F.get("hashes", F.col("at") + k) for k in range(size)])).drop("hashes")


def _window_size(n_words: Column, weights: Column, similarity: float) -> Column:
    """The largest window that every passage similar enough to an item of ``n_words`` words holds unchanged.

    A run of ``2 * size - 1`` unchanged words holds a whole window wherever it
    stands. Shorter runs lose ``SHINGLE - 1`` shingles each, so a passage made
    of them holds only so many; it is no match if even the item's heaviest
    shingles of that number weigh too little.
    """
    heaviest = F.sort_array(weights, asc=False)

    def weight(shingles: Column) -> Column:
        return F.aggregate(shingles, F.lit(0.0), lambda total, w: total + w)

    def safe(size: int) -> Column:
        held = n_words - (SHINGLE - 1) * F.ceil(n_words / (2 * size - 2))
        most = weight(F.slice(heaviest, 1, F.greatest(held, F.lit(0)).cast("int")))
        return (n_words >= SHINGLE) & (most < similarity * weight(heaviest) - 1e-9)

    return F.greatest(*[F.when(safe(size), size).otherwise(1) if size > 1 else F.lit(1) for size in WINDOWS])


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8,
) -> DataFrame:
    """``(id, item, similarity)`` for every document and benchmark item found in it.

    The similarity is the share of the item's shingle weight that the best
    passage holds; a shingle weighs less the more items have it. Case and
    punctuation do not matter. Items of fewer than five words are one shingle.
    NULL and empty texts on either side match nothing; rows that share an id
    are reported once.
    """
    items = benchmark.select(F.col(item_col).alias("item"), _words(F.col(item_text_col)).alias("words")).where(F.size("words") > 0)
    weight = items.select("item", F.explode(_shingles(F.col("words"))).alias("shingle")).distinct()
    weight = weight.join(weight.groupBy("shingle").agg((1 / F.count("*")).alias("weight")), "shingle")
    weight = weight.groupBy("item").agg(
        F.collect_list(F.struct("shingle", "weight")).alias("weighted"), F.sum("weight").alias("whole")
    )
    weight = stored(weight, "weights")
    items = items.join(weight, "item").withColumn("n", F.size("words"))
    items = items.select("item", "words", "n", _window_size(F.col("n"), F.col("weighted.weight"), similarity).alias("window"))
    items = stored(items, "items")

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = None
    for size in [r.window for r in items.select("window").distinct().collect()]:
        index = _windows(items.where(F.col("window") == size), size, 1)
        index = index.select("item", "n", F.col("at").alias("offset"), F.col("simhash").alias("near"), _blocks(F.col("simhash")).alias("block"))
        if index.count() <= MOST_BROADCAST:  # a larger benchmark is shuffled
            index = F.broadcast(index)
        cut = _windows(texts.select("id", _words(F.col("text")).alias("words")), size, size)
        near = cut.withColumn("block", _blocks(F.col("simhash"))).join(index, "block").where(
            F.bit_count(F.col("simhash").bitwiseXOR(F.col("near"))) <= RADIUS
        )
        start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
        near = near.select("id", "item", _shingles(F.slice("words", start + 1, F.col("n"))).alias("passage")).distinct()
        found = near if found is None else found.union(near)
    if found is None:
        found = texts.select("id").limit(0).crossJoin(items.select("item").limit(0)).withColumn("passage", F.array(F.lit(0).cast("long")))
    held = F.filter("weighted", lambda s: F.array_contains("passage", s["shingle"]))
    share = F.aggregate(held, F.lit(0.0), lambda total, s: total + s["weight"]) / F.col("whole")
    best = found.join(weight, "item").groupBy("id", "item").agg(F.max(share).alias("similarity"))
    return best.where(F.col("similarity") >= similarity - 1e-9).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "similarity"
    )
