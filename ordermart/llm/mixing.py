"""Mixing sources to target weights, with exact shares in the whole mix.

Each source's documents fall into blocks by a hash. A source that must give more
than it has gives whole passes over its blocks first; the rest comes from blocks
in a permuted order, and the last of those gives only the documents that still
fit. A splitting tree then deals all drawn blocks to output shards: each node
halves its blocks by a random order, which is how a draw without replacement
(the multivariate hypergeometric distribution) shares out the sources' quotas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.storage import stored


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most_passes: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source`` and ``source_size``.

    Sources take the weights in turn, by name with NULL last, and divide up
    ``share`` of the total size by weight. None gets more than ``most_passes``
    times its size; what it cannot take goes to the others by weight. That is
    the same level for all sources below their limit, found by going through the
    sources in the order in which they reach it.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = F.row_number().over(by_name) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))
    everything = Window.partitionBy(F.lit(1))
    limit = F.col("source_size") * F.lit(float(most_passes))
    rows = sources.withColumn("_weight", weight).withColumn("_limit", limit).withColumn("_full_at", F.col("_limit") / F.col("_weight"))
    in_order = Window.orderBy("_full_at", F.col("source").isNull(), "source")
    full = F.coalesce(F.sum("_limit").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_ = F.sum("_weight").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / open_
    rows = rows.withColumn("_level", level)
    level = F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everything)
    target = F.least(F.col("_limit"), F.coalesce(level * F.col("_weight"), F.col("_limit")))
    return rows.withColumn("target", target).drop("_weight", "_limit", "_full_at", "_level")


def _dealt(draws: DataFrame, depth: int, seed: int) -> DataFrame:
    """Add ``shard`` to the drawn blocks, halving them ``depth`` times."""
    draws = draws.withColumn("shard", F.lit(0))
    for level in range(depth):
        node = Window.partitionBy("shard")
        order = node.orderBy(F.xxhash64(F.lit(seed + level), "source", "block", "pass"), F.col("source"), "block", "pass")
        right = (F.row_number().over(order) * 2 > F.count("*").over(node)).cast("int")
        draws = draws.withColumn("_right", right).withColumn("shard", F.col("shard") * 2 + F.col("_right")).drop("_right")
    return draws


def mix_sources(
    docs: DataFrame, *, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_passes: int = 2, depth: int = 4,
    docs_per_block: int = 64, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    keep_columns: bool = False,
) -> DataFrame:
    """``(id, source, size, source_size, target, draws)`` for every row of ``docs``.

    ``draws`` has an entry ``(shard, place)`` for each time the mix takes the
    document: the output shard, one of ``2 ** depth``, and a random place by
    which to sort the shard. No document is taken more than ``most_passes``
    times. Sizes count words. Documents without words belong to the mix like
    any other and change no share. Equal inputs give equal mixes.
    Rows without an id are told apart by their text. With ``keep_columns``, the
    result is every row of ``docs`` with all its columns and ``draws``.
    """
    key = F.when(F.col(id_col).isNull(), F.xxhash64(F.lit(seed), text_col)).otherwise(F.xxhash64(F.lit(seed), id_col))
    each = [F.col(id_col).alias("id"), F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"), key.alias("key")]
    rows = stored(docs.select(*each), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    sources = source_targets(sources, weights, share, most_passes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = stored(
        sources.withColumn("_passes", passes.cast("int"))
        .withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size"))
        .withColumn("_blocks", F.ceil(F.col("_docs") / docs_per_block)),
        "sources",
    )
    same = F.col("d.source").eqNullSafe(F.col("s.source"))

    def in_blocks(rows: DataFrame) -> DataFrame:
        return rows.alias("d").join(sources.alias("s"), same).select(
            "d.*", "source_size", "target", "_passes", "_rest", F.pmod("key", F.col("_blocks")).alias("block")
        )

    placed = in_blocks(rows)

    blocks = placed.groupBy("source", "block").agg(
        F.sum("size").alias("words"), F.first("_passes").alias("_passes"), F.first("_rest").alias("_rest")
    )
    permuted = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    before = F.sum("words").over(permuted) - F.col("words")
    blocks = stored(blocks.withColumn("_left", F.col("_rest") - before).drop("_rest"), "blocks")
    cut = blocks.where((F.col("_left") > 0) & (F.col("_left") < F.col("words"))).select("source", "block", "_left")

    # In the one block that is only partly drawn, the largest documents that still fit are taken first, repeated rows together.
    inside = placed.alias("d").join(cut.alias("s"), same & (F.col("d.block") == F.col("s.block")))
    inside = inside.groupBy("d.source", "d.block", "_left", "key").agg(F.sum("size").alias("size"))
    inside = inside.groupBy("source", "block", "_left").agg(F.sort_array(F.collect_list(F.struct("size", "key")), asc=False).alias("_docs"))
    taken = F.aggregate(
        "_docs",
        F.struct(F.col("_left").alias("left"), F.slice(F.transform("_docs", lambda d: d["key"]), 1, 0).alias("keys")),
        lambda now, d: F.when(d["size"] <= now["left"], F.struct(
            (now["left"] - d["size"]).alias("left"), F.concat(now["keys"], F.array(d["key"])).alias("keys"))).otherwise(now),
    )
    part = inside.select("source", "block", taken["keys"].alias("only"))

    drawn = blocks.where("_passes > 0").select("source", "block", F.explode(F.sequence(F.lit(1), F.col("_passes"))).alias("pass"))
    drawn = drawn.union(blocks.where("_left > 0").select("source", "block", F.lit(0).alias("pass")))
    dealt = _dealt(drawn, depth, seed).groupBy("source", "block").agg(F.collect_list(F.struct("pass", "shard")).alias("_dealt"))
    dealt = dealt.alias("d").join(part.alias("s"), same & (F.col("d.block") == F.col("s.block")), "left").select("d.*", "only")
    # Once stored, its size is known, and the join shuffles whole documents only if it must.
    dealt = stored(dealt, "dealt")

    if keep_columns:
        placed = in_blocks(docs.select(*each, F.struct("*").alias("row")))
    both = placed.alias("d").join(dealt.alias("s"), same & (F.col("d.block") == F.col("s.block")), "left")
    mine = F.filter("_dealt", lambda x: (x["pass"] > 0) | F.col("only").isNull() | F.array_contains("only", F.col("key")))
    draws = F.transform(mine, lambda x: F.struct(
        x["shard"].alias("shard"), F.xxhash64(F.lit(seed), F.col("key"), x["pass"]).alias("place")))
    draws = F.coalesce(draws, F.expr("array()").cast("array<struct<shard:int,place:bigint>>")).alias("draws")
    if keep_columns:
        return both.select("row.*", draws)
    return both.select(F.col("id").alias(id_col), F.col("d.source").alias(source_col), "size", "source_size", "target", draws)
