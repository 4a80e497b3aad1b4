"""Bottom-k fingerprints: the k smallest hashes of a text's word shingles.

A fingerprint is a sorted array of distinct 64-bit hashes. Two of them estimate
how much their texts share, one estimates how many different shingles its text
has, and the fingerprint of several parts follows from theirs alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.storage import stored

K = 128
WORDS = 5
_IDS_PER_RANGE = 4096


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` needs it for every array element."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, *, k: int = K, words: int = WORDS) -> Column:
    """The fingerprint of a text. A shorter text is one shingle; NULL and blank texts have an empty fingerprint."""
    hashes = F.transform(
        F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \t-\r]+"), ""), lambda w: F.xxhash64(w)
    )

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(h) - (words - 1), F.lit(1)))
        return F.when(F.size(h) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, words)))).otherwise(h)

    return F.slice(F.sort_array(F.array_distinct(_let(hashes, shingles))), 1, k)


def merged(a: Column, b: Column, *, k: int = K) -> Column:
    """The fingerprint of two parts together (shingles across their border aside)."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, *, k: int = K) -> Column:
    """Estimated share of all shingles that both texts have; 1 for two empty texts."""
    def share(both: Column) -> Column:
        return F.when(F.size(both) == 0, 1.0).otherwise(
            F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both))

    return _let(merged(a, b, k=k), share)


def distinct_shingles(a: Column, *, k: int = K) -> Column:
    """Estimated number of different shingles; exact below ``k``."""
    reach = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, *, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 for an empty first text."""
    shared = resemblance(a, b, k=k) * distinct_shingles(merged(a, b, k=k), k=k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k=k)))


def as_text(a: Column) -> Column:
    return F.array_join(F.transform(a, lambda h: F.hex(h)), "-")


def with_next(docs: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Add ``next``, the row with the next smaller integer id; the smallest id gets the row with the largest.

    Rows are ordered within ranges of ids, never all in one task. Each range also
    gets a copy of the first row of the one below it, so that its last row finds
    its partner there.
    """
    low, high, n = docs.agg(F.min(id_col), F.max(id_col), F.count("*")).first()
    span = (high or 0) - (low or 0) + 1
    width = min(_IDS_PER_RANGE * max(1, span // max(n, 1)), max(span, _IDS_PER_RANGE))
    ranged = docs.withColumn("_range", F.expr(f"{id_col} div {width}L")).withColumn("_copy", F.lit(0))
    ends = ranged.groupBy("_range").agg(F.max(id_col).alias("_top"))
    down = Window.orderBy(F.desc("_range"))
    whole = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select("_range", F.coalesce(F.lead("_top").over(down), F.first("_top").over(whole)).alias("_next"))
    # Once stored, it is known to be small, and the join need not shuffle the rows.
    ends = stored(ends, "range-ends")
    copies = docs.join(ends, F.col(id_col) == F.col("_next")).select(*docs.columns, "_range", F.lit(1).alias("_copy"))
    order = Window.partitionBy("_range").orderBy("_copy", F.desc(id_col))
    following = F.struct(*[F.lead(c).over(order).alias(c) for c in docs.columns])
    return ranged.union(copies).withColumn("next", following).where("_copy = 0").drop("_range", "_copy")


def compare_with_edited(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it whose second half comes from the next document.

    Returns one row per document: ``(id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, n_shingles)``. The edited text
    replaces the last ``n_chars // 2`` characters by as many from the start of
    the next document (by descending id, the first following the last). NULL
    counts as an empty text. Ids are distinct integers.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(F.col(id_col).alias("id"), text.alias("text"), fingerprint(text).alias("print"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = with_next(own, id_col="id").select(
        "id", "print", n.cast("long").alias("n_chars"), F.col("next.print").alias("next_print"),
        F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half)).alias("edited"),
    ).withColumn("edited_print", fingerprint(F.col("edited")))
    return edited.select(
        F.col("id").alias(id_col), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
        resemblance(F.col("print"), F.col("edited_print")).alias("near_edited"),
        resemblance(F.col("print"), F.col("next_print")).alias("near_next"),
        distinct_shingles(F.col("print")).alias("n_shingles"),
    )
