"""A Merkle tree over a table: one digest for all rows, and a short proof for each.

The rows of a group are leaves in a given order. Every ``fanout`` neighbours
become one parent, until a single node, the group's root, is left; the groups'
roots form the top tree in the same way. Each level is one aggregation that
spreads a parent's children over ``fanout`` slot columns: all slots together give
the parent's digest, and all but a child's own give what its proof needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.storage import stored

FANOUT = 8
_SEQUENCE_BITS = 33


def digest(*parts: Column) -> Column:
    """SHA-256 of the given texts one after another, in lower-case hexadecimal digits; NULLs add nothing."""
    return F.sha2(F.concat_ws("", *parts), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value's length in bytes, a colon and the value; ``-`` for a NULL."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their position, from 0, in the given total order.

    Rows are dealt out by ranges of the order and numbered within each; only the
    number of rows in each range is summed in one place.
    """
    place = F.monotonically_increasing_id()
    dealt = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, place), "ranges")
    part = F.shiftright(name, _SEQUENCE_BITS)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = dealt.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.col(name).bitwiseAND((1 << _SEQUENCE_BITS) - 1)
    return dealt.join(F.broadcast(parts), part == F.col("part")).select(*rows.columns, (F.col("before") + within).alias(name))


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """One row for every ``fanout`` neighbours in a tree, with its children in slot columns.

    A node that is alone in its tree is handed up unchanged.
    """
    slots = [F.first(F.when(F.col("at") % fanout == k, F.col("node")), ignorenulls=True).alias(f"s{k}") for k in range(fanout)]
    grouped = nodes.groupBy("tree", F.floor(F.col("at") / fanout).alias("at"), "n").agg(*slots)
    return grouped.withColumn("digest", F.when(F.col("n") == 1, F.col("s0.digest")).otherwise(
        digest(*[F.col(f"s{k}.digest") for k in range(fanout)])))


def _children(parents: DataFrame, above: DataFrame, fanout: int) -> DataFrame:
    """The children of each parent with their proof: the siblings left and right of every node up to the root."""
    digests = [F.col(f"s{k}.digest") for k in range(fanout)]
    slots = F.array(*[
        F.struct(F.lit(k).alias("slot"), F.col(f"s{k}").alias("node"), F.struct(
            F.concat_ws("", *digests[:k]).alias("left"), F.concat_ws("", *digests[k + 1:]).alias("right")).alias("siblings"))
        for k in range(fanout)
    ])
    rows = parents.drop("digest").join(above, ["tree", "at"]).withColumn("child", F.explode(slots)).where("child.node is not null")
    proof = F.when(F.col("n") == 1, F.col("proof")).otherwise(F.concat(F.array("child.siblings"), F.col("proof")))
    at = F.col("at") * fanout + F.col("child.slot")
    return rows.select("tree", at.alias("at"), "child.node", "subroot", "root", proof.alias("proof"))


def _levels(nodes: DataFrame, most: int, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The parents of every level up to the trees' roots, and the roots; ``most`` is the size of the largest tree."""
    levels = []
    while most > 1:
        parents = stored(_parents(nodes, fanout), "merkle")
        levels.append(parents)
        nodes = parents.select("tree", "at", F.ceil(F.col("n") / fanout).alias("n"), F.struct("digest").alias("node"))
        most = -(-most // fanout)
    return levels, nodes


def merkle_proofs(leaves: DataFrame, group: str, order: list[str], *, fanout: int = FANOUT) -> DataFrame:
    """``leaves`` with ``subroot`` (their group's digest), ``root`` (that of all rows) and ``proof``.

    ``leaves`` has a ``digest`` for each row (see :func:`row_digest`). ``proof``
    lists the digests ``left`` and ``right`` of a row's node on each level, from the
    leaves to the root; a group of one row, or a single group, has no level. Rows
    are ordered by ``order`` and then by digest, groups by name; NULLs come first.
    Rows may be repeated. An empty table has no proofs and no root.
    """
    columns = leaves.columns
    rows = numbered(leaves.select(F.col(group).alias("group"), F.struct(*columns).alias("node")),
                    [F.col("group"), *[F.col(f"node.{c}") for c in order], F.col("node.digest")], "row")
    groups = rows.groupBy("group").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    groups = stored(numbered(groups, [F.col("group")], "tree"), "groups")
    nodes = rows.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("row") - F.col("first")).alias("at"), "n", "node")
    largest, trees = groups.agg(F.max("n"), F.count("*")).first()
    lower, subroots = _levels(nodes, largest or 0, fanout)
    top = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees).alias("n"),
                          F.struct("node.digest").alias("node"))
    upper, root = _levels(top, trees, fanout)
    none = F.array().cast("array<struct<left:string,right:string>>")
    found = root.select("tree", "at", "node", F.lit(None).cast("string").alias("subroot"), F.col("node.digest").alias("root"), none.alias("proof"))
    for parents in reversed(upper):
        found = _children(parents, found.drop("node"), fanout)
    found = found.select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("node.digest").alias("subroot"), "root", "proof")
    if not lower:
        found = nodes.join(found, ["tree", "at"])
    for parents in reversed(lower):
        found = _children(parents, found.drop("node"), fanout)
    return found.select("node.*", "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings in a proof, level by level."""
    return digest(F.flatten(F.transform(proof, lambda level: F.array(level["left"], level["right"]))))


def verify_rows(leaves: DataFrame, group: str, order: list[str], *, found_col: str = "found", fanout: int = FANOUT) -> DataFrame:
    """Check rows as they are found now against the tree of the rows as they were recorded.

    ``leaves`` has the recorded ``digest`` and, in ``found_col``, the present one.
    Returns its other columns with ``leaf``, ``subroot``, ``root``, ``proof_sha256``,
    ``folded_root`` (from the present digest) and ``verified``, whether the row is
    unchanged.
    """
    proofs = merkle_proofs(leaves, group, order, fanout=fanout)
    others = [c for c in leaves.columns if c not in ("digest", found_col)]
    return proofs.select(
        *others, F.col("digest").alias("leaf"), "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.col(found_col), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
