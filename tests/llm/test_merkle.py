"""The distributed tree against a plain one that holds all rows in a list."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ordermart.llm.merkle import folded, merkle_proofs, proof_digest, row_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes, fanout=8):
    """The root of a list of digests, and each one's siblings from the bottom up."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = at // fanout * fanout
            siblings[i] += nodes[run:at] + nodes[at + 1:run + fanout]
        nodes = [sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        places = [at // fanout for at in places]
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [[1], [1, 1], [2, 1, 9], [200, 64, 65, 8, 1, 7, 3, 2, 1, 1], [8]])
def test_equals_a_plain_tree(spark, sizes):
    rng = random.Random(len(sizes))
    langs = [None, "", *sorted({f"{chr(97 + k)}é" for k in range(20)})][:len(sizes)]
    rows = [(rng.randrange(10**9) * 10 + k, lang, rng.choice([None, "", "Añ B"]), -1) for lang, n in zip(langs, sizes) for k in range(n)]
    if sizes[0] > 1:
        rows += [(None, None, "x", 1), rows[0], rows[0]]
    groups, expected = [], {}
    for lang in langs:
        mine = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r[0], r[2])))
        leaves = [leaf_of(r[0], r[2]) for r in mine]
        groups.append((mine, leaves, *plain_tree(leaves)))
    root, above = plain_tree([g[2] for g in groups])
    for (mine, leaves, subroot, siblings), tops in zip(groups, above):
        for row, leaf, own in zip(mine, leaves, siblings):
            expected.setdefault((row[0], leaf, subroot, root), []).append(sha(*own, *tops))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root int").repartition(5)
    leaves = docs.select("doc_id", "lang", row_digest(F.col("doc_id"), F.col("text")).alias("digest"))
    proofs = merkle_proofs(leaves, "lang", ["doc_id"])
    found = {}
    for r in proofs.select("*", proof_digest(F.col("proof")).alias("p"), folded(F.col("digest"), F.col("proof")).alias("f"),
                           folded(F.lit("other"), F.col("proof")).alias("wrong")).collect():
        assert r.f == r.root and (r.wrong != r.root)
        found.setdefault((r.doc_id, r.digest, r.subroot, r.root), []).append(r.p)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}


def test_empty_table(spark):
    leaves = spark.createDataFrame([], "doc_id long, lang string, digest string")
    assert merkle_proofs(leaves, "lang", ["doc_id"]).isEmpty()
