"""Fingerprint estimates against exact shingle sets, and the comparison with edited texts."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ordermart.llm import fingerprint as fp


def test_estimates(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(10**6)}" for _ in range(6000)]
    texts = [" ".join(words[:4000]), " ".join(words[2000:]), " ".join(words[:1000]), "a b", "A  b\n", "", None]
    row = spark.createDataFrame([tuple(texts)], ", ".join(f"t{i} string" for i in range(7)))
    p = [fp.fingerprint(F.col(f"t{i}"), k=1024) for i in range(7)]
    r = row.select(
        fp.resemblance(p[0], p[1], k=1024), fp.containment(p[2], p[0], k=1024), fp.distinct_shingles(p[0], k=1024),
        fp.resemblance(p[3], p[4], k=1024), fp.resemblance(p[5], p[6], k=1024), fp.resemblance(p[3], p[5], k=1024), F.size(p[3]),
    ).first()
    assert r[0] == pytest.approx(1 / 3, abs=0.06) and r[1] == pytest.approx(1, abs=0.15)
    assert r[2] == pytest.approx(3996, rel=0.12)
    assert tuple(r[3:]) == (1.0, 1.0, 0.0, 1)


def test_merging_parts_equals_the_whole(spark):
    df = spark.range(3000).select(F.xxhash64("id").alias("h"), (F.col("id") % 3).alias("part"))
    parts = df.groupBy("part").agg(F.slice(F.sort_array(F.collect_set("h")), 1, 64).alias("p")).orderBy("part").collect()
    whole = df.agg(F.slice(F.sort_array(F.collect_set("h")), 1, 64)).first()[0]
    row = spark.createDataFrame([tuple(r.p for r in parts)], "a array<long>, b array<long>, c array<long>")
    assert row.select(fp.merged(fp.merged(F.col("a"), F.col("b"), k=64), F.col("c"), k=64)).first()[0] == whole


@pytest.mark.parametrize("spread", [1, 10**15 + 7])
def test_edited(spark, spread):
    docs = [(5, "abcdé"), (2000, None), (-7, "xyz xyz"), (1023, "😀ab"), (1024, "0123456789")]
    docs = [(i * spread, t) for i, t in docs]
    rows = {r.doc_id: r for r in fp.compare_with_edited(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, next int")).collect()}
    order = sorted((i for i, _ in docs), reverse=True)
    text = {i: t or "" for i, t in docs}
    assert len(rows) == len(docs)
    for i, after in zip(order, order[1:] + order[:1]):
        half = len(text[i]) // 2
        edited = text[i][: len(text[i]) - half] + text[after][:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text[i]), hashlib.sha256(edited.encode()).hexdigest())
    assert fp.compare_with_edited(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
