"""Mixtures of invented sources: targets, taken shares, limits and shards."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermart.llm.mixing import mix_sources, source_targets


def expected_targets(sizes, weights=(3, 1, 2), share=1.5):
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, rest = {}, set(names), share * sum(sizes.values())
    while free:
        part = {s: rest * w[s] / sum(w[x] for x in free) for s in free}
        over = {s for s in free if part[s] > 2 * sizes[s]}
        if not over:
            return target | part
        target |= {s: 2 * sizes[s] for s in over}
        rest -= sum(2 * sizes[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("sizes", [
    {"b": 500, "a": 20, None: 70, "B": 90, "é": 0, "c": 300}, {"a": 10}, {"a": 5, "b": 5, "c": 5}, {None: 7, "z": 1000},
])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table, (3, 1, 2), 1.5, 2).collect()}
    assert found == pytest.approx(expected_targets(sizes))


def test_mix(spark):
    docs = [(i, f"s{i % 7 if i % 3 else 0}" if i % 11 else None, "w " * (i * 37 % 90)) for i in range(3000)] + [(9000, "s1", None)]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string").withColumn("size", F.lit("x"))
    rows = mix_sources(table).sort("doc_id").collect()
    again = mix_sources(table.repartition(5)).sort("doc_id").collect()
    assert len(rows) == len(docs)
    assert [(r.doc_id, sorted(r.draws)) for r in rows] == [(r.doc_id, sorted(r.draws)) for r in again]
    taken, shards = Counter(), {}
    for r in rows:
        assert len(r.draws) <= 2
        taken[r.source] += r.size * len(r.draws)
        for d in r.draws:
            shards.setdefault(d.shard, Counter())[r.source] += r.size
    for r in rows:
        assert abs(taken[r.source] - r.target) <= 20
    whole = sum(taken.values())
    assert set(shards) == set(range(16))
    assert max(sum(c.values()) for c in shards.values()) < 2 * whole / 16


def test_empty(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).isEmpty()
