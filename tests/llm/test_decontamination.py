"""Benchmark items planted in invented documents, against a search at every word."""

import random
from collections import Counter

from pyspark.sql import functions as F

from ordermart.llm.decontamination import find_benchmark_items, simhash


def shingles(words):
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}


def test_simhash(spark):
    rng = random.Random(1)
    row = [rng.getrandbits(64) - 2**63 for _ in range(7)]
    df = spark.createDataFrame([tuple(row)], ", ".join(f"h{i} long" for i in range(7)))
    for n in (1, 3, 7):
        bits = sum((sum(h >> b & 1 for h in row[:n]) > n // 2) << b for b in range(64))
        assert df.select(simhash([F.col(f"h{i}") for i in range(n)])).first()[0] % 2**64 == bits


def test_equals_search_at_every_word(spark):
    rng = random.Random(4)
    vocab = [f"w{i}" for i in range(300)]
    items = [(i, [rng.choice(vocab) for _ in range(n)]) for i, n in enumerate((15, 16, 21, 30, 31, 40, 58, 90, 6, 3, 200))]
    docs = []
    for item, words in items * 8:
        passage = list(words)
        for _ in range(rng.randrange(0, 2 + len(words) // 12)):
            passage[rng.randrange(len(passage))] = rng.choice(vocab)
        filler = [rng.choice(vocab) for _ in range(rng.randrange(300))]
        at = rng.randrange(len(filler) + 1)
        docs.append((len(docs), filler[:at] + passage + filler[at:]))
    expected = set()
    for i, words in docs:
        for item, text in items:
            own = shingles(text)
            if len(text) >= 5 and len(own & shingles(words)) < 0.8 * len(own):
                continue
            if max(len(own & shingles(words[k : k + len(text)])) for k in range(max(1, len(words) - len(text) + 1))) >= 0.8 * len(own):
                expected.add((i, item))
    benchmark = spark.createDataFrame([(i, ", ".join(w).title()) for i, w in items] + [(90, None), (91, " ")], "item_id long, text string")
    table = spark.createDataFrame([(i, " ".join(w), 1) for i, w in docs] + [(900, None, 1), (901, "", 1)], "doc_id long, text string, item_id int")
    found = find_benchmark_items(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected) > 30
    assert find_benchmark_items(table, benchmark.limit(0)).isEmpty()
    assert find_benchmark_items(table.limit(0), benchmark).isEmpty()


def test_items_with_a_common_template_equal_search_at_every_word(spark):
    rng = random.Random(6)
    vocab = [f"w{i}" for i in range(5000)]
    template = [rng.choice(vocab) for _ in range(60)]
    items = [(i, template[:shared] + [rng.choice(vocab) for _ in range(own)]) for i, (shared, own) in enumerate([(20, 5), (20, 9), (60, 14), (30, 30)] * 5)]
    n_items = Counter(s for _, words in items for s in shingles(words))
    docs = []
    for _, words in items * 4:
        for tail in (7, 9, 12, len(words)):
            filler = [rng.choice(vocab) for _ in range(rng.randrange(40, 60))]
            docs.append((len(docs), filler + words[-tail:]))

    def weight(some):
        return sum(1 / n_items[s] for s in some)

    expected = set()
    for i, words in docs:
        for item, text in items:
            own = shingles(text)
            if weight(own & shingles(words)) < 0.8 * weight(own):
                continue
            if max(weight(own & shingles(words[k : k + len(text)])) for k in range(max(1, len(words) - len(text) + 1))) >= 0.8 * weight(own):
                expected.add((i, item))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string")
    found = find_benchmark_items(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 100
