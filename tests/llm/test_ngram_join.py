"""The similarity join against a brute-force comparison of all pairs."""

import random

import pytest

from ordermart.llm.ngram_join import _meeting, similarity_classes


def brute(docs, words, percent):
    sets = {}
    for i, text in docs:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {(i, len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_equals_brute_force(spark, words, percent):
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(60)]
    docs = [(0, None), (1, ""), (2, " \n"), (3, "One"), (4, "one"), (5, "one two"), (6, "one  two\t")]
    for size in (4, 8, 9, 12, 20, 33, 60, 150, 400):
        base = [rng.choice(vocab) for _ in range(size)]
        for _ in range(9):
            text = list(base)
            for _ in range(rng.randrange(0, 2 + size // 25)):
                text[rng.randrange(len(text))] = rng.choice(vocab)
            docs.append((len(docs), " ".join(text[: len(text) - rng.randrange(0, 2)])))
            base = text if rng.random() < 0.3 else base
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, node string")
    found = {tuple(r) for r in similarity_classes(table, words=words, percent=percent).collect()}
    assert found == brute(docs, words, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_group_of_edited_copies(spark, percent):
    rng = random.Random(9)
    base = [f"b{i}" for i in range(70)]
    docs = []
    for i in range(150):
        text = list(docs[rng.randrange(i)][1].split()) if i and rng.random() < 0.5 else list(base)
        for _ in range(rng.randrange(1, 4)):
            text[rng.randrange(len(text))] = f"e{rng.randrange(400)}"
        docs.append((i, " ".join(text[rng.randrange(3) :])))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {tuple(r) for r in similarity_classes(table, words=3, percent=percent).collect()}
    assert found == brute(docs, 3, percent)
    assert 3 < len({c for _, _, c in found}) < 150


def test_empty_table(spark):
    assert similarity_classes(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_only_shared_differences_meet(spark):
    # (text, links with its hub, place, value of the difference)
    rows = [(1, False, -1, 0), (1, False, 0, 10 << 40), (1, False, 1, 11 << 40), (2, False, 0, 11 << 40), (2, False, 1, 12 << 40)]
    rows += [(3, True, 0, 12 << 40), (3, True, 1, 13 << 40), (4, True, 0, 13 << 40)]
    table = spark.createDataFrame(rows, "b long, linked boolean, place long, shingle long")
    found = sorted((r.b, r.shingle >> 40) for r in _meeting(table).collect())
    assert found == [(1, 11), (2, 11), (2, 12), (3, 12)]
