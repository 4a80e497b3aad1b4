"""Language-model scores against a dictionary-based count, and on held-out text."""

import math
import random
from collections import Counter

import pytest

from ordermart.llm import language_model as lm

SCHEMA = "doc_id long, text string, levels string"


def text(rng):
    """Invented text in which each word suggests the next."""
    out = [rng.randrange(40)]
    for _ in range(rng.randrange(200)):
        out.append((out[-1] * 7 + rng.choice((1, 1, 1, 2))) % 40 if rng.random() < 0.9 else rng.randrange(40))
    return " ".join(f"W{x}" for x in out)


@pytest.mark.parametrize("part", [dict(), dict(max_part_bytes=1, max_part_tokens=11)])
def test_scores(spark, part, monkeypatch):
    monkeypatch.setattr(lm, "ENTRIES_PER_SEGMENT", 3000)
    rng = random.Random(3)
    seen = [(i, text(rng), "x") for i in range(80)] + [(90, None, "x"), (91, "", None)]
    new = [(100 + i, text(rng) + " new", "x") for i in range(20)] + [(200, None, "x"), (201, " ", "x")]
    model = lm.train(spark.createDataFrame(seen, SCHEMA))
    count = Counter(w for _, t, _ in seen for w in [*(t or "").lower().split(), None])
    n, v = sum(count.values()), len(count)
    assert (model.total, model.distinct) == (n, v)
    rows = {r.doc_id: r for r in lm.score(spark.createDataFrame(new, SCHEMA), model, **part).collect()}
    assert len(rows) == len(new)
    for i, t, _ in new:
        t = [*(t or "").lower().split(), None]
        assert rows[i].n_tokens == len(t) and rows[i].n_known == sum(w in count for w in t)
        assert rows[i].base_score == pytest.approx(sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t))
    assert sum(r.score for r in rows.values()) > 0.8 * sum(r.base_score for r in rows.values())


def test_scores_are_the_probabilities_of_a_plain_pair_model(spark):
    """Also after a word that many different ones follow, all next words together have at most probability 1."""
    rng = random.Random(8)
    seen = [text(rng) for _ in range(60)] + [" ".join(f"hub x{k}" for k in range(1023))]
    model = lm.train(spark.createDataFrame([(i, t, "") for i, t in enumerate(seen)], SCHEMA))
    count, pair = Counter(), Counter()
    for t in seen:
        words = [*t.lower().split(), None]
        count.update(words)
        pair.update(zip([None, *words], words))
    whole = model.total + 0.5 * (model.distinct + 1)

    def after(before, word):
        n = pair[before, word]
        least = 2.0 ** math.floor(math.log2(n)) if n else 0.0
        return (least + 200 * (count[word] + 0.5) / whole) / (count[before] + 200)

    for before in count:
        assert sum(after(before, w) for w in count) + after(before, "unseen") <= 1 + 1e-9
    rows = lm.score(spark.createDataFrame([(i, t, "") for i, t in enumerate(seen + ["hub w1 new"])], SCHEMA), model).collect()
    scores = []
    for r in rows:
        words = [*(seen + ["hub w1 new"])[r.doc_id].lower().split(), None]
        expected = sum(math.log10(after(b, w)) for b, w in zip([None, *words], words))
        # The filter now and then reads a count too high, never too low.
        assert r.score >= expected - 1e-6
        scores.append((r.score, expected))
    assert sum(s for s, _ in scores) == pytest.approx(sum(e for _, e in scores), rel=0.02)


def test_levels_are_never_too_low():
    import numpy as np
    import pandas as pd

    gram = lm.mix(np.arange(5000, dtype=np.uint64))
    n = np.arange(5000) + 1
    group = pd.DataFrame({"segment": [0], "grams": [gram.tobytes()], "counts": [n.astype(np.uint32).tobytes()]})
    bits = lm._segment(group)["bits"][0]
    part = lm.Part(0, 1, np.array([0, len(bits) // 8]), np.frombuffer(bits, np.uint64))
    read = part.levels(gram)
    exact = 1 + np.log2(n).astype(int)
    assert (read >= exact).all() and (read == exact).mean() > 0.9
    assert (part.levels(lm.mix(gram)) > 0).mean() < 0.1


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = lm.train(empty)
    assert lm.score(empty, model).isEmpty()
    assert lm.score(spark.createDataFrame([(1, "a b", "")], SCHEMA), model).first().n_known == 0
