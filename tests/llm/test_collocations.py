"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ordermart.llm.collocations import collocations


def plain(rows, least, keep):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        n = sum(a for p, a in count.items() if len(p) == 1)
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        dropped = {p[i:i + 2] for p, a in candidates.items() if len(p) == 3 for i in (0, 1) if 100 * a >= 50 * count[p[i:i + 2]]}
        scored = []
        for p, a in candidates.items():
            if p not in dropped:
                score, _, l, r = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:keep], 1)]
    return sorted(out)


@pytest.mark.parametrize("keep", [3, 25, 10_000])
def test_equals_a_plain_count(spark, keep):
    rng = random.Random(keep)
    vocabulary = [f"{w}{k}" for k in range(12) for w in ("a", "É", "x-", "B")]
    rows = []
    for _ in range(400):
        words = [rng.choice(vocabulary[:rng.choice((3, 12, 48))]) + rng.choice(["", "", "", ",", "\t", " ", ".\n"]) for _ in range(rng.randrange(60))]
        if rng.random() < 0.3:
            words[5:5] = ["New", "York", "City"]
        rows.append((rng.choice(["en", "en", "fr", None]), " ".join(words)))
    rows += [("en", None), ("de", ""), (None, "once only"), ("en", "word " * 5000)]
    found = collocations(spark.createDataFrame(rows, "lang string, text string").repartition(3), keep=keep)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, 10, keep)


def test_nothing_frequent(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
    assert collocations(spark.createDataFrame([("en", "a b c"), (None, None)], "lang string, text string")).isEmpty()
