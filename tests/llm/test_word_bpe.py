"""The vocabulary's own tokenizer library gives the same ids and texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from ordermart.llm.word_bpe import WordBpe, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "It's the SAME; they'll see\n\t12 ½ x² ", "ΑΣ ΑΣΑ İstanbul ŉ ß", "é ﬁ 한글 漢字 😀👩\u200d👧 !!??", "x<|endoftext|>Y <|startoftext|> <|end",
    "", "   ", "\x00\x1f\x85 a\u200bb", "a" * 5000, "aab" * 3333, "ab" * 2000 + "é" * 999,
]


@pytest.fixture(scope="module")
def both():
    return Tokenizer.from_file(PATH), WordBpe(PATH)


def test_equals_the_library(both):
    theirs, ours = both
    rng = random.Random(1)
    letters = "aeiouthnsr'.éßçΣ漢9 \n"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(3000)]
    for text, expected in zip(texts, theirs.encode_batch(texts, add_special_tokens=False)):
        ids = ours.encode(text)
        assert ids == expected.ids, text[:80]
        assert ours.decode(ids) == theirs.decode(ids, skip_special_tokens=False)


def test_tables(spark, both):
    theirs, ours = both
    rows = [(k, text, k) for k, text in enumerate(TEXTS)] + [(None, None, 0), (0, TEXTS[0], 0)]
    found = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids int"), ours).collect()
    expected = [(i, theirs.encode(text or "", add_special_tokens=False).ids) for i, text, _ in rows]
    assert sorted(((r.doc_id, r.ids) for r in found), key=str) == sorted(expected, key=str)
    assert all(r.decoded == theirs.decode(r.ids, skip_special_tokens=False) for r in found)
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), ours).isEmpty()
