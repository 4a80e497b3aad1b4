"""Personal data in invented texts, against the plain patterns and in disguise."""

import random
import re

import pytest

from ordermart.llm.personal_data import KINDS, detect_personal_data, find_spans, masked, plain_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def expected(text):
    def luhn(d):
        return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    check = {
        "email": lambda s: True,
        "ip": lambda s: all(int(x) <= 255 for x in s.split(".")),
        "card": lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s)),
        "phone": lambda s: 8 <= len(digits(s)) <= 15,
    }
    return {k: [m.span() for m in re.finditer(p, text) if check[k](m[0])] for k, p in PATTERNS.items()}


def test_plain_spans_equal_the_patterns():
    rng = random.Random(5)
    parts = ["a", "b.c", "@", "@@", ".", "-", " ", "x@y.z", "10.0.0.7", "0256", "255", "1", "+1", "(23)", " 4", "4111 1111-1111 1111", "é", "_", "\n"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert plain_spans(text) == expected(text), text


@pytest.mark.parametrize("text, kind, found", [
    ("write to jo.doe [at] mail [dot] example [dot] com now", "email", "jo.doe [at] mail [dot] example [dot] com"),
    ("é jo at example dot com", "email", "jo at example dot com"),
    ("jо@exаmple.com", "email", "jо@exаmple.com"),
    ("ip ten: １０.0.0.7!", "ip", "１０.0.0.7"),
    ("call +1 five five five two one two three four today", "phone", "+1 five five five two one two three four"),
    ("card four one one one 1111 1111 1111.", "card", "four one one one 1111 1111 1111"),
    ("a​@b.com", "email", "a​@b.com"),
])
def test_disguises_map_back_to_the_source(text, kind, found):
    assert [text[a:b] for a, b in find_spans(text)[1][kind]] == [found]


@pytest.mark.parametrize("text", ["look at example.com", "at the dot com peak", "one two three", "Все хорошо", "", "a (at) b", "12.5.2020 at 10.30"])
def test_clean_texts_stay(text):
    assert masked(text) == text


@pytest.mark.parametrize("text, clean", [
    # Made-up addresses; the "і" and "а" are Cyrillic.
    ("to john.smіth@example.com now", "to [EMAIL] now"),
    ("john.smith@exаmple.co.uk", "[EMAIL]"),
    ("write to john dot smith at mail dot com today", "write to [EMAIL] today"),
    ("john dot smith at example.com", "[EMAIL]"),
    ("a [dot] b (dot) c [at] mail.org, jo dot x@mail.org", "[EMAIL], [EMAIL]"),
])
def test_disguised_addresses_are_masked_whole(text, clean):
    assert masked(text) == clean


def test_a_plain_part_of_a_disguised_address_is_no_second_one(spark):
    docs = spark.createDataFrame([(1, "john.smіth@example.com and x@example.com")], "doc_id long, text string")
    row = detect_personal_data(docs).first()
    assert (row.n_email, row.plain_spans, row.spans) == (2, "email:8:22,email:27:40", "email:0:22,email:8:22,email:27:40")


def test_tables(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "a@b.co 1.2.3.4", 2), (2, "x" * 300_000 + "@", 3)], "doc_id long, text string, spans int")
    rows = sorted(detect_personal_data(docs).collect())
    assert [(r.doc_id, r.n_email, r.n_ip, r.spans) for r in rows] == [(1, 0, 0, ""), (2, 0, 0, ""), (2, 1, 1, "email:0:6,ip:7:14")]
    assert set(KINDS) == {c[2:] for c in detect_personal_data(docs).columns if c.startswith("n_")}
    assert masked("a@b.co 1.2.3.4") == "[EMAIL] [IP]"
    assert detect_personal_data(docs.limit(0)).isEmpty()
