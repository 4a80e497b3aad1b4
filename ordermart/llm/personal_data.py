"""Finding personal data in texts, also where it is written in disguise.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found
by fixed patterns. Texts with signs of a disguise are also read in a normalised
form: look-alike letters, spelled-out digits and "at"/"dot" are rewritten one
after another, and every normalised character remembers where it came from, so
what is found there is reported by its place in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, each found from its ``@`` so that long texts take linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def plain_spans(text: str) -> dict[str, list[Span]]:
    """The spans of each kind as written; a match that fails its check is dropped."""
    found = {
        "email": list(_emails(text)),
        "ip": [m.span() for m in _IP.finditer(text) if all(int(x[-4:]) <= 255 and not x[:-4].strip("0") for x in m[0].split("."))],
    }
    numbers = [(m.span(), _digits(m[0])) for m in _CARD.finditer(text) if m.end() - m.start() >= 16]
    found["card"] = [span for span, d in numbers if 16 <= len(d) <= 19 and _luhn(d)]
    found["phone"] = [m.span() for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


# Cyrillic, Greek and other letters that look like the Latin letter or digit after them.
LOOK_ALIKES = dict(zip(
    "аеорсухіѕјԁһԛԝАВЕКМНОРСТХІЅЈαορνικτΑΒΕΖΗΙΚΜΝΟΡΤΥΧıɡⅼ",
    "aeopcyxisjdhqwABEKMHOPCTXISJaopviktABEZHIKMNOPTYXigl",
    strict=True,
)) | {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}  # full-width forms
_FOLD = str.maketrans(LOOK_ALIKES)
_HIDDEN = "­​‌‍⁠﻿"
DIGITS = {word: str(n) for n, word in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}

_SPELLED = rf"\b(?:{'|'.join(DIGITS)})\b"
_SPELLED_RUN = re.compile(rf"{_SPELLED}(?:[ -]{_SPELLED}){{2,}}", re.I)
_MARKED_AT = r" ?[\[({<] ?(?:at|@) ?[\])}>] ?"
_MARKED_DOT = r" ?[\[({<] ?(?:dot|\.) ?[\])}>] ?"
_NAME = r"[A-Za-z0-9-]{1,63}"
_WRITTEN = re.compile(
    rf"(?P<at>{_MARKED_AT}| at |(?<=[A-Za-z0-9])@)(?!(?:the|a|an|my|your|our|this|that) )"
    rf"(?P<domain>{_NAME}(?:(?:{_MARKED_DOT}| dot |\.){_NAME}){{1,5}})", re.I,
)
_DOT = re.compile(rf"{_MARKED_DOT}| dot ", re.I)
_MOST_NAME = 200
_DOTTED_NAME = re.compile(rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}(?:(?:{_MARKED_DOT}| dot )[A-Za-z0-9._%+-]{{1,64}}){{1,5}}$", re.I)
_SIGNS = re.compile(
    rf"[{re.escape(''.join(LOOK_ALIKES))}{_HIDDEN}]|[\[({{<] ?(?:at|@|dot|\.) ?[\])}}>]| dot |{_SPELLED}[ -]{_SPELLED}[ -]{_SPELLED}", re.I
)


@dataclass
class Traced:
    """A rewritten text; character i stands for ``source[start[i]:end[i]]``."""

    text: str
    start: list[int]
    end: list[int]

    def rewrite(self, changes: list[tuple[int, int, str]]) -> Traced:
        """Replace spans, given from left to right; new characters stand for the whole span they replace."""
        text, start, end, at = [], [], [], 0
        for a, b, new in [*changes, (len(self.text), len(self.text), "")]:
            text += [self.text[at:a], new]
            start += self.start[at:a] + ([self.start[a]] * len(new) if new else [])
            end += self.end[at:a] + ([self.end[b - 1]] * len(new) if new else [])
            at = b
        return Traced("".join(text), start, end)


def normalised(source: str) -> Traced:
    """The text after look-alikes, hidden characters, spelled digits and written-out addresses are rewritten."""
    now = Traced(source.translate(_FOLD), list(range(len(source))), list(range(1, len(source) + 1)))
    now = now.rewrite([(m.start(), m.end(), "") for m in re.finditer(f"[{_HIDDEN}]", now.text)])
    digits = []
    for run in _SPELLED_RUN.finditer(now.text):
        words = list(re.finditer("[A-Za-z]+", run[0]))
        for k, word in enumerate(words):
            until = words[k + 1].start() if k + 1 < len(words) else word.end()
            digits.append((run.start() + word.start(), run.start() + until, DIGITS[word[0].lower()]))
    # The gap after a digit belongs to it only for matching; its span ends with the word.
    spelled = now.rewrite(digits)
    at = 0
    for a, b, _ in digits:
        word = re.match("[A-Za-z]+", now.text[a:b])
        at = spelled.start.index(now.start[a], at)
        spelled.end[at] = now.end[a + word.end() - 1]
    written = []
    for m in _WRITTEN.finditer(spelled.text):
        free = max(written[-1][1] if written else 0, m.start() - _MOST_NAME)
        name = _DOTTED_NAME.search(spelled.text[free : m.start()])
        if m["at"] == " at " and not name and not _DOT.search(m["domain"]):
            continue  # "look at example.com" names no mailbox
        if name:
            written += [(free + name.start() + d.start(), free + name.start() + d.end(), ".") for d in _DOT.finditer(name[0])]
        written.append((m.start("at"), m.end("at"), "@"))
        written += [(m.start("domain") + d.start(), m.start("domain") + d.end(), ".") for d in _DOT.finditer(m["domain"])]
    return spelled.rewrite(written)


def find_spans(text: str | None) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """The plain spans by kind, and all spans: those and the disguised ones that no plain span of their kind covers."""
    plain = plain_spans(text or "")
    if not text or not _SIGNS.search(text):
        return plain, plain
    form, found = normalised(text), {}
    for kind, spans in plain_spans(form.text).items():
        places = [(form.start[a], form.end[b - 1]) for a, b in spans]
        new = [(a, b) for a, b in places if not any(x <= a and b <= y for x, y in plain[kind])]
        found[kind] = sorted(plain[kind] + new)
    return plain, found


def _count(spans: list[Span]) -> int:
    """How many spans there are, where a plain part of a disguised one is not another."""
    n, covered = 0, 0
    for a, b in sorted(spans, key=lambda span: (span[0], -span[1])):
        n += b > covered
        covered = max(covered, b)
    return n


def _written(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind])


def detect_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_email, n_ip, n_card, n_phone, plain_spans, spans)`` for every row of ``docs``.

    Spans are written ``kind:start:end`` in code points, the end exclusive, by
    kind and then start, joined by commas. NULL and empty texts have none.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [find_spans(t) for t in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"],
                **{f"n_{k}": [_count(spans[k]) for _, spans in both] for k in KINDS},
                "plain_spans": [_written(plain) for plain, _ in both],
                "spans": [_written(spans) for _, spans in both],
            })

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, " + "".join(f"n_{k} long, " for k in KINDS) + "plain_spans string, spans string"
    return rows.mapInPandas(found, schema).withColumnRenamed("id", id_col)


def masked(text: str | None) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    if not text:
        return text
    out, at = [], 0
    for a, b, kind in sorted((a, b, kind) for kind, spans in find_spans(text)[1].items() for a, b in spans):
        if a >= at:
            out += [text[at:a], f"[{kind.upper()}]"]
        at = max(at, b)
    return "".join(out) + text[at:]


def mask_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text column masked; all rows and columns stay."""

    def cleaned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{text_col: [masked(t) for t in batch[text_col]]})

    return docs.mapInPandas(cleaned, docs.schema)
