"""Finding and masking personal data in texts.

Patterns propose spans, checks confirm them (number ranges, the Luhn sum of
card numbers, the mod-97 sum of bank accounts), and words close by adjust the
score: a bare hexadecimal string is nothing, after ``token =`` it is a secret.

All patterns run in time linear in the text: a number is only tried from its
first digit, and an address only around an ``@``.  Most texts hold nothing that
looks like personal data; one pass over an Arrow column sets them aside.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from linecraft.llm.words import small_batches
from linecraft.session import ship_package

#: Kinds of spans, in the order that breaks ties between equal starts.
KINDS = ("email", "ip", "card", "phone", "iban", "secret")

#: Score of a confirmed span, what a context word adds, and the words.
SCORES = {"email": (0.9, 0.1, r"mail|contact|write"), "ip": (0.6, 0.3, r"\bip\b|address|host|server"),
          "card": (0.8, 0.2, r"card|visa|credit|payment"), "phone": (0.7, 0.3, r"phone|\btel|call|mobile|fax"),
          "iban": (0.8, 0.2, r"iban|account|bank"), "secret": (0.2, 0.6, r"token|secret|passw|api.?key|credential")}
CONTEXT = {kind: re.compile(words, re.I) for kind, (_, _, words) in SCORES.items()}
#: Characters before and after a span in which context words count.
NEARBY = 30

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Letters and digits of the shortest number that ``IBAN`` matches.
SHORTEST_ACCOUNT = 15
SECRET = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,128}(?![A-Za-z0-9_-])")

#: What every text with a span of some kind holds, in the order of ``KINDS``.
#: Arrow searches for it, which knows neither looking back nor possessive repeats.
TRACES = "|".join([
    r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]+\.[A-Za-z0-9-]",
    r"[0-9](?:\.[0-9]+){3}",
    r"[0-9](?:[ -]?[0-9]){13}",
    r"\+[0-9](?:[ ().-]*[0-9]){9}",
    r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11}",
    r"[A-Za-z0-9_-]{24}"])


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the Luhn check sum of a card number holds."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the check digits of an international account number hold."""
    compact = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def emails(text: str):
    """Spans of addresses, as a leftmost search for local part, ``@`` and
    domain finds them, but looking only around each ``@``."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            end = match.end()
            yield start, end
        else:
            end = max(end, at)
        at = text.find("@", max(end, at + 1))


def accounts(text: str):
    """Spans of account numbers.  Words that follow a number can look like parts
    of it, so it may end with any word, and the last one is tried first."""
    match = IBAN.search(text)
    while match:
        found = match[0]
        while len(found.replace(" ", "")) >= SHORTEST_ACCOUNT and not mod97(found):
            found = found.rpartition(" ")[0]
        if len(found.replace(" ", "")) >= SHORTEST_ACCOUNT:
            end = match.start() + len(found)
            yield match.start(), end
        else:
            end = match.start() + 1
        match = IBAN.search(text, end)


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _candidates(text: str):
    """Confirmed spans as ``(kind, start, end)``."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end()
    for start, end in accounts(text):
        yield "iban", start, end
    for m in SECRET.finditer(text):
        if any(map(str.isdigit, m[0])) and any(map(str.isalpha, m[0])):
            yield "secret", m.start(), m.end()


def find_spans(text: str | None, min_score: float = 0.5) -> list[Span]:
    """Personal data in a text, by start and then by kind.  Positions count
    code points, the end is exclusive.  A null text has none."""
    found = []
    for kind, start, end in _candidates(text or ""):
        score, bonus, _ = SCORES[kind]
        near = text[max(0, start - NEARBY):start] + "\n" + text[end:end + NEARBY]
        score += bonus if CONTEXT[kind].search(near) else 0
        if score >= min_score:
            found.append(Span(kind, start, end, round(score, 2)))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def mask(text: str | None) -> str | None:
    """The text with each span replaced by its kind, as in ``[EMAIL]``.  Of
    spans that overlap, the one that starts first gives the name and all that
    they cover goes."""
    spans = find_spans(text)
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def with_traces(texts: pa.Array) -> pa.Array:
    """Which texts may hold personal data; all others have no spans."""
    return pc.match_substring_regex(texts, TRACES).fill_null(False)


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())]))


def personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``score``) of
    every row of ``docs``; the list is empty for null, empty and clean texts.
    Repeated rows give repeated results."""
    ship_package(docs.sparkSession)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("spans", SPANS)])
    element = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def search(batches):
        for batch in small_batches(batches):
            texts = batch.column("text")
            spans = [[s._asdict() for s in find_spans(t.as_py(), min_score)] if traces else []
                     for t, traces in zip(texts, with_traces(texts).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(element))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``, and ``n_chars`` (where
    there is such a column) set to the new length.  All other columns and rows
    stay as they are."""
    ship_package(docs.sparkSession)

    def masked(batches):
        for batch in small_batches(batches):
            names = batch.schema.names
            columns = dict(zip(names, batch.columns))
            texts = columns["text"]
            traces = with_traces(texts)
            columns["text"] = pc.replace_with_mask(
                texts, traces, pa.array([mask(t.as_py()) for t in texts.filter(traces)], texts.type))
            if "n_chars" in columns:
                columns["n_chars"] = pc.utf8_length(columns["text"]).cast(columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    return docs.mapInArrow(masked, docs.schema)
