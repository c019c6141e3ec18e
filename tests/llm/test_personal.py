import random
import re

import pyarrow as pa
from llm_helpers import table

from linecraft.llm import personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_search(text):
    """The four basic kinds by ordinary regular expression searches."""
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if (kind == "ip" and any(int(p) > 255 for p in m[0].split("."))
                    or kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 10 <= len(digits) <= 15):
                continue
            found.append((kind, m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def test_basic_kinds_equal_plain_searches():
    rng = random.Random(5)
    texts = ["".join(rng.choice(chars) for _ in range(50)) for chars in ("a1@.-+ 2()0", "a1@.", "+12 -", "12.@") for _ in range(3000)]
    for text in texts:
        found = [s[:3] for s in personal.find_spans(text) if s.kind in PATTERNS]
        assert found == plain_search(text), text


def test_checks_and_context():
    # Numbers and keys are made up for the test.
    assert [s.kind for s in personal.find_spans("pay to GB82 WEST 1234 5698 7654 32 today")] == ["iban"]
    assert personal.find_spans("pay to GB83 WEST 1234 5698 7654 32 today") == []
    key = "3f" * 20
    assert [s.kind for s in personal.find_spans(f'token = "{key}"')] == ["secret"]
    assert personal.find_spans(f"commit {key}") == []
    near, far = personal.find_spans("card 4111111111111111")[0], personal.find_spans("4111111111111111")[0]
    assert near.score > far.score


def test_accounts_end_before_other_words():
    # Well-known example numbers, not real accounts.
    spaced, compact = "DE89 3704 0044 0532 0130 00", "DE89370400440532013000"
    for text, accounts in ((f"{spaced} BIC COBADEFFXXX", [spaced]), (f"{compact} 2 times", [compact]),
                           (f"{compact} {spaced} OK", [compact, spaced]), (f"NR12 {spaced}", [spaced])):
        assert [text[s.start:s.end] for s in personal.find_spans(text) if s.kind == "iban"] == accounts


def test_long_hostile_texts_take_linear_time():
    for text in ("1" * 500_000, "1." * 250_000, "a@" * 250_000, "+1" * 250_000, "A1" * 250_000, "AB12 " * 100_000, "1 " * 250_000):
        personal.find_spans(text)


def test_texts_without_traces_are_not_searched():
    rng = random.Random(7)
    # Made-up texts: pieces of all kinds in random order, and the least of each kind.
    pieces = ["a@b.c", "@", "1.2.3.4", "1.", "4111 1111-1111 1111", "+1 (017) 555-7713", "+1", "0", "-", " ", "é", "GB82 WEST 1234 5698 7654 32",
              "GB82WEST12345698765432", "NO93", "1 ", "3f" * 12, "a_1" * 8, "A", "\n", "token ", "."]
    least = ["a@b.c", "1.2.3.4", "00000000000000", "+1 234567890", "NO9386011117947", "token " + "a1" * 12]
    texts = least + ["".join(rng.choices(pieces, k=rng.randint(1, 6))) for _ in range(20_000)]
    traces = personal.with_traces(pa.array([*texts, "", "Plain words, 12 of 1,000. Call +1 or @me.", None])).to_pylist()
    assert all(traces[:len(least)]) and traces[-3:] == [False] * 3
    assert not any(personal.find_spans(t, 0) for t, found in zip(texts, traces) if not found)
    assert 0 < traces.count(False) < len(texts)


def test_masking_keeps_rows_and_columns(spark, odd):
    masked = personal.mask_personal_data(odd)
    assert masked.schema == odd.schema and masked.count() == odd.count()
    docs = table(spark, ["write to é.joe@example.com or +1 (017) 555-7713.", None])
    rows = {r.doc_id: r for r in personal.mask_personal_data(docs).collect()}
    assert rows[0].text == "write to é[EMAIL] or [PHONE]." and rows[0].n_chars == len(rows[0].text)
    assert rows[1].text is None and rows[1].n_chars is None


def test_every_row_has_a_result(spark, odd):
    assert personal.personal_data(odd).count() == odd.count()
    assert personal.personal_data(odd.limit(0)).count() == 0
