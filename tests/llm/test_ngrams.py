import math
import re
from collections import Counter

import numpy as np

from llm_helpers import prose, table
from linecraft.llm import ngrams


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def plain_scores(texts, seen):
    counts = Counter(t for text in seen for t in tokens(text))
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    return {i: (len(tokens(t)), sum(c in counts for c in tokens(t)),
                sum(math.log10((counts[c] + 0.1) / total) for c in tokens(t))) for i, t in enumerate(texts)}


def check(spark, texts, seen):
    model = ngrams.train(table(spark, seen))
    rows = ngrams.score(table(spark, texts), model).collect()
    expected = plain_scores(texts, seen)
    assert len(rows) == len(texts)
    for r in rows:
        n, known, base = expected[r.doc_id]
        assert (r.n_tokens, r.n_known) == (n, known) and math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
    return {r.doc_id: r for r in rows}


def test_exact_counts(spark):
    seen = [prose(300, seed=s, size=400) for s in (1, 1, 2, 3)] + [None, "", "A a É é"]
    check(spark, [*seen, "unseen words", prose(50, seed=9), "É\x0bA\x1ca"], seen)


def test_rare_words_are_joined(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "COMMON", 20)
    seen = [prose(300, seed=1, size=300), "the " * 500]
    check(spark, [*seen, "the unseen", None], seen)


def test_known_order_scores_higher(spark):
    seen = [prose(400, seed=s, size=200) for s in range(5)]
    words = seen[0].split()
    rows = check(spark, [seen[0], " ".join(words[::2] + words[1::2])], seen)
    assert rows[0].score > rows[1].score + 50 and math.isclose(rows[0].base_score, rows[1].base_score, rel_tol=1e-9)


def test_filter_returns_counts_within_a_power_of_two():
    grams, n = np.arange(1, 3001, dtype=np.uint64) << np.uint64(20), np.arange(1, 3001)
    bits = ngrams.make_filter(grams, np.frexp(n)[1] - 1)
    ratio = ngrams.estimate(bits, grams) / n
    assert (ratio >= 0.7).all() and ((ratio <= 1.42).mean() > 0.98)
    assert (ngrams.estimate(bits, grams + np.uint64(1)) == 0).mean() > 0.98


def plain_model_score(text, seen):
    """The score with the pairs' exact counts rounded as the filter rounds them."""
    single = Counter(t for s in seen for t in tokens(s))
    pair = Counter(p for s in seen for p in zip([None, *tokens(s)], tokens(s)))
    total = sum(single.values()) + 0.1 * (len(single) + 1)

    def rounded(n):
        return n if n < 2 else 2 ** (n.bit_length() - 1) * 2 ** 0.5

    return sum(math.log10((rounded(pair[before, t]) + ngrams.PRIOR * (single[t] + 0.1) / total) / (single[before] + ngrams.PRIOR))
               for before, t in zip([None, *tokens(text)], tokens(text)))


def test_score_does_not_depend_on_where_pairs_lie(spark, monkeypatch):
    """All pairs in every task, then nearly all in many small segments."""
    seen = [prose(600, seed=s, size=150) for s in range(6)] + ["red fox " * 40, "blue owl blue owl blue owl"]
    texts = [*seen, "blue owl", "owl blue fox", "never seen words", None, prose(80, seed=2, size=150)]
    whole = check(spark, texts, seen)
    for name, value in (("COMMON", 30), ("FREQUENT", 30), ("SEGMENT", 50)):
        monkeypatch.setattr(ngrams, name, value)
    cut = check(spark, texts, seen)
    for i, text in enumerate(texts):
        expected = plain_model_score(text, seen)
        # An n-gram that a filter wrongly holds, or holds one power too high, moves a score a little.
        assert math.isclose(whole[i].score, expected, rel_tol=0.01) and math.isclose(cut[i].score, expected, rel_tol=0.01)


def test_lookups_are_shuffled_in_few_packed_rows(spark, monkeypatch):
    """Rare pairs are asked for by a row for each chunk and segment, not for each word."""
    for name, value in (("COMMON", 30), ("FREQUENT", 30), ("SEGMENT", 2000), ("CHUNK", 3000)):
        monkeypatch.setattr(ngrams, name, value)
    seen = [prose(600, seed=s, size=5000) for s in range(20)]
    check(spark, seen, seen)
    sent = []
    frame = type(table(spark, seen))
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, *by: sent.append(df) or repartition(df, *by))
    ngrams.score(table(spark, seen), ngrams.train(table(spark, seen)))
    assert len(sent) == 3 and all(df.count() < 200 for df in sent)
    numbers = np.array([0, 1, 258, 1 << 40], np.uint64)
    assert (ngrams.unpack([ngrams.pack(numbers[:1]), ngrams.pack(numbers[:0]), ngrams.pack(numbers[1:])], np.uint64) == numbers).all()


def test_odd_rows(spark, odd):
    model = ngrams.train(odd)
    assert ngrams.score(odd, model).count() == odd.count()
    assert ngrams.score(odd, ngrams.train(odd.limit(0))).count() == odd.count()
    assert ngrams.score(odd.limit(0), model).count() == 0
