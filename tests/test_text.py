import glob
import math
import os
import re
from collections import Counter

import pytest

from line_helpers import line_table, rows
from linecraft.plans import text


def read_parts(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_grep_is_case_sensitive(spark):
    lines = line_table(spark, ["This line is a MATCH", "This does not match"])
    assert rows(text.grep(lines, "MATCH")) == [("This line is a MATCH",)]
    assert text.grep_counters(lines, "MATCH").first().asDict() == {"matched": 1, "no_match": 1}


def test_grep_sorted_with_duplicates_and_counter(spark, out_dir):
    lines = line_table(spark, ["b.x", "a.x", "b.x", "ayx"])
    counters = text.run_grep(lines, ".x", out_dir)
    assert read_parts(out_dir) == ["a.x", "b.x", "b.x"]
    assert counters == {"matched": 3, "no_match": 1}
    with pytest.raises(Exception):
        text.run_grep(lines, ".x", out_dir)


def test_grep_empty_and_missing_term(spark):
    lines = line_table(spark, ["", "x", "  "])
    assert len(rows(text.grep(lines, ""))) == 3
    with pytest.raises(ValueError):
        text.grep(lines, None)


def test_word_count_reference_case(spark):
    lines = line_table(spark, ["Cat cat dog"])
    assert sorted(rows(text.word_count(lines))) == [(1, "dog"), (2, "cat")]


def test_word_count_law_and_output_order(spark, out_dir):
    # Made-up lines with punctuation, tabs, non-ASCII letters and copies.
    sample = ["Café don't a_b 3.14", "the The\tTHE", "", "İx straße", "the"] * 3
    lines = line_table(spark, sample)
    counts = text.word_count(lines)
    expected = Counter(w.lower() for s in sample for w in re.findall(r"[A-Za-z0-9_]+", s))
    assert dict((w, c) for c, w in rows(counts)) == dict(expected)
    text.write_word_count(counts, out_dir)
    written = read_parts(out_dir)
    assert [w.split("\t")[1] for w in written] == sorted(expected)


def test_ranked_token_count_first_field_only(spark):
    lines = line_table(spark, ["a b\tc", "", 'Cat, cat (dog.) "a"*b', "b b"])
    got = rows(text.ranked_token_count(lines))
    assert got == [(4, "b"), (2, "a"), (1, "Cat"), (1, "cat"), (1, "dog.")]


def test_per_file_counts_sum_to_totals(spark):
    a = line_table(spark, ["x y", "License here"], "/f/a")
    b = line_table(spark, ["y y", "no"], "/f/b")
    lines = a.unionByName(b)
    per_file = rows(text.word_count_per_file(lines))
    total = Counter()
    for _, word, n in per_file:
        total[word] += n
    assert dict(total) == {c_w[1]: c_w[0] for c_w in rows(text.word_count(lines))}
    assert sorted(rows(text.grep_count_per_file(lines, "License"))) == [("/f/a", 1, 1), ("/f/b", 0, 2)]


def test_top_words_ranks_and_ties(spark):
    lines = line_table(spark, ["b a c b a d"])
    assert rows(text.top_words(lines, 3)) == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_bigrams_stay_within_lines(spark):
    sample = ["A b a b", "b", "", "a b"]
    got = {(f, s): n for f, s, n in rows(text.bigram_count(line_table(spark, sample)))}
    assert got == {("a", "b"): 3, ("b", "a"): 1}
    assert sum(got.values()) == sum(max(len(re.findall(r"\w+", s)) - 1, 0) for s in sample)


def test_repeated_lines_count_places_not_copies(spark):
    a = line_table(spark, ["same", "x", "same", ""], "/f/a")
    b = line_table(spark, ["same", ""], "/f/b")
    lines = a.unionByName(b).unionByName(a.limit(1))
    got = sorted(rows(text.repeated_lines(lines)))
    assert got == [("", 2, 2), ("same", 3, 2)]


def test_inverted_index_sorted_distinct(spark):
    lines = line_table(spark, ["cat"], "/f/b").unionByName(line_table(spark, ["Cat dog cat"], "/f/a"))
    got = {w: (files, n) for w, files, n in rows(text.inverted_index(lines))}
    assert got == {"cat": (["/f/a", "/f/b"], 2), "dog": (["/f/a"], 1)}


def test_tfidf_against_brute_force(spark):
    docs = {"/f/a": ["apple apple pear", "fig"], "/f/b": ["pear fig fig"], "/f/c": ["kiwi"]}
    lines = None
    for name, ls in docs.items():
        t = line_table(spark, ls, name)
        lines = t if lines is None else lines.unionByName(t)
    tf = {f: Counter(w for line in ls for w in line.split()) for f, ls in docs.items()}
    df = Counter(w for c in tf.values() for w in c)
    expected = []
    for f, c in tf.items():
        scored = sorted(((-round(n * math.log(3 / df[w]), 9), w, n * math.log(3 / df[w]))
                         for w, n in c.items()))[:2]
        expected += [(f, i + 1, w, s) for i, (_, w, s) in enumerate(scored)]
    got = rows(text.tfidf_top_terms(lines, k=2))
    assert sorted((f, r, w) for f, r, w, _ in got) == sorted((f, r, w) for f, r, w, _ in expected)
    for (f, r, w, s) in got:
        assert any(abs(s - e[3]) < 1e-12 for e in expected if e[:3] == (f, r, w))


def test_line_length_counts_code_points(spark):
    lines = line_table(spark, ["", "ab\r", "😀é"])
    assert rows(text.line_length_stats(lines)) == [("/data/f-20111010", 3, 1, 3, 5 / 3)]


def test_grep_multi_term_counts_each_term(spark):
    lines = line_table(spark, ["the café", "The\tx", "License the"])
    got = dict(rows(text.grep_multi_term(lines, ["the", "License", "café", "\t", "zzz"])))
    assert got == {"the": 2, "License": 1, "café": 1, "\t": 1, "zzz": 0}
    with pytest.raises(ValueError):
        text.grep_multi_term(lines, ["a", "a"])


def test_approx_distinct_words_within_error(spark):
    sample = [" ".join(f"w{i}_{j}" for j in range(50)) for i in range(100)]
    words_est, total = text.approx_distinct_words(line_table(spark, sample)).first()
    assert total == 5000
    assert abs(words_est - 5000) <= 0.05 * 5000
