from pyspark.sql import functions as F

from llm_helpers import prose
from linecraft.llm import fingerprints


def near(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "x"), "b", "y")
    return [r.near for r in df.select("i", fingerprints.likeness(F.col("x"), F.col("y")).alias("near")).orderBy("i").collect()]


def test_likeness_follows_the_edits(spark):
    text = prose(800)
    words = text.split()
    same, few, half, moved, other = near(spark, [
        (text, text), (text, " ".join(w if i % 50 else "new" for i, w in enumerate(words))),
        (text, " ".join(words[:400]) + " " + prose(400, seed=1)), (text, " ".join(words[400:] + words[:400])), (text, prose(800, seed=2))])
    assert same == 1 and 0.7 < few < 1 and 0.25 < half < 0.75 and moved < 0.9 and other < 0.1 and few > half > other


def test_repeats_are_told_apart(spark):
    once, many = near(spark, [("a b c d e f", "a b c d e f"), ("a b c " * 3, "a b c " * 300)])
    assert once == 1 and many < 0.9


def test_texts_without_words(spark):
    assert near(spark, [(None, ""), ("", "word"), ("word", "word"), (" ", " ")]) == [1, 0, 1, 1]


def test_next_document(spark, monkeypatch):
    ids = [3, 4, 5, 1023, 1024, 5000, 70_000, 10**12, -7, 2048, 2049]
    docs = spark.createDataFrame([(i, f"t{i}", "x") for i in ids], "doc_id bigint, text string, block string")
    found = {r.doc_id: r.next_text for r in fingerprints.with_next(docs.drop("block"), ["text"]).collect()}
    ordered = sorted(ids)
    assert found == {a: f"t{b}" for a, b in zip(ordered, ordered[1:] + ordered[:1])}


def test_odd_rows(spark, odd):
    docs = fingerprints.with_next(fingerprints.with_fingerprint(odd.select("doc_id", "text"), "text", "entries"), ["entries"])
    rows = docs.collect()
    assert len(rows) == odd.count()
    same = [r.entries for r in rows if r.doc_id in (3, 4)]
    assert same[0] == same[1] and all(r.entries == [] for r in rows if not r.text)
    assert fingerprints.with_next(odd.select("doc_id", "text").limit(0), ["text"]).count() == 0
