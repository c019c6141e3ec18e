"""Rows that the operators' tests build."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, copies string, row string"


def prose(n, seed=0, size=5000):
    """Made-up words in random order."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(size)]
    return " ".join(rng.choice(words) for _ in range(n))


def table(spark, texts, langs=None, sources=None):
    """A documents table with these texts, ids from 0, and extra columns whose
    names the operators use themselves."""
    rows = [(i, t, (langs or ["en"] * len(texts))[i], (sources or ["s"] * len(texts))[i],
             None if t is None else len(t), "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


#: Null, empty, blank, repeated, one-word, non-ASCII and very long texts.
ODD = [None, "", " \n\t ", "same text here", "same text here", "word", "ß É 漢字 😀 İ́\x1c\x85", "a" * 300_000, prose(60_000, 3), None]
