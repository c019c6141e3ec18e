"""Grouping spelling variants by asymmetric q-chunks.

Two words are near if one inserted, deleted or replaced letter makes them equal.
To find such pairs, one word (the shorter, if they differ in length) is cut into two
disjoint chunks, and the other gives the grams of the chunks' length at its
positions, of which only those that can meet a chunk are written down.  One edit
leaves a chunk whole and moves it by one place at most, so near words share one.

A common beginning or ending is a chunk of very many words.  The one edit lies in
the other half then, in some piece of two letters, and all other letters are the
same.  So the join is on the chunk and the letters around the piece.  Words that
share both differ in two or three letters, which bounds their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.llm.words import hashed_words
from linecraft.session import ship_package, stored

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Letters that an edit is placed among.
PIECE = 2
#: Bytes of text whose words are counted at once.
POOL = 1 << 20


def letters_only(data: bytes) -> bytes:
    """UTF-8 text with A-Z in lower case and a space for every byte that is not
    part of a letter A-Z or of a character from U+00C0 to U+00FF."""
    codes = np.frombuffer(data.translate(_LOWER), np.uint8)
    lead = codes == 0xC3
    inside = (codes >= 97) & (codes <= 122) | lead
    inside[1:] |= lead[:-1]
    return np.where(inside, codes, np.uint8(32)).tobytes()


def pools(batches, size: int = POOL):
    """The rows of Arrow batches in groups of about ``size`` bytes of text:
    lists of their ids and of their UTF-8 texts (empty for null)."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
            held += len(texts[-1])
            if held >= size:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def word_counts(docs: DataFrame, least_letters: int = 6) -> DataFrame:
    """``word`` and ``n`` for the runs of letters (A-Z in lower case, and U+00C0
    to U+00FF as they are) in ``text`` that have ``least_letters`` or more."""
    ship_package(docs.sparkSession)

    def count(batches):
        for _, texts in pools(batches):
            data = letters_only(b" ".join(texts))
            starts, ends, hashes = hashed_words(data)
            leads = np.append(0, np.cumsum(np.frombuffer(data, np.uint8) == 0xC3))
            kept = ends - starts - (leads[ends] - leads[starts]) >= least_letters
            _, first, n = np.unique(hashes[kept], return_index=True, return_counts=True)
            words = [data[s:e].decode() for s, e in zip(starts[kept][first].tolist(), ends[kept][first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n)], ["word", "n"])

    return (docs.select(F.lit(None).cast("bigint").alias("id"), "text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _keys(words: DataFrame, extra: int) -> DataFrame:
    """A row with a join key for each piece in which a word can differ from one
    that is ``extra`` letters shorter."""
    word, size, at = F.col("word"), F.char_length("word") - extra, F.col("at")
    # The first chunk ends where a piece does.
    cut = PIECE * F.floor((size + PIECE) / (2 * PIECE)).cast("int")
    part = lambda start, end: F.substring(word, start + 1, F.greatest(end - start, F.lit(0)))
    in_first = at < cut
    chunk = F.when(in_first, part(cut + extra, size + extra)).otherwise(part(F.lit(0), cut))
    before = F.when(in_first, part(F.lit(0), at)).otherwise(part(cut, at))
    after = F.when(in_first, part(at + PIECE + extra, cut + extra)).otherwise(part(at + PIECE + extra, size + extra))
    return (words.filter(size > 0).withColumn("at", F.explode(F.sequence(F.lit(0), size - 1, F.lit(PIECE))))
            .select("word", "n", F.xxhash64(size, at, chunk, before, after).alias("key")))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that differ by exactly one letter,
    in both directions: ``word``, ``near`` and ``near_n``."""
    chunks, grams = _keys(words, 0), _keys(words, 0).unionByName(_keys(words, 1))
    x, y = chunks.alias("x"), grams.alias("y")
    once = (F.char_length("y.word") > F.char_length("x.word")) | (F.col("x.word") < F.col("y.word"))
    pairs = (x.join(y, (F.col("x.key") == F.col("y.key")) & once & (F.levenshtein("x.word", "y.word", 1) == 1))
             .select(F.col("x.word").alias("a"), F.col("x.n").alias("a_n"), F.col("y.word").alias("b"), F.col("y.n").alias("b_n"))
             .distinct())
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of ``docs`` (``text``) with the spelling that each is a variant
    of: ``word``, ``n`` (occurrences), ``n_near`` (number of near words), ``form``
    (the near word with most occurrences, if it has ``ratio`` times those of the
    word; null otherwise), ``form_n`` and ``root`` (the last word that forms lead to).

    Words are runs of the letters A-Z, in lower case, and of the characters U+00C0
    to U+00FF as they are.  Those with fewer than ``least_letters`` letters or
    ``least_count`` occurrences are left out.  Ties go to the first word in
    code-point order.  Null texts have no words; repeated rows count each.
    """
    words = stored(word_counts(docs, least_letters).filter(F.col("n") >= least_count), "words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                                 F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form = lambda value: F.when(-F.col("best.less") >= ratio * F.col("n"), value)
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        form(F.col("best.near")).alias("form"), form(-F.col("best.less")).alias("form_n")), "forms")
    return found.join(_roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(found: DataFrame) -> DataFrame:
    """``word`` and ``root`` of the words that have a form.  Each round doubles
    the steps taken; occurrences grow with every step, so the way ends."""
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")
