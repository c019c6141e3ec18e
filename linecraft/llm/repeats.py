"""Removing passages that repeat across documents.

Texts are cut into units, and each unit's normalised words are hashed.  Digests
are grouped over the whole corpus; the document with the smallest id keeps its
first copy of a unit, and all other copies go.  Positions stay those of the
original text.

Each whole line is a unit, and so are its parts: lines are also cut at words
whose hash is the smallest among their neighbours.  These places depend on the
words around them alone, so a passage is cut alike wherever it stands, also in
the middle of a long line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.llm.words import PLAIN, combine, hashed_words, mix
from linecraft.session import new_run_dir, ship_package, stored

#: A word starts a unit if no word this near has a smaller hash.
NEIGHBOURS = 4


def units(text: str | None) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """The parts of lines and the whole lines: digest, start, end (code points,
    end exclusive), number of words and place of the first word of each, from the
    start of its first word to the end of its last."""
    data = (text or "").encode("utf-8", "surrogatepass")
    starts, ends, words = hashed_words(data.translate(PLAIN))
    n = len(words)
    if not n:
        return ((words, starts, ends, starts, starts),) * 2
    codes = np.frombuffer(data, np.uint8)
    lines = np.searchsorted(np.flatnonzero(codes == 10), starts)
    # Two words together, as single words repeat too often to mark a place.
    mark = mix(words + np.append(words[1:], np.uint64(0)) * np.uint64(3))
    around = np.pad(mark, NEIGHBOURS, constant_values=np.iinfo(np.uint64).max)
    least = np.lib.stride_tricks.sliding_window_view(around, 2 * NEIGHBOURS + 1).min(axis=1)
    new_line = np.append(True, lines[1:] != lines[:-1])
    if len(text) != len(data):
        points = np.append(0, np.cumsum((codes & 0xC0) != 0x80))
        starts, ends = points[starts], points[ends]

    def spans(new: np.ndarray) -> tuple[np.ndarray, ...]:
        first = np.flatnonzero(new)
        last = np.append(first[1:], n)
        return combine(words, first, last), starts[first], ends[last - 1], last - first, first

    whole = spans(new_line)
    # A line is a copy of lines only, not of parts with the same words.
    return spans((mark == least) | new_line), (mix(whole[0] + np.uint64(1)), *whole[1:])


def repeated_passages(docs: DataFrame, least_words: int = 10) -> DataFrame:
    """The passages of ``docs`` (``doc_id``, ``text``) that repeat an earlier
    one: ``doc_id``, ``start``, ``end`` (code points of the original text, end
    exclusive), ``words`` and ``kept_doc_id``, the document that keeps the copy
    (the smallest of them, if neighbouring units have several).

    Case and ASCII punctuation do not count.  Whole lines are reported whatever
    their length.  Repeated parts of lines are if they and their neighbours have
    ``least_words`` words or more, as shorter word runs occur by chance.
    Neighbouring repeats form one passage.  Texts without repeats, null and empty ones have no
    rows.  Rows that repeat a ``doc_id`` count as one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", kind), T.StructField("digest", T.LongType()), T.StructField("line", T.BooleanType()),
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("words", T.LongType()),
        T.StructField("place", T.LongType()), T.StructField("again", T.BooleanType())])

    def cut(batches):
        for batch in batches:
            ids, rows, size = [], [], 0
            for i, text in enumerate(batch.column("text")):
                for line, (digest, *span) in enumerate(units(text.as_py())):
                    again = np.ones(len(digest), bool)
                    again[np.unique(digest, return_index=True)[1]] = False
                    ids.append(np.full(len(digest), i))
                    rows.append((digest.view(np.int64), np.full(len(digest), bool(line)), *span, again))
                    size += len(digest)
                if size > 100_000 or i == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(np.concatenate(ids))),
                         *(pa.array(np.concatenate(c)) for c in zip(*rows))], schema.names)
                    ids, rows, size = [], [], 0

    path = new_run_dir(spark, "units")
    docs.select("doc_id", "text").mapInArrow(cut, schema).write.parquet(path)
    found = spark.read.parquet(path)
    repeated = (found.groupBy("digest").agg(F.min("doc_id").alias("kept_doc_id"), F.count(F.lit(1)).alias("n"))
                .filter("n > 1").drop("n"))
    extra = stored(found.join(repeated, "digest").filter("again or doc_id != kept_doc_id")
                   .select("doc_id", "line", "place", "start", "end", "words", "kept_doc_id"), "repeats")
    parts = _joined(extra.filter("not line").drop("line")).filter(F.col("words") >= least_words)
    return _joined(parts.unionByName(extra.filter("line").drop("line"))).drop("place")


def _joined(spans: DataFrame) -> DataFrame:
    """``spans`` with those that touch or overlap made one."""
    in_text = Window.partitionBy("doc_id").orderBy("place", "start")
    until = F.col("place") + F.col("words")
    before = F.max(until).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("apart", F.coalesce(F.col("place") > before, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "run")
            .agg(F.min("place").alias("place"), F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max(until) - F.min("place")).alias("words"), F.min("kept_doc_id").alias("kept_doc_id"))
            .drop("run"))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut out of ``text``; all other columns
    and rows stay as they are."""
    spans = (passages.groupBy(F.col("doc_id").alias("cut_id"))
             .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("cut_spans")))
    joined = docs.join(spans, docs["doc_id"] == spans["cut_id"], "left")
    text, cut = docs["text"], spans["cut_spans"]
    # What stays lies between the end of one span and the start of the next.
    froms = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(cut, lambda s: s["end"]))
    upto = F.concat(F.transform(cut, lambda s: s["start"]), F.array(F.char_length(text).cast("bigint")))
    stays = F.zip_with(froms, upto, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int")))
    return joined.select(*[F.when(cut.isNull(), text).otherwise(F.array_join(stays, "")).alias(c) if c == "text" else docs[c]
                           for c in docs.columns])
