"""Language model scores from a log-frequency Bloom filter.

The filter holds the counts of word pairs.  A count is rounded down to a power of
two, and there is one entry for each power up to it: probing for the powers in turn
until one is missing gives the count back.  A text's probability mixes those of its
pairs with those of its single words, whose counts are exact.

The filter grows with the corpus.  Frequent pairs of common words make up most
lookups, and their number is bounded, whatever the corpus: their part goes to every
task.  All other pairs lie in a stored table of segments, each a small filter of its
own with the exact counts of its rarer words, and texts meet them by a shuffle on
the segment.  Where a pair lies does not change its count, so the two bounds below
decide only how much is shuffled.

Many texts are looked up together: what they ask of a segment is one row of packed
numbers, and so is the answer.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.llm.words import SPACES, mix, word_hashes
from linecraft.session import new_run_dir, ship_package

#: A word is common, and a pair frequent, if it makes up one in so many words.
COMMON = 1 << 20
FREQUENT = 1 << 22
#: Training words per segment.
SEGMENT = 1 << 18
#: Words that are counted, or looked up, together.
CHUNK = 1 << 20
PROBES = 4
BITS_PER_ENTRY = 12
#: Added to each single word's count, as in the plain unigram score.
ADDED = 0.1
#: Occurrences of a word from which its pairs weigh more than single words.
PRIOR = 1000.0

#: Stands for the end of a text, which is counted as a word.
END = mix(np.array([1], np.uint64))[0]


def with_end(words: np.ndarray) -> np.ndarray:
    return np.append(words, END)


def pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash for each word together with the one before it; the end of a text
    stands before its first word."""
    return mix(np.append(END, tokens[:-1]) * np.uint64(5) + tokens)


def _places(grams: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bits, one row per probe, of n-grams at a level."""
    entry = mix(grams + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    step = (entry >> np.uint64(32)) | np.uint64(1)
    return ((entry + np.arange(PROBES, dtype=np.uint64)[:, None] * step) % np.uint64(size)).astype(np.int64)


def make_filter(grams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A filter of distinct n-grams with counts of 2 ** level and more."""
    flags = np.zeros(8 * (int((levels + 1).sum()) * BITS_PER_ENTRY // 8 + 1), bool)
    for level in range(int(levels.max(initial=-1)) + 1):
        flags[_places(grams[levels >= level], level, len(flags))] = True
    return np.packbits(flags, bitorder="little")


def powers_in(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """For each n-gram how many powers of two in a row a filter has of it."""
    if len(grams) > 1 << 17:  # The probes of all at once would take much memory.
        return np.concatenate([powers_in(bits, grams[at:at + (1 << 17)]) for at in range(0, len(grams), 1 << 17)])
    found, there, level = np.zeros(len(grams), np.uint8), np.arange(len(grams)), 0
    while len(there):
        at = _places(grams[there], level, 8 * len(bits))
        there = there[(bits[at >> 3] >> (at & 7) & 1).all(axis=0)]
        level += 1
        found[there] = level
    return found


def count_of(powers: np.ndarray) -> np.ndarray:
    """The count that stands for so many powers: the middle of the range that was
    rounded down to the last one, and 0 for none."""
    return np.where(powers > 0, 2.0 ** (powers - 1.0) * np.where(powers > 1, 2 ** 0.5, 1), 0)


def shortened(grams: np.ndarray) -> np.ndarray:
    """N-grams as the segments' filters know them.  Equal ones among the 48-bit
    hashes of a segment are far fewer than what its filter wrongly holds."""
    return grams & ~np.uint64(0xFFFF)


def estimate(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Counts of n-grams as a filter has them, 0 if it has none."""
    return count_of(powers_in(bits, grams))


def look_up(words: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Counts of the wanted words by a sorted list, 0 for those not in it."""
    if not len(words):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
    return np.where(words[at] == wanted, counts[at], 0)


@dataclass(frozen=True)
class NgramModel:
    tokens: int
    types: int
    common: np.ndarray
    """Hashes of the common words, sorted, and their counts."""
    common_counts: np.ndarray
    frequent: np.ndarray
    """Filter of the frequent pairs that end in a common word."""
    shift: int
    """A segment's number is the top of a 64-bit hash, moved down by this."""
    segments: DataFrame | None
    """``segment``, its filter ``bits``, and its rarer ``words`` with ``counts``."""

    def single(self, n: np.ndarray) -> np.ndarray:
        return (n + ADDED) / (self.tokens + ADDED * (self.types + 1))

    def log_probability(self, n: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Each word's part in its text's log10 probability, from its count and its
        pair's.  The count of the word before belongs to that word's own part: every
        word of a text, the end included, also stands before one."""
        return np.log10(pair + PRIOR * self.single(n)) - np.log10(n + PRIOR)


def pack(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then their second bytes and so on, which
    compress better than number by number."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpack(values: list[bytes], kind: type) -> np.ndarray:
    """The numbers of packed values one after the other."""
    size = np.dtype(kind).itemsize
    columns = [np.frombuffer(v, np.uint8).reshape(size, -1) for v in values]
    return np.ascontiguousarray(np.concatenate(columns, axis=1).T).view(kind).ravel()


def _by_segment(shift: int, word: np.ndarray, pair: np.ndarray, n: np.ndarray, *others: np.ndarray) -> list[pa.Array]:
    """The numbers of the segments where words and pairs lie, and for each segment
    its part of every column, packed, in the order of ``n``, which takes little
    space then.

    ``word`` is 0 for common words.  Pairs lie by their last word if it is a rarer
    one, else by themselves, so that neither a rare word's pairs nor a common one's
    are many in a segment.
    """
    segment = (np.where(word > 0, word, pair) >> np.uint64(shift)).astype(np.int64)
    order = np.lexsort((n, segment))
    segment = segment[order]
    starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1])[:len(segment)])
    limits = [*starts, len(segment)]
    columns = [c[order] for c in (word, pair, n, *others)]
    return [pa.array(segment[starts]), *[pa.array([pack(c[a:b]) for a, b in zip(limits, limits[1:])], pa.binary()) for c in columns]]


def _tokens(texts: pa.Array, size: int):
    """The words and ends of texts in a row, ``size`` or a little more at a time:
    number of the first text, the length of each, and all their words."""
    first, waiting, held = 0, [], 0
    for i, words in enumerate(word_hashes((t.as_py() for t in texts), SPACES)):
        waiting.append(with_end(words))
        held += len(waiting[-1])
        if held > size or i == len(texts) - 1:
            yield first, np.array([len(w) for w in waiting]), np.concatenate(waiting)
            first, waiting, held = i + 1, [], 0


def _word_counts(docs: DataFrame) -> DataFrame:
    def count(batches):
        for batch in batches:
            for _, _, tokens in _tokens(batch.column("text"), CHUNK):
                found, n = np.unique(tokens, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["token", "n"])

    return docs.select("text").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def train(docs: DataFrame) -> NgramModel:
    """Count the texts of ``docs``.  Letters A-Z are lower-cased and words end at
    ASCII white space.  A null text is an empty one, with its end alone."""
    spark = docs.sparkSession
    ship_package(spark)
    run = new_run_dir(spark, "ngrams")
    _word_counts(docs).write.parquet(f"{run}/words")
    counts = spark.read.parquet(f"{run}/words")
    types, tokens = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # At most COMMON words have at least this count.
    found = counts.filter(F.col("n") >= -(-tokens // COMMON)).toArrow()
    hashes, n = found.column("token").to_numpy().view(np.uint64), found.column("n").to_numpy()
    order = np.argsort(hashes)
    common, common_counts = hashes[order], n[order]
    least = max(1, -(-tokens // FREQUENT))
    shift = 64 - max(1, (tokens // SEGMENT).bit_length())

    def count(batches):
        for batch in batches:
            for _, _, words in _tokens(batch.column("text"), CHUNK):
                known, grams = look_up(common, common_counts, words) > 0, pairs(words)
                often, times = np.unique(grams[known], return_counts=True)
                rare = ~known
                yield pa.RecordBatch.from_arrays(_by_segment(
                    shift, np.append(np.zeros(len(often), np.uint64), words[rare]), np.append(often, grams[rare]),
                    np.append(times, np.ones(rare.sum(), np.int64))), ["segment", "words", "pairs", "n"])

    def build(batches):
        """One row per segment; the rows of a segment come together."""
        waiting, current = [], None
        for batch in batches:
            for segment, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if segment != current and waiting:
                    yield finished(current, waiting)
                    waiting = []
                current = segment
                waiting.append(row)
        if waiting:
            yield finished(current, waiting)

    def finished(segment, waiting):
        word, pair, n = (unpack(x, kind) for x, kind in zip(zip(*waiting), (np.uint64, np.uint64, np.int64)))
        rare = word > 0
        words, of = np.unique(word[rare], return_inverse=True)
        counts = np.bincount(of, n[rare], len(words)).astype(np.int64)
        grams, one, of = np.unique(pair, return_index=True, return_inverse=True)
        total = np.bincount(of, n, len(grams)).astype(np.int64)
        levels = np.frexp(total)[1] - 1
        often = (total >= least) & ~rare[one]
        short, one = np.unique(shortened(grams[~often]), return_inverse=True)
        highest = np.zeros(len(short), np.int64)
        np.maximum.at(highest, one, levels[~often])
        values = [make_filter(short, highest), words, counts, grams[often], levels[often].astype(np.uint8)]
        return pa.RecordBatch.from_arrays(
            [pa.array([segment], pa.int64()), *[pa.array([v.tobytes()], pa.binary()) for v in values]],
            ["segment", "bits", "words", "counts", "often", "levels"])

    (docs.select("text").mapInArrow(count, "segment bigint, words binary, pairs binary, n binary")
     .repartition("segment").sortWithinPartitions("segment")
     .mapInArrow(build, "segment bigint, bits binary, words binary, counts binary, often binary, levels binary")
     .write.parquet(f"{run}/segments"))
    segments = spark.read.parquet(f"{run}/segments")
    # At most FREQUENT pairs, nine bytes each.
    often = segments.filter(F.octet_length("often") > 0).select("often", "levels").toArrow()
    joined = lambda name, kind: np.frombuffer(b"".join(often.column(name).to_pylist()), kind)
    frequent = make_filter(joined("often", np.uint64), joined("levels", np.uint8).astype(np.int64))
    return NgramModel(tokens, types, common, common_counts, frequent, shift, segments.select("segment", "bits", "words", "counts"))


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id``, ``text``): ``n_tokens``,
    ``n_known`` (tokens that training has seen), ``base_score`` (log10
    probability by exact single-word counts) and ``score`` (with the pairs).

    A null text is an empty one.  Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    result = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           *T.StructType.fromDDL("n_tokens bigint, n_known bigint, base_score double, score double")])
    # A chunk of texts has a row of its own with ``docs``; its others are for words to look up,
    # each with the place of its text in the chunk.
    schema = T.StructType([*T.StructType.fromDDL("chunk bigint, segment bigint, words binary, pairs binary, n binary, places binary"),
                           T.StructField("docs", T.ArrayType(result))])
    answer = T.StructType([schema["chunk"], schema["docs"], *T.StructType.fromDDL("places binary, n binary, powers binary")])
    shift, light = model.shift, replace(model, segments=None)

    def asked(batches):
        """Scores as far as the frequent pairs go, and what is left to look up."""
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, lengths, words in _tokens(batch.column("text"), CHUNK):
                n, grams = look_up(light.common, light.common_counts, words), pairs(words)
                known, place = n > 0, np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)
                pair = np.zeros(len(words))
                pair[known] = estimate(light.frequent, grams[known])
                done = pair > 0
                texts = pa.StructArray.from_arrays([batch.column("doc_id").slice(first, len(lengths)), pa.array(lengths),
                                                    *sums(place[done], n[done], pair[done], len(lengths))], result.names)
                nothing = pa.nulls(1, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), pa.array([-1 - chunk]), *[nothing] * 4, pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)],
                    schema.names)
                left = ~done
                parts = _by_segment(shift, np.where(known, np.uint64(0), words)[left], shortened(grams[left]), n[left], place[left])
                rows = len(parts[0])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(rows, chunk)), *parts, pa.nulls(rows, pa.list_(texts.type))], schema.names)
                chunk += 1

    def sums(place, n, pair, texts):
        """Of each text: its known words, and the two scores."""
        known = n > 0
        return (pa.array(np.bincount(place[known], minlength=texts)),
                *[pa.array(np.bincount(place, part, texts).astype(float))
                  for part in (np.log10(light.single(n)), light.log_probability(n, pair))])

    def answered(batches):
        """Look words up in their segment, whose row comes before them."""
        current = None
        for batch in batches:
            own = batch.filter(batch.column("docs").is_valid())
            if len(own):
                yield pa.RecordBatch.from_arrays([own.column("chunk"), own.column("docs"), *[pa.nulls(len(own), pa.binary())] * 3], answer.names)
            batch = batch.filter(batch.column("docs").is_null())
            segment = batch.column("segment").to_numpy()
            limits = [0, *(np.flatnonzero(np.diff(segment)) + 1), len(segment)]
            for start, end in zip(limits, limits[1:]):
                if start < end and batch.column("bits")[start].is_valid:
                    current = segment[start]
                    bits, listed, counts = (np.frombuffer(batch.column(name)[start].as_py(), kind) for name, kind in
                                            (("bits", np.uint8), ("listed", np.uint64), ("counts", np.int64)))
                    start += 1
                if start < end:
                    asks = batch.slice(start, end - start)
                    word, grams, n = (unpack(asks.column(name).to_pylist(), kind) for name, kind in
                                      (("words", np.uint64), ("pairs", np.uint64), ("n", np.int64)))
                    powers = np.zeros(len(grams), np.uint8)
                    if segment[start] == current:
                        powers, n = powers_in(bits, grams), np.where(word > 0, look_up(listed, counts, word), n)
                    ends = np.cumsum([len(w) // 8 for w in asks.column("words").to_pylist()])[:-1]
                    yield pa.RecordBatch.from_arrays(
                        [asks.column("chunk"), pa.nulls(len(asks), own.column("docs").type), asks.column("places"),
                         *[pa.array([pack(part) for part in np.split(x, ends)], pa.binary()) for x in (n, powers)]], answer.names)

    def scored(batches):
        """Put the chunks together again; the rows of a chunk come together."""
        waiting, current = [], None
        for batch in batches:
            chunk = batch.column("chunk").to_numpy()
            limits = [0, *(np.flatnonzero(np.diff(chunk)) + 1), len(chunk)]
            for start, end in zip(limits, limits[1:]):
                if start < end:
                    if chunk[start] != current and waiting:
                        yield finished(waiting)
                        waiting = []
                    current = chunk[start]
                    waiting.append(batch.slice(start, end - start))
        if waiting:
            yield finished(waiting)

    def finished(waiting):
        rows = pa.Table.from_batches(waiting)
        own = rows.column("docs").is_valid()
        doc_id, n_tokens, *scores = rows.filter(own).column("docs").combine_chunks().flatten().flatten()
        rows = rows.filter(rows.column("docs").is_null())
        if len(rows):
            place, n, powers = (unpack(rows.column(name).to_pylist(), kind) for name, kind in
                                (("places", np.uint32), ("n", np.int64), ("powers", np.uint8)))
            more = sums(place, n, count_of(powers), len(doc_id))
            scores = [pa.array(a.to_numpy() + b.to_numpy()) for a, b in zip(scores, more)]
        return pa.RecordBatch.from_arrays([doc_id, n_tokens, *scores], result.names)

    segments = model.segments.withColumnRenamed("words", "listed")
    asks = docs.select("doc_id", "text").mapInArrow(asked, schema)
    return (asks.unionByName(segments, allowMissingColumns=True)
            .repartition("segment").sortWithinPartitions("segment", F.col("bits").isNull())
            .mapInArrow(answered, answer).repartition("chunk").sortWithinPartitions("chunk")
            .mapInArrow(scored, result))
