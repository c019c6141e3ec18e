"""Document fingerprints by Order MinHash, in Spark's own expressions.

A text's runs of three words are numbered by occurrence and hashed, and the
hash range is cut into equal bins.  From each bin, the two smallest hashes are
hashed together in the order in which they stand in the text.  These entries
make the fingerprint.  Moving or repeating text changes it, so the share of
equal entries follows the edit distance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecraft.session import new_run_dir

#: Words in a run.
RUN = 3
#: Bits of a number that hold a run's place in the text; the rest is its hash.
PLACE_BITS = 24
#: Two to this power are the bins.
BIN_BITS = 6
#: Document ids are worked on in blocks of this many.
BLOCK = 1 << 10

_PLACE = (1 << PLACE_BITS) - 1


def _numbers(hashed: Column, place: Column) -> Column:
    """A hash and a place in one number that sorts by the hash."""
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("bigint").bitwiseAND(F.lit(_PLACE)))


def _same(a: Column, b: Column) -> Column:
    return F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the fingerprint entries of the column ``text``
    (array<bigint>, empty for null and empty texts).

    Words end at spaces and line breaks.  Each step is a projection of its own,
    as the next one reads its array more than once.
    """
    step = f"{name}_step"
    words = F.split(F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit(" ")), " ")
    df = df.withColumn(step, F.when(F.length(text) > 0, words).otherwise(F.array().cast("array<string>")))
    run = lambda w, i: F.xxhash64(w, *[F.get(step, i + j) for j in range(1, RUN)])
    df = df.withColumn(step, F.sort_array(F.transform(step, lambda w, i: _numbers(run(w, i), i))))

    def numbered(x, i):
        # Equal hashes are neighbours now.  How many stand before this one is found
        # bit by bit, as all of them have the same hash.
        before = F.aggregate(F.array(*[F.lit(1 << b) for b in reversed(range(PLACE_BITS))]), F.lit(0),
                             lambda n, more: F.when((i >= n + more) & _same(F.get(step, i - n - more), x), n + more).otherwise(n))
        occurrence = F.when((i > 0) & _same(F.get(step, i - 1), x), before).otherwise(0)
        return _numbers(F.xxhash64(F.shiftright(x, PLACE_BITS), occurrence), x)

    df = df.withColumn(step, F.sort_array(F.transform(step, numbered)))
    in_bin = lambda x: F.shiftright(x, 64 - BIN_BITS)

    def entry(x, i):
        after = F.get(step, i + 1)
        second = F.when(in_bin(after) == in_bin(x), after)
        later = second.bitwiseAND(F.lit(_PLACE)) > x.bitwiseAND(F.lit(_PLACE))
        x_hash, second_hash = F.shiftright(x, PLACE_BITS), F.shiftright(second, PLACE_BITS)
        both = F.when(later, F.xxhash64(x_hash, second_hash)).otherwise(F.xxhash64(second_hash, x_hash))
        # An entry is its bin's number and 26 bits of the hash.
        value = F.shiftleft(in_bin(x) + (1 << BIN_BITS - 1), 26).bitwiseOR(F.shiftrightunsigned(both, 38))
        return F.when((i == 0) | (in_bin(F.get(step, i - 1)) != in_bin(x)), value)

    return df.withColumn(name, F.array_compact(F.transform(step, entry))).drop(step)


def written(entries: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits per entry."""
    return F.array_join(F.transform(entries, lambda e: F.lpad(F.hex(e), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """How much of two texts is alike, from 0 to 1: the estimated share of runs
    of words that they have in common.  Two texts without words are alike."""
    bins = lambda entries: F.transform(entries, lambda e: F.shiftright(e, 26))
    equal = F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))
    # An entry is equal if both of its runs are in both texts.
    common = F.sqrt(equal)
    return F.when(a == b, 1.0).otherwise(F.coalesce(2 * common / (1 + common), F.lit(0.0)))


def _before(keys: DataFrame, spread: int) -> DataFrame:
    """``key`` and ``before``, the next smaller key (null for the smallest), for
    distinct keys.  Keys are split into ranges until few enough are left for
    one window; ``spread`` is the distance of the largest from the smallest."""
    if spread <= 1 << 14:
        return keys.select("key", F.lag("key").over(Window.orderBy("key")).alias("before"))
    group = F.floor(F.col("key") / BLOCK).alias("group")
    ends = keys.groupBy(group).agg(F.max("key").alias("last"))
    earlier = _before(ends.select(F.col("group").alias("key")), spread // BLOCK + 1)
    last_before = (earlier.join(ends, F.col("before") == F.col("group")).select(F.col("key").alias("group"), "last"))
    inside = keys.select("key", group, F.lag("key").over(Window.partitionBy(group).orderBy("key")).alias("inside"))
    return inside.join(last_before, "group", "left").select("key", F.coalesce("inside", "last").alias("before"))


def with_next(docs: DataFrame, columns: list[str], prepare: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Add ``next_<column>`` to ``docs``: the values of the document with the
    next larger ``doc_id``, or after the last one, of the first.  ``prepare``
    may first add columns, which are then computed once per document.

    Documents are shuffled once, in blocks of neighbouring ids; the first
    document of a block is also sent to the block before.  Repeated ids follow
    each other, and rows with a null id have no next one.
    """
    block = F.floor(F.col("doc_id") / BLOCK)
    heads = docs.filter("doc_id is not null").groupBy(block.alias("key")).agg(F.min("doc_id").alias("head"))
    first, last = heads.agg(F.min("key"), F.max("key")).first()
    before = _before(heads.select("key"), (last or 0) - (first or 0))
    # Stored, so that Spark knows its size before it picks a way to join.
    path = new_run_dir(docs.sparkSession, "block-heads")
    heads.join(before, "key").select(F.col("head").alias("sent_id"), F.coalesce("before", F.lit(last)).alias("block")).write.parquet(path)
    sent = docs.sparkSession.read.parquet(path)
    here = docs.withColumn("block", block).withColumn("sent", F.lit(False))
    there = (docs.join(sent, F.col("doc_id") == F.col("sent_id")).withColumn("sent", F.lit(True))
             .select(*docs.columns, "block", "sent"))
    order = Window.partitionBy("block").orderBy("sent", "doc_id")
    return (prepare(here.unionByName(there)).select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .filter(~F.col("sent")).drop("block", "sent"))
