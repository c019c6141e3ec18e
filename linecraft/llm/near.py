"""Near-duplicate documents by Order MinHash.

A document's shingles of five words are numbered by occurrence.  Each of a
number of hash functions picks its smallest shingles, and these, in the order
in which they stand in the text, make one entry of the document's sketch.
Unlike a plain MinHash, an entry changes when text is moved or repeated, so
equal entries are a sign of a small edit distance.

Documents that share an entry are compared with two of them, the leaders, by an
alignment of their shingles inside a band around the diagonal.  That connects most
groups at once.  Then all pairs that share an entry and are still in different classes
are compared too.  Where many documents share an entry, such as one from a common
passage, only pairs with enough words and shingles in common to be close are aligned.
Copies of a text are represented by one of them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.llm.words import PLAIN, mix, occurrence_numbered, shingles, word_hashes
from linecraft.operators.components import connected_components
from linecraft.session import new_run_dir, ship_package, stored

#: Words in a shingle.
SHINGLE = 5
#: Entries of a sketch, and shingles that make an entry.
ENTRIES, PICKED = 40, 2
#: Documents of an entry that a join pairs; if there are more, they are compared in groups.
FEW = 12
#: Documents and words in such a group, on average at most.
GROUP, GROUP_WORDS = 1000, 1 << 20
#: Shingles hashed at once, which bounds memory for long texts.
BLOCK = 1 << 15

_SEEDS = mix(np.arange(1, ENTRIES + 1, dtype=np.uint64)) | np.uint64(1)


def order_sketch(words: np.ndarray) -> np.ndarray:
    """The sketch of a text, given as word hashes; none if it has no words."""
    numbered = occurrence_numbered(shingles(words, SHINGLE))
    if not len(numbered):
        return numbered
    picked = np.concatenate([at + _smallest(numbered[None, at:at + BLOCK] * _SEEDS[:, None])
                             for at in range(0, len(numbered), BLOCK)], axis=1)
    if picked.shape[1] > PICKED:
        picked = np.take_along_axis(picked, _smallest(numbered[picked] * _SEEDS[:, None]), axis=1)
    entry = _SEEDS.copy()
    for place in np.sort(picked, axis=1).T:
        entry = mix(entry * np.uint64(31) + numbered[place])
    return entry


def _smallest(values: np.ndarray) -> np.ndarray:
    """Per row, the columns of its smallest values, which are overwritten."""
    row, found = np.arange(len(values)), []
    for _ in range(min(PICKED, values.shape[1])):
        found.append(values.argmin(axis=1))
        values[row, found[-1]] = np.iinfo(np.uint64).max
    return np.stack(found, axis=1)


def aligned_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """The share of the longer text's words that an alignment of both texts
    covers with equal shingles.

    Texts that reach ``least`` have their equal shingles no further from the
    diagonal than the words that may differ, so only that band is aligned.
    """
    longest, shortest = max(len(a), len(b)), min(len(a), len(b))
    if shortest < least * longest or not shortest:
        return 0.0
    # No alignment covers more words than both texts have.
    if np.minimum(*(np.bincount(w & np.uint64(255), minlength=256) for w in (a, b))).sum() < least * longest:
        return 0.0
    size = min(SHINGLE, shortest)
    x, y = (occurrence_numbered(shingles(w, size)) for w in (a, b))
    _, at_x, at_y = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    band = np.abs(at_x - at_y) <= (1 - least) * longest + 1
    order = np.argsort(at_x[band])
    at_x, at_y = at_x[band][order], at_y[band][order]
    if not len(at_x):
        return 0.0
    if (np.diff(at_y) > 0).all():
        return covered_words(at_x, size) / longest
    # Nor does it cover more than all equal shingles do.
    if covered_words(at_x, size) < least * longest:
        return 0.0
    return covered_words(at_x[_longest_increasing(at_y.tolist())], size) / longest


def covered_words(places: np.ndarray, size: int) -> int:
    """Words in shingles of ``size`` words that start at these places, given in order."""
    return int(size + np.minimum(places[1:] - places[:-1], size).sum()) if len(places) else 0


def _longest_increasing(values: list[int]) -> list[int]:
    """Places of a longest increasing subsequence."""
    ends, places, before = [], [], []
    for i, v in enumerate(values):
        n = bisect_left(ends, v)
        before.append(places[n - 1] if n else -1)
        ends[n:n + 1], places[n:n + 1] = [v], [i]
    chain, i = [], places[-1]
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs`` (``doc_id``,
    ``text``): documents that links of at least ``similarity`` connect share a
    class, named by its smallest ``doc_id``.

    Candidates for links are found by the similarity of their sets of shingles.
    From 0.8 on, hardly any pair is missed.  Edits scattered over a text change many
    shingles: with one word in seven replaced, the similarity is about 0.17 and about
    a third of such pairs are never compared, though their texts align well.

    Case and ASCII punctuation do not count.  All texts without words, null ones
    included, are copies of each other.  Rows are told apart even if they share a
    ``doc_id`` or have none, so classes can have the same name then; a class whose
    rows all lack a ``doc_id`` has a null name.  An empty table gives no rows.
    """
    keyed = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return _classes(keyed, similarity).select("doc_id", "class_id")


def _classes(keyed: DataFrame, similarity: float) -> DataFrame:
    """``row``, ``doc_id``, ``class_id`` and ``kept`` (the row that stands for the
    class) of every row of ``keyed`` (``row``, a unique number, ``doc_id``, ``text``)."""
    spark = keyed.sparkSession
    ship_package(spark)
    run = new_run_dir(spark, "near")
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("doc_id", keyed.schema["doc_id"].dataType),
                           T.StructField("copy_key", T.BinaryType()), T.StructField("sketch", T.ArrayType(T.LongType())),
                           T.StructField("words", T.BinaryType())])

    def sketch(batches):
        for batch in batches:
            keys, sketches, short = [], [], []
            for words in word_hashes((t.as_py() for t in batch.column("text")), PLAIN):
                keys.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest())
                sketches.append(order_sketch(words).view(np.int64))
                # A byte per word is enough to align texts: five in a row are a hash of 40 bits.
                short.append((words >> np.uint64(56)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(keys, pa.binary()),
                                              pa.array(sketches, pa.list_(pa.int64())), pa.array(short, pa.binary())], schema.names)

    keyed.select("row", "doc_id", "text").mapInArrow(sketch, schema).write.parquet(f"{run}/sketches")
    sketched = spark.read.parquet(f"{run}/sketches")
    copies = sketched.groupBy("copy_key").agg(F.min("row").alias("first"))
    firsts = (sketched.join(copies.select(F.col("first").alias("row")), "row", "left_semi")
              .select("row", F.octet_length("words").alias("size"), F.explode("sketch").alias("entry")))
    # The same documents lead wherever they can, so that few pairs are compared twice.
    # What the shortest one has besides a common passage keeps the fewest others away.
    by_size = F.shiftleft(F.col("size").cast("bigint"), 32) + F.pmod(F.xxhash64("row"), F.lit(1 << 32))
    leaders = (firsts.groupBy("entry").agg(F.min("row").alias("leader"), F.min_by("row", by_size).alias("shortest"),
                                           F.count(F.lit(1)).alias("holders"))
               .filter("holders > 1"))
    firsts.join(leaders, "entry").write.parquet(f"{run}/shared")
    shared = spark.read.parquet(f"{run}/shared")
    (shared.select(F.explode(F.array("leader", "shortest")).alias("other"), "row").filter("row != other")
     .select(F.least("row", "other").alias("a"), F.greatest("row", "other").alias("b"))
     .distinct().write.parquet(f"{run}/pairs"))
    pairs = spark.read.parquet(f"{run}/pairs")
    # Copies hang on their first document by links that need no check.
    same = sketched.join(copies, "copy_key").select(F.col("row").alias("a"), F.col("first").alias("b"))
    classes = stored(connected_components(same.unionByName(_linked(
        pairs.withColumns({"a_class": F.col("a"), "b_class": F.col("b")}), sketched, similarity))), "classes")
    classes = _connected_further(shared, classes, pairs, sketched, similarity)
    members = classes.withColumnRenamed("node", "row").join(sketched.select("row", "doc_id"), "row")
    by_id = F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", "row")
    names = members.groupBy("component").agg(F.min(by_id).alias("least"))
    return members.join(names, "component").select(
        "row", "doc_id", F.col("least.doc_id").alias("class_id"), F.col("least.row").alias("kept"))


def _connected_further(shared: DataFrame, classes: DataFrame, compared: DataFrame, sketched: DataFrame,
                       similarity: float) -> DataFrame:
    """``classes`` (``node``, ``component``) with those made one that links between
    documents of the same entry connect.  Pairs of few documents that are among the
    ``compared`` ones are left out."""
    held = stored(shared.join(classes.withColumnRenamed("node", "row"), "row"), "held")
    apart = (held.groupBy("entry").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.sum("size").alias("total"))
             .filter("least != most").select("entry", "total"))
    held = stored(held.join(apart, "entry"), "apart")
    x, y = (held.filter(F.col("holders") <= FEW).alias(name) for name in "xy")
    near = F.least("x.size", "y.size") >= similarity * F.greatest("x.size", "y.size")
    found = (x.join(y, (F.col("x.entry") == F.col("y.entry")) & (F.col("x.component") < F.col("y.component")) & near)
             .select(F.col("x.row").alias("a"), F.col("y.row").alias("b"), F.col("x.component").alias("a_class"),
                     F.col("y.component").alias("b_class")))
    either = compared.unionByName(compared.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = _linked(stored(found.distinct().join(either, ["a", "b"], "left_anti"), "pairs"), sketched, similarity)
    links = links.unionByName(_linked_among_many(held, sketched, similarity))
    return stored(connected_components(
        classes.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links)), "classes")


class _Merged(dict):
    """Classes that a task has connected: each leads to another one, the last of which stands for all."""

    def top(self, node: int) -> int:
        while node in self:
            self[node] = node = self.get(self[node], self[node])
        return node


def _linked_among_many(held: DataFrame, sketched: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) that connect all classes which the pairs of rows with the
    same entry connect, for entries that more than ``FEW`` rows of ``held`` have.

    The holders of an entry are dealt into groups, and each two groups are compared in
    one piece of work, to which their texts go once and not with every pair.
    """
    def compare(batches):
        merged = _Merged()
        for batch in batches:
            for entry, one_group, members in zip(*(batch.column(c) for c in ("entry", "one_group", "members"))):
                found = list(_links_between(members.values, entry.as_py(), one_group.as_py(), similarity, merged))
                yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    texts = (held.groupBy("row").agg(F.collect_set("entry").alias("entries"), F.max("holders").alias("most"))
             .filter(F.col("most") > FEW).join(sketched.select("row", "words"), "row").select("row", "entries", "words"))
    n_groups = F.ceil(F.greatest(F.col("holders") / GROUP, F.col("total") / GROUP_WORDS))
    # A group takes much time for its size, so small partitions must not be put together.
    tasks = int(held.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (held.filter(F.col("holders") > FEW).select("entry", "row", "component", n_groups.alias("groups")).join(texts, "row")
            .withColumn("group", F.pmod(F.xxhash64("row"), "groups"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)))
            .withColumns({"x": F.least("group", "other"), "y": F.greatest("group", "other")})
            .repartition(tasks, "entry", "x", "y").groupBy("entry", "x", "y")
            .agg(F.collect_list(F.struct("component", "row", "group", "entries", "words")).alias("members"))
            .select("entry", (F.col("x") == F.col("y")).alias("one_group"), "members")
            .mapInArrow(compare, "a bigint, b bigint"))


def _links_between(members: pa.StructArray, entry: int, one_group: bool, similarity: float, merged: _Merged):
    """Pairs of rows of ``members``, holders of an ``entry``, whose texts align well enough
    and whose classes were not ``merged`` before.

    A pair with several entries in common is compared for the least of them.  Three counts
    that cannot miss a link come before the alignment: that of equal words, that of equal
    shingles, as each covers no more than its own words, and that of the words which all
    equal shingles cover together.
    """
    component, row, group = (members.field(c).to_numpy() for c in ("component", "row", "group"))
    words = [np.frombuffer(w, np.uint8) for w in members.field("words").to_pylist()]
    size, numbers = np.array([len(w) for w in words]), None
    counts = np.stack([np.bincount(w, minlength=256) for w in words]).astype(np.int32)
    holder, lesser, starts = _lesser_entries(members.field("entries"), entry)
    held = np.zeros(lesser.max(initial=-1) + 1, bool)
    for i in range(len(row) - 1):
        shorter, least = np.minimum(size[i], size[i + 1:]), similarity * np.maximum(size[i], size[i + 1:])
        fit = (component[i + 1:] != component[i]) & (shorter >= least)
        if not one_group:
            fit &= group[i + 1:] != group[i]
        own_entries, later = lesser[starts[i]:starts[i + 1]], slice(starts[i + 1], None)
        held[own_entries] = True
        fit[holder[later][held[lesser[later]]] - i - 1] = False
        held[own_entries] = False
        at = np.flatnonzero(fit)
        at = at[np.minimum(counts[i], counts[i + 1:][at]).sum(axis=1) >= least[at]]
        if not len(at):
            continue
        if numbers is None:
            own = [occurrence_numbered(shingles(w.astype(np.uint64), SHINGLE)) for w in words]
            different, numbers = np.unique(np.concatenate(own), return_inverse=True)
            numbers, there = np.split(numbers, np.cumsum([len(o) for o in own])[:-1]), np.zeros(len(different), bool)
        there[numbers[i]] = True
        for j, needed in zip((i + 1 + at).tolist(), least[at].tolist()):
            a, b = merged.top(int(component[i])), merged.top(int(component[j]))
            if a == b:
                continue
            # Texts shorter than a shingle are compared by shorter ones.
            if min(size[i], size[j]) >= SHINGLE:
                equal = there[numbers[j]]
                if SHINGLE * np.count_nonzero(equal) < needed or covered_words(np.flatnonzero(equal), SHINGLE) < needed:
                    continue
            if aligned_share(words[j].astype(np.uint64), words[i].astype(np.uint64), similarity) >= similarity:
                merged[a] = b
                yield int(row[i]), int(row[j])
        there[numbers[i]] = False


def _lesser_entries(entries: pa.ListArray, entry: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries below ``entry`` that several lists have, as numbers from 0: the list and
    the number of each, by list, and where each list starts."""
    holder, found = np.repeat(np.arange(len(entries)), entries.value_lengths().to_numpy()), entries.flatten().to_numpy()
    holder, found = holder[found < entry], found[found < entry]
    _, number, times = np.unique(found, return_inverse=True, return_counts=True)
    several = times[number] > 1
    holder, number = holder[several], number[several]
    return holder, number, np.searchsorted(holder, np.arange(len(entries) + 1))


def _linked(pairs: DataFrame, sketched: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) between rows whose texts align well enough, as many as it
    takes to connect all classes that the ``pairs`` (``a``, ``b``, ``a_class``,
    ``b_class``) connect.  Pairs of classes that a task has connected already are not
    aligned there."""
    def verify(batches):
        merged = _Merged()
        for batch in batches:
            close = []
            for a, b, *pair in zip(*(batch.column(c) for c in ("a_class", "b_class", "a_words", "b_words"))):
                a, b = merged.top(a.as_py()), merged.top(b.as_py())
                close.append(a != b and aligned_share(*(np.frombuffer(w.as_py(), np.uint8).astype(np.uint64) for w in pair),
                                                      similarity) >= similarity)
                if close[-1]:
                    merged[a] = b
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return (pairs.join(sketched.select(F.col("row").alias("b"), F.col("words").alias("b_words")), "b")
            .join(sketched.select(F.col("row").alias("a"), F.col("words").alias("a_words")), "a")
            .select("a", "b", "a_class", "b_class", "a_words", "b_words").mapInArrow(verify, "a bigint, b bigint"))


def one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that stay when exactly one row of each class of near
    duplicates is kept, one with the smallest ``doc_id``; rows without a
    ``doc_id`` come last."""
    # Stored, as the numbers must stay with their rows.
    keyed = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "keyed")
    classes = _classes(keyed.select("row", "doc.doc_id", "doc.text"), similarity)
    return keyed.join(classes.filter("row = kept").select("row"), "row", "left_semi").select("doc.*")
