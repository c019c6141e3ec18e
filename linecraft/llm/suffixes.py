"""Removing repeated byte strings by suffix arrays.

Every string of ``length`` bytes that also starts earlier in the corpus is a
repeat, and each byte that a repeat covers goes.

To let equal strings meet in one task, each string is labelled by its *anchor*: of
the runs of ``ANCHOR`` bytes in it, the one with the smallest hash.  Neighbouring
strings mostly share theirs, so a text is cut into *blocks* of strings with one
anchor.  A block whose anchor stands nowhere else holds no repeats and goes no
further.  The others are grouped by anchor, and each task sorts the suffixes of its
blocks in two stages: those smaller than the suffix after them are sorted directly,
the rest are induced from these by scanning the buckets of first bytes.  Neighbours
in that order with a common prefix of ``length`` bytes are equal strings.

The anchors in a very common passage have too many blocks for one task.  Such a
group is dealt to several tasks, and the strings that are the first of their kind
there are grouped again by a longer anchor, until no group is too large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.llm.words import combine, mix, small_batches
from linecraft.session import new_run_dir, ship_package, stored

#: Bytes in an anchor.
ANCHOR = 32
#: Blocks of one anchor that a task sorts at once.
GROUP = 20_000
#: Bytes of text that are searched for anchors, or sorted, at once.
POOL = 1 << 20
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


# -- suffix sorting -------------------------------------------------------------------

def sorted_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the suffixes of ``text`` (bytes) that begin
    there, compared up to ``depth`` bytes or more."""
    n = len(text)
    # Where the run of equal bytes that a position is in ends; a suffix is smaller than the
    # next one if the byte after the run is larger.  The end of the text is smaller than all.
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    run_end = np.repeat(change, np.diff(np.append(-1, change)))
    after = np.append(text, 0)[run_end + 1].astype(np.int16)
    after[run_end == n - 1] = -1
    smaller = after > text
    # A larger suffix follows from the next one, up to the next smaller suffix.
    wanted = np.zeros(n, bool)
    wanted[starts] = True
    stop = np.minimum.accumulate(np.where(smaller, np.arange(n), n)[::-1])[::-1]
    needed = np.cumsum(wanted - np.bincount(np.minimum(stop[starts], n - 1) + 1, minlength=n + 1)[:n]) > 0
    # First stage: sort the smaller suffixes by their first bytes.
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    direct = np.flatnonzero(needed & smaller)
    prefixes = np.ndarray((n,), f"S{depth}", padded, strides=(1,))
    direct = direct[np.argsort(prefixes[direct], kind="stable")]
    # Second stage: scan the buckets of first bytes in order.  A needed suffix that is larger
    # than the next one, which the scan has just passed, joins its own bucket.
    buckets = np.split(direct, np.searchsorted(text[direct], np.arange(1, 256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    if needed[n - 1]:
        induced[text[n - 1]].append(np.array([n - 1]))
    for byte in range(256):
        # Larger suffixes come first in a bucket; those of runs of this byte by the run's length.
        fresh = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        waves = [fresh]
        while len(fresh):
            fresh = fresh[fresh > 0] - 1
            fresh = fresh[needed[fresh] & (text[fresh] == byte)]
            waves.append(fresh)
        bucket = np.concatenate([*waves, buckets[byte]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[needed[before] & (text[before] > byte)]
        by_byte = before[np.argsort(text[before], kind="stable")]
        parts = np.split(by_byte, np.flatnonzero(np.diff(text[by_byte])) + 1)
        for part in parts:
            if len(part):
                induced[text[part[0]]].append(part)
    order = np.concatenate(order)
    return order[wanted[order]]


def repeats(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of the ascending ``starts`` whether the ``length`` bytes of
    ``text`` from there are the same as from an earlier one of them."""
    order = sorted_suffixes(text, starts, length)
    prefixes = np.ndarray((len(text) - length + 1,), f"S{length}", text, strides=(1,))[order]
    new = np.append(True, prefixes[1:] != prefixes[:-1])
    first = np.minimum.reduceat(order, np.flatnonzero(new))
    again = np.ones(len(text), bool)
    again[first] = False
    return again[starts]


# -- blocks ---------------------------------------------------------------------------

def anchors(text: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes in ``text`` the hash and the place of
    its anchor of ``size`` bytes, the first one if it stands there twice."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for at in range(0, len(text) - length + 1, POOL):
        codes = text[at:at + POOL + length - 1]
        hashes = combine(_BYTES[codes], slice(0, len(codes) - size + 1), slice(size, None))
        low = np.uint64((1 << 21) - 1)
        least, width, span = hashes & ~low | np.arange(len(hashes), dtype=np.uint64), length - size + 1, 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        n = len(codes) - length + 1
        place = (np.minimum(least[:n], least[width - span:width - span + n]) & low).astype(np.int64)
        found.append((hashes[place], place + at))
    return tuple(np.concatenate(x) for x in zip(*found))


def blocks(text: np.ndarray, starts: np.ndarray, length: int, size: int) -> tuple[np.ndarray, ...]:
    """The ``starts`` of strings in runs that share an anchor: its hash, the first
    start, the number of starts and whether the anchor stands in the run twice."""
    keys, places = (x[starts] for x in anchors(text, length, size))
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (np.diff(starts) != 1))[:len(starts)])
    last = np.append(first[1:], len(starts))
    return keys[first].view(np.int64), starts[first], last - first, places[first] != places[last - 1]


def _shared(blocks: DataFrame) -> DataFrame:
    """The keys that several blocks have, or one that may repeat itself, with the
    number of their blocks."""
    counts = blocks.groupBy("key").agg(F.count(F.lit(1)).alias("holders"), F.max("again").alias("again"))
    return stored(counts.filter("holders > 1 or again").select("key", "holders"), "anchors")


def repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """The parts of ``docs`` (``doc``, ``doc_id``, ``text``) that strings of
    ``length`` bytes cover that also start earlier: ``doc``, ``start`` and ``end``
    (bytes of the UTF-8 text, end exclusive).  Parts of a text may overlap.

    Earlier is in a document with a smaller ``doc_id`` (null is the smallest), or
    before in the same one.  ``doc`` tells documents apart; rows that repeat it are
    one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    run = new_run_dir(spark, "suffixes")

    def cut(batches):
        for batch in small_batches(batches):
            texts = [(t.as_py() or "").encode("utf-8", "surrogatepass") for t in batch.column("text")]
            sizes = np.array([len(t) for t in texts])
            ends = np.cumsum(sizes)
            text = np.frombuffer(b"".join(texts), np.uint8)
            inside = np.arange(len(text)) + length <= np.repeat(ends, sizes)
            key, start, n, again = blocks(text, np.flatnonzero(inside), length, ANCHOR)
            of = np.searchsorted(ends, start, "right")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(of)), pa.array(key), pa.array(start - (ends - sizes)[of]), pa.array(n), pa.array(again)],
                ["doc", "key", "start", "n", "again"])

    # Texts are cut twice, as all their blocks would take much space; those with a shared anchor
    # are stored before texts are shuffled, so that no more than one of the shuffles is kept at a time.
    found = docs.select("doc", "text").mapInArrow(cut, "doc bigint, key bigint, start bigint, n bigint, again boolean")
    found = stored(found.drop("again").join(_shared(found), "key")
                   .groupBy("doc").agg(F.collect_list(F.struct("key", "holders", "start", "n")).alias("blocks")), "blocks")

    def take(batches):
        for batch in small_batches(batches, 50):
            of, rows = [], []
            for i, (text, parts) in enumerate(zip(batch.column("text"), batch.column("blocks"))):
                data = text.as_py().encode("utf-8", "surrogatepass")
                for part in parts.as_py():
                    of.append(i)
                    rows.append((part["key"], part["holders"], part["start"], data[part["start"]:part["start"] + part["n"] + length - 1]))
            key, holders, start, data = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(of)), batch.column("doc_id").take(pa.array(of)), pa.array(key, pa.int64()),
                 pa.array(holders, pa.int64()), pa.array(start, pa.int64()), pa.array(data, pa.binary())],
                ["doc", "doc_id", "key", "holders", "start", "data"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc bigint, doc_id {kind}, key bigint, holders bigint, start bigint, data binary"
    todo, size, parts = docs.select("doc", "doc_id", "text").join(found, "doc").mapInArrow(take, schema), ANCHOR, []
    while True:
        size += (length - size + 1) // 2
        path = f"{run}/sorted-{len(parts)}"
        _sorted(todo, length, size).write.parquet(path)
        done = spark.read.parquet(path)
        parts.append(done.filter("data is null").select("doc", "start", "end"))
        left = done.filter("data is not null")
        if left.isEmpty():
            break
        todo = left.join(_shared(left), "key").select("doc", "doc_id", "key", "holders", "start", "data")
    for more in parts[1:]:
        parts[0] = parts[0].unionByName(more)
    return parts[0]


def _sorted(todo: DataFrame, length: int, size: int) -> DataFrame:
    """Sort the suffixes of blocks with the same key.  The result has a row for
    each repeated part, without ``data``, and for groups dealt to several tasks
    the blocks, by anchors of ``size`` bytes, of all other strings."""
    task = F.pmod(F.xxhash64("doc", "start"), F.ceil(F.col("holders") / GROUP))
    dealt = (todo.withColumn("task", task).repartition("key", "task")
             .sortWithinPartitions("key", "task", "doc_id", "doc", "start"))
    kind = todo.schema["doc_id"].dataType.simpleString()
    names = ["doc", "doc_id", "start", "end", "key", "again", "data"]

    def sort(batches):
        pool, held, last = [], 0, (None, None)
        for batch in batches:
            keys, tasks = ([old, *batch.column(c).to_pylist()] for c, old in zip(("key", "task"), last))
            last, at = (keys[-1], tasks[-1]), 0
            sizes = np.append(0, np.cumsum(pc.binary_length(batch.column("data")).to_numpy()))
            for i in range(len(batch)):
                same = keys[i] == keys[i + 1]
                # A pool ends with a group, and never holds two parts of a group, which are not in order.
                if (tasks[i] != tasks[i + 1]) if same else held + sizes[i] - sizes[at] >= POOL:
                    if pool or i > at:
                        yield from searched(pa.Table.from_batches([*pool, batch.slice(at, i - at)]))
                    pool, held, at = [], 0, i
            pool.append(batch.slice(at))
            held += sizes[-1] - sizes[at]
        if pool:
            yield from searched(pa.Table.from_batches(pool))

    def searched(table):
        doc, start, task_holders = (table.column(c).to_numpy() for c in ("doc", "start", "holders"))
        data = table.column("data").to_pylist()
        sizes = np.array([len(d) for d in data])
        ends = np.cumsum(sizes)
        text = np.frombuffer(b"".join(data), np.uint8)
        inside = np.arange(len(text)) + length <= np.repeat(ends, sizes)
        # Rows that repeat a document have the same blocks.
        key = table.column("key").to_numpy()
        copy = np.append(False, (doc[1:] == doc[:-1]) & (start[1:] == start[:-1]) & (key[1:] == key[:-1]))
        starts = np.flatnonzero(inside & ~np.repeat(copy, sizes))
        again = repeats(text, starts, length)
        doc_ids = table.column("doc_id").combine_chunks()

        def rows(first, upto, new_key, twice, with_data):
            of = np.searchsorted(ends, first, "right")
            shift = start[of] - (ends - sizes)[of]
            nothing = lambda t: pa.nulls(len(first), t)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc[of]), doc_ids.take(pa.array(of)), pa.array(first + shift), pa.array(upto + shift),
                 pa.array(new_key) if with_data else nothing(pa.int64()), pa.array(twice) if with_data else nothing(pa.bool_()),
                 pa.array([text[a:b].tobytes() for a, b in zip(first, upto)], pa.binary()) if with_data else nothing(pa.binary())], names)

        row = np.searchsorted(ends, starts, "right")
        found, of = starts[again], row[again]
        first = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(of) != 0))[:len(found)])
        yield rows(found[first], found[np.append(first[1:], len(found)) - 1] + length if len(found) else found, None, None, False)
        rest = starts[~again & (task_holders[row] > GROUP)]
        if len(rest):
            new_key, first, n, twice = blocks(text, rest, length, size)
            yield rows(first, first + n + length - 1, new_key, twice, True)

    return dealt.mapInArrow(sort, f"doc bigint, doc_id {kind}, start bigint, end bigint, key bigint, again boolean, data binary")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """The UTF-8 texts of ``docs`` (``doc_id``, ``text``) without the bytes that
    repeated strings of ``length`` bytes cover: ``doc_id``, ``n_bytes`` (before),
    ``spans`` (``start``, ``end`` of the parts removed, in order and apart) and
    ``kept`` (the other bytes; a character may have lost some of its own).

    Repeats are judged on the texts as they come, so a string counts as earlier
    even if it goes as well.  Matches never cross documents.  A null text is an
    empty one.  Rows that repeat a ``doc_id`` and its text are one document, and all
    keep the same bytes; a null ``doc_id`` is the smallest.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = repeated_bytes(keyed, length).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("parts"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def remove(batches):
        for batch in small_batches(batches, 50):
            spans, kept, sizes = [], [], []
            for text, parts in zip(batch.column("text"), batch.column("parts")):
                data, at, runs = text.as_py().encode("utf-8", "surrogatepass"), 0, []
                for part in sorted((p["start"], p["end"]) for p in parts.as_py() or ()):
                    if runs and part[0] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], part[1])
                    else:
                        runs.append({"start": part[0], "end": part[1]})
                edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append(runs)
                sizes.append(len(data))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, span),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return keyed.join(found, "doc", "left").select("doc_id", "text", "parts").mapInArrow(
        remove, f"doc_id {kind}, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")
