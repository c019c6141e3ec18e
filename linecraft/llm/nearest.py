"""Exact top-k search by inner product, with Fagin's threshold algorithm.

Vectors are split into blocks.  In a block, the vectors are sorted along every
dimension.  A query walks all sorted lists at once, from the end that its own
sign prefers, and scores each vector that it meets in full.  The values at the
lists' current depth bound the score of every vector not met yet; once that
bound is below the query's k-th best score, the rest of the block is out.  A
task carries that score from one block to its next ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linecraft.session import ship_package

#: Components become floor(SCALE * x), so that scores are exact integers.
SCALE = 1024
#: Vectors in a block of candidates, and queries in a block, on average.
BLOCK = 4096
QUERY_BLOCK = 1024


def whole_numbers(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (array<bigint>); rows whose id or vector is null
    or whose vector holds a null or non-finite component are left out."""
    x = F.col(vector_column)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (vectors.filter(F.col(id_column).isNotNull() & x.isNotNull()).filter(~bad)
            .select(F.col(id_column).cast("bigint").alias("id"),
                    F.transform(x, lambda v: F.floor(v.cast("double") * SCALE)).alias("vector")))


def threshold_search(vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, query: np.ndarray,
                     own_id: int, k: int, least: float = -np.inf) -> list[tuple[int, int]]:
    """The ``k`` best ``(score, id)`` for one query, ties to the smaller id.
    ``lists`` holds, per dimension, the rows of ``vectors`` in ascending order.
    Scores below ``least`` are of no interest and may be left out."""
    used = np.flatnonzero(query)
    forward = query[used] < 0
    n = len(vectors)
    seen = np.zeros(n, bool)
    best: list[tuple[int, int]] = []
    depth, step = 0, max(k, 16)
    while depth < n:
        end = min(n, depth + step)
        at = np.where(forward[:, None], np.arange(depth, end), np.arange(n - 1 - depth, n - 1 - end, -1))
        before = seen.copy()
        seen[lists[used[:, None], at] if len(used) else slice(None)] = True
        met = np.flatnonzero(seen & ~before)
        scores = vectors[met] @ query
        wanted = (scores >= least) & (ids[met] != own_id)
        met, scores = met[wanted], scores[wanted]
        if len(scores) > k:
            near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            met, scores = met[near], scores[near]
        best = sorted(best + list(zip(map(int, scores), ids[met].tolist())), key=lambda b: (-b[0], b[1]))[:k]
        if len(best) == k:
            least = max(least, best[-1][0])
        if not len(used):
            break
        bound = int(vectors[lists[used, at[:, -1]], used] @ query[used])
        if least > bound:
            break
        depth, step = end, step * 2
    return best


def _largest(values: np.ndarray) -> int:
    """The largest magnitude."""
    return max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0))))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product:
    ``query_id``, ``rank``, ``vec_id``, ``score``.  Both inputs have ``id`` and
    ``vector`` as ``whole_numbers`` gives them, all of one length.

    A vector is not its own neighbour.  Ties go to the smaller id, and fewer
    than ``k`` candidates give fewer rows.  Repeated rows of an id count once.
    Every block of queries meets every block of candidates; each pair of blocks
    is one piece of work, and only its best ``k`` per query leave it.  The blocks
    of candidates are dealt into shares, whose number grows with the square root
    of theirs, and the queries are sent once to each share.
    """
    ship_package(vectors.sparkSession)
    vectors, queries = vectors.dropDuplicates(["id"]), queries.dropDuplicates(["id"])
    n_blocks = -(-max(vectors.count(), 1) // BLOCK)
    n_query_blocks = -(-max(queries.count(), 1) // QUERY_BLOCK)
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block")
    query_block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_query_blocks)).alias("query_block")
    member = F.struct("id", "vector")
    n_shares = min(n_blocks, math.ceil(4 * math.sqrt(n_blocks)))
    candidates = (vectors.groupBy(block).agg(F.collect_list(member).alias("candidates"))
                  .withColumn("share", F.col("block") % n_shares))
    asked = (queries.groupBy(query_block).agg(F.collect_list(member).alias("queries"))
             .withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_shares - 1).cast("bigint")))))
    # Size estimates leave out that each share has its own copy of the queries, so without
    # the hint Spark would gather all copies in the driver to broadcast them.
    work = candidates.join(asked.hint("merge"), "share").select("query_block", "queries", "candidates")

    def unpack(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        ids = members.values.field("id").to_numpy()
        return ids, members.values.field("vector").flatten().to_numpy().reshape(len(ids), -1)

    def search(batches):
        reached: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, asked_here, there in zip(*(batch.column(c) for c in ("query_block", "queries", "candidates"))):
                (query_ids, query_vectors), (ids, known) = unpack(asked_here), unpack(there)
                order = np.argsort(query_ids)
                query_ids, query_vectors = query_ids[order], query_vectors[order]
                lists = np.argsort(known, axis=0, kind="stable").T
                # Products of doubles are much faster, and exact as long as no sum passes 2**53.
                if known.shape[1] * _largest(known) * _largest(query_vectors) < 1 << 53:
                    known, query_vectors = known.astype(np.float64), query_vectors.astype(np.float64)
                least = reached.setdefault(number.as_py(), np.full(len(query_ids), -np.inf))
                found = []
                for at, (i, q) in enumerate(zip(query_ids, query_vectors)):
                    best = threshold_search(known, ids, lists, q, i, k, least[at])
                    found += [(int(i), v, s) for s, v in best]
                    if len(best) == k:
                        least[at] = max(least[at], best[-1][0])
                columns = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (work.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
