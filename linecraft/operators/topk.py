"""Top-k over a whole relation and per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, optionally numbered.

    ``orderBy().limit()`` plans as a top-k (each task keeps its best ``k``
    rows, then one merge), so nothing close to the whole relation is sorted
    or moved.  The rank is assigned after the cut, over at most ``k`` rows.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key group in ``order``, numbered from 1.

    Spark plans ``row_number() <= n`` with a group limit on both sides of
    the shuffle, so a hot key sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= n))
