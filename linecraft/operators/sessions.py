"""Inactivity-gap sessions that stay balanced when one visitor is huge.

A session is a run of a visitor's events, ordered by time, in which no two
consecutive events are more than ``gap`` seconds apart.  A window over all
of a visitor's events would put a crawler that makes a third of all requests
into a single task, so the work is done in two steps:

1. Events are combined per (visitor, slot), a slot being a fixed span of
   ``gap + 1`` seconds.  Events in one slot are at most ``gap`` seconds apart,
   so they always share a session and nothing is lost.  The combine runs
   map-side before the shuffle.
2. The pieces of all slots are merged when the gap between one piece's end
   and the next piece's start is at most ``gap``.  A visitor has at most
   (time span / gap) pieces, however many requests it made, so this window
   is small.

The result equals sessionizing each visitor's full event list directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cut(df: DataFrame, keys: list[str], start: str, end: str, gap: int) -> DataFrame:
    """Number the sessions of ``keys`` ordered by ``start``: a new one begins
    when ``start`` exceeds the greatest earlier ``end`` by more than gap."""
    w = Window.partitionBy(*keys).orderBy(start, end)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_end.isNull() | (F.col(start) - prev_end > gap), 1).otherwise(0)
    running = Window.partitionBy(*keys).orderBy(start, end).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_new", new).withColumn("_sid", F.sum("_new").over(running))


def gap_sessions(events: DataFrame, visitor: list[str], seconds: str = "ts_s",
                 weights: dict[str, str] | None = None, gap: int = 1800,
                 ends: tuple[str, list[str]] | None = None) -> DataFrame:
    """Sessions of ``events`` per ``visitor`` columns.

    ``seconds`` is an integer epoch-seconds column; ``weights`` maps output
    columns to input columns that are summed per session (NULLs skipped,
    0 when all are NULL).  Returns ``(*visitor, start_s, end_s, hits,
    *weights)`` with times in epoch seconds.  With ``ends``, a column and the
    columns that order events of the same second, come ``first`` and ``last``,
    the column's values at both ends of the session.  Events that are equal in
    all of these are then copies; a session of copies alone has one hit.
    """
    weights = weights or {}
    if gap < 0:
        raise ValueError("gap must be >= 0")
    event = F.struct(seconds, *ends[1], ends[0]) if ends else None
    pieces = (events.groupBy(*visitor, F.floor(F.col(seconds) / (gap + 1)).alias("_slot"))
              .agg(F.min(seconds).alias("start_s"), F.max(seconds).alias("end_s"),
                   F.count(seconds).alias("hits"),
                   *[F.sum(src).alias(out) for out, src in weights.items()],
                   *([F.min(event).alias("first"), F.max(event).alias("last")] if ends else []))
              .filter(F.col("hits") > 0))
    if ends:
        # Times come from the events, so that they are shuffled only once.
        first, last = F.col("first"), F.col("last")
        pieces = pieces.withColumns({
            "start_s": first[seconds], "end_s": last[seconds], "first": first[ends[0]], "last": last[ends[0]],
            "hits": F.when(first == last, 1).otherwise(F.col("hits"))})
    return merge_sessions(pieces, list(visitor), gap, list(weights), ends is not None)


def merge_sessions(pieces: DataFrame, visitor: list[str], gap: int, sums: list[str], ends: bool = False) -> DataFrame:
    """Merge session pieces ``(*visitor, start_s, end_s, hits, *sums)`` of
    each visitor whose gap is at most ``gap`` seconds; pieces may overlap.
    A visitor has few pieces (bounded by its time span over the gap), so
    one window per visitor is small."""
    merged = (_cut(pieces, list(visitor), "start_s", "end_s", gap)
              .groupBy(*visitor, "_sid")
              .agg(F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"),
                   F.sum("hits").cast("long").alias("hits"),
                   *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in sums],
                   *([F.min_by("first", "start_s").alias("first"), F.max_by("last", "end_s").alias("last")] if ends else [])))
    return merged.select(*visitor, "start_s", "end_s", "hits", *sums, *(["first", "last"] if ends else []))
