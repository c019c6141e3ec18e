"""Streaming jobs over line tables.

Every ``start_*`` function starts a streaming query over a line-table
source and returns it; ``read_*`` functions read the current output.  A
query keeps its progress in ``checkpoint`` and restarts from there.  Use
``trigger={"availableNow": True}`` to process what has arrived and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linecraft.operators.sessions import gap_sessions as _gap_sessions
from linecraft.operators.sessions import merge_sessions
from linecraft.operators.topk import top_k
from linecraft.operators.versions import latest_version
from linecraft.plans import text, weblog
from linecraft.sources.lines import LINE_SCHEMA, PLACE
from linecraft.sources.updates import update_records
from linecraft.sources.weblog import PARSED_COLUMNS, RAW_COLUMNS, parsed_rows, parsed_rows_with_flag, raw_rows
from linecraft.streaming.tables import DELETED, compact, read_appended, read_latest, write_batch


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of Parquet line-table files as they appear under
    ``path``, with the declared schema."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _upserting(out: str, schema: T.StructType, keys: list[str], compact_every: int):
    """A batch function that writes a changelog batch and, every
    ``compact_every`` batches, stores the merged state as a snapshot."""
    def batch(df: DataFrame, bid: int) -> None:
        write_batch(df, out, bid)
        if compact_every and bid % compact_every == compact_every - 1:
            compact(df.sparkSession, out, schema, keys, bid)
    return batch


def _start(df: DataFrame, fn, checkpoint: str, mode: str = "append", trigger=None,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, L, D, TS, B = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.BooleanType()

# -- word counts ----------------------------------------------------------------

WORD_COUNT_SCHEMA = _schema(("word", S), ("count", L))


def start_word_count(lines: DataFrame, out: str, checkpoint: str, trigger=None,
                     compact_every: int = 20) -> StreamingQuery:
    """Running word counts: after each batch the changed counts are written
    to the changelog ``out``; the state lives in Spark's state store."""
    counts = text.words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    fn = _upserting(out, WORD_COUNT_SCHEMA, ["word"], compact_every)
    return _start(counts.select("word", "count"), fn, checkpoint, "update", trigger)


def read_word_count(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, WORD_COUNT_SCHEMA, ["word"]).select("count", "word")


# -- grep -------------------------------------------------------------------------

def start_grep(lines: DataFrame, term: str, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append matching lines to ``out/matches`` and each batch's counts to
    ``out/counters`` (the running ``no_match`` is their sum)."""
    hit = text.matches(term)

    def batch(df: DataFrame, bid: int) -> None:
        write_batch(df.filter(text.contains(term)).select("line"), f"{out}/matches", bid)
        write_batch(df.agg(F.count_if(hit).alias("matched"), F.count_if(~hit).alias("no_match")),
                    f"{out}/counters", bid)

    return _start(lines, batch, checkpoint, trigger=trigger)


def read_grep(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, f"{out}/matches", _schema(("line", S)))


def read_grep_counters(spark: SparkSession, out: str) -> DataFrame:
    c = read_appended(spark, f"{out}/counters", _schema(("matched", L), ("no_match", L)))
    return c.agg(F.coalesce(F.sum("matched"), F.lit(0)).alias("matched"),
                 F.coalesce(F.sum("no_match"), F.lit(0)).alias("no_match"))


# -- suspicious requests ------------------------------------------------------------

SUSPICIOUS_SCHEMA = _schema(("source_file", S), ("byte_offset", L), *[(c, S) for c in RAW_COLUMNS])


def start_suspicious_requests(lines: DataFrame, out: str, checkpoint: str, marker: str = "=http",
                              trigger=None) -> StreamingQuery:
    """One alert per suspicious place, also when the line arrives again.
    Only suspicious rows enter the de-duplication state, so it holds a
    small share of all places."""
    alerts = (weblog.suspicious_requests(raw_rows(lines, keep=PLACE), marker)
              .dropDuplicates(PLACE))
    return _start(alerts, lambda df, bid: write_batch(df, out, bid), checkpoint, trigger=trigger)


def read_suspicious_requests(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, out, SUSPICIOUS_SCHEMA)


# -- hits per minute -----------------------------------------------------------------

MINUTE_SCHEMA = _schema(("window_start", TS), ("_valid", L), ("hits", L), ("bytes", L))


def start_hits_per_minute(lines: DataFrame, out: str, checkpoint: str, trigger=None,
                          compact_every: int = 20) -> StreamingQuery:
    """Requests and bytes per UTC minute.  No watermark: lines may arrive
    days late and none may be dropped; the state holds one row per minute
    seen, which the time span bounds."""
    timed = weblog._timed(parsed_rows(lines)).withColumn(
        "window_start", weblog.truncate_seconds(F.col("ts_s"), 60))
    counts = timed.groupBy("window_start").agg(
        F.count("ts_s").alias("_valid"), F.count(F.lit(1)).alias("hits"),
        F.coalesce(F.sum(weblog.bytes_n()), F.lit(0)).cast("long").alias("bytes"))
    fn = _upserting(out, MINUTE_SCHEMA, ["window_start"], compact_every)
    return _start(counts, fn, checkpoint, "update", trigger)


def read_hits_per_minute(spark: SparkSession, out: str) -> DataFrame:
    latest = read_latest(spark, out, MINUTE_SCHEMA, ["window_start"])
    return latest.filter(F.col("_valid") > 0).select("window_start", "hits", "bytes")


# -- top days -------------------------------------------------------------------------

DAYS_SCHEMA = _schema(("day", S), ("cnt", L))


def start_top_days(lines: DataFrame, out: str, checkpoint: str, k: int = 10, trigger=None) -> StreamingQuery:
    """Day counts in complete mode (at most one row per day of the month
    plus the NULL day), and after each batch the top ``k`` report written
    as that batch's version of the report."""
    day = weblog.extract_or_null(F.col("time"), weblog.PARSED_DAY_PATTERN, 1).alias("day")
    counts = parsed_rows(lines).select(day).groupBy("day").agg(F.count("day").alias("cnt"))

    def batch(df: DataFrame, bid: int) -> None:
        order = [F.col("cnt").desc(), F.col("day").asc_nulls_last()]
        write_batch(top_k(df, order, k), out, bid)

    return _start(counts, batch, checkpoint, "complete", trigger)


def read_top_days(spark: SparkSession, out: str) -> DataFrame:
    """The report of the newest batch."""
    from linecraft.streaming.tables import read_newest_batch

    return read_newest_batch(spark, out, DAYS_SCHEMA)


# -- latest updates -------------------------------------------------------------------

STATE_SCHEMA = _schema(("tranid", S), ("timestamp", L), ("amount", T.FloatType()))


def start_latest_updates(lines: DataFrame, out: str, checkpoint: str, trigger=None,
                         compact_every: int = 20) -> StreamingQuery:
    """Latest version per tranid; each batch upserts the changed keys into
    the changelog ``out``.  A late version replaces the stored one only when
    it comes first in version order (a running maximum)."""
    latest = latest_version(update_records(lines).select("tranid", "timestamp", "amount"))
    fn = _upserting(out, STATE_SCHEMA, ["tranid"], compact_every)
    return _start(latest, fn, checkpoint, "update", trigger)


def read_latest_updates(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, STATE_SCHEMA, ["tranid"])


# -- ingest ---------------------------------------------------------------------------

INGEST_SCHEMA = _schema(("source_file", S), ("byte_offset", L), ("line", S),
                        *[(c, S) for c in PARSED_COLUMNS], ("quarantined", B))


def start_weblog_ingest(lines: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Parse arriving lines into ``out``: parsed rows and quarantined lines
    in one write per batch, partitioned by outcome, each place once.  The
    de-duplication state keeps every place seen (a RocksDB state store
    suits large volumes)."""
    fresh = lines.dropDuplicates(PLACE)

    def batch(df: DataFrame, bid: int) -> None:
        flagged = parsed_rows_with_flag(df, keep=["source_file", "byte_offset", "line"])
        write_batch(flagged.withColumn("quarantined", ~F.col("parsed")).drop("parsed"),
                    out, bid, partition_by=("quarantined",))

    return _start(fresh, batch, checkpoint, trigger=trigger)


def read_weblog_ingest(spark: SparkSession, out: str, quarantined: bool = False) -> DataFrame:
    rows = read_appended(spark, out, INGEST_SCHEMA).filter(F.col("quarantined") == F.lit(quarantined))
    if quarantined:
        return rows.select("source_file", "byte_offset", "line")
    return rows.select("source_file", "byte_offset", *PARSED_COLUMNS)


# -- gap sessions ----------------------------------------------------------------------

SESSION_SCHEMA = _schema(("remote_addr", S), ("user_agent", S), ("start_s", L), ("end_s", L),
                         ("hits", L), ("bytes", L), (DELETED, B))
_VISITOR = ["remote_addr", "user_agent"]


def start_gap_sessions(lines: DataFrame, out: str, checkpoint: str, gap: int = 1800,
                       trigger=None, compact_every: int = 20) -> StreamingQuery:
    """Inactivity-gap sessions kept current as lines arrive, late ones
    included.  Each batch sessionizes its own rows (skew-safe, see
    ``linecraft.operators.sessions``), merges them with the stored sessions
    next to them, and writes the sessions that changed plus deletions of the sessions they replaced to the changelog ``out``.  The
    stored state is read as of the batches before this one, so a replayed
    batch gives the same output.  Every ``compact_every`` batches the state
    is stored as a snapshot, so reading it costs the changes since then."""
    spark = lines.sparkSession

    def batch(df: DataFrame, bid: int) -> None:
        events = weblog._timed(parsed_rows(df)).withColumn("bytes_n", weblog.bytes_n())
        # The batch's pieces are used twice (touched visitors and the merge);
        # a micro-batch is bounded, so keep them for the length of the batch.
        pieces = _gap_sessions(events, _VISITOR, "ts_s", weights={"bytes": "bytes_n"}, gap=gap).persist()
        # Only stored sessions within a gap of the visitor's new ones can change.
        touched = (pieces.groupBy(*[F.col(c).alias(f"new_{c}") for c in _VISITOR])
                   .agg((F.min("start_s") - gap).alias("from_s"), (F.max("end_s") + gap).alias("upto_s")))
        near = [F.col(c) == F.col(f"new_{c}") for c in _VISITOR]
        stored = (read_latest(spark, out, SESSION_SCHEMA, _VISITOR + ["start_s"], before=bid)
                  .join(touched, [*near, F.col("end_s") >= F.col("from_s"), F.col("start_s") <= F.col("upto_s")], "left_semi"))
        merged = merge_sessions(stored.unionByName(pieces), _VISITOR, gap, ["bytes"])
        gone = (stored.join(merged.select(*_VISITOR, "start_s"), _VISITOR + ["start_s"], "left_anti")
                .withColumn(DELETED, F.lit(True)))
        changed = merged.subtract(stored.select(*merged.columns))
        changes = changed.withColumn(DELETED, F.lit(False)).unionByName(gone)
        write_batch(changes, out, bid)
        pieces.unpersist()
        if compact_every and bid % compact_every == compact_every - 1:
            compact(spark, out, SESSION_SCHEMA, _VISITOR + ["start_s"], bid)

    return _start(lines, batch, checkpoint, trigger=trigger)


def read_gap_sessions(spark: SparkSession, out: str) -> DataFrame:
    s = read_latest(spark, out, SESSION_SCHEMA, _VISITOR + ["start_s"])
    return s.select(*_VISITOR, F.timestamp_seconds("start_s").alias("session_start"),
                    F.timestamp_seconds("end_s").alias("session_end"), "hits", "bytes")
