"""Jobs over web server access logs.

*Raw rows* and *parsed rows* are the two views of ``linecraft.sources.weblog``.
Unless stated otherwise a job counts every row, re-delivered copies included.

Times: ``ts`` is the instant named by the parsed ``time`` column with its own
UTC offset (see ``linecraft.functions.logtime``); days and hours are UTC.
``bytes_n`` is the ``bytes`` column as a 64-bit integer when it is ASCII
digits, else NULL.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.functions.logtime import APACHE_TIME_SHAPE as _TIME_SHAPE
from linecraft.functions.logtime import (
    apache_epoch_seconds,
    civil_days,
    truncate_seconds,
    utc_date_of_seconds,
    utc_day_number,
)
from linecraft.functions.numbers import digits_long, plain_decimal
from linecraft.functions.regex import extract_or_null, whole
from linecraft.operators.incremental import load_new_files, read_loaded
from linecraft.operators.sessions import gap_sessions as _gap_sessions
from linecraft.operators.topk import top_k
from linecraft.session import stored
from linecraft.sinks import render_format, write_lines, write_replacing, write_tuples
from linecraft.sources.lines import PLACE, distinct_places
from linecraft.sources.weblog import (
    COMBINED_LOG_PATTERN,
    PARSED_COLUMNS,
    RAW_LOG_PATTERN,
    RAW_COLUMNS,
    parsed_rows,
    parsed_rows_with_flag,
    raw_rows,
)

MARKER = "=http"

# Day of the month in a parsed time ("10/Oct/2011:..." -> "10/Oct") and in a
# raw, bracketed time ("[10/Oct/2011:..." -> "10/Oct").
PARSED_DAY_PATTERN = r"^(\d+/\w+)/"
RAW_DAY_PATTERN = r"^\[(\d+/\w+)/"


def epoch_seconds() -> Column:
    return apache_epoch_seconds(F.col("time"))


def bytes_n() -> Column:
    return digits_long(F.col("bytes"))


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _timed(parsed: DataFrame) -> DataFrame:
    """Parsed rows with ``ts_s``, the epoch seconds of ``time`` (NULL when it
    is not a valid time).

    Rows without a valid time are *not* filtered here.  A filter on a value
    derived from ``time`` would be pushed down to the scan, where ``time``
    is replaced by its regex extraction once per use inside the parse.
    Reports instead group first and drop the group of NULL times, whose
    count of valid times (``_valid``) is 0, after aggregating.
    """
    return parsed.withColumn("ts_s", epoch_seconds())


def _valid() -> Column:
    return F.count("ts_s").alias("_valid")


def _drop_invalid(df: DataFrame) -> DataFrame:
    return df.filter(F.col("_valid") > 0).drop("_valid")


# -- the two views --------------------------------------------------------------

def parse_access_log(lines: DataFrame) -> DataFrame:
    """The eleven parsed columns of every line in combined format."""
    return parsed_rows(lines)


def run_parse_access_log(lines: DataFrame, out_dir: str) -> None:
    """Store the parsed rows as a Parquet table in the new folder ``out_dir``."""
    parse_access_log(lines).write.mode("errorifexists").parquet(out_dir)


def raw_log_table(lines: DataFrame) -> DataFrame:
    """The nine raw columns of every line (all NULL for a line that does not
    fit the raw grammar)."""
    return raw_rows(lines)


def malformed_log_lines(lines: DataFrame) -> DataFrame:
    """Lines not in combined format, one per place:
    ``(source_file, byte_offset, line)``."""
    flagged = parsed_rows_with_flag(distinct_places(lines),
                                    keep=["source_file", "byte_offset", "line"])
    return flagged.filter(~F.col("parsed")).select("source_file", "byte_offset", "line")


def dedup_log_lines(lines: DataFrame) -> DataFrame:
    """One row per place: ``(source_file, byte_offset, line)``."""
    return distinct_places(lines).select("source_file", "byte_offset", "line")


def render_log_lines(raw: DataFrame) -> DataFrame:
    """Raw rows rendered back into space-separated lines, NULL as ``-``."""
    return raw.select(render_format(RAW_COLUMNS).alias("line"))


# -- remote file inclusion ------------------------------------------------------

def suspicious_uris(parsed: DataFrame, marker: str = MARKER) -> DataFrame:
    """Parsed rows whose URI contains ``marker`` (case-sensitive).

    ``contains`` stays a plain substring test that Spark can evaluate in
    generated code (and push to a columnar scan), unlike a regex.
    """
    return parsed.filter(F.col("uri").contains(marker))


def uri_regex_filter(parsed: DataFrame, pattern: str = ".*=http.*") -> DataFrame:
    """Parsed rows whose whole URI matches the Java regex ``pattern``."""
    return parsed.filter(F.col("uri").rlike(whole(pattern)))


def suspicious_requests(raw: DataFrame, marker: str = MARKER) -> DataFrame:
    """Raw rows whose request text (quotes included) contains ``marker``."""
    return raw.filter(F.col("request").contains(marker))


def suspicious_by_address(parsed: DataFrame, marker: str = MARKER) -> DataFrame:
    """Per address with attempts: ``attempts``, distinct ``uris`` tried and
    the first and last attempt time."""
    ts = F.timestamp_seconds(epoch_seconds())
    return (suspicious_uris(parsed, marker).withColumn("ts", ts)
            .groupBy("remote_addr")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_distinct("uri").alias("uris"),
                 F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))


def suspicious_sessions(parsed: DataFrame, marker: str = MARKER, prefix: int = 5) -> DataFrame:
    """Sessions (address, agent prefix) with at least one attempt, with
    their total rows, attempts and largest response."""
    return (parsed.withColumn("user_agent", F.substring("user_agent", 1, prefix))
            .groupBy("remote_addr", "user_agent")
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.count_if(F.col("uri").contains(marker)).alias("suspicious"),
                 F.max(bytes_n()).alias("max_bytes"))
            .filter(F.col("suspicious") >= 1))


# -- busiest days and sessions ----------------------------------------------------

def _by_count(day_order: Column) -> list[Column]:
    return [F.col("cnt").desc(), day_order]


def top_days(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest days of the month (``10/Oct``; year and zone
    ignored): ``(day, cnt)``.  Rows whose time has no day form the NULL group
    with a count of 0."""
    day = extract_or_null(F.col("time"), PARSED_DAY_PATTERN, 1).alias("day")
    counts = parsed.select(day).groupBy("day").agg(F.count("day").alias("cnt"))
    return top_k(counts, _by_count(F.col("day").asc_nulls_last()), k)


def top_days_raw(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest days over raw rows: a time that does not start with
    a day gives the empty day and a NULL time the NULL day, both counted."""
    time = F.col("time")
    day = F.when(time.isNotNull(), F.regexp_extract(time, RAW_DAY_PATTERN, 1)).alias("day")
    counts = raw.select(day).groupBy("day").agg(F.count(F.lit(1)).alias("cnt"))
    return top_k(counts, _by_count(F.col("day").asc_nulls_last()), k)


def session_stats(parsed: DataFrame, prefix: int = 5) -> DataFrame:
    """Every session keyed by address and the first ``prefix`` characters of
    the agent: ``(remote_addr, user_agent, cnt, avg_bytes, max_bytes)``, the
    sizes over values that are plain decimal numbers."""
    size = plain_decimal(F.col("bytes"))
    return (parsed.select("remote_addr", F.substring("user_agent", 1, prefix).alias("user_agent"),
                          size.alias("size"))
            .groupBy("remote_addr", "user_agent")
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("size").alias("avg_bytes"),
                 F.max("size").alias("max_bytes")))


def top_sessions(parsed: DataFrame, k: int = 2, prefix: int = 5) -> DataFrame:
    """The ``k`` sessions with the most rows (ties by address, then agent)."""
    order = [F.col("cnt").desc(), F.col("remote_addr").asc(), F.col("user_agent").asc()]
    return top_k(session_stats(parsed, prefix), order, k)


def session_listing(raw: DataFrame, prefix: int = 5) -> DataFrame:
    """Every raw row as ``(host, agent, request, status, size)`` with the
    agent cut to ``prefix`` characters (its opening quote included)."""
    return raw.select("host", F.substring("agent", 1, prefix).alias("agent"),
                      "request", "status", "size")


def run_session_listing(raw: DataFrame, out_dir: str, prefix: int = 5,
                        partitions: int | None = None) -> DataFrame:
    """Replace ``out_dir`` with the listing so that all rows of one (host,
    agent) pair are in one part file and each file is sorted by host, then
    agent.  One shuffle hash-partitions on the pair; the sort is local.
    Returns the listed rows."""
    listing = stored(session_listing(raw, prefix), "session-listing-rows")
    spread = (listing.repartition(partitions, "host", "agent") if partitions
              else listing.repartition("host", "agent"))
    write_replacing(spread.sortWithinPartitions("host", "agent"), out_dir)
    return listing


def run_access_log_reports(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse the log once and write the three reports as tab-separated text
    (NULL as empty): ``bad`` (suspicious URIs), ``day`` (top days) and
    ``session`` (top sessions), each to its own new folder under ``out_dir``.

    The parsed rows are stored once as a Parquet table beside the reports;
    each report then reads only the columns it needs from it, and a lost
    executor costs a re-read, not a re-parse.  Returns ``(report, rows)``
    counted from the written folders.
    """
    spark = lines.sparkSession
    for name in ("bad", "day", "session"):
        if _exists(spark, f"{out_dir}/{name}"):
            raise FileExistsError(f"{out_dir}/{name} exists")
    parsed_dir = f"{out_dir}/_parsed"
    parse_access_log(lines).write.mode("errorifexists").parquet(parsed_dir)
    parsed = spark.read.parquet(parsed_dir)
    write_tuples(suspicious_uris(parsed), f"{out_dir}/bad")
    write_tuples(top_days(parsed), f"{out_dir}/day")
    write_tuples(top_sessions(parsed), f"{out_dir}/session")
    counts = [spark.read.text(f"{out_dir}/{name}", lineSep="\n")
              .select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"))
              .groupBy("report").agg(F.sum("rows").cast("long").alias("rows"))
              for name in ("bad", "day", "session")]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).limit(0).collect()
        return True
    except Exception:
        return False


# -- traffic reports --------------------------------------------------------------

def status_counts(parsed: DataFrame) -> DataFrame:
    """Per status text: ``hits`` and ``bytes`` served."""
    return parsed.groupBy("status").agg(F.count(F.lit(1)).alias("hits"),
                                        _sum0(bytes_n()).alias("bytes"))


def hourly_hits(parsed: DataFrame) -> DataFrame:
    """Per UTC hour: ``hits``, distinct ``visitors`` and ``bytes``."""
    return (_timed(parsed).withColumn("hour", truncate_seconds(F.col("ts_s"), 3600))
            .groupBy("hour")
            .agg(_valid(), F.count(F.lit(1)).alias("hits"),
                 F.count_distinct("remote_addr").alias("visitors"), _sum0(bytes_n()).alias("bytes"))
            .transform(_drop_invalid))


def daily_hits_utc(parsed: DataFrame) -> DataFrame:
    """Per UTC date: ``hits``, distinct ``visitors``, ``bytes`` and
    ``server_errors`` (status starting with 5)."""
    return (_timed(parsed).withColumn("day", utc_date_of_seconds(F.col("ts_s")))
            .groupBy("day")
            .agg(_valid(), F.count(F.lit(1)).alias("hits"),
                 F.count_distinct("remote_addr").alias("visitors"), _sum0(bytes_n()).alias("bytes"),
                 F.count_if(F.col("status").startswith("5")).alias("server_errors"))
            .transform(_drop_invalid))


def hits_per_address_day(parsed: DataFrame) -> DataFrame:
    """Per address and UTC date: ``hits`` and ``bytes``."""
    return (_timed(parsed).withColumn("day", utc_date_of_seconds(F.col("ts_s")))
            .groupBy("remote_addr", "day")
            .agg(_valid(), F.count(F.lit(1)).alias("hits"), _sum0(bytes_n()).alias("bytes"))
            .transform(_drop_invalid))


def _ranked(df: DataFrame, key: str, k: int, extra=()) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("hits"), *extra)
    order = [F.col("hits").desc(), F.col(key).asc()]
    ranked = top_k(counts, order, k, rank_col="rank")
    return ranked.select(F.col("rank").cast("int"), key, "hits", *[c for c in ranked.columns
                                                                   if c not in ("rank", key, "hits")])


def _with_referer(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("referer").isin("-", ""))


def top_uris(parsed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested URIs: ``(rank, uri, hits)``."""
    return _ranked(parsed, "uri", k)


def top_referers(parsed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` referers sending most requests (``-`` and empty left out)."""
    return _ranked(_with_referer(parsed), "referer", k)


def top_agents(parsed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent agents with the number of distinct addresses
    using each: ``(rank, user_agent, hits, addresses)``."""
    return _ranked(parsed, "user_agent", k,
                   extra=[F.count_distinct("remote_addr").alias("addresses")])


def error_rate_by_uri(parsed: DataFrame, min_hits: int = 100) -> DataFrame:
    """URIs with at least ``min_hits`` rows and their share of 4xx and 5xx
    responses: ``(uri, hits, errors, error_rate)``."""
    status = F.col("status")
    err = status.startswith("4") | status.startswith("5")
    return (parsed.groupBy("uri")
            .agg(F.count(F.lit(1)).alias("hits"), F.count_if(err).alias("errors"))
            .filter(F.col("hits") >= min_hits)
            .withColumn("error_rate", F.col("errors") / F.col("hits")))


def request_mix(parsed: DataFrame) -> DataFrame:
    """Rows per (method, protocol)."""
    return parsed.groupBy("method", "proto").agg(F.count(F.lit(1)).alias("hits"))


def referer_uri_edges(parsed: DataFrame) -> DataFrame:
    """Weighted links from referring page to requested URI:
    ``(referer, uri, hits)``."""
    return _with_referer(parsed).groupBy("referer", "uri").agg(F.count(F.lit(1)).alias("hits"))


def status_mix_per_day(parsed: DataFrame) -> DataFrame:
    """Per UTC date, requests by status class: ``(day, hits, ok, redirects,
    client_errors, server_errors, other, error_share)``, classes taken from
    the first character of the status (2, 3, 4, 5; anything else is other)
    and ``error_share`` the 4xx and 5xx rows over all rows."""
    first = F.substring("status", 1, 1)
    klass = {"ok": "2", "redirects": "3", "client_errors": "4", "server_errors": "5"}
    return (_timed(parsed).withColumn("day", utc_date_of_seconds(F.col("ts_s")))
            .groupBy("day")
            .agg(_valid(), F.count(F.lit(1)).alias("hits"),
                 *[F.count_if(first == v).alias(n) for n, v in klass.items()],
                 F.count_if(~first.isin(*klass.values())).alias("other"))
            .transform(_drop_invalid)
            .withColumn("error_share", (F.col("client_errors") + F.col("server_errors")) / F.col("hits")))


def error_bursts(lines: DataFrame, window: int = 60, factor: float = 3) -> DataFrame:
    """UTC minutes with more than ``factor`` times the server errors of the
    ``window`` minutes before, on average: ``(minute, errors, baseline)``.
    Re-delivered lines count once; minutes without rows count as 0.

    Each minute's count is added to the baselines of the minutes after it, so
    one grouped sum takes the place of a window over the whole log.
    """
    errors = (_timed(parsed_rows(distinct_places(lines)).filter(F.col("status").startswith("5")))
              .groupBy(F.floor(F.col("ts_s") / 60).alias("at"))
              .agg(_valid(), F.count(F.lit(1)).alias("n")).transform(_drop_invalid))
    later = F.explode(F.sequence(F.lit(0), F.lit(window))).alias("later")
    return (errors.select("at", "n", later)
            .groupBy((F.col("at") + F.col("later")).alias("at"))
            .agg(_sum0(F.when(F.col("later") == 0, F.col("n"))).alias("errors"),
                 _sum0(F.when(F.col("later") > 0, F.col("n"))).alias("before"))
            .filter(F.col("errors") * window > F.col("before") * factor)
            .select(F.timestamp_seconds(F.col("at") * 60).alias("minute"), "errors",
                    (F.col("before") / window).alias("baseline")))


def broken_links(parsed: DataFrame) -> DataFrame:
    """Links to URIs that are missing now: ``(referer, uri, hits, last_seen)``,
    counting the 404 responses after the last time the URI worked (status 2xx
    or 3xx), or all if it never did.  ``-`` and empty referers are left out."""
    timed, status = _timed(parsed), F.col("status")
    worked = (timed.filter(status.startswith("2") | status.startswith("3"))
              .groupBy("uri").agg(F.max("ts_s").alias("worked")))
    missing = (_with_referer(timed.filter(status == "404"))
               .groupBy("referer", "uri", "ts_s").agg(F.count(F.lit(1)).alias("n")))
    # A 404 without a valid time is no miss: its comparison is NULL.
    miss = F.col("ts_s") > F.coalesce("worked", F.lit(-(1 << 62)))
    return (missing.join(worked, "uri", "left").groupBy("referer", "uri")
            .agg(_sum0(F.when(miss, F.col("n"))).alias("hits"),
                 F.timestamp_seconds(F.max(F.when(miss, F.col("ts_s")))).alias("last_seen"))
            .filter(F.col("hits") > 0))


# Agent words that mark automated clients (crawlers, fetch tools, libraries).
CRAWLER_MARKERS = ("bot", "crawl", "spider", "index", "wget", "curl", "python", "libwww", "java")


def agent_families(parsed: DataFrame) -> DataFrame:
    """Traffic per user-agent family, the agent text before its first ``/``
    or space: ``(family, hits, bytes, addresses, crawler_hits,
    crawler_share)``.  A row counts as a crawler when its agent contains
    one of ``CRAWLER_MARKERS`` in any case."""
    agent = F.col("user_agent")
    crawler = F.lower(agent).rlike("|".join(CRAWLER_MARKERS))
    family = F.regexp_extract(agent, r"^[^/ ]*", 0)
    return (parsed.groupBy(family.alias("family"))
            .agg(F.count(F.lit(1)).alias("hits"), _sum0(bytes_n()).alias("bytes"),
                 F.count_distinct("remote_addr").alias("addresses"),
                 F.count_if(crawler).alias("crawler_hits"))
            .withColumn("crawler_share", F.col("crawler_hits") / F.col("hits")))


# -- visitors and sessions over time ----------------------------------------------

def gap_sessions(parsed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each (address, agent) split by more than ``gap_seconds``
    of inactivity: ``(remote_addr, user_agent, session_start, session_end,
    hits, bytes)``.  See ``linecraft.operators.sessions`` for the skew-safe
    plan."""
    events = _timed(parsed).withColumn("bytes_n", bytes_n())
    s = _gap_sessions(events, ["remote_addr", "user_agent"], "ts_s",
                      weights={"bytes": "bytes_n"}, gap=gap_seconds)
    return s.select("remote_addr", "user_agent",
                    F.timestamp_seconds("start_s").alias("session_start"),
                    F.timestamp_seconds("end_s").alias("session_end"), "hits", "bytes")


def entry_exit_pages(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """On which pages visits begin and end: ``(uri, entries, exits, bounces)``,
    bounces being visits of a single request.  Visits are those of
    ``gap_sessions``; requests of the same second are in file order.

    Re-delivered lines need no removal: they change neither end of a visit, and
    a visit is a single request if both its ends are at the same place."""
    requests = _timed(parsed_rows(lines, keep=PLACE))
    visits = _gap_sessions(requests, ["remote_addr", "user_agent"], "ts_s", gap=gap_seconds, ends=("uri", PLACE))
    end = lambda uri, entry, bounce: F.struct(F.col(uri).alias("uri"), F.lit(entry).alias("entry"), bounce.alias("bounce"))
    ends = visits.select(F.explode(F.array(end("first", True, F.col("hits") == 1), end("last", False, F.lit(False)))).alias("end"))
    return ends.select("end.*").groupBy("uri").agg(
        F.count_if("entry").alias("entries"), F.count_if(~F.col("entry")).alias("exits"), F.count_if("bounce").alias("bounces"))


def attack_follow_up(lines: DataFrame, marker: str = MARKER) -> DataFrame:
    """Everything that an attacking address requested from its first
    remote-file-inclusion attempt on, each place once: ``(source_file,
    byte_offset, remote_addr, ts, seconds_after, attempt, method, uri, status,
    bytes, user_agent)``.

    The first attempts are stored before the join, so that adaptive execution can
    split the requests of a busy address over several tasks.
    """
    began = stored(_timed(suspicious_uris(parsed_rows(lines), marker)).groupBy("remote_addr")
                   .agg(F.min("ts_s").alias("began")).filter("began is not null"), "attacks")
    requests = parsed_rows(lines, keep=PLACE).join(began, "remote_addr").dropDuplicates(PLACE)
    after = F.col("ts_s") - F.col("began")
    return _timed(requests).filter(after >= 0).select(
        *PLACE, "remote_addr", F.timestamp_seconds("ts_s").alias("ts"), after.alias("seconds_after"),
        F.contains("uri", F.lit(marker)).alias("attempt"), "method", "uri", "status", "bytes", "user_agent")


def is_crawler() -> Column:
    """True for rows whose agent names an automated client."""
    return F.lower(F.col("user_agent")).rlike("|".join(CRAWLER_MARKERS))


def crawler_sessions(parsed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Inactivity-gap sessions of automated clients only, with their request
    rate: ``gap_sessions`` columns plus ``pages_per_minute`` (hits over the
    session's length in minutes, at least one minute), for tuning crawl-rate
    limits."""
    length = F.greatest((F.unix_seconds("session_end") - F.unix_seconds("session_start")) / 60.0,
                        F.lit(1.0))
    return (gap_sessions(parsed.filter(is_crawler()), gap_seconds)
            .withColumn("pages_per_minute", F.col("hits") / length))


def new_visitors_per_day(parsed: DataFrame) -> DataFrame:
    """Per UTC date: distinct ``visitors``, ``new_visitors`` (first seen that
    day) and ``returning``.  Addresses are reduced to distinct (address,
    day) pairs first, so each address's window holds at most one row per
    day."""
    visits = (_timed(parsed).groupBy("remote_addr", utc_day_number(F.col("ts_s")).alias("d"))
              .agg(F.count("ts_s").alias("_n")))
    first = F.min("d").over(Window.partitionBy("remote_addr"))
    return (visits.withColumn("first_d", first)
            .groupBy("d")
            .agg(F.count_if(F.col("_n") > 0).alias("visitors"),
                 F.count_if((F.col("_n") > 0) & (F.col("d") == F.col("first_d"))).alias("new_visitors"))
            .filter(F.col("visitors") > 0)
            .select(F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "visitors",
                    "new_visitors", (F.col("visitors") - F.col("new_visitors")).alias("returning")))


def visitor_retention(parsed: DataFrame) -> DataFrame:
    """How many of each week's new addresses come back in later weeks:
    ``(cohort_week, weeks_later, visitors)``.  Weeks are UTC and named by their
    Monday.  Addresses are reduced to one row per week first, so an address's
    window holds at most one row per week."""
    # Day 0, 1970-01-01, was a Thursday: its week began three days before.
    week = F.floor((utc_day_number(F.col("ts_s")) + 3) / 7)
    weeks = _timed(parsed).groupBy("remote_addr", week.alias("week")).agg(_valid()).transform(_drop_invalid)
    first = F.min("week").over(Window.partitionBy("remote_addr"))
    return (weeks.withColumn("first", first)
            .groupBy("first", (F.col("week") - F.col("first")).cast("int").alias("weeks_later"))
            .agg(F.count(F.lit(1)).alias("visitors"))
            .select(F.date_from_unix_date((F.col("first") * 7 - 3).cast("int")).alias("cohort_week"),
                    "weeks_later", "visitors"))


def late_log_lines(lines: DataFrame) -> DataFrame:
    """Per log file with parsed rows: ``lines``, ``late`` (stamped on a UTC
    date before the file's own day, named by the last eight characters of
    the file name as YYYYMMDD) and ``max_late_seconds``."""
    parsed = parsed_rows(lines, keep=["source_file"])
    name = F.col("source_file")
    tail = F.substring(name, -8, 8)
    ok = tail.rlike(r"\A[0-9]{8}\z")
    day0 = F.when(ok, civil_days(F.substring(tail, 1, 4).cast("int"),
                                 F.substring(tail, 5, 2).cast("int"),
                                 F.substring(tail, 7, 2).cast("int")))
    ts = epoch_seconds()
    late = ts.isNotNull() & (utc_day_number(ts) < day0)
    return (parsed.withColumn("_late", late).withColumn("_lag", day0 * 86400 - ts)
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if("_late").alias("late"),
                 F.max(F.when(F.col("_late"), F.col("_lag"))).cast("long").alias("max_late_seconds")))


# -- approximate reports ----------------------------------------------------------

def approx_distinct_visitors_per_day(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date, a HyperLogLog++ estimate of distinct addresses."""
    return (_timed(parsed).withColumn("day", utc_date_of_seconds(F.col("ts_s")))
            .groupBy("day")
            .agg(_valid(),
                 F.approx_count_distinct("remote_addr", rsd).cast("double").alias("visitors_est"))
            .transform(_drop_invalid))


def approx_bytes_quantiles_per_day(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC date, the exact count ``n`` and sketch estimates of the
    median, 90th and 99th percentile of ``bytes_n`` (rank error at most
    ``1/accuracy`` of ``n``)."""
    b = bytes_n()
    q = F.percentile_approx("b", [0.5, 0.9, 0.99], accuracy)
    valid = F.count(F.when(F.col("b").isNotNull(), F.col("ts_s"))).alias("_valid")
    return (_timed(parsed).withColumn("b", b)
            .withColumn("day", utc_date_of_seconds(F.col("ts_s")))
            .withColumn("b", F.when(F.col("ts_s").isNotNull(), F.col("b")))
            .groupBy("day").agg(valid, F.count("b").alias("n"), q.alias("p"))
            .transform(_drop_invalid)
            .select("day", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                    F.col("p")[2].alias("p99")))


def approx_top_uris(parsed: DataFrame, share: float = 0.01) -> DataFrame:
    """URIs requested in at least ``share`` of all rows, none requested in less
    than half of that, with estimated counts: ``(uri, hits_est)``.

    A mergeable sketch of bounded size counts them.  Its error is at most 3.5 /
    (items tracked) of all rows; the number tracked follows from ``share``, so
    that the error stays below a quarter of it and below 0.1% of all rows.
    """
    tracked = math.ceil(3.5 / min(0.001, share / 4))
    sketch = F.expr(f"approx_top_k(uri, {math.ceil(2 / share)}, {tracked})")
    return (parsed.agg(F.count(F.lit(1)).alias("n"), sketch.alias("top"))
            .select("n", F.inline("top").alias("uri", "hits_est"))
            .filter(F.col("hits_est") >= 0.75 * share * F.col("n")).drop("n"))


# -- incremental loading ----------------------------------------------------------

LOADED_LOG_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("byte_offset", T.LongType()),
     T.StructField("line", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in PARSED_COLUMNS]
    + [T.StructField("quarantined", T.BooleanType())])


def _flagged(rows: DataFrame) -> DataFrame:
    f = parsed_rows_with_flag(rows, keep=["source_file", "byte_offset", "line"])
    return f.withColumn("quarantined", ~F.col("parsed")).drop("parsed")


def run_incremental_log_load(lines: DataFrame, table_dir: str) -> str | None:
    """Append the log files of ``lines`` not yet loaded into ``table_dir``:
    parsed rows and quarantined (unparsable) lines go to the same run in one
    write, partitioned by outcome; see ``linecraft.operators.incremental``."""
    return load_new_files(lines, table_dir, _flagged, partition_by=("quarantined",))


def read_loaded_log(spark: SparkSession, table_dir: str, quarantined: bool = False) -> DataFrame:
    """The loaded parsed rows (or, with ``quarantined``, the bad lines)."""
    rows = read_loaded(spark, table_dir, LOADED_LOG_SCHEMA).filter(
        F.col("quarantined") == F.lit(quarantined))
    if quarantined:
        return rows.select("source_file", "byte_offset", "line")
    return rows.select("source_file", "byte_offset", *PARSED_COLUMNS)


# -- reference SQL (DuckDB) ------------------------------------------------------
# Statements over a view named ``weblog_lines``, with the default parameters.
# DuckDB's regex engine differs from Java's in two classes: its \S also
# matches a vertical tab and its . also matches \r, U+0085, U+2028 and U+2029.
# The patterns below spell the Java classes out so both engines agree.

_NONSPACE = r"[^ \t\n\x0B\f\r]"
_ANY = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_COMBINED_SQL_PATTERN = (COMBINED_LOG_PATTERN.replace(r"\S", _NONSPACE)
                         .replace("(.+?)", f"({_ANY}+?)").replace("(.*)", f"({_ANY}*)"))
_RAW_SQL_PATTERN = RAW_LOG_PATTERN.replace("(?: (", "( (", 1)

_PARSED_NAMES = ", ".join(f"'{c}'" for c in PARSED_COLUMNS)
_RAW_NAMES = ", ".join(f"'{c}'" for c in (*RAW_COLUMNS[:7], "tail", "referer", "agent"))

PARSED_ROWS_SQL = f"""
WITH m AS (SELECT source_file, byte_offset, line FROM weblog_lines
           WHERE regexp_full_match(line, '{_COMBINED_SQL_PATTERN}')),
     x AS (SELECT source_file, byte_offset,
                  regexp_extract(line, '^(?:{_COMBINED_SQL_PATTERN})$', [{_PARSED_NAMES}]) AS s
           FROM m),
     parsed AS (SELECT source_file, byte_offset, {", ".join(f"s.{c} AS {c}" for c in PARSED_COLUMNS)}
                FROM x),
     parsed_t AS (SELECT *,
                  CASE WHEN regexp_full_match("time", '{_TIME_SHAPE}')
                       THEN epoch(try_strptime("time", '%d/%b/%Y:%H:%M:%S %z'))::BIGINT END AS ts,
                  CASE WHEN regexp_full_match(bytes, '[0-9]+') THEN try_cast(bytes AS BIGINT) END
                    AS bytes_n
                  FROM parsed)
"""

RAW_ROWS_SQL = f"""
WITH x AS (SELECT source_file, byte_offset, regexp_full_match(line, '{_RAW_SQL_PATTERN}') AS ok,
                  regexp_extract(line, '^(?:{_RAW_SQL_PATTERN})$', [{_RAW_NAMES}]) AS s
           FROM weblog_lines),
     raw AS (SELECT source_file, byte_offset,
                    {", ".join(f"CASE WHEN ok THEN s.{c} END AS {c}" for c in RAW_COLUMNS[:7])},
                    CASE WHEN ok AND s.tail <> '' THEN s.referer END AS referer,
                    CASE WHEN ok AND s.tail <> '' THEN s.agent END AS agent
             FROM x)
"""

_P11 = ", ".join(PARSED_COLUMNS)
_R9 = ", ".join(RAW_COLUMNS)


def _utc_ts(seconds: str) -> str:
    return f"make_timestamp(({seconds})::BIGINT * 1000000)"


def _utc_date(seconds: str) -> str:
    return f"(DATE '1970-01-01' + floor(({seconds}) / 86400)::INTEGER)"


def _prefix(text: str, n: int = 5) -> str:
    return f"regexp_extract({text}, '^(?s:.{{0,{n}}})')"


PARSE_ACCESS_LOG_SQL = PARSED_ROWS_SQL + f"SELECT {_P11} FROM parsed"

RAW_LOG_TABLE_SQL = RAW_ROWS_SQL + f"SELECT {_R9} FROM raw"

SUSPICIOUS_URIS_SQL = PARSED_ROWS_SQL + f"SELECT {_P11} FROM parsed WHERE contains(uri, '=http')"

URI_REGEX_DEFAULT_SQL = SUSPICIOUS_URIS_SQL

SUSPICIOUS_REQUESTS_SQL = RAW_ROWS_SQL + f"SELECT {_R9} FROM raw WHERE contains(request, '=http')"

TOP_10_DAYS_SQL = PARSED_ROWS_SQL + r"""
SELECT day, count(day)::BIGINT AS cnt
FROM (SELECT CASE WHEN regexp_matches("time", '^(\d+/\w+)/')
                  THEN regexp_extract("time", '^(\d+/\w+)/', 1) END AS day FROM parsed)
GROUP BY day ORDER BY cnt DESC, day ASC NULLS LAST LIMIT 10
"""

TOP_10_DAYS_RAW_SQL = RAW_ROWS_SQL + r"""
SELECT day, count(*)::BIGINT AS cnt
FROM (SELECT CASE WHEN "time" IS NOT NULL THEN regexp_extract("time", '^\[(\d+/\w+)/', 1) END AS day
      FROM raw)
GROUP BY day ORDER BY cnt DESC, day ASC NULLS LAST LIMIT 10
"""

_SIZE = r"""CASE WHEN regexp_full_match(bytes, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)')
                 THEN try_cast(bytes AS DOUBLE) END"""

SESSION_STATS_SQL = PARSED_ROWS_SQL + f"""
, sessions AS (
SELECT remote_addr, {_prefix("user_agent")} AS user_agent, count(*)::BIGINT AS cnt,
       avg({_SIZE}) AS avg_bytes, max({_SIZE}) AS max_bytes
FROM parsed GROUP BY 1, 2)
"""

TOP_2_SESSIONS_SQL = SESSION_STATS_SQL + """
SELECT * FROM sessions ORDER BY cnt DESC, remote_addr, user_agent LIMIT 2
"""

SESSION_LISTING_SQL = RAW_ROWS_SQL + f"""
SELECT host, {_prefix("agent")} AS agent, request, status, size FROM raw
"""

RENDER_LOG_LINES_SQL = RAW_ROWS_SQL + f"""
SELECT concat_ws(' ', {", ".join(f"coalesce({c}, '-')" for c in RAW_COLUMNS)}) AS line FROM raw
"""

STATUS_COUNTS_SQL = PARSED_ROWS_SQL + """
SELECT status, count(*)::BIGINT AS hits, coalesce(sum(bytes_n), 0)::BIGINT AS bytes
FROM parsed_t GROUP BY status
"""

HOURLY_HITS_SQL = PARSED_ROWS_SQL + f"""
SELECT {_utc_ts("floor(ts / 3600) * 3600")} AS hour, count(*)::BIGINT AS hits,
       count(DISTINCT remote_addr)::BIGINT AS visitors, coalesce(sum(bytes_n), 0)::BIGINT AS bytes
FROM parsed_t WHERE ts IS NOT NULL GROUP BY 1
"""

DAILY_HITS_UTC_SQL = PARSED_ROWS_SQL + f"""
SELECT {_utc_date("ts")} AS day, count(*)::BIGINT AS hits,
       count(DISTINCT remote_addr)::BIGINT AS visitors, coalesce(sum(bytes_n), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE starts_with(status, '5'))::BIGINT AS server_errors
FROM parsed_t WHERE ts IS NOT NULL GROUP BY 1
"""

HITS_PER_ADDRESS_DAY_SQL = PARSED_ROWS_SQL + f"""
SELECT remote_addr, {_utc_date("ts")} AS day, count(*)::BIGINT AS hits,
       coalesce(sum(bytes_n), 0)::BIGINT AS bytes
FROM parsed_t WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def _top_sql(key: str, where: str = "TRUE", extra: str = "") -> str:
    return PARSED_ROWS_SQL + f"""
SELECT row_number() OVER (ORDER BY hits DESC, {key})::INT AS rank, {key}, hits{extra and ', ' + extra.split(' AS ')[-1]}
FROM (SELECT {key}, count(*)::BIGINT AS hits{extra and ', ' + extra} FROM parsed WHERE {where} GROUP BY {key})
ORDER BY hits DESC, {key} LIMIT 20
"""


TOP_20_URIS_SQL = _top_sql("uri")
TOP_20_REFERERS_SQL = _top_sql("referer", "referer NOT IN ('-', '')")
TOP_20_AGENTS_SQL = _top_sql("user_agent", extra="count(DISTINCT remote_addr)::BIGINT AS addresses")

ERROR_RATE_BY_URI_SQL = PARSED_ROWS_SQL + """
SELECT uri, count(*)::BIGINT AS hits,
       count(*) FILTER (WHERE starts_with(status, '4') OR starts_with(status, '5'))::BIGINT AS errors,
       count(*) FILTER (WHERE starts_with(status, '4') OR starts_with(status, '5')) / count(*) AS error_rate
FROM parsed GROUP BY uri HAVING count(*) >= 100
"""

REQUEST_MIX_SQL = PARSED_ROWS_SQL + """
SELECT method, proto, count(*)::BIGINT AS hits FROM parsed GROUP BY 1, 2
"""

REFERER_URI_EDGES_SQL = PARSED_ROWS_SQL + """
SELECT referer, uri, count(*)::BIGINT AS hits FROM parsed
WHERE referer NOT IN ('-', '') GROUP BY 1, 2
"""

SUSPICIOUS_BY_ADDRESS_SQL = PARSED_ROWS_SQL + f"""
SELECT remote_addr, count(*)::BIGINT AS attempts, count(DISTINCT uri)::BIGINT AS uris,
       {_utc_ts("min(ts)")} AS first_seen, {_utc_ts("max(ts)")} AS last_seen
FROM parsed_t WHERE contains(uri, '=http') GROUP BY remote_addr
"""

SUSPICIOUS_SESSIONS_SQL = PARSED_ROWS_SQL + f"""
SELECT remote_addr, {_prefix("user_agent")} AS user_agent, count(*)::BIGINT AS cnt,
       count(*) FILTER (WHERE contains(uri, '=http'))::BIGINT AS suspicious, max(bytes_n) AS max_bytes
FROM parsed_t GROUP BY 1, 2 HAVING count(*) FILTER (WHERE contains(uri, '=http')) >= 1
"""

GAP_SESSIONS_30_MIN_SQL = PARSED_ROWS_SQL + f"""
, e AS (SELECT remote_addr, user_agent, ts, bytes_n FROM parsed_t WHERE ts IS NOT NULL),
  g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800 THEN 1 ELSE 0 END AS nw
        FROM e WINDOW w AS (PARTITION BY remote_addr, user_agent ORDER BY ts)),
  s AS (SELECT *, sum(nw) OVER (PARTITION BY remote_addr, user_agent ORDER BY ts
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT remote_addr, user_agent, {_utc_ts("min(ts)")} AS session_start,
       {_utc_ts("max(ts)")} AS session_end, count(*)::BIGINT AS hits,
       coalesce(sum(bytes_n), 0)::BIGINT AS bytes
FROM s GROUP BY remote_addr, user_agent, sid
"""

NEW_VISITORS_PER_DAY_SQL = PARSED_ROWS_SQL + f"""
, v AS (SELECT DISTINCT remote_addr, floor(ts / 86400)::BIGINT AS d FROM parsed_t WHERE ts IS NOT NULL),
  f AS (SELECT remote_addr, min(d) AS fd FROM v GROUP BY remote_addr)
SELECT (DATE '1970-01-01' + d::INTEGER) AS day, count(*)::BIGINT AS visitors,
       count(*) FILTER (WHERE d = fd)::BIGINT AS new_visitors,
       count(*) FILTER (WHERE d <> fd)::BIGINT AS returning
FROM v JOIN f USING (remote_addr) GROUP BY d
"""

MALFORMED_LOG_LINES_SQL = f"""
SELECT DISTINCT source_file, byte_offset, line FROM weblog_lines
WHERE NOT regexp_full_match(line, '{_COMBINED_SQL_PATTERN}')
"""

DEDUP_LOG_LINES_SQL = "SELECT DISTINCT source_file, byte_offset, line FROM weblog_lines"

LATE_LOG_LINES_SQL = PARSED_ROWS_SQL + """
, l AS (SELECT source_file, ts,
               (try_strptime(right(source_file, 8), '%Y%m%d')::DATE - DATE '1970-01-01') AS fd
        FROM parsed_t)
SELECT source_file, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE ts IS NOT NULL AND floor(ts / 86400) < fd)::BIGINT AS late,
       max(CASE WHEN ts IS NOT NULL AND floor(ts / 86400) < fd THEN fd * 86400 - ts END)::BIGINT
         AS max_late_seconds
FROM l GROUP BY source_file
"""

INCREMENTAL_LOG_LOAD_SQL = PARSED_ROWS_SQL + f"""
SELECT DISTINCT source_file, byte_offset, {_P11} FROM parsed
"""

ACCESS_LOG_REPORTS_SQL = f"""
SELECT 'bad' AS report, count(*)::BIGINT AS rows FROM ({SUSPICIOUS_URIS_SQL})
UNION ALL SELECT 'day', count(*)::BIGINT FROM ({TOP_10_DAYS_SQL})
UNION ALL SELECT 'session', count(*)::BIGINT FROM ({TOP_2_SESSIONS_SQL})
"""

HITS_PER_MINUTE_SQL = PARSED_ROWS_SQL + f"""
SELECT {_utc_ts("floor(ts / 60) * 60")} AS window_start, count(*)::BIGINT AS hits,
       coalesce(sum(bytes_n), 0)::BIGINT AS bytes
FROM parsed_t WHERE ts IS NOT NULL GROUP BY 1
"""

SUSPICIOUS_REQUESTS_PER_PLACE_SQL = RAW_ROWS_SQL + f"""
SELECT DISTINCT source_file, byte_offset, {_R9} FROM raw WHERE contains(request, '=http')
"""


# -- writers ----------------------------------------------------------------------------

def _written(rows: DataFrame, write: Callable[[DataFrame, str], object], out_dir: str) -> DataFrame:
    """Write the rows to ``out_dir`` and return them, computed once."""
    rows = stored(rows, "report-rows")
    write(rows, out_dir)
    return rows


def run_suspicious_uris(parsed: DataFrame, out_dir: str, marker: str = MARKER) -> DataFrame:
    """Write suspicious parsed rows as tab-separated text to a new folder, and
    return them."""
    return _written(suspicious_uris(parsed, marker), write_tuples, out_dir)


def run_suspicious_requests(raw: DataFrame, out_dir: str, marker: str = MARKER) -> DataFrame:
    """Replace ``out_dir`` with the suspicious raw rows (Ctrl-A separated,
    NULL as ``\\N``), and return them."""
    return _written(suspicious_requests(raw, marker), write_replacing, out_dir)


def run_top_days(parsed: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """Write the busiest days as tab-separated text to a new folder, and return
    them."""
    return _written(top_days(parsed, k), write_tuples, out_dir)


def run_top_days_raw(raw: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """Replace ``out_dir`` with the busiest days over raw rows, and return them."""
    return _written(top_days_raw(raw, k), write_replacing, out_dir)


def run_top_sessions(parsed: DataFrame, out_dir: str, k: int = 2, prefix: int = 5) -> DataFrame:
    """Write the busiest sessions as tab-separated text to a new folder, and
    return them."""
    return _written(top_sessions(parsed, k, prefix), write_tuples, out_dir)


def run_render_log_lines(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the rendered log lines as text to a new folder, and return them."""
    return _written(render_log_lines(raw), write_lines, out_dir)


def run_malformed_log_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Store the quarantined lines as their own Parquet table, and return it."""
    malformed_log_lines(lines).write.mode("errorifexists").parquet(out_dir)
    return lines.sparkSession.read.parquet(out_dir)


def run_dedup_log_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Store the de-duplicated lines as a Parquet table, and return it."""
    dedup_log_lines(lines).write.mode("errorifexists").parquet(out_dir)
    return lines.sparkSession.read.parquet(out_dir)


STATUS_MIX_PER_DAY_SQL = PARSED_ROWS_SQL + f"""
SELECT {_utc_date("ts")} AS day, count(*)::BIGINT AS hits,
       count(*) FILTER (WHERE left(status, 1) = '2')::BIGINT AS ok,
       count(*) FILTER (WHERE left(status, 1) = '3')::BIGINT AS redirects,
       count(*) FILTER (WHERE left(status, 1) = '4')::BIGINT AS client_errors,
       count(*) FILTER (WHERE left(status, 1) = '5')::BIGINT AS server_errors,
       count(*) FILTER (WHERE left(status, 1) NOT IN ('2', '3', '4', '5'))::BIGINT AS other,
       count(*) FILTER (WHERE left(status, 1) IN ('4', '5')) / count(*) AS error_share
FROM parsed_t WHERE ts IS NOT NULL GROUP BY 1
"""

AGENT_FAMILIES_SQL = PARSED_ROWS_SQL + f"""
SELECT regexp_extract(user_agent, '^[^/ ]*') AS family, count(*)::BIGINT AS hits,
       coalesce(sum(bytes_n), 0)::BIGINT AS bytes, count(DISTINCT remote_addr)::BIGINT AS addresses,
       count(*) FILTER (WHERE regexp_matches(lower(user_agent), '{"|".join(CRAWLER_MARKERS)}'))::BIGINT
         AS crawler_hits,
       count(*) FILTER (WHERE regexp_matches(lower(user_agent), '{"|".join(CRAWLER_MARKERS)}')) / count(*)
         AS crawler_share
FROM parsed_t GROUP BY 1
"""

CRAWLER_SESSIONS_SQL = PARSED_ROWS_SQL.replace(
    "FROM parsed)", f"FROM parsed WHERE regexp_matches(lower(user_agent), '{'|'.join(CRAWLER_MARKERS)}'))"
) + f"""
, e AS (SELECT remote_addr, user_agent, ts, bytes_n FROM parsed_t WHERE ts IS NOT NULL),
  g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800 THEN 1 ELSE 0 END AS nw
        FROM e WINDOW w AS (PARTITION BY remote_addr, user_agent ORDER BY ts)),
  s AS (SELECT *, sum(nw) OVER (PARTITION BY remote_addr, user_agent ORDER BY ts
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT remote_addr, user_agent, {_utc_ts("min(ts)")} AS session_start,
       {_utc_ts("max(ts)")} AS session_end, count(*)::BIGINT AS hits,
       coalesce(sum(bytes_n), 0)::BIGINT AS bytes,
       count(*) / greatest((max(ts) - min(ts)) / 60.0, 1.0) AS pages_per_minute
FROM s GROUP BY remote_addr, user_agent, sid
"""
