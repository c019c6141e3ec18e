import os
import random
import tempfile

from pyspark.sql import functions as F

from line_helpers import line_table
from linecraft.plans import text, weblog
from linecraft.sources.weblog import parsed_rows
from linecraft.streaming import jobs

NOW = {"availableNow": True}


def _split_into_files(spark, lines, folder, parts):
    """Write ``lines`` as up to ``parts`` Parquet files, in table order, and
    return the file paths in that order."""
    rows = lines.collect()
    size = max(1, len(rows) // parts + 1)
    files = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if not chunk:
            continue
        sub = f"{folder}/chunk{i:03d}"
        spark.createDataFrame(chunk, lines.schema).coalesce(1).write.parquet(sub)
        files += [os.path.join(sub, f) for f in sorted(os.listdir(sub)) if f.endswith(".parquet")]
    return files


def _deliver(files, watched):
    os.makedirs(watched, exist_ok=True)
    for i, f in enumerate(files):
        os.link(f, os.path.join(watched, f"{os.path.basename(os.path.dirname(f))}-{i}.parquet"))


def _run_in_two_stops(spark, lines, start, read, **kw):
    """Stream the first half of the files, stop, then the rest from the same
    checkpoint, one file per micro-batch."""
    work = tempfile.mkdtemp(prefix="stream-test-")
    files = _split_into_files(spark, lines, f"{work}/staged", 6)
    watched = f"{work}/in"
    for chunk in (files[:3], files[3:]):
        _deliver(chunk, watched)
        source = jobs.read_line_stream(spark, watched, max_files_per_trigger=1)
        start(source, f"{work}/out", f"{work}/cp", trigger=NOW, **kw).awaitTermination()
    return read(spark, f"{work}/out")


def _same(a, b):
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_word_count_stream_equals_batch(spark):
    # Made-up prose lines, with copies.
    sample = [f"the cat {i % 7} The dog_{i % 3}" for i in range(60)] + ["", "Café"] * 5
    lines = line_table(spark, sample)
    _same(_run_in_two_stops(spark, lines, jobs.start_word_count, jobs.read_word_count), text.word_count(lines))


def test_grep_stream_keeps_counter(spark):
    sample = [f"line {i} {'License' if i % 4 == 0 else ''}" for i in range(40)]
    lines = line_table(spark, sample)
    work = tempfile.mkdtemp(prefix="grep-stream-")
    _deliver(_split_into_files(spark, lines, f"{work}/staged", 4), f"{work}/in")
    q = jobs.start_grep(jobs.read_line_stream(spark, f"{work}/in", 1), "License", f"{work}/out",
                        f"{work}/cp", trigger=NOW)
    q.awaitTermination()
    _same(jobs.read_grep(spark, f"{work}/out"), text.grep(lines, "License"))
    assert tuple(jobs.read_grep_counters(spark, f"{work}/out").first()) == (10, 30)


def _log_lines(spark, n=300, seed=5):
    # Made-up access-log lines: a busy crawler address, a few visitors, attempts and copies.
    import datetime as dt
    random.seed(seed)
    base = dt.datetime(2011, 10, 9, 22, 0, tzinfo=dt.timezone.utc)
    out = []
    for i in range(n):
        addr = "172.20.9.14" if i % 3 else f"10.0.0.{random.randint(1, 5)}"
        t = base + dt.timedelta(seconds=random.choice([i * 400, random.randint(0, 200000)]))
        stamp = t.astimezone(dt.timezone(dt.timedelta(hours=-7))).strftime("%d/%b/%Y:%H:%M:%S -0700")
        uri = "/a?u=http://evil" if i % 17 == 0 else f"/p{i % 9}"
        out.append(f'{addr} - - [{stamp}] "GET {uri} HTTP/1.1" 200 {random.choice(["-", "12", "900"])} '
                   f'"-" "Mozilla/5.0"')
    out += ["garbled", out[3], out[17]]
    return line_table(spark, out, "/var/log/www000/access_log-20111010")


def test_gap_sessions_stream_with_late_lines_equals_batch(spark):
    lines = _log_lines(spark)
    got = _run_in_two_stops(spark, lines, jobs.start_gap_sessions, jobs.read_gap_sessions)
    _same(got, weblog.gap_sessions(parsed_rows(lines)))


def test_gap_sessions_stream_with_compaction_equals_batch(spark):
    lines = _log_lines(spark, seed=12)
    got = _run_in_two_stops(spark, lines, jobs.start_gap_sessions, jobs.read_gap_sessions, compact_every=2)
    _same(got, weblog.gap_sessions(parsed_rows(lines)))


def test_minute_and_day_streams_equal_batch(spark):
    lines = _log_lines(spark, seed=9)
    got = _run_in_two_stops(spark, lines, jobs.start_top_days, jobs.read_top_days)
    _same(got, weblog.top_days(parsed_rows(lines)))
    minutes = _run_in_two_stops(spark, lines, jobs.start_hits_per_minute, jobs.read_hits_per_minute)
    expected = (weblog._timed(parsed_rows(lines)).filter(F.col("ts_s").isNotNull())
                .groupBy(weblog.truncate_seconds(F.col("ts_s"), 60).alias("window_start"))
                .agg(F.count(F.lit(1)).alias("hits"),
                     F.coalesce(F.sum(weblog.bytes_n()), F.lit(0)).cast("long").alias("bytes")))
    _same(minutes, expected)


def test_ingest_and_alert_streams_count_each_place_once(spark):
    lines = _log_lines(spark, seed=2)
    doubled = lines.unionByName(lines.limit(40))
    ingested = _run_in_two_stops(spark, doubled, jobs.start_weblog_ingest, jobs.read_weblog_ingest)
    assert ingested.count() == parsed_rows(lines).count()
    alerts = _run_in_two_stops(spark, doubled, jobs.start_suspicious_requests, jobs.read_suspicious_requests)
    assert alerts.count() == alerts.select("source_file", "byte_offset").distinct().count() > 0
