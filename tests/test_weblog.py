import glob
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from line_helpers import line_table, rows
from linecraft.operators import incremental
from linecraft.operators.sessions import gap_sessions
from linecraft.plans import weblog
from linecraft.sinks import read_replaced
from linecraft.sources.weblog import parsed_rows, raw_rows, register_raw_log_table

# Made-up access-log lines covering a suspicious URI, a "-" size, a common
# format line, a "-" time and a garbled line.
LOG = [
    '192.0.2.1 - ann [10/Oct/2011:23:55:36 -0700] "GET /a?u=http://example.net HTTP/1.1" 200 100 "-" "Mozilla/5.0"',
    '192.0.2.1 - - [11/Oct/2011:00:01:00 -0700] "GET /b HTTP/1.1" 304 - "http://example.org/?q=http" "Mozilla/4.0"',
    '192.0.2.2 - - [11/Oct/2012:08:00:00 +0000] "GET /c HTTP/1.0" 200 50',
    '192.0.2.3 - - - "GET /d HTTP/1.1" 200 7 "-" "curl/7.21"',
    "garbled",
]


@pytest.fixture
def log(spark):
    return line_table(spark, LOG, "/var/log/www000/access_log-20111011")


def test_raw_rows(log):
    got = rows(raw_rows(log))
    assert len(got) == 5
    assert got[0][3] == "[10/Oct/2011:23:55:36 -0700]" and got[0][8] == '"Mozilla/5.0"'
    assert got[1][6] == "-"
    assert got[2][7:] == (None, None)
    assert got[3][3] == "-"
    assert got[4] == (None,) * 9


def test_parsed_rows_drop_other_lines(log):
    got = rows(parsed_rows(log))
    assert len(got) == 2
    assert got[0] == ("192.0.2.1", "-", "ann", "10/Oct/2011:23:55:36 -0700", "GET",
                      "/a?u=http://example.net", "HTTP/1.1", "200", "100", "-", "Mozilla/5.0")


def test_trailing_carriage_return_must_match_too(spark):
    lines = line_table(spark, [LOG[0] + "\r"])
    assert rows(parsed_rows(lines)) == []
    assert rows(raw_rows(lines)) == [(None,) * 9]


def test_suspicious_in_uri_and_request_only(log):
    assert [r[5] for r in rows(weblog.suspicious_uris(parsed_rows(log)))] == ["/a?u=http://example.net"]
    assert len(rows(weblog.suspicious_requests(raw_rows(log)))) == 1
    assert rows(weblog.uri_regex_filter(parsed_rows(log))) == rows(weblog.suspicious_uris(parsed_rows(log)))


def test_days_parsed_and_raw(log):
    assert rows(weblog.top_days(parsed_rows(log))) == [("10/Oct", 1), ("11/Oct", 1)]
    assert rows(weblog.top_days_raw(raw_rows(log))) == [("11/Oct", 2), ("", 1), ("10/Oct", 1), (None, 1)]


def test_top_sessions_own_rows(log):
    assert rows(weblog.top_sessions(parsed_rows(log), k=2)) == [
        ("192.0.2.1", "Mozil", 2, 100.0, 100.0)]


def test_session_listing_files(spark, out_dir):
    # Made-up log lines with one hot address.
    random.seed(7)
    hosts = [f"10.0.0.{i}" for i in range(6)] + ["172.20.9.14"] * 30
    lines = [f'{random.choice(hosts)} - - [10/Oct/2011:00:00:0{i % 10} +0000] "GET /{i} HTTP/1.1" 200 {i} '
             f'"-" "{random.choice(["Mozilla/5.0", "curl/7", "Wget"])}"' for i in range(300)]
    raw = raw_rows(line_table(spark, lines))
    weblog.run_session_listing(raw, out_dir, partitions=4)
    seen = {}
    total = 0
    assert len(glob.glob(os.path.join(out_dir, "version=*"))) == 1
    for path in glob.glob(os.path.join(out_dir, "version=*", "part-*")):
        keys = [tuple(line.split("\x01")[:2]) for line in open(path, encoding="utf-8").read().splitlines()]
        total += len(keys)
        assert keys == sorted(keys)
        for k in set(keys):
            assert k not in seen, "a session spans two files"
            seen[k] = path
    assert total == 300


def test_access_log_reports(spark, log, out_dir):
    got = dict(rows(weblog.run_access_log_reports(log, out_dir)))
    assert got == {"bad": 1, "day": 2, "session": 1}
    bad = open(glob.glob(os.path.join(out_dir, "bad", "part-*"))[0]).read()
    assert bad.startswith("192.0.2.1\t-\tann\t10/Oct/2011")
    with pytest.raises(FileExistsError):
        weblog.run_access_log_reports(log, out_dir)


def test_render_round_trip(log):
    got = [r[0] for r in rows(weblog.render_log_lines(raw_rows(log)))]
    assert got[0] == LOG[0] and got[3] == LOG[3]
    assert got[2] == LOG[2] + " - -" and got[4] == " ".join(["-"] * 9)


def test_raw_table_sees_new_files(spark, out_dir):
    line_table(spark, LOG[:2]).write.parquet(out_dir)
    view = register_raw_log_table(spark, out_dir, "test_access_log")
    assert view.count() == 2
    line_table(spark, LOG[2:]).write.mode("append").parquet(out_dir)
    assert spark.sql("SELECT count(*), count(host) FROM test_access_log").first() == (5, 4)


def _brute_sessions(events, gap):
    out = []
    by_visitor = {}
    for addr, agent, ts, b in events:
        by_visitor.setdefault((addr, agent), []).append((ts, b))
    for (addr, agent), evs in by_visitor.items():
        evs.sort(key=lambda e: e[0])
        cur = None
        for ts, b in evs:
            if cur is None or ts - cur[1] > gap:
                if cur:
                    out.append((addr, agent, cur[0], cur[1], cur[2], cur[3]))
                cur = [ts, ts, 0, 0]
            cur[1] = ts
            cur[2] += 1
            cur[3] += b or 0
        out.append((addr, agent, cur[0], cur[1], cur[2], cur[3]))
    return sorted(out)


def test_gap_sessions_against_brute_force(spark):
    # Made-up events: a crawler with a third of the rows plus sparse visitors.
    import datetime as dt
    random.seed(3)
    base = dt.datetime(2011, 10, 9, 22, 0, tzinfo=dt.timezone.utc)
    events, lines = [], []
    for i in range(600):
        hot = i % 3 != 0
        addr = "172.20.9.14" if hot else f"10.0.0.{random.randint(1, 4)}"
        step = random.choice([10, 60, 1700, 1800, 1801, 4000]) if not hot else random.choice([1, 5, 900])
        base_i = base + dt.timedelta(seconds=random.randint(0, 3 * 86400)) if not hot else \
            base + dt.timedelta(seconds=i * step)
        size = random.choice(["-", str(random.randint(0, 999))])
        text = base_i.astimezone(dt.timezone(dt.timedelta(hours=-7))).strftime("%d/%b/%Y:%H:%M:%S -0700")
        lines.append(f'{addr} - - [{text}] "GET /x HTTP/1.1" 200 {size} "-" "agent"')
        events.append((addr, "agent", int(base_i.timestamp()), None if size == "-" else int(size)))
    lines += lines[:20]
    events += events[:20]
    got = rows(weblog.gap_sessions(parsed_rows(line_table(spark, lines))).select(
        "remote_addr", "user_agent", F.unix_seconds("session_start"), F.unix_seconds("session_end"),
        "hits", "bytes"))
    assert sorted(got) == _brute_sessions(events, 1800)


@pytest.mark.parametrize("gap", [0, 1, 7, 100])
def test_sessions_of_any_gap(spark, gap):
    """Times before 1970, missing times and missing visitors included."""
    random.seed(gap)
    events = [(random.choice(["a", "b", None]), random.randint(-400, 400), random.choice([None, 1, 5])) for _ in range(150)]
    given = spark.createDataFrame([*events, ("a", None, 3), (None, None, 3)], "who string, s bigint, n bigint")
    got = rows(gap_sessions(given, ["who"], "s", {"sum": "n"}, gap))
    expected = [(a, *x) for a, _, *x in _brute_sessions([(a or "", "", s, n) for a, s, n in events], gap)]
    assert sorted((a or "", *x) for a, *x in got) == expected


@pytest.mark.parametrize("share", [0.02, 0.0004])
def test_approx_top_uris_bounds(spark, share):
    random.seed(11)
    uris = ["/hot"] * 3000 + ["/warm"] * 300 + [f"/cold{i}" for i in range(6700)]
    random.shuffle(uris)
    df = spark.createDataFrame([(u,) for u in uris], "uri string").repartition(4)
    got = dict(rows(weblog.approx_top_uris(df, share)))
    true = Counter(uris)
    n = len(uris)
    assert {u for u, hits in true.items() if hits >= share * n} <= set(got)
    for u, est in got.items():
        assert true[u] >= share / 2 * n
        assert abs(est - true[u]) <= 0.001 * n


def test_incremental_load_split_runs_equals_one_run(spark, out_dir):
    a = line_table(spark, LOG[:3], "/var/log/www000/access_log-20111010")
    b = line_table(spark, LOG[3:] + LOG[:1], "/var/log/www000/access_log-20111011")
    weblog.run_incremental_log_load(a, out_dir)
    weblog.run_incremental_log_load(a.unionByName(b).unionByName(a), out_dir)
    assert weblog.run_incremental_log_load(a.unionByName(b), out_dir) is None
    loaded = rows(weblog.read_loaded_log(spark, out_dir))
    bad = rows(weblog.read_loaded_log(spark, out_dir, quarantined=True))
    assert len(loaded) == 3 and len(bad) == 3
    assert len(set((r[0], r[1]) for r in loaded + bad)) == 6


def test_incremental_load_deals_places_to_more_tasks_as_they_grow(spark, out_dir, monkeypatch):
    monkeypatch.setattr(incremental, "TASK_PLACES", 10)
    lines = line_table(spark, LOG[:1] * 200, "/var/log/www000/access_log-20111010")
    weblog.run_incremental_log_load(lines.unionByName(lines), out_dir)
    assert weblog.read_loaded_log(spark, out_dir).count() == 200
    assert len(glob.glob(f"{out_dir}/data/*/*/*.parquet")) > 15


def test_late_lines(spark):
    same_day = line_table(spark, LOG[:2], "/var/log/www000/access_log-20111011")
    assert rows(weblog.late_log_lines(same_day)) == [("/var/log/www000/access_log-20111011", 2, 0, None)]
    next_day = line_table(spark, LOG[:2], "/var/log/www000/access_log-20111012")
    assert rows(weblog.late_log_lines(next_day)) == [("/var/log/www000/access_log-20111012", 2, 2, 61464)]


def test_new_visitors(spark):
    lines = line_table(spark, [LOG[0], LOG[1], LOG[2]])
    got = sorted((str(d), v, n, r) for d, v, n, r in rows(weblog.new_visitors_per_day(parsed_rows(lines))))
    assert got == [("2011-10-11", 1, 1, 0)]


def _lines_of(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        out += open(path, encoding="utf-8").read().splitlines()
    return out


def test_writers_formats_and_modes(spark, log, out_dir):
    parsed, raw = parsed_rows(log), raw_rows(log)
    weblog.run_top_days(parsed, out_dir + "/days")
    assert sorted(_lines_of(out_dir + "/days")) == ["10/Oct\t1", "11/Oct\t1"]
    with pytest.raises(Exception):
        weblog.run_top_days(parsed, out_dir + "/days")
    weblog.run_top_days_raw(raw.limit(1), out_dir + "/raw_days")
    weblog.run_top_days_raw(raw, out_dir + "/raw_days")
    current = [r[0] for r in read_replaced(spark, out_dir + "/raw_days").collect()]
    assert sorted(current) == sorted(["11/Oct\x012", "\x011", "10/Oct\x011", "\\N\x011"])
    assert len(glob.glob(os.path.join(out_dir, "raw_days", "version=*"))) == 2
    weblog.run_suspicious_requests(raw, out_dir + "/bad")
    (bad,) = [r[0] for r in read_replaced(spark, out_dir + "/bad").collect()]
    assert bad.split("\x01")[4] == '"GET /a?u=http://example.net HTTP/1.1"'
    weblog.run_render_log_lines(raw, out_dir + "/render")
    assert _lines_of(out_dir + "/render")[0] == LOG[0]
    weblog.run_malformed_log_lines(log, out_dir + "/malformed")
    assert spark.read.parquet(out_dir + "/malformed").count() == 3


def test_writers_return_what_they_write(spark, log, out_dir):
    parsed = parsed_rows(log)
    found = weblog.run_suspicious_uris(parsed, out_dir + "/uris")
    assert rows(found) == rows(weblog.suspicious_uris(parsed))
    assert _lines_of(out_dir + "/uris") == ["\t".join(r) for r in rows(found)]
    top = weblog.run_top_sessions(parsed, out_dir + "/sessions")
    assert rows(top) == [("192.0.2.1", "Mozil", 2, 100.0, 100.0)]
    assert _lines_of(out_dir + "/sessions") == ["192.0.2.1\tMozil\t2\t100.0\t100.0"]
    twice = log.unionByName(log)
    assert sorted(rows(weblog.run_dedup_log_lines(twice, out_dir + "/lines"))) == sorted(rows(log))
    for run, source, name in [(weblog.run_suspicious_uris, parsed, "uris"), (weblog.run_top_sessions, parsed, "sessions"),
                              (weblog.run_dedup_log_lines, log, "lines")]:
        with pytest.raises(Exception, match="exists"):
            run(source, f"{out_dir}/{name}")
