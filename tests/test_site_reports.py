"""Reports on a site's errors, links and visitors, against plain versions."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from line_helpers import line_table, rows
from linecraft.plans import analytics, weblog
from linecraft.sources.weblog import parsed_rows

START = datetime(2011, 10, 10, tzinfo=timezone.utc)


def made_up_log(seed, n, minutes):
    """Made-up requests: (time, address, uri, status, referer)."""
    r = random.Random(seed)
    return [(START + timedelta(seconds=r.randrange(minutes * 60)), f"10.0.0.{r.randrange(9)}", f"/{r.randrange(6)}",
             r.choice(["200", "302", "404", "404", "500", "503"]), r.choice(["-", "", "http://a.example/", "http://b.example/"]))
            for _ in range(n)]


def as_lines(requests):
    return [f'{a} - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET {u} HTTP/1.1" {s} 10 "{ref}" "agent"' for t, a, u, s, ref in requests]


BAD_TIME = '9.9.9.9 - - [99/Foo/2011:00:00:00 +0000] "GET /0 HTTP/1.1" {} 10 "http://a.example/" "agent"'


def test_error_bursts(spark):
    log = made_up_log(1, 150, 400)
    lines = line_table(spark, as_lines(log) + [BAD_TIME.format(500), "not a log line"])
    errors = Counter(int((t - START).total_seconds()) // 60 for t, _, _, s, _ in log if s[0] == "5")
    expected = {}
    for m, n in errors.items():
        before = sum(errors[m - i] for i in range(1, 31))
        if n * 30 > before * 4:
            expected[int(START.timestamp()) // 60 + m] = (n, before / 30)
    for given in (lines, lines.unionByName(lines)):
        got = {int(r.minute.timestamp()) // 60: (r.errors, r.baseline)
               for r in weblog.error_bursts(given, window=30, factor=4).collect()}
        assert got == expected and 0 < len(got) < len(errors)


def test_broken_links(spark):
    log = made_up_log(2, 200, 30) + [(START, "10.0.0.1", "/never", "404", "http://a.example/")] * 2
    expected = {}
    for t, _, uri, status, referer in log:
        if status == "404" and referer not in ("-", "") and all(t > w for w, _, u, s, _ in log if u == uri and s[0] in "23"):
            n, last = expected.get((referer, uri), (0, t))
            expected[referer, uri] = n + 1, max(last, t)
    found = weblog.broken_links(parsed_rows(line_table(spark, as_lines(log) + [BAD_TIME.format(404)])))
    got = {(r.referer, r.uri): (r.hits, int(r.last_seen.timestamp())) for r in found.collect()}
    assert got == {k: (n, int(t.timestamp())) for k, (n, t) in expected.items()}
    assert got["http://a.example/", "/never"][0] == 2


def test_visitor_retention(spark):
    log = made_up_log(3, 25, 60 * 24 * 40)
    weeks = {}
    for t, address, *_ in log:
        weeks.setdefault(address, set()).add((t - timedelta(days=t.weekday())).date())
    expected = Counter((min(w), (x - min(w)).days // 7) for w in weeks.values() for x in w)
    found = weblog.visitor_retention(parsed_rows(line_table(spark, as_lines(log) * 2 + [BAD_TIME.format(200)])))
    assert {(a, b): n for a, b, n in rows(found)} == dict(expected)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"n{i:03}", f"n{i + 1:03}") for i in range(250)], "referer string, uri string")
    assert {(c, n) for _, c, n in rows(analytics.referer_components(links))} == {("n000", 251)}


def test_forecast_leaves_out_an_unfinished_day_and_stray_dates(spark):
    """A made-up log of 28 full days, one that has just begun and a row of 2030."""
    times = [START + timedelta(days=d, hours=h) for d in range(28) for h in range(0, 24, 2)]
    times += [START + timedelta(days=28, minutes=m) for m in range(5)] + [datetime(2030, 1, 1, tzinfo=timezone.utc)]
    log = [(t, "10.0.0.1", "/", "200", "-") for t in times]
    found = analytics.daily_traffic_forecast(parsed_rows(line_table(spark, as_lines(log)))).orderBy("day").collect()
    assert str(found[0].day) == "2011-11-07" and len(found) == 7
    assert all(abs(r.forecast_hits - 12) < 1e-9 and r.low == r.high == 12 and r.history_days == 4 for r in found)
    assert analytics.daily_traffic_forecast(parsed_rows(line_table(spark, ["no log line"]))).count() == 0


def test_entry_and_exit_pages(spark):
    log = made_up_log(5, 400, 60 * 24 * 3)
    log += [(log[0][0], a, u, s, r) for _, a, u, s, r in log[:40]]
    lines = line_table(spark, as_lines(log) + [BAD_TIME.format(200)])
    entries, exits, bounces, visits = Counter(), Counter(), Counter(), 0
    for address in {a for _, a, *_ in log}:
        # The sort is stable, so requests of the same second stay in file order.
        own = sorted(((t, u) for t, a, u, *_ in log if a == address), key=lambda x: x[0])
        cuts = [0, *(i for i in range(1, len(own)) if own[i][0] - own[i - 1][0] > timedelta(minutes=30)), len(own)]
        for i, j in zip(cuts, cuts[1:]):
            entries[own[i][1]] += 1
            exits[own[j - 1][1]] += 1
            bounces[own[i][1]] += j - i == 1
            visits += 1
    expected = {(u, entries[u], exits[u], bounces[u]) for u in entries | exits}
    for given in (lines, lines.unionByName(lines)):
        assert set(rows(weblog.entry_exit_pages(given))) == expected
    assert sum(entries.values()) == visits == weblog.gap_sessions(parsed_rows(lines)).count()


def test_requests_are_shuffled_once_before_visits_are_merged(spark):
    """By visitor and slot, by visitor, by page."""
    found = weblog.entry_exit_pages(line_table(spark, as_lines(made_up_log(5, 9, 60))))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3


def test_ends_of_visits_with_copies_and_odd_requests(spark):
    """Made-up requests: copies are one request, two in the same second are not,
    and empty agents and unreadable times are allowed."""
    a, b, c = as_lines([(START, f"10.0.0.{i}", f"/{i}", "200", "-") for i in (1, 2, 3)])
    twice = line_table(spark, [a, b, b.replace("GET /2", "GET /0"), c.replace('"agent"', '""'), BAD_TIME.format(200), "no log line"])
    assert set(rows(weblog.entry_exit_pages(twice.unionByName(twice)))) == {
        ("/1", 1, 1, 1), ("/2", 1, 0, 0), ("/0", 0, 1, 0), ("/3", 1, 1, 1)}
    assert rows(weblog.entry_exit_pages(line_table(spark, ["no log line"]))) == []


def test_attack_follow_up(spark):
    log = made_up_log(6, 300, 600)
    # Made-up attempts: one address tries twice, another once, and a marker in a referer is none.
    attempts = {20: "10.0.0.2", 150: "10.0.0.2", 100: "10.0.0.7"}
    for i, address in attempts.items():
        log[i] = (log[i][0], address, "/x?f=http://bad.example/", "200", "-")
    log[30] = (*log[30][:4], "http://s.example/?q=http+x")
    lines = line_table(spark, as_lines(log) + [BAD_TIME.format(200)])
    began = {a: min(log[i][0] for i, b in attempts.items() if a == b) for a in attempts.values()}
    expected = {(a, int(t.timestamp()), int((t - began[a]).total_seconds()), "=http" in u, u)
                for t, a, u, *_ in log if a in began and t >= began[a]}
    found = weblog.attack_follow_up(lines.unionByName(lines)).collect()
    assert {(r.remote_addr, int(r.ts.timestamp()), r.seconds_after, r.attempt, r.uri) for r in found} == expected
    assert len({(r.source_file, r.byte_offset) for r in found}) == len(found) and sum(r.attempt for r in found) == 3
