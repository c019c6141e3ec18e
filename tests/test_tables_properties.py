"""Table jobs without reference SQL, checked on the real tables against
brute-force versions or their stated error bounds."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from linecraft import tables

# Java's grammar for Double.valueOf, after trimming characters up to U+0020.
_JAVA_DOUBLE = re.compile(
    r"[+-]?(?:NaN|Infinity|(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?\d+)[fFdD]?)", re.ASCII)


def java_double(text):
    t = text.strip("".join(chr(c) for c in range(0x21)))
    if not _JAVA_DOUBLE.fullmatch(t):
        return None
    body = t[:-1] if t[-1:] in "fFdD" else t
    if "x" in body.lower():
        return float.fromhex(body)
    return float(body)


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def kv(spark, sf_dir):
    keys = []
    for r in spark.read.parquet(f"{sf_dir}/kv_lines.parquet").collect():
        key, _, value = r.line.partition("\t")
        keys.append((key, value, java_double(key)))
    return keys


def _cmp(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def test_numeric_sort_against_python(spark, sf_dir, kv):
    got = [(_cmp(k), v) for k, v in tables.numeric_sort(spark, sf_dir).collect()]
    accepted = [(n, v) for _, v, n in kv if n is not None]
    expected = sorted(accepted, key=lambda kvp: (math.isnan(kvp[0]), 0.0 if math.isnan(kvp[0]) else kvp[0],
                                                 kvp[1].encode("utf-8")))
    assert got == [(_cmp(k), v) for k, v in expected]


def test_rejects_and_stats_against_python(spark, sf_dir, kv):
    rejects = dict(tables.numeric_key_rejects(spark, sf_dir).collect())
    assert rejects == dict(Counter(k for k, _, n in kv if n is None))
    stats = tables.numeric_key_stats(spark, sf_dir).first().asDict()
    nums = [n for _, _, n in kv if n is not None]
    finite = [n for n in nums if math.isfinite(n)]
    assert stats["accepted"] == len(nums) and stats["rejected"] == len(kv) - len(nums)
    assert stats["nan_keys"] == sum(math.isnan(n) for n in nums)
    assert stats["min_key"] == min(n for n in nums if not math.isnan(n))
    assert stats["max_key"] == max(n for n in nums if not math.isnan(n))
    assert math.isclose(stats["mean_key"], sum(finite) / len(finite), rel_tol=1e-12)
    hist = {b: (lo, n) for b, lo, n in tables.numeric_key_histogram(spark, sf_dir).collect()}
    expected = Counter(math.floor(n / 1000) for n in finite if abs(n) < 1e15)
    assert {b: n for b, (_, n) in hist.items()} == dict(expected)
    assert all(lo == b * 1000.0 for b, (lo, _) in hist.items())


def test_key_quantiles_within_rank_error(spark, sf_dir, kv):
    finite = sorted(n for _, _, n in kv if n is not None and math.isfinite(n))
    got = dict(tables.approx_numeric_key_quantiles(spark, sf_dir).collect())
    assert sorted(got) == [0.01, 0.25, 0.5, 0.75, 0.99]
    n = len(finite)
    for q, v in got.items():
        lo, hi = np.searchsorted(finite, v, "left"), np.searchsorted(finite, v, "right")
        assert lo - 0.001 * n - 1 <= q * n <= hi + 0.001 * n + 1


def test_approx_reports_within_error(spark, sf_dir):
    exact = {r.day: r.visitors for r in tables.daily_hits_utc(spark, sf_dir).collect()}
    est = dict(tables.approx_distinct_visitors_per_day(spark, sf_dir).collect())
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    words = tables.word_count(spark, sf_dir).collect()
    west, total = tables.approx_distinct_words(spark, sf_dir).first()
    assert abs(west - len(words)) <= 0.05 * len(words) and total == sum(c for c, _ in words)
    parsed = tables.parsed(spark, sf_dir).select("uri").collect()
    true = Counter(r.uri for r in parsed)
    n = len(parsed)
    got = dict(tables.approx_top_uris(spark, sf_dir).collect())
    assert {u for u, c in true.items() if c >= 0.01 * n} <= set(got)
    assert all(true[u] >= 0.005 * n and abs(true[u] - c) <= 0.001 * n for u, c in got.items())


def test_bytes_quantiles_within_rank_error(spark, sf_dir):
    from pyspark.sql import functions as F
    from linecraft.plans import weblog
    timed = weblog._timed(tables.parsed(spark, sf_dir)).withColumn("b", weblog.bytes_n())
    per_day = {}
    for r in timed.filter(F.col("ts_s").isNotNull() & F.col("b").isNotNull()).select(
            F.floor(F.col("ts_s") / 86400).alias("d"), "b").collect():
        per_day.setdefault(r.d, []).append(r.b)
    got = tables.approx_bytes_quantiles_per_day(spark, sf_dir).collect()
    assert len(got) == len(per_day)
    for r in got:
        vals = sorted(per_day[(r.day - __import__("datetime").date(1970, 1, 1)).days])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo - 0.01 * len(vals) - 1 <= q * len(vals) <= hi + 0.01 * len(vals) + 1


def test_graph_jobs_on_real_edges(spark, sf_dir):
    edges = tables.referer_uri_edges(spark, sf_dir).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        a, b = find(e.referer), find(e.uri)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comps = {r.node: (r.component, r.size) for r in tables.referer_components(spark, sf_dir).collect()}
    sizes = Counter(find(x) for x in parent)
    assert set(comps) == set(parent)
    for x in parent:
        assert comps[x] == (find(x), sizes[find(x)])
    ranks = dict(tables.referer_page_rank(spark, sf_dir).collect())
    assert abs(sum(ranks.values()) - 1) < 1e-9
    site = "http://www.site.example/"
    w = Counter()
    for e in edges:
        if e.referer.startswith(site):
            w[(e.referer[len(site) - 1:], e.uri)] += e.hits
    out = Counter()
    for (s, _), h in w.items():
        out[s] += h
    nn = len(ranks)
    dangling = sum(r for p, r in ranks.items() if out[p] == 0)
    inflow = Counter()
    for (s, d), h in w.items():
        inflow[d] += ranks[s] * h / out[s]
    for p, r in ranks.items():
        assert abs(r - (0.15 / nn + 0.85 * (inflow[p] + dangling / nn))) < 1e-10


def test_session_clusters_fixed_point_on_real_sessions(spark, sf_dir):
    got = tables.session_clusters(spark, sf_dir).collect()
    pts = np.array([[r.f1, r.f2, r.f3] for r in got])
    labels = np.array([r.cluster for r in got])
    centres = {c: pts[labels == c].mean(axis=0) for c in set(labels)}
    assert len(centres) <= 8 and set(labels) <= set(range(8))
    for p, c in zip(pts, labels):
        d = {k: np.linalg.norm(p - v) for k, v in centres.items()}
        assert d[c] <= min(d.values()) + 1e-9


def test_forecast_and_anomalies_on_real_log(spark, sf_dir):
    fc = tables.daily_traffic_forecast(spark, sf_dir).collect()
    assert len(fc) == 7 and all(r.forecast_hits is None or r.low <= r.forecast_hits <= r.high for r in fc)
    scores = tables.anomalous_visitors(spark, sf_dir).collect()
    assert len(scores) == tables.parsed(spark, sf_dir).select("remote_addr").distinct().count()
    assert all(s.score >= 0 for s in scores)


def test_reports_equal_the_queries_run_alone(spark, sf_dir, tmp_path):
    import glob

    from linecraft.plans import weblog
    from linecraft.sinks import render_delimited
    from linecraft.sources.lines import read_line_table

    out = str(tmp_path / "reports")
    lines = read_line_table(spark, f"{sf_dir}/weblog_lines.parquet")
    counts = dict(weblog.run_access_log_reports(lines, out).collect())
    parsed = tables.parsed(spark, sf_dir)
    alone = {"bad": weblog.suspicious_uris(parsed), "day": weblog.top_days(parsed),
             "session": weblog.top_sessions(parsed)}
    for name, df in alone.items():
        written = []
        for path in glob.glob(f"{out}/{name}/part-*"):
            written += open(path, encoding="utf-8").read().splitlines()
        expected = [r[0] for r in df.select(render_delimited(df)).collect()]
        assert sorted(written) == sorted(expected)
        assert counts[name] == len(expected)


def test_grep_law_kept_plus_no_match_is_input(spark, sf_dir):
    from linecraft.plans import text
    from linecraft.sources.lines import read_line_table

    lines = read_line_table(spark, f"{sf_dir}/text_lines.parquet")
    total = lines.count()
    for term in ("License", "", "the", "zzzz-not-there"):
        kept = text.grep(lines, term).count()
        counters = text.grep_counters(lines, term).first()
        assert kept == counters["matched"] and kept + counters["no_match"] == total
