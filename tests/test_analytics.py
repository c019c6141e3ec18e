import math
import random

import numpy as np
from pyspark.sql import functions as F

from line_helpers import line_table, rows
from linecraft.plans import analytics
from linecraft.sources.weblog import parsed_rows


def edges(spark, pairs):
    return spark.createDataFrame([(a, b, w) for a, b, w in pairs], "referer string, uri string, hits bigint")


def test_components_against_union_find(spark):
    random.seed(4)
    pairs = [(f"n{random.randint(0, 40)}", f"n{random.randint(0, 40)}", 1) for _ in range(35)]
    pairs += [("chain0", "chain1", 1), ("chain1", "chain2", 1), ("chain2", "chain3", 1), ("solo", "solo", 1)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, _ in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for a, b, _ in pairs for x in (a, b)}
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    expected = sorted((x, min(g), len(g)) for g in groups.values() for x in g)
    got = sorted(rows(analytics.referer_components(edges(spark, pairs))))
    assert got == expected
    assert ("solo", "solo", 1) in got


def test_page_rank_against_power_iteration(spark):
    site = "http://www.site.example"
    pairs = [(site + "/a", "/b", 3), (site + "/a", "/c", 1), (site + "/b", "/c", 2), (site + "/c", "/a", 1),
             (site + "/c", "/c", 1), (site + "/b", "/d", 1), ("http://other.example/x", "/a", 9),
             (site + "/d", "/e", 1)]
    got = dict(rows(analytics.referer_page_rank(edges(spark, pairs))))
    nodes = sorted({"/a", "/b", "/c", "/d", "/e"})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((5, 5))
    for a, b, h in pairs:
        if a.startswith(site + "/"):
            w[idx[a[len(site):]], idx[b]] += h
    r = np.full(5, 0.2)
    for _ in range(2000):
        out = w.sum(axis=1)
        flow = np.zeros(5)
        for i in range(5):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        dangling = sum(r[i] for i in range(5) if out[i] == 0)
        r = 0.15 / 5 + 0.85 * (flow + dangling / 5)
    assert abs(sum(got.values()) - 1) < 1e-9
    for n in nodes:
        assert abs(got[n] - r[idx[n]]) < 1e-9


def test_session_clusters_fixed_point(spark):
    # Made-up log lines with mixed sizes and agents.
    random.seed(8)
    lines = []
    for i in range(400):
        addr = f"10.0.{i % 20}.{i % 7}"
        size = random.choice(["-", str(random.randint(1, 100)), str(random.randint(1000, 90000))])
        agent = random.choice(["Mozilla/5.0", "curl/7", "Wget/1"])
        lines.append(f'{addr} - - [10/Oct/2011:00:00:00 +0000] "GET / HTTP/1.1" 200 {size} "-" "{agent}"')
    got = analytics.session_clusters(parsed_rows(line_table(spark, lines)), k=4).collect()
    pts = np.array([[r.f1, r.f2, r.f3] for r in got])
    labels = np.array([r.cluster for r in got])
    centres = {c: pts[labels == c].mean(axis=0) for c in set(labels)}
    assert len(centres) <= 4
    for p, c in zip(pts, labels):
        d = {k: np.linalg.norm(p - v) for k, v in centres.items()}
        assert d[c] <= min(d.values()) + 1e-9


def test_forecast_and_anomalies_run(spark):
    # Made-up daily traffic plus one attacking address.
    lines = [f'10.0.0.{i % 5} - - [{d:02d}/Oct/2011:10:00:00 +0000] "GET /{i} HTTP/1.1" 200 10 "-" "a"'
             for d in range(1, 29) for i in range(d % 7 + 1)]
    lines += ['6.6.6.6 - - [20/Oct/2011:03:00:00 +0000] "GET /x?u=http://evil HTTP/1.1" 404 1 "-" "b"'] * 30
    parsed = parsed_rows(line_table(spark, lines))
    fc = analytics.daily_traffic_forecast(parsed).orderBy("day").collect()
    assert [str(r.day) for r in fc] == [f"2011-10-{d}" for d in range(29, 32)] + [f"2011-11-0{d}" for d in range(1, 5)]
    assert all(r.history_days == 4 for r in fc)
    scores = {r.remote_addr: r for r in analytics.anomalous_visitors(parsed).collect()}
    assert scores["6.6.6.6"].unusual and max(s.score for s in scores.values()) == scores["6.6.6.6"].score
