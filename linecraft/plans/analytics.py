"""Graph, clustering, forecasting and scoring jobs over access logs.

All of them are iterative or statistical, but each step is an ordinary Spark
job over DataFrames: joins and aggregations partitioned by node or visitor.
Iterative jobs write every round to a fresh folder under the work root and
read it back, which cuts the lineage and keeps each round's plan small.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.logtime import utc_date_of_seconds
from linecraft.operators.components import connected_components
from linecraft.plans.weblog import _drop_invalid, _timed, _valid, bytes_n, session_stats
from linecraft.session import new_run_dir

SITE = "http://www.site.example"


# -- connected components -----------------------------------------------------------

def referer_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected graph whose nodes are the
    referer and URI strings of ``edges`` (``referer``, ``uri``):
    ``(node, component, size)``, the component named by its smallest node.
    See ``linecraft.operators.components`` for the plan."""
    found = connected_components(edges.select(F.col("referer").alias("a"), F.col("uri").alias("b")))
    run = new_run_dir(edges.sparkSession, "referer-components")
    found.write.parquet(run)
    found = edges.sparkSession.read.parquet(run)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").select("node", "component", "size")


# -- PageRank -------------------------------------------------------------------------

def referer_page_rank(edges: DataFrame, site: str = SITE, damping: float = 0.85,
                      tolerance: float = 1e-10) -> DataFrame:
    """Weighted PageRank over the site's internal links: ``(page, rank)``.

    A link runs from the referer's path (for referers starting with ``site``
    followed by ``/``) to the requested URI, weighted by hits.  Each
    iteration sends every page's rank along its out-links in proportion to
    their weights, spreads the rank of pages without out-links evenly, and
    adds the teleport share; iterations stop when no rank moves by more than
    ``tolerance`` of itself, whatever the size of the graph.  Ranks sum to 1.
    """
    spark = edges.sparkSession
    run = new_run_dir(spark, "page-rank")
    prefix = site + "/"
    internal = (edges.filter(F.col("referer").startswith(prefix))
                .select(F.substring("referer", len(site) + 1, 1 << 30).alias("src"),
                        F.col("uri").alias("dst"), F.col("hits").cast("double").alias("w"))
                .groupBy("src", "dst").agg(F.sum("w").alias("w")))
    internal.write.parquet(f"{run}/internal")
    internal = spark.read.parquet(f"{run}/internal")
    out_w = internal.groupBy("src").agg(F.sum("w").alias("out"))
    links = internal.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    links.write.parquet(f"{run}/links")
    links = spark.read.parquet(f"{run}/links")
    nodes = (links.select(F.col("src").alias("page"))
             .unionByName(links.select(F.col("dst").alias("page"))).distinct())
    nodes.write.parquet(f"{run}/nodes")
    nodes = spark.read.parquet(f"{run}/nodes")
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    has_out = links.select(F.col("src").alias("page")).distinct().withColumn("has_out", F.lit(True))
    base = nodes.join(has_out, "page", "left").select("page", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    path = f"{run}/rank-0"
    base.withColumn("rank", F.lit(1.0 / n)).withColumn("delta", F.lit(float("inf"))).write.parquet(path)
    for step in count(1):
        ranks = spark.read.parquet(path)
        # One pass over the stored ranks gives both the rank held by pages
        # without out-links and the largest change of the last iteration.
        stats = ranks.agg(F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)),
                          F.max("delta")).first()
        dangling, moved = stats[0], stats[1]
        if moved <= tolerance:
            break
        flow = (links.join(ranks.select(F.col("page").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("page")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        new = (ranks.join(flow, "page", "left")
               .select("page", "has_out", F.col("rank").alias("old"),
                       ((1 - damping) / n + damping * (F.coalesce("inflow", F.lit(0.0)) + dangling / n))
                       .alias("rank")))
        path = f"{run}/rank-{step}"
        new.select("page", "has_out", "rank", (F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta")) \
            .write.parquet(path)
    return spark.read.parquet(path).select("page", "rank")


# -- session clusters -------------------------------------------------------------------

def session_features(parsed: DataFrame, prefix: int = 5) -> DataFrame:
    """Every session of ``session_stats`` with log-scaled features
    ``f1 = ln(1 + cnt)``, ``f2 = ln(1 + avg_bytes)``, ``f3 = ln(1 + max_bytes)``
    (missing sizes as 0)."""
    s = session_stats(parsed, prefix)
    return s.select("remote_addr", "user_agent",
                    F.log1p(F.col("cnt").cast("double")).alias("f1"),
                    F.log1p(F.coalesce("avg_bytes", F.lit(0.0))).alias("f2"),
                    F.log1p(F.coalesce("max_bytes", F.lit(0.0))).alias("f3"))


def session_clusters(parsed: DataFrame, k: int = 8, seed: int = 1, max_iter: int = 1000) -> DataFrame:
    """Sessions grouped into ``k`` behaviour clusters with Spark ML's k-means
    (Lloyd iterations over distributed data, k-means|| start):
    ``(remote_addr, user_agent, f1, f2, f3, cluster)``.

    The tolerance is 0, so iterations stop only when no centre moves: every
    centre is then the mean of its members and every session sits in the
    cluster of its nearest centre.  Raises an error if ``max_iter`` iterations
    do not get there.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spark = parsed.sparkSession
    run = new_run_dir(spark, "session-features")
    session_features(parsed).write.parquet(run)
    feats = spark.read.parquet(run)
    vectors = VectorAssembler(inputCols=["f1", "f2", "f3"], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features",
                   predictionCol="cluster").fit(vectors)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"the clusters did not settle in {max_iter} iterations")
    return (model.transform(vectors)
            .select("remote_addr", "user_agent", "f1", "f2", "f3", F.col("cluster").cast("int")))


# -- forecast ---------------------------------------------------------------------------

def daily_traffic_forecast(parsed: DataFrame, horizon: int = 7, fading: float = 0.8) -> DataFrame:
    """Request counts forecast for the ``horizon`` days after the last full day
    of the log: ``(day, weekday, forecast_hits, low, high, history_days)``.

    A seasonal mean: each future day gets the mean of the counts of all earlier
    days of its weekday, a day's weight falling by ``fading`` per week of age,
    with the smallest and largest count as a band.

    The log ends at the last day with at least a tenth of the median day's
    requests, so stray rows with future dates do not move the forecast.  That
    day is left out if its requests stop earlier than they do on nine days in
    ten: it is still being written.
    """
    spark = parsed.sparkSession
    run = new_run_dir(spark, "daily-counts")
    (_timed(parsed).groupBy(utc_date_of_seconds(F.col("ts_s")).alias("day"))
     .agg(_valid(), F.count(F.lit(1)).alias("hits"), F.max(F.pmod("ts_s", F.lit(86400))).alias("until"))
     .transform(_drop_invalid).write.parquet(run))
    daily = spark.read.parquet(run)
    usual = daily.agg(F.percentile_approx("hits", 0.5).alias("hits"), F.percentile_approx("until", 0.1).alias("until")).first()
    end = daily.filter(F.col("hits") * 10 >= F.lit(usual["hits"])).agg(F.max(F.struct("day", "until"))).first()[0]
    last, until = end or (None, None)
    full = daily.filter(F.col("day") < F.lit(last) if end and until < usual["until"] else F.col("day") <= F.lit(last))
    future = (full.agg(F.max("day").alias("last"))
              .select("last", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("day"))
              .withColumn("dow", F.dayofweek("day")))
    # The floor keeps very old days from having no weight at all.
    weight = F.greatest(F.pow(F.lit(fading), F.floor(F.datediff(F.lit(last), "day") / 7)), F.lit(1e-12))
    history = (full.withColumn("weight", weight).groupBy(F.dayofweek("day").alias("dow"))
               .agg((F.sum(F.col("hits") * F.col("weight")) / F.sum("weight")).alias("forecast_hits"),
                    F.min("hits").cast("double").alias("low"), F.max("hits").cast("double").alias("high"),
                    F.count(F.lit(1)).alias("history_days")))
    return (future.join(history, "dow", "left")
            .select("day", F.date_format("day", "EEEE").alias("weekday"), "forecast_hits", "low", "high",
                    F.coalesce("history_days", F.lit(0)).alias("history_days")))


# -- anomalous visitors -------------------------------------------------------------------

def anomalous_visitors(parsed: DataFrame, marker: str = "=http", threshold: float = 3.5) -> DataFrame:
    """Per address, a behaviour profile and an anomaly score:
    ``(remote_addr, hits, uris, agents, error_rate, suspicious, night_share,
    mean_bytes, score, unusual)``.

    Each feature (log-scaled volumes, error share, remote-file-inclusion
    attempts, share of requests between 00:00 and 06:00 UTC) is turned into
    a robust z-score, ``(x - median) / (1.4826 * MAD)``, over all addresses
    (the standard deviation stands in when the MAD is 0, as for rare events;
    a feature that never varies adds nothing);
    the score sums the positive ones, so only unusually *high* activity
    counts.  ``unusual`` marks scores above ``threshold``.  The profile (one
    row per address) is stored once; all medians come from one quantile-sketch
    aggregate over it and all spreads from a second, as a handful of numbers,
    rather than a join.
    """
    status = F.col("status")
    hour = F.floor(F.pmod(F.col("ts_s"), 86400) / 3600)
    prof = (_timed(parsed).groupBy("remote_addr").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("uri").alias("uris"),
        F.count_distinct("user_agent").alias("agents"),
        (F.count_if(status.startswith("4") | status.startswith("5")) / F.count(F.lit(1))).alias("error_rate"),
        F.count_if(F.col("uri").contains(marker)).alias("suspicious"),
        (F.count_if(hour < 6) / F.greatest(F.count("ts_s"), F.lit(1))).alias("night_share"),
        F.avg(bytes_n()).alias("mean_bytes")))
    feats = {"hits": F.log1p("hits"), "uris": F.log1p("uris"), "agents": F.log1p("agents"),
             "error_rate": F.col("error_rate"), "suspicious": F.log1p("suspicious"),
             "night_share": F.col("night_share")}
    spark = parsed.sparkSession
    run = new_run_dir(spark, "visitor-profiles")
    prof.select("*", *[e.alias(f"x_{n}") for n, e in feats.items()]).write.parquet(run)
    scored = spark.read.parquet(run)
    medians = scored.agg(*[F.percentile_approx(f"x_{n}", 0.5, 10000).alias(n) for n in feats]).first()
    spreads = scored.agg(
        *[F.percentile_approx(F.abs(F.col(f"x_{n}") - F.lit(medians[n])), 0.5, 10000).alias(f"mad_{n}")
          for n in feats],
        *[F.stddev_pop(f"x_{n}").alias(f"sd_{n}") for n in feats]).first()
    z_terms = []
    for n in feats:
        mad, sd = spreads[f"mad_{n}"], spreads[f"sd_{n}"]
        spread = mad * 1.4826 if mad else (sd or 0.0)
        z = ((F.col(f"x_{n}") - F.lit(medians[n])) / F.lit(spread)) if spread > 0 else F.lit(0.0)
        z_terms.append(F.greatest(z, F.lit(0.0)))
    score = sum(z_terms[1:], z_terms[0])
    return (scored.withColumn("score", score)
            .withColumn("unusual", F.col("score") > threshold)
            .select("remote_addr", "hits", "uris", "agents", "error_rate", "suspicious", "night_share",
                    "mean_bytes", "score", "unusual"))
