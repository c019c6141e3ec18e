"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it is connected to)
    for every node of the undirected ``links`` (``a``, ``b``).  A link from a
    node to itself makes a component of one node; links with a null end are
    left out.

    Alternating "large star" and "small star" steps replace each node's links by
    links to its smallest neighbour, until every component is a star around its
    smallest node.  The rounds grow with the logarithm of the graph's size, not
    with the length of its paths.  A step is a grouped minimum, combined before
    the shuffle, and a join with it.  The links of one node pass through one task
    there, row by row and without being held.  Each round is stored, which cuts the
    lineage.
    """
    spark = links.sparkSession
    run = new_run_dir(spark, "components")
    links.filter(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b").write.parquet(f"{run}/links")
    links = spark.read.parquet(f"{run}/links")
    # From here on, a link runs from the larger node a to the smaller node b.
    stars = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    while True:
        path = f"{run}/stars-{step}"
        stars.write.parquet(path)
        stars = spark.read.parquet(path)
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, step = now, step + 1
        stars = _small_star(_large_star(stars))
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return (nodes.join(stars.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the node's smallest neighbour
    (or to the node itself, if that is smaller)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    # A larger neighbour v of u is a link (v, u) as stored.
    return (links.join(least.withColumnRenamed("a", "b"), "b")
            .select("a", F.least("b", "least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
