"""Mixing sources to target weights.

Each source gets a budget of words.  A budget above the source's own size takes
whole passes over it first; for the rest, documents are taken in the order of a
hash of their id until the budget is met.  That order is never sorted: words are
summed by source and hash bucket, the bucket that holds the budget's edge is
found from the running sums, and only that bucket is summed again in finer
steps, until a single hash value is left.  The outcome is one threshold per
source, and a filter on it.  Budgets are nested: a larger one keeps all that a
smaller one took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecraft.session import new_run_dir

#: White space that separates words, as in a regular expression's class.
WORD = r"[^\x20\x09-\x0D]+"
#: Hash bits that each round resolves.
STEP_BITS = 12
HASH_BITS = 60


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def share_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``, ``weight``):
    the total size shared by weight, but at most ``most`` times a source's own
    size; what is cut there is shared among the others by weight.

    In the end every source below its limit has the same target per weight.
    That level rises each time a source reaches its limit, and only a few
    numbers per round reach the driver.
    """
    limit = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        capped = F.col("weight") * level >= limit
        rest, weight = sources.agg(F.sum(F.when(capped, limit).otherwise(0)),
                                   F.sum(F.when(~capped, F.col("weight")))).first()
        new = (total - rest) / weight if weight else level
        if new <= level:
            break
        level = new
    return sources.withColumn("target", F.least(F.col("weight") * level, limit).cast("double"))


def _hash(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(1 << HASH_BITS))


def _sized(docs: DataFrame) -> DataFrame:
    """The words of each document, counted once: reading texts costs more than
    all steps after it."""
    return _stored(docs.select("doc_id", "source", word_count(docs["text"]).alias("size"),
                               _hash(docs["doc_id"]).alias("hash")), "mix-sizes")


def plan_mix(docs: DataFrame, weights: DataFrame | None = None, most: int = 3) -> DataFrame:
    """One row per source of ``docs`` (``doc_id``, ``text``, ``source``): its
    ``source_size`` in words, its ``target``, the ``passes`` over all its
    documents and the ``threshold`` below which a document's hash gives it one
    copy more.

    ``weights`` (``source``, ``weight``) sets the sources' shares; sources
    without a row there weigh 1.  Null sources form one source.
    """
    return _plan(_sized(docs), weights, most)


def _plan(sized: DataFrame, weights: DataFrame | None, most: int) -> DataFrame:
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        sources = sources.withColumn("weight", F.lit(1.0))
    else:
        given = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
        sources = (sources.join(given, F.col("source").eqNullSafe(F.col("named")), "left")
                   .select("source", "source_size", F.coalesce("weight", F.lit(1.0)).alias("weight")))
    targets = share_targets(_stored(sources, "mix-sources"), most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.least(F.col("target") - F.col("passes") * F.col("source_size"), F.col("source_size"))
    return _thresholds(sized, targets.withColumn("passes", passes.cast("int")).withColumn("budget", budget))


def mix(docs: DataFrame, weights: DataFrame | None = None, most: int = 3) -> DataFrame:
    """How often each document enters the mix: ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` and ``copies`` (0 to
    ``most``), one row per row of ``docs``.

    Rows with the same ``doc_id`` are taken or left together.  A source's words
    come within half of the document at its threshold of its target.  Null
    texts have size 0.  Reruns agree, whatever the order of rows.
    """
    sized = _sized(docs)
    plan = _plan(sized, weights, most)
    return (sized.join(plan, sized["source"].eqNullSafe(plan["source"]))
            .select("doc_id", sized["source"], "size", "source_size", "target", _copies(sized, plan).alias("copies")))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, most: int = 3) -> DataFrame:
    """The mix itself: the rows of ``docs``, with all their columns, each as
    often as the mix takes it."""
    plan = plan_mix(docs, weights, most)
    row = F.struct(*[docs[c] for c in docs.columns])
    return (docs.join(plan, docs["source"].eqNullSafe(plan["source"]))
            .select(F.explode(F.array_repeat(row, _copies(docs, plan))).alias("row")).select("row.*"))


def _copies(docs: DataFrame, plan: DataFrame) -> Column:
    return plan["passes"] + (_hash(docs["doc_id"]) < plan["threshold"]).cast("int")


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add ``threshold`` to ``budgets``: documents with a smaller hash hold
    about ``budget`` words of their source."""
    edges = budgets.withColumn("low", F.lit(0).cast("bigint")).withColumn("below", F.lit(0).cast("bigint"))
    running = Window.partitionBy("source").orderBy("bucket")
    for bits in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        edge = edges.select(F.col("source").alias("of"), "low", "below", "budget")
        inside = (sized.join(edge, F.col("source").eqNullSafe(F.col("of"))
                             & (F.shiftright("hash", bits + STEP_BITS) == F.shiftright("low", bits + STEP_BITS))))
        sums = (inside.groupBy("source", "low", "below", "budget", F.shiftright("hash", bits).alias("bucket"))
                .agg(F.sum("size").alias("words"))
                .withColumn("upto", F.col("below") + F.sum("words").over(running)))
        # The first bucket that reaches the budget holds the edge.
        found = (sums.filter(F.col("upto") >= F.col("budget")).groupBy("source")
                 .agg(F.min_by(F.struct("bucket", (F.col("upto") - F.col("words")).alias("before"), "words"), "bucket")
                      .alias("edge")))
        found = found.select(F.col("source").alias("of"), "edge")
        edges = _stored(edges.join(found, F.col("source").eqNullSafe(F.col("of")), "left")
                        .withColumn("low", F.coalesce(F.shiftleft(F.col("edge.bucket"), bits), F.col("low")))
                        .withColumn("below", F.coalesce("edge.before", "below"))
                        .withColumn("last", F.coalesce("edge.words", F.lit(0)))
                        .select(*budgets.columns, "low", "below", "last"), "mix-edges")
    # One hash value is left; it is taken when that comes closer to the budget.
    taken = F.col("budget") - F.col("below") > F.col("last") / 2
    return edges.withColumn("threshold", F.col("low") + taken.cast("int"))
