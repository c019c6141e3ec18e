"""Output tables written by micro-batches.

A batch table is a folder of ``batch_id=<n>/attempt=<id>`` sub-folders and a
``_commits`` table.  Each attempt at a micro-batch writes a new attempt
folder and then records ``(batch_id, attempt)`` as committed; readers use
one committed attempt per batch (the latest).  An attempt cut short by a
failure is never recorded, and Spark replays the batch with the same input,
so outputs are exactly-once and nothing is overwritten or deleted.  Two ways
of reading a table back:

* ``read_appended``: every row of every batch (append-style outputs);
* ``read_latest``: per key, the row of the newest batch, leaving out keys
  whose newest row is a deletion (upsert-style outputs, a changelog that is
  merged when read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.operators.incremental import read_or_empty

DELETED = "_deleted"


_COMMITS = T.StructType([T.StructField("batch_id", T.LongType()),
                        T.StructField("attempt", T.StringType())])


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by=()) -> None:
    """Write one attempt at a micro-batch, then record it as committed."""
    import uuid

    attempt = uuid.uuid4().hex
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_dir}/batch_id={batch_id}/attempt={attempt}")
    (df.sparkSession.createDataFrame([(batch_id, attempt)], _COMMITS)
     .write.mode("append").parquet(f"{table_dir}/_commits"))


def _read(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType()),
                                               T.StructField("attempt", T.StringType())])
    data = read_or_empty(spark, table_dir, full)
    commits = read_or_empty(spark, f"{table_dir}/_commits", _COMMITS)
    chosen = commits.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return data.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def read_appended(spark: SparkSession, table_dir: str, schema: T.StructType,
                  before: int | None = None) -> DataFrame:
    """All rows written so far (optionally only by batches before ``before``)."""
    df = _read(spark, table_dir, schema)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df.drop("batch_id")


def _latest_snapshot(spark: SparkSession, table_dir: str, before: int | None):
    snaps = read_or_empty(spark, f"{table_dir}/_snapshots", _COMMITS)
    if before is not None:
        snaps = snaps.filter(F.col("batch_id") < before)
    row = snaps.agg(F.max_by("attempt", "batch_id"), F.max("batch_id")).first()
    return None if row[1] is None else (row[1], row[0])


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str],
                before: int | None = None) -> DataFrame:
    """The current state of a changelog: per key, the newest row, without
    keys whose newest row is a deletion.  Reading starts from the newest
    snapshot (see ``compact``) and adds the batches after it.  ``max_by`` is
    an aggregate, so the merge combines map-side before the shuffle."""
    df = _read(spark, table_dir, schema)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    snap = _latest_snapshot(spark, table_dir, before)
    if snap is not None:
        snap_id, attempt = snap
        base = (spark.read.schema(schema).parquet(f"{table_dir}/_snapshot/batch_id={snap_id}/attempt={attempt}")
                .withColumn("batch_id", F.lit(snap_id).cast("long")))
        df = base.unionByName(df.filter(F.col("batch_id") > snap_id))
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
              .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]))
    if DELETED in values:
        latest = latest.filter(~F.col(DELETED)).drop(DELETED)
    return latest


def compact(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str],
            upto_batch: int) -> None:
    """Store the state after ``upto_batch`` as a snapshot, so that readers
    no longer merge the batches before it.  The snapshot is a new folder
    recorded in ``_snapshots``; older batches stay in place untouched."""
    import uuid

    state = read_latest(spark, table_dir, schema, keys, before=upto_batch + 1)
    if DELETED in schema.fieldNames():
        state = state.withColumn(DELETED, F.lit(False))
    attempt = uuid.uuid4().hex
    (state.select(*schema.fieldNames()).write.mode("errorifexists")
     .parquet(f"{table_dir}/_snapshot/batch_id={upto_batch}/attempt={attempt}"))
    (spark.createDataFrame([(upto_batch, attempt)], _COMMITS)
     .write.mode("append").parquet(f"{table_dir}/_snapshots"))


def read_newest_batch(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest committed batch (outputs that restate a whole
    report each batch)."""
    df = _read(spark, table_dir, schema)
    last = df.agg(F.max("batch_id")).scalar()
    return df.filter(F.col("batch_id") == last).drop("batch_id")
