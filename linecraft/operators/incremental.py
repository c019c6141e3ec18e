"""Exactly-once loading of line tables, place by place.

A loaded table lives in one folder:

* ``data/run_id=<run>/...``  rows written by each run (Parquet);
* ``_files/``                the manifest: per run and source file, the number
  of places loaded and the largest offset among them.

A run (1) finds the source files that are new or differ from the manifest, such
as a log file that has grown, (2) writes those of their rows whose
``(source_file, byte_offset)`` is not loaded yet into a new run folder, and only
then (3) appends to the manifest.  Readers see only the files of a run that the
manifest names.  What a stopped run did not record is picked up again by the
next one, so nothing is lost or repeated however loads are split or restarted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from linecraft.session import stored
from linecraft.sources.lines import LINE_SCHEMA, PLACE, distinct_places

#: Places that one task de-duplicates and writes, on average, which bounds its memory.
TASK_PLACES = 100_000

MANIFEST_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("places", T.LongType()),
    T.StructField("last_offset", T.LongType()),
])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, or an empty one if there is no such path yet.  Any other
    fault in reading it is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def loaded_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """The manifest: one row per run and file that it committed rows of."""
    return read_or_empty(spark, f"{table_dir}/_files", MANIFEST_SCHEMA)


def load_new_files(lines: DataFrame, table_dir: str,
                   prepare: Callable[[DataFrame], DataFrame],
                   partition_by: tuple[str, ...] = ()) -> str | None:
    """Load the lines of ``lines`` that ``table_dir`` has not loaded yet.

    ``prepare`` turns the de-duplicated new line rows into the rows to store,
    one for one.  Returns the new run id, or None when nothing was new.
    """
    spark = lines.sparkSession
    manifest = loaded_files(spark, table_dir)
    places = (F.count_distinct("byte_offset").alias("places"), F.max("byte_offset").alias("last_offset"))
    known = manifest.groupBy("source_file").agg(F.sum("places").alias("places"), F.max("last_offset").alias("last_offset"))
    changed = stored(lines.groupBy("source_file").agg(*places)
                     .join(known, ["source_file", "places", "last_offset"], "left_anti"), "changed-files")
    n_places = changed.agg(F.sum("places")).first()[0]
    if n_places is None:
        return None
    changed = changed.select("source_file")
    # Log lines compress so well that partitions sized by their shuffled bytes would be too large to sort.
    rows = distinct_places(lines.join(changed, "source_file", "left_semi"), n_places // TASK_PLACES + 1)
    if not manifest.isEmpty():
        loaded = _committed(spark.read.parquet(f"{table_dir}/data"), manifest).select(*PLACE)
        rows = rows.join(loaded.join(changed, "source_file", "left_semi"), PLACE, "left_anti")
    run_id = "r" + uuid.uuid4().hex
    (prepare(rows).withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id", *partition_by)
     .parquet(f"{table_dir}/data"))
    written = (read_or_empty(spark, f"{table_dir}/data/run_id={run_id}", LINE_SCHEMA)
               .groupBy("source_file").agg(F.lit(run_id).alias("run_id"), *places))
    if written.isEmpty():
        return None
    written.write.mode("append").parquet(f"{table_dir}/_files")
    return run_id


def _committed(data: DataFrame, manifest: DataFrame) -> DataFrame:
    return data.join(manifest, ["source_file", "run_id"], "left_semi")


def read_loaded(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a loaded table.

    ``schema`` lists the stored columns including the partition columns
    (``run_id`` first among them is added here).  Rows that no manifest row
    names, by file and run, are left out.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("run_id", T.StringType())])
    data = read_or_empty(spark, f"{table_dir}/data", full)
    return _committed(data, loaded_files(spark, table_dir)).drop("run_id")
