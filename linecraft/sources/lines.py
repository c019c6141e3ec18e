"""Line tables: one row per text line with the file and byte offset it came
from.

A line table has the columns ``source_file``, ``byte_offset`` and ``line``.
A ``(source_file, byte_offset)`` pair names one place in the input; rows at
the same place are re-delivered copies of one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line", T.StringType()),
])

PLACE = ["source_file", "byte_offset"]


def _paths(paths) -> list[str]:
    if isinstance(paths, str):
        paths = [paths]
    paths = list(paths)
    if not paths:
        raise ValueError("at least one input path is required")
    return paths


def read_line_table(spark: SparkSession, paths) -> DataFrame:
    """Read one or more Parquet line tables (files or folders) as one input,
    with the declared schema (no inference)."""
    return spark.read.schema(LINE_SCHEMA).parquet(*_paths(paths))


def read_text_files(spark: SparkSession, paths, positions: bool = True) -> DataFrame:
    """Read plain text files or folders, one row per line, as a line table.
    Folders are read with all folders inside them.

    Only a line feed ends a line.  ``source_file`` is the file's path and
    ``byte_offset`` the number of bytes before the line.  Spark reads a file in
    splits; offsets are running sums of line lengths inside a split, added to
    the lengths of the splits before it.  That costs a shuffle, which
    ``positions=False`` saves for jobs that need no positions; ``byte_offset``
    is then NULL, and jobs that keep one row per place refuse such lines.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(_paths(paths)).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"))
    if not positions:
        return raw.select("source_file", F.lit(None).cast("long").alias("byte_offset"), "line")
    size = F.octet_length("line").cast("long") + 1
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    splits = raw.groupBy("source_file", "split").agg(F.sum(size).alias("bytes"))
    starts = splits.select("source_file", "split", F.coalesce(F.sum("bytes").over(
        before.partitionBy("source_file").orderBy("split")), F.lit(0)).alias("start"))
    in_split = before.partitionBy("source_file", "split").orderBy("place")
    return (raw.withColumn("place", F.monotonically_increasing_id())
            .withColumn("inside", F.coalesce(F.sum(size).over(in_split), F.lit(0)))
            .join(starts, ["source_file", "split"])
            .select("source_file", (F.col("start") + F.col("inside")).alias("byte_offset"), "line"))


def load_text_files(spark: SparkSession, paths, table_dir: str) -> DataFrame:
    """Write the lines of plain text files and folders, read as one input, as a
    line table in the new folder ``table_dir``, and return that table."""
    read_text_files(spark, paths).write.mode("errorifexists").parquet(table_dir)
    return read_line_table(spark, table_dir)


def distinct_places(lines: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Keep one row per ``(source_file, byte_offset)``.

    Copies at one place are identical, so any of them may be kept.  The
    aggregation combines copies map-side before the shuffle, and its key is
    nearly unique, so no partition gets hot even when one file dominates.
    A line without an offset has no place, which is an error.

    With ``n_tasks``, places are dealt to that many tasks first, and copies are
    combined there only.
    """
    offset = F.coalesce("byte_offset", F.raise_error(F.lit("lines need a byte_offset here")).cast("long"))
    lines = lines.withColumn("byte_offset", offset)
    return (lines.repartition(n_tasks, *PLACE) if n_tasks else lines).dropDuplicates(PLACE)
