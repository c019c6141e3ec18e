"""Text writers for job results.

Every writer renders rows to one text column with Spark expressions and
hands it to Spark's text sink, which writes one part file per partition.
Sorted inputs keep their order: a range-partitioned sort writes part files
that are in order one after another, so no ``coalesce(1)`` is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field separator and NULL marker of replace-a-folder text output: Ctrl-A
# between fields and \N for NULL.
CTRL_A = "\x01"
NULL_MARK = "\\N"


def _text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        inner = [_text(col[f.name], f.dataType) for f in dtype.fields]
        return F.when(col.isNotNull(), F.concat(
            F.lit("("), F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in inner]), F.lit(")")))
    if isinstance(dtype, T.ArrayType):
        return F.concat(F.lit("{"), F.concat_ws(",", F.transform(
            col, lambda x: F.coalesce(_text(x, dtype.elementType), F.lit("")))), F.lit("}"))
    return col.cast("string")


def render_delimited(df: DataFrame, sep: str = "\t", null: str = "") -> Column:
    """One text value per row: fields joined by ``sep``, NULL as ``null``,
    structs as ``(a,b)``.  Each field is NULL-replaced first, because
    ``concat_ws`` would otherwise skip NULLs and shift the columns."""
    return F.concat_ws(sep, *[F.coalesce(_text(F.col(f"`{f.name}`"), f.dataType), F.lit(null))
                              for f in df.schema.fields])


def write_key_value(df: DataFrame, path: str, key: str = "key", value: str | None = "value") -> None:
    """Write ``key TAB value`` lines, or only the key when there is no value
    column.  Fails if ``path`` exists."""
    cols = [F.col(key).cast("string")]
    if value is not None:
        cols.append(F.coalesce(F.col(value).cast("string"), F.lit("")))
    df.select(F.concat_ws("\t", *cols).alias("value")).write.mode("errorifexists").text(path)


def write_tuples(df: DataFrame, path: str) -> None:
    """Write tab-separated rows, NULL as empty and structs as ``(a,b)``.
    Fails if ``path`` exists."""
    df.select(render_delimited(df).alias("value")).write.mode("errorifexists").text(path)


def _version_id() -> str:
    import time
    import uuid

    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_replacing(df: DataFrame, path: str, sep: str = CTRL_A, null: str = NULL_MARK) -> str:
    """Replace the contents of the folder ``path`` with the rows as text:
    fields separated by Ctrl-A and NULL written as ``\\N``.

    Nothing is deleted: the rows go to a new version folder
    ``path/version=<id>`` (ids grow with time), which supersedes every
    earlier version; ``read_replaced`` and the view of ``register_replaced``
    show the current one.  Returns the new version's folder.
    """
    target = f"{path.rstrip('/')}/version={_version_id()}"
    df.select(render_delimited(df, sep, null).alias("value")).write.mode("errorifexists").text(target)
    return target


def read_replaced(spark, path: str) -> DataFrame:
    """The text lines of the current version written by ``write_replacing``."""
    versions = spark.read.text(path).select("version").distinct()
    latest = versions.agg(F.max("version")).scalar()
    return spark.read.text(path).filter(F.col("version") == latest).select("value")


def register_replaced(spark, path: str, name: str) -> DataFrame:
    """Give a folder written by ``write_replacing`` the name ``name``: a view of
    the text lines (``value``) of its current version.  Every query lists the
    folder again, so later versions show without a new registration."""
    if "`" in path or "`" in name:
        raise ValueError("path and name must not contain a backtick")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT value FROM text.`{path}` "
              f"WHERE version = (SELECT max(version) FROM text.`{path}`)")
    return spark.table(name)


def render_format(cols, sep: str = " ", null: str = "-") -> Column:
    """Join columns into one text line, NULL written as ``null``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null)) for c in cols])


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """Write one text column as lines."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)
