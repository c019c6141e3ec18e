"""Line tables and result rows for the tests."""


def line_table(spark, lines, source_file="/data/f-20111010"):
    """A line table of ``lines`` in one file, with byte offsets as a line
    reader reports them (UTF-8, one newline per line)."""
    rows, offset = [], 0
    for line in lines:
        rows.append((source_file, offset, line))
        offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "source_file string, byte_offset bigint, line string")


def rows(df):
    return [tuple(r) for r in df.collect()]
