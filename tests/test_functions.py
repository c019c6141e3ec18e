import datetime as dt
import math

from pyspark.sql import functions as F

from linecraft.functions import (
    apache_epoch_seconds,
    civil_days,
    delimiter_tokens,
    digits_long,
    iso_date,
    java_double,
    java_float,
    plain_decimal,
    strict_long,
    words_lower,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_words_split_then_lower(spark):
    df = one_col(spark, ["Café don't a_b 3.14", "İx", "Cat cat dog", ""])
    got = [r[0] for r in df.select(words_lower(F.col("v"))).collect()]
    assert got == [["caf", "don", "t", "a_b", "3", "14"], ["x"], ["cat", "cat", "dog"], []]


def test_delimiter_tokens(spark):
    df = one_col(spark, ['Cat, cat (dog.) "a"*b', "x\ry"])
    got = [r[0] for r in df.select(delimiter_tokens(F.col("v"))).collect()]
    assert got == [["Cat", "cat", "dog.", "a", "b"], ["x\ry"]]


def test_java_double_accepts_and_rejects(spark):
    accepted = {"10": 10.0, " 3 ": 3.0, "1e2": 100.0, "+4": 4.0, ".5": 0.5, "7d": 7.0,
                "0x1p3": 8.0, "-Infinity": -math.inf, "4f": 4.0, "-0.0": -0.0}
    rejected = ["", "abc", "1,000", "1_000", "0x10", "nan", "inf", "٣", "Infinityx"]
    df = one_col(spark, list(accepted) + rejected + ["NaN"])
    got = dict(df.select("v", java_double(F.col("v"))).collect())
    for text, value in accepted.items():
        assert got[text] == value, text
    for text in rejected:
        assert got[text] is None, text
    assert math.isnan(got["NaN"])


def test_java_float_rounds_to_32_bits(spark):
    got = one_col(spark, ["1e3", "NaN", "12,50", "-", "0.1"]).select(java_float(F.col("v"))).collect()
    assert got[0][0] == 1000.0 and math.isnan(got[1][0])
    assert got[2][0] is None and got[3][0] is None
    assert abs(got[4][0] - 0.1) < 1e-8 and got[4][0] != 0.1


def test_strict_and_digit_longs(spark):
    df = one_col(spark, ["12", "-3", "+4", "12.7", "oops", " 5", "5\r", "", "99999999999999999999"])
    got = [(r[0], r[1]) for r in df.select(strict_long(F.col("v")), digits_long(F.col("v"))).collect()]
    assert got == [(12, 12), (-3, None), (4, None), (None, None), (None, None), (None, None),
                   (None, None), (None, None), (None, None)]


def test_plain_decimal(spark):
    got = [r[0] for r in one_col(spark, ["12", "3.5", "-", "1e3", ".5"])
           .select(plain_decimal(F.col("v"))).collect()]
    assert got == [12.0, 3.5, None, None, 0.5]


def test_civil_days_matches_python_calendar(spark):
    start = dt.date(1600, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 200000, 37)]
    df = spark.createDataFrame([(d.year, d.month, d.day) for d in days], "y int, m int, d int")
    got = [r[0] for r in df.select(civil_days(F.col("y"), F.col("m"), F.col("d"))).collect()]
    epoch = dt.date(1970, 1, 1)
    assert got == [(d - epoch).days for d in days]


def test_apache_time_against_python_parser(spark):
    texts = ["10/Oct/2011:23:55:36 -0700", "29/Feb/2012:00:00:00 +0530", "29/Feb/2011:00:00:00 +0000",
             "31/Apr/2011:10:00:00 +0000", "01/Jan/1970:00:00:00 +0000", "06/Nov/2011:01:59:59 -0800",
             "10/oct/2011:23:55:36 -0700", "1/Oct/2011:23:55:36 -0700", "-", "10/Oct/2011:24:00:00 +0000",
             "10/Oct/2011:23:55:36 -0700\r"]

    def python(text):
        try:
            if len(text) != 26 or text[3:6] not in ("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"
                                                     .split()):
                return None
            return int(dt.datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z").timestamp())
        except ValueError:
            return None

    got = [r[0] for r in one_col(spark, texts).select(apache_epoch_seconds(F.col("v"))).collect()]
    assert got == [python(t) for t in texts]


def test_time_does_not_depend_on_session_zone(spark):
    df = one_col(spark, ["10/Oct/2011:23:55:36 -0700"])
    before = df.select(apache_epoch_seconds(F.col("v"))).first()[0]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert df.select(apache_epoch_seconds(F.col("v"))).first()[0] == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_iso_date(spark):
    got = [r[0] for r in one_col(spark, ["2011-10-06", "2011-02-30", "20111006", ""])
           .select(iso_date(F.col("v"))).collect()]
    assert got == [dt.date(2011, 10, 6), None, None, None]
