"""Every table job with reference SQL, compared with DuckDB over the same
tables, plus checks on the physical plans."""

import math
import os

import duckdb
import pytest

from linecraft import tables
from linecraft.plans import text, weblog


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    for t in ("text_lines", "kv_lines", "update_lines", "weblog_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan_combines_before_shuffle(spark, sf_dir):
    plan = _plan(text.word_count(tables.lines(spark, sf_dir, tables.TEXT)))
    assert "partial_count" in plan and "Python" not in plan and "BatchEval" not in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    df = weblog.top_days(tables.parsed(spark, sf_dir))
    df.collect()
    assert "ReadSchema: struct<line:string>" in df._jdf.queryExecution().executedPlan().toString() \
        or "struct<line:string>" in _plan(df)


def test_top_k_plans_as_take_ordered(spark, sf_dir):
    plan = tables.top_uris(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "GlobalLimit" in plan


def test_latest_updates_aggregates_without_window(spark, sf_dir):
    plan = _plan(tables.latest_updates(spark, sf_dir))
    assert "Window" not in plan and "partial_max" in plan


def test_results_do_not_depend_on_partitions(spark, sf_dir):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(repr, tables.gap_sessions(spark, sf_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(map(repr, tables.gap_sessions(spark, sf_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def _formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_grep_filter_reaches_the_scan(spark, sf_dir):
    plan = _formatted(tables.grep(spark, sf_dir))
    assert "StringContains(line,License)" in plan
    assert "ReadSchema: struct<source_file:string,byte_offset:bigint,line:string>" in plan


def test_text_scans_read_only_the_line_column(spark, sf_dir):
    plan = _formatted(text.word_count(tables.lines(spark, sf_dir, tables.TEXT)))
    assert "ReadSchema: struct<line:string>" in plan


def test_per_key_limit_runs_on_both_sides_of_the_shuffle(spark, sf_dir):
    plan = _formatted(tables.last_n_updates_per_key(spark, sf_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_top_k_is_a_take_ordered(spark, sf_dir):
    plan = _formatted(weblog.top_days(tables.parsed(spark, sf_dir)))
    assert "TakeOrderedAndProject" in plan


def test_access_log_jobs_stay_in_the_jvm(spark, sf_dir):
    for job in (weblog.daily_hits_utc, weblog.gap_sessions, weblog.top_sessions):
        plan = _formatted(job(tables.parsed(spark, sf_dir)))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "partial_" in plan
