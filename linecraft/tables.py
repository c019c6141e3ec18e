"""The jobs bound to a folder of line tables.

A *table folder* holds one Parquet line table per input, named
``text_lines``, ``kv_lines``, ``update_lines`` and ``weblog_lines``.  Every
function here takes ``(spark, base_dir)``, reads the tables it needs from
that folder and returns the job's result with its default parameters.  Jobs
that store tables or keep state do so in a new folder under the session's
``spark.checkpoint.dir`` (see ``linecraft.session``) and return what they
stored, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from linecraft.plans import keyvalue, text, updates, weblog
from linecraft.session import new_run_dir, stored
from linecraft.sources.lines import read_line_table
from linecraft.sources.weblog import parsed_rows, raw_rows, register_raw_log_table

log = logging.getLogger(__name__)

TEXT = "text_lines"
KV = "kv_lines"
UPDATES = "update_lines"
WEBLOG = "weblog_lines"

# The search term of the search jobs when none is given: a word of the
# licence boilerplate that recurs across the corpus.
DEFAULT_TERM = "License"
DEFAULT_TERMS = ("the", "License", "café", "\t")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def lines(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A line table of the folder."""
    return read_line_table(spark, table_path(base_dir, name))


def parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_rows(lines(spark, base_dir, WEBLOG))


def raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_rows(lines(spark, base_dir, WEBLOG))


# -- text ------------------------------------------------------------------------

def grep(spark, base_dir, term=DEFAULT_TERM):
    searched = lines(spark, base_dir, TEXT)
    log.info("grep: %s", text.run_grep(searched, term, new_run_dir(spark, "grep")))
    return text.grep_sorted(searched, term)


def word_count(spark, base_dir):
    counts = stored(text.word_count(lines(spark, base_dir, TEXT)), "word-count-rows")
    text.write_word_count(counts, new_run_dir(spark, "word-count"))
    return counts


def ranked_token_count(spark, base_dir):
    return text.ranked_token_count(lines(spark, base_dir, TEXT))


def word_count_per_file(spark, base_dir):
    return text.word_count_per_file(lines(spark, base_dir, TEXT))


def grep_count_per_file(spark, base_dir, term=DEFAULT_TERM):
    return text.grep_count_per_file(lines(spark, base_dir, TEXT), term)


def top_words(spark, base_dir, k=100):
    return text.top_words(lines(spark, base_dir, TEXT), k)


def bigram_count(spark, base_dir):
    return text.bigram_count(lines(spark, base_dir, TEXT))


def repeated_lines(spark, base_dir):
    return text.repeated_lines(lines(spark, base_dir, TEXT))


def inverted_index(spark, base_dir):
    return text.inverted_index(lines(spark, base_dir, TEXT))


def tfidf_top_terms(spark, base_dir, k=5):
    return text.tfidf_top_terms(lines(spark, base_dir, TEXT), k)


def line_length_stats(spark, base_dir):
    return text.line_length_stats(lines(spark, base_dir, TEXT))


def grep_word_count(spark, base_dir, term=DEFAULT_TERM):
    return text.grep_word_count(lines(spark, base_dir, TEXT), term)


def grep_multi_term(spark, base_dir, terms=DEFAULT_TERMS):
    return text.grep_multi_term(lines(spark, base_dir, TEXT), terms)


def approx_distinct_words(spark, base_dir):
    return text.approx_distinct_words(lines(spark, base_dir, TEXT))


# -- key/value ---------------------------------------------------------------------

def numeric_sort(spark, base_dir):
    pairs = lines(spark, base_dir, KV)
    log.info("numeric_sort: %s", keyvalue.run_numeric_sort(pairs, new_run_dir(spark, "numeric-sort")))
    return keyvalue.numeric_sort(pairs)


def numeric_key_rejects(spark, base_dir):
    return keyvalue.numeric_key_rejects(lines(spark, base_dir, KV))


def numeric_key_stats(spark, base_dir):
    return keyvalue.numeric_key_stats(lines(spark, base_dir, KV))


def numeric_key_histogram(spark, base_dir, width=1000):
    return keyvalue.numeric_key_histogram(lines(spark, base_dir, KV), width)


def approx_numeric_key_quantiles(spark, base_dir):
    return keyvalue.approx_numeric_key_quantiles(lines(spark, base_dir, KV))


# -- updates -----------------------------------------------------------------------

def latest_updates(spark, base_dir):
    return updates.latest_updates(lines(spark, base_dir, UPDATES))


def updates_as_of(spark, base_dir, cutoff=updates.DEFAULT_CUTOFF):
    return updates.updates_as_of(lines(spark, base_dir, UPDATES), cutoff)


def update_history(spark, base_dir):
    return updates.update_history(lines(spark, base_dir, UPDATES))


def last_n_updates_per_key(spark, base_dir, n=3):
    return updates.last_n_updates_per_key(lines(spark, base_dir, UPDATES), n)


def tied_latest_keys(spark, base_dir):
    return updates.tied_latest_keys(lines(spark, base_dir, UPDATES))


def latest_amount_total(spark, base_dir):
    return updates.latest_amount_total(lines(spark, base_dir, UPDATES))


def bad_update_lines(spark, base_dir):
    return updates.run_update_quarantine(lines(spark, base_dir, UPDATES), new_run_dir(spark, "update-quarantine"))


def update_volume_per_batch(spark, base_dir):
    return updates.update_volume_per_batch(lines(spark, base_dir, UPDATES))


def amount_total_per_batch(spark, base_dir):
    return updates.amount_total_per_batch(lines(spark, base_dir, UPDATES))


def load_update_records(spark, base_dir):
    table_dir = new_run_dir(spark, "update-records")
    updates.run_load_update_records(lines(spark, base_dir, UPDATES), table_dir)
    return updates.read_update_records(spark, table_dir)


def latest_updates_merge(spark, base_dir):
    state_dir = new_run_dir(spark, "latest-updates-state")
    return updates.run_latest_updates_merge(lines(spark, base_dir, UPDATES), state_dir)


# -- access logs -------------------------------------------------------------------

def raw_log_table(spark, base_dir, name="access_log"):
    return register_raw_log_table(spark, table_path(base_dir, WEBLOG), name)


def parse_access_log(spark, base_dir):
    out = new_run_dir(spark, "parsed-log")
    weblog.run_parse_access_log(lines(spark, base_dir, WEBLOG), out)
    return spark.read.parquet(out)


def malformed_log_lines(spark, base_dir):
    return weblog.run_malformed_log_lines(lines(spark, base_dir, WEBLOG), new_run_dir(spark, "malformed-log-lines"))


def dedup_log_lines(spark, base_dir):
    return weblog.run_dedup_log_lines(lines(spark, base_dir, WEBLOG), new_run_dir(spark, "dedup-log-lines"))


def render_log_lines(spark, base_dir):
    return weblog.run_render_log_lines(raw(spark, base_dir), new_run_dir(spark, "render-log-lines"))


def suspicious_uris(spark, base_dir):
    return weblog.run_suspicious_uris(parsed(spark, base_dir), new_run_dir(spark, "suspicious-uris"))


def suspicious_requests(spark, base_dir):
    return weblog.run_suspicious_requests(raw(spark, base_dir), new_run_dir(spark, "suspicious-requests"))


def uri_regex_filter(spark, base_dir):
    return weblog.uri_regex_filter(parsed(spark, base_dir))


def suspicious_by_address(spark, base_dir):
    return weblog.suspicious_by_address(parsed(spark, base_dir))


def suspicious_sessions(spark, base_dir):
    return weblog.suspicious_sessions(parsed(spark, base_dir))


def top_days(spark, base_dir):
    return weblog.run_top_days(parsed(spark, base_dir), new_run_dir(spark, "top-days"))


def top_days_raw(spark, base_dir):
    return weblog.run_top_days_raw(raw(spark, base_dir), new_run_dir(spark, "top-days-raw"))


def top_sessions(spark, base_dir):
    return weblog.run_top_sessions(parsed(spark, base_dir), new_run_dir(spark, "top-sessions"))


def session_listing(spark, base_dir):
    return weblog.run_session_listing(raw(spark, base_dir), new_run_dir(spark, "session-listing"))


def access_log_reports(spark, base_dir):
    out = new_run_dir(spark, "access-log-reports")
    return weblog.run_access_log_reports(lines(spark, base_dir, WEBLOG), out)


def status_counts(spark, base_dir):
    return weblog.status_counts(parsed(spark, base_dir))


def hourly_hits(spark, base_dir):
    return weblog.hourly_hits(parsed(spark, base_dir))


def daily_hits_utc(spark, base_dir):
    return weblog.daily_hits_utc(parsed(spark, base_dir))


def hits_per_address_day(spark, base_dir):
    return weblog.hits_per_address_day(parsed(spark, base_dir))


def top_uris(spark, base_dir, k=20):
    return weblog.top_uris(parsed(spark, base_dir), k)


def top_referers(spark, base_dir, k=20):
    return weblog.top_referers(parsed(spark, base_dir), k)


def top_agents(spark, base_dir, k=20):
    return weblog.top_agents(parsed(spark, base_dir), k)


def error_rate_by_uri(spark, base_dir, min_hits=100):
    return weblog.error_rate_by_uri(parsed(spark, base_dir), min_hits)


def request_mix(spark, base_dir):
    return weblog.request_mix(parsed(spark, base_dir))


def referer_uri_edges(spark, base_dir):
    return weblog.referer_uri_edges(parsed(spark, base_dir))


def status_mix_per_day(spark, base_dir):
    return weblog.status_mix_per_day(parsed(spark, base_dir))


def agent_families(spark, base_dir):
    return weblog.agent_families(parsed(spark, base_dir))


def crawler_sessions(spark, base_dir):
    return weblog.crawler_sessions(parsed(spark, base_dir))


def error_bursts(spark, base_dir):
    return weblog.error_bursts(lines(spark, base_dir, WEBLOG))


def broken_links(spark, base_dir):
    return weblog.broken_links(parsed(spark, base_dir))


def visitor_retention(spark, base_dir):
    return weblog.visitor_retention(parsed(spark, base_dir))


def gap_sessions(spark, base_dir):
    return weblog.gap_sessions(parsed(spark, base_dir))


def entry_exit_pages(spark, base_dir):
    return weblog.entry_exit_pages(lines(spark, base_dir, WEBLOG))


def attack_follow_up(spark, base_dir):
    return weblog.attack_follow_up(lines(spark, base_dir, WEBLOG))


def new_visitors_per_day(spark, base_dir):
    return weblog.new_visitors_per_day(parsed(spark, base_dir))


def late_log_lines(spark, base_dir):
    return weblog.late_log_lines(lines(spark, base_dir, WEBLOG))


def approx_distinct_visitors_per_day(spark, base_dir):
    return weblog.approx_distinct_visitors_per_day(parsed(spark, base_dir))


def approx_bytes_quantiles_per_day(spark, base_dir):
    return weblog.approx_bytes_quantiles_per_day(parsed(spark, base_dir))


def approx_top_uris(spark, base_dir):
    return weblog.approx_top_uris(parsed(spark, base_dir))


def incremental_log_load(spark, base_dir):
    table_dir = new_run_dir(spark, "log-load")
    weblog.run_incremental_log_load(lines(spark, base_dir, WEBLOG), table_dir)
    return weblog.read_loaded_log(spark, table_dir)


# -- streams ------------------------------------------------------------------------
# Each stream processes everything that has arrived in the table folder and
# stops (an "available now" trigger), then the output table is read back.

def _watch_path(path: str) -> str:
    """The file stream source watches folders or glob patterns; a table kept
    as one file is watched through a glob that matches only that file."""
    return path[:-1] + "[" + path[-1] + "]"


def _stream(spark, base_dir, table, start, read, label, **kw):
    from linecraft.streaming.jobs import read_line_stream

    run = new_run_dir(spark, label)
    source = read_line_stream(spark, _watch_path(table_path(base_dir, table)))
    query = start(source, f"{run}/out", f"{run}/checkpoint", trigger={"availableNow": True}, **kw)
    query.awaitTermination()
    return read(spark, f"{run}/out")


def word_count_stream(spark, base_dir):
    from linecraft.streaming import jobs
    return _stream(spark, base_dir, TEXT, jobs.start_word_count, jobs.read_word_count, "word-count-stream")


def grep_stream(spark, base_dir, term=DEFAULT_TERM):
    from linecraft.streaming import jobs
    return _stream(spark, base_dir, TEXT, lambda src, out, cp, **kw: jobs.start_grep(src, term, out, cp, **kw),
                   jobs.read_grep, "grep-stream")


def suspicious_requests_stream(spark, base_dir):
    from linecraft.streaming import jobs
    return _stream(spark, base_dir, WEBLOG, jobs.start_suspicious_requests,
                   jobs.read_suspicious_requests, "suspicious-stream")


def hits_per_minute_stream(spark, base_dir):
    from linecraft.streaming import jobs
    return _stream(spark, base_dir, WEBLOG, jobs.start_hits_per_minute, jobs.read_hits_per_minute,
                   "minute-stream")


def gap_sessions_stream(spark, base_dir):
    from linecraft.streaming import jobs
    return _stream(spark, base_dir, WEBLOG, jobs.start_gap_sessions, jobs.read_gap_sessions,
                   "sessions-stream")


def top_days_stream(spark, base_dir):
    from linecraft.streaming import jobs
    return _stream(spark, base_dir, WEBLOG, jobs.start_top_days, jobs.read_top_days, "days-stream")


def latest_updates_stream(spark, base_dir):
    from linecraft.streaming import jobs
    return _stream(spark, base_dir, UPDATES, jobs.start_latest_updates, jobs.read_latest_updates,
                   "updates-stream")


def weblog_ingest_stream(spark, base_dir):
    from linecraft.streaming import jobs
    return _stream(spark, base_dir, WEBLOG, jobs.start_weblog_ingest, jobs.read_weblog_ingest,
                   "ingest-stream")


# -- analytics ----------------------------------------------------------------------

def referer_components(spark, base_dir):
    from linecraft.plans import analytics
    return analytics.referer_components(referer_uri_edges(spark, base_dir))


def referer_page_rank(spark, base_dir):
    from linecraft.plans import analytics
    return analytics.referer_page_rank(referer_uri_edges(spark, base_dir))


def session_clusters(spark, base_dir):
    from linecraft.plans import analytics
    return analytics.session_clusters(parsed(spark, base_dir))


def daily_traffic_forecast(spark, base_dir):
    from linecraft.plans import analytics
    return analytics.daily_traffic_forecast(parsed(spark, base_dir))


def anomalous_visitors(spark, base_dir):
    from linecraft.plans import analytics
    return analytics.anomalous_visitors(parsed(spark, base_dir))
