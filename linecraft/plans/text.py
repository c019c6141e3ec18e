"""Jobs over prose lines: search, word and token counts, text profiles.

Input is a line table (``source_file``, ``byte_offset``, ``line``).  Unless a
job says otherwise every row counts, re-delivered copies included.

A *word* is a maximal run of ASCII letters, digits and underscore, lower-cased
after splitting (``Café`` gives ``caf``).  A *token* (for the ranked count) is
a piece of the first tab field between spaces, double quotes, commas,
parentheses and stars, case kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.functions.text import delimiter_tokens, first_field, word_tokens, words_lower
from linecraft.operators.topk import top_k, top_n_per_key
from linecraft.session import new_run_dir
from linecraft.sinks import write_key_value, write_lines
from linecraft.sources.lines import distinct_places


def _require_term(term) -> str:
    if term is None:
        raise ValueError("a search term is required")
    if not isinstance(term, str):
        raise TypeError("the search term must be a string")
    return term


def matches(term: str, line: str = "line") -> Column:
    """True when ``line`` contains ``term`` exactly (case and Unicode as
    stored), False otherwise (a NULL line never matches); the empty term
    matches every line.  For counting both outcomes."""
    return F.coalesce(contains(term, line), F.lit(False))


def contains(term: str, line: str = "line") -> Column:
    """The filter form of ``matches``: a plain substring test, which Spark
    hands to the Parquet reader as a pushed-down ``StringContains``."""
    return F.col(line).contains(_require_term(term))


# -- search -----------------------------------------------------------------

def grep(lines: DataFrame, term: str) -> DataFrame:
    """Rows whose line contains ``term``, duplicates kept: ``(line)``."""
    return lines.filter(contains(term)).select("line")


def grep_counters(lines: DataFrame, term: str) -> DataFrame:
    """One row: ``matched`` and ``no_match`` line counts.

    A separate aggregate rather than an ``observe`` on the sorted write:
    the sort's range sampling reads its input a second time, which would
    count every row twice.
    """
    hit = matches(term)
    return lines.agg(F.count_if(hit).alias("matched"), F.count_if(~hit).alias("no_match"))


def grep_sorted(lines: DataFrame, term: str) -> DataFrame:
    """The matching lines in ascending byte order, a total order across
    partitions.  The place of each row breaks ties, so the range partitioner
    can split a line that repeats millions of times (the empty line) over
    several tasks instead of sorting all its copies in one."""
    tie = [c for c in ("source_file", "byte_offset") if c in lines.columns]
    return lines.filter(contains(term)).orderBy("line", *tie).select("line")


def run_grep(lines: DataFrame, term: str, out_dir: str) -> dict:
    """Write the matching lines in ascending byte order (a total order across
    part files) to the new folder ``out_dir`` and return the counters."""
    write_lines(grep_sorted(lines, term), out_dir)
    row = grep_counters(lines, term).first()
    return {"matched": row["matched"], "no_match": row["no_match"]}


def grep_count_per_file(lines: DataFrame, term: str) -> DataFrame:
    """Per source file, matching and non-matching line counts:
    ``(source_file, matched, unmatched)``."""
    hit = matches(term)
    return lines.groupBy("source_file").agg(
        F.count_if(hit).alias("matched"), F.count_if(~hit).alias("unmatched"))


def grep_multi_term(lines: DataFrame, terms) -> DataFrame:
    """For each of several terms, the number of lines containing it, in one
    scan: ``(term, lines)``.  A line counts once for every term it holds."""
    terms = list(terms)
    if not terms or len(set(terms)) != len(terms) or any(not t for t in terms):
        raise ValueError("terms must be distinct non-empty strings")
    counts = lines.agg(*[F.count_if(matches(t)).alias(f"c{i}") for i, t in enumerate(terms)])
    pairs = F.array(*[F.struct(F.lit(t).alias("term"), F.col(f"c{i}").alias("lines"))
                      for i, t in enumerate(terms)])
    return counts.select(F.inline(pairs))


# -- word counts ------------------------------------------------------------

def words(lines: DataFrame, keep=()) -> DataFrame:
    """One row per word occurrence: ``(*keep, word)``."""
    return lines.select(*keep, F.explode(word_tokens(F.col("line"))).alias("w")) \
        .select(*keep, F.lower("w").alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Case-insensitive word counts: ``(count, word)``.

    ``groupBy().count()`` combines counts inside each task before the shuffle,
    so very common words cost one row per task, not one per occurrence.
    """
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count")) \
        .select("count", "word")


def write_word_count(counts: DataFrame, out_dir: str) -> None:
    """Write ``count TAB word`` lines ordered by word to a new folder."""
    write_key_value(counts.orderBy("word"), out_dir, key="count", value="word")


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """Word counts per source file: ``(source_file, word, count)``."""
    return words(lines, keep=["source_file"]).groupBy("source_file", "word") \
        .agg(F.count(F.lit(1)).alias("count"))


def grep_word_count(lines: DataFrame, term: str) -> DataFrame:
    """Word counts over only the lines containing ``term``: ``(word, count)``."""
    return word_count(lines.filter(contains(term))).select("word", "count")


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``(rank, word, count)``."""
    order = [F.col("count").desc(), F.col("word").asc()]
    return top_k(word_count(lines), order, k, rank_col="rank").select("rank", "word", "count")


def bigram_count(lines: DataFrame) -> DataFrame:
    """Counts of adjacent word pairs within a line: ``(first, second, count)``."""
    pairs = F.greatest(F.size("w") - 1, F.lit(0))
    bigrams = F.arrays_zip(F.slice("w", 1, pairs), F.slice("w", 2, pairs))
    return (lines.select(words_lower(F.col("line")).alias("w"))
            .select(F.inline(bigrams).alias("first", "second"))
            .groupBy("first", "second").agg(F.count(F.lit(1)).alias("count")))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated vocabulary size (HyperLogLog++, relative standard deviation
    ``rsd``) and the exact number of word occurrences: ``(words_est, total)``."""
    return words(lines).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("words_est"),
        F.count(F.lit(1)).alias("total"))


def ranked_token_count(lines: DataFrame) -> DataFrame:
    """Case-sensitive token counts of each line's first tab field, most
    frequent first, ties by token: ``(count, word)``."""
    tokens = lines.select(F.explode(delimiter_tokens(first_field(F.col("line")))).alias("word"))
    return (tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
            .select("count", "word")
            .orderBy(F.col("count").desc(), F.col("word").asc()))


# -- corpus structure ---------------------------------------------------------

def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line texts found at two or more places: ``(line, places, files)``.

    Copies at one place count once.  Counting goes place -> (line, file) ->
    line with a combine step at each level, so a line that fills a third of
    the corpus (the empty line, a licence line) never sits in one task.
    """
    per_file = (distinct_places(lines).groupBy("line", "source_file")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_file.groupBy("line")
            .agg(F.sum("n").alias("places"), F.count(F.lit(1)).alias("files"))
            .filter(F.col("places") >= 2))


def inverted_index(lines: DataFrame) -> DataFrame:
    """For each word, the sorted distinct files containing it:
    ``(word, files, n_files)``.  Pairs are made distinct first, so the list
    of a word grows with the number of files, not of occurrences."""
    pairs = words(lines, keep=["source_file"]).select("word", "source_file").distinct()
    return (pairs.groupBy("word")
            .agg(F.array_sort(F.collect_list("source_file")).alias("files"))
            .withColumn("n_files", F.size("files").cast("long")))


def tfidf_top_terms(lines: DataFrame, k: int = 5) -> DataFrame:
    """Per file, the ``k`` words with the highest ``tf * ln(N / df)``:
    ``(source_file, rank, word, score)``.

    ``N`` (the number of files) is a scalar subquery, not a join.  The
    term frequencies are stored once; the document frequency of a word is an
    aggregate over them, joined back, so adaptive execution can split the files
    of a word that all of them hold.  The per-file cut runs as a group limit on
    both sides of the shuffle.  Ranking uses the score
    rounded to nine decimals, so that scores equal in exact arithmetic
    (``2 ln 9`` and ``4 ln 3``) tie and fall back to the word instead of
    being split by the last bit of a logarithm.
    """
    run = new_run_dir(lines.sparkSession, "term-counts")
    word_count_per_file(lines).withColumnRenamed("count", "tf").write.parquet(run)
    tf = lines.sparkSession.read.parquet(run)
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_files = lines.select(F.count_distinct("source_file")).scalar()
    scored = tf.join(df, "word").withColumn("score", F.col("tf") * F.log(n_files / F.col("df")))
    order = [F.round("score", 9).desc(), F.col("word").asc()]
    return (top_n_per_key(scored, ["source_file"], order, k)
            .select("source_file", F.col("rank").cast("int"), "word", "score"))


def line_length_stats(lines: DataFrame) -> DataFrame:
    """Per file: ``lines``, ``empty_lines``, ``max_chars`` and ``mean_chars``,
    lengths in Unicode code points of the stored line."""
    n = F.char_length("line")
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line") == "").alias("empty_lines"),
        F.max(n).cast("long").alias("max_chars"),
        F.avg(n).alias("mean_chars"))


# -- reference SQL (DuckDB) ------------------------------------------------------
# Each statement states a job's result over a view named ``text_lines``, with
# the default parameters; the tests compare the jobs with them.

_WORDS = "regexp_extract_all(line, '[A-Za-z0-9_]+')"

WORD_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS count, word
FROM (SELECT lower(unnest({_WORDS})) AS word FROM text_lines)
GROUP BY word
"""

RANKED_TOKEN_COUNT_SQL = """
SELECT count(*)::BIGINT AS count, word
FROM (SELECT unnest(regexp_extract_all(split_part(line, chr(9), 1), '[^ ",()*]+')) AS word
      FROM text_lines)
GROUP BY word
ORDER BY count DESC, word
"""

GREP_LICENSE_SQL = """
SELECT line FROM text_lines WHERE contains(line, 'License') ORDER BY line
"""

WORD_COUNT_PER_FILE_SQL = f"""
SELECT source_file, word, count(*)::BIGINT AS count
FROM (SELECT source_file, lower(unnest({_WORDS})) AS word FROM text_lines)
GROUP BY source_file, word
"""

GREP_LICENSE_COUNT_PER_FILE_SQL = """
SELECT source_file,
       count(*) FILTER (WHERE contains(line, 'License'))::BIGINT AS matched,
       count(*) FILTER (WHERE NOT contains(line, 'License'))::BIGINT AS unmatched
FROM text_lines GROUP BY source_file
"""

TOP_100_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::INT AS rank, word, count
FROM ({WORD_COUNT_SQL}) c
ORDER BY count DESC, word
LIMIT 100
"""

BIGRAM_COUNT_SQL = f"""
WITH w AS (SELECT list_transform({_WORDS}, lambda x: lower(x)) AS ws FROM text_lines)
SELECT ws[i] AS first, ws[i + 1] AS second, count(*)::BIGINT AS count
FROM (SELECT ws, unnest(range(1, len(ws))) AS i FROM w)
GROUP BY 1, 2
"""

REPEATED_LINES_SQL = """
WITH p AS (SELECT DISTINCT source_file, byte_offset, line FROM text_lines)
SELECT line, count(*)::BIGINT AS places, count(DISTINCT source_file)::BIGINT AS files
FROM p GROUP BY line HAVING count(*) >= 2
"""

INVERTED_INDEX_SQL = f"""
SELECT word, list(DISTINCT source_file ORDER BY source_file) AS files,
       count(DISTINCT source_file)::BIGINT AS n_files
FROM (SELECT source_file, lower(unnest({_WORDS})) AS word FROM text_lines)
GROUP BY word
"""

TFIDF_TOP_5_TERMS_SQL = f"""
WITH tf AS (SELECT source_file, word, count(*) AS tf
            FROM (SELECT source_file, lower(unnest({_WORDS})) AS word FROM text_lines)
            GROUP BY source_file, word),
     df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
     s AS (SELECT tf.source_file, tf.word,
                  tf.tf * ln((SELECT count(DISTINCT source_file) FROM text_lines) / df.df) AS score
           FROM tf JOIN df USING (word)),
     r AS (SELECT source_file, row_number() OVER (PARTITION BY source_file
                                                  ORDER BY round(score, 9) DESC, word) AS rank,
                  word, score FROM s)
SELECT source_file, rank::INT AS rank, word, score FROM r WHERE rank <= 5
"""

# Code points of a line: each non-ASCII character counts as one.
_CODE_POINTS = r"strlen(regexp_replace(line, '[^\x00-\x7F]', '_', 'g'))"

LINE_LENGTH_STATS_SQL = f"""
SELECT source_file, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE line = '')::BIGINT AS empty_lines,
       max({_CODE_POINTS})::BIGINT AS max_chars,
       avg({_CODE_POINTS})::DOUBLE AS mean_chars
FROM text_lines GROUP BY source_file
"""

GREP_LICENSE_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT lower(unnest({_WORDS})) AS word FROM text_lines WHERE contains(line, 'License'))
GROUP BY word
"""

GREP_DEFAULT_TERMS_SQL = """
SELECT t.term, (SELECT count(*) FROM text_lines WHERE contains(line, t.term))::BIGINT AS lines
FROM (VALUES ('the'), ('License'), ('café'), (chr(9))) t(term)
"""
