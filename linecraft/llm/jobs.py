"""The corpus operators bound to a folder of tables: ``f(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm import alignment, fingerprints, language, mixing, near, nearest, ngrams, packing, personal, repeats, suffixes, warc
from linecraft.session import new_run_dir, stored

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the basic kinds'
    spans and the list of all spans as ``kind:start:end``."""
    found = personal.personal_data(_table(spark, folder, "documents"))
    basic = ("email", "ip", "card", "phone")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in basic],
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = nearest.whole_numbers(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest.top_k(vectors, vectors.filter(F.col("id") % 100 == 0), 10)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language, with a quarter of them held out of
    training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train_language_model(docs.filter(~held_out))
    return (language.identify_language(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of
    each piece's ids in place of the ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return pieces.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("bigint").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    path = new_run_dir(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def alternating_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, 3 and so on for the sources in the order of their
    names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix takes from each document with alternating weights
    of the sources."""
    docs = _table(spark, folder, "documents")
    return mixing.mix(docs, alternating_weights(docs)).select("doc_id", "size", "source_size", "target",
                                                               (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of all documents that repeat an earlier one."""
    return repeats.repeated_passages(_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how it likens the document to the next
    one and to an edited text, whose last half is the start of the next one."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = fingerprints.with_next(docs, ["text", "entries"], lambda df: fingerprints.with_fingerprint(df, "text", "entries"))
    length, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    paired = fingerprints.with_fingerprint(
        paired.select("doc_id", length.cast("bigint").alias("n_chars"), edited.alias("edited"), "entries", "next_entries"),
        "edited", "edited_entries")
    return paired.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.written(F.col("entries")).alias("fingerprint"),
        fingerprints.written(F.col("edited_entries")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("entries"), F.col("edited_entries")).alias("near_edited"),
        fingerprints.likeness(F.col("entries"), F.col("next_entries")).alias("near_next"))


def ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language model scores of all documents, with a tenth of them held out of
    training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = ngrams.train(docs.filter(~held_out))
    return ngrams.score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                            F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each document, with a digest of
    the groups between their common cuts, and how usual the links between them are."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(alignment.aligned_tokens(_table(spark, folder, "documents"), *paths)
                     .withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return aligned.join(alignment.link_agreement(aligned), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that also
    start earlier, as a digest, and how much was removed."""
    left = suffixes.without_repeats(_table(spark, folder, "documents"), 100)
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
