"""Prepare a document table for training, in five stages.

Language identification, near-duplicate removal, masking of personal data,
mixing of sources and packing into sequences.  Each stage is a function of
``(spark, docs, folder)`` that returns a DataFrame.  All but the last return the
columns of ``documents``; each reads what the one before it has stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linecraft.llm import language, mixing, near, packing, personal
from linecraft.llm.jobs import TOKENIZER, alternating_weights
from linecraft.session import new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language a model trained on their labels rejects."""
    return language.keep_identified(docs, language.train_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near.one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the names of their kinds."""
    return personal.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, some more than once, until each source has its weight."""
    return mixing.mixed_documents(docs, alternating_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack the documents into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
