"""The training-corpus pipeline: raw documents to token files.

Each stage takes the documents that the one before kept, is written as
Parquet and read again by the next. The last one encodes the corpus in the
order in which the mixing stage has stored it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from crease.llm import decontamination, mixing, near_copies, quality, tokens
from crease.llm.queries import END_OF_TEXT, TOKENIZER
from crease.session import scratch_path
from crease.sources.tables import read_table

# Per cent of word runs in common from which training counts two documents as one.
NEAR_COPY_SIMILARITY = 80


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs, NEAR_COPY_SIMILARITY)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark in ``folder``."""
    return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, stored in training order."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token index of the corpus, in the order in which ``docs`` is stored."""
    definition = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return tokens.store_tokens(docs, definition, scratch_path(spark, "corpus-tokens"), END_OF_TEXT,
                               order=F.format_string("%s %020d", "_metadata.file_name", "_metadata.row_index"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the last one's result."""
    docs, path = read_table(spark, sf_dir, "documents"), scratch_path(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
