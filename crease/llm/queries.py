"""One function per job: ``(spark, folder) -> DataFrame`` over the corpus
tables in ``folder`` (documents, pages, benchmark), each over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from crease.llm import (collocations, decontamination, languages, manifest, mixing, near_copies, pages, personal_data, quality, repeats,
                        scoring, tokens, urls)
from crease.session import scratch_path
from crease.sources.tables import read_table

# A tokenizer that drops white space and case; its folder is set where Spark runs.
TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = 2


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(read_table(spark, folder, "pages"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and revealing words of every document, as counts and spans."""
    return personal_data.report(_documents(spark, folder))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the token files, read back from them."""
    return tokens.store_tokens(_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER),
                               scratch_path(spark, "tokens"), END_OF_TEXT)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    return mixing.mix_report(_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge(_documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL lists allow each page."""
    return urls.judge_urls(read_table(spark, folder, "pages"), urls.entries(spark))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copies(_documents(spark, folder)).select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return decontamination.find_leaks(_documents(spark, folder), read_table(spark, folder, "benchmark"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of earlier ones."""
    return repeats.remove_repeats(_documents(spark, folder), with_rest=False)


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability by a language model of the training part."""
    docs = _documents(spark, folder)
    return scoring.score(docs.withColumn("held_out", scoring.held_out(F.col("doc_id"))))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.mine(_documents(spark, folder))


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the table's hash tree, and whether the
    manifest notices that a third of the documents lost their capitals."""
    docs = _documents(spark, folder)
    columns = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(changed, F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.col("text"))
    return manifest.build(docs, "doc_id", "lang", "doc_id", manifest.leaf_hash(*columns, "text"), manifest.leaf_hash(*columns, text))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by a model of the two thirds that aren't held out."""
    docs = _documents(spark, folder)
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    model = languages.learn(docs.where(~F.col("held_out")))
    return languages.identify(docs.select("doc_id", "held_out", "text"), model)
