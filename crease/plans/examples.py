"""Worked examples for the model: similar questions whose SQL ran.

Two texts are similar by the share of their words that both have. To be
similar enough, they must share one of the rarest words of each, as many as
the least similarity leaves room for. An index of those words therefore finds
all candidates without comparing every pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from crease.functions.text import normalize_question
from crease.plans.question_log import distinct_questions
from crease.session import scratch_path

EXAMPLES, LEAST_SIMILARITY = 3, 0.5


def few_shot_examples(questions: DataFrame, results: DataFrame, k: int = EXAMPLES, least: float = LEAST_SIMILARITY) -> DataFrame:
    """For every question text the ``k`` most similar other texts that can
    serve: question_norm, rank, example_norm, similarity, sql.

    A text serves if the SQL of any of its questions ran (``results`` as
    run_generated_sql gives them, without error); its ``sql`` is that of the
    largest question id. Similarity is the number of distinct words in both
    texts over that in either, ``least`` or more; ties go to the smaller text.
    """
    asked = distinct_questions(questions).select("question_id", normalize_question("question", lower=True).alias("question_norm"))
    asked = asked.where("question_norm <> ''")
    ran = results.where("error IS NULL").select("question_id", "sql")
    texts = asked.join(ran, "question_id", "left").groupBy("question_norm").agg(
        F.max(F.when(F.col("sql").isNotNull(), F.struct("question_id", "sql")))["sql"].alias("sql"))

    # Texts get short names once; words are ordered from rare to common.
    spark, path = questions.sparkSession, scratch_path(questions.sparkSession, "examples")
    texts.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    words = texts.select("id", F.explode(F.array_distinct(F.filter(F.split("question_norm", " "), lambda w: w != ""))).alias("word"))
    ordered = (words.join(words.groupBy("word").agg(F.count("*").alias("texts")), "word").groupBy("id")
               .agg(F.transform(F.sort_array(F.collect_list(F.struct("texts", "word"))), lambda w: w["word"]).alias("words")))
    ordered.write.parquet(f"{path}/words")
    ordered = spark.read.parquet(f"{path}/words")

    # One of the first size - ceil(least * size) + 1 words must be shared.
    size = F.size("words")
    index = ordered.select("id", size.alias("size"), F.explode(F.slice("words", 1, (size - F.ceil(size * F.lit(least) - 1e-9) + 1).cast("int"))).alias("word"))
    serving = index.join(texts.where("sql IS NOT NULL").select("id"), "id").withColumnsRenamed({"id": "other", "size": "other_size"})
    close = (F.col("id") != F.col("other")) & (F.least("size", "other_size") >= F.lit(least) * F.greatest("size", "other_size") - 1e-9)
    pairs = index.join(serving, "word").where(close).select("id", "other").distinct()

    both = F.size(F.array_intersect("words", "other_words"))
    rated = (pairs.join(ordered, "id").join(ordered.select(F.col("id").alias("other"), F.col("words").alias("other_words")), "other")
             .select("id", "other", (both / (F.size("words") + F.size("other_words") - both)).alias("similarity")).where(F.col("similarity") >= least))
    example = texts.select(F.col("id").alias("other"), F.col("question_norm").alias("example_norm"), "sql")
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "example_norm")
    return (rated.join(example, "other").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(texts.select("id", "question_norm"), "id").select("question_norm", "rank", "example_norm", "similarity", "sql"))
