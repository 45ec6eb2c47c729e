"""Streaming jobs over raw tables and landed files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.functions.cricket import count_where, legal_ball
from crease.functions.time import utc_day, utc_hour
from crease.plans import answering, refresh
from crease.plans.question_log import question_counts_by_hour
from crease.schemas import DELIVERIES_SCHEMA, MATCHES_SCHEMA
from crease.session import cut_lineage
from crease.sources.tables import Lakehouse

INNINGS = ["match_id", "inning"]


def table_stream(spark: SparkSession, folder: str, name: str, schema=None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of raw table ``name`` in ``folder``.

    The table may be one file ``<name>.parquet`` or a folder of files
    ``<name>.parquet/``; files are taken in arrival order.
    """
    schema = schema or spark.read.parquet(f"{folder}/{name}.parquet").schema
    glob = f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)


def run(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str,
        available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``step`` on every micro-batch, with progress kept in ``checkpoint``."""
    w = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


# Silver upserts -----------------------------------------------------------

def start_deliveries_to_silver(lake: Lakehouse, deliveries: DataFrame, checkpoint: str,
                               table: str = "deliveries_silver", **kw) -> StreamingQuery:
    """Keep ``table`` equal to cleaning every delivery seen so far.

    Each micro-batch is merged by ball key with the cleaning preference
    (latest load, then the smallest row), so arrival order, batch split
    and replays do not change the result. The table is partitioned by
    hash bucket of the match id, and a batch rewrites only its buckets.
    """
    if not lake.open(table):
        refresh.create_bucketed(lake, lake.spark.createDataFrame([], DELIVERIES_SCHEMA), table,
                                "match_id")
    return run(deliveries, lambda b, _id: refresh.merge_deliveries(lake, b, table), checkpoint, **kw)


def start_matches_to_silver(lake: Lakehouse, matches: DataFrame, checkpoint: str,
                            table: str = "matches_silver", **kw) -> StreamingQuery:
    """Keep ``table`` equal to cleaning every match record seen so far; a
    correction wins only if its loaded_at is later."""
    if not lake.open(table):
        from crease.plans.silver import clean_matches
        refresh.create_bucketed(lake, clean_matches(lake.spark.createDataFrame([], MATCHES_SCHEMA)),
                                table, "id")
    return run(matches, lambda b, _id: refresh.merge_matches(lake, b, table), checkpoint, **kw)


def innings_scores(deliveries_silver: DataFrame) -> DataFrame:
    """Runs, wickets, legal balls and latest load per (match_id, inning)."""
    return (deliveries_silver.groupBy(*INNINGS)
            .agg(F.sum("total_runs").alias("runs"), F.sum("is_wicket").alias("wickets"),
                 count_where(legal_ball()).alias("legal_balls"),
                 F.max("loaded_at").alias("last_loaded_at")))


def start_live_innings_scores(lake: Lakehouse, deliveries: DataFrame, checkpoint: str,
                              scores: str = "live_innings_scores",
                              balls: str = "live_deliveries", **kw) -> StreamingQuery:
    """Running score per innings from a stream of deliveries.

    Each batch is merged into a de-duplicated ball table (bucketed by
    match id, so only the batch's buckets are rewritten and read back);
    only the innings the batch touches are recomputed, and they replace
    their old lines.
    """
    spark = lake.spark
    if not lake.open(balls):
        refresh.create_bucketed(lake, spark.createDataFrame([], DELIVERIES_SCHEMA), balls,
                                "match_id")
    if not lake.open(scores):
        lake.overwrite(innings_scores(spark.createDataFrame([], DELIVERIES_SCHEMA)), scores)

    def step(batch: DataFrame, _id: int) -> None:
        touched = cut_lineage(batch.select(*INNINGS).distinct())
        merged = refresh.merge_deliveries(lake, batch, balls)
        stored = lake.table(balls)
        if "bucket" in stored.columns:
            n = refresh.table_buckets(lake, balls)
            buckets = [r[0] for r in
                       touched.select(refresh.bucket_of("match_id", n)).distinct().collect()]
            merged = stored.where(F.col("bucket").isin(buckets)).drop("bucket")
        fresh = innings_scores(merged).join(touched, INNINGS, "left_semi")
        kept = lake.table(scores).join(touched, INNINGS, "left_anti")
        lake.overwrite(kept.unionByName(fresh), scores)

    return run(deliveries, step, checkpoint, **kw)


# Question log --------------------------------------------------------------

QUESTION_SEEN_SCHEMA = ("question_id bigint, session_id string, asked_at timestamp, "
                        "question string, day date")


def start_question_counts(lake: Lakehouse, questions: DataFrame, checkpoint: str,
                          counts: str = "question_counts_hourly",
                          seen: str = "questions_seen", **kw) -> StreamingQuery:
    """Questions, sessions and empty questions per UTC hour, late rows
    included.

    Each batch adds its unseen question ids to a log partitioned by UTC
    day (rewriting only the days it touches) and recomputes only the hours
    it touches, so a late row updates its own hour and a replayed batch
    changes nothing.
    """
    spark = lake.spark
    if not lake.open(seen):
        lake.create_partitioned(spark.createDataFrame([], QUESTION_SEEN_SCHEMA), seen, ["day"])
    if not lake.open(counts):
        lake.overwrite(question_counts_by_hour(spark.createDataFrame([], QUESTION_SEEN_SCHEMA)),
                       counts)

    def step(batch: DataFrame, _id: int) -> None:
        b = cut_lineage(batch.dropDuplicates(["question_id"])
                        .select("question_id", "session_id", "asked_at", "question",
                                utc_day("asked_at").alias("day")))
        days = b.select("day").distinct()
        hours = b.select(utc_hour("asked_at").alias("hour")).distinct()
        old = lake.table(seen).join(days, "day", "left_semi")
        new = b.join(old.select("question_id"), "question_id", "left_anti")
        lake.replace_partitions(cut_lineage(old.unionByName(new)), seen)
        touched = (lake.table(seen).join(days, "day", "left_semi")
                   .withColumn("_hour", utc_hour("asked_at"))
                   .join(hours.withColumnRenamed("hour", "_hour"), "_hour", "left_semi")
                   .drop("_hour"))
        fresh = question_counts_by_hour(touched)
        kept = lake.table(counts).join(hours, "hour", "left_anti")
        lake.overwrite(cut_lineage(kept.unionByName(fresh)), counts)

    return run(questions, step, checkpoint, **kw)


ANSWER_STATE_SCHEMA = ("question_id bigint, attempt int, sql string, verdict string, "
                       "row_count bigint, result_json string, error string")


def start_answer_questions(lake: Lakehouse, completions: DataFrame, checkpoint: str,
                           state: str = "answers", **kw) -> StreamingQuery:
    """Vet and run each question's latest completion as it arrives.

    The state table holds one row per question: its highest attempt, the
    verdict and, for runnable SQL, the packed result. A batch only touches
    questions for which it brings a higher attempt, so a replayed batch
    runs nothing twice; each distinct statement of a batch runs once.
    """
    spark = lake.spark
    if not lake.open(state):
        lake.overwrite(spark.createDataFrame([], ANSWER_STATE_SCHEMA), state)

    def step(batch: DataFrame, _id: int) -> None:
        vetted = answering.vet_generated_sql(batch)
        cur = lake.table(state).select("question_id", F.col("attempt").alias("_have"))
        newer = cut_lineage(vetted.join(cur, "question_id", "left")
                            .where(F.col("_have").isNull() | (F.col("attempt") > F.col("_have")))
                            .drop("_have"))
        ran = answering.run_generated_sql(spark, newer).drop("sql")
        rows = newer.join(ran, "question_id", "left").select(
            "question_id", "attempt", "sql", "verdict", "row_count", "result_json", "error")
        kept = lake.table(state).join(newer.select("question_id"), "question_id", "left_anti")
        lake.overwrite(cut_lineage(kept.unionByName(rows)), state)

    return run(completions, step, checkpoint, **kw)


# Landed files ----------------------------------------------------------------

def start_ingest_landing(lake: Lakehouse, files: DataFrame, checkpoint: str,
                         table: str = "deliveries_bronze", quarantine: str = "landing_quarantine",
                         **kw) -> StreamingQuery:
    """Append the rows of every landed delivery archive to ``table``.

    Each micro-batch writes its rows to its own ``batch_id`` partition with
    a dynamic partition overwrite; the stream's offset log gives a replayed
    batch the same id and files, so a restart neither loses nor repeats a
    file. Unreadable archives go to ``quarantine``.
    """
    from crease.sources import landing
    spark = lake.spark
    cols = landing.DELIVERY_CSV_COLUMNS
    if not lake.open(table):
        empty = spark.createDataFrame([], "path string, member string, " + ", ".join(
            f"`{c}` string" for c in cols) + ", batch_id bigint")
        lake.create_partitioned(empty, table, ["batch_id"])
    if not lake.open(quarantine):
        lake.create_partitioned(spark.createDataFrame(
            [], "path string, member string, line bigint, reason string, detail string, "
                "batch_id bigint"), quarantine, ["batch_id"])

    def step(batch: DataFrame, batch_id: int) -> None:
        ev = cut_lineage(landing.parse_landing(batch, cols, archives=True))
        rows = ev.where(F.col("kind") == "row").select("path", "member", *cols)
        lake.replace_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), table)
        bad = landing.quarantine(ev).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        lake.replace_partitions(bad, quarantine)

    return run(files, step, checkpoint, **kw)
