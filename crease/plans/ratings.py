"""Team Elo ratings: every decided match replayed in date order.

An Elo replay is a fold: each match's update reads the ratings that all
earlier matches left behind, so the matches cannot be split into
independent groups. The fold is still run on executors, chunk by chunk:

1. Decided matches are range-partitioned by (date, id) into chunks of at
   most about ``chunk_rows`` matches and written once to shared storage,
   one folder per chunk, so chunk ``i`` holds exactly the matches between
   chunks ``i - 1`` and ``i + 1`` in replay order.
2. Chunk by chunk, one executor task sorts its chunk and replays it,
   starting from the ratings the previous chunk ended with. Only that
   rating table (one row per team) travels between chunks.
3. Matches played per team are an ordinary distributed count.

No task or the Spark driver ever holds more than one chunk of matches.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from crease.session import cut_lineage, scratch_path, ship_package

START = 1500.0  # every team's rating before its first match
K = 20.0        # the most a rating moves in one match
SCALE = 400.0   # rating gap at which the stronger side is expected to win 10:1

STATE_SCHEMA = T.StructType([T.StructField("team", T.StringType()),
                             T.StructField("rating", T.DoubleType())])


def expected(ra: float, rb: float) -> float:
    """The chance Elo gives a side rated ``ra`` against one rated ``rb``."""
    return 1.0 / (1.0 + 10.0 ** ((rb - ra) / SCALE))


def replay(ratings: dict, matches: pd.DataFrame) -> dict:
    """Apply the matches (columns team1, team2, winner), in row order, to
    ``ratings`` (team to rating; missing teams start at ``START``)."""
    for a, b, w in zip(matches["team1"], matches["team2"], matches["winner"]):
        ra, rb = ratings.get(a, START), ratings.get(b, START)
        sa = 1.0 if w == a else 0.0
        da = K * (sa - expected(ra, rb))
        db = K * ((1.0 - sa) - expected(rb, ra))
        ratings[a] = ratings.get(a, START) + da
        ratings[b] = ratings.get(b, START) + db
    return ratings


def _fold_chunk(state: dict):
    def fold(batches):
        chunk = pd.concat(list(batches), ignore_index=True)
        chunk = chunk.sort_values(["date", "id"], kind="mergesort")
        out = replay(dict(state), chunk)
        yield pd.DataFrame({"team": list(out), "rating": list(out.values())})
    return fold


def decided_matches(matches_silver: DataFrame) -> DataFrame:
    """Dated matches whose winner is one of the two teams."""
    w = F.col("winner")
    return (matches_silver.where(F.col("date").isNotNull()
                                 & ((w == F.col("team1")) | (w == F.col("team2"))))
            .select("date", "id", "team1", "team2", "winner"))


def matches_played(matches_silver: DataFrame) -> DataFrame:
    """Dated matches per team, as team1 or team2."""
    teams = F.array_distinct(F.array("team1", "team2"))
    return (matches_silver.where(F.col("date").isNotNull())
            .select(F.explode(teams).alias("team"))
            .where(F.col("team").isNotNull())
            .groupBy("team").agg(F.count(F.lit(1)).alias("matches")))


def team_elo_ratings(matches_silver: DataFrame, chunk_rows: int = 1_000_000) -> DataFrame:
    """Rating and matches played per team after replaying every decided
    match in (date, id) order; teams that never decided a match stay at
    ``START``."""
    spark = matches_silver.sparkSession
    ship_package(spark)
    decided = cut_lineage(decided_matches(matches_silver))
    chunks = max(1, math.ceil(decided.count() / chunk_rows))
    path = scratch_path(spark, "elo-chunks")
    (decided.repartitionByRange(chunks, "date", "id")
     .withColumn("chunk", F.spark_partition_id())
     .write.partitionBy("chunk").parquet(path))
    stored = spark.read.parquet(path)
    present = sorted(r["chunk"] for r in stored.select("chunk").distinct().collect())

    state: dict = {}
    for c in present:
        part = stored.where(F.col("chunk") == c).drop("chunk").coalesce(1)
        rows = part.mapInPandas(_fold_chunk(state), STATE_SCHEMA).collect()
        state = {r["team"]: r["rating"] for r in rows}

    ratings = spark.createDataFrame(list(state.items()), STATE_SCHEMA)
    return (matches_played(matches_silver).join(ratings, "team", "left")
            .select("team", F.coalesce("rating", F.lit(START)).alias("rating"),
                    F.col("matches").cast("bigint")))
