"""The named questions users ask most, as parameterised queries that need
no model: leaderboards, a head-to-head record, a season's champion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from crease.operators.ranking import top_k


def top_run_scorers(batting: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` batters with the most career runs (ties by name)."""
    order = [F.col("total_runs").desc_nulls_last(), F.col("batter").asc_nulls_last()]
    return top_k(batting.select("batter", "total_runs"), order, k)


def top_wicket_takers(bowling: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` bowlers with the most credited wickets (ties by name; the
    null-bowler group takes part)."""
    order = [F.col("wickets").desc_nulls_last(), F.col("bowler").asc_nulls_last()]
    return top_k(bowling.select("bowler", "wickets"), order, k)


def resolve_teams(aliases: DataFrame | None, *names: str) -> list[str]:
    """Map each name that is exactly a known alias to its team; other names
    are used as given. Reads at most one alias row per name."""
    if aliases is None:
        return list(names)
    found = {r["alias"]: r["team"]
             for r in aliases.where(F.col("alias").isin(list(names)))
                             .select("alias", "team").collect()}
    return [found.get(n, n) for n in names]


def team_pair_record(head_to_head: DataFrame, a: str, b: str,
                     aliases: DataFrame | None = None) -> DataFrame:
    """Wins per winner (null a group) between two teams in either listing
    order; abbreviations are resolved through ``aliases``."""
    ta, tb = resolve_teams(aliases, a, b)
    t1, t2 = F.col("team1"), F.col("team2")
    pair = ((t1 == ta) & (t2 == tb)) | ((t1 == tb) & (t2 == ta))
    return (head_to_head.where(pair).groupBy("winner")
            .agg(F.sum("count").cast("bigint").alias("matches")))


def season_champion(season_summary: DataFrame, season: str) -> DataFrame:
    """Winner of each final of ``season`` (compared as text, exactly)."""
    return (season_summary.where(F.col("season") == F.lit(season))
            .select("season", "winner"))


def most_team_wins(matches_silver: DataFrame, k: int = 10) -> DataFrame:
    """Teams ranked by matches won (the winner text exactly)."""
    wins = (matches_silver.where(F.col("winner").isNotNull())
            .groupBy("winner").agg(F.count(F.lit(1)).alias("wins")))
    return top_k(wins, [F.col("wins").desc(), F.col("winner").asc()], k)


def best_strike_rate(batting: DataFrame, min_runs: int = 500, k: int = 10) -> DataFrame:
    """Best strike rates among batters with more than ``min_runs`` runs."""
    eligible = (batting.where((F.col("total_runs") > min_runs) & F.col("strike_rate").isNotNull())
                .select("batter", "total_runs", "strike_rate"))
    return top_k(eligible, [F.col("strike_rate").desc(), F.col("batter").asc_nulls_last()], k)


def sql_query(spark: SparkSession, sql: str, args: dict | None = None,
              views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL text with named parameters bound as values (never spliced
    into the text), over tables registered under their own names."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


# DuckDB statements of the expected results with the default parameters.

def _gold(name: str) -> str:
    from crease.plans import gold
    return getattr(gold, name)


TOP_RUN_SCORERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_runs DESC, batter ASC NULLS LAST) AS INTEGER) AS rank,
       batter, total_runs
FROM ({_gold("BATTING_STATS_SQL")}) ORDER BY total_runs DESC, batter ASC NULLS LAST LIMIT 10
"""

TOP_WICKET_TAKERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY wickets DESC, bowler ASC NULLS LAST) AS INTEGER) AS rank,
       bowler, wickets
FROM ({_gold("BOWLING_STATS_SQL")}) ORDER BY wickets DESC, bowler ASC NULLS LAST LIMIT 10
"""

MOST_TEAM_WINS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, winner) AS INTEGER) AS rank,
       winner, count(*) AS wins
FROM ({_gold("_clean_m")()}) WHERE winner IS NOT NULL GROUP BY winner
ORDER BY wins DESC, winner LIMIT 10
"""

BEST_STRIKE_RATE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY strike_rate DESC, batter ASC NULLS LAST) AS INTEGER) AS rank,
       batter, total_runs, strike_rate
FROM ({_gold("BATTING_STATS_SQL")}) WHERE total_runs > 500 AND strike_rate IS NOT NULL
ORDER BY strike_rate DESC, batter ASC NULLS LAST LIMIT 10
"""

SEASON_CHAMPION_SQL = f"""
SELECT season, winner FROM ({_gold("SEASON_SUMMARY_SQL")}) WHERE season = '2020/21'
"""

TEAM_PAIR_RECORD_SQL = f"""
WITH p AS (SELECT coalesce((SELECT team FROM team_aliases WHERE alias = 'HH'), 'HH') AS a,
                  coalesce((SELECT team FROM team_aliases WHERE alias = 'Southby Lancers'),
                           'Southby Lancers') AS b)
SELECT winner, CAST(sum("count") AS BIGINT) AS matches
FROM ({_gold("HEAD_TO_HEAD_SQL")}) h, p
WHERE (h.team1 = p.a AND h.team2 = p.b) OR (h.team1 = p.b AND h.team2 = p.a)
GROUP BY winner
"""
