"""Gold layer: career and team statistics over silver tables.

Each table is one hash aggregation; Spark combines partial aggregates on
the map side, which also absorbs the hot player keys of ball-by-ball data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crease.functions.cricket import count_where, credited_wicket, per_ball_rate, per_over_rate


def batting_totals(deliveries_silver: DataFrame, *by: str) -> DataFrame:
    """What batting_stats adds up per batter (and ``by``), without the rate."""
    return (deliveries_silver.groupBy(*by, "batter")
            .agg(F.sum("batsman_runs").alias("total_runs"),
                 F.count("ball").alias("balls_faced"),
                 count_where(F.col("batsman_runs") == 4).alias("fours"),
                 count_where(F.col("batsman_runs") == 6).alias("sixes")))


def batting_stats(deliveries_silver: DataFrame) -> DataFrame:
    """Career runs, balls faced, fours, sixes and strike rate per batter.

    A ball is any row with a ball number (wides and no-balls count); a
    four or six is exactly 4 or 6 off the bat; strike rate is
    ``(runs / balls) * 100`` rounded half up to two places.
    """
    return _with_strike_rate(batting_totals(deliveries_silver))


def _with_strike_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn("strike_rate", per_ball_rate("total_runs", "balls_faced", 100.0))


def bowling_totals(deliveries_silver: DataFrame, *by: str) -> DataFrame:
    """What bowling_stats adds up per bowler (and ``by``), without the rate."""
    return (deliveries_silver.groupBy(*by, "bowler")
            .agg(F.sum("total_runs").alias("runs_conceded"),
                 F.count("ball").alias("balls_bowled"),
                 count_where(credited_wicket()).alias("wickets")))


def bowling_stats(deliveries_silver: DataFrame) -> DataFrame:
    """Career runs conceded, balls, credited wickets and economy per bowler.

    The bowler is charged the whole ``total_runs`` of a delivery. Wickets
    are credited as :func:`credited_wicket` says, so the null-bowler group
    always has 0. One pass and one shuffle (no separate wicket join).
    """
    return _with_economy(bowling_totals(deliveries_silver))


def _with_economy(totals: DataFrame) -> DataFrame:
    return totals.withColumn("economy", per_over_rate("runs_conceded", "balls_bowled"))


def head_to_head(matches_silver: DataFrame, *by: str) -> DataFrame:
    """Match count per ordered (team1, team2) pair and winner (and ``by``); a
    null winner is its own group."""
    return matches_silver.groupBy(*by, "team1", "team2", "winner").agg(
        F.count(F.lit(1)).alias("count"))


def _added_up(parts: DataFrame, keys: list[str], by: str) -> DataFrame:
    return parts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in parts.columns if c not in (*keys, by)))


def merge_batting(parts: DataFrame, by: str) -> DataFrame:
    """batting_stats from :func:`batting_totals` kept apart ``by`` a column."""
    return _with_strike_rate(_added_up(parts, ["batter"], by))


def merge_bowling(parts: DataFrame, by: str) -> DataFrame:
    """bowling_stats from :func:`bowling_totals` kept apart ``by`` a column."""
    return _with_economy(_added_up(parts, ["bowler"], by))


def merge_head_to_head(parts: DataFrame, by: str) -> DataFrame:
    """head_to_head from counts kept apart ``by`` a column."""
    return _added_up(parts, ["team1", "team2", "winner"], by)


def season_summary(matches_silver: DataFrame) -> DataFrame:
    """Season, teams, winner and venue of every match marked exactly 'Final'."""
    return (matches_silver.where(F.col("match_type") == "Final")
            .select("season", "team1", "team2", "winner", "venue"))


# The columns that identify a gold record, under their names in ``measures``.
RECORD_COLUMNS = ["player", "season", "team1", "team2", "winner", "venue"]


def measures(tables: dict[str, DataFrame]) -> DataFrame:
    """The gold tables as one row per record and measure: table_name, the
    RECORD_COLUMNS (null where a table lacks them), measure and value.

    season_summary_gold may hold equal rows; its measure is how many ("copies").
    """
    finals = ["season", "team1", "team2", "winner", "venue"]
    out = None
    for name, df in tables.items():
        if name == "season_summary_gold":
            df = df.groupBy(*finals).agg(F.count(F.lit(1)).alias("copies"))
        df = df.withColumnsRenamed({"batter": "player", "bowler": "player"})
        values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in df.columns if c not in RECORD_COLUMNS]
        record = [(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in RECORD_COLUMNS]
        part = df.select(F.lit(name).alias("table_name"), *record, F.explode(F.array(*values)).alias("m")).select("table_name", *RECORD_COLUMNS, "m.*")
        out = part if out is None else out.unionByName(part)
    return out


def changed_measures(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """The measures whose values differ between two versions of the gold
    tables: table_name, RECORD_COLUMNS, measure, old_value, new_value.

    A record that one version lacks has null for its measures there; null
    equals null. The versions are laid side by side by grouping, so no join
    has to match null keys.
    """
    rows = (measures(old).withColumn("new", F.lit(False)).unionByName(measures(new).withColumn("new", F.lit(True)))
            .groupBy("table_name", *RECORD_COLUMNS, "measure")
            .agg(F.max(F.when(~F.col("new"), F.col("value"))).alias("old_value"), F.max(F.when(F.col("new"), F.col("value"))).alias("new_value")))
    return rows.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def duck_round2(expr: str) -> str:
    """DuckDB text rounding a double half up to two places the way Spark
    does (through its shortest decimal text)."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


def _clean_d() -> str:
    from crease.plans.silver import CLEAN_DELIVERIES_SQL
    return CLEAN_DELIVERIES_SQL


def _clean_m() -> str:
    from crease.plans.silver import CLEAN_MATCHES_SQL
    return CLEAN_MATCHES_SQL


# Credited-wicket condition, DuckDB text.
CREDITED_SQL = ("is_wicket = 1 AND bowler IS NOT NULL AND dismissal_kind IS NOT NULL AND "
                "dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field')")

BATTING_STATS_SQL = f"""
SELECT batter, CAST(sum(batsman_runs) AS BIGINT) AS total_runs, count(ball) AS balls_faced,
       count(*) FILTER (WHERE batsman_runs = 4) AS fours,
       count(*) FILTER (WHERE batsman_runs = 6) AS sixes,
       {duck_round2("CAST(sum(batsman_runs) AS DOUBLE) / NULLIF(count(ball), 0) * 100")} AS strike_rate
FROM ({_clean_d()}) GROUP BY batter
"""

BOWLING_STATS_SQL = f"""
SELECT bowler, CAST(sum(total_runs) AS BIGINT) AS runs_conceded, count(ball) AS balls_bowled,
       count(*) FILTER (WHERE {CREDITED_SQL}) AS wickets,
       {duck_round2("CAST(sum(total_runs) AS DOUBLE) / NULLIF(count(ball) / 6.0, 0)")} AS economy
FROM ({_clean_d()}) GROUP BY bowler
"""

HEAD_TO_HEAD_SQL = f"""
SELECT team1, team2, winner, count(*) AS "count" FROM ({_clean_m()}) GROUP BY ALL
"""

SEASON_SUMMARY_SQL = f"""
SELECT season, team1, team2, winner, venue FROM ({_clean_m()}) WHERE match_type = 'Final'
"""
