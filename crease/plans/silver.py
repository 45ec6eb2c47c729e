"""Silver layer: cleaning, de-duplication, quarantine and data profiling.

Bronze tables hold records as loaded, with repeated and corrected copies.
Silver keeps one current record per key. Every function here is a lazy
DataFrame transformation; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from crease.functions.cricket import canonical_dismissal
from crease.functions.time import parse_iso_date
from crease.operators.dedup import keep_latest, preference_order
from crease.schemas import DELIVERY_KEY, MATCH_KEY, STANDARD_DISMISSALS


def clean_matches(matches: DataFrame) -> DataFrame:
    """One current record per match id with both teams present.

    Rows missing a team are dropped first, so a bad copy never displaces a
    good one; the latest ``loaded_at`` wins. ``date`` becomes a date when
    it is a valid ``yyyy-MM-dd`` calendar date, else null (the row stays).
    """
    both_teams = matches.where(F.col("team1").isNotNull() & F.col("team2").isNotNull())
    current = keep_latest(both_teams, MATCH_KEY, "loaded_at")
    return current.withColumn("date", parse_iso_date("date"))


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """One current record per ball key (match_id, inning, over, ball, batter).

    Rows missing a team are dropped first; of the rest the latest
    ``loaded_at`` wins, ties going to the smallest row by the remaining
    columns in table order (ascending, nulls last). Null equals null
    within the key. Values pass through unchanged.

    Records are dealt out by match before any sort: a match's balls share most
    of their values, so they shuffle in few bytes, no task sorts all that it has
    read, and later steps by match or innings need no shuffle of their own.
    """
    return keep_latest(with_both_teams(deliveries).repartition("match_id"), DELIVERY_KEY, "loaded_at")


def with_both_teams(deliveries: DataFrame) -> DataFrame:
    """The delivery records that cleaning chooses from."""
    return deliveries.where(F.col("batting_team").isNotNull() & F.col("bowling_team").isNotNull())


def match_keys(matches: DataFrame) -> DataFrame:
    """The keys of ``clean_matches``, without choosing a record for each."""
    return matches.where("team1 is not null and team2 is not null").select(*MATCH_KEY).distinct()


def delivery_keys(deliveries: DataFrame) -> DataFrame:
    """The keys of ``clean_deliveries``, without choosing a record for each."""
    return with_both_teams(deliveries).select(*DELIVERY_KEY).distinct()


def quarantine_matches(matches: DataFrame) -> DataFrame:
    """Match records that cleaning drops, replaces or cannot date.

    Reasons: ``missing_team``; ``superseded`` (a later record with both
    teams exists for the id); ``bad_date`` (the kept record's date is null
    or invalid). Records equal in id and loaded_at are copies; ``copies``
    counts them.
    """
    teams_ok = F.col("team1").isNotNull() & F.col("team2").isNotNull()
    loads = (matches.groupBy("id", "loaded_at")
             .agg(F.count(F.lit(1)).alias("copies"),
                  F.max(F.when(teams_ok, 1).otherwise(0)).alias("teams_ok"),
                  F.max(F.when(teams_ok, parse_iso_date("date").isNotNull()))
                   .alias("date_ok")))
    latest_ok = F.max(F.when(F.col("teams_ok") == 1, F.col("loaded_at"))).over(
        Window.partitionBy("id"))
    flagged = loads.withColumn("latest_ok", latest_ok)
    reasons = F.array(
        F.when(F.col("teams_ok") == 0, F.lit("missing_team")),
        F.when((F.col("teams_ok") == 1) & (F.col("loaded_at") < F.col("latest_ok")),
               F.lit("superseded")),
        F.when((F.col("teams_ok") == 1) & (F.col("loaded_at") == F.col("latest_ok"))
               & ~F.coalesce(F.col("date_ok"), F.lit(False)), F.lit("bad_date")),
    )
    return (flagged.select("id", "loaded_at", "copies", F.explode(reasons).alias("reason"))
                   .where(F.col("reason").isNotNull())
                   .select("id", "loaded_at", "reason", "copies"))


def quarantine_deliveries(deliveries: DataFrame) -> DataFrame:
    """Delivery records that cleaning drops or that cannot be fully used.

    Reasons: ``missing_team``; ``superseded`` (clean_deliveries keeps a
    different record for the key); ``missing_ball``; ``missing_bowler``;
    ``unknown_kind`` (a wicket whose kind is not a standard spelling).
    Exact copies share a place in the order of preference. All steps go by
    match, so records are shuffled once.
    """
    teams_ok = F.col("batting_team").isNotNull() & F.col("bowling_team").isNotNull()
    order = ([F.when(teams_ok, 0).otherwise(1)]
             + preference_order(deliveries, DELIVERY_KEY, "loaded_at"))
    w = Window.partitionBy(*DELIVERY_KEY).orderBy(*order)
    marked = deliveries.repartition("match_id").withColumn("__place", F.rank().over(w))
    reasons = F.array(
        F.when(~teams_ok, F.lit("missing_team")),
        F.when(teams_ok & (F.col("__place") > 1), F.lit("superseded")),
        F.when(F.col("ball").isNull(), F.lit("missing_ball")),
        F.when(F.col("bowler").isNull(), F.lit("missing_bowler")),
        F.when((F.col("is_wicket") == 1)
               & ~F.coalesce(F.col("dismissal_kind").isin(STANDARD_DISMISSALS), F.lit(False)),
               F.lit("unknown_kind")),
    )
    keys = DELIVERY_KEY + ["loaded_at"]
    return (marked.select(*keys, F.explode(reasons).alias("reason"))
                  .where(F.col("reason").isNotNull())
                  .groupBy(*keys, "reason").agg(F.count(F.lit(1)).alias("rows")))


def layer_profile(tables: dict[str, DataFrame], keys: dict[str, DataFrame] | None = None) -> DataFrame:
    """Column names (in table order) and row counts of named tables. Where
    ``keys`` has a table's keys, one row each, those are counted instead."""
    parts = [(keys or {}).get(name, df).agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"),
                       F.array(*[F.lit(c) for c in df.columns]).cast("array<string>")
                        .alias("column_names"),
                       "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def match_id_coverage(matches_silver: DataFrame, deliveries_silver: DataFrame) -> DataFrame:
    """Distinct match ids in silver matches and in silver deliveries, side
    by side (null would count as one value)."""
    ids = (matches_silver.select(F.col("id").alias("mid"), F.lit(True).alias("in_m"))
           .unionByName(deliveries_silver.select(F.col("match_id").alias("mid"),
                                                 F.lit(False).alias("in_m")))
           .distinct())
    return ids.agg(F.count(F.when(F.col("in_m"), F.struct("mid"))).alias("in_matches"),
                   F.count(F.when(~F.col("in_m"), F.struct("mid"))).alias("in_deliveries"))


def orphan_match_ids(matches_silver: DataFrame, deliveries_silver: DataFrame) -> DataFrame:
    """Match ids present on only one side, with the delivery row count."""
    m = matches_silver.select(F.col("id").alias("match_id")).distinct()
    d = deliveries_silver.groupBy("match_id").agg(F.count(F.lit(1)).alias("delivery_rows"))
    joined = m.withColumn("__m", F.lit(True)).join(d, "match_id", "full_outer")
    return (joined.where(F.col("__m").isNull() | F.col("delivery_rows").isNull())
                  .select("match_id",
                          F.when(F.col("__m").isNull(), "deliveries_only")
                           .otherwise("matches_only").alias("side"),
                          F.coalesce("delivery_rows", F.lit(0)).cast("bigint").alias("delivery_rows")))


def deliveries_superseded_loads(deliveries: DataFrame) -> DataFrame:
    """Matches whose ball-by-ball records arrived in more than one load."""
    per_load = deliveries.groupBy("match_id", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    return (per_load.groupBy("match_id")
            .agg(F.count("loaded_at").cast("int").alias("loads"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 F.max_by("n", "loaded_at").alias("latest_rows"))
            .where(F.col("loads") >= 2))


def delivery_consistency_check(deliveries: DataFrame) -> DataFrame:
    """Raw delivery rows whose fields contradict each other, one row per
    offending row and rule; repeated rows give repeated output rows."""
    pd_ = F.col("player_dismissed")
    no_player = pd_.isNull() | (pd_ == "NA")
    rules = F.array(
        F.when(~F.coalesce(F.col("total_runs") == F.col("batsman_runs") + F.col("extra_runs"),
                           F.lit(False)), F.lit("runs_sum")),
        F.when((F.col("is_wicket") == 1) & no_player, F.lit("wicket_without_player")),
        F.when((F.col("is_wicket") == 0) & ~no_player, F.lit("player_without_wicket")),
        F.when((F.col("extra_runs") > 0)
               & (F.col("extras_type").isNull() | (F.col("extras_type") == "NA")),
               F.lit("extras_without_type")),
    )
    return (deliveries.select(*DELIVERY_KEY[:4], "batter", "loaded_at",
                              F.explode(rules).alias("rule"))
            .where(F.col("rule").isNotNull())
            .select("match_id", "inning", "over", "ball", "batter", "loaded_at", "rule"))


def dismissal_kind_variants(deliveries: DataFrame) -> DataFrame:
    """Spellings of dismissal kinds on wicket rows and their standard kind."""
    return (deliveries.where(F.col("is_wicket") == 1)
            .groupBy("dismissal_kind").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("canonical", canonical_dismissal("dismissal_kind")))


# DuckDB statements of the expected results, over the raw tables registered
# as views under their own names; tests compare the plans above with them.

def _rest_order(columns: list[str], skip: list[str]) -> str:
    return ", ".join(f'"{c}" ASC NULLS LAST' for c in columns if c not in skip)


_M_COLS = ["id", "season", "city", "date", "match_type", "player_of_match", "venue", "team1",
           "team2", "toss_winner", "toss_decision", "winner", "result", "result_margin",
           "target_runs", "target_overs", "super_over", "method", "umpire1", "umpire2", "loaded_at"]
_D_COLS = ["match_id", "inning", "batting_team", "bowling_team", "over", "ball", "batter",
           "bowler", "non_striker", "batsman_runs", "extra_runs", "total_runs", "extras_type",
           "is_wicket", "player_dismissed", "dismissal_kind", "fielder", "loaded_at"]

CLEAN_MATCHES_SQL = f"""
SELECT * REPLACE (CASE WHEN regexp_full_match("date", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN CAST(try_strptime("date", '%Y-%m-%d') AS DATE) END AS "date")
FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC NULLS LAST,
                                     {_rest_order(_M_COLS, ['id', 'loaded_at'])}) AS rn
        FROM matches WHERE team1 IS NOT NULL AND team2 IS NOT NULL) WHERE rn = 1)
"""

CLEAN_DELIVERIES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id, inning, "over", ball, batter
                               ORDER BY loaded_at DESC NULLS LAST,
                               {_rest_order(_D_COLS, ['match_id', 'inning', 'over', 'ball', 'batter', 'loaded_at'])}) AS rn
  FROM deliveries WHERE batting_team IS NOT NULL AND bowling_team IS NOT NULL) WHERE rn = 1
"""

MATCH_ID_COVERAGE_SQL = f"""
SELECT (SELECT count(DISTINCT id) FROM ({CLEAN_MATCHES_SQL})) AS in_matches,
       (SELECT count(DISTINCT match_id) FROM ({CLEAN_DELIVERIES_SQL})) AS in_deliveries
"""

ORPHAN_MATCH_IDS_SQL = f"""
WITH m AS (SELECT DISTINCT id FROM ({CLEAN_MATCHES_SQL})),
     d AS (SELECT match_id, count(*) AS n FROM ({CLEAN_DELIVERIES_SQL}) GROUP BY match_id)
SELECT d.match_id, 'deliveries_only' AS side, d.n AS delivery_rows FROM d
WHERE d.match_id NOT IN (SELECT id FROM m)
UNION ALL
SELECT m.id, 'matches_only', 0 FROM m WHERE m.id NOT IN (SELECT match_id FROM d)
"""

DELIVERIES_SUPERSEDED_LOADS_SQL = """
WITH l AS (SELECT match_id, loaded_at, count(*) AS n FROM deliveries GROUP BY ALL)
SELECT match_id, CAST(count(*) AS INTEGER) AS loads, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, arg_max(n, loaded_at) AS latest_rows
FROM l GROUP BY match_id HAVING count(*) >= 2
"""

DELIVERY_CONSISTENCY_CHECK_SQL = """
SELECT match_id, inning, "over", ball, batter, loaded_at, rule FROM (
  SELECT *, 'runs_sum' AS rule FROM deliveries
  WHERE NOT coalesce(total_runs = batsman_runs + extra_runs, false)
  UNION ALL
  SELECT *, 'wicket_without_player' FROM deliveries
  WHERE is_wicket = 1 AND (player_dismissed IS NULL OR player_dismissed = 'NA')
  UNION ALL
  SELECT *, 'player_without_wicket' FROM deliveries
  WHERE is_wicket = 0 AND player_dismissed IS NOT NULL AND player_dismissed <> 'NA'
  UNION ALL
  SELECT *, 'extras_without_type' FROM deliveries
  WHERE extra_runs > 0 AND (extras_type IS NULL OR extras_type = 'NA'))
"""

QUARANTINE_MATCHES_SQL = f"""
WITH g AS (SELECT id, loaded_at, count(*) AS copies,
                  bool_or(team1 IS NOT NULL AND team2 IS NOT NULL) AS ok FROM matches GROUP BY ALL),
     latest AS (SELECT id, max(loaded_at) AS last_ok FROM g WHERE ok GROUP BY id),
     kept AS ({CLEAN_MATCHES_SQL})
SELECT id, loaded_at, 'missing_team' AS reason, copies FROM g WHERE NOT ok
UNION ALL
SELECT g.id, g.loaded_at, 'superseded', copies FROM g JOIN latest USING (id)
WHERE ok AND g.loaded_at < latest.last_ok
UNION ALL
SELECT g.id, g.loaded_at, 'bad_date', copies FROM g JOIN kept USING (id, loaded_at)
WHERE kept."date" IS NULL
"""
