"""Records and ratings of single players, over silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from crease.functions.cricket import canonical_dismissal, credited_wicket, legal_ball, per_ball_rate, per_over_rate
from crease.plans.gold import CREDITED_SQL, duck_round2
from crease.plans.silver import CLEAN_DELIVERIES_SQL, CLEAN_MATCHES_SQL
from crease.session import store

_COUNTS = ["runs", "faced", "conceded", "bowled", "wickets", "catches", "stumpings", "run_outs", "awards"]


def _part(player: str, **counts: Column) -> Column:
    """What one row adds to one player's record."""
    return F.struct(F.col(player).alias("player"), *(F.coalesce(counts.get(c, F.lit(0)).cast("long"), F.lit(0)).alias(c) for c in _COUNTS))


def player_profiles(deliveries_silver: DataFrame, matches_silver: DataFrame) -> DataFrame:
    """One all-round record per player: matches, batting, bowling, fielding
    and player-of-the-match awards.

    A player is any name in the batter, non-striker, bowler, fielder or award
    columns, compared exactly; null and 'NA' name nobody. Runs and rates are
    those of the batting and bowling tables. Who never batted or bowled has
    counts of 0 and a null rate. A catch off their own bowling is the bowler's.
    """
    out, kind = F.col("is_wicket") == 1, canonical_dismissal()
    ball = F.col("ball").isNotNull()
    roles = F.array(
        _part("batter", runs=F.col("batsman_runs"), faced=ball),
        _part("non_striker"),
        _part("bowler", conceded=F.col("total_runs"), bowled=ball, wickets=credited_wicket(), catches=out & (kind == "caught and bowled")),
        _part("fielder", catches=out & (kind == "caught"), stumpings=out & (kind == "stumped"), run_outs=out & (kind == "run out")))
    played = deliveries_silver.select("match_id", F.inline(roles))
    awarded = matches_silver.select(F.lit(None).cast("long").alias("match_id"), F.inline(F.array(_part("player_of_match", awards=F.lit(1)))))
    # Summed per match first: that leaves one row to count for each match. Silver
    # is dealt out by match already, and awards would undo that if added earlier.
    per_match = played.groupBy("player", "match_id").agg(*(F.sum(c).alias(c) for c in _COUNTS))
    return per_match.unionByName(awarded).where("player is not null and player != 'NA'").groupBy("player").agg(F.count("match_id").alias("matches"), *(F.sum(c).alias(c) for c in _COUNTS)).select(
        "player", "matches", F.col("runs").alias("total_runs"), per_ball_rate("runs", "faced", 100.0).alias("strike_rate"),
        "wickets", per_over_rate("conceded", "bowled").alias("economy"), "catches", "stumpings", "run_outs", "awards")


def run_value_ratings(deliveries_silver: DataFrame) -> DataFrame:
    """Runs that each batter's and bowler's balls were expected to bring, and
    what they brought, by the situation of the match.

    A situation is the inning with the legal balls bowled and wickets fallen
    before a ball. It is worth the runs still to come, on average over all
    balls of all matches in it. A ball achieves its own runs and the worth of
    the situation it leads to, which is 0 at the end of the innings. Rows
    without a ball number are left out; rows that share a place in the innings
    share a situation.
    """
    innings = Window.partitionBy("match_id", "inning")
    so_far = innings.orderBy("over", "ball")                      # up to and with all rows of this place
    here = Window.partitionBy("match_id", "inning", "over", "ball")
    runs, place = F.coalesce("total_runs", F.lit(0)).cast("long"), F.struct("over", "ball")
    legal, wicket = legal_ball().cast("long"), F.coalesce((F.col("is_wicket") == 1).cast("long"), F.lit(0))
    balls = store(
        deliveries_silver.where(F.col("ball").isNotNull()).select(
            "inning", "batter", "bowler", runs.alias("runs"),
            (F.sum(legal).over(so_far) - F.sum(legal).over(here)).alias("balls_before"), F.sum(legal).over(so_far).alias("balls_after"),
            (F.sum(wicket).over(so_far) - F.sum(wicket).over(here)).alias("wickets_before"), F.sum(wicket).over(so_far).alias("wickets_after"),
            (F.sum(runs).over(innings) - F.sum(runs).over(so_far) + F.sum(runs).over(here)).alias("to_come"),
            (F.max(place).over(innings) == place).alias("last")), "valued-balls")
    # One row per situation, of which an innings has few: stored, so that Spark sees
    # how small it is, and joined to the balls where they are.
    worth = store(balls.groupBy("inning", F.col("balls_before").alias("balls"), F.col("wickets_before").alias("wickets"))
                  .agg(F.avg("to_come").alias("worth")), "situations")

    def with_worth(rows: DataFrame, when: str) -> DataFrame:
        """Rows with the worth of the situation before or after the ball; it is
        0 where nobody enters what only follows a last ball."""
        w = worth.select(*(F.col(c).alias(f"_{c}") for c in worth.columns))
        same = F.col("inning").eqNullSafe(F.col("_inning")) & (F.col(f"balls_{when}") == F.col("_balls")) & (F.col(f"wickets_{when}") == F.col("_wickets"))
        return (rows.join(w, same, "left").withColumn(f"worth_{when}", F.coalesce("_worth", F.lit(0.0)))
                .drop("_inning", "_balls", "_wickets", "_worth"))

    rated = with_worth(with_worth(balls, "before"), "after").withColumn("next_worth", F.when(F.col("last"), 0.0).otherwise(F.col("worth_after")))
    roles = F.array(*(F.struct(F.lit(r).alias("role"), F.col(r).alias("player")) for r in ("batter", "bowler")))
    return (rated.select("runs", "worth_before", "next_worth", F.inline(roles))
            .where("role = 'batter' or player is not null")
            .groupBy("role", "player").agg(
                F.count(F.lit(1)).alias("balls"), F.sum("worth_before").alias("runs_expected"),
                (F.sum("runs") + F.sum("next_worth")).alias("runs_achieved")))


# Both statements read the tables as loaded.
PLAYER_PROFILES_SQL = f"""
WITH d AS ({CLEAN_DELIVERIES_SQL}), m AS ({CLEAN_MATCHES_SQL}),
k AS (SELECT *, regexp_replace(trim(lower(dismissal_kind)), ' *& *', ' and ', 'g') AS kind FROM d WHERE is_wicket = 1),
seen AS (SELECT batter AS player, match_id FROM d UNION SELECT non_striker, match_id FROM d
         UNION SELECT bowler, match_id FROM d UNION SELECT fielder, match_id FROM d UNION SELECT player_of_match, NULL FROM m),
p AS (SELECT player, count(match_id) AS matches FROM seen WHERE player IS NOT NULL AND player <> 'NA' GROUP BY player),
bat AS (SELECT batter AS player, sum(batsman_runs) AS runs, count(ball) AS balls FROM d GROUP BY batter),
bowl AS (SELECT bowler AS player, sum(total_runs) AS runs, count(ball) AS balls, count(*) FILTER (WHERE {CREDITED_SQL}) AS wickets FROM d GROUP BY bowler),
own AS (SELECT bowler AS player, count(*) AS n FROM k WHERE kind = 'caught and bowled' GROUP BY bowler),
field AS (SELECT fielder AS player, count(*) FILTER (WHERE kind = 'caught') AS catches, count(*) FILTER (WHERE kind = 'stumped') AS stumpings,
                 count(*) FILTER (WHERE kind = 'run out') AS run_outs FROM k GROUP BY fielder),
award AS (SELECT player_of_match AS player, count(*) AS n FROM m GROUP BY player_of_match)
SELECT p.player, p.matches, CAST(coalesce(bat.runs, 0) AS BIGINT) AS total_runs,
       {duck_round2("CAST(bat.runs AS DOUBLE) / NULLIF(bat.balls, 0) * 100")} AS strike_rate,
       coalesce(bowl.wickets, 0) AS wickets, {duck_round2("CAST(bowl.runs AS DOUBLE) / NULLIF(bowl.balls / 6.0, 0)")} AS economy,
       coalesce(own.n, 0) + coalesce(field.catches, 0) AS catches, coalesce(field.stumpings, 0) AS stumpings,
       coalesce(field.run_outs, 0) AS run_outs, coalesce(award.n, 0) AS awards
FROM p LEFT JOIN bat USING (player) LEFT JOIN bowl USING (player) LEFT JOIN own USING (player)
LEFT JOIN field USING (player) LEFT JOIN award USING (player)
"""

RUN_VALUE_RATINGS_SQL = f"""
WITH d AS (SELECT * FROM ({CLEAN_DELIVERIES_SQL}) WHERE ball IS NOT NULL),
place AS (SELECT match_id, inning, over, ball, count(*) AS n, sum(total_runs) AS runs, count(*) FILTER (WHERE is_wicket = 1) AS wickets,
                 count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS legal FROM d GROUP BY ALL),
state AS (SELECT *, coalesce(sum(legal) OVER earlier, 0) AS legal_before, coalesce(sum(wickets) OVER earlier, 0) AS wickets_before,
                 sum(runs) OVER (PARTITION BY match_id, inning ORDER BY over, ball ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS to_come
          FROM place WINDOW earlier AS (PARTITION BY match_id, inning ORDER BY over, ball ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
worth AS (SELECT inning, legal_before, wickets_before, sum(n * to_come) / sum(n) AS worth FROM state GROUP BY ALL),
valued AS (SELECT match_id, inning, over, ball, worth, coalesce(lead(worth) OVER (PARTITION BY match_id, inning ORDER BY over, ball), 0) AS next_worth
           FROM state JOIN worth USING (inning, legal_before, wickets_before)),
rated AS (SELECT batter, bowler, total_runs, worth, next_worth FROM d JOIN valued USING (match_id, inning, over, ball))
SELECT 'batter' AS role, batter AS player, count(*) AS balls, sum(worth) AS runs_expected, sum(total_runs + next_worth) AS runs_achieved FROM rated GROUP BY batter
UNION ALL SELECT 'bowler', bowler, count(*), sum(worth), sum(total_runs + next_worth) FROM rated WHERE bowler IS NOT NULL GROUP BY bowler
"""
