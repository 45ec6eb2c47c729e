"""Match and player analytics over the silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from crease.functions.cricket import (
    count_where, credited_wicket, innings_phase, legal_ball, per_ball_rate,
    per_over_rate, ratio, standard_dismissal,
)
from crease.operators.ranking import top_k
from crease.session import cut_lineage


def with_season(deliveries_silver: DataFrame, matches_silver: DataFrame) -> DataFrame:
    """Deliveries that have a match record, each tagged with its season.

    An inner equi-join on the match id. Spark broadcasts the match side
    only when its measured size is under the broadcast threshold (adaptive
    execution re-checks it at run time) and sort-merges otherwise.
    """
    seasons = matches_silver.select(F.col("id").alias("match_id"), "season")
    return deliveries_silver.join(seasons, "match_id", "inner")


def batting_by_season(deliveries_silver: DataFrame, matches_silver: DataFrame) -> DataFrame:
    """Runs, balls, boundaries and strike rate per (season, batter)."""
    return (with_season(deliveries_silver, matches_silver)
            .groupBy("season", "batter")
            .agg(F.sum("batsman_runs").alias("runs"),
                 F.count("ball").alias("balls"),
                 count_where(F.col("batsman_runs") == 4).alias("fours"),
                 count_where(F.col("batsman_runs") == 6).alias("sixes"))
            .withColumn("strike_rate", per_ball_rate("runs", "balls", 100.0)))


def bowling_by_season(deliveries_silver: DataFrame, matches_silver: DataFrame) -> DataFrame:
    """Runs conceded, balls, credited wickets and economy per (season, bowler)."""
    return (with_season(deliveries_silver, matches_silver)
            .groupBy("season", "bowler")
            .agg(F.sum("total_runs").alias("runs_conceded"),
                 F.count("ball").alias("balls"),
                 count_where(credited_wicket()).alias("wickets"))
            .withColumn("economy", per_over_rate("runs_conceded", "balls")))


def innings_totals(deliveries_silver: DataFrame) -> DataFrame:
    """Score card line per (match_id, inning): teams (most frequent value,
    ties to the smallest), runs, wickets, legal balls and extras."""
    return (deliveries_silver.groupBy("match_id", "inning")
            .agg(F.mode("batting_team", True).alias("batting_team"),
                 F.mode("bowling_team", True).alias("bowling_team"),
                 F.sum("total_runs").alias("runs"),
                 F.sum("is_wicket").alias("wickets"),
                 count_where(legal_ball()).alias("legal_balls"),
                 F.sum("extra_runs").alias("extras")))


def highest_individual_scores(deliveries_silver: DataFrame, matches_silver: DataFrame,
                              k: int = 10) -> DataFrame:
    """The ``k`` highest match totals by one batter (ties: fewer balls,
    then batter, then match id)."""
    per_match = (with_season(deliveries_silver, matches_silver)
                 .groupBy("match_id", "season", "batter")
                 .agg(F.sum("batsman_runs").alias("runs"), F.count("ball").alias("balls")))
    order = [F.col("runs").desc(), F.col("balls").asc(), F.col("batter").asc_nulls_last(),
             F.col("match_id").asc()]
    return top_k(per_match, order, k).select("rank", "match_id", "season", "batter", "runs", "balls")


def batter_vs_bowler(deliveries_silver: DataFrame) -> DataFrame:
    """Runs, balls and dismissals for every (batter, bowler) pairing."""
    dismissed = ((F.col("is_wicket") == 1) & (F.col("player_dismissed") == F.col("batter"))
                 & credited_wicket())
    return (deliveries_silver.where(F.col("bowler").isNotNull())
            .groupBy("batter", "bowler")
            .agg(F.sum("batsman_runs").alias("runs"),
                 F.count("ball").alias("balls"),
                 count_where(dismissed).alias("dismissals")))


def venue_summary(matches_silver: DataFrame, deliveries_silver: DataFrame) -> DataFrame:
    """Per venue: matches, first-innings scores and how matches were won."""
    first = (deliveries_silver.where(F.col("inning") == 1)
             .groupBy("match_id").agg(F.sum("total_runs").alias("first_runs")))
    m = matches_silver.select("id", "venue", "result")
    joined = m.join(first, m["id"] == first["match_id"], "left")
    return (joined.groupBy("venue")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count("match_id").alias("with_scores"),
                 F.avg("first_runs").alias("avg_first_innings"),
                 count_where(F.col("result") == "runs").alias("bat_first_wins"),
                 count_where(F.col("result") == "wickets").alias("chase_wins"),
                 count_where(F.col("result") == "no result").alias("no_result")))


def toss_impact(matches_silver: DataFrame) -> DataFrame:
    """How often the toss winner wins, per (season, toss_decision)."""
    return (matches_silver.where(F.col("winner").isNotNull() & F.col("toss_winner").isNotNull())
            .groupBy("season", "toss_decision")
            .agg(F.count(F.lit(1)).alias("matches"),
                 count_where(F.col("toss_winner") == F.col("winner")).alias("toss_winner_won"))
            .withColumn("win_rate", ratio("toss_winner_won", "matches")))


def player_of_match_awards(matches_silver: DataFrame) -> DataFrame:
    """Awards and distinct seasons per player of the match."""
    return (matches_silver.where(F.col("player_of_match").isNotNull())
            .groupBy("player_of_match")
            .agg(F.count(F.lit(1)).alias("awards"),
                 F.count_distinct("season").alias("seasons")))


def phase_scoring(deliveries_silver: DataFrame, matches_silver: DataFrame) -> DataFrame:
    """Runs, legal balls, wickets and run rate per (season, batting team, phase)."""
    return (with_season(deliveries_silver, matches_silver)
            .withColumn("phase", innings_phase("over"))
            .groupBy("season", "batting_team", "phase")
            .agg(F.sum("total_runs").alias("runs"),
                 count_where(legal_ball()).alias("legal_balls"),
                 F.sum("is_wicket").alias("wickets"))
            .withColumn("run_rate", per_over_rate("runs", "legal_balls")))


def _team_rows(matches_silver: DataFrame) -> DataFrame:
    """Each match once for team1 and once for team2, as column ``team``."""
    return matches_silver.withColumn("team", F.explode(F.array("team1", "team2")))


def points_table(matches_silver: DataFrame) -> DataFrame:
    """League-stage table per (season, team): played, won, lost, no result
    and points (2 a win, 1 a no result)."""
    rows = _team_rows(matches_silver.where(F.col("match_type") == "League"))
    return (rows.groupBy("season", "team")
            .agg(F.count(F.lit(1)).alias("played"),
                 count_where(F.col("winner") == F.col("team")).alias("won"),
                 count_where(F.col("winner").isNull()).alias("no_result"))
            .withColumn("lost", F.col("played") - F.col("won") - F.col("no_result"))
            .withColumn("points", 2 * F.col("won") + F.col("no_result"))
            .select("season", "team", "played", "won", "lost", "no_result", "points"))


def team_season_records(matches_silver: DataFrame) -> DataFrame:
    """Per (season, team): matches, wins, finals reached and titles."""
    final = F.col("match_type") == "Final"
    won = F.col("winner") == F.col("team")
    return (_team_rows(matches_silver).groupBy("season", "team")
            .agg(F.count(F.lit(1)).alias("matches"),
                 count_where(won).alias("wins"),
                 count_where(final).alias("finals"),
                 count_where(final & won).alias("titles")))


def results_by_season(matches_silver: DataFrame) -> DataFrame:
    """How matches ended per (season, result), with super overs and
    revised-target (D/L) matches."""
    return (matches_silver.groupBy("season", "result")
            .agg(F.count(F.lit(1)).alias("matches"),
                 count_where(F.col("super_over") == "Y").alias("super_overs"),
                 count_where(F.col("method") == "D/L").alias("revised_target")))


def result_reconciliation(matches_silver: DataFrame, deliveries_silver: DataFrame) -> DataFrame:
    """Matches whose recorded margin disagrees with the innings totals.

    Both innings totals come from one aggregation per match (no per-innings
    table and self-join).
    """
    inn = F.col("inning")
    totals = (deliveries_silver.where(inn.isin(1, 2)).groupBy("match_id")
              .agg(count_where(inn == 1).alias("rows1"),
                   count_where(inn == 2).alias("rows2"),
                   F.sum(F.when(inn == 1, F.col("total_runs"))).alias("runs1"),
                   F.sum(F.when(inn == 2, F.col("total_runs"))).alias("runs2"),
                   F.sum(F.when(inn == 2, F.col("is_wicket"))).alias("wkts2"))
              .where((F.col("rows1") > 0) & (F.col("rows2") > 0)))
    m = (matches_silver.where(F.col("result").isin("runs", "wickets")
                              & ~F.col("method").eqNullSafe("D/L"))
         .select("id", "result", F.expr("try_cast(result_margin AS INT)").alias("recorded_margin")))
    derived = (F.when(F.col("result") == "runs", F.col("runs1") - F.col("runs2"))
               .otherwise(F.lit(10) - F.col("wkts2"))).cast("bigint")
    joined = m.join(totals, m["id"] == totals["match_id"], "inner")
    return (joined.select("id", "result", "recorded_margin", derived.alias("derived_margin"))
            .where(F.col("recorded_margin").isNull()
                   | (F.col("recorded_margin") != F.col("derived_margin"))))


def partnerships(deliveries_silver: DataFrame) -> DataFrame:
    """Runs and balls of every partnership, numbered by wickets fallen.

    Rows are first gathered per innings by one hash repartition on
    (match_id, inning); the per-position aggregate, the running wicket
    count and the per-partnership aggregate then all reuse that
    partitioning, so the whole query shuffles once. Rows sharing an
    (over, ball) position share a partnership number.
    """
    inn = ["match_id", "inning"]
    by_pos = (deliveries_silver.where(F.col("ball").isNotNull())
              .repartition(*inn)
              .groupBy(*inn, "over", "ball")
              .agg(F.sum("total_runs").alias("runs"),
                   F.count(F.lit(1)).alias("balls"),
                   F.sum("is_wicket").alias("wkts")))
    w = (Window.partitionBy(*inn).orderBy("over", "ball")
         .rowsBetween(Window.unboundedPreceding, -1))
    numbered = by_pos.withColumn(
        "wicket_no", (F.lit(1) + F.coalesce(F.sum("wkts").over(w), F.lit(0))).cast("int"))
    return (numbered.groupBy(*inn, "wicket_no")
            .agg(F.sum("runs").alias("runs"),
                 F.sum("balls").alias("balls"),
                 (F.max_by("wkts", F.struct("over", "ball")) > 0).alias("ended_by_wicket")))


def extras_by_bowling_team(deliveries_silver: DataFrame, matches_silver: DataFrame) -> DataFrame:
    """Extras conceded per (season, bowling team, extras type)."""
    return (with_season(deliveries_silver.where(F.col("extra_runs") > 0), matches_silver)
            .groupBy("season", "bowling_team", "extras_type")
            .agg(F.sum("extra_runs").alias("extras"), F.count(F.lit(1)).alias("deliveries")))


def dismissal_kinds_by_season(deliveries_silver: DataFrame, matches_silver: DataFrame) -> DataFrame:
    """Dismissals per season by standardised dismissal kind."""
    return (with_season(deliveries_silver.where(F.col("is_wicket") == 1), matches_silver)
            .withColumn("kind", standard_dismissal("dismissal_kind"))
            .groupBy("season", "kind").agg(F.count(F.lit(1)).alias("dismissals")))


def batting_milestones(deliveries_silver: DataFrame) -> DataFrame:
    """Innings batted, fifties, hundreds and highest match score per batter.

    Two aggregations: per (match, batter) first, which spreads a prolific
    batter over many keys, then per batter over the much smaller result.
    """
    per_match = (deliveries_silver.groupBy("match_id", "batter")
                 .agg(F.sum("batsman_runs").alias("runs")))
    r = F.col("runs")
    return (per_match.groupBy("batter")
            .agg(F.count(F.lit(1)).alias("innings_batted"),
                 count_where((r >= 50) & (r <= 99)).alias("fifties"),
                 count_where(r >= 100).alias("hundreds"),
                 F.max(r).alias("highest")))


def best_bowling_figures(deliveries_silver: DataFrame) -> DataFrame:
    """Each bowler's best match: most credited wickets, then fewest runs,
    then the smaller match id; figures written as 'wickets/runs'."""
    per_match = (deliveries_silver.where(F.col("bowler").isNotNull())
                 .groupBy("match_id", "bowler")
                 .agg(count_where(credited_wicket()).alias("wickets"),
                      F.sum("total_runs").alias("runs")))
    best = (per_match.groupBy("bowler")
            .agg(F.min(F.struct((-F.col("wickets")).alias("nw"), F.col("runs"),
                                F.col("match_id"))).alias("b")))
    return best.select(
        "bowler", F.col("b.match_id").alias("match_id"),
        (-F.col("b.nw")).alias("wickets"), F.col("b.runs").alias("runs"),
        F.concat_ws("/", (-F.col("b.nw")).cast("string"), F.col("b.runs").cast("string"))
         .alias("figures"))


def bowling_phase_economy(deliveries_silver: DataFrame) -> DataFrame:
    """Per (bowler, innings phase): legal balls, runs conceded, dot balls,
    credited wickets, economy (runs per six legal balls) and the share of
    legal balls that were dots - the figures used to choose who bowls the
    powerplay and the death overs. The bowler is charged every run of a
    delivery, as in the career table."""
    legal = legal_ball()
    return (deliveries_silver.where(F.col("bowler").isNotNull())
            .withColumn("phase", innings_phase("over"))
            .groupBy("bowler", "phase")
            .agg(count_where(legal).alias("legal_balls"),
                 F.sum("total_runs").alias("runs_conceded"),
                 count_where(legal & (F.col("total_runs") == 0)).alias("dot_balls"),
                 count_where(credited_wicket()).alias("wickets"))
            .withColumn("economy", per_over_rate("runs_conceded", "legal_balls"))
            .withColumn("dot_share", ratio("dot_balls", "legal_balls")))


def dismissal_profile(deliveries_silver: DataFrame, matches_silver: DataFrame) -> DataFrame:
    """How each batter gets out, per season: dismissals per (season,
    dismissed player, standardised kind, bowler). The bowler is the one
    credited with the wicket, null when no bowler is (run outs and the
    like). The dismissed player may be the non-striker."""
    out = F.col("player_dismissed")
    wickets = deliveries_silver.where((F.col("is_wicket") == 1) & out.isNotNull() & (out != "NA"))
    return (with_season(wickets, matches_silver)
            .select("season", out.alias("batter"),
                    standard_dismissal("dismissal_kind").alias("kind"),
                    F.when(credited_wicket(), F.col("bowler")).alias("bowler"))
            .groupBy("season", "batter", "kind", "bowler")
            .agg(F.count(F.lit(1)).alias("dismissals")))


def bowler_spells(deliveries_silver: DataFrame) -> DataFrame:
    """Every spell of every bowler: a run of overs by one bowler in one
    innings, each two after the previous one (a bowler alternates ends, so
    an unbroken spell is every other over). Per spell: first and last over,
    overs, legal balls, runs conceded, credited wickets and economy.

    Per-over figures come from one aggregation; the spell numbering is a
    running count of spell starts over (match, innings, bowler), a small
    window partition.
    """
    key = ["match_id", "inning", "bowler"]
    per_over = (deliveries_silver.where(F.col("bowler").isNotNull() & F.col("over").isNotNull())
                .groupBy(*key, "over")
                .agg(count_where(legal_ball()).alias("legal_balls"),
                     F.sum("total_runs").alias("runs"),
                     count_where(credited_wicket()).alias("wickets")))
    w = Window.partitionBy(*key).orderBy("over")
    starts = F.coalesce((F.col("over") - F.lag("over").over(w)) > 2, F.lit(True))
    numbered = per_over.withColumn(
        "spell", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(*key, "spell")
            .agg(F.min("over").alias("first_over"), F.max("over").alias("last_over"),
                 F.count(F.lit(1)).alias("overs"), F.sum("legal_balls").alias("legal_balls"),
                 F.sum("runs").alias("runs"), F.sum("wickets").alias("wickets"))
            .withColumn("spell", F.col("spell").cast("int"))
            .withColumn("economy", per_over_rate("runs", "legal_balls")))


def chase_win_probability(deliveries_silver: DataFrame, matches_silver: DataFrame) -> DataFrame:
    """How often a full-length chase was won from each state, over every
    ball of the second innings of every decided match with a target.

    A state is taken before each ball position (over, ball) of the second
    innings: legal balls left of ``target_overs * 6``, runs still needed
    (``target_runs`` less the runs scored so far) and wickets left. A chase
    is won when the match result is by wickets. Matches with a revised
    target (D/L) or fewer than 20 overs are left out; positions without a
    ball number have no place in the sequence and are skipped.

    Rows are gathered per innings by one hash repartition; the per-position
    aggregate and the running totals reuse it, and the final aggregation
    per state is partial.
    """
    inn = ["match_id", "inning"]
    by_pos = (deliveries_silver.where((F.col("inning") == 2) & F.col("ball").isNotNull())
              .repartition(*inn)
              .groupBy(*inn, "over", "ball")
              .agg(F.sum("total_runs").alias("runs"),
                   F.sum("is_wicket").alias("wkts"),
                   count_where(legal_ball()).alias("legal")))
    before = (Window.partitionBy(*inn).orderBy("over", "ball")
              .rowsBetween(Window.unboundedPreceding, -1))

    def so_far(c: str) -> Column:
        return F.coalesce(F.sum(c).over(before), F.lit(0))

    states = by_pos.select("match_id", so_far("runs").alias("scored"),
                           so_far("wkts").alias("fallen"), so_far("legal").alias("bowled"))
    chases = (matches_silver.where(F.col("result").isin("runs", "wickets")
                                   & ~F.col("method").eqNullSafe("D/L")
                                   & F.col("target_runs").isNotNull()
                                   & (F.col("target_overs") == 20))
              .select(F.col("id").alias("match_id"), "target_runs",
                      (F.col("result") == "wickets").alias("won")))
    joined = states.join(chases, "match_id", "inner")
    return (joined.select((F.lit(120) - F.col("bowled")).cast("int").alias("balls_left"),
                          (F.col("target_runs") - F.col("scored")).cast("int").alias("runs_needed"),
                          (F.lit(10) - F.col("fallen")).cast("int").alias("wickets_left"), "won")
            .groupBy("balls_left", "runs_needed", "wickets_left")
            .agg(F.count(F.lit(1)).alias("states"), count_where(F.col("won")).alias("won"))
            .withColumn("win_share", ratio("won", "states")))


def bowler_matchups_by_phase(deliveries_silver: DataFrame) -> DataFrame:
    """Runs, balls and dismissals for every (batter, bowler) pairing in
    each innings phase, for planning who bowls to whom and when."""
    dismissed = ((F.col("is_wicket") == 1) & (F.col("player_dismissed") == F.col("batter"))
                 & credited_wicket())
    return (deliveries_silver.where(F.col("bowler").isNotNull())
            .withColumn("phase", innings_phase("over"))
            .groupBy("batter", "bowler", "phase")
            .agg(F.sum("batsman_runs").alias("runs"),
                 F.count("ball").alias("balls"),
                 count_where(dismissed).alias("dismissals")))


def venue_par_scores(matches_silver: DataFrame, deliveries_silver: DataFrame) -> DataFrame:
    """Par first-innings score per (venue, season): innings played, exact
    median and 90th percentile of the totals, and the share of decided
    matches (by runs or wickets) that the chasing side won.

    The exact percentiles keep a count per distinct total, not every
    innings, so even a venue holding most matches stays small.
    """
    first = (deliveries_silver.where(F.col("inning") == 1)
             .groupBy("match_id").agg(F.sum("total_runs").alias("runs")))
    m = matches_silver.select(F.col("id").alias("match_id"), "venue", "season", "result")
    decided = F.col("result").isin("runs", "wickets")
    return (m.join(first, "match_id", "left")
            .groupBy("venue", "season")
            .agg(F.count("runs").alias("innings"),
                 F.percentile("runs", 0.5).alias("median_first_innings"),
                 F.percentile("runs", 0.9).alias("p90_first_innings"),
                 count_where(decided).alias("decided"),
                 count_where(F.col("result") == "wickets").alias("chases_won"))
            .withColumn("chase_win_share", ratio("chases_won", "decided")))


def over_by_over_worm(deliveries_silver: DataFrame) -> DataFrame:
    """The match worm: after each over, the cumulative runs and wickets of
    the first and second innings side by side (null where an innings did
    not reach that over)."""
    inn = ["match_id", "inning"]
    per_over = (deliveries_silver.where(F.col("inning").isin(1, 2) & F.col("over").isNotNull())
                .groupBy(*inn, "over")
                .agg(F.sum("total_runs").alias("runs"), F.sum("is_wicket").alias("wkts")))
    w = Window.partitionBy(*inn).orderBy("over").rowsBetween(Window.unboundedPreceding, 0)
    running = per_over.select(*inn, "over", F.sum("runs").over(w).alias("runs"),
                              F.sum("wkts").over(w).alias("wkts"))
    first, second = F.col("inning") == 1, F.col("inning") == 2
    return (running.groupBy("match_id", "over")
            .agg(F.max(F.when(first, F.col("runs"))).alias("runs_1"),
                 F.max(F.when(first, F.col("wkts"))).alias("wickets_1"),
                 F.max(F.when(second, F.col("runs"))).alias("runs_2"),
                 F.max(F.when(second, F.col("wkts"))).alias("wickets_2")))


def umpire_workload(matches_silver: DataFrame) -> DataFrame:
    """Matches officiated per (umpire, season), with how many had a
    revised (D/L) target or a super over. An umpire named twice for one
    match counts it once; 'NA' and null are not umpires."""
    umpires = F.array_distinct(F.array("umpire1", "umpire2"))
    return (matches_silver.select("id", "season", "method", "super_over",
                                  F.explode(umpires).alias("umpire"))
            .where(F.col("umpire").isNotNull() & (F.col("umpire") != "NA"))
            .groupBy("umpire", "season")
            .agg(F.count(F.lit(1)).alias("matches"),
                 count_where(F.col("method") == "D/L").alias("revised_target"),
                 count_where(F.col("super_over") == "Y").alias("super_overs")))


def toss_decision_trends(matches_silver: DataFrame) -> DataFrame:
    """Per (season, venue): tosses, how many toss winners chose to field
    and that share, and how often the toss winner went on to win after each
    choice (over matches with a winner)."""
    field, bat = F.col("toss_decision") == "field", F.col("toss_decision") == "bat"
    decided = F.col("winner").isNotNull()
    won = F.col("toss_winner") == F.col("winner")
    return (matches_silver.where(F.col("toss_winner").isNotNull())
            .groupBy("season", "venue")
            .agg(F.count(F.lit(1)).alias("tosses"),
                 count_where(field).alias("chose_field"),
                 count_where(field & decided).alias("field_decided"),
                 count_where(field & won).alias("field_won"),
                 count_where(bat & decided).alias("bat_decided"),
                 count_where(bat & won).alias("bat_won"))
            .select("season", "venue", "tosses", "chose_field",
                    ratio("chose_field", "tosses").alias("field_share"),
                    ratio("field_won", "field_decided").alias("field_win_rate"),
                    ratio("bat_won", "bat_decided").alias("bat_win_rate")))


FORM_INNINGS = 5  # how many earlier innings make up a batter's current form


def player_form(deliveries_silver: DataFrame, matches_silver: DataFrame,
                rows_per_chunk: int = 1_000_000) -> DataFrame:
    """Each batter's form going into every dated match: runs, balls and
    strike rate over their previous ``FORM_INNINGS`` innings (by date, then
    match id), next to the runs and balls of the match itself.

    A window per batter would put a prolific batter's whole career in one
    task. Instead the innings are range-partitioned on (batter, date,
    match id) into chunks of about ``rows_per_chunk`` rows, which splits
    even the busiest batter across many tasks. Each chunk borrows, as a
    halo, the last ``FORM_INNINGS`` innings before it (taken from at most
    that many rows per chunk, so the halo set grows with the number of
    chunks, not with the data), and a window per chunk does the rest.
    """
    spark = deliveries_silver.sparkSession
    n = FORM_INNINGS
    order = ["batter", "date", "match_id"]
    dated = matches_silver.where(F.col("date").isNotNull()).select(
        F.col("id").alias("match_id"), "date")
    innings = cut_lineage(
        deliveries_silver.groupBy("batter", "match_id")
        .agg(F.sum("batsman_runs").alias("runs"), F.count("ball").alias("balls"))
        .join(dated, "match_id", "inner"))
    chunks = max(1, -(-innings.count() // rows_per_chunk))
    ranged = cut_lineage(innings.repartitionByRange(chunks, *order)
                         .withColumn("chunk", F.spark_partition_id()))

    # The last n innings of every chunk, gathered on the Spark driver (at
    # most n rows per chunk), give each chunk the n innings before it.
    last = Window.partitionBy("chunk").orderBy(*[F.col(c).desc() for c in order])
    tails = (ranged.withColumn("_pos", F.row_number().over(last)).where(F.col("_pos") <= n)
             .select("chunk", *order, "runs", "balls").collect())
    present = sorted({r["chunk"] for r in tails})
    halo, carried = [], []
    for c in present:
        halo.extend((c, *r[1:]) for r in carried[-n:])
        own = sorted((r for r in tails if r["chunk"] == c),
                     key=lambda r: (r["batter"] is not None, r["batter"], r["date"], r["match_id"]))
        carried = (carried + own)[-n:]
    halo_df = spark.createDataFrame(halo, ranged.select("chunk", *order, "runs", "balls").schema)

    rows = (ranged.select("chunk", *order, "runs", "balls", F.lit(False).alias("_halo"))
            .unionByName(halo_df.withColumn("_halo", F.lit(True))))
    before = (Window.partitionBy("chunk").orderBy(*[F.col(c).asc_nulls_first() for c in order])
              .rowsBetween(-n, -1))
    prior = F.filter(F.collect_list(F.struct("batter", "runs", "balls")).over(before),
                     lambda x: x["batter"].eqNullSafe(F.col("batter")))
    form_runs = F.aggregate(prior, F.lit(0).cast("bigint"), lambda acc, x: acc + x["runs"])
    form_balls = F.aggregate(prior, F.lit(0).cast("bigint"), lambda acc, x: acc + x["balls"])
    return (rows.select(*order, "runs", "balls", "_halo",
                        F.size(prior).alias("form_innings"),
                        form_runs.alias("form_runs"), form_balls.alias("form_balls"))
            .where(~F.col("_halo")).drop("_halo")
            .withColumn("form_strike_rate", per_ball_rate("form_runs", "form_balls", 100.0)))


def approx_distinct_players(deliveries_silver: DataFrame, matches_silver: DataFrame,
                            rsd: float = 0.01) -> DataFrame:
    """Approximate distinct batters and bowlers per season (HyperLogLog++,
    mergeable partial sketches, so no per-season gather of names)."""
    return (with_season(deliveries_silver, matches_silver).groupBy("season")
            .agg(F.approx_count_distinct("batter", rsd).alias("batters"),
                 F.approx_count_distinct("bowler", rsd).alias("bowlers")))


def approx_innings_quantiles(matches_silver: DataFrame, deliveries_silver: DataFrame,
                             accuracy: int = 10_000) -> DataFrame:
    """Per venue: first innings played and approximate median and 90th
    percentile of their totals (mergeable quantile sketches)."""
    first = (deliveries_silver.where(F.col("inning") == 1)
             .groupBy("match_id").agg(F.sum("total_runs").alias("runs")))
    m = matches_silver.select(F.col("id").alias("match_id"), "venue")
    qs = F.percentile_approx("runs", [0.5, 0.9], accuracy)
    return (first.join(m, "match_id", "inner").groupBy("venue")
            .agg(F.count(F.lit(1)).alias("innings"), qs.alias("q"))
            .select("venue", "innings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


# DuckDB statements of the expected results, over the raw tables.

def _sql(name: str) -> str:
    from crease.plans import gold, silver
    return getattr(silver, name, None) or getattr(gold, name)


def _r2(expr: str) -> str:
    from crease.plans.gold import duck_round2
    return duck_round2(expr)


_DM = _sql("CLEAN_MATCHES_SQL")
_DD = _sql("CLEAN_DELIVERIES_SQL")
_CREDITED = _sql("CREDITED_SQL")
_SEASONED = f"(SELECT d.*, m.season FROM ({_DD}) d JOIN ({_DM}) m ON d.match_id = m.id)"
_LEGAL = "(ball IS NOT NULL AND (extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')))"

BATTING_BY_SEASON_SQL = f"""
SELECT season, batter, CAST(sum(batsman_runs) AS BIGINT) AS runs, count(ball) AS balls,
       count(*) FILTER (WHERE batsman_runs = 4) AS fours,
       count(*) FILTER (WHERE batsman_runs = 6) AS sixes,
       {_r2("CAST(sum(batsman_runs) AS DOUBLE) / NULLIF(count(ball), 0) * 100")} AS strike_rate
FROM {_SEASONED} GROUP BY season, batter
"""

BOWLING_BY_SEASON_SQL = f"""
SELECT season, bowler, CAST(sum(total_runs) AS BIGINT) AS runs_conceded, count(ball) AS balls,
       count(*) FILTER (WHERE {_CREDITED}) AS wickets,
       {_r2("CAST(sum(total_runs) AS DOUBLE) / NULLIF(count(ball) / 6.0, 0)")} AS economy
FROM {_SEASONED} GROUP BY season, bowler
"""

INNINGS_TOTALS_SQL = f"""
WITH d AS ({_DD}),
bt AS (SELECT match_id, inning, batting_team AS t FROM (
         SELECT *, row_number() OVER (PARTITION BY match_id, inning ORDER BY n DESC, batting_team) AS r
         FROM (SELECT match_id, inning, batting_team, count(*) AS n FROM d
               WHERE batting_team IS NOT NULL GROUP BY ALL)) WHERE r = 1),
wt AS (SELECT match_id, inning, bowling_team AS t FROM (
         SELECT *, row_number() OVER (PARTITION BY match_id, inning ORDER BY n DESC, bowling_team) AS r
         FROM (SELECT match_id, inning, bowling_team, count(*) AS n FROM d
               WHERE bowling_team IS NOT NULL GROUP BY ALL)) WHERE r = 1),
a AS (SELECT match_id, inning, CAST(sum(total_runs) AS BIGINT) AS runs,
             CAST(sum(is_wicket) AS BIGINT) AS wickets,
             count(*) FILTER (WHERE {_LEGAL}) AS legal_balls,
             CAST(sum(extra_runs) AS BIGINT) AS extras FROM d GROUP BY ALL)
SELECT a.match_id, a.inning, bt.t AS batting_team, wt.t AS bowling_team, runs, wickets,
       legal_balls, extras
FROM a LEFT JOIN bt USING (match_id, inning) LEFT JOIN wt USING (match_id, inning)
"""

HIGHEST_INDIVIDUAL_SCORES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY runs DESC, balls, batter NULLS LAST, match_id) AS INTEGER)
         AS rank, match_id, season, batter, runs, balls
FROM (SELECT match_id, season, batter, CAST(sum(batsman_runs) AS BIGINT) AS runs,
             count(ball) AS balls FROM {_SEASONED} GROUP BY ALL)
ORDER BY runs DESC, balls, batter NULLS LAST, match_id LIMIT 10
"""

BATTER_VS_BOWLER_SQL = f"""
SELECT batter, bowler, CAST(sum(batsman_runs) AS BIGINT) AS runs, count(ball) AS balls,
       count(*) FILTER (WHERE is_wicket = 1 AND player_dismissed = batter AND {_CREDITED})
         AS dismissals
FROM ({_DD}) WHERE bowler IS NOT NULL GROUP BY ALL
"""

VENUE_SUMMARY_SQL = f"""
WITH f AS (SELECT match_id, sum(total_runs) AS runs FROM ({_DD}) WHERE inning = 1 GROUP BY ALL)
SELECT venue, count(*) AS matches, count(f.match_id) AS with_scores,
       avg(f.runs) AS avg_first_innings,
       count(*) FILTER (WHERE result = 'runs') AS bat_first_wins,
       count(*) FILTER (WHERE result = 'wickets') AS chase_wins,
       count(*) FILTER (WHERE result = 'no result') AS no_result
FROM ({_DM}) m LEFT JOIN f ON m.id = f.match_id GROUP BY venue
"""

TOSS_IMPACT_SQL = f"""
SELECT season, toss_decision, count(*) AS matches,
       count(*) FILTER (WHERE toss_winner = winner) AS toss_winner_won,
       {_r2("CAST(count(*) FILTER (WHERE toss_winner = winner) AS DOUBLE) / count(*)")} AS win_rate
FROM ({_DM}) WHERE winner IS NOT NULL AND toss_winner IS NOT NULL GROUP BY ALL
"""

PLAYER_OF_MATCH_AWARDS_SQL = f"""
SELECT player_of_match, count(*) AS awards, count(DISTINCT season) AS seasons
FROM ({_DM}) WHERE player_of_match IS NOT NULL GROUP BY ALL
"""

PHASE_SCORING_SQL = f"""
SELECT season, batting_team,
       CASE WHEN "over" <= 5 THEN 'powerplay' WHEN "over" <= 14 THEN 'middle' ELSE 'death' END
         AS phase,
       CAST(sum(total_runs) AS BIGINT) AS runs, count(*) FILTER (WHERE {_LEGAL}) AS legal_balls,
       CAST(sum(is_wicket) AS BIGINT) AS wickets,
       {_r2("CAST(sum(total_runs) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE " + _LEGAL + ") / 6.0, 0)")}
         AS run_rate
FROM {_SEASONED} GROUP BY ALL
"""

_TEAM_ROWS = f"""(SELECT *, team1 AS team FROM ({_DM}) UNION ALL SELECT *, team2 FROM ({_DM}))"""

POINTS_TABLE_SQL = f"""
SELECT season, team, count(*) AS played, count(*) FILTER (WHERE winner = team) AS won,
       count(*) - count(*) FILTER (WHERE winner = team) - count(*) FILTER (WHERE winner IS NULL)
         AS lost,
       count(*) FILTER (WHERE winner IS NULL) AS no_result,
       2 * count(*) FILTER (WHERE winner = team) + count(*) FILTER (WHERE winner IS NULL) AS points
FROM {_TEAM_ROWS} WHERE match_type = 'League' GROUP BY ALL
"""

TEAM_SEASON_RECORDS_SQL = f"""
SELECT season, team, count(*) AS matches, count(*) FILTER (WHERE winner = team) AS wins,
       count(*) FILTER (WHERE match_type = 'Final') AS finals,
       count(*) FILTER (WHERE match_type = 'Final' AND winner = team) AS titles
FROM {_TEAM_ROWS} GROUP BY ALL
"""

RESULTS_BY_SEASON_SQL = f"""
SELECT season, result, count(*) AS matches, count(*) FILTER (WHERE super_over = 'Y') AS super_overs,
       count(*) FILTER (WHERE method = 'D/L') AS revised_target
FROM ({_DM}) GROUP BY ALL
"""

RESULT_RECONCILIATION_SQL = f"""
WITH t AS (SELECT match_id, inning, sum(total_runs) AS runs, sum(is_wicket) AS wickets
           FROM ({_DD}) WHERE inning IN (1, 2) GROUP BY ALL),
x AS (SELECT m.id, m.result, TRY_CAST(m.result_margin AS INTEGER) AS recorded_margin,
             CAST(CASE WHEN m.result = 'runs' THEN t1.runs - t2.runs ELSE 10 - t2.wickets END
                  AS BIGINT) AS derived_margin
      FROM ({_DM}) m JOIN t t1 ON t1.match_id = m.id AND t1.inning = 1
                     JOIN t t2 ON t2.match_id = m.id AND t2.inning = 2
      WHERE m.result IN ('runs', 'wickets') AND m.method IS DISTINCT FROM 'D/L')
SELECT * FROM x WHERE recorded_margin IS NULL OR recorded_margin <> derived_margin
"""

PARTNERSHIPS_SQL = f"""
WITH p AS (SELECT match_id, inning, "over", ball, sum(total_runs) AS runs, count(*) AS balls,
                  sum(is_wicket) AS wkts
           FROM ({_DD}) WHERE ball IS NOT NULL GROUP BY ALL),
n AS (SELECT *, CAST(1 + coalesce(sum(wkts) OVER (PARTITION BY match_id, inning ORDER BY "over", ball
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS wicket_no
      FROM p)
SELECT match_id, inning, wicket_no, CAST(sum(runs) AS BIGINT) AS runs,
       CAST(sum(balls) AS BIGINT) AS balls, arg_max(wkts, "over" * 1000 + ball) > 0 AS ended_by_wicket
FROM n GROUP BY ALL
"""

EXTRAS_BY_BOWLING_TEAM_SQL = f"""
SELECT season, bowling_team, extras_type, CAST(sum(extra_runs) AS BIGINT) AS extras,
       count(*) AS deliveries
FROM {_SEASONED} WHERE extra_runs > 0 GROUP BY ALL
"""

BATTING_MILESTONES_SQL = f"""
SELECT batter, count(*) AS innings_batted, count(*) FILTER (WHERE runs BETWEEN 50 AND 99) AS fifties,
       count(*) FILTER (WHERE runs >= 100) AS hundreds, CAST(max(runs) AS BIGINT) AS highest
FROM (SELECT match_id, batter, sum(batsman_runs) AS runs FROM ({_DD}) GROUP BY ALL) GROUP BY batter
"""

BEST_BOWLING_FIGURES_SQL = f"""
SELECT bowler, match_id, wickets, runs, CAST(wickets AS VARCHAR) || '/' || CAST(runs AS VARCHAR)
         AS figures
FROM (SELECT *, row_number() OVER (PARTITION BY bowler ORDER BY wickets DESC, runs, match_id) AS r
      FROM (SELECT match_id, bowler, count(*) FILTER (WHERE {_CREDITED}) AS wickets,
                   CAST(sum(total_runs) AS BIGINT) AS runs
            FROM ({_DD}) WHERE bowler IS NOT NULL GROUP BY ALL)) WHERE r = 1
"""

BOWLING_PHASE_ECONOMY_SQL = f"""
SELECT bowler,
       CASE WHEN "over" <= 5 THEN 'powerplay' WHEN "over" <= 14 THEN 'middle'
            WHEN "over" IS NOT NULL THEN 'death' END AS phase,
       count(*) FILTER (WHERE {_LEGAL}) AS legal_balls,
       CAST(sum(total_runs) AS BIGINT) AS runs_conceded,
       count(*) FILTER (WHERE {_LEGAL} AND total_runs = 0) AS dot_balls,
       count(*) FILTER (WHERE {_CREDITED}) AS wickets,
       {_r2("CAST(sum(total_runs) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE " + _LEGAL + ") / 6.0, 0)")}
         AS economy,
       {_r2("CAST(count(*) FILTER (WHERE " + _LEGAL + " AND total_runs = 0) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE " + _LEGAL + "), 0)")}
         AS dot_share
FROM ({_DD}) WHERE bowler IS NOT NULL GROUP BY ALL
"""

_KIND = ("lower(trim(regexp_replace(regexp_replace(dismissal_kind, '&', ' and ', 'g'), "
         "'\\s+', ' ', 'g')))")

DISMISSAL_PROFILE_SQL = f"""
SELECT season, player_dismissed AS batter,
       CASE WHEN {_KIND} IS NULL OR {_KIND} = 'na' THEN 'unknown' ELSE {_KIND} END AS kind,
       CASE WHEN {_CREDITED} THEN bowler END AS bowler, count(*) AS dismissals
FROM {_SEASONED}
WHERE is_wicket = 1 AND player_dismissed IS NOT NULL AND player_dismissed <> 'NA'
GROUP BY ALL
"""

BOWLER_SPELLS_SQL = f"""
WITH o AS (SELECT match_id, inning, bowler, "over",
                  count(*) FILTER (WHERE {_LEGAL}) AS legal_balls,
                  CAST(sum(total_runs) AS BIGINT) AS runs,
                  count(*) FILTER (WHERE {_CREDITED}) AS wickets
           FROM ({_DD}) WHERE bowler IS NOT NULL AND "over" IS NOT NULL GROUP BY ALL),
s AS (SELECT *, CAST(sum(CASE WHEN prev IS NULL OR "over" - prev > 2 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY match_id, inning, bowler ORDER BY "over"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell
      FROM (SELECT *, lag("over") OVER (PARTITION BY match_id, inning, bowler ORDER BY "over")
                   AS prev FROM o))
SELECT match_id, inning, bowler, spell, min("over") AS first_over, max("over") AS last_over,
       count(*) AS overs, CAST(sum(legal_balls) AS BIGINT) AS legal_balls,
       CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(wickets) AS BIGINT) AS wickets,
       {_r2("CAST(sum(runs) AS DOUBLE) / NULLIF(sum(legal_balls) / 6.0, 0)")} AS economy
FROM s GROUP BY ALL
"""

CHASE_WIN_PROBABILITY_SQL = f"""
WITH p AS (SELECT match_id, "over", ball, sum(total_runs) AS runs, sum(is_wicket) AS wkts,
                  count(*) FILTER (WHERE {_LEGAL}) AS legal
           FROM ({_DD}) WHERE inning = 2 AND ball IS NOT NULL GROUP BY ALL),
s AS (SELECT match_id,
             coalesce(sum(runs) OVER w, 0) AS scored, coalesce(sum(wkts) OVER w, 0) AS fallen,
             coalesce(sum(legal) OVER w, 0) AS bowled
      FROM p WINDOW w AS (PARTITION BY match_id ORDER BY "over", ball
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
c AS (SELECT id AS match_id, target_runs, result = 'wickets' AS won FROM ({_DM})
      WHERE result IN ('runs', 'wickets') AND method IS DISTINCT FROM 'D/L'
        AND target_runs IS NOT NULL AND target_overs = 20)
SELECT CAST(120 - bowled AS INTEGER) AS balls_left,
       CAST(target_runs - scored AS INTEGER) AS runs_needed,
       CAST(10 - fallen AS INTEGER) AS wickets_left,
       count(*) AS states, count(*) FILTER (WHERE won) AS won,
       {_r2("CAST(count(*) FILTER (WHERE won) AS DOUBLE) / count(*)")} AS win_share
FROM s JOIN c USING (match_id) GROUP BY ALL
"""

BOWLER_MATCHUPS_BY_PHASE_SQL = f"""
SELECT batter, bowler,
       CASE WHEN "over" <= 5 THEN 'powerplay' WHEN "over" <= 14 THEN 'middle'
            WHEN "over" IS NOT NULL THEN 'death' END AS phase,
       CAST(sum(batsman_runs) AS BIGINT) AS runs, count(ball) AS balls,
       count(*) FILTER (WHERE is_wicket = 1 AND player_dismissed = batter AND {_CREDITED})
         AS dismissals
FROM ({_DD}) WHERE bowler IS NOT NULL GROUP BY ALL
"""

VENUE_PAR_SCORES_SQL = f"""
WITH f AS (SELECT match_id, sum(total_runs) AS runs FROM ({_DD}) WHERE inning = 1 GROUP BY ALL)
SELECT venue, season, count(f.runs) AS innings,
       quantile_cont(f.runs, 0.5) AS median_first_innings,
       quantile_cont(f.runs, 0.9) AS p90_first_innings,
       count(*) FILTER (WHERE result IN ('runs', 'wickets')) AS decided,
       count(*) FILTER (WHERE result = 'wickets') AS chases_won,
       {_r2("CAST(count(*) FILTER (WHERE result = 'wickets') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE result IN ('runs', 'wickets')), 0)")}
         AS chase_win_share
FROM ({_DM}) m LEFT JOIN f ON m.id = f.match_id GROUP BY venue, season
"""

OVER_BY_OVER_WORM_SQL = f"""
WITH o AS (SELECT match_id, inning, "over", sum(total_runs) AS runs, sum(is_wicket) AS wkts
           FROM ({_DD}) WHERE inning IN (1, 2) AND "over" IS NOT NULL GROUP BY ALL),
r AS (SELECT match_id, inning, "over",
             CAST(sum(runs) OVER w AS BIGINT) AS runs, CAST(sum(wkts) OVER w AS BIGINT) AS wkts
      FROM o WINDOW w AS (PARTITION BY match_id, inning ORDER BY "over"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT match_id, "over",
       max(runs) FILTER (WHERE inning = 1) AS runs_1, max(wkts) FILTER (WHERE inning = 1) AS wickets_1,
       max(runs) FILTER (WHERE inning = 2) AS runs_2, max(wkts) FILTER (WHERE inning = 2) AS wickets_2
FROM r GROUP BY match_id, "over"
"""

PLAYER_FORM_SQL = f"""
WITH i AS (SELECT d.batter, d.match_id, m.date, CAST(sum(d.batsman_runs) AS BIGINT) AS runs,
                  count(d.ball) AS balls
           FROM ({_DD}) d JOIN ({_DM}) m ON d.match_id = m.id
           WHERE m.date IS NOT NULL GROUP BY d.batter, d.match_id, m.date),
f AS (SELECT *, count(*) OVER w AS form_innings,
             CAST(coalesce(sum(runs) OVER w, 0) AS BIGINT) AS form_runs,
             CAST(coalesce(sum(balls) OVER w, 0) AS BIGINT) AS form_balls
      FROM i WINDOW w AS (PARTITION BY batter ORDER BY date, match_id
                          ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT batter, date, match_id, runs, balls, CAST(form_innings AS INTEGER) AS form_innings,
       form_runs, form_balls,
       {_r2("CAST(form_runs AS DOUBLE) / NULLIF(form_balls, 0) * 100")} AS form_strike_rate
FROM f
"""

UMPIRE_WORKLOAD_SQL = f"""
WITH u AS (SELECT id, season, method, super_over, umpire1 AS umpire FROM ({_DM})
           UNION
           SELECT id, season, method, super_over, umpire2 FROM ({_DM}))
SELECT umpire, season, count(*) AS matches,
       count(*) FILTER (WHERE method = 'D/L') AS revised_target,
       count(*) FILTER (WHERE super_over = 'Y') AS super_overs
FROM u WHERE umpire IS NOT NULL AND umpire <> 'NA' GROUP BY umpire, season
"""

TOSS_DECISION_TRENDS_SQL = f"""
SELECT season, venue, count(*) AS tosses,
       count(*) FILTER (WHERE toss_decision = 'field') AS chose_field,
       {_r2("CAST(count(*) FILTER (WHERE toss_decision = 'field') AS DOUBLE) / count(*)")} AS field_share,
       {_r2("CAST(count(*) FILTER (WHERE toss_decision = 'field' AND toss_winner = winner) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE toss_decision = 'field' AND winner IS NOT NULL), 0)")}
         AS field_win_rate,
       {_r2("CAST(count(*) FILTER (WHERE toss_decision = 'bat' AND toss_winner = winner) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE toss_decision = 'bat' AND winner IS NOT NULL), 0)")}
         AS bat_win_rate
FROM ({_DM}) WHERE toss_winner IS NOT NULL GROUP BY season, venue
"""
