"""Batch jobs over a folder of raw tables.

Each job takes a session and the folder holding the raw Parquet tables
(``matches``, ``deliveries``, ``landing_files``, ``questions``,
``completions``, ``team_aliases``), runs one plan over the whole tables,
writes the tables that plan owns into the ``cricket`` namespace, and
returns the result as a DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from crease.plans import analytics, answering, gold, question_log, questions, silver
from crease.schemas import DELIVERY_KEY
from crease.session import cut_lineage
from crease.sources.tables import Lakehouse, read_table


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _silver_matches(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_matches(_raw(spark, folder, "matches"))


def _silver_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return silver.clean_deliveries(_raw(spark, folder, "deliveries"))


# Silver layer -------------------------------------------------------------

def clean_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return ``matches_silver``."""
    return Lakehouse(spark).overwrite(_silver_matches(spark, folder), "matches_silver")


def clean_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return ``deliveries_silver``."""
    return Lakehouse(spark).overwrite(_silver_deliveries(spark, folder), "deliveries_silver")


def quarantine_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return ``matches_quarantine``."""
    out = silver.quarantine_matches(_raw(spark, folder, "matches"))
    return Lakehouse(spark).overwrite(out, "matches_quarantine")


def quarantine_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return ``deliveries_quarantine``."""
    out = silver.quarantine_deliveries(_raw(spark, folder, "deliveries"))
    return Lakehouse(spark).overwrite(out, "deliveries_quarantine")


def layer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and row counts of bronze and silver matches and deliveries."""
    m, d = _raw(spark, folder, "matches"), _raw(spark, folder, "deliveries")
    return silver.layer_profile(
        {"matches_bronze": m, "deliveries_bronze": d,
         "matches_silver": silver.clean_matches(m), "deliveries_silver": silver.clean_deliveries(d)},
        keys={"matches_silver": silver.match_keys(m), "deliveries_silver": silver.delivery_keys(d)})


def match_id_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return silver.match_id_coverage(silver.match_keys(_raw(spark, folder, "matches")),
                                   silver.delivery_keys(_raw(spark, folder, "deliveries")))


def orphan_match_ids(spark: SparkSession, folder: str) -> DataFrame:
    return silver.orphan_match_ids(silver.match_keys(_raw(spark, folder, "matches")),
                                  silver.delivery_keys(_raw(spark, folder, "deliveries")))


def deliveries_superseded_loads(spark: SparkSession, folder: str) -> DataFrame:
    return silver.deliveries_superseded_loads(_raw(spark, folder, "deliveries"))


def delivery_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return silver.delivery_consistency_check(_raw(spark, folder, "deliveries"))


def dismissal_kind_variants(spark: SparkSession, folder: str) -> DataFrame:
    return silver.dismissal_kind_variants(_raw(spark, folder, "deliveries"))


# Gold layer ---------------------------------------------------------------

def batting_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return ``batting_stats_gold``."""
    out = gold.batting_stats(_silver_deliveries(spark, folder))
    return Lakehouse(spark).overwrite(out, "batting_stats_gold")


def bowling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return ``bowling_stats_gold``."""
    out = gold.bowling_stats(_silver_deliveries(spark, folder))
    return Lakehouse(spark).overwrite(out, "bowling_stats_gold")


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return ``head_to_head_gold``."""
    out = gold.head_to_head(_silver_matches(spark, folder))
    return Lakehouse(spark).overwrite(out, "head_to_head_gold")


def season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return ``season_summary_gold``."""
    out = gold.season_summary(_silver_matches(spark, folder))
    return Lakehouse(spark).overwrite(out, "season_summary_gold")


# Named questions ----------------------------------------------------------

def top_run_scorers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return questions.top_run_scorers(gold.batting_stats(_silver_deliveries(spark, folder)), k)


def top_wicket_takers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return questions.top_wicket_takers(gold.bowling_stats(_silver_deliveries(spark, folder)), k)


def team_pair_record(spark: SparkSession, folder: str, a: str = "HH",
                     b: str = "Southby Lancers") -> DataFrame:
    h2h = gold.head_to_head(_silver_matches(spark, folder))
    return questions.team_pair_record(h2h, a, b, _raw(spark, folder, "team_aliases"))


def season_champion(spark: SparkSession, folder: str, season: str = "2020/21") -> DataFrame:
    return questions.season_champion(gold.season_summary(_silver_matches(spark, folder)), season)


def most_team_wins(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return questions.most_team_wins(_silver_matches(spark, folder), k)


def best_strike_rate(spark: SparkSession, folder: str, min_runs: int = 500,
                     k: int = 10) -> DataFrame:
    return questions.best_strike_rate(gold.batting_stats(_silver_deliveries(spark, folder)),
                                      min_runs, k)


WINS_IN_SEASON_SQL = ("SELECT winner, count(*) AS wins FROM matches "
                      "WHERE season = :season GROUP BY winner")


def sql_query(spark: SparkSession, folder: str, season: str = "2015") -> DataFrame:
    """Wins per winner in one season, through parameterised SQL."""
    return questions.sql_query(spark, WINS_IN_SEASON_SQL, {"season": season},
                               {"matches": _raw(spark, folder, "matches")})


# Analytics ----------------------------------------------------------------

def batting_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.batting_by_season(_silver_deliveries(spark, folder),
                                       _silver_matches(spark, folder))


def bowling_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bowling_by_season(_silver_deliveries(spark, folder),
                                       _silver_matches(spark, folder))


def innings_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.innings_totals(_silver_deliveries(spark, folder))


def highest_individual_scores(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return analytics.highest_individual_scores(_silver_deliveries(spark, folder),
                                               _silver_matches(spark, folder), k)


def batter_vs_bowler(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.batter_vs_bowler(_silver_deliveries(spark, folder))


def venue_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.venue_summary(_silver_matches(spark, folder),
                                   _silver_deliveries(spark, folder))


def toss_impact(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.toss_impact(_silver_matches(spark, folder))


def player_of_match_awards(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.player_of_match_awards(_silver_matches(spark, folder))


def phase_scoring(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.phase_scoring(_silver_deliveries(spark, folder),
                                   _silver_matches(spark, folder))


def points_table(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.points_table(_silver_matches(spark, folder))


def result_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.result_reconciliation(_silver_matches(spark, folder),
                                           _silver_deliveries(spark, folder))


def partnerships(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.partnerships(_silver_deliveries(spark, folder))


def extras_by_bowling_team(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.extras_by_bowling_team(_silver_deliveries(spark, folder),
                                            _silver_matches(spark, folder))


def bowling_phase_economy(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bowling_phase_economy(_silver_deliveries(spark, folder))


def dismissal_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.dismissal_profile(_silver_deliveries(spark, folder),
                                       _silver_matches(spark, folder))


def bowler_spells(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bowler_spells(_silver_deliveries(spark, folder))


def chase_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.chase_win_probability(_silver_deliveries(spark, folder),
                                           _silver_matches(spark, folder))


def bowler_matchups_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bowler_matchups_by_phase(_silver_deliveries(spark, folder))


def venue_par_scores(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.venue_par_scores(_silver_matches(spark, folder),
                                      _silver_deliveries(spark, folder))


def over_by_over_worm(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.over_by_over_worm(_silver_deliveries(spark, folder))


def toss_decision_trends(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.toss_decision_trends(_silver_matches(spark, folder))


def umpire_workload(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.umpire_workload(_silver_matches(spark, folder))


def player_form(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.player_form(_silver_deliveries(spark, folder),
                                 _silver_matches(spark, folder))


def dismissal_kinds_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.dismissal_kinds_by_season(_silver_deliveries(spark, folder),
                                               _silver_matches(spark, folder))


def batting_milestones(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.batting_milestones(_silver_deliveries(spark, folder))


def best_bowling_figures(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.best_bowling_figures(_silver_deliveries(spark, folder))


def results_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.results_by_season(_silver_matches(spark, folder))


def team_season_records(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.team_season_records(_silver_matches(spark, folder))


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_players(_silver_deliveries(spark, folder),
                                             _silver_matches(spark, folder))


def approx_innings_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_innings_quantiles(_silver_matches(spark, folder),
                                              _silver_deliveries(spark, folder))


# Question log -------------------------------------------------------------

def questions_without_answer(spark: SparkSession, folder: str) -> DataFrame:
    return question_log.questions_without_answer(_raw(spark, folder, "questions"),
                                                 _raw(spark, folder, "completions"))


def clean_questions(spark: SparkSession, folder: str) -> DataFrame:
    return question_log.clean_questions(_raw(spark, folder, "questions"))


def frequent_questions(spark: SparkSession, folder: str) -> DataFrame:
    return question_log.frequent_questions(_raw(spark, folder, "questions"))


def completion_outcomes_daily(spark: SparkSession, folder: str) -> DataFrame:
    return question_log.completion_outcomes_daily(_raw(spark, folder, "questions"),
                                                  _raw(spark, folder, "completions"))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return question_log.session_summary(_raw(spark, folder, "questions"),
                                        _raw(spark, folder, "completions"))


def unknown_table_references(spark: SparkSession, folder: str) -> DataFrame:
    return question_log.unknown_table_references(_raw(spark, folder, "completions"))


def sample_questions_for_review(spark: SparkSession, folder: str) -> DataFrame:
    return question_log.sample_questions_for_review(_raw(spark, folder, "questions"),
                                                    _raw(spark, folder, "completions"))


def approx_answer_latency(spark: SparkSession, folder: str) -> DataFrame:
    return question_log.approx_answer_latency(_raw(spark, folder, "questions"),
                                              _raw(spark, folder, "completions"))


def team_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Elo rating and matches played per team, replaying every decided
    match of the cleaned match table in date order."""
    from crease.plans import ratings
    return ratings.team_elo_ratings(_silver_matches(spark, folder))


# Question answering ------------------------------------------------------

def _answer_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Build the six answerable tables from the raw tables and register
    them as temporary views under their names (no catalog table changes)."""
    from crease.plans import refresh
    tables = refresh.snapshot_tables(spark, _raw(spark, folder, "matches"),
                                     _raw(spark, folder, "deliveries"))
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def sql_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """SQL-writing prompts; the schema text comes from the real table schemas."""
    m = _silver_matches(spark, folder)
    d = _silver_deliveries(spark, folder)
    schemas = {"matches_silver": m.schema,
               "batting_stats_gold": gold.batting_stats(d).schema,
               "bowling_stats_gold": gold.bowling_stats(d).schema,
               "head_to_head_gold": gold.head_to_head(m).schema,
               "season_summary_gold": gold.season_summary(m).schema}
    return answering.sql_prompts(_raw(spark, folder, "questions"),
                                 answering.schema_text(schemas))


def extract_sql(spark: SparkSession, folder: str) -> DataFrame:
    return answering.extract_sql(_raw(spark, folder, "completions"))


def vet_generated_sql(spark: SparkSession, folder: str) -> DataFrame:
    return answering.vet_generated_sql(_raw(spark, folder, "completions"))


def run_generated_sql(spark: SparkSession, folder: str) -> DataFrame:
    _answer_tables(spark, folder)
    vetted = answering.vet_generated_sql(_raw(spark, folder, "completions"))
    return answering.run_generated_sql(spark, vetted)


def pack_results(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten batters by runs per first letter of the name, as JSON records."""
    from crease.operators.records import pack_records
    batting = gold.batting_stats(_silver_deliveries(spark, folder))
    grouped = batting.withColumn("initial", F.substring("batter", 1, 1))
    cols = ["batter", "total_runs", "balls_faced", "fours", "sixes", "strike_rate"]
    order = [F.col("total_runs").desc_nulls_last(), F.col("batter").asc_nulls_last()]
    return pack_records(grouped, ["initial"], order, 10, cols)


def answer_prompts(spark: SparkSession, folder: str, style: str = "plain") -> DataFrame:
    ran = run_generated_sql(spark, folder)
    return answering.answer_prompts(_raw(spark, folder, "questions"), ran, style)


def answer_questions(spark: SparkSession, folder: str) -> DataFrame:
    """End to end over the question log, with the logged SQL completions and
    the offline answer model."""
    _answer_tables(spark, folder)
    return answering.answer_questions(spark, _raw(spark, folder, "questions"),
                                      _raw(spark, folder, "completions"),
                                      answering.RecordEchoModel())


def complete_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Both model calls of the answering flow with the offline models: a
    SQL completion (capped at 300 tokens) for every distinct question, then
    a prose completion (capped at 150) for every question whose SQL ran.
    One row per call: question id, kind, cap, completion and call error."""
    _answer_tables(spark, folder)
    questions = _raw(spark, folder, "questions")
    cap = answering.SQL_TOKEN_CAP
    sql = answering.complete_prompts(sql_prompts(spark, folder), answering.KeywordSqlModel(),
                                     cap).withColumn("max_tokens", F.lit(cap))
    # Materialised once, so the model is called once per question even
    # though the completions feed both the output and the second call.
    sql = cut_lineage(sql)
    vetted = answering.vet_generated_sql(sql.withColumn("attempt", F.lit(1)))
    ran = answering.run_generated_sql(spark, vetted)
    cap = answering.ANSWER_TOKEN_CAP
    prose = answering.complete_prompts(answering.answer_prompts(questions, ran),
                                       answering.RecordEchoModel(), cap)
    cols = ["question_id", "kind", "max_tokens", "completion", "error"]
    return (sql.withColumn("kind", F.lit("sql")).select(*cols)
            .unionByName(prose.withColumn("kind", F.lit("answer"))
                         .withColumn("max_tokens", F.lit(cap)).select(*cols)))


def score_generated_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the logged SQL answers the questions whose answer is known."""
    from crease.plans import sql_scores
    return sql_scores.score_generated_sql(spark, _raw(spark, folder, "questions"), _raw(spark, folder, "completions"),
                                          _answer_tables(spark, folder), _raw(spark, folder, "team_aliases"))


def few_shot_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Similar questions whose logged SQL ran, for every question text."""
    from crease.plans import examples
    return examples.few_shot_examples(_raw(spark, folder, "questions"), run_generated_sql(spark, folder))


# Refresh pipeline ---------------------------------------------------------

def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    from crease.plans import refresh
    return refresh.refresh_all(Lakehouse(spark), _raw(spark, folder, "matches"),
                               _raw(spark, folder, "deliveries"))


def refresh_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from ``folder``, then rebuild gold from saved silver alone."""
    from crease.plans import refresh
    lake = Lakehouse(spark)
    refresh.refresh_all(lake, _raw(spark, folder, "matches"), _raw(spark, folder, "deliveries"))
    return refresh.refresh_gold(lake)


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    from crease.plans import refresh
    lake = Lakehouse(spark)
    refresh.refresh_all(lake, _raw(spark, folder, "matches"), _raw(spark, folder, "deliveries"))
    return refresh.preview(lake, refresh.BRONZE + refresh.SILVER + refresh.GOLD)


def sink_table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw matches as table ``cricket.matches_bronze``; read it back."""
    return Lakehouse(spark).overwrite(_raw(spark, folder, "matches"), "matches_bronze")


CUTOFF = "2016-01-01 00:00:00"


def incremental_merge_matches(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Silver matches from the loads before ``cutoff``, then the later
    loads merged in by id."""
    from crease.plans import refresh
    lake = Lakehouse(spark)
    old, new = refresh.split_at(_raw(spark, folder, "matches"), cutoff)
    refresh.create_bucketed(lake, silver.clean_matches(old), "matches_silver", "id")
    return refresh.merge_matches(lake, new)


def incremental_merge_deliveries(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Silver deliveries from the loads before ``cutoff``, then the later
    loads merged in by ball key."""
    from crease.plans import refresh
    lake = Lakehouse(spark)
    old, new = refresh.split_at(_raw(spark, folder, "deliveries"), cutoff)
    refresh.create_bucketed(lake, silver.with_both_teams(old), "deliveries_silver", "match_id", key=DELIVERY_KEY)
    return refresh.merge_deliveries(lake, new)


def incremental_gold_refresh(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Silver and gold from the loads before ``cutoff``; then the later
    loads merged into silver and gold brought up to date."""
    from crease.plans import refresh
    lake = Lakehouse(spark)
    m_old, m_new = refresh.split_at(_raw(spark, folder, "matches"), cutoff)
    d_old, d_new = refresh.split_at(_raw(spark, folder, "deliveries"), cutoff)
    refresh.create_bucketed(lake, silver.clean_matches(m_old), "matches_silver", "id")
    refresh.create_bucketed(lake, silver.with_both_teams(d_old), "deliveries_silver", "match_id", key=DELIVERY_KEY)
    refresh.write_gold(lake)
    refresh.merge_matches(lake, m_new)
    refresh.merge_deliveries(lake, d_new)
    return refresh.refresh_gold(lake)


def gold_load_diff(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """The published statistics that the loads from ``cutoff`` on change."""
    from crease.plans import refresh
    matches, deliveries = _raw(spark, folder, "matches"), _raw(spark, folder, "deliveries")

    def published(m: DataFrame, d: DataFrame) -> dict[str, DataFrame]:
        tables = refresh.snapshot_tables(spark, m, d)
        return {name: tables[name] for name in refresh.GOLD}

    return gold.changed_measures(published(refresh.split_at(matches, cutoff)[0], refresh.split_at(deliveries, cutoff)[0]),
                                 published(matches, deliveries))


def withdraw_load(spark: SparkSession, folder: str, since: str = "2018-01-01 00:00:00", until: str = "2019-01-01 00:00:00") -> DataFrame:
    """Build all tables, then take back what was loaded from ``since`` until before ``until``."""
    from crease.plans import loads, refresh
    lake = Lakehouse(spark)
    refresh.refresh_all(lake, _raw(spark, folder, "matches"), _raw(spark, folder, "deliveries"))
    return loads.withdraw_load(lake, since, until)


def profile_saved_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build all tables, then open them from storage alone, as a process does
    that didn't write them, and profile their columns."""
    from crease.plans import column_profiles, refresh
    lake, names = Lakehouse(spark), refresh.BRONZE + refresh.SILVER + refresh.GOLD
    refresh.refresh_all(lake, _raw(spark, folder, "matches"), _raw(spark, folder, "deliveries"))
    for name in names:
        lake.forget(name)
    return column_profiles.profile_columns({name: lake.table(name) for name in names})


def refresh_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Save silver, then build the analytics tables from what was saved."""
    from crease.plans import refresh, stored_analytics
    lake = Lakehouse(spark)
    refresh.refresh_all(lake, _raw(spark, folder, "matches"), _raw(spark, folder, "deliveries"))
    return stored_analytics.refresh_analytics(lake)


def opposition_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    from crease.plans import player_ratings
    return player_ratings.opposition_adjusted_ratings(_silver_deliveries(spark, folder))


def player_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One all-round record per player, saved as a gold table."""
    from crease.plans import players
    lake = Lakehouse(spark)
    lake.overwrite(players.player_profiles(_silver_deliveries(spark, folder), _silver_matches(spark, folder)), "player_profiles_gold")
    return lake.table("player_profiles_gold")


def run_value_ratings(spark: SparkSession, folder: str) -> DataFrame:
    from crease.plans import players
    return players.run_value_ratings(_silver_deliveries(spark, folder))


def conform_names(spark: SparkSession, folder: str) -> DataFrame:
    """Save both silver tables with one spelling per name; returns the spellings."""
    from crease.plans import names
    lake, teams = Lakehouse(spark), names.read_aliases(_raw(spark, folder, "team_aliases"))
    matches, deliveries = cut_lineage(_silver_matches(spark, folder)), cut_lineage(_silver_deliveries(spark, folder))
    lake.overwrite(names.conform(matches, teams), "matches_conformed")
    lake.overwrite(names.conform(deliveries, teams), "deliveries_conformed")
    return names.name_spellings(matches, deliveries, teams)


def link_question_names(spark: SparkSession, folder: str) -> DataFrame:
    """The players, teams, venues and seasons that each question mentions."""
    from crease.plans import mentions, players
    matches = cut_lineage(_silver_matches(spark, folder))
    known = mentions.known_names(players.player_profiles(_silver_deliveries(spark, folder), matches), matches, _raw(spark, folder, "team_aliases"))
    return mentions.link_question_names(_raw(spark, folder, "questions"), known)


def followup_context(spark: SparkSession, folder: str) -> DataFrame:
    """What each question is about, names from earlier in its chat included."""
    from crease.plans import mentions
    return mentions.followup_context(_raw(spark, folder, "questions"), link_question_names(spark, folder))


def predict_match_winners(spark: SparkSession, folder: str) -> DataFrame:
    from crease.plans import match_model
    return match_model.predict_match_winners(cut_lineage(_silver_matches(spark, folder)))


# Landed files -------------------------------------------------------------

def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder, "landing_files")


def _scan(spark: SparkSession, folder: str, columns: list[str], archives: bool) -> DataFrame:
    """Events of one parse; malformed records go to ``landing_quarantine``."""
    from crease.sources import landing
    events = cut_lineage(landing.parse_landing(_landing(spark, folder), columns, archives))
    Lakehouse(spark).overwrite(landing.quarantine(events), "landing_quarantine")
    return events.where(F.col("kind") == "row")


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the landed match CSVs; others go to ``landing_quarantine``."""
    from crease.sources.landing import MATCH_CSV_COLUMNS
    return _scan(spark, folder, MATCH_CSV_COLUMNS, False).select("path", *MATCH_CSV_COLUMNS)


def scan_zip_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the landed delivery archives; unreadable archives and
    malformed records go to ``landing_quarantine``."""
    from crease.sources.landing import DELIVERY_CSV_COLUMNS
    return _scan(spark, folder, DELIVERY_CSV_COLUMNS, True).select("path", "member", *DELIVERY_CSV_COLUMNS)


def ingest_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Land match CSVs and delivery archives as the two bronze tables, as
    text; malformed records and unreadable archives go to
    ``landing_quarantine``."""
    from crease.plans.refresh import row_counts
    from crease.session import cut_lineage
    from crease.sources import landing
    lake = Lakehouse(spark)
    files = _landing(spark, folder)
    m_ev = cut_lineage(landing.parse_landing(files, landing.MATCH_CSV_COLUMNS, archives=False))
    d_ev = cut_lineage(landing.parse_landing(files, landing.DELIVERY_CSV_COLUMNS, archives=True))
    lake.overwrite(landing.quarantine(m_ev).unionByName(landing.quarantine(d_ev)),
                   "landing_quarantine")
    lake.overwrite(m_ev.where(F.col("kind") == "row").select("path", *landing.MATCH_CSV_COLUMNS),
                   "matches_bronze")
    lake.overwrite(d_ev.where(F.col("kind") == "row")
                   .select("path", "member", *landing.DELIVERY_CSV_COLUMNS), "deliveries_bronze")
    return row_counts(lake, ["matches_bronze", "deliveries_bronze"])


def landing_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    from crease.sources import landing
    files = _landing(spark, folder)
    return landing.landing_file_inventory(
        files, landing.parse_landing(files, landing.MATCH_CSV_COLUMNS, archives=False),
        landing.parse_landing(files, landing.DELIVERY_CSV_COLUMNS, archives=True))


def duplicate_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    from crease.sources import landing
    return landing.duplicate_landing_files(_landing(spark, folder))


def landing_typed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    from crease.schemas import DELIVERY_INT_COLUMNS, MATCH_INT_COLUMNS
    from crease.sources import landing
    files = _landing(spark, folder)
    m = landing.typed_quarantine(
        landing.parse_landing(files, landing.MATCH_CSV_COLUMNS, archives=False), MATCH_INT_COLUMNS)
    d = landing.typed_quarantine(
        landing.parse_landing(files, landing.DELIVERY_CSV_COLUMNS, archives=True),
        DELIVERY_INT_COLUMNS)
    return m.unionByName(d)


def landed_record_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """What became of the records of every landed file."""
    from crease.plans import loads
    return loads.landed_record_ledger(_landing(spark, folder))


def refresh_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    from crease.plans import refresh
    return refresh.refresh_from_landing(Lakehouse(spark), _landing(spark, folder))


# Streaming ----------------------------------------------------------------
#
# Each job streams a raw table (or the landed files) through its streaming
# pipeline until all available input is processed, and returns the final sink
# table. Given a ``checkpoint`` folder, a job continues where the last run with
# that folder stopped, also in a new process, and adds to the tables it left.
# Without one it starts afresh.

def _streamed(spark: SparkSession, folder: str, start, name: str, source: str,
              sinks: list[str], checkpoint: str | None) -> Lakehouse:
    from crease.session import scratch_path
    from crease.streaming import jobs as sj
    lake = Lakehouse(spark, resume=checkpoint is not None)
    if checkpoint is None:
        for t in sinks:
            lake.forget(t)
    q = start(lake, sj.table_stream(spark, folder, source),
              checkpoint or scratch_path(spark, f"stream-{name}"))
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return lake


def stream_deliveries_to_silver(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    from crease.streaming import jobs as sj
    lake = _streamed(spark, folder, sj.start_deliveries_to_silver, "deliveries-silver",
                     "deliveries", ["deliveries_silver"], checkpoint)
    return lake.table("deliveries_silver").select(
        "match_id", "inning", "over", "ball", "batter", "total_runs", "loaded_at")


def stream_matches_to_silver(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    from crease.streaming import jobs as sj
    lake = _streamed(spark, folder, sj.start_matches_to_silver, "matches-silver",
                     "matches", ["matches_silver"], checkpoint)
    return lake.table("matches_silver").select(
        "id", "season", "date", "team1", "team2", "winner", "loaded_at")


def live_innings_scores(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    from crease.streaming import jobs as sj
    lake = _streamed(spark, folder, sj.start_live_innings_scores, "innings-scores",
                     "deliveries", ["live_innings_scores", "live_deliveries"], checkpoint)
    return lake.table("live_innings_scores")


def stream_question_counts(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    from crease.streaming import jobs as sj
    lake = _streamed(spark, folder, sj.start_question_counts, "question-counts",
                     "questions", ["question_counts_hourly", "questions_seen"], checkpoint)
    return lake.table("question_counts_hourly")


def stream_answer_questions(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    from crease.streaming import jobs as sj
    _answer_tables(spark, folder)
    lake = _streamed(spark, folder, sj.start_answer_questions, "answers", "completions",
                     ["answers"], checkpoint)
    return (lake.table("answers").where(F.col("verdict") == "ok")
            .select("question_id", "sql", "row_count", "result_json", "error"))


def stream_ingest_landing(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    from crease.sources import landing
    from crease.streaming import jobs as sj
    lake = _streamed(spark, folder, sj.start_ingest_landing, "ingest-landing", "landing_files",
                     ["deliveries_bronze", "landing_quarantine"], checkpoint)
    return lake.table("deliveries_bronze").select("path", "member", *landing.DELIVERY_CSV_COLUMNS)


def stream_landing_to_gold(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    """The gold tables, as measures, that the landed files lead to."""
    from crease.plans.refresh import GOLD
    from crease.streaming.landing_to_gold import TABLES, start_landing_to_gold
    lake = _streamed(spark, folder, start_landing_to_gold, "landing-gold", "landing_files", TABLES, checkpoint)
    return gold.measures({name: lake.table(name) for name in GOLD})
