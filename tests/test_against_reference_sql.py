"""Every query with a DuckDB statement of its expected result returns the
same rows (as a multiset) and the same column names on the sf0.01 tables."""

from __future__ import annotations

import pytest

from crease import jobs
from crease.plans import analytics, gold, names, players, questions, silver
from tests.conftest import duck_rows, normalized

CASES = [
    (jobs.clean_matches, silver.CLEAN_MATCHES_SQL),
    (jobs.clean_deliveries, silver.CLEAN_DELIVERIES_SQL),
    (jobs.match_id_coverage, silver.MATCH_ID_COVERAGE_SQL),
    (jobs.orphan_match_ids, silver.ORPHAN_MATCH_IDS_SQL),
    (jobs.deliveries_superseded_loads, silver.DELIVERIES_SUPERSEDED_LOADS_SQL),
    (jobs.delivery_consistency_check, silver.DELIVERY_CONSISTENCY_CHECK_SQL),
    (jobs.quarantine_matches, silver.QUARANTINE_MATCHES_SQL),
    (jobs.batting_stats, gold.BATTING_STATS_SQL),
    (jobs.bowling_stats, gold.BOWLING_STATS_SQL),
    (jobs.head_to_head, gold.HEAD_TO_HEAD_SQL),
    (jobs.season_summary, gold.SEASON_SUMMARY_SQL),
    (jobs.top_run_scorers, questions.TOP_RUN_SCORERS_SQL),
    (jobs.top_wicket_takers, questions.TOP_WICKET_TAKERS_SQL),
    (jobs.most_team_wins, questions.MOST_TEAM_WINS_SQL),
    (jobs.best_strike_rate, questions.BEST_STRIKE_RATE_SQL),
    (jobs.season_champion, questions.SEASON_CHAMPION_SQL),
    (jobs.team_pair_record, questions.TEAM_PAIR_RECORD_SQL),
    (jobs.batting_by_season, analytics.BATTING_BY_SEASON_SQL),
    (jobs.bowling_by_season, analytics.BOWLING_BY_SEASON_SQL),
    (jobs.innings_totals, analytics.INNINGS_TOTALS_SQL),
    (jobs.highest_individual_scores, analytics.HIGHEST_INDIVIDUAL_SCORES_SQL),
    (jobs.batter_vs_bowler, analytics.BATTER_VS_BOWLER_SQL),
    (jobs.venue_summary, analytics.VENUE_SUMMARY_SQL),
    (jobs.toss_impact, analytics.TOSS_IMPACT_SQL),
    (jobs.player_of_match_awards, analytics.PLAYER_OF_MATCH_AWARDS_SQL),
    (jobs.phase_scoring, analytics.PHASE_SCORING_SQL),
    (jobs.points_table, analytics.POINTS_TABLE_SQL),
    (jobs.team_season_records, analytics.TEAM_SEASON_RECORDS_SQL),
    (jobs.results_by_season, analytics.RESULTS_BY_SEASON_SQL),
    (jobs.result_reconciliation, analytics.RESULT_RECONCILIATION_SQL),
    (jobs.partnerships, analytics.PARTNERSHIPS_SQL),
    (jobs.extras_by_bowling_team, analytics.EXTRAS_BY_BOWLING_TEAM_SQL),
    (jobs.batting_milestones, analytics.BATTING_MILESTONES_SQL),
    (jobs.best_bowling_figures, analytics.BEST_BOWLING_FIGURES_SQL),
    (jobs.bowling_phase_economy, analytics.BOWLING_PHASE_ECONOMY_SQL),
    (jobs.dismissal_profile, analytics.DISMISSAL_PROFILE_SQL),
    (jobs.bowler_spells, analytics.BOWLER_SPELLS_SQL),
    (jobs.chase_win_probability, analytics.CHASE_WIN_PROBABILITY_SQL),
    (jobs.bowler_matchups_by_phase, analytics.BOWLER_MATCHUPS_BY_PHASE_SQL),
    (jobs.venue_par_scores, analytics.VENUE_PAR_SCORES_SQL),
    (jobs.over_by_over_worm, analytics.OVER_BY_OVER_WORM_SQL),
    (jobs.player_form, analytics.PLAYER_FORM_SQL),
    (jobs.umpire_workload, analytics.UMPIRE_WORKLOAD_SQL),
    (jobs.toss_decision_trends, analytics.TOSS_DECISION_TRENDS_SQL),
    (jobs.player_profiles, players.PLAYER_PROFILES_SQL),
    (jobs.run_value_ratings, players.RUN_VALUE_RATINGS_SQL),
    (jobs.conform_names, names.NAME_SPELLINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    df = job(spark, sf001)
    cols, expected = duck_rows(sf001, sql)
    assert df.columns == cols
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want)
    assert got == want
