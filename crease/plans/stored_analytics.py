"""Analytics tables built from saved silver, for analysts to read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crease.plans import analytics as a
from crease.plans.refresh import row_counts
from crease.sources.tables import Lakehouse

# What each table is built from: the deliveries, the matches.
TABLES = {
    "batting_by_season": lambda d, m: a.batting_by_season(d, m),
    "bowling_by_season": lambda d, m: a.bowling_by_season(d, m),
    "innings_totals": lambda d, m: a.innings_totals(d),
    "highest_individual_scores": lambda d, m: a.highest_individual_scores(d, m, 10),
    "batter_vs_bowler": lambda d, m: a.batter_vs_bowler(d),
    "partnerships": lambda d, m: a.partnerships(d),
    "phase_scoring": lambda d, m: a.phase_scoring(d, m),
    "extras_by_bowling_team": lambda d, m: a.extras_by_bowling_team(d, m),
    "dismissal_kinds_by_season": lambda d, m: a.dismissal_kinds_by_season(d, m),
    "batting_milestones": lambda d, m: a.batting_milestones(d),
    "best_bowling_figures": lambda d, m: a.best_bowling_figures(d),
    "venue_summary": lambda d, m: a.venue_summary(m, d),
    "toss_impact": lambda d, m: a.toss_impact(m),
    "player_of_match_awards": lambda d, m: a.player_of_match_awards(m),
    "points_table": lambda d, m: a.points_table(m),
    "results_by_season": lambda d, m: a.results_by_season(m),
    "team_season_records": lambda d, m: a.team_season_records(m),
}


def refresh_analytics(lake: Lakehouse) -> DataFrame:
    """Replace every analytics table from saved silver alone; returns
    table_name and row_count. Other tables stay as they are."""
    for name, build in TABLES.items():
        lake.overwrite(build(lake.table("deliveries_silver"), lake.table("matches_silver")), name)
    return row_counts(lake, list(TABLES))
