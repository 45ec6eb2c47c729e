"""Cleaning, gold tables and named questions on small built tables with
known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crease.plans import analytics, gold, questions, silver
from tests.fixtures import T0, deliveries_df, deliveries_rows, matches_df, matches_rows


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_clean_counts_and_coverage(spark):
    m, d = matches_df(spark), deliveries_df(spark)
    sm, sd = silver.clean_matches(m), silver.clean_deliveries(d)
    assert (sm.count(), sd.count()) == (7, 14)
    cov = silver.match_id_coverage(sm, sd).collect()[0]
    assert (cov.in_matches, cov.in_deliveries) == (7, 4)
    prof = {r.table_name: r.row_count for r in silver.layer_profile(
        {"matches_bronze": m, "deliveries_bronze": d, "matches_silver": sm,
         "deliveries_silver": sd}).collect()}
    assert prof == {"matches_bronze": 9, "deliveries_bronze": 17, "matches_silver": 7,
                    "deliveries_silver": 14}


def test_conflicting_copy_keeps_smallest_row(spark):
    sd = silver.clean_deliveries(deliveries_df(spark))
    kept = sd.where((F.col("match_id") == 2) & (F.col("over") == 1) & (F.col("ball") == 2))
    assert [r.batsman_runs for r in kept.collect()] == [2]


def test_latest_load_wins(spark):
    later = T0 + dt.timedelta(days=1)
    rows = deliveries_rows() + [r for r in deliveries_rows(later) if r[0] == 1 and r[5] == 2]
    rows = [r if not (r[0] == 1 and r[5] == 2 and r[-1] == later)
            else (*r[:9], 1, 0, 1, *r[12:]) for r in rows]
    sd = silver.clean_deliveries(deliveries_df(spark, rows))
    row = sd.where((F.col("match_id") == 1) & (F.col("ball") == 2)).collect()
    assert [(r.batsman_runs, r.loaded_at) for r in row] == [(1, later)]


def test_batting_stats(spark):
    b = gold.batting_stats(silver.clean_deliveries(deliveries_df(spark)))
    assert _rows(b, ["batter"]) == [
        ("Asha", 10, 4, 1, 1, 250.0), ("Bo", 2, 3, 0, 0, 66.67), ("Cy", 8, 4, 0, 1, 200.0),
        ("Dee", 0, 2, 0, 0, 0.0), ("Eli", 1, 0, 0, 0, None)]


def test_bowling_stats(spark):
    b = gold.bowling_stats(silver.clean_deliveries(deliveries_df(spark)))
    assert _rows(b, [F.col("bowler").asc_nulls_first()]) == [
        (None, 0, 1, 0, 0.0), ("Wyn", 1, 0, 0, None), ("Xan", 12, 5, 1, 14.4),
        ("Yul", 1, 4, 0, 1.5), ("Zed", 8, 3, 1, 16.0)]


def test_head_to_head_and_season_summary(spark):
    sm = silver.clean_matches(matches_df(spark))
    h = gold.head_to_head(sm)
    assert sorted(_rows(h, ["team1", "team2", "winner"]), key=str) == sorted([
        ("Foxes", "Owls", "Owls", 1), ("Hares", "Foxes", "Hares", 1), ("Hares", "Owls", "Hares", 1),
        ("Owls", "Foxes", "Foxes", 1), ("Owls", "Foxes", "Owls", 2), ("Owls", "Foxes", None, 1)],
        key=str)
    assert h.agg(F.sum("count")).collect()[0][0] == sm.count()
    s = gold.season_summary(sm)
    assert _rows(s, ["season"]) == [("2020/21", "Foxes", "Owls", "Owls", "Mill Park"),
                                    ("2023", "Hares", "Owls", "Hares", "Hill Ground")]


def test_named_questions(spark):
    sd = silver.clean_deliveries(deliveries_df(spark))
    sm = silver.clean_matches(matches_df(spark))
    bat, bowl, h2h = gold.batting_stats(sd), gold.bowling_stats(sd), gold.head_to_head(sm)
    assert [tuple(r) for r in questions.top_run_scorers(bat, 1).collect()] == [(1, "Asha", 10)]
    assert [tuple(r) for r in questions.top_wicket_takers(bowl, 2).collect()] == [
        (1, "Xan", 1), (2, "Zed", 1)]
    rec = {r.winner: r.matches for r in questions.team_pair_record(h2h, "Owls", "Foxes").collect()}
    assert rec == {"Owls": 3, "Foxes": 1, None: 1}
    swapped = {r.winner: r.matches for r in questions.team_pair_record(h2h, "Foxes", "Owls").collect()}
    assert swapped == rec
    champ = questions.season_champion(gold.season_summary(sm), "2023").collect()
    assert [tuple(r) for r in champ] == [("2023", "Hares")]
    assert [tuple(r) for r in questions.most_team_wins(sm, 1).collect()] == [(1, "Owls", 3)]
    assert [tuple(r) for r in questions.best_strike_rate(bat, 7, 1).collect()] == [
        (1, "Asha", 10, 250.0)]
    assert questions.best_strike_rate(bat, 10, 1).count() == 0


def test_team_aliases_resolve(spark):
    sm = silver.clean_matches(matches_df(spark))
    aliases = spark.createDataFrame([("OW", "Owls"), ("FX", "Foxes")], "alias string, team string")
    rec = {r.winner: r.matches
           for r in questions.team_pair_record(gold.head_to_head(sm), "OW", "FX", aliases).collect()}
    assert rec == {"Owls": 3, "Foxes": 1, None: 1}


def test_bad_dates_become_null_and_rows_stay(spark):
    rows = matches_rows()
    rows[3] = (*rows[3][:3], "2023-02-30", *rows[3][4:])
    rows[4] = (*rows[4][:3], "09/04/2023", *rows[4][4:])
    sm = silver.clean_matches(matches_df(spark, rows))
    dates = {r.id: r.date for r in sm.collect()}
    assert dates[3] is None and dates[4] is None and dates[2] == dt.date(2020, 11, 10)
    q = {(r.id, r.reason) for r in silver.quarantine_matches(matches_df(spark, rows)).collect()}
    assert q == {(3, "bad_date"), (4, "bad_date"), (7, "missing_team")}


def test_text_na_passes_through(spark):
    rows = matches_rows()
    rows[3] = (*rows[3][:11], "NA", rows[3][12], "NA", *rows[3][14:])
    sm = silver.clean_matches(matches_df(spark, rows))
    r = sm.where("id = 3").collect()[0]
    assert (r.winner, r.result_margin) == ("NA", "NA")


def test_quarantine_deliveries(spark):
    q = silver.quarantine_deliveries(deliveries_df(spark))
    got = {(r.match_id, r.inning, r.over, r.ball, r.batter, r.reason, r.rows) for r in q.collect()}
    assert (2, 1, 1, 2, "Cy", "superseded", 1) in got
    assert (3, 1, 0, 1, "Asha", "missing_team", 1) in got
    assert (99, 1, 0, None, "Eli", "missing_ball", 1) in got
    assert (3, 1, 0, 2, "Bo", "missing_bowler", 1) in got
    assert (2, 1, 0, 3, "Dee", "unknown_kind", 1) in got
    assert not any(r[5] == "superseded" and r[0] == 1 for r in got)


def test_innings_and_partnerships(spark):
    sd = silver.clean_deliveries(deliveries_df(spark))
    it = {(r.match_id, r.inning): (r.runs, r.wickets, r.legal_balls)
          for r in analytics.innings_totals(sd).collect()}
    assert it[(1, 1)] == (13, 2, 6)
    p = _rows(analytics.partnerships(sd).where("match_id = 1"), ["wicket_no"])
    # Both rows at over 0 ball 4 share a position, so the wicket there ends
    # partnership 1; the run out at over 1 ball 1 ends partnership 2.
    assert p == [(1, 1, 1, 12, 5, True), (1, 1, 2, 1, 1, True)]


def test_player_form_is_the_same_for_any_chunk_size(spark, sf0001):
    from tests.conftest import normalized
    d = silver.clean_deliveries(spark.read.parquet(f"{sf0001}/deliveries.parquet"))
    m = silver.clean_matches(spark.read.parquet(f"{sf0001}/matches.parquet"))
    whole = normalized(analytics.player_form(d, m).collect())
    assert len(whole) > 100
    for rows in (1, 7, 500):
        assert normalized(analytics.player_form(d, m, rows_per_chunk=rows).collect()) == whole
