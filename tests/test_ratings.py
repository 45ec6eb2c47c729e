"""Elo ratings: the chunked replay equals a plain one-loop replay."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from crease.plans import ratings, silver


def brute_force(rows):
    """One loop over (date, id, team1, team2, winner) rows, as a reader
    would write Elo by hand."""
    rating, played = {}, {}
    for date, mid, a, b, w in sorted((r for r in rows if r[0] is not None),
                                     key=lambda r: (r[0], r[1])):
        for t in {a, b}:
            played[t] = played.get(t, 0) + 1
        rating.setdefault(a, 1500.0)
        rating.setdefault(b, 1500.0)
        if w is None or w not in (a, b):
            continue
        ra, rb = rating[a], rating[b]
        ea = 1 / (1 + 10 ** ((rb - ra) / 400))
        eb = 1 / (1 + 10 ** ((ra - rb) / 400))
        sa = 1.0 if w == a else 0.0
        rating[a] = ra + 20 * (sa - ea)
        rating[b] = rb + 20 * ((1 - sa) - eb)
    return {t: (rating[t], played[t]) for t in played}


def _as_dict(df):
    return {r.team: (r.rating, r.matches) for r in df.collect()}


def _close(got, want):
    assert set(got) == set(want)
    for t, (r, n) in want.items():
        assert got[t][1] == n, t
        assert math.isclose(got[t][0], r, rel_tol=0, abs_tol=1e-9), t


# Made-up matches for the test, with odd rows: a null date, a null
# winner, a winner with a trailing space, ids out of date order, a team
# that never decides a match, and two matches on one day.
ODD = [
    (dt.date(2020, 1, 3), 5, "Ash", "Birch", "Ash"),
    (dt.date(2020, 1, 1), 9, "Birch", "Cedar", "Cedar"),
    (dt.date(2020, 1, 1), 2, "Ash", "Cedar", "Ash"),
    (None, 1, "Ash", "Birch", "Birch"),
    (dt.date(2020, 1, 2), 7, "Ash", "Birch", None),
    (dt.date(2020, 1, 4), 8, "Cedar", "Birch", "Cedar "),
    (dt.date(2020, 1, 5), 3, "Dune", "Elm", None),
    (dt.date(2020, 1, 6), 4, "Birch", "Ash", "Birch"),
    (dt.date(2020, 1, 6), 6, "Cedar", "Ash", "Ash"),
]


@pytest.mark.parametrize("chunk_rows", [1, 2, 1000])
def test_odd_rows_match_brute_force(spark, chunk_rows):
    df = spark.createDataFrame(ODD, "date date, id bigint, team1 string, team2 string, winner string")
    got = _as_dict(ratings.team_elo_ratings(df, chunk_rows=chunk_rows))
    _close(got, brute_force(ODD))
    assert got["Dune"] == (1500.0, 1) and got["Elm"] == (1500.0, 1)


def test_sample_tables_match_brute_force(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    m = silver.clean_matches(spark.read.parquet(f"{folder}/matches.parquet"))
    rows = [tuple(r) for r in m.select("date", "id", "team1", "team2", "winner").collect()]
    want = brute_force(rows)
    _close(_as_dict(ratings.team_elo_ratings(m)), want)
    _close(_as_dict(ratings.team_elo_ratings(m, chunk_rows=17)), want)
