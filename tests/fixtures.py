"""Small invented match and delivery tables that exercise the cleaning and
scoring rules (repeated rows, missing teams, conflicting copies, null
ball and bowler, non-crediting dismissals). All names are made up."""

from __future__ import annotations

import datetime as dt

from crease.schemas import DELIVERIES_SCHEMA, MATCHES_SCHEMA

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)

# id, season, city, date, match_type, player_of_match, venue, team1, team2,
# toss_winner, toss_decision, winner, result, result_margin
_MATCHES = [
    (1, "2020/21", "Northport", "2020-10-01", "League", "Asha", "Harbour Oval, Northport", "Owls", "Foxes", "Owls", "bat", "Owls", "runs", "12"),
    (1, "2020/21", "Northport", "2020-10-01", "League", "Asha", "Harbour Oval, Northport", "Owls", "Foxes", "Owls", "bat", "Owls", "runs", "12"),
    (2, "2020/21", "Southby", "2020-11-10", "Final", "Cy", "Mill Park", "Foxes", "Owls", "Owls", "field", "Owls", "wickets", "5"),
    (3, "2023", "Southby", "2023-04-02", "League", "Cy", "Mill Park", "Owls", "Foxes", "Foxes", "field", "Foxes", "wickets", "7"),
    (4, "2023", None, "2023-04-09", "League", None, "Mill Park", "Owls", "Foxes", "Owls", "bat", None, "no result", None),
    (5, "2023", "Eastham", "2023-05-20", "Semi Final", "Bo", "Hill Ground", "Hares", "Foxes", "Hares", "bat", "Hares", "runs", "3"),
    (6, "2023", "Eastham", "2023-05-28", "Final", "Bo", "Hill Ground", "Hares", "Owls", "Owls", "field", "Hares", "runs", "40"),
    (7, "2023", "Eastham", "2023-05-29", "Final", "Bo", "Hill Ground", "Hares", None, "Hares", "bat", "Hares", "runs", "1"),
    (8, "2023", "Northport", "2023-04-16", "League", "Asha", "Harbour Oval, Northport", "Owls", "Foxes", "Owls", "bat", "Owls", "runs", "9"),
]

# match_id, inning, batting_team, bowling_team, over, ball, batter, bowler,
# batsman_runs, total_runs, is_wicket, dismissal_kind
_DELIVERIES = [
    (1, 1, "Owls", "Foxes", 0, 1, "Asha", "Xan", 4, 4, 0, None),
    (1, 1, "Owls", "Foxes", 0, 1, "Asha", "Xan", 4, 4, 0, None),
    (1, 1, "Owls", "Foxes", 0, 2, "Asha", "Xan", 6, 6, 0, None),
    (1, 1, "Owls", "Foxes", 0, 3, "Asha", "Xan", 0, 1, 0, None),
    (1, 1, "Owls", "Foxes", 0, 4, "Asha", "Xan", 0, 0, 1, "caught"),
    (1, 1, "Owls", "Foxes", 0, 4, "Bo", "Xan", 1, 1, 0, None),
    (1, 1, "Owls", "Foxes", 1, 1, "Bo", "Yul", 1, 1, 1, "run out"),
    (2, 1, "Foxes", "Owls", 0, 1, "Cy", "Yul", 0, 0, 1, "retired hurt"),
    (2, 1, "Foxes", "Owls", 0, 2, "Dee", "Yul", 0, 0, 1, "obstructing the field"),
    (2, 1, "Foxes", "Owls", 0, 3, "Dee", "Yul", 0, 0, 1, None),
    (2, 1, "Foxes", "Owls", 1, 1, "Cy", "Zed", 0, 0, 1, "retired out"),
    (2, 1, "Foxes", "Owls", 1, 2, "Cy", "Zed", 4, 4, 0, None),
    (2, 1, "Foxes", "Owls", 1, 2, "Cy", "Zed", 2, 2, 0, None),
    (2, 3, "Foxes", "Owls", 0, 1, "Cy", "Zed", 6, 6, 0, None),
    (3, 1, None, "Foxes", 0, 1, "Asha", "Xan", 6, 6, 0, None),
    (3, 1, "Owls", "Foxes", 0, 2, "Bo", None, 0, 0, 1, "bowled"),
    (99, 1, "Hares", "Owls", 0, None, "Eli", "Wyn", 1, 1, 0, None),
]


def matches_rows(loaded_at=T0):
    return [(*r, None, None, None, None, None, None, loaded_at) for r in _MATCHES]


def deliveries_rows(loaded_at=T0):
    out = []
    for (mid, inn, bt, bw, ov, ball, batter, bowler, br, tr, w, kind) in _DELIVERIES:
        out.append((mid, inn, bt, bw, ov, ball, batter, bowler, None, br, tr - br, tr, None, w,
                    batter if w else None, kind, None, loaded_at))
    return out


def matches_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else matches_rows(), MATCHES_SCHEMA)


def deliveries_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else deliveries_rows(), DELIVERIES_SCHEMA)
