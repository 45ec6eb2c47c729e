"""Withdrawn loads, landed records and column profiles, on made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from crease.plans import column_profiles, loads, refresh
from crease.sources.tables import Lakehouse
from tests.conftest import normalized
from tests.fixtures import T0, deliveries_df, deliveries_rows, matches_df, matches_rows
from tests.test_landing import D_HEADER, M_HEADER, _d_line, _files, _zip

TABLES = refresh.BRONZE + refresh.SILVER + refresh.GOLD
LATER = dt.datetime(2024, 3, 1)


def _state(lake):
    return {name: normalized(lake.table(name).collect()) for name in TABLES}


def _corrected(rows, teams, ids):
    """Copies from a later load, each with its first team renamed."""
    return [tuple("Crows" if k == teams else v for k, v in enumerate(r[:-1])) + (LATER,) for r in rows if r[0] in ids]


def test_withdrawn_load_leaves_no_trace(spark, tmp_path):
    old_m, old_d = matches_rows(), deliveries_rows()
    new_m = _corrected(old_m, 7, {1, 3}) + [(50, *old_m[0][1:-1], LATER)]
    new_d = _corrected(old_d, 2, {1, 99}) + [(50, *old_d[0][1:-1], LATER)]
    lake, plain = (Lakehouse(spark, namespace=n, root=str(tmp_path)) for n in ("withdrawn", "never_loaded"))
    refresh.refresh_all(lake, matches_df(spark, old_m + new_m), deliveries_df(spark, old_d + new_d))
    refresh.refresh_all(plain, matches_df(spark, old_m), deliveries_df(spark, old_d))
    first = _state(lake)

    got = {(r.table_name, r.match_id): (r.removed, r.restored) for r in loads.withdraw_load(lake, "2024-03-01 00:00:00", "2024-03-02 00:00:00").collect()}
    # Match 1 has six keys; the one of match 99 has a null ball.
    assert got == {("matches_silver", 1): (0, 1), ("matches_silver", 3): (0, 1), ("matches_silver", 50): (1, 0),
                   ("deliveries_silver", 1): (0, 6), ("deliveries_silver", 99): (0, 1), ("deliveries_silver", 50): (1, 0)}
    assert _state(lake) == _state(plain)

    folders = {name: lake._stored(name) for name in TABLES}
    assert loads.withdraw_load(lake, "2024-03-01 00:00:00", "2024-03-02 00:00:00").isEmpty()
    assert {name: lake._stored(name) for name in TABLES} == folders
    refresh.refresh_all(lake, lake.table("matches_bronze").unionByName(matches_df(spark, new_m)),
                        lake.table("deliveries_bronze").unionByName(deliveries_df(spark, new_d)))
    assert _state(lake) == first


def test_an_interrupted_withdrawal_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    rows_m, rows_d = matches_rows(), deliveries_rows()
    lake, plain = (Lakehouse(spark, namespace=n, root=str(tmp_path)) for n in ("interrupted", "without"))
    refresh.refresh_all(lake, matches_df(spark, rows_m + _corrected(rows_m, 7, {1})), deliveries_df(spark, rows_d + _corrected(rows_d, 2, {1})))
    refresh.refresh_all(plain, matches_df(spark, rows_m), deliveries_df(spark, rows_d))
    with monkeypatch.context() as m:
        m.setattr(refresh, "write_gold", lambda lake: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.withdraw_load(lake, "2024-03-01 00:00:00", "2024-03-02 00:00:00")
    loads.withdraw_load(lake, "2024-03-01 00:00:00", "2024-03-02 00:00:00")
    assert _state(lake) == _state(plain)


def test_every_landed_record_is_accounted_for(spark, tmp_path):
    files = _files(spark)
    no_team = _d_line(1, 9).replace('"Owls"', "", 1)
    late = dt.datetime(2024, 2, 1)
    match = '9,2023,Northport,2023-04-01,League,Asha,Oval,{},Foxes,Owls,bat,Owls,runs,12,,,N,NA,U1,U2\n'
    more = [("/l/z1.csv.zip", late, _zip({"e.csv": D_HEADER + "\n" + _d_line(1, 1) + "\n" + _d_line(1, 1) + "\n" + no_team + "\nshort,line\n"})),
            ("/l/z2.csv.zip", late, _zip({"e.csv": D_HEADER + "\n" + _d_line(1, 1) + "\n", "empty.csv": ""})),
            ("/l/m.csv", late, (M_HEADER + "\n" + match.format("Owls") + match.format("")).encode())]
    files = files.unionByName(spark.createDataFrame([(p, t, len(c), bytearray(c)) for p, t, c in more], files.schema))
    ledger = loads.landed_record_ledger(files).collect()
    got = {(r.path.rsplit("/", 1)[1], r.member): tuple(r)[2:] for r in ledger}
    assert len(got) == len(ledger)
    assert got == {                                # records: resent, malformed, no team, superseded, kept
        ("deliveries_1.csv.zip", "d_a.csv"): (2, 0, 0, 0, 1, 1),
        ("deliveries_1.csv.zip", "d_b.csv"): (1, 0, 0, 0, 0, 1),
        ("deliveries_2.csv.zip", "d.csv"): (1, 0, 0, 0, 0, 1),
        ("deliveries_bad.csv.zip", None): (None,) * 6,
        ("deliveries_resend.csv.zip", "d_a.csv"): (2, 2, 0, 0, 0, 0),
        ("deliveries_resend.csv.zip", "d_b.csv"): (1, 1, 0, 0, 0, 0),
        ("z1.csv.zip", "e.csv"): (4, 0, 1, 1, 1, 1),
        ("z2.csv.zip", "e.csv"): (1, 0, 0, 0, 1, 0),
        ("z2.csv.zip", "empty.csv"): (0,) * 6,
        ("matches_1.csv", None): (2, 0, 1, 0, 1, 0),
        ("matches_2.csv", None): (1, 0, 0, 0, 0, 1),
        ("matches_empty.csv", None): (0,) * 6,
        ("m.csv", None): (2, 0, 0, 1, 0, 1)}
    lake = Lakehouse(spark, namespace="ledger", root=str(tmp_path))
    refresh.refresh_from_landing(lake, files)
    assert sum(r.kept or 0 for r in ledger) == sum(lake.row_count(name) for name in refresh.SILVER)


def test_column_profiles_match_counting_by_hand(spark):
    names = ["b", "a", "a", "A", "NA", None, "é", "é", " a", "a "] + [f"x{k}" for k in range(9)]
    rows = [(n, k % 3 or None, -0.0 if k % 2 else 0.0, dt.datetime(2024, 1, 1 + k % 2)) for k, n in enumerate(names)]
    df = spark.createDataFrame(rows, "`a name` string, n int, x double, t timestamp")
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in column_profiles.profile_columns({"full": df, "none": df.limit(0)}).collect()}
    seen = Counter(n for n in names if n is not None)
    top = sorted(seen, key=lambda v: (-seen[v], v))[:10]
    assert got == {
        ("full", "a name"): (1, "string", 19, 1, len(seen), top), ("full", "n"): (2, "int", 19, 7, 2, None),
        ("full", "x"): (3, "double", 19, 0, 1, None), ("full", "t"): (4, "timestamp", 19, 0, 2, None),
        ("none", "a name"): (1, "string", 0, 0, 0, []), ("none", "n"): (2, "int", 0, 0, 0, None),
        ("none", "x"): (3, "double", 0, 0, 0, None), ("none", "t"): (4, "timestamp", 0, 0, 0, None)}
