"""Landed CSV files and zip archives, built in the test (made-up rows)."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from crease.sources import landing

D_HEADER = ",".join(f'"{c}"' for c in landing.DELIVERY_CSV_COLUMNS)
M_HEADER = ",".join(landing.MATCH_CSV_COLUMNS[:-1])


def _d_line(match_id, ball, batter="Asha", extras_type="NA"):
    return (f'{match_id},1,"Owls","Foxes",0,{ball},"{batter}","Xan","Bo",1,0,1,'
            f'"{extras_type}",0,"NA","NA","NA"')


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def _files(spark):
    good = _zip({"d_a.csv": D_HEADER + "\n" + _d_line(1, 1) + "\n" + _d_line(1, 2) + "\n",
                 "d_b.csv": "﻿" + D_HEADER + "\r\n" + _d_line(2, 1, "Cy, Jr") + "\r\n",
                 "README.txt": "not data"})
    empty_fields = _zip({"d.csv": D_HEADER + "\n" + '3,1,"Owls","Foxes",0,1,"Eli","Xan","Bo",0,0,0,,0,,,\n'})
    truncated = good[: len(good) // 2]
    m_csv = (M_HEADER + ",event_name\r\n"
             + '9,"2023",Northport,2023-04-01,League,Asha,"Harbour Oval, Northport",Owls,Foxes,'
               'Owls,bat,Owls,runs,12,180,20,N,NA,U1,U2,Cup\r\n'
             + '10,2023,"Northport,2023-04-01,League\n').encode()
    m_bom = ("﻿" + M_HEADER + "\n" + '11,2023,,2023-04-02,League,Cy,"Mill ""Park""",Owls,'
             'Foxes,Owls,bat,NA,no result,NA,,,N,NA,U1,U2\n').encode()
    header_only = (M_HEADER + "\n").encode()
    t = dt.datetime(2024, 1, 1)
    rows = [("/l/2024/01/01/deliveries_1.csv.zip", t, good),
            ("/l/2024/01/01/deliveries_2.csv.zip", t + dt.timedelta(minutes=1), empty_fields),
            ("/l/2024/01/01/deliveries_bad.csv.zip", t + dt.timedelta(minutes=2), truncated),
            ("/l/2024/01/02/deliveries_resend.csv.zip", t + dt.timedelta(days=1), good),
            ("/l/2024/01/01/matches_1.csv", t, m_csv),
            ("/l/2024/01/01/matches_2.csv", t, m_bom),
            ("/l/2024/01/01/matches_empty.csv", t, header_only),
            ("/l/2024/01/01/notes.txt", t, b"hello")]
    return spark.createDataFrame(
        [(p, m, len(c), bytearray(c)) for p, m, c in rows],
        "path string, modification_time timestamp, length bigint, content binary")


def test_scan_zip_csv(spark):
    rows = landing.scan_zip_csv(_files(spark)).collect()
    by_path = {}
    for r in rows:
        by_path.setdefault(r.path, []).append(r)
    assert sorted(by_path) == ["/l/2024/01/01/deliveries_1.csv.zip",
                               "/l/2024/01/01/deliveries_2.csv.zip",
                               "/l/2024/01/02/deliveries_resend.csv.zip"]
    good = by_path["/l/2024/01/01/deliveries_1.csv.zip"]
    assert sorted((r.member, r.match_id, r.ball, r.batter) for r in good) == [
        ("d_a.csv", "1", "1", "Asha"), ("d_a.csv", "1", "2", "Asha"), ("d_b.csv", "2", "1", "Cy, Jr")]
    assert good[0].extras_type == "NA"
    (e,) = by_path["/l/2024/01/01/deliveries_2.csv.zip"]
    assert (e.extras_type, e.player_dismissed, e.fielder) == (None, None, None)
    assert len(by_path["/l/2024/01/02/deliveries_resend.csv.zip"]) == 3


def test_scan_csv(spark):
    rows = landing.scan_csv(_files(spark)).collect()
    got = {r.id: r for r in rows}
    assert sorted(got) == ["11", "9"]
    assert got["9"].venue == "Harbour Oval, Northport" and got["9"].event_name == "Cup"
    assert got["11"].venue == 'Mill "Park"' and got["11"].city is None
    assert got["11"].winner == "NA" and got["11"].event_name is None


def test_quarantine_and_inventory(spark):
    files = _files(spark)
    m_ev = landing.parse_landing(files, landing.MATCH_CSV_COLUMNS, archives=False)
    d_ev = landing.parse_landing(files, landing.DELIVERY_CSV_COLUMNS, archives=True)
    q = {(r.path, r.line, r.reason) for r in landing.quarantine(m_ev).unionByName(landing.quarantine(d_ev)).collect()}
    assert q == {("/l/2024/01/01/matches_1.csv", 3, "field_count"),
                 ("/l/2024/01/01/deliveries_bad.csv.zip", None, "unreadable_archive")}
    inv = {r.path: r for r in landing.landing_file_inventory(files, m_ev, d_ev).collect()}
    bad = inv["/l/2024/01/01/deliveries_bad.csv.zip"]
    assert (bad.readable, bad.csv_members, bad.data_rows, bad.bad_records) == (False, None, None, None)
    g = inv["/l/2024/01/01/deliveries_1.csv.zip"]
    assert (g.kind, g.readable, g.csv_members, g.data_rows, g.bad_records) == (
        "deliveries_zip", True, 2, 3, 0)
    m1 = inv["/l/2024/01/01/matches_1.csv"]
    assert (m1.kind, m1.csv_members, m1.data_rows, m1.bad_records) == ("matches_csv", 1, 1, 1)
    assert inv["/l/2024/01/01/matches_empty.csv"].data_rows == 0
    assert inv["/l/2024/01/01/notes.txt"].kind == "other"
    assert inv["/l/2024/01/01/matches_1.csv"].arrival_date == dt.date(2024, 1, 1)


def test_typed_quarantine(spark):
    files = _files(spark)
    ev = landing.parse_landing(files, landing.MATCH_CSV_COLUMNS, archives=False)
    got = {(r.path, r.line, r.reason) for r in landing.typed_quarantine(ev, ["id", "target_runs"]).collect()}
    assert got == {("/l/2024/01/01/matches_1.csv", 3, "field_count")}


def test_duplicate_files(spark):
    got = [tuple(r) for r in landing.duplicate_landing_files(_files(spark)).collect()]
    assert got == [("/l/2024/01/02/deliveries_resend.csv.zip", "/l/2024/01/01/deliveries_1.csv.zip")]


def test_refresh_from_landing_counts_resent_members_once(spark, tmp_path):
    from crease.plans import refresh
    from crease.sources.tables import Lakehouse
    lake = Lakehouse(spark, namespace="landing_test", root=str(tmp_path))
    counts = {r.table_name: r.row_count for r in refresh.refresh_from_landing(lake, _files(spark)).collect()}
    assert counts["deliveries_bronze"] == 4
    assert counts["matches_bronze"] == 2
    d = lake.table("deliveries_bronze")
    assert dict(d.dtypes)["match_id"] == "bigint" and dict(d.dtypes)["loaded_at"] == "timestamp"


def test_no_file_ends_the_job(spark):
    # Deliberately damaged files, made up for the test.
    import io
    import random
    import zipfile

    def archive(*members):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
            for name, data in members:
                z.writestr(name, data)
        return out.getvalue()

    good = b"match_id,batter\n" + b"".join(b"%d,P%d\n" % (k, k * 7919) for k in range(300))
    whole, pick = archive(("a.csv", good)), random.Random(4)
    files = [("/x/0.csv.zip", archive(("a.csv", b"match_id\n1\n"), ("a.csv", b"match_id\n2\n")))]
    for k in range(1, 40):
        damaged = bytearray(whole)
        damaged[pick.randrange(40, len(whole) - 60)] ^= 1 << pick.randrange(8)
        files.append((f"/x/{k}.csv.zip", bytes(damaged)))
    files += [("/x/m.csv", b'id,season\n1,"never closed ' + b"long text\n" * 20_000), ("/x/n.csv", b"id,season\n1,\xff\n2,2015\n")]
    table = spark.createDataFrame(files, "path string, content binary")
    zipped = landing.parse_landing(table, landing.DELIVERY_CSV_COLUMNS, archives=True)
    assert sorted(r.match_id for r in zipped.where("path = '/x/0.csv.zip' and kind = 'row'").collect()) == ["1", "2"]
    assert zipped.where("path != '/x/0.csv.zip' and kind = 'unreadable'").count() == 39
    plain = landing.parse_landing(table, landing.MATCH_CSV_COLUMNS, archives=False)
    assert [(r.line, r.reason) for r in landing.quarantine(plain.where("path = '/x/n.csv'")).collect()] == [(2, "encoding")]
    assert plain.where("path = '/x/n.csv' and kind = 'row'").first().id == "2"
    assert plain.where("path = '/x/m.csv' and kind != 'member'").count() == 1
