"""Streaming jobs reach the batch result whatever the arrival order, batch
split or restarts."""

from __future__ import annotations

import datetime as dt
import os

from crease.plans import silver
from crease.schemas import DELIVERIES_SCHEMA, MATCHES_SCHEMA
from crease.sources.tables import Lakehouse
from crease.streaming import jobs as sj
from tests.conftest import normalized
from tests.fixtures import T0, deliveries_rows, matches_rows

LATER = T0 + dt.timedelta(days=3)


def _write_parts(spark, folder, name, parts, schema):
    """Write each list of rows as one more file of table ``name``."""
    table_dir = os.path.join(folder, f"{name}.parquet")
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(table_dir)
    return table_dir


def _delivery_parts():
    base = deliveries_rows()
    corrected = [(*r[:9], 0, 0, 0, *r[12:-1], LATER) for r in base if r[0] == 2 and r[4] == 1]
    # The correction arrives first; the original rows after it, split in two.
    return [corrected, base[:8], base[8:]]


def _run(start, lake, stream, checkpoint):
    q = start(lake, stream, checkpoint)
    q.awaitTermination()
    assert q.exception() is None


def test_deliveries_stream_equals_batch_across_restart(spark, tmp_path):
    folder = str(tmp_path / "raw")
    parts = _delivery_parts()
    lake = Lakehouse(spark, namespace="stream_d", root=str(tmp_path / "wh"))
    ckpt = str(tmp_path / "ckpt")
    _write_parts(spark, folder, "deliveries", parts[:2], DELIVERIES_SCHEMA)
    stream = sj.table_stream(spark, folder, "deliveries", DELIVERIES_SCHEMA, max_files_per_trigger=1)
    _run(sj.start_deliveries_to_silver, lake, stream, ckpt)
    _write_parts(spark, folder, "deliveries", parts[2:], DELIVERIES_SCHEMA)
    _run(sj.start_deliveries_to_silver, lake, stream, ckpt)
    # A restart with nothing new changes nothing.
    _run(sj.start_deliveries_to_silver, lake, stream, ckpt)
    all_rows = [r for p in parts for r in p]
    want = silver.clean_deliveries(spark.createDataFrame(all_rows, DELIVERIES_SCHEMA))
    # The bucket column is the table's storage layout, not a delivery field.
    got = lake.table("deliveries_silver").drop("bucket")
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())


def test_live_innings_scores_equal_batch(spark, tmp_path):
    folder = str(tmp_path / "raw")
    parts = _delivery_parts()
    lake = Lakehouse(spark, namespace="stream_i", root=str(tmp_path / "wh"))
    _write_parts(spark, folder, "deliveries", parts, DELIVERIES_SCHEMA)
    stream = sj.table_stream(spark, folder, "deliveries", DELIVERIES_SCHEMA, max_files_per_trigger=1)
    _run(sj.start_live_innings_scores, lake, stream, str(tmp_path / "ckpt"))
    all_rows = [r for p in parts for r in p]
    want = sj.innings_scores(silver.clean_deliveries(spark.createDataFrame(all_rows, DELIVERIES_SCHEMA)))
    assert normalized(lake.table("live_innings_scores").collect()) == normalized(want.collect())


def test_matches_stream_correction_wins_only_if_later(spark, tmp_path):
    folder = str(tmp_path / "raw")
    base = matches_rows()
    late_fix = [(*base[2][:11], "Foxes", *base[2][12:-1], LATER)]
    stale_fix = [(*base[3][:11], "Owls", *base[3][12:-1], T0 - dt.timedelta(days=1))]
    parts = [late_fix, base[:5], stale_fix, base[5:]]
    lake = Lakehouse(spark, namespace="stream_m", root=str(tmp_path / "wh"))
    _write_parts(spark, folder, "matches", parts, MATCHES_SCHEMA)
    stream = sj.table_stream(spark, folder, "matches", MATCHES_SCHEMA, max_files_per_trigger=1)
    _run(sj.start_matches_to_silver, lake, stream, str(tmp_path / "ckpt"))
    got = {r.id: r.winner for r in lake.table("matches_silver").collect()}
    assert got[2] == "Foxes" and got[3] == "Foxes" and len(got) == 7


def test_question_counts_count_late_rows_once(spark, tmp_path):
    folder = str(tmp_path / "raw")
    schema = "question_id bigint, session_id string, asked_at timestamp, question string"
    h = dt.datetime(2024, 5, 1, 10, 15)
    # Made-up question log rows for the test.
    parts = [[(1, "a", h, "Who won?"), (2, "a", h, " ")],
             [(3, "b", h + dt.timedelta(hours=1), "Top scorer?")],
             [(1, "a", h, "Who won?"), (4, "c", h + dt.timedelta(minutes=5), None)]]
    lake = Lakehouse(spark, namespace="stream_q", root=str(tmp_path / "wh"))
    _write_parts(spark, folder, "questions", parts, schema)
    stream = sj.table_stream(spark, folder, "questions", None, max_files_per_trigger=1)
    _run(sj.start_question_counts, lake, stream, str(tmp_path / "ckpt"))
    got = sorted(tuple(r) for r in lake.table("question_counts_hourly").collect())
    assert got == [(dt.datetime(2024, 5, 1, 10), 3, 2, 2), (dt.datetime(2024, 5, 1, 11), 1, 1, 0)]


def test_question_counts_keep_earlier_days_when_a_later_day_arrives(spark, tmp_path):
    folder = str(tmp_path / "raw")
    schema = "question_id bigint, session_id string, asked_at timestamp, question string"
    d1, d2 = dt.datetime(2024, 5, 1, 9, 0), dt.datetime(2024, 5, 2, 9, 0)
    # Made-up question log rows: day one, then day two, then a repeat of day one.
    parts = [[(1, "a", d1, "Who won?"), (2, "b", d1, "Top scorer?")],
             [(3, "c", d2, "Best economy?")],
             [(1, "a", d1, "Who won?")]]
    lake = Lakehouse(spark, namespace="stream_q2", root=str(tmp_path / "wh"))
    _write_parts(spark, folder, "questions", parts, schema)
    stream = sj.table_stream(spark, folder, "questions", None, max_files_per_trigger=1)
    _run(sj.start_question_counts, lake, stream, str(tmp_path / "ckpt"))
    got = sorted(tuple(r) for r in lake.table("question_counts_hourly").collect())
    assert got == [(d1, 2, 2, 0), (d2, 1, 1, 0)]
    assert lake.table("questions_seen").count() == 3
