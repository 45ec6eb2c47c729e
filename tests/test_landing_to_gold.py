"""The stream of landed files against a refresh over all of them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease import jobs
from crease.plans import refresh
from crease.schemas import DELIVERY_COLUMNS, MATCH_COLUMNS
from crease.sources.tables import Lakehouse, read_table
from crease.streaming import landing_to_gold
from tests.conftest import normalized
from tests.test_landing import _zip as zip_bytes

LANDING = "path string, modification_time timestamp, length bigint, content binary"


def delivery(match, ball, runs, batter="Asha", team="A"):
    row = {"match_id": match, "inning": 1, "over": 0, "ball": ball, "batter": batter, "bowler": "Bea", "batsman_runs": runs,
           "total_runs": runs, "is_wicket": 0, "batting_team": team, "bowling_team": "B"}
    return ",".join(str(row.get(c, "")) for c in DELIVERY_COLUMNS)


def match(number, winner, kind="Final"):
    row = {"id": number, "season": "2020", "team1": "A", "team2": "B", "winner": winner, "match_type": kind, "venue": "V", "date": "2020-01-01"}
    return ",".join(str(row.get(c, "")) for c in MATCH_COLUMNS)


def csv(columns, *lines):
    return ("\n".join([",".join(columns), *lines]) + "\n")


def files():
    """Made-up exports: corrections, an archive sent again with another time, a
    final that later isn't one, a malformed record and a broken archive."""
    first = csv(DELIVERY_COLUMNS, delivery(1, 1, 4), delivery(1, 2, 6), delivery(2, 1, 1, "Cem"))
    fixed = csv(DELIVERY_COLUMNS, delivery(1, 1, 0), delivery(3, 1, 2), "a,b")
    out = [("/d/1.csv.zip", 5, zip_bytes({"a.csv": first})), ("/d/2.csv.zip", 3, zip_bytes({"b.csv": fixed})),
           ("/d/3.csv.zip", 2, zip_bytes({"c.csv": first})), ("/d/4.csv.zip", 9, b"PK broken"),
           ("/m/1.csv", 1, csv(MATCH_COLUMNS, match(1, "A"), match(2, "B", "League"))), ("/m/2.csv", 4, csv(MATCH_COLUMNS, match(1, "A", "League")))]
    return [(p, dt.datetime(2024, 1, day), len(c), bytearray(c.encode() if isinstance(c, str) else c)) for p, day, c in out]


def stored(lake):
    hidden = {"bucket", "batch_id", "digest"}
    return {name: normalized(lake.table(name).select(*sorted(set(lake.table(name).columns) - hidden)).collect())
            for name in refresh.BRONZE + refresh.SILVER + refresh.GOLD}


@pytest.mark.parametrize("order", [[[0, 1, 2, 3, 4, 5]], [[0, 5], [1, 3], [2], [4]]])
def test_any_order_and_split_gives_the_refreshed_tables(spark, tmp_path, order, monkeypatch):
    landed = files()
    whole = Lakehouse(spark, namespace="whole", root=str(tmp_path / "whole"))
    refresh.refresh_from_landing(whole, spark.createDataFrame(landed, LANDING))
    lake = Lakehouse(spark, namespace=f"streamed{len(order)}", root=str(tmp_path / "streamed"))
    for turn, batch in enumerate(order):
        spark.createDataFrame([landed[k] for k in batch], LANDING).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        source = spark.readStream.schema(LANDING).parquet(str(tmp_path / "in"))

        def start():
            query = landing_to_gold.start_landing_to_gold(lake, source, str(tmp_path / "progress"), buckets=3)
            query.awaitTermination()

        if turn == 2:
            # The process ends between silver and gold, and a new one has an empty catalog.
            with monkeypatch.context() as m:
                m.setattr(Lakehouse, "overwrite", lambda *_: 1 / 0)
                with pytest.raises(Exception, match="division by zero"):
                    start()
            for name in landing_to_gold.TABLES:
                lake.forget(name)
        start()
    assert stored(lake) == stored(whole)
    assert len(lake.table("landing_quarantine").collect()) == 2


def test_a_load_changes_only_what_it_says(spark, tmp_path):
    sf = str(tmp_path)
    day = lambda d: dt.datetime(2016, 1, d)
    rows = [(1, 1, "A", 4, day(1)), (1, 1, "A", 6, day(5)), (1, 2, "A", 1, day(1)), (2, 1, "C", 0, day(5))]
    text = {"batting_team": "X", "bowling_team": "Y", "bowler": "B", "inning": 1, "over": 0}
    schema = {f.name: f.dataType for f in refresh_schema("deliveries")}
    df = spark.createDataFrame(rows, "match_id bigint, ball int, batter string, batsman_runs int, loaded_at timestamp")
    df.select(*((F.col(c) if c in df.columns else F.lit(text.get(c))).cast(t).alias(c) for c, t in schema.items())).write.parquet(f"{sf}/deliveries.parquet")
    spark.createDataFrame([], refresh_schema("matches")).write.parquet(f"{sf}/matches.parquet")
    got = {(r.table_name, r.player, r.measure): (r.old_value, r.new_value) for r in jobs.gold_load_diff(spark, sf, "2016-01-03 00:00:00").collect()}
    assert got == {
        ("batting_stats_gold", "A", "total_runs"): (5, 7), ("batting_stats_gold", "A", "fours"): (1, 0), ("batting_stats_gold", "A", "sixes"): (0, 1),
        ("batting_stats_gold", "A", "strike_rate"): (250, 350), ("batting_stats_gold", "C", "total_runs"): (None, 0),
        ("batting_stats_gold", "C", "balls_faced"): (None, 1), ("batting_stats_gold", "C", "fours"): (None, 0),
        ("batting_stats_gold", "C", "sixes"): (None, 0), ("batting_stats_gold", "C", "strike_rate"): (None, 0),
        ("bowling_stats_gold", "B", "balls_bowled"): (2, 3)}
    assert jobs.gold_load_diff(spark, sf, "2017-01-01 00:00:00").count() == 0


def refresh_schema(name):
    from crease import schemas
    return {"deliveries": schemas.DELIVERIES_SCHEMA, "matches": schemas.MATCHES_SCHEMA}[name]


def test_streamed_statistics_equal_the_refreshed_ones(spark, sf0001, tmp_path):
    got = normalized(jobs.stream_landing_to_gold(spark, sf0001).collect())
    lake = Lakehouse(spark, namespace="refreshed", root=str(tmp_path))
    refresh.refresh_from_landing(lake, read_table(spark, sf0001, "landing_files"))
    from crease.plans import gold
    assert got == normalized(gold.measures({n: lake.table(n) for n in refresh.GOLD}).collect()) and got
