"""Approximate aggregates stay within their error bounds, and merging a
later load into silver gives exactly what cleaning everything at once does."""

from __future__ import annotations

from pyspark.sql import functions as F

from crease import jobs
from crease.plans import analytics, silver
from tests.conftest import normalized


def _silver(spark, folder):
    d = silver.clean_deliveries(spark.read.parquet(f"{folder}/deliveries.parquet"))
    m = silver.clean_matches(spark.read.parquet(f"{folder}/matches.parquet"))
    return d, m


def test_approx_distinct_players_close_to_exact(spark, sf001):
    d, m = _silver(spark, sf001)
    approx = {r.season: (r.batters, r.bowlers) for r in analytics.approx_distinct_players(d, m).collect()}
    exact = {r.season: (r.b, r.w) for r in analytics.with_season(d, m).groupBy("season")
             .agg(F.count_distinct("batter").alias("b"), F.count_distinct("bowler").alias("w")).collect()}
    assert set(approx) == set(exact)
    for season, (b, w) in exact.items():
        ab, aw = approx[season]
        assert abs(ab - b) <= max(1, 0.05 * b) and abs(aw - w) <= max(1, 0.05 * w)


def test_approx_innings_quantiles_within_rank_error(spark, sf001):
    d, m = _silver(spark, sf001)
    got = {r.venue: r for r in analytics.approx_innings_quantiles(m, d).collect()}
    first = (d.where(F.col("inning") == 1).groupBy("match_id").agg(F.sum("total_runs").alias("runs"))
             .join(m.select(F.col("id").alias("match_id"), "venue"), "match_id"))
    totals = {}
    for r in first.collect():
        totals.setdefault(r.venue, []).append(r.runs)
    assert set(got) == set(totals)
    for venue, values in totals.items():
        values.sort()
        n = len(values)
        assert got[venue].innings == n
        for q, v in ((0.5, got[venue].p50), (0.9, got[venue].p90)):
            assert v in values
            # The value's rank range must contain the requested rank, give or take one row.
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 1 <= q * n <= hi + 1, (venue, q, v)


def test_incremental_merges_equal_cleaning_all_at_once(spark, sf0001):
    from crease.plans import refresh
    raw = spark.read.parquet(f"{sf0001}/deliveries.parquet")
    old, new = refresh.split_at(raw, jobs.CUTOFF)
    assert old.count() > 0 and new.count() > 0
    want_d = normalized(silver.clean_deliveries(
        spark.read.parquet(f"{sf0001}/deliveries.parquet")).collect())
    got_d = jobs.incremental_merge_deliveries(spark, sf0001)
    assert normalized(got_d.collect()) == want_d
    want_m = normalized(silver.clean_matches(spark.read.parquet(f"{sf0001}/matches.parquet")).collect())
    got_m = jobs.incremental_merge_matches(spark, sf0001)
    assert normalized(got_m.collect()) == want_m
