"""Physical plans stay cheap as tables grow: no task sorts all records that it
reads, and prolific players are reduced on the map side, before any shuffle."""

from __future__ import annotations

from crease.plans import analytics, column_profiles, gold, players, refresh, silver
from crease.schemas import DELIVERY_KEY
from crease.sources.tables import Lakehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _first_exchange_input(plan: str) -> str:
    """Everything below the deepest shuffle of the first input branch."""
    lines = plan.splitlines()
    idx = max(i for i, line in enumerate(lines) if "Exchange" in line)
    return "\n".join(lines[idx:])


def _deliveries(spark):
    # Made-up deliveries for the test: one batter holds most rows and some
    # rows repeat exactly.
    rows = [(1, 1, "Owls", "Foxes", o, b, "Asha", "Xan", "Bo", 1, 0, 1, None, 0, None, None, None)
            for o in range(20) for b in range(1, 7)] * 3
    rows += [(2, 1, "Foxes", "Owls", 0, 1, "Cy", "Yul", "Di", 4, 0, 4, None, 0, None, None, None)]
    schema = ("match_id bigint, inning int, batting_team string, bowling_team string, over int, "
              "ball int, batter string, bowler string, non_striker string, batsman_runs int, "
              "extra_runs int, total_runs int, extras_type string, is_wicket int, "
              "player_dismissed string, dismissal_kind string, fielder string")
    from pyspark.sql import functions as F
    return spark.createDataFrame(rows, schema).withColumn("loaded_at", F.current_timestamp())


def test_dedup_limits_each_key_before_the_shuffle(spark):
    # Sorting whole records to limit keys before the shuffle takes memory for all
    # that a task reads, so they are dealt out by match first, and only once.
    plan = _plan(silver.clean_deliveries(_deliveries(spark)))
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(match_id" in plan
    assert "Sort" not in _first_exchange_input(plan)
    assert "WindowGroupLimit" in plan.split("Exchange")[0]


def test_innings_and_quarantine_shuffle_records_once(spark):
    d = _deliveries(spark)
    for df in (analytics.innings_totals(silver.clean_deliveries(d)), silver.quarantine_deliveries(d)):
        assert _plan(df).count("Exchange") == 1


def test_player_aggregates_combine_before_the_shuffle(spark):
    d = silver.clean_deliveries(_deliveries(spark))
    for df in (gold.batting_stats(d), gold.bowling_stats(d), analytics.batter_vs_bowler(d)):
        below = _plan(df).split("Exchange hashpartitioning(", 1)
        assert "partial_sum" in below[1].split("Exchange", 1)[0]
    got = {r.batter: (r.total_runs, r.balls_faced) for r in gold.batting_stats(d).collect()}
    assert got == {"Asha": (120, 120), "Cy": (4, 1)}


def test_preview_shuffles_few_rows_and_shows_different_ones(spark, tmp_path):
    lake = Lakehouse(spark, namespace="previews", root=str(tmp_path / "wh"))
    lake.overwrite(spark.range(3000).selectExpr("id % 3 AS v"), "few")
    lake.overwrite(spark.range(3000).selectExpr("id AS v"), "many")
    shown = refresh.preview(lake, ["few", "many"])
    assert all("MapInArrow" in part for part in _plan(shown).split("FileScan")[:-1])
    rows = [tuple(r) for r in shown.collect()]
    assert len(set(rows)) == len(rows) == 8
    assert {r for t, r in rows if t == "few"} == {'{"v":0}', '{"v":1}', '{"v":2}'}


def test_player_profiles_sum_each_match_where_its_balls_are(spark):
    d = silver.clean_deliveries(_deliveries(spark))
    awards = spark.createDataFrame([("Asha",)], "player_of_match string")
    profiles = players.player_profiles(d, awards)
    assert "hashpartitioning(player#" in _plan(profiles)
    assert _plan(profiles).count("Exchange") == 2
    got = {r.player: (r.matches, r.total_runs, r.awards) for r in profiles.collect()}
    assert got["Asha"] == (1, 120, 1) and got["Cy"] == (1, 4, 0)


def test_merges_deal_records_out_without_holding_them(spark):
    # Spark writes shuffled rows straight to their files up to this many partitions.
    straight = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    dealt = refresh._latest_by_bucket(_deliveries(spark), DELIVERY_KEY, "match_id", refresh.MERGE_BUCKETS)
    assert dealt.rdd.getNumPartitions() <= straight
    assert dealt.count() == 121


def test_column_profiles_read_rows_without_multiplying_them(spark):
    d = _deliveries(spark)
    profile = column_profiles.profile_columns({"balls": d})
    assert "Expand" not in _plan(profile) and "Expand" not in _plan(column_profiles._value_counts(d))
    got = {r.column_name: (r.row_count, r.nulls, r.distinct_values, r.top_values) for r in profile.collect()}
    assert len(got) == len(d.columns)
    assert got["batter"] == (361, 0, 2, ["Asha", "Cy"]) and got["over"] == (361, 0, 20, None) and got["fielder"] == (361, 361, 0, [])


def test_run_values_shuffle_sums_per_player_only(spark):
    d = silver.clean_deliveries(_deliveries(spark))
    ratings = players.run_value_ratings(d)
    plan = _plan(ratings)
    assert plan.count("Exchange hashpartitioning(") == 1 and "Exchange hashpartitioning(role#" in plan
    got = {(r.role, r.player): (r.balls, r.runs_expected, r.runs_achieved) for r in ratings.collect()}
    # The two innings' first balls are worth (120 + 4) / 2 runs, all others what is left of 120.
    assert got["batter", "Asha"] == (120, 62 + sum(range(1, 120)), 120 + sum(range(1, 120)))
    assert got["bowler", "Yul"] == (1, 62, 4)
