"""Fitted ratings, match predictions, example questions and stored analytics."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F
from crease.plans import examples, match_model, player_ratings, refresh, stored_analytics
from crease.schemas import MATCHES_SCHEMA
from crease.sources.tables import Lakehouse
from tests.conftest import normalized
from tests.fixtures import deliveries_df, matches_df


def test_ratings_equal_a_dense_solution(spark):
    pick = random.Random(1)
    rows = [(f"p{int(pick.paretovariate(0.6)) % 23}", f"p{int(pick.paretovariate(0.8)) % 17}", pick.choice([0, 0, 1, 4, 6]), pick.choice([1, 2, 3, None]))
            for _ in range(6000)] + [("p1", None, 6, 1), ("lone", "wolf", 6, 1)]
    got = player_ratings.opposition_adjusted_ratings(spark.createDataFrame(rows, "batter string, bowler string, batsman_runs int, ball int"), 20)
    balls = [r[:3] for r in rows if r[3] and r[1]]
    names = sorted({("batter", a) for a, _, _ in balls} | {("bowler", b) for _, b, _ in balls})
    at, mean = {n: k for k, n in enumerate(names)}, np.mean([r for _, _, r in balls])
    m, v, n = 20 * np.eye(len(names)), np.zeros(len(names)), np.zeros(len(names))
    for a, b, r in balls:
        both = [at["batter", a], at["bowler", b]]
        m[np.ix_(both, both)] += 1
        v[both] += r - mean
        n[both] += 1
    want = {name: (n[k], mean + x) for k, (name, x) in enumerate(zip(names, np.linalg.solve(m, v)))}
    rows = {(r.role, r.player): (r.balls, r.rating) for r in got.collect()}
    assert rows.keys() == want.keys()
    assert all(rows[k][0] == want[k][0] and abs(rows[k][1] - want[k][1]) < 1e-7 for k in want)


def test_no_deliveries_give_no_ratings(spark):
    assert player_ratings.opposition_adjusted_ratings(deliveries_df(spark).limit(0)).count() == 0


def test_matches_without_a_past_are_even(spark):
    later = matches_df(spark).withColumn("date", F.lit("2024-01-01").cast("date"))
    assert {r[2] for r in match_model.predict_match_winners(later).collect()} == {0.5}
    # All past matches ended alike, and the team to come is new.
    rows = [(k, "2020", None, "2020-01-01" if k < 5 else "2024-01-01", "League", None, None, "A" if k < 5 else None, "B", "A", "bat", "A") + (None,) * 9 for k in range(7)]
    odd = spark.createDataFrame(rows, MATCHES_SCHEMA).withColumn("date", F.col("date").cast("date"))
    assert all(0 < r[2] < 1 for r in match_model.predict_match_winners(odd).collect())


def test_examples_equal_comparing_all_pairs(spark):
    pick = random.Random(5)
    vocabulary = ["who", "won", "the", "most", "runs?", "in", "2019", "a", "vs", "b", "wickets", "é"]
    # Made-up questions for the test.
    asked = [(k, " ".join(pick.choice(vocabulary) for _ in range(pick.randint(1, 7))).upper()) for k in range(120)] + [(200, None), (201, " "), (5, "twice")]
    asked = list({i: (i, q) for i, q in asked[::-1]}.values())
    ran = [(i, f"SELECT {i}", None if i % 3 else "failed") for i, _ in asked if i % 4]
    got = examples.few_shot_examples(spark.createDataFrame([(i, "s", q) for i, q in asked], "question_id long, session_id string, question string"),
                                     spark.createDataFrame(ran, "question_id long, sql string, error string")).collect()
    sql = {}
    for i, q in sorted(asked, key=lambda x: x[0]):
        sql.setdefault((q or "").strip().lower(), None)
        for j, text, error in ran:
            if i == j and error is None:
                sql[(q or "").strip().lower()] = text
    want = []
    for q in filter(None, sql):
        found = []
        for e in filter(None, sql):
            a, b = set(q.split()), set(e.split())
            if e != q and sql[e] and 2 * len(a & b) >= len(a | b):
                found.append((-len(a & b) / len(a | b), e))
        want += [(q, k + 1, e, -s, sql[e]) for k, (s, e) in enumerate(sorted(found)[:3])]
    assert normalized(got) == normalized(want) and len(want) > 50


def test_analytics_come_from_saved_silver_alone(spark, tmp_path):
    lake = Lakehouse(spark, namespace="stored", root=str(tmp_path))
    refresh.refresh_all(lake, matches_df(spark), deliveries_df(spark))
    for name in refresh.BRONZE:
        lake.forget(name)
    got = {r.table_name: r.row_count for r in stored_analytics.refresh_analytics(lake).collect()}
    assert len(got) == 17 and got["innings_totals"] == 5
    assert normalized(lake.table("toss_impact").collect()) == normalized(stored_analytics.TABLES["toss_impact"](None, lake.table("matches_silver")).collect())
    # Another process finds the saved silver, and reads only the columns it needs.
    lake.forget("deliveries_silver")
    plan = stored_analytics.TABLES["batter_vs_bowler"](lake.table("deliveries_silver"), None)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "loaded_at" not in plan.split("ReadSchema")[1]
