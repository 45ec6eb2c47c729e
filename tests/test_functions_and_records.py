"""Dismissal spellings and JSON record packing, on rows built here."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from crease.functions.cricket import canonical_dismissal, standard_dismissal
from crease.operators.records import pack_records

SPELLINGS = [
    ("caught", "caught", "caught"),
    ("Run Out", "run out", "run out"),
    ("run out ", "run out", "run out"),
    ("LBW", "lbw", "lbw"),
    ("caught&bowled", "caught and bowled", "caught and bowled"),
    ("caught  &  bowled", "caught and bowled", "caught and bowled"),
    (" bowled ", "bowled", "bowled"),
    ("NA", "unknown", None),
    (None, "unknown", None),
    ("handled the ball", "handled the ball", None),
]


def test_dismissal_spellings(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in SPELLINGS], "dismissal_kind string")
    got = df.select(standard_dismissal("dismissal_kind"), canonical_dismissal("dismissal_kind")).collect()
    assert [tuple(r) for r in got] == [(std, canon) for _, std, canon in SPELLINGS]


def test_pack_records_hot_group(spark):
    # One group holds nearly all rows; a null group and an empty-string group are kept apart.
    rows = [("hot", i, f"p{i}") for i in range(5000)] + [(None, 1, "n"), ("", 2, "e")]
    df = spark.createDataFrame(rows, "g string, score int, name string")
    out = {r.g: r for r in pack_records(df, ["g"], [F.col("score").desc(), F.col("name")], 3,
                                        ["name", "score"]).collect()}
    assert out["hot"].n_rows == 5000
    assert json.loads(out["hot"].records) == [{"name": "p4999", "score": 4999},
                                              {"name": "p4998", "score": 4998},
                                              {"name": "p4997", "score": 4997}]
    assert json.loads(out[None].records) == [{"name": "n", "score": 1}] and out[None].n_rows == 1
    assert json.loads(out[""].records) == [{"name": "e", "score": 2}]
