"""Named tables: partition replacement leaves other partitions alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.plans import refresh
from crease.sources.tables import Lakehouse


def test_replace_partitions_keeps_untouched_partitions(spark, tmp_path):
    lake = Lakehouse(spark, namespace="parts", root=str(tmp_path / "wh"))
    lake.create_partitioned(spark.createDataFrame([("a", 1), ("b", 2)], "v string, p int"), "t", ["p"])
    lake.replace_partitions(spark.createDataFrame([("c", 1)], "v string, p int"), "t")
    lake.replace_partitions(spark.createDataFrame([("c", 1)], "v string, p int"), "t")
    assert sorted(tuple(r) for r in lake.table("t").collect()) == [("b", 2), ("c", 1)]


def test_bucketed_merge_rewrites_only_touched_buckets(spark, tmp_path):
    lake = Lakehouse(spark, namespace="buckets", root=str(tmp_path / "wh"))
    rows = spark.range(0, 2000).selectExpr("id", "CAST(id AS STRING) AS v",
                                          "TIMESTAMP'2024-01-01 00:00:00' AS loaded_at")
    refresh.create_bucketed(lake, rows, "m", "id", buckets=8)
    assert refresh.table_buckets(lake, "m") == 8
    newer = spark.createDataFrame([(5, "five", "2024-02-01 00:00:00"), (5000, "new", "2024-02-01 00:00:00")],
                                  "id bigint, v string, loaded_at string") \
        .selectExpr("id", "v", "CAST(loaded_at AS TIMESTAMP) AS loaded_at")
    got = refresh._merge(lake, newer, "m", ["id"], "id")
    values = {r.id: r.v for r in got.collect()}
    assert len(values) == 2001 and values[5] == "five" and values[5000] == "new" and values[6] == "6"
    assert "bucket" not in got.columns
    # Each row still sits in the bucket its id hashes to under the table's count.
    stored = lake.table("m")
    assert stored.where(stored["bucket"] != refresh.bucket_of("id", 8)).count() == 0
    assert stored.select("bucket").distinct().count() == 8


def test_a_table_that_the_catalog_lost_is_found_in_storage(spark, tmp_path):
    lake = Lakehouse(spark, namespace="found", root=str(tmp_path))
    assert not lake.open("t")
    lake.create_partitioned(spark.createDataFrame([("a", 1), ("b", 2)], "v string, p int"), "t", ["p"], {"parts": "7"})
    lake.forget("t")
    assert lake.open("t") and lake.get_property("t", "parts") == "7"
    lake.replace_partitions(spark.createDataFrame([("c", 2)], "v string, p int"), "t")
    assert sorted(map(tuple, lake.table("t").collect())) == [("a", 1), ("c", 2)]
    lake.overwrite(spark.createDataFrame([("d",)], "v string"), "t")
    lake.forget("t")
    assert not Lakehouse(spark, namespace="found", root=str(tmp_path), resume=False).open("t")
    assert lake.open("t") and [r.v for r in lake.table("t").collect()] == ["d"]


def test_a_process_that_ends_within_a_merge_loses_no_row(spark, tmp_path, monkeypatch):
    """It may end while files are written, or between two partitions."""
    lake = Lakehouse(spark, namespace="crash", root=str(tmp_path))
    lake.create_partitioned(spark.createDataFrame([(f"old{p}", p) for p in range(4)], "v string, p int"), "t", ["p"])
    new = spark.createDataFrame([(f"new{p}", p) for p in range(1, 6)], "v string, p int")

    def rows():
        return sorted(r.v for r in lake.table("t").collect())

    broken = new.withColumn("v", F.when(F.col("p") == 5, F.raise_error(F.lit("lost"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="lost"):
        lake.replace_partitions(broken, "t")
    assert rows() == ["old0", "old1", "old2", "old3"]
    lake.forget("t")                                          # a new process with an empty catalog
    assert rows() == ["old0", "old1", "old2", "old3"]

    point = Lakehouse._point_partitions
    with monkeypatch.context() as m:
        m.setattr(Lakehouse, "_point_partitions", lambda self, name, folders: point(self, name, dict(list(folders.items())[:2])))
        lake.replace_partitions(new, "t")
    assert rows() == ["new1", "new2", "old0", "old3"]
    lake.replace_partitions(new, "t")                         # the batch is replayed
    want = ["new1", "new2", "new3", "new4", "new5", "old0"]
    assert rows() == want
    lake.forget("t")
    assert rows() == want


def test_an_empty_partitioned_table_is_found_again(spark, tmp_path):
    lake = Lakehouse(spark, namespace="empties", root=str(tmp_path))
    lake.create_partitioned(spark.createDataFrame([], "day date, v string"), "t", ["day"])
    lake.forget("t")
    assert lake.table("t").count() == 0
    lake.replace_partitions(spark.sql("SELECT DATE'2024-01-02' AS day, 'a' AS v UNION ALL SELECT null, 'b'"), "t")
    lake.forget("t")
    assert sorted((r.v, str(r.day)) for r in lake.table("t").collect()) == [("a", "2024-01-02"), ("b", "None")]
