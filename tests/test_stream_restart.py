"""Streams go on where an earlier process stopped."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

from crease import jobs
from crease.sources.tables import read_table
from tests.conftest import normalized
from tests.streams_once import STREAMS

TABLES = {"deliveries": "match_id", "matches": "id", "questions": "question_id", "completions": "question_id",
          "landing_files": "path"}


def test_two_processes_give_what_one_run_gives(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw, state = str(tmp_path / "raw"), str(tmp_path / "state")
    for turn in (0, 1):
        for name, key in TABLES.items():
            rows = read_table(spark, source, name)
            (rows.where(F.pmod(F.xxhash64(key), F.lit(2)) == turn).coalesce(1)
             .write.mode("append").parquet(f"{raw}/{name}.parquet"))
        subprocess.run([sys.executable, "-m", "tests.streams_once", raw, state, str(tmp_path / f"out{turn}")],
                       check=True, timeout=600)
    for stream in STREAMS:
        got = spark.read.parquet(str(tmp_path / "out1" / stream.__name__))
        # An answer holds what the tables gave when its question came.
        columns = ["question_id", "sql"] if stream is jobs.stream_answer_questions else got.columns
        want = stream(spark, raw).select(*columns)
        assert normalized(got.select(*columns).collect()) == normalized(want.collect()), stream.__name__
        assert got.count() > spark.read.parquet(str(tmp_path / "out0" / stream.__name__)).count(), stream.__name__
    silver = spark.read.parquet(str(tmp_path / "out1" / "stream_matches_to_silver"))
    assert silver.count() == jobs.clean_matches(spark, source).count()
