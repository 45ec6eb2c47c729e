"""Runs every stream over the files of a folder and ends, as a scheduled job would.

Usage: python -m tests.streams_once FOLDER STATE OUT. STATE holds the warehouse
and the checkpoints, and outlives the process; results go to OUT.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from crease import jobs

STREAMS = [jobs.stream_deliveries_to_silver, jobs.stream_matches_to_silver, jobs.live_innings_scores,
           jobs.stream_question_counts, jobs.stream_answer_questions, jobs.stream_ingest_landing]


def main(folder: str, state: str, out: str) -> None:
    spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.warehouse.dir", f"{state}/warehouse")
             .config("spark.checkpoint.dir", f"{state}/checkpoints").getOrCreate())
    for stream in STREAMS:
        result = stream(spark, folder, f"{state}/progress/{stream.__name__}")
        result.write.parquet(f"{out}/{stream.__name__}")
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
