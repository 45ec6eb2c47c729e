"""Judging URLs by a list of allowed and blocked hosts and path prefixes.

A listed entry fits its host and all subdomains of it, for every path that
starts with the entry's; the longest entry that fits a URL decides. Each URL
therefore has a few possible keys (suffixes of its host joined to prefixes of
its path). A blocked Bloom filter of the listed keys discards nearly all of
those that aren't listed, and an exact hash join of what is left removes the
filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from crease.llm import bloom
from crease.llm.text import map_texts
from crease.session import ship_package

# Host, path and verdict of each entry.
ENTRIES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

BITS_PER_KEY = 16
# A larger list is filtered less sharply, never wrongly.
MOST_FILTER_BYTES = 32 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next / ? # or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ? # or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def entries(spark: SparkSession, rows: tuple[tuple[str, str, str], ...] = ENTRIES) -> DataFrame:
    return spark.createDataFrame(list(rows), "host string, path string, verdict string")


def build_filter(hashes: DataFrame, count: int) -> np.ndarray:
    """The Bloom filter of a column of 64-bit hashes: an array of blocks.

    Executors set the bits of their keys and Spark joins them by block, so
    the driver receives the finished filter, of MOST_FILTER_BYTES at most.
    """
    blocks = max(1, min(8 * MOST_FILTER_BYTES // bloom.BLOCK_BITS, -(-count * BITS_PER_KEY // bloom.BLOCK_BITS)))
    words = [f"w{k}" for k in range(bloom.WORDS)]

    def measure(batch: pa.RecordBatch) -> dict:
        block, bits = bloom.locate(batch.column(0).to_numpy(zero_copy_only=False), blocks)
        used, place = np.unique(block, return_inverse=True)
        part = np.zeros((len(used), bloom.WORDS), np.uint64)
        bloom.add(part, place, bits)
        return {"block": used} | {w: np.ascontiguousarray(part[:, k]).view(np.int64) for k, w in enumerate(words)}

    parts = map_texts(hashes, measure, ", ".join(f"{c} long" for c in ["block", *words]))
    table = np.zeros((blocks, bloom.WORDS), np.uint64)
    for row in parts.groupBy("block").agg(*(F.bit_or(w).alias(w) for w in words)).toLocalIterator():
        table[row["block"]] = np.array(row[1:], np.int64).view(np.uint64)
    return table


def judge_urls(pages: DataFrame, listed: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    ``rule`` is the longest listed entry that fits (host and path joined),
    ``verdict`` its verdict. Without one, rule is null and the URL is
    allowed, as no list blocks it; that holds for null and malformed URLs.
    Of equal entries with several verdicts, block wins.
    """
    spark = pages.sparkSession
    listed = listed.select(F.concat("host", "path").alias("rule"), F.size(F.split("host", r"\.")).alias("labels"),
                           F.length("path").alias("length"), "verdict")
    keys = listed.groupBy("rule").agg(F.max("verdict").alias("listed_verdict"))
    shapes = listed.agg(F.collect_set("labels").alias("labels"), F.collect_set("length").alias("lengths"), F.count("*").alias("n")).first()
    table = spark.sparkContext.broadcast(build_filter(keys.select(F.xxhash64("rule").alias("h")), shapes["n"]))

    rows = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.filter(F.array(*map(F.lit, shapes["labels"])), lambda n: n <= F.size(labels)),
                        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))
    paths = F.transform(F.filter(F.array(*map(F.lit, shapes["lengths"])), lambda n: n <= F.length("path")),
                        lambda n: F.substring(F.col("path"), F.lit(1), n))
    possible = (rows.select("host", "path").distinct()
                .select("host", "path", F.explode(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))).alias("rule"))
                .withColumn("h", F.xxhash64("rule")))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, bits = bloom.locate(batch.column(3).to_numpy(zero_copy_only=False), len(table.value))
            yield batch.filter(pa.array(bloom.contains(table.value, blocks, bits)))

    ship_package(spark)
    found = (possible.mapInArrow(probe, possible.schema).join(keys, "rule")
             .groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "rule", "listed_verdict")).alias("best"))
             .select("host", "path", "best.rule", F.col("best.listed_verdict").alias("verdict")))
    return (rows.join(found, ["host", "path"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")))
