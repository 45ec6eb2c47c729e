"""Near-duplicate documents by circulant MinHash.

A document's set holds its distinct runs of five words. One permutation
scatters the runs over a universe of positions; a second one, shifted round
by one position for each coordinate, gives all coordinates of the signature:
the k-th is the smallest value that the runs meet after k shifts. Bands of
coordinates put similar documents into common buckets, and every link is then
confirmed on the full sets.

Documents with equal sets form a class, and only one text of each class is
compared. Classes that buckets connect are compared together: starting from
one text, all that are similar enough join its component and are compared to
the rest in turn. A group of close copies thus takes a few passes, not a
comparison of each pair. Large groups are split into blocks, and each pair of
blocks is a unit of work of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, functions as F, Window

from crease.llm.graph import connected_components
from crease.llm.text import Texts, grouped, map_texts, mix, window_hashes
from crease.session import scratch_path, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 85                 # per cent, unless asked for another
ROWS = 5                        # coordinates of a band
# How often a pair of documents at the threshold may share no band.
MISSED = 1 / 2_000_000
UNIVERSE = 1 << 20
# Members of a group that are compared with each other in one unit of work.
BLOCK_MEMBERS = 1000

_RANDOM = np.random.default_rng(5)
_SCATTER = _RANDOM.permutation(UNIVERSE).astype(np.int32)
_VALUES = _RANDOM.permutation(UNIVERSE).astype(np.int32)


def bands_for(similarity: int) -> int:
    """How many bands find pairs of this similarity (per cent) as safely as MISSED says."""
    return math.ceil(math.log(MISSED) / math.log1p(-(similarity / 100) ** ROWS)) if similarity < 100 else 1


@lru_cache(maxsize=2)
def _shifted(size: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([_VALUES, _VALUES[:size]]), size)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word runs of all texts, one text after the other, and where
    each begins (one more than texts). A text of fewer words has one run."""
    words = texts.word_hashes(fold=True)
    first, runs = texts.windows(words, SHINGLE_WORDS)
    owner = texts.text_of_word()[first]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(texts.n_words == size)
        runs = np.concatenate([runs, window_hashes(words, texts.word_offsets[short], size)])
        owner = np.concatenate([owner, short])
    key = mix(runs + mix(owner.astype(np.uint64)))
    order = np.argsort(key)
    keep = np.zeros(len(key), bool)
    keep[order] = np.diff(key[order], prepend=~key[order[:1]]) != 0
    runs, owner = runs[keep], owner[keep]
    order = np.argsort(owner, kind="stable")
    return runs[order], np.searchsorted(owner[order], np.arange(texts.n + 1))


def signature(runs: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` coordinates of one non-empty set."""
    return _shifted(size)[_SCATTER[runs & np.uint64(UNIVERSE - 1)]].min(axis=0)


def sign(docs: DataFrame, n_bands: int) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_shingles; set_id, a hash of
    its set; text_id, a hash of its text; and the buckets it falls into, one for each band."""
    def measure(batch: pa.RecordBatch) -> dict:
        sizes, set_ids, buckets = [], [], []
        for texts in grouped(batch.column(1)):
            runs, ends = shingle_sets(texts)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(runs))])
            sizes.append(np.diff(ends))
            set_ids.append(mix(total[ends[1:]] - total[ends[:-1]] + np.diff(ends).astype(np.uint64)))
            rows = np.array([signature(runs[a:b], n_bands * ROWS) if b > a else np.zeros(n_bands * ROWS, np.int32) for a, b in zip(ends, ends[1:])])
            bands = rows.reshape(-1, ROWS).astype(np.uint64)
            bands = window_hashes(bands.ravel(), np.arange(len(bands)) * ROWS, ROWS).reshape(-1, n_bands)
            buckets.append(mix(bands + np.arange(n_bands, dtype=np.uint64)))
        flat = np.concatenate(buckets).view(np.int64).ravel()
        return {"doc_id": batch.column(0), "text_id": batch.column(2), "n_shingles": np.concatenate(sizes),
                "set_id": np.concatenate(set_ids).view(np.int64),
                "buckets": pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, n_bands, dtype=np.int32)), pa.array(flat))}

    return map_texts(docs.select("doc_id", "text", F.xxhash64("text").alias("text_id")), measure,
                     "doc_id long, text_id long, n_shingles long, set_id long, buckets array<long>")


def similar(a: int | np.ndarray, b: int | np.ndarray, common: np.ndarray, similarity: int) -> np.ndarray:
    return 100 * common >= similarity * (a + b - common)


def link_sets(runs: np.ndarray, ends: np.ndarray, similarity: int) -> np.ndarray:
    """The component of each set (the index of one of its members)."""
    n = len(ends) - 1
    component = np.arange(n)
    sizes = np.diff(ends)
    codes = np.unique(runs, return_inverse=True)[1]
    marked = np.zeros(len(runs) + 1, bool)
    rest, rest_codes = np.arange(1, n), codes[ends[1]:]
    rest_ends = np.concatenate([[0], np.cumsum(sizes[1:])])
    waiting, of = [0], 0
    while len(rest):
        if not waiting:
            waiting, of = [int(rest[0])], int(rest[0])
            keep = np.ones(len(rest), bool)
            keep[0] = False
        else:
            at = waiting.pop()
            own = codes[ends[at]:ends[at + 1]]
            marked[own] = True
            common = np.add.reduceat(marked[rest_codes].astype(np.int64), rest_ends[:-1])
            marked[own] = False
            keep = ~similar(sizes[at], sizes[rest], common, similarity)
            component[rest[~keep]] = of
            waiting += rest[~keep].tolist()
        if not keep.all():
            rest_codes = rest_codes[np.repeat(keep, sizes[rest])]
            rest = rest[keep]
            rest_ends = np.concatenate([[0], np.cumsum(sizes[rest])])
    return component


def confirm(members: DataFrame, similarity: int) -> DataFrame:
    """Links between similar texts of ``members`` (unit, set_id, text): for
    each set_id ``a`` that resembles others of its unit, one of its component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            units = batch.column(0).to_numpy()
            last = int(np.searchsorted(units, units[-1])) if len(units) else 0
            if last or (held and len(units) and held[-1].column(0)[0].as_py() != units[0]):
                yield from links(held + [batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
        yield from links(held)

    def links(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts) if parts else None
        if not table:
            return
        units, set_ids = table["unit"].to_numpy(), table["set_id"].to_numpy()
        sets = []
        for texts in grouped(table["text"]):
            runs, ends = shingle_sets(texts)
            sets += [runs[a:b] for a, b in zip(ends, ends[1:])]
        bounds = np.flatnonzero(np.diff(units, prepend=units[0] - 1))
        found = []
        for a, b in zip(bounds, np.append(bounds[1:], len(units))):
            if b - a > 1:
                component = link_sets(np.concatenate(sets[a:b]), np.concatenate([[0], np.cumsum([len(s) for s in sets[a:b]])]), similarity)
                found.append(np.stack([set_ids[a:b], set_ids[a:b][component]]))
        if found:
            pairs = np.concatenate(found, axis=1)
            pairs = pairs[:, pairs[0] != pairs[1]]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    ship_package(members.sparkSession)
    return members.repartition("unit").sortWithinPartitions("unit").select("unit", "set_id", "text").mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, text_id, n_shingles, component_id, group_id, kept.

    Documents are linked if their sets have ``similarity`` per cent in common.

    component_id is the smallest id that a document is linked to, directly or
    through others, or its own; ``kept`` marks the documents that bear it.
    Unrelated documents may share an id; group_id tells their groups apart.
    Documents without words or text are linked with nothing. Rows without an
    id link others, take part in components and are kept only if nothing with
    an id is in theirs. Repeated rows are equal documents.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "near-copies")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    sign(docs, bands_for(similarity)).write.parquet(f"{path}/signed")
    signed = spark.read.parquet(f"{path}/signed")

    classes = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "text_id")).alias("one"), F.first("buckets").alias("buckets"))
    classes.write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")

    entries = classes.select(F.explode("buckets").alias("bucket"), "set_id")
    hubs = entries.groupBy("bucket").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("other")).where("hub != other").select("bucket", "hub")
    groups = connected_components(entries.join(hubs, "bucket").select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())

    # A group of several blocks is compared by pairs of blocks.
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    units = (groups.join(blocks, "component").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("blocks < 3 or own != other or blocks = 1")
             .select(F.col("node").alias("set_id"), F.when(F.col("blocks") < 3, F.xxhash64("component")).otherwise(
                 F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))).alias("unit")).distinct())
    chosen = units.join(classes.select("set_id", "one.*"), "set_id")
    texts = docs.withColumn("text_id", F.xxhash64("text")).alias("d").join(
        chosen.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.text_id") == F.col("c.text_id")))
    links = connected_components(confirm(texts.select("unit", "set_id", "text"), similarity))

    joined = classes.select("set_id", "least").join(links.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "least", F.coalesce("component", "set_id").alias("component"))
    named = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(named, "component").select("set_id", "component_id", F.col("component").alias("group_id"))
    return (signed.join(named, "set_id", "left").select(
        "doc_id", "text_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "group_id")
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def drop_near_copies(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` (with doc_id and text) without near copies: of each group of
    linked documents the one with the smallest id stays, with all its columns.
    Of rows with the same id in a group one stays; documents without words all do."""
    kept = near_copies(docs, similarity=similarity).where("kept").groupBy("doc_id", "text_id").agg(F.max("n_shingles").alias("n"), F.max("group_id").alias("group_id")).alias("k")
    rows = docs.withColumn("_text_id", F.xxhash64(F.col("text").cast("string"))).alias("d").join(
        kept, F.col("d.doc_id").cast("long").eqNullSafe(F.col("k.doc_id")) & (F.col("d._text_id") == F.col("k.text_id")))
    alike = Window.partitionBy("d.doc_id", "k.group_id", F.when(F.col("d.doc_id").isNull(), F.col("d._text_id"))).orderBy(F.col("k.n").desc(), "d._text_id")
    return (rows.withColumn("_place", F.row_number().over(alike)).where("_place = 1 or k.n = 0")
            .select(*(F.col(f"d.`{c}`") for c in docs.columns)))
