"""Removing strings that an earlier document holds.

Every string of LENGTH bytes holds an anchor: a place whose next SEED bytes
have the smallest hash around. Equal strings have equal anchors, so only
texts around anchors that several documents hold need to be compared, and
anchors of one hash range are compared in one task.

There, the strings around equal anchors are put in order by merging: starting
from the order of anchors, which mixes the strings of all shards, the
interleaving is refined symbol by symbol, each round a stable partition by
the next symbol away from the anchor, as when Burrows-Wheeler transforms are
merged. The number of rounds that neighbours stay together is their common
prefix, and the two prefixes away from an anchor, to its left and its right,
give the repeated intervals. No suffixes are sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, functions as F

from crease.llm import bloom
from crease.llm.text import Texts, grouped, hash_ranges, mix, range_ids, sums
from crease.session import scratch_path, ship_package

LENGTH = 50
SEED = 24
SIDE = LENGTH - SEED                    # most bytes of a string on either side of its anchor's seed

# Anchor names and bytes around anchors that a task holds before it deals them out.
CHUNK_NAMES, CHUNK_BYTES = 1 << 20, 16 << 20
# Hash ranges, and more of them if the texts exceed so many bytes in each.
RANGES, RANGE_BYTES = 64, 64 << 20
BITS_PER_KEY = 12
# A larger filter lets more anchors through that only one document holds.
MOST_FILTER_BYTES = 64 << 20
_LAST = np.iinfo(np.int64).max          # stands for a missing id: such a document comes last

_WINDOW = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("tag", "<u4"), ("at", "<i4"), ("left", "u1"), ("right", "u1"),
                    ("bytes", "u1", SIDE + LENGTH)])
_MARK = np.dtype([("doc", "<i8"), ("tag", "<u4"), ("at", "<i4"), ("starts", "<u4")])


def _slide(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The best of each value and the ``size`` - 1 after it, as far as there are any."""
    out, width = values.copy(), 1
    while width < size:
        step = min(width, size - width)
        out[:-step] = best(out[:-step], out[step:])
        width += step
    return out


def anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all texts: their places, texts and hashes."""
    if len(texts.data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = texts.rolling_hashes(SEED)
    keys = (hashes >> np.uint64(32)).astype(np.uint32)
    least = _slide(keys, SIDE + 1, np.minimum)[:len(texts.data) - LENGTH + 1]       # of each string
    # A place is an anchor if one of the strings that hold it has its key as the least.
    ahead = np.concatenate([np.zeros(SIDE, np.uint32), least, np.zeros(SIDE, np.uint32)])
    place = np.flatnonzero(keys == _slide(ahead, SIDE + 1, np.maximum)[:len(keys)])
    owner = np.searchsorted(texts.offsets, place, "right") - 1
    inside = place + SEED <= texts.offsets[owner + 1]
    place, owner = place[inside], owner[inside]
    return place, owner, hashes[place]


def _names(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Short names of anchors. Their hashes are small ones, so they are mixed again."""
    return range_ids(mix(hashes), ranges)


def _deal(records: np.ndarray, part: np.ndarray, ranges: int) -> pa.RecordBatch:
    """One row for each part that has records: its number and their packed bytes."""
    order = np.argsort(part, kind="stable")
    cut = np.searchsorted(part[order], np.arange(ranges + 1))
    used = np.flatnonzero(np.diff(cut))
    blobs = [records[order[cut[k]:cut[k + 1]]].tobytes() for k in used]
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array([len(b) for b in blobs], pa.int64()),
                                       pa.array([pa.compress(b, "zstd", asbytes=True) for b in blobs], pa.binary())], ["part", "size", "data"])


def _gather(table: pa.Table, kind: str | np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(pa.decompress(d, n, "zstd", asbytes=True) for n, d in zip(
        table["size"].to_pylist(), table["data"].to_pylist())), kind)


def shared_anchors(docs: DataFrame, ranges: int) -> np.ndarray:
    """A Bloom filter of the anchors that several documents hold."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[np.ndarray] = []
            for texts in grouped(batch.column(0)):
                _, owner, hashes = anchors(texts)
                names = _names(hashes, ranges)
                held.append(names[np.unique(mix(names + mix(owner.astype(np.uint64))), return_index=True)[1]])
                if sum(map(len, held)) > CHUNK_NAMES:
                    yield _named(held)
                    held = []
            if held:
                yield _named(held)

    def _named(held: list[np.ndarray]) -> pa.RecordBatch:
        known, n = np.unique(np.concatenate(held), return_counts=True)
        known = np.repeat(known, np.minimum(n, 2))                      # two tell as much as more
        return _deal(known.astype("<u4"), (known >> np.uint64(32)).astype(np.int64), ranges)

    def shared(asked: pa.Table) -> pa.Table:
        known, n = np.unique(_gather(asked, "<u4"), return_counts=True)
        known = known.astype(np.uint64) | np.uint64(asked["part"][0].as_py() << 32)
        return pa.table({"keys": pa.array([int((n > 1).sum())], pa.int64()), "hashes": pa.array([known[n > 1].tobytes()], pa.binary())})

    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "anchors")
    ship_package(spark)
    (docs.select("text").mapInArrow(ask, "part long, size long, data binary").groupBy("part")
     .applyInArrow(shared, "keys long, hashes binary").write.parquet(path))
    found = spark.read.parquet(path)
    keys = found.agg(F.sum("keys")).first()[0] or 0
    blocks = max(1, min(8 * MOST_FILTER_BYTES // bloom.BLOCK_BITS, -(-keys * BITS_PER_KEY // bloom.BLOCK_BITS)))
    table = np.zeros((blocks, bloom.WORDS), np.uint64)
    for row in found.select("hashes").toLocalIterator():
        bloom.add(table, *bloom.locate(mix(np.frombuffer(row["hashes"], "<u8")), blocks))
    return table


def refine(columns: np.ndarray, order: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the rows of all shards: their order by anchor and then symbol by
    symbol, and how many symbols each shares with the row before it (-1: not
    even the anchor). ``columns`` holds one array for each symbol's place."""
    for column in columns[::-1]:
        order = order[np.argsort(column[order], kind="stable")]
    order = order[np.argsort(anchor[order], kind="stable")]
    together = np.concatenate([[False], anchor[order[1:]] == anchor[order[:-1]]])
    common = np.where(together, 0, -1)
    for column in columns:
        symbols = column[order]
        together[1:] &= symbols[1:] == symbols[:-1]
        common += together
    return order, common


def _classes(order: np.ndarray, common: np.ndarray, length: int) -> np.ndarray:
    """Numbers that two rows share if their first ``length`` symbols are equal."""
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(common < length)
    return out


def _later(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a row with the same key has a smaller document."""
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    out = np.empty(len(key), bool)
    out[order] = doc[order] > np.repeat(np.minimum.reduceat(doc[order], first), np.diff(np.append(first, len(key))))
    return out


def repeated_starts(windows: np.ndarray) -> np.ndarray:
    """For each window, bit k says whether the string that begins k bytes
    before the anchor also stands in a smaller document."""
    anchor = np.unique(windows["anchor"], return_inverse=True)[1]
    starts = np.zeros(len(windows), np.uint32)
    columns = np.ascontiguousarray(windows["bytes"].T)
    left = refine(columns[SIDE - 1::-1], np.arange(len(windows)), anchor)
    right = refine(columns[SIDE + SEED:], np.arange(len(windows)), anchor)
    n = len(windows) + 1

    def mark(rows: np.ndarray, k: int) -> None:
        starts[rows] |= np.uint32(1 << k)

    # Most windows equal one of a smaller document as a whole.
    whole = _classes(*left, SIDE) * n + _classes(*right, SIDE)
    sides = windows["left"].astype(np.int64) * (SIDE + 1) + windows["right"]
    copies = _later(mix(whole.astype(np.uint64) + mix(sides.astype(np.uint64))).view(np.int64) >> 1, windows["doc"])
    rest = np.flatnonzero(~copies)
    rest = rest[(np.bincount(anchor[rest], minlength=n) > 1)[anchor[rest]]]
    for k in range(SIDE + 1):
        fits = (windows["left"] >= k) & (windows["right"] >= SIDE - k)
        mark(np.flatnonzero(copies & fits), k)
        rows = rest[fits[rest]]
        if len(rows):
            mark(rows[_later(_classes(*left, k)[rows] * n + _classes(*right, SIDE - k)[rows], windows["doc"][rows])], k)
    return starts


def find_repeats(docs: DataFrame, ranges: int) -> DataFrame:
    """Marks of repeated strings, dealt by document: part, size, data."""
    table = docs.sparkSession.sparkContext.broadcast(shared_anchors(docs, ranges))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, tag = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            held: list[np.ndarray] = []
            for texts in grouped(batch.column(2)):
                place, owner, hashes = anchors(texts)
                known = bloom.contains(table.value, *bloom.locate(mix(_names(hashes, ranges)), len(table.value)))
                place, owner = place[known], owner[known]
                out = np.zeros(len(place), _WINDOW)
                out["anchor"], out["doc"], out["tag"] = hashes[known], doc[texts.first + owner], tag[texts.first + owner]
                out["at"] = place - texts.offsets[owner]
                out["left"] = np.minimum(SIDE, out["at"])
                out["right"] = np.minimum(SIDE, texts.offsets[owner + 1] - place - SEED)
                padded = np.concatenate([np.zeros(SIDE, np.uint8), texts.data, np.zeros(LENGTH, np.uint8)])
                out["bytes"] = sliding_window_view(padded, SIDE + LENGTH)[place]
                column = np.arange(SIDE + LENGTH)
                for rows in (np.flatnonzero((out["left"] < SIDE) | (out["right"] < SIDE)),):
                    outside = (column < SIDE - out["left"][rows, None].astype(int)) | (column >= SIDE + SEED + out["right"][rows, None].astype(int))
                    out["bytes"][rows] = np.where(outside, 0, out["bytes"][rows])
                held.append(out)
                if sum(map(len, held)) * _WINDOW.itemsize > CHUNK_BYTES:
                    yield _dealt(held)
                    held = []
            if held:
                yield _dealt(held)

    def _dealt(held: list[np.ndarray]) -> pa.RecordBatch:
        windows = np.concatenate(held)
        return _deal(windows, hash_ranges(mix(windows["anchor"]), ranges).astype(np.int64), ranges)

    def compare(asked: pa.Table) -> pa.Table:
        windows = _gather(asked, _WINDOW)
        starts = repeated_starts(windows)
        hit = starts > 0
        marks = np.zeros(int(hit.sum()), _MARK)
        for name in ("doc", "tag", "at"):
            marks[name] = windows[name][hit]
        marks["starts"] = starts[hit]
        return pa.Table.from_batches([_deal(marks, (marks["tag"] % ranges).astype(np.int64), ranges)])

    ship_package(docs.sparkSession)
    schema = "part long, size long, data binary"
    return docs.select("doc", "tag", "text").mapInArrow(cut, schema).groupBy("part").applyInArrow(compare, schema)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", with_rest: bool = True) -> DataFrame:
    """Cut every byte that lies in a string of LENGTH bytes which also stands
    in a document with a smaller id.

    Columns: doc_id, n_bytes, n_removed, n_spans (runs that were cut),
    kept_sha256 and, unless ``with_rest`` is false, kept: the remaining bytes.
    Texts count as UTF-8; a null one is empty. Documents without an id come
    after all others. Rows with the same id are one document's and don't cut
    each other.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(int(_LAST))).alias("doc"),
                       F.xxhash64("doc_id", "text").bitwiseAND(0xFFFFFFFF).alias("tag"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(RANGES, -(-size // RANGE_BYTES))

    def cut(rows: pa.Table, marks: pa.Table) -> pa.Table:
        found = _gather(marks, _MARK)
        name = mix(found["doc"].astype(np.uint64) + mix(found["tag"].astype(np.uint64)))
        order = np.argsort(name)
        found, name = found[order], name[order]
        own = mix(rows["doc"].to_numpy().astype(np.uint64) + mix(rows["tag"].to_numpy().astype(np.uint64)))
        low, high = np.searchsorted(name, own), np.searchsorted(name, own, "right")
        parts = []
        for texts in grouped(rows["text"]):
            some = slice(texts.first, texts.first + texts.n)
            n = high[some] - low[some]
            row = np.repeat(np.arange(texts.n), n)
            mark = found[np.repeat(low[some] - np.cumsum(n) + n, n) + np.arange(len(row))]
            gone = _covered(texts, row, mark)
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            opened = texts.offsets[:-1][texts.offsets[:-1] < len(gone)]
            first[opened] = gone[opened]
            size, removed = np.diff(texts.offsets), sums(gone, texts.offsets)
            rest, ends = texts.data[~gone].tobytes(), np.concatenate([[0], np.cumsum(size - removed)])
            kept = [rest[a:b] for a, b in zip(ends, ends[1:])]
            part = {"doc_id": rows["doc_id"][some], "n_bytes": size, "n_removed": removed, "n_spans": sums(first, texts.offsets),
                    "kept_sha256": pa.array([sha256(k).hexdigest() for k in kept], pa.string())}
            parts.append(pa.table(part | ({"kept": pa.array(kept, pa.binary())} if with_rest else {})))
        return pa.concat_tables(parts) if parts else out_schema.empty_table()

    out_schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")] + [("kept_sha256", pa.string())]
                           + [("kept", pa.binary())] * with_rest)
    marks = find_repeats(docs, ranges)
    return (docs.withColumn("part", F.col("tag") % ranges).groupBy("part").cogroup(marks.groupBy("part"))
            .applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_rest))


def _covered(texts: Texts, row: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Which bytes lie in one of the marked strings; ``row`` has each mark's text."""
    begins = np.zeros(len(texts.data), np.int32)
    for k in range(SIDE + 1):
        hit = (mark["starts"] >> np.uint32(k)) & 1 == 1
        begins[texts.offsets[row[hit]] + mark["at"][hit] - k] = 1
    total = np.cumsum(begins, dtype=np.int32)
    total[LENGTH:] -= total[:-LENGTH].copy()
    return total > 0
