"""Scoring texts with an n-gram language model held in a Bloom filter.

The corpus is cut into chunks of a few megabytes. A chunk keeps its texts as
sequences of codes into its own list of distinct words. Counts of words and
word pairs are added up by hash range: a chunk contributes each distinct item
once, so frequent words cost no more than rare ones.

The model is a log-frequency Bloom filter: an item counted c times is added
once for every level up to log(c), so that repeated probes, one level after
the other until one fails, give its quantised count back. It is stored, with a
slice for each hash range that is as large as its items need, and scores any
texts later, without counting again. Texts send their words and pairs to the
slices and get levels back, so no task holds more than a slice, however much
the model has learned. Every token's probability mixes the share of its pair
with that of its word alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from crease.llm import bloom
from crease.llm.text import grouped, hash_ranges, mix, range_ids
from crease.session import scratch_path, ship_package

CHUNK_BYTES = 4 << 20
# Hash ranges in which items are counted; more if one could get over RANGE_ITEMS from all chunks.
RANGES = 64
RANGE_ITEMS = 8_000_000

BITS_PER_KEY = 12
PROBED_TOGETHER = 1 << 16
LEVEL_BASE = 1.5
LEVELS = 100
# How much of a token's probability its pair with the word before decides.
PAIR_WEIGHT = 0.3

_END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0x14057B7EF767814F)
_LEVEL_STEPS = np.arange(LEVELS, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)


def _level_values() -> np.ndarray:
    """The count that stands for each level: the middle of those that reach it and not the next."""
    low = np.ceil(LEVEL_BASE ** np.arange(LEVELS) - 1e-9)
    return np.concatenate([[0.0], np.sqrt(low[:-1] * np.maximum(low[1:] - 1, low[:-1]))])


_VALUES = _level_values()


def levels(counts: np.ndarray) -> np.ndarray:
    """The level of each count; 0 for none."""
    return np.where(counts > 0, 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(LEVEL_BASE) + 1e-9), 0).astype(np.uint8)


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept from training; one without an id isn't."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def _packed(codes: np.ndarray) -> bytes:
    """Codes compressed byte place by byte place; the high ones are mostly zero."""
    return pa.compress(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(value: pa.Scalar, n: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(value.as_buffer(), 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(places.T).view("<u4").ravel()


def chunked(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, held_out) as chunks: the packed codes of all tokens in
    order, the distinct word hashes they index (sorted) and how often each
    occurs in training texts. A text's last token marks its end."""
    fields = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                        ("sizes", pa.list_(pa.int64())), ("codes", pa.binary()), ("words", pa.binary()), ("counts", pa.binary())])

    def chunk_row(chunk: int, doc_ids: pa.Array, out: np.ndarray, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        sizes = np.concatenate([n for n, _ in held])
        codes, words = pd.factorize(np.concatenate([t for _, t in held]))
        order = np.argsort(words)
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        codes = place[codes]
        counts = np.bincount(codes[np.repeat(~out, sizes)], minlength=len(words))
        return pa.RecordBatch.from_pylist([{
            "chunk": chunk, "doc_ids": doc_ids.to_pylist(), "held_out": out.tolist(), "sizes": sizes.tolist(), "codes": _packed(codes),
            "words": words[order].astype("<u8").tobytes(), "counts": counts.astype("<u4").tobytes()}], fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            out, first, size, held = batch.column(2).to_numpy(zero_copy_only=False), 0, 0, []
            for texts in grouped(batch.column(1)):
                sizes = texts.n_words + 1
                tokens = np.full(sizes.sum(), _END)
                tokens[np.arange(len(texts.word_start)) + texts.text_of_word()] = texts.word_hashes(fold=True)
                held.append((sizes, tokens))
                size, last = size + len(texts.data), texts.first + texts.n
                if size >= CHUNK_BYTES or last == batch.num_rows:
                    yield chunk_row(chunk, batch.column(0)[first:last], out[first:last], held)
                    chunk, first, size, held = chunk + 1, last, 0, []

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), "held_out").mapInArrow(
        run, "chunk long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, codes binary, words binary, counts binary")


def _pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it; a text's first follows an end."""
    return mix(np.concatenate([[_END], tokens[:-1]]) * _PAIR + tokens)


def _array(value: pa.Scalar, kind: str) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def count_words(chunks: DataFrame, ranges: int) -> DataFrame:
    """How often training texts hold each word of each chunk, exactly.

    Every row has ``counts`` for a chunk's words in one range, in order.
    ``distinct``, the words of the range that training texts hold, stands in
    one row of each range.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                words, counts = _array(batch.column(1)[k], "<u8"), _array(batch.column(2)[k], "<u4")
                parts, first = np.unique(hash_ranges(words, ranges), return_index=True)
                cut = [*first, len(words)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(parts.astype(np.int64)), pa.array(np.full(len(parts), batch.column(0)[k].as_py())),
                    pa.array([words[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary()),
                    pa.array([counts[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())], ["part", "chunk", "words", "counts"])

    def answer(asked: pa.Table) -> pa.Table:
        held = [np.frombuffer(w, "<u8") for w in asked["words"].to_pylist()]
        total, place = _added_up(np.concatenate(held), np.concatenate([np.frombuffer(c, "<u4") for c in asked["counts"].to_pylist()]))[1:]
        ends = np.cumsum([0] + [len(w) for w in held])
        return pa.table({
            "part": asked["part"], "chunk": asked["chunk"],
            "counts": pa.array([total[place[a:b]].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
            "distinct": pa.array([int((total > 0).sum())] + [None] * (len(held) - 1), pa.int64())})

    asked = chunks.select("chunk", "words", "counts").mapInArrow(ask, "part long, chunk long, words binary, counts binary")
    return asked.groupBy("part").applyInArrow(answer, "part long, chunk long, counts binary, distinct long")


def _added_up(items: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct items, their total counts, and the place of each item among them."""
    known, place = np.unique(items, return_inverse=True)
    return known, np.bincount(place, counts, len(known)).astype("<u8"), place


def _model_items(words: np.ndarray, codes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words and pairs of a chunk by range, and where each of
    ``words`` and each token's pair stands among them. Words have odd ids."""
    ids = range_ids(np.concatenate([words, _pair_hashes(words[codes])]), ranges) & ~np.uint64(1)
    ids[:len(words)] |= np.uint64(1)
    ids, place = np.unique(ids, return_inverse=True)
    return ids, place[:len(words)], place[len(words):]


def _sent(chunk: int, ids: np.ndarray, *counts: np.ndarray) -> pa.RecordBatch:
    """A row for each range that sorted ``ids`` fall in; the range says their upper half, steps between them the rest."""
    parts, first = np.unique(ids >> np.uint64(32), return_index=True)
    cut, ids = [*first, len(ids)], ids & np.uint64(0xFFFFFFFF)
    return pa.RecordBatch.from_arrays([
        pa.array(parts.astype(np.int64)), pa.array(np.full(len(parts), chunk)), pa.array(np.diff(cut).astype(np.int64)),
        pa.array([_packed(np.diff(ids[a:b], prepend=np.uint64(0))) for a, b in zip(cut, cut[1:])], pa.binary()),
        *(pa.array([_packed(c[a:b]) for a, b in zip(cut, cut[1:])], pa.binary()) for c in counts)],
        ["part", "chunk", "n", "ids", "counts"][:4 + len(counts)])


def _received(ids: pa.Scalar, n: int) -> np.ndarray:
    return np.cumsum(_unpacked(ids, n), dtype=np.uint64)


class CountFilter:
    """Quantised counts of items in a blocked Bloom filter, a slice for each range."""

    def __init__(self, ranges: int, blocks: int):
        self.blocks = blocks                                   # of a range
        self.table = np.zeros((ranges * blocks, bloom.WORDS), np.uint64)

    @staticmethod
    def fill(ids: np.ndarray, level: np.ndarray, blocks: int) -> np.ndarray:
        part = np.zeros((blocks, bloom.WORDS), np.uint64)
        for k in range(1, int(level.max(initial=0)) + 1):
            ids, level = ids[level >= k], level[level >= k]
            bloom.add(part, *bloom.locate(mix(ids + _LEVEL_STEPS[k]), blocks))
        return part

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """The count of each item, by probing level after level until one is missing."""
        if len(ids) > PROBED_TOGETHER:
            return np.concatenate([self.counts(ids[k:k + PROBED_TOGETHER]) for k in range(0, len(ids), PROBED_TOGETHER)])
        level, alive = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for k in range(1, LEVELS):
            block, bits = bloom.locate(mix(ids[alive] + _LEVEL_STEPS[k]), self.blocks)
            alive = alive[bloom.contains(self.table, block + (ids[alive] >> np.uint64(32)).astype(np.int64) * self.blocks, bits)]
            if not len(alive):
                break
            level[alive] = k
        return _VALUES[level]


class Model(NamedTuple):
    """A stored model: its filter slices by range, and how much it has learned from."""

    slices: DataFrame
    ranges: int
    tokens: int
    words: int


def open_model(spark: SparkSession, path: str) -> Model:
    """The model that ``train`` has stored at ``path``."""
    slices = spark.read.parquet(path)
    ranges, tokens, words = slices.agg(F.max("ranges"), F.max("tokens"), F.sum("words")).first()
    return Model(slices.select("part", "filter"), ranges or RANGES, tokens or 0, words or 0)


def _stored_chunks(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """``docs`` as stored chunks, and how many tokens all and the training texts have."""
    path = scratch_path(docs.sparkSession, "scoring-chunks")
    chunked(docs).write.parquet(path)
    chunks = docs.sparkSession.read.parquet(path)
    sizes = chunks.select(F.explode(F.arrays_zip("held_out", "sizes")).alias("d")).agg(
        F.sum("d.sizes"), F.sum(F.when(~F.col("d.held_out"), F.col("d.sizes")))).first()
    return chunks, sizes[0] or 0, sizes[1] or 0


def _ranges(tokens: int) -> int:
    return max(RANGES, -(-tokens // RANGE_ITEMS))


def _learn(chunks: DataFrame, tokens: int, path: str) -> Model:
    """Count the words and pairs of training texts, and store the filter that holds the counts."""
    ranges, bits_per_key = _ranges(tokens), BITS_PER_KEY

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                out = np.repeat(np.array(batch.column(3)[k].as_py()), batch.column(4)[k].values.to_numpy())
                words, codes = _array(batch.column(2)[k], "<u8"), _unpacked(batch.column(1)[k], len(out))
                ids, word, pair = _model_items(words, codes, ranges)
                counts = np.bincount(np.concatenate([word[codes[~out]], pair[~out]]), minlength=len(ids))
                if counts.any():
                    yield _sent(batch.column(0)[k].as_py(), ids[counts > 0], counts[counts > 0])

    def fill(sent: pa.Table) -> pa.Table:
        sizes = sent["n"].to_pylist()
        ids, counts, _ = _added_up(np.concatenate([_received(i, n) for i, n in zip(sent["ids"], sizes)]),
                                   np.concatenate([_unpacked(c, n) for c, n in zip(sent["counts"], sizes)]))
        level = levels(counts)
        blocks = max(1, -(-int(level.sum(dtype=np.int64)) * bits_per_key // bloom.BLOCK_BITS))
        return pa.table({"part": sent["part"][:1], "filter": pa.array([CountFilter.fill(ids, level, blocks).tobytes()], pa.binary()),
                         "words": pa.array([int((ids & np.uint64(1)).sum())], pa.int64())})

    sent = chunks.select("chunk", "codes", "words", "held_out", "sizes").mapInArrow(send, "part long, chunk long, n long, ids binary, counts binary")
    (sent.groupBy("part").applyInArrow(fill, "part long, filter binary, words long")
         .withColumns({"ranges": F.lit(ranges), "tokens": F.lit(tokens).cast("long")}).write.parquet(path))
    return open_model(chunks.sparkSession, path)


def _probe(chunks: DataFrame, tokens: int, model: Model) -> DataFrame:
    """The levels that the model gives for each chunk's words and pairs in one range, in order.

    Where the texts are many times those that the model has learned from, each
    slice is copied, so that no copy answers for more than RANGE_ITEMS.
    """
    ranges, copies = model.ranges, -(-max(tokens, 1) // (model.ranges * RANGE_ITEMS))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                words, codes = _array(batch.column(2)[k], "<u8"), _unpacked(batch.column(1)[k], sum(batch.column(3)[k].as_py()))
                yield _sent(batch.column(0)[k].as_py(), _model_items(words, codes, ranges)[0])

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        part = CountFilter(1, 1)
        if held.num_rows:
            part.table = np.frombuffer(held["filter"][0].as_buffer(), np.uint64).reshape(-1, bloom.WORDS)
            part.blocks = len(part.table)
        found = [levels(part.counts(_received(i, n))).tobytes() for i, n in zip(asked["ids"], asked["n"].to_pylist())]
        return pa.table({"part": asked["part"], "chunk": asked["chunk"], "levels": pa.array(found, pa.binary())})

    asked = chunks.select("chunk", "codes", "words", "sizes").mapInArrow(ask, "part long, chunk long, n long, ids binary")
    asked = asked.withColumn("copy", F.pmod(F.xxhash64("chunk"), F.lit(copies)))
    slices = model.slices.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
    return asked.groupBy("part", "copy").cogroup(slices.groupBy("part", "copy")).applyInArrow(answer, "part long, chunk long, levels binary")


def _in_order(answers: DataFrame, column: str) -> DataFrame:
    """A chunk's answers from all ranges, in order of the ranges."""
    return answers.groupBy("chunk").agg(F.transform(F.sort_array(F.collect_list(F.struct("part", column))), lambda a: a[column]).alias(column))


def _score_chunks(chunks: DataFrame, tokens: int, model: Model, pair_weight: float) -> DataFrame:
    """doc_id, held_out, n_tokens and score of all texts; n_known and
    base_score too if chunks have ``counts`` and ``total``."""
    ranges, model_total = model.ranges, model.tokens + model.words + 1
    path = scratch_path(chunks.sparkSession, "scoring-levels")
    _probe(chunks, tokens, model).write.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                doc_ids, held, sizes, codes, words, found, counts, total = (batch.column(c)[k] for c in range(8))
                sizes, words = sizes.values.to_numpy(), _array(words, "<u8")
                codes, first = _unpacked(codes, sizes.sum()), np.cumsum(sizes) - sizes
                _, word, pair = _model_items(words, codes, ranges)
                guessed = _VALUES[np.frombuffer(b"".join(found.as_py()), "u1")]
                alone, pairs = guessed[word], guessed[pair]
                before = np.concatenate([alone[np.searchsorted(words, _END)][None], alone[codes[:-1]]])
                weight = np.where(before > 0, pair_weight, 0.0)
                chance = weight * np.minimum(1.0, pairs / np.maximum(before, 1)) + (1 - weight) * (alone[codes] + 1) / model_total
                known = np.frombuffer(b"".join(counts.as_py() or [bytes(8 * len(words))]), "<u8")
                yield pa.RecordBatch.from_arrays([
                    doc_ids.values, held.values, pa.array(sizes), pa.array(np.add.reduceat((known > 0)[codes].astype(np.int64), first)),
                    pa.array(np.add.reduceat(np.log10((known + 1.0) / total.as_py())[codes], first)),
                    pa.array(np.add.reduceat(np.log10(chance), first))], ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return (chunks.join(_in_order(chunks.sparkSession.read.parquet(path), "levels"), "chunk")
            .select("doc_ids", "held_out", "sizes", "codes", "words", "levels", "counts", "total")
            .mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"))


def train(docs: DataFrame, path: str) -> Model:
    """Learn from the texts of ``docs`` (doc_id, text) and store the model at ``path``, a new folder."""
    chunks, tokens, _ = _stored_chunks(docs.withColumn("held_out", F.lit(False)))
    return _learn(chunks, tokens, path)


def score_texts(docs: DataFrame, model: Model, pair_weight: float = PAIR_WEIGHT) -> DataFrame:
    """doc_id, n_tokens (words and the end) and score (log10 probability by a
    stored model) of ``docs`` (doc_id, text), which it need not have seen. A
    null text counts as an empty one: just an end."""
    chunks, tokens, _ = _stored_chunks(docs.withColumn("held_out", F.lit(True)))
    chunks = chunks.drop("counts").withColumns({"counts": F.lit(None).cast("array<binary>"), "total": F.lit(1).cast("long")})
    return _score_chunks(chunks, tokens, model, pair_weight).select("doc_id", "n_tokens", "score")


def score(docs: DataFrame, pair_weight: float = PAIR_WEIGHT) -> DataFrame:
    """Learn from the documents of ``docs`` (doc_id, text, held_out) that
    aren't held out, and score all of them.

    Columns: doc_id, held_out, n_tokens (words and the end), n_known (tokens
    that training texts hold), train_tokens (all tokens of those),
    base_score (log10 probability by add-one word counts) and score (by the
    model). A null text counts as an empty one: just an end.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "scoring")
    chunks, tokens, trained = _stored_chunks(docs)
    count_words(chunks, _ranges(tokens)).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    total = trained + (words.agg(F.sum("distinct")).first()[0] or 0) + 1
    model = _learn(chunks, trained, f"{path}/model")
    counted = chunks.drop("counts").join(_in_order(words, "counts"), "chunk").withColumn("total", F.lit(total).cast("long"))
    return _score_chunks(counted, tokens, model, pair_weight).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"), "base_score", "score")
