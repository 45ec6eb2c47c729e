"""Token ids of texts, stored as entropy-coded binary blocks.

Texts are encoded with a tokenizer file of the ``tokenizers`` library. The
ids are written with a static range asymmetric numeral system (rANS): one
frequency table, counted over the whole corpus, is shared by all blocks, and
each block codes its ids in interleaved lanes. A block holds whole documents,
their ids and lengths, and every so many ids a checkpoint: the state of all
lanes, the place in the stream and a checksum. Blocks, and the segments
between checkpoints, decode on their own, so readers work in parallel and
notice damage.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from crease.llm.text import Texts, grouped, map_texts, string_bytes
from crease.session import ship_package

LANES = 512
SEGMENT = LANES * 512            # ids between checkpoints
BLOCK = 1 << 20                  # a block is closed once it holds so many ids
SCALE_BITS = 20
_SCALE = np.uint64(SCALE_BITS)
_LOW = np.uint64(1 << 32)
_WORD = np.uint64(32)
_MAGIC = b"RANS1\0\0\0"

# Pieces whose ids a Python worker remembers; it starts afresh beyond that.
REMEMBERED_PIECES = 1_000_000

_BETWEEN = "|"
_PLAIN = np.isin(np.arange(256), list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
_SYMBOL = ~_PLAIN & (np.arange(256) > 32) & (np.arange(256) < 127)


class WordEncoder:
    """Encodes texts piece by piece, remembering the ids of pieces seen before.

    White space separates what the tokenizer looks at, and so does the step
    from a letter or digit to the symbols that end a word. The ids of a text
    are thus those of its pieces in a row. The constructor checks that on a
    sample and refuses other tokenizers.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.between = self._ids(_BETWEEN)
        probe = ["A", "b", ",", "c's", "D", ".", "e", "f", "...", "9", "%)", "|", "g|h"]
        if len(self.between) != 1 or self._ids("A b, c's\n D. e  f...\t9%) | g|h").tolist() != np.concatenate(self._encode(probe)).tolist():
            raise ValueError("this tokenizer's ids depend on white space")
        self.forget()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _encode(self, pieces: list[str]) -> list[np.ndarray]:
        """The ids of each piece. They are encoded as one text, with a mark
        between them; those that hold the mark are encoded by themselves."""
        joined = self._ids(f" {_BETWEEN} ".join(p for p in pieces if _BETWEEN not in p))
        found = iter(np.split(joined, np.flatnonzero(joined == self.between[0])))
        first, out = True, []
        for piece in pieces:
            if _BETWEEN in piece:
                out.append(self._ids(piece))
            else:
                out.append(next(found)[0 if first else 1:])
                first = False
        return out

    def forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, column: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each group of texts: all their ids, each text's followed by
        ``end_id``, and how many each text has."""
        for texts in grouped(column):
            if len(self.slots) > REMEMBERED_PIECES:
                self.forget()
            raw = texts.data.tobytes()
            # A special token's name is case-sensitive and must stay in one piece.
            plain = b"<|" not in raw
            start, end, offsets = _pieces(texts) if plain else (texts.word_start, texts.word_end, texts.word_offsets)
            codes, hashes = pd.factorize(texts.span_hashes(start, end, fold=plain))
            slots = np.fromiter((self.slots.get(h, -1) for h in hashes.tolist()), np.int64, len(hashes))
            new = np.flatnonzero(slots < 0)
            if len(new):
                at = np.zeros(len(hashes), np.int64)
                at[codes[::-1]] = np.arange(len(codes))[::-1]
                found = self._encode([raw[a:b].decode() for a, b in zip(start[at[new]].tolist(), end[at[new]].tolist())])
                slots[new] = len(self.ends) - 1 + np.arange(len(new))
                self.slots.update(zip(hashes[new].tolist(), slots[new].tolist()))
                self.ids = np.concatenate([self.ids, *found])
                self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found])])
            slot = slots[codes]
            size = self.ends[slot + 1] - self.ends[slot]
            before = np.concatenate([[0], np.cumsum(size)])
            per_text = before[offsets[1:]] - before[offsets[:-1]]
            ids = np.full(before[-1] + texts.n, end_id, np.int32)
            owner = np.repeat(np.arange(texts.n), per_text)
            source = np.arange(before[-1]) + np.repeat(self.ends[slot] - before[:-1], size)
            ids[np.arange(before[-1]) + owner] = self.ids[source]
            yield ids, per_text + 1


def _pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces of all words begin and end, and the pieces before each
    text's end. ASCII symbols after a word's last letter or digit are a piece."""
    start, end = texts.word_start, texts.word_end
    cut = end.copy()
    trailing = np.arange(len(cut))
    while len(trailing):
        trailing = trailing[_SYMBOL[texts.data[cut[trailing] - 1]]]
        cut[trailing] -= 1
        trailing = trailing[cut[trailing] > start[trailing]]
    split = np.flatnonzero((cut > start) & (cut < end) & _PLAIN[texts.data[cut - 1]])
    before = np.concatenate([[0], np.cumsum(np.bincount(split, minlength=len(cut)) + 1)])
    return np.insert(start, split + 1, cut[split]), np.insert(end, split, cut[split]), before[texts.word_offsets]


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def id_width(tokenizer_file: str, end_id: int) -> int:
    """The bytes that hold any id of a tokenizer, and ``end_id``: 2 or 4."""
    from tokenizers import Tokenizer
    highest = max(Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True).values(), default=0)
    return 2 if max(highest, end_id) < 1 << 16 else 4


def encode_texts(docs: DataFrame, tokenizer_file: str, end_id: int, order: Column | None = None,
                 width: int = 4) -> DataFrame:
    """The token ids of every whole text of ``docs`` (doc_id, text): doc_id,
    place (``order`` as a string, by which documents are to be stored; null
    without one) and ids, little-endian integers of ``width`` bytes ending in
    ``end_id``. A null text counts as an empty one."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def measure(batch: pa.RecordBatch) -> dict:
        parts = list(_encoder(definition.value).encode(batch.column(1), end_id))
        sizes = np.concatenate([n for _, n in parts])
        return {"doc_id": batch.column(0), "place": batch.column(2), "ids": _binary(np.concatenate([i for i, _ in parts]).astype(f"<u{width}"), sizes)}

    place = (F.lit(None) if order is None else order).cast("string").alias("place")
    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), place),
                     measure, "doc_id long, place string, ids binary")


def _binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary array that holds ``sizes`` values of ``values`` each."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]) * values.itemsize
    wide = offsets[-1] >= 1 << 31
    return pa.Array.from_buffers(pa.large_binary() if wide else pa.binary(), len(sizes), [
        None, pa.py_buffer(offsets.astype(np.int64 if wide else np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


class Codec:
    """rANS over one table: how often, of 2 ** SCALE_BITS times, each id occurs."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        ids, counts = ids[order].astype(np.int64), counts[order].astype(np.float64)
        total = 1 << SCALE_BITS
        if len(ids) > total // 2:
            raise ValueError("too many distinct ids for the table")
        spare = total - len(ids)
        share = np.floor(np.cumsum(counts) / max(counts.sum(), 1) * spare).astype(np.int64)
        freq = np.diff(share, prepend=0) + 1
        if len(freq):
            freq[np.argmax(freq)] += total - freq.sum()
        self.freq = np.zeros(int(ids.max(initial=-1)) + 1, np.uint64)
        self.freq[ids] = freq
        self.start = np.cumsum(self.freq) - self.freq
        self.id_at = np.repeat(ids, freq)

    def encode(self, ids: np.ndarray) -> bytes:
        """One segment after another; the first checkpoints stand before the streams."""
        heads, streams, at = [], [], 0
        for k in range(0, len(ids), SEGMENT):
            part = ids[k:k + SEGMENT]
            states, words = self._encode_segment(part)
            heads.append((zlib.crc32(part.astype("<u4").tobytes()), at, states))
            streams.append(words)
            at += len(words)
        table = b"".join(np.array([crc, place], "<u8").tobytes() + states.astype("<u8").tobytes() for crc, place, states in heads)
        return _MAGIC + np.array([len(ids), len(heads)], "<u8").tobytes() + table + b"".join(w.astype("<u4").tobytes() for w in streams)

    def _encode_segment(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        states, words = np.full(LANES, _LOW), []
        for k in reversed(range(0, len(ids), LANES)):
            part = ids[k:k + LANES]
            f, x = self.freq[part], states[:len(part)]
            full = x >= f << np.uint64(64 - SCALE_BITS)
            words.append((x[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
            x = np.where(full, x >> _WORD, x)
            q = x // f
            states[:len(part)] = (q << _SCALE) + (x - q * f) + self.start[part]
        return states, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)

    def decode(self, block: bytes) -> np.ndarray:
        """All ids of a block; raises ValueError if a segment is damaged."""
        if block[:8] != _MAGIC:
            raise ValueError("not a token block")
        n, segments = (int(v) for v in np.frombuffer(block, "<u8", 2, 8))
        heads = np.frombuffer(block, "<u8", segments * (LANES + 2), 24).reshape(segments, LANES + 2)
        words = np.frombuffer(block, "<u4", offset=24 + heads.nbytes)
        out = np.zeros(n, np.int64)
        for k, head in enumerate(heads):
            part = out[k * SEGMENT:(k + 1) * SEGMENT]
            self._decode_segment(part, head[2:].astype(np.uint64), words[int(head[1]):])
            if zlib.crc32(part.astype("<u4").tobytes()) != head[0]:
                raise ValueError(f"segment {k} is damaged")
        return out

    def _decode_segment(self, out: np.ndarray, states: np.ndarray, words: np.ndarray) -> None:
        mask, at = np.uint64((1 << SCALE_BITS) - 1), 0
        for k in range(0, len(out), LANES):
            x = states[:min(LANES, len(out) - k)]
            slot = x & mask
            ids = self.id_at[slot]
            out[k:k + LANES] = ids
            x = self.freq[ids] * (x >> _SCALE) + slot - self.start[ids]
            low = np.flatnonzero(x < _LOW)
            if at + len(low) > len(words):
                raise ValueError("the stream ends early")
            x[low] = (x[low] << _WORD) | words[at:at + len(low)]
            at += len(low)
            states[:len(x)] = x


def write_tokens(tokens: DataFrame, path: str, width: int = 4) -> None:
    """Write ids (as from ``encode_texts``, of ``width`` bytes) in order of place, then doc_id, to
    a new folder ``path``: ``table`` holds the shared frequencies, ``blocks``
    the coded blocks. ``tokens`` is read three times; store it first."""
    spark = tokens.sparkSession

    def count(batch: pa.RecordBatch) -> dict:
        n = np.bincount(np.frombuffer(string_bytes(batch.column(0))[0], f"<u{width}"))
        return {"id": np.flatnonzero(n), "n": n[n > 0]}

    (map_texts(tokens.select("ids"), count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
     .coalesce(1).write.parquet(f"{path}/table"))
    codec = spark.sparkContext.broadcast(_read_codec(spark, path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part, start, names, held = TaskContext.get().partitionId(), 0, [], []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = {"part": part, "start": start, "n": len(ids), "doc_ids": names,
                   "sizes": [len(x) for x in held], "block": codec.value.encode(ids)}
            return pa.RecordBatch.from_pylist([row], fields)

        size = 0
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                held.append(np.frombuffer(ids.as_buffer(), f"<u{width}").astype(np.int64))
                size += len(held[-1])
                if size >= BLOCK:
                    yield block()
                    start, size, names, held = start + size, 0, [], []
        if names:
            yield block()

    fields = pa.schema([("part", pa.int64()), ("start", pa.int64()), ("n", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("sizes", pa.list_(pa.int64())), ("block", pa.binary())])

    ship_package(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("place"), F.col("doc_id"), F.xxhash64("ids")]            # nulls first
    (tokens.select("doc_id", "ids", "place").repartitionByRange(partitions, *order).sortWithinPartitions(*order).select("doc_id", "ids")
     .mapInArrow(encode, "part long, start long, n long, doc_ids array<long>, sizes array<long>, block binary")
     .write.parquet(f"{path}/blocks"))


def _read_codec(spark: SparkSession, path: str) -> Codec:
    """The shared table: at most one row for each id of the vocabulary."""
    rows = spark.read.parquet(f"{path}/table").toPandas()
    return Codec(rows["id"].to_numpy(np.int64), rows["n"].to_numpy(np.int64))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder that ``write_tokens`` wrote: doc_id, start (ids of all
    documents before it), n_tokens and ids, as they were given."""
    blocks = spark.read.parquet(f"{path}/blocks")
    totals = {r["part"]: r["n"] for r in blocks.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    before, at = {}, 0
    for part in sorted(totals):
        before[part], at = at, at + totals[part]
    codec = spark.sparkContext.broadcast(_read_codec(spark, path))
    names = ["doc_id", "start", "n_tokens", "ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part, start, doc_ids, sizes, block = (batch.column(c)[k] for c in range(5))
                sizes = sizes.values.to_numpy()
                ids = codec.value.decode(block.as_py()).astype("<u4")
                first = before[part.as_py()] + start.as_py() + np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(first), pa.array(sizes), _binary(ids, sizes)], names)

    ship_package(spark)
    return blocks.select("part", "start", "doc_ids", "sizes", "block").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def store_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2, order: Column | None = None) -> DataFrame:
    """Encode all of ``docs``, write the ids to ``path`` and read them back:
    one row per document with doc_id, start, n_tokens and ids_crc32."""
    spark, width = docs.sparkSession, id_width(tokenizer_file, end_id)
    encode_texts(docs, tokenizer_file, end_id, order, width).write.parquet(f"{path}/encoded")
    write_tokens(spark.read.parquet(f"{path}/encoded"), path, width)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
