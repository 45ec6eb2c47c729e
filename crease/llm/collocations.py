"""Phrases whose words belong together, counted through a prefix-free parse.

Texts are parsed into chunks. A chunk begins where the hash of two words in
a row says so, hence at the same words wherever a passage stands, and runs on
over the first words of the next chunk. Repeated passages thus give the same
chunks, and each distinct chunk is kept once, with its frequency. Counting
the phrases of the distinct chunks, each as often as its chunk occurs, counts
those of the corpus: a phrase belongs to the chunk in which it begins before
the overlap, so nothing counts twice.

Phrases are counted by hash first. A Bloom filter of the frequent hashes then
picks the phrases whose words are worth writing out, and these are counted
again as text, so that neither hashes nor filter change a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from crease.llm import bloom
from crease.llm.text import GROUP_BYTES, Texts, grouped, map_texts, string_bytes
from crease.llm.urls import build_filter
from crease.session import scratch_path, ship_package

LONGEST = 3              # words in a phrase
LEAST_COUNT = 10         # occurrences of a phrase that counts
CONTAINED = 50           # per cent of a phrase's occurrences inside one longer phrase that make it a mere part
BEST = 2000              # phrases reported for each language
NO_LANGUAGE = "und"

# One in this many places begins a chunk; the rest of a sentence's words follow it.
CHUNK_WORDS = 16

# Separators become line ends, tabs become spaces and A-Z become a-z.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9] = 32
_FOLD[list(b".,;:!?\n\x0b\x0c\r")] = 10


def _cuts(data: np.ndarray) -> Iterator[tuple[int, int, bool]]:
    """Where a long text is cut into views of bounded size: the start of the
    next view, the end of this one, and whether a piece goes on across the
    cut. Then the view also holds the next one's first LONGEST - 1 words."""
    at = GROUP_BYTES
    while at < len(data):
        size = min(GROUP_BYTES // 16, len(data) - at)
        while True:
            view = Texts(data[at:at + size], np.array([0, size]))
            piece = np.cumsum(view.data == 10)[view.word_start]
            # The first and the last word may be parts of words.
            found = next((k for k in range(2, len(piece) - LONGEST) if piece[k - 1] != piece[k] or piece[k] == piece[k + LONGEST - 2]), None)
            if found or at + size == len(data):
                break
            size = min(2 * size, len(data) - at)
        if not found:
            return
        start, goes_on = at + int(view.word_start[found]), bool(piece[found - 1] == piece[found])
        yield start, at + int(view.word_end[found + LONGEST - 2]) if goes_on else start, goes_on
        at = start + GROUP_BYTES


def _views(column: pa.Array) -> Iterator[tuple[Texts, bool]]:
    """Folded texts in groups of bounded size, and whether the text goes on after the view."""
    for texts in grouped(column):
        data = _FOLD[texts.data]
        if texts.n > 1 or len(data) <= 2 * GROUP_BYTES:
            yield Texts(data, texts.offsets, texts.first), False
            continue
        start = 0
        for following, end, goes_on in _cuts(data):
            yield Texts(data[start:end], np.array([0, end - start]), texts.first), goes_on
            start = following
        yield Texts(data[start:], np.array([0, len(data) - start]), texts.first), False


def parse(texts: Texts, goes_on: bool = False) -> tuple[np.ndarray, pa.Array]:
    """The chunks of some folded texts: the text of each, and its words joined
    by spaces. A line end after the last word says that the piece ends there;
    without one, the last LONGEST - 1 words also begin the next chunk.
    """
    n = len(texts.word_start)
    if not n:
        return np.zeros(0, np.int64), pa.array([], pa.string())
    owner = texts.text_of_word()
    piece = np.cumsum(texts.data == 10)[texts.word_start] + owner
    last = np.append(piece[1:] != piece[:-1], True)                  # the piece's last word
    first = np.roll(last, 1)
    begins = first.copy()
    windows, hashes = texts.windows(texts.word_hashes(), LONGEST - 1)
    windows, hashes = windows[hashes % np.uint64(CHUNK_WORDS) == 0], None
    begins[windows[piece[windows] == piece[windows + LONGEST - 2]]] = True
    if goes_on:
        # The last words begin the next view's first chunk.
        begins[n - LONGEST + 1:] = False
        last[-1] = False
    start = np.flatnonzero(begins)
    # A chunk ends with its piece, or LONGEST - 1 words into the next chunk.
    end = np.append(start[1:], n) - 1
    closed = last[end]
    end = np.where(closed, end, np.minimum(end + LONGEST - 1, n - 1))

    # Every word followed by one more byte, which is a line end after a piece's last word.
    sizes = texts.word_end - texts.word_start + 1
    at = np.concatenate([[0], np.cumsum(sizes)])
    flat = texts.data[np.minimum(_runs(texts.word_start, sizes), len(texts.data) - 1)]
    flat[at[1:] - 1] = np.where(last, 10, 32)
    return owner[start], _strings(flat, at[start], at[end + 1] - at[start] - ~closed)


def _runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``size`` numbers each."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(int(size.sum()))


def _strings(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """The strings of ``size`` bytes at ``start``."""
    offsets = np.concatenate([[0], np.cumsum(size)])
    return pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[_runs(start, size)])]).cast(pa.string())


def chunk_dictionary(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Every distinct chunk of each language with its frequency: lang, chunk, n."""
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).cast("string").alias("text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, goes_on in _views(batch.column(1)):
                owner, chunks = parse(texts, goes_on)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner + texts.first)), chunks],
                                                 ["lang", "chunk"])

    ship_package(docs.sparkSession)
    return rows.mapInArrow(split, "lang string, chunk string").groupBy("lang", "chunk").agg(F.count("*").alias("n"))


def _phrases(column: pa.Array) -> Iterator[tuple[Texts, int, np.ndarray, np.ndarray]]:
    """The phrases of each length in some chunks: a view, the length, first words and the chunks' indices."""
    for texts in grouped(column):
        if not len(texts.word_start):
            continue
        owner = texts.text_of_word()
        ended = texts.data[texts.offsets[1:] - 1] == 10
        own = texts.word_offsets[1:] - np.where(ended, 0, LONGEST - 1)      # the words from here on begin the next chunk
        word = np.arange(len(owner))
        for size in range(1, LONGEST + 1):
            first = np.flatnonzero((word < own[owner]) & (word + size <= texts.word_offsets[1:][owner]))
            yield texts, size, first, owner[first]


def _keys(texts: Texts, size: int, first: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """A hash of each phrase and its language. Its last 16 bits are zero: 48
    tell phrases apart well enough, and are less to shuffle."""
    spans = texts.span_hashes(texts.word_start[first], texts.word_end[first + size - 1])
    return (spans ^ (lang * np.uint64(0x9E3779B97F4A7C15))) & np.uint64(0xFFFFFFFFFFFF0000)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, the index of one item of each, and the sums of n."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[:len(keys)])
    return keys[order[first]], order[first], np.add.reduceat(n[order], first) if len(keys) else n


def frequent_phrases(chunks: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """The phrases of up to LONGEST words that occur ``least`` times or more
    in a language: lang, phrase, words, a (occurrences). ``chunks`` is a stored dictionary."""
    spark = chunks.sparkSession
    ship_package(spark)
    hashed = chunks.select(F.xxhash64("lang").alias("lang_hash"), "lang", "chunk", "n")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, n = batch.column(0).to_numpy().view(np.uint64), batch.column(3).to_numpy()
            for texts, size, first, owner in _phrases(batch.column(2)):
                owner = owner + texts.first
                keys, times = _keys(texts, size, first, lang[owner]).view(np.int64), n[owner]
                if size == 1:                  # words repeat within a batch, longer phrases hardly do
                    keys, _, times = _summed(keys, times)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times)], ["h", "n"])

    path = scratch_path(spark, "phrase-hashes")
    hashed.mapInArrow(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("h").write.parquet(path)
    frequent = spark.read.parquet(path)
    table = spark.sparkContext.broadcast(build_filter(frequent, frequent.count()))

    def write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, n = batch.column(0).to_numpy().view(np.uint64), batch.column(3).to_numpy()
            for texts, size, first, owner in _phrases(batch.column(2)):
                blocks, bits = bloom.locate(_keys(texts, size, first, lang[owner + texts.first]), len(table.value))
                found = bloom.contains(table.value, blocks, bits)
                first, owner = first[found], owner[found] + texts.first
                start = texts.word_start[first]
                words = _strings(texts.data, start, texts.word_end[first + size - 1] - start)
                words, langs = words.dictionary_encode(), batch.column(1).take(pa.array(owner)).dictionary_encode()
                _, one, times = _summed(words.indices.to_numpy() * np.int64(len(langs.dictionary) + 1) + langs.indices.to_numpy(), n[owner])
                one = pa.array(one)
                yield pa.RecordBatch.from_arrays([langs.take(one).dictionary_decode(), words.take(one).dictionary_decode(),
                                                  pa.array(np.full(len(one), size, np.int32)), pa.array(times)], ["lang", "phrase", "words", "n"])

    return (hashed.mapInArrow(write_out, "lang string, phrase string, words int, n long")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a")).where(F.col("a") >= least))


def _part(start: int | Column, size: int | Column) -> Column:
    """``size`` words of the phrase."""
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def _scores(counts: DataFrame) -> DataFrame:
    """Each phrase of several words with its weakest cut: l, r and score. The
    integer arithmetic is exact up to 10 ** 15 occurrences."""
    cuts = (counts.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", _part(1, F.col("k")))
            .withColumn("right", _part(F.col("k") + 1, F.col("words") - F.col("k"))))
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("held"))
    cuts = (cuts.join(part.withColumnsRenamed({"part": "left", "held": "l"}), ["lang", "left"])
            .join(part.withColumnsRenamed({"part": "right", "held": "r"}), ["lang", "right"]))
    score = F.expr("CAST(1000000 AS DECIMAL(7,0)) * (CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)))"
                   " div (CAST(l AS DECIMAL(15,0)) * CAST(r AS DECIMAL(15,0)))")
    return (cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score"))


def _mere_parts(counts: DataFrame, contained: int) -> DataFrame:
    """Phrases of several words that mostly occur inside one longer phrase: lang, phrase."""
    longer = counts.where("words > 2").select("lang", "phrase", "words", F.col("a").alias("longer"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: _part(at, size))))
    most = longer.select("lang", F.explode(inner).alias("phrase"), "longer").groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return most.join(counts.select("lang", "phrase", "a"), ["lang", "phrase"]).where(100 * F.col("longer") >= contained * F.col("a")).select("lang", "phrase")


def mine(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, contained: int = CONTAINED,
         best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A-Z count as a-z. Words end at spaces and tabs, pieces of text at . , ; :
    ! ? and line ends; a phrase lies within one piece. With a, l and r the
    occurrences of a phrase and of its two parts when cut, the score is
    1,000,000 a a / (l r), rounded down, at the cut where it is lowest (the
    first such cut). n counts all words of the language. Phrases that
    mostly occur inside a longer one are left out. Higher scores rank first,
    then more occurrences, then the phrase's bytes.

    A null text counts as an empty one, and a null language as "und".
    Repeated rows count as often as they occur. An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "phrases")
    chunk_dictionary(docs, text, lang).write.parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks")
    frequent_phrases(chunks, least).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")

    ended = F.col("chunk").endswith("\n")
    own = F.length("chunk") - F.length(F.replace("chunk", F.lit(" "))) + 1 - F.when(ended, 0).otherwise(LONGEST - 1)
    total = chunks.groupBy("lang").agg(F.sum(own * F.col("n")).alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_scores(counts).join(_mere_parts(counts, contained), ["lang", "phrase"], "left_anti")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
