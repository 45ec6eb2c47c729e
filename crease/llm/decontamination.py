"""Finding passages of evaluation items in training documents.

Runs of three words that an item holds and that chance would hardly bring
into a document are its seeds. Where a document has a seed, the passage
around it is aligned with the item word by word (Smith-Waterman), so copies
with replaced, missing or added words still score high. How likely chance is
to make a run follows from how common its words are in the whole corpus, not
from how often the run occurs: an item that leaked into many documents keeps
its seeds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crease.llm.text import Texts, grouped, map_texts, window_hashes
from crease.session import ship_package

SEED_WORDS = 3
# Chance puts a seed into fewer than one in so many documents.
SEED_RARITY = 1000
MATCH, MISMATCH, GAP = 2, -1, -1
# The least score, as a share of what a whole copy scores: of the item, or of
# PASSAGE_WORDS words if it is longer, so that a part of a long item counts too.
LEAST_SIMILARITY = 0.5
PASSAGE_WORDS = 50
# Items that are looked for in one pass over the documents; their words take
# some tens of megabytes on each executor.
ITEMS_PER_PASS = 50_000

_MARKS = np.isin(np.arange(256), list(b".,;:!?\"')"))


def plain_words(texts: Texts) -> np.ndarray:
    """Word hashes without regard to case and to punctuation at the end."""
    end = texts.word_end.copy()
    for _ in range(3):
        end -= _MARKS[texts.data[end - 1]] & (end - 1 > texts.word_start)
    return texts.span_hashes(texts.word_start, end, fold=True)


class Items:
    """Evaluation items, and their seeds in order of hash."""

    def __init__(self, item_ids: list, words: list[np.ndarray]):
        self.item_ids, self.words = item_ids, words
        runs, item, place = [], [], []
        for k, w in enumerate(words):
            at = np.arange(max(0, len(w) - SEED_WORDS + 1))
            runs.append(window_hashes(w, at, SEED_WORDS))
            item.append(np.full(len(at), k))
            place.append(at)
        self._set(*(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (runs, item, place)))

    def _set(self, runs: np.ndarray, item: np.ndarray, place: np.ndarray) -> None:
        order = np.argsort(runs, kind="stable")
        self.runs, self.item, self.place = runs[order].astype(np.uint64), item[order], place[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.runs & np.uint64(len(self.maybe) - 1)] = True

    def keep_rare(self, shares: dict[int, float], mean_words: float) -> None:
        """Drop runs that chance brings into more than one of SEED_RARITY documents."""
        chance = np.full(len(self.runs), mean_words * SEED_RARITY)
        for k in range(SEED_WORDS):
            chance *= [shares.get(int(self.words[i][p + k]), 0.0) for i, p in zip(self.item, self.place)]
        self._set(self.runs[chance < 1], self.item[chance < 1], self.place[chance < 1])

    def seeds(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where texts hold seeds: the word's index, the item and the place in it."""
        runs = window_hashes(words, first, SEED_WORDS)
        near = np.flatnonzero(self.maybe[runs & np.uint64(len(self.maybe) - 1)])
        low, high = np.searchsorted(self.runs, runs[near]), np.searchsorted(self.runs, runs[near], "right")
        n = high - low
        at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(first[near], n), self.item[at], self.place[at]


def align(item: np.ndarray, passage: np.ndarray) -> int:
    """The best Smith-Waterman score of any part of one with any part of the other."""
    slope = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        step = np.maximum(row + GAP, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(step - slope) + slope
        best = max(best, int(row.max()))
    return best


def leaks(texts: Texts, items: Items, least: float = LEAST_SIMILARITY) -> list[tuple[int, int, float]]:
    """Text, item and similarity of each item that a text holds."""
    words = plain_words(texts)
    at, item, place = items.seeds(words, texts.windows(words, SEED_WORDS)[0])
    owner = texts.text_of_word()[at]
    order = np.lexsort((at - place, item, owner))
    found: dict[tuple[int, int], float] = {}
    done = (-1, -1, -1)                   # text, item, and where the last aligned passage ends
    for t, k, begin in zip(owner[order].tolist(), item[order].tolist(), (at - place)[order].tolist()):
        size = len(items.words[k])
        slack = size // 2
        if (t, k) == done[:2] and min(begin + size, texts.word_offsets[t + 1]) <= done[2]:
            continue                      # seeds of one copy begin it at about the same word
        low, high = max(texts.word_offsets[t], begin - slack), min(texts.word_offsets[t + 1], begin + size + slack)
        done = (t, k, high)
        similarity = min(1.0, align(items.words[k], words[low:high]) / (MATCH * min(size, PASSAGE_WORDS)))
        if similarity >= least:
            found[t, k] = max(similarity, found.get((t, k), 0.0))
    return [(t, k, s) for (t, k), s in found.items()]


def _load_items(docs: DataFrame, benchmark: DataFrame) -> Iterator[Items]:
    """The items with their rare seeds, ITEMS_PER_PASS at a time."""
    batch: list = []

    def made() -> Items:
        words = [plain_words(t)[a:b] for t in grouped(pa.array([r["text"] or "" for r in batch], pa.large_string()))
                 for a, b in zip(t.word_offsets, t.word_offsets[1:])]
        items = Items([r["item_id"] for r in batch], words)
        wanted = np.unique(np.concatenate(words))
        held = docs.sparkSession.sparkContext.broadcast(wanted)

        def count(part: pa.RecordBatch) -> dict:
            n, total = np.zeros(len(held.value) + 1, np.int64), 0
            for texts in grouped(part.column(0)):
                w = plain_words(texts)
                place = np.searchsorted(held.value, w)
                place[place == len(held.value)] = 0
                hit = held.value[place] == w if len(held.value) else np.zeros(len(w), bool)
                n[:-1] += np.bincount(place[hit], minlength=len(held.value))
                total += len(w)
            n[-1] = total
            return {"place": np.arange(len(n)), "n": n, "docs": np.where(np.arange(len(n)) == len(n) - 1, part.num_rows, 0)}

        rows = map_texts(docs.select("text"), count, "place long, n long, docs long").groupBy("place").agg(
            F.sum("n").alias("n"), F.sum("docs").alias("docs")).collect()
        counts = {r["place"]: r for r in rows}
        if counts:
            whole = counts.pop(len(wanted))
            items.keep_rare({int(wanted[p]): r["n"] / max(whole["n"], 1) for p, r in counts.items()}, whole["n"] / max(whole["docs"], 1))
        return items

    for row in benchmark.select("item_id", F.col("text").cast("string").alias("text")).toLocalIterator():
        batch.append(row)
        if len(batch) == ITEMS_PER_PASS:
            yield made()
            batch = []
    if batch:
        yield made()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The items of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    One row for each document and item found in it: doc_id, item_id and
    similarity, from LEAST_SIMILARITY to 1. Texts are searched whole, and a
    part of an item counts by its own length from PASSAGE_WORDS words on. Null
    and empty texts hold nothing. An item of fewer than three words, or whose
    runs of three words are all so common that chance explains them, is never
    found. Repeated rows are reported as often as they occur.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, similarity double"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _load_items(docs, benchmark):
        held = docs.sparkSession.sparkContext.broadcast(items)

        def measure(batch: pa.RecordBatch, held=held) -> dict:
            rows = [(texts.first + t, held.value.item_ids[k], s) for texts in grouped(batch.column(1)) for t, k, s in leaks(texts, held.value)]
            return {"doc_id": batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())),
                    "item_id": pa.array([r[1] for r in rows], pa.int64()), "similarity": pa.array([r[2] for r in rows], pa.float64())}

        found = found.unionByName(map_texts(docs, measure, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no item, with all their columns."""
    at = docs.columns.index("text")
    texts_only = docs.select(F.col("text").cast("string").alias("text"))
    ship_package(docs.sparkSession)
    for items in _load_items(texts_only, benchmark):
        held = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for texts in grouped(batch.column(at)):
                    clean[[texts.first + t for t, _, _ in leaks(texts, held.value)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
