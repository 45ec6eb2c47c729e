"""Heuristic quality rules, applied as a short-circuit cascade.

Each rule looks at whole texts and rejects some. The verdict is whether any
rule rejects a text, so their order changes only the work: on a bounded
sample the executors time every rule and count what it rejects, and the
rules then run in order of rejections per second, each on the texts that all
earlier ones let pass.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crease.llm.text import Texts, grouped, map_texts, mix, seen_before, sums
from crease.session import ship_package

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123))

# Documents whose rule costs and rejections are measured before the cascade.
SAMPLE_ROWS = 2000


def count_word_chars(texts: Texts) -> np.ndarray:
    """Code points inside words."""
    inside = np.zeros(len(texts.data) + 1, np.int8)
    inside[texts.word_start] += 1
    inside[texts.word_end] -= 1          # two texts' words may touch
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    return sums(inside & ((texts.data & 0xC0) != 0x80), texts.offsets)


def count_symbols(texts: Texts) -> np.ndarray:
    """Characters that mark up or decorate text: # * $ % & | < >."""
    return sums(_SYMBOL[texts.data], texts.offsets)


def count_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lines that hold a word, and how many of them equal an earlier line of their text."""
    starts = np.zeros(len(texts.data) + 1, bool)
    starts[1:] = texts.data == 10
    starts[texts.offsets] = True
    start = np.flatnonzero(starts)
    end = np.append(start[1:], len(texts.data))
    end = end - ((end > start) & (texts.data[end - 1] == 10)) if len(texts.data) else end
    worded = np.searchsorted(texts.word_start, end) > np.searchsorted(texts.word_start, start)
    start, end = start[worded], end[worded]
    owner = np.searchsorted(texts.offsets, start, "right") - 1
    repeated = seen_before(mix(texts.span_hashes(start, end) + owner.astype(np.uint64)))
    return np.bincount(owner, minlength=texts.n), np.bincount(owner[repeated], minlength=texts.n)


def count_repeated_words(texts: Texts, size: int = 5) -> np.ndarray:
    """Words in runs of ``size`` words that their text holds twice or more."""
    first, window = texts.windows(texts.word_hashes(), size)
    owner = texts.text_of_word()[first]
    window = mix(window + owner.astype(np.uint64))
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    repeated = np.zeros(len(first), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    cover = np.zeros(len(texts.word_start) + 1, np.int64)
    np.add.at(cover, first[repeated], 1)
    np.add.at(cover, first[repeated] + size, -1)
    return sums(np.cumsum(cover[:-1]) > 0, texts.word_offsets)


def too_short(texts: Texts) -> np.ndarray:
    """Fewer than 10 words."""
    return texts.n_words < 10


def repetitive(texts: Texts) -> np.ndarray:
    """Over a fifth of the words lie in runs of five that occur again."""
    return 100 * count_repeated_words(texts) > 20 * texts.n_words


def symbol_heavy(texts: Texts) -> np.ndarray:
    """Over one mark-up symbol for ten words."""
    return 10 * count_symbols(texts) > texts.n_words


def shouting(texts: Texts) -> np.ndarray:
    """Over half of the ASCII letters are capitals."""
    return 2 * sums(_UPPER[texts.data], texts.offsets) > sums(_LETTER[texts.data], texts.offsets)


def repeated_lines(texts: Texts) -> np.ndarray:
    """Over two fifths of the lines repeat an earlier one."""
    lines, repeated = count_lines(texts)
    return 5 * repeated > 2 * lines


def stuttering(texts: Texts) -> np.ndarray:
    """Over a third of the words equal the word before them."""
    words = texts.word_hashes(fold=True)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    firsts = texts.word_offsets[:-1]
    again[firsts[firsts < len(words)]] = False
    return 3 * sums(again, texts.word_offsets) > texts.n_words


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Texts], np.ndarray]


RULES = tuple(Rule(f.__name__, f) for f in (
    too_short, symbol_heavy, shouting, repeated_lines, stuttering, repetitive))


def order_by_yield(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                   sample_rows: int = SAMPLE_ROWS, seed: int = 11) -> list[Rule]:
    """The rules, those first that reject most sampled documents per second
    of their run time. Rules that rejected nothing come last, cheapest first."""
    total = docs.count()
    sample = docs.select(F.col(text).cast("string").alias("text"))
    if total > sample_rows:
        sample = sample.sample(min(1.0, 2 * sample_rows / total), seed).limit(sample_rows)

    def measure(batch: pa.RecordBatch) -> dict:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for texts in grouped(batch.column(0)):
            for k, rule in enumerate(rules):
                began = time.perf_counter()
                rejected[k] += int(rule.rejects(texts).sum())
                seconds[k] += time.perf_counter() - began
        return {"rule": np.arange(len(rules)), "seconds": seconds, "rejected": rejected}

    found = {r["rule"]: (r["rejected"], r["seconds"]) for r in
             map_texts(sample, measure, "rule long, seconds double, rejected long")
             .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}

    def worth(k: int) -> tuple[float, float]:
        rejected, seconds = found.get(k, (0, 0.0))
        return (-rejected / max(seconds, 1e-9), seconds)

    return [rules[k] for k in sorted(range(len(rules)), key=worth)]


def passing(texts: Texts, rules: Sequence[Rule]) -> np.ndarray:
    """Whether each text passes every rule; a rule sees only what the earlier ones let pass."""
    kept = np.zeros(texts.n, bool)
    alive = np.arange(texts.n)
    for rule in rules:
        rejected = rule.rejects(texts)
        if rejected.any():
            alive, texts = alive[~rejected], texts.take(~rejected)
        if not len(alive):
            break
    kept[alive] = True
    return kept


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with all their columns.

    A null or empty text has no words and is rejected. Repeated rows are
    judged alike and stay repeated; an empty table gives an empty one.
    """
    ordered = order_by_yield(docs, rules, text)
    ship_package(docs.sparkSession)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [passing(texts, ordered) for texts in grouped(batch.column(at))]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(run, docs.schema)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its measures, whether it fails the two basic
    rules (fewer than 10 words, or repetitive), and whether it is kept.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept. A null text counts as an empty one,
    which has no words and fails; a null id stays null.
    """
    ordered = order_by_yield(docs, rules, text)

    def measure(batch: pa.RecordBatch) -> dict:
        parts: dict[str, list[np.ndarray]] = {}
        for texts in grouped(batch.column(1)):
            n, repeated = texts.n_words, count_repeated_words(texts)
            failed = (n < 10) | (100 * repeated > 20 * n)
            kept = np.zeros(texts.n, bool)
            kept[~failed] = passing(texts.take(~failed), ordered)
            for name, values in (("n_words", n), ("word_chars", count_word_chars(texts)),
                                 ("n_symbols", count_symbols(texts)), ("n_dup_lines", count_lines(texts)[1]),
                                 ("n_repeat_words", repeated), ("base_failed", failed), ("kept", kept)):
                parts.setdefault(name, []).append(values)
        return {"doc_id": batch.column(0)} | {k: np.concatenate(v) for k, v in parts.items()}

    return map_texts(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")), measure,
                     "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                     "n_repeat_words long, base_failed boolean, kept boolean")
