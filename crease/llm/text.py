"""Whole-batch views of texts: words, their hashes and word windows.

Python workers receive texts as Arrow batches. Splitting them one by one
costs microseconds a word, so these helpers treat all UTF-8 bytes of a
batch as one NumPy array and find words, hashes and windows of every text
at once. Words are runs of characters other than the six ASCII white-space
characters; they never span texts. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crease.session import ship_package

# Texts are viewed in groups of about this many bytes, so that the arrays
# stay in the CPU's caches; a longer text is viewed whole, by itself.
GROUP_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_values(fold: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


@lru_cache(maxsize=2)
def _powers(base: int, exponent: int) -> np.ndarray:
    """base ** 0, 1, ... (modulo 2 ** 64), 2 ** exponent of them."""
    out = np.full(1 << exponent, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_ranges(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The hash range of each item; it never falls as hashes rise."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def range_ids(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Shorter names of items: the hash range, then 32 bits of the hash."""
    return (hash_ranges(hashes, ranges) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and the offset of each value (one more than values)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string()
    column = column.cast(wide)
    if column.null_count:
        column = pc.fill_null(column, pa.scalar(b"" if wide == pa.large_binary() else "", wide))
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Texts:
    """Some texts side by side: their bytes, words and word hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int = 0):
        self.data, self.offsets, self.first = data, offsets, first
        self.n = len(offsets) - 1
        space = _SPACE[data]
        edge = np.zeros(len(data) + 1, bool)     # a text begins or ends here
        edge[offsets] = True
        word = ~space
        begins = word.copy()
        begins[1:] &= space[:-1] | edge[1:-1]
        ends = word
        ends[:-1] &= space[1:] | edge[1:-1]
        self.word_start = np.flatnonzero(begins)
        self.word_end = np.flatnonzero(ends) + 1
        # words before each text's end
        self.word_offsets = np.searchsorted(self.word_start, offsets)

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    def take(self, keep: np.ndarray) -> "Texts":
        """The texts for which ``keep`` is true."""
        size = np.diff(self.offsets)
        return Texts(self.data[np.repeat(keep, size)], np.concatenate([[0], np.cumsum(size[keep])]), self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n), self.n_words)

    def span_hashes(self, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte span; fold: A-Z count as a-z."""
        total, inverse = self._prefixes(fold)
        return mix((total[end] - total[start]) * inverse[start])

    def rolling_hashes(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from every place that has so many after it."""
        total, inverse = self._prefixes(False)
        return mix((total[size:] - total[:-size]) * inverse[:max(0, len(total) - size)])

    def _prefixes(self, fold: bool) -> tuple[np.ndarray, np.ndarray]:
        exponent = max(20, int(len(self.data)).bit_length())
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_VALUES[fold][self.data] * _powers(_BASE, exponent)[:len(self.data)], out=total[1:])
        return total, _powers(_INVERSE, exponent)

    def word_hashes(self, fold: bool = False) -> np.ndarray:
        return self.span_hashes(self.word_start, self.word_end, fold)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of ``size`` words inside one text: the index of its first word, its hash."""
        last = np.repeat(self.word_offsets[1:], self.n_words) - size
        first = np.flatnonzero(np.arange(len(hashes)) <= last)
        return first, window_hashes(hashes, first, size)


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` items from each index in ``first``; their order matters."""
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total = total * np.uint64(0xA0761D6478BD642F) + hashes[first + k]
    return mix(total)


def grouped(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[Texts]:
    """The texts of a column in order, as views of about ``group_bytes`` each."""
    data, offsets = string_bytes(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + group_bytes, "right")) - 1)
        yield Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], at)
        at = to


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each offset and the next; runs may be empty."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def seen_before(keys: np.ndarray) -> np.ndarray:
    """Whether each key equals one at a smaller index."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return out


def map_texts(df: DataFrame, measure: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``measure`` to every Arrow batch of ``df`` on the executors; it
    returns the columns that ``schema`` names, one array each."""
    ship_package(df.sparkSession)
    fields = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = measure(batch)
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c) for c in (columns[f] for f in fields)], fields)

    return df.mapInArrow(run, schema)
