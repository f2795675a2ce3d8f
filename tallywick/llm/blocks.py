"""Arrow text columns as flat byte arrays, with vectorised word and substring hashes.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Hashes are 64-bit; the hash of any
substring comes from two prefix sums, so a block of texts costs a few passes
over its bytes whatever the number of words or windows asked for.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallywick.session import new_work_dir

BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 2 << 20
WHITE_SPACE = b"\t\n\v\f\r "
NOT_LETTERS_OR_DIGITS = bytes(i for i in range(128) if not chr(i).isalnum())


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: later steps neither
    recompute it nor lose it with an executor."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored.

    It does so once the JVM of the driver has collected what refers to them, which may otherwise take half an hour.
    """
    spark.sparkContext._jvm.System.gc()


def worker_state(name: str) -> dict:
    """A dict that outlives one task: Python workers are reused, but functions sent
    by value get fresh module globals each time."""
    return sys.modules.setdefault(f"_tallywick_{name}", types.ModuleType(name)).__dict__


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a block hold at most ``limit`` bytes; a longer text is a block of its own."""
    for batch in batches:
        ends = np.cumsum(np.diff(text_bytes(batch.column(column))[0]))
        i = 0
        while i < batch.num_rows:
            done = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(i, j - i)
            i = j


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return at - at[0], flat


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    state = worker_state("powers")
    if state.get("size", 0) < size:
        size = max(size, BLOCK_BYTES + 1)
        for name, factor in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            state[name] = np.cumprod(steps, dtype=np.uint64)
        state["size"] = size
    return state["up"], state["down"]


class SubstringHashes:
    """Hashes of any substrings of a byte array; with ``fold``, A-Z count as a-z."""

    def __init__(self, data: np.ndarray, fold: bool = False):
        codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        if fold:
            codes[65:91] = codes[97:123]
        up, self.down = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def windows(self, length: int) -> np.ndarray:
        """The hash of the substring of ``length`` bytes from each position it fits."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.down[:n] if n > 0 else np.zeros(0, np.uint64)


def words(offsets: np.ndarray, data: np.ndarray, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, first word of each text and the total): words never cross texts."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return start, end, np.searchsorted(start, offsets)


class HashTable:
    """Positions of 64-bit hashes in a sorted array; a bit map turns most absent ones away at once."""

    def __init__(self, hashes: np.ndarray):
        self.sorted = hashes
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(hashes >> np.uint64(44)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which of ``hashes`` are present, their positions in the sorted array)."""
        here = np.flatnonzero(self.maybe[(hashes >> np.uint64(44)).astype(np.int64)])
        at = np.searchsorted(self.sorted, hashes[here])
        at[at == len(self.sorted)] = 0
        hit = self.sorted[at] == hashes[here] if len(self.sorted) else np.zeros(len(here), bool)
        return here[hit], at[hit]


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, hashes): the sorted distinct shingles of ``size`` words of each text.

    Letters A-Z count as a-z.  A text with fewer words has one shingle, its
    whole word sequence; a text without words has none.
    """
    offsets, data = text_bytes(column)
    start, end, first = words(offsets, data)
    hashes = mix(SubstringHashes(data, fold=True).of(start, end))

    def sequence(at: np.ndarray, length: int) -> np.ndarray:
        h = np.full(len(at), length, np.uint64)
        for k in range(length):
            h = mix(h * np.uint64(BASE) + hashes[at + k])
        return h

    n_words = np.diff(first)
    doc = np.repeat(np.arange(len(n_words)), n_words)
    whole = np.flatnonzero(np.arange(len(start)) + size <= first[1:][doc]) if len(start) else np.zeros(0, np.int64)
    counts = np.bincount(doc[whole], minlength=len(n_words))
    values = sequence(whole, size)
    short = [(d, sequence(first[d : d + 1], int(n_words[d]))) for d in np.flatnonzero((n_words > 0) & (n_words < size))]
    at = np.concatenate([[0], np.cumsum(counts)])
    if short:
        values = np.insert(values, [at[d] for d, _ in short], [h[0] for _, h in short])
        counts[[d for d, _ in short]] = 1
        at = np.concatenate([[0], np.cumsum(counts)])
    for a, b in zip(at[:-1], at[1:]):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[at[:-1][counts > 0]] = True
    return np.concatenate([[0], np.cumsum(new)])[at], values[new]
