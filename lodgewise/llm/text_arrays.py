"""Texts of an Arrow batch as numpy arrays: bytes, words and hashes.

The operators scan whole texts on the executors.  They take the texts of a
batch a bounded chunk at a time and work on all bytes of the chunk at once,
so the cost for each document stays small and memory follows the chunk size
(or the longest single text, where that is larger).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CHUNK_BYTES = 2 << 20
_ROWS_SETTING, _SPARK_ROWS, TEXT_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000"

U64 = np.uint64
_BASE = U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[ord("A"):ord("Z") + 1] += 32


def map_batches(rows: DataFrame, run: Callable, schema: str | T.StructType) -> DataFrame:
    """``rows.mapInArrow`` with batches that suit long texts.

    Spark's default of 10,000 rows a batch can mean gigabytes of text, so a
    session that has not chosen otherwise gets 1,000.
    """
    conf = rows.sparkSession.conf
    if conf.get(_ROWS_SETTING) == _SPARK_ROWS:
        conf.set(_ROWS_SETTING, TEXT_ROWS)
    return rows.mapInArrow(run, schema)


@dataclass
class Texts:
    """Some texts laid end to end: text ``i`` is ``data[ends[i]:ends[i + 1]]``."""

    data: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.ends) - 1

    def between(self, first: int, last: int) -> Texts:
        ends = self.ends[first:last + 1]
        return Texts(self.data[ends[0]:ends[-1]], ends - ends[0])

    def stretches(self, size: int) -> Iterator[tuple[int, int]]:
        """Runs of texts with about ``size`` bytes, at least one text each."""
        first = 0
        while first < len(self):
            last = int(np.searchsorted(self.ends, self.ends[first] + size, side="right")) - 1
            last = max(last, first + 1)
            yield first, last
            first = last

    def raw(self, i: int) -> bytes:
        return self.data[self.ends[i]:self.ends[i + 1]].tobytes()


def text_column(column: pa.Array) -> Texts:
    """The UTF-8 bytes of a string column; a null is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets, data = column.buffers()[1:3]
    if len(column) == 0 or offsets is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(whole[ends[0]:ends[-1]], ends - ends[0])


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of the batches with about ``size`` bytes of text each, at least one row."""
    for batch in batches:
        texts = text_column(batch.column(batch.schema.get_field_index(column)))
        for first, last in texts.stretches(size):
            yield batch.slice(first, last - first), texts.between(first, last)


_POWERS: dict[U64, np.ndarray] = {}


def powers(base: U64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` reads the hash of any span."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:stop]``; equal spans have equal hashes wherever they stand."""
    return mixed((sums[stops] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts])


def gram_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes at each place that has so many."""
    n = max(len(sums) - size, 0)
    return mixed((sums[size:] - sums[:n]) * powers(_BASE_INVERSE, n))


@dataclass
class Words:
    """Words of some texts in order: their hashes, and each text's first word."""

    hashes: np.ndarray
    ends: np.ndarray


def words_of(texts: Texts, lower: bool = False, breaks: np.ndarray = IS_SPACE) -> Words:
    """Words are runs of bytes other than ``breaks``, by default the white space of ASCII."""
    data = LOWERED[texts.data] if lower else texts.data
    inside = ~breaks[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = texts.ends[:-1][texts.ends[:-1] < texts.ends[1:]]
    opens[heads] = inside[heads]
    starts = np.flatnonzero(opens)
    ends = np.searchsorted(starts, texts.ends)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), ends)
    coded = _BYTE_CODES[data] * inside * powers(_BASE, len(data))
    sums = np.add.reduceat(coded, starts)
    return Words(mixed(sums * powers(_BASE_INVERSE, len(data))[starts]), ends)


def count_in(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set in each stretch ``ends[i]:ends[i + 1]``."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[ends[1:]] - sums[ends[:-1]]
