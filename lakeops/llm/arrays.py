"""Whole Arrow batches of text as NumPy arrays: slices of bounded size and span hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

SLICE_BYTES = 1 << 20
LOW = np.uint64(0xFFFFFFFF)
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``size`` bytes each, or a single row."""
    for batch in batches:
        _, ends = utf8_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + size, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array and the offsets of each text; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
    ends = ends[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n, modulo 2**64."""
    table = np.full(n + 1, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


class SpanHasher:
    """Polynomial hashes of any spans of a symbol array, from one prefix sum.

    Equal spans have equal hashes wherever they stand; tables are kept between arrays.
    """

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def load(self, symbols: np.ndarray) -> SpanHasher:
        if len(self.up) <= len(symbols):
            self.up, self.down = powers(BASE, len(symbols)), powers(INVERSE, len(symbols))
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * self.up[:len(symbols)],
                  out=self.sums[1:])
        return self

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def smallest_in_windows(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` hashes, the smallest (by its upper half) and its position.

    Both are in one number, which the two functions below take apart; of equal hashes the
    rightmost counts.
    """
    smallest, width = upper_half(hashes) << np.uint64(32) | (
        LOW - np.arange(len(hashes), dtype=np.uint64)), 1
    while width < window and len(smallest):
        step = min(width, window - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    return smallest


def upper_half(marks: np.ndarray) -> np.ndarray:
    return marks >> np.uint64(32)


def position(marks: np.ndarray) -> np.ndarray:
    return (LOW - (marks & LOW)).astype(np.int64)


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring offsets."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def carried(columns: Sequence[str]) -> Column:
    """The named columns as one column ``rest``, which operators pass on untouched."""
    return F.struct(*columns or [F.lit(0).alias("nothing")]).alias("rest")


def unpacked(found: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """An operator's result under its id column's own name, with the carried columns last."""
    others = [c for c in found.columns if c not in ("id", "rest")]
    return found.select(F.col("id").alias(id_col), *others,
                        *(F.col("rest")[c].alias(c) for c in columns))


def with_columns(batch: pa.RecordBatch, columns: list[str], /, **new) -> pa.RecordBatch:
    """The given columns of a batch followed by new ones."""
    return pa.RecordBatch.from_pydict({c: batch.column(c) for c in columns} | new)
