"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and each window of ``WINDOW`` neighbouring
hashes gives up its smallest one, the rightmost of equals, with its position. Two texts
that share a passage of ``GRAM + WINDOW - 1`` characters therefore share a hash, and its
positions tell where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakeops.llm.arrays import (LOW, SpanHasher, position, smallest_in_windows, text_slices,
                                upper_half, with_columns)

GRAM = 6
WINDOW = 6
MARKS = pa.struct([("hash", pa.int64()), ("position", pa.int32())])


def winnow(hasher: SpanHasher, texts: list[str], gram: int, window: int) -> pa.Array:
    """Chosen (hash, position) pairs of each text, in text order."""
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    hasher.load(chars)
    found = [np.zeros(0, np.uint64)]
    grams = len(chars) - gram + 1
    if grams > 0:
        hashes = hasher.spans(slice(0, grams), slice(gram, None))
        smallest = smallest_in_windows(hashes, window)
        full = sizes >= gram + window - 1
        inside = np.zeros(len(chars) + 1, np.int64)
        np.add.at(inside, starts[full], 1)
        np.add.at(inside, ends[full] - gram - window + 2, -1)
        chosen = smallest[np.cumsum(inside)[:len(smallest)] > 0]
        found.append(chosen[np.append(True, chosen[1:] != chosen[:-1])[:len(chosen)]])
        brief = (sizes >= gram) & ~full
        for start, end in zip(starts[brief], ends[brief]):
            marks = smallest_in_windows(hashes[start:end - gram + 1], end - gram + 1 - start)
            found.append(marks - np.uint64(start))
    tiny = (sizes > 0) & (sizes < gram)
    found.append(upper_half(hasher.spans(starts[tiny], ends[tiny])) << np.uint64(32)
                 | (LOW - starts[tiny].astype(np.uint64)))
    marks = np.concatenate(found)
    places = position(marks)
    order = np.argsort(places, kind="stable")
    marks, places = marks[order], places[order]
    row = np.searchsorted(ends, places, side="right")
    offsets = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    pairs = pa.StructArray.from_arrays(
        [pa.array(upper_half(marks).astype(np.int64)),
         pa.array((places - starts[row]).astype(np.int32))], fields=list(MARKS))
    return pa.ListArray.from_arrays(pa.array(offsets), pairs)


def fingerprints(docs: DataFrame, text_cols: list[str], keep_cols: list[str],
                 gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint one or more text columns of each row.

    Returns ``keep_cols`` and, for each text column, ``<column>_marks``: an array of (hash,
    position in characters). Equal texts have equal marks. A text shorter than a gram has
    one mark for all of it; null and empty texts have none; repeated rows have equal marks; an
    empty table gives no rows; other columns are ignored.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in text_slices(batches, f"text of {text_cols[0]}", 1 << 18):
            columns = {c: batch.column(c) for c in keep_cols}
            for c in text_cols:
                texts = [text or "" for text in batch.column(f"text of {c}").to_pylist()]
                columns[f"{c}_marks"] = winnow(hasher, texts, gram, window)
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join(
        [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep_cols]
        + [f"`{c}_marks` array<struct<hash:bigint,position:int>>" for c in text_cols])
    return (docs.select(*keep_cols, *(F.col(c).alias(f"text of {c}") for c in text_cols))
            .mapInArrow(mark, schema))


def written(marks: pa.Array) -> list[str]:
    """Each text's marks as hexadecimal digits: eight of the hash, eight of the position."""
    pairs = np.column_stack([marks.flatten().field(i).to_numpy() for i in range(2)]).astype(">u4")
    digits = pairs.tobytes().hex()
    ends = 16 * marks.offsets.to_numpy()
    return [digits[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]


def likenesses(one: pa.Array, other: pa.Array) -> np.ndarray:
    """Share of the distinct hashes of two texts that both have, row by row; 1 without any."""
    def distinct(marks: pa.Array) -> np.ndarray:
        row = np.repeat(np.arange(len(marks)), np.diff(marks.offsets.to_numpy()))
        return np.unique(row << 32 | marks.flatten().field(0).to_numpy())

    first, second = distinct(one), distinct(other)
    shared = np.intersect1d(first, second, assume_unique=True) >> 32
    both, every = (np.bincount(x, minlength=len(one))
                   for x in (shared, np.concatenate((first >> 32, second >> 32))))
    return np.where(every == 0, 1.0, both / np.maximum(every - both, 1))


def compare_versions(rows: DataFrame, keep_cols: list[str], text_col: str = "text",
                     edited_col: str = "edited", other_col: str = "next_text") -> DataFrame:
    """Compare each text's fingerprint with those of an edited copy and of another text.

    Returns ``keep_cols``, both fingerprints as text (``fingerprint``, ``edited_fingerprint``)
    and the likenesses ``near_edited`` and ``near_next``, from 0 to 1. Null texts are empty;
    repeated rows give equal results; an empty table gives no rows.
    """
    columns = {"text": text_col, "edited": edited_col, "other": other_col}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in text_slices(batches, "text", 1 << 18):
            text, edited, other = (winnow(hasher, [
                t or "" for t in batch.column(c).to_pylist()], GRAM, WINDOW) for c in columns)
            yield with_columns(
                batch, ["kept"], fingerprint=written(text), edited_fingerprint=written(edited),
                near_edited=likenesses(text, edited), near_next=likenesses(text, other))

    texts = rows.select(F.struct(*keep_cols).alias("kept"),
                        *(F.col(c).alias(name) for name, c in columns.items()))
    kept = texts.schema["kept"].dataType.simpleString()
    return texts.mapInArrow(
        compare, f"kept {kept}, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double").select(
        "kept.*", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
