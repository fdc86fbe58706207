"""Quality rules: text measures, and how much a document resembles trusted text.

Hashed n-gram counts of trusted documents and of the whole corpus give two multinomials.
A document's score is the mean log ratio of the two over its n-grams; documents whose
score falls below a fixed threshold are rejected, without any random draw. The number of
buckets follows the number of distinct n-grams, so that they blend no more in a large corpus
than in a small one.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from lakeops.llm.arrays import (SpanHasher, carried, mixed, per_row, text_slices, unpacked,
                                utf8_bytes, with_columns)
from lakeops.session import materialize

LEAST_BUCKETS = 1 << 16
NGRAMS_PER_BUCKET = 6
SMALLEST = 4096
BLOCK = 1 << 13
COUNTED_AT_ONCE = 1 << 23
TRUSTED_DOCUMENTS = 50_000
THRESHOLD = -0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
#: 0 white space, 1 ASCII punctuation, 2 anything else.
KIND = np.full(256, 2, np.uint8)
KIND[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = 1
KIND[SPACE] = 0

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, " \
           "n_repeat_words bigint"


def runs(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of equal non-zero kind that stay within their text."""
    cut = np.ones(len(kind) + 1, bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    inside = kind[edges[:-1]] > 0 if len(kind) else np.zeros(0, bool)
    return edges[:-1][inside], edges[1:][inside]


def ngrams(hasher: SpanHasher, data: np.ndarray,
           offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all single tokens and neighbouring pairs, and the text each is in."""
    starts, ends = runs(KIND[data], offsets)
    tokens = hasher.spans(starts, ends)
    row = np.searchsorted(offsets, starts, side="right") - 1
    same = row[1:] == row[:-1]
    pairs = mixed(tokens[:-1] * np.uint64(3) + tokens[1:])[same]
    return np.concatenate((tokens, pairs)), np.concatenate((row, row[1:][same]))


def buckets_for(docs: DataFrame, text_col: str = "text") -> int:
    """A power of two that gives each bucket a few of the distinct n-grams.

    Their number follows from how closely the smallest hashes lie.
    """
    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, least = SpanHasher(), np.zeros(0, np.uint64)
        for batch in text_slices(batches, "text"):
            data, offsets = utf8_bytes(batch.column("text"))
            found = mixed(ngrams(hasher.load(data), data, offsets)[0]) >> np.uint64(1)
            if len(least) == SMALLEST:
                found = found[found < least[-1]]
            least = np.unique(np.concatenate((least, found)))[:SMALLEST]
        yield pa.RecordBatch.from_pydict({"hash": least.astype(np.int64)})

    least = [h for h, in docs.select(F.col(text_col).alias("text"))
             .mapInArrow(smallest, "hash bigint").distinct().orderBy("hash")
             .limit(SMALLEST).collect()]
    distinct = len(least) if len(least) < SMALLEST else SMALLEST * 2 ** 63 / (least[-1] + 1)
    buckets = LEAST_BUCKETS
    while buckets * NGRAMS_PER_BUCKET < distinct:
        buckets *= 2
    return buckets


def ngram_counts(docs: DataFrame, trusted: DataFrame, buckets: int, id_col: str = "doc_id",
                 text_col: str = "text",
                 trusted_documents: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Count the n-grams of every document, and of trusted ones, per hash bucket.

    ``trusted`` holds ids of trusted documents; the ``trusted_documents`` of them with the
    smallest id hashes are used. Returns (block, total, trusted, counts), one row for each
    ``BLOCK`` neighbouring buckets; ``counts`` has two floats a bucket, of other and of
    trusted documents.
    """
    chosen = (trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct()
              .orderBy(F.xxhash64("id"), "id").limit(trusted_documents)
              .withColumn("is_trusted", F.lit(True)))
    marked = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(chosen), "id", "left").select("text", "is_trusted"))

    edges = np.arange(0, 2 * buckets + 1, 2 * BLOCK)

    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        """Each number is a bucket's, doubled, and one more for a trusted document."""
        values, times = np.unique(np.concatenate(found), return_counts=True)
        ends = np.searchsorted(values, edges)
        filled = np.flatnonzero(np.diff(ends))
        ends = np.append(ends[filled], len(values))

        def cut(numbers: np.ndarray) -> pa.Array:
            return pa.Array.from_buffers(pa.binary(), len(filled), [
                None, pa.py_buffer((ends * numbers.itemsize).astype(np.int32)),
                pa.py_buffer(numbers)])

        return pa.RecordBatch.from_pydict({
            "block": filled, "places": cut((values % (2 * BLOCK)).astype(np.uint16)),
            "times": cut(times.astype(np.uint32))})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, found = SpanHasher(), [np.zeros(0, np.int64)]
        for batch in text_slices(batches, "text"):
            data, offsets = utf8_bytes(batch.column("text"))
            hashes, row = ngrams(hasher.load(data), data, offsets)
            flags = batch.column("is_trusted").fill_null(False).to_numpy(zero_copy_only=False)
            found.append((hashes % np.uint64(buckets)).astype(np.int64) * 2
                         + flags.astype(bool)[row])
            if sum(map(len, found)) >= COUNTED_AT_ONCE:
                yield counted(found)
                found = [np.zeros(0, np.int64)]
        yield counted(found)

    def summed(block: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "block": [block], "total": [int(counts.sum())], "trusted": [int(counts[1::2].sum())],
            "counts": [counts.astype(np.float32).tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, counts = None, None
        for batch in batches:
            for own, places, times in zip(*(c.to_pylist() for c in batch.columns)):
                if own != block:
                    if block is not None:
                        yield summed(block, counts)
                    block, counts = own, np.zeros(2 * BLOCK, np.int64)
                counts[np.frombuffer(places, np.uint16)] += np.frombuffer(times, np.uint32)
        if block is not None:
            yield summed(block, counts)

    return (marked.mapInArrow(count, "block bigint, places binary, times binary")
            .repartition("block").sortWithinPartitions("block")
            .mapInArrow(add, "block bigint, total bigint, trusted bigint, counts binary"))


def share_log_ratios(counts: DataFrame, buckets: int) -> str:
    """Give every executor a file with the smoothed log ratio of trusted to corpus share.

    It holds one float a bucket, 0 where nothing was counted. Tasks map it into memory, so
    it may be larger than what a task can hold. Returns the file's name.
    """
    counts = materialize(counts)
    total, trusted = counts.agg(F.sum("total"), F.sum("trusted")).first()
    share = (buckets + (trusted or 0)) / (buckets + (total or 0))
    # Spark serves the file from this folder and removes the folder when the session ends.
    handle, path = tempfile.mkstemp(prefix="log-ratios-", dir=SparkFiles.getRootDirectory())
    with os.fdopen(handle, "wb") as file:
        file.truncate(4 * buckets)
        if trusted:
            for block, found in counts.select("block", "counts").toLocalIterator():
                other, chosen = np.frombuffer(found, np.float32).reshape(-1, 2).T
                ratios = np.log((chosen + 2 * share) / (other + chosen + 2) / share)
                file.seek(4 * BLOCK * block)
                file.write(ratios.astype(np.float32).tobytes())
    counts.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def measures(hasher: SpanHasher, data: np.ndarray, offsets: np.ndarray) -> dict:
    """Word, symbol, repeated-line and repeated-phrase counts of each text."""
    space = SPACE[data]
    starts, ends = runs((~space).astype(np.uint8), offsets)
    row = np.searchsorted(offsets, starts, side="right") - 1
    words = hasher.spans(starts, ends)
    rows = len(offsets) - 1

    whole = row[2:] == row[:-2]
    windows = mixed(mixed(words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(5)
                    + words[2:] + row[2:].astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    at = np.flatnonzero(whole)
    _, inverse, times = np.unique(windows[at], return_inverse=True, return_counts=True)
    again = at[times[inverse] > 1]
    repeated = np.zeros(len(words), bool)
    for shift in range(3):
        repeated[again + shift] = True

    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    begin = begin[begin < len(data)]
    line_row = np.searchsorted(offsets, begin, side="right") - 1
    end = np.append(breaks, len(data))[np.searchsorted(breaks, begin)]
    end = np.minimum(end, offsets[line_row + 1])
    filled = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end, line_row = begin[filled], end[filled], line_row[filled]
    lines = hasher.spans(begin, end) + mixed(line_row.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(lines, return_index=True)
    return {
        "n_words": np.bincount(row, minlength=rows),
        "word_chars": per_row(~space & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_row(SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_row, minlength=rows)
        - np.bincount(line_row[first], minlength=rows),
        "n_repeat_words": np.bincount(row[repeated], minlength=rows),
    }


def quality_rules(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", threshold: float = THRESHOLD,
                  min_words: int = MIN_WORDS, buckets: int | None = None,
                  carry: Sequence[str] = ()) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns one row per input row: the id, the measures, ``base_failed`` (fewer than
    ``min_words`` words, or more than half of them in repeated three-word phrases),
    ``kept``, ``score`` (mean log ratio per n-gram, 0 without any) and the columns named in
    ``carry``. A null text is empty and fails; repeated rows are judged alike; an empty table
    gives no rows; without trusted documents every score is 0. Other columns are ignored.
    ``buckets`` follows the corpus unless given.
    """
    buckets = buckets or buckets_for(docs, text_col)
    name = share_log_ratios(ngram_counts(docs, trusted, buckets, id_col, text_col), buckets)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio, hasher = np.memmap(SparkFiles.get(name), np.float32, "r"), SpanHasher()
        for batch in text_slices(batches, "text"):
            data, offsets = utf8_bytes(batch.column("text"))
            found = measures(hasher.load(data), data, offsets)
            hashes, row = ngrams(hasher, data, offsets)
            total = np.bincount(row, weights=ratio[hashes % np.uint64(buckets)],
                                minlength=batch.num_rows)
            score = total / np.maximum(np.bincount(row, minlength=batch.num_rows), 1)
            failed = (found["n_words"] < min_words) | (
                100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
            yield with_columns(batch, ["id", "rest"], **found, base_failed=failed,
                               kept=~failed & (score >= threshold), score=score)

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), carried(carry))
    rest = texts.schema["rest"].dataType.simpleString()
    return unpacked(texts.mapInArrow(
        judge, f"id {kind}, rest {rest}, {MEASURES}, base_failed boolean, kept boolean, "
               "score double"), id_col, carry)
