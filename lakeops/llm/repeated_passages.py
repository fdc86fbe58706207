"""Removal of passages that repeat byte for byte, by a depth-limited radix sort.

Every stretch of ``LENGTH`` bytes is a suffix cut at that depth. Sorting them by one digit
after the other, dropping those that are alone, leaves groups of equal stretches. The first
digit is an anchor: the smallest hash of any ``GRAM`` bytes inside the stretch. Neighbouring
stretches mostly share theirs, so texts send one row per anchor instead of one per byte,
and only for anchors that occur again somewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakeops.llm.arrays import (SpanHasher, mixed, position, smallest_in_windows, text_slices,
                                utf8_bytes, with_columns)
from lakeops.session import materialize

LENGTH = 100
GRAM = 40
BLOCK_BYTES = 4 << 20


def anchors(hasher: SpanHasher, data: np.ndarray, offsets: np.ndarray,
            length: int) -> tuple[np.ndarray, ...]:
    """Anchor hashes and positions, and the first and last stretch that has each anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none, none
    hashes = hasher.load(data).spans(slice(0, len(data) - GRAM + 1), slice(GRAM, None))
    place = position(smallest_in_windows(hashes, length - GRAM + 1))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(row[:len(place)] == row[length - 1:])
    place = place[starts]
    edge = np.flatnonzero(place[1:] != place[:-1])
    first = starts[np.append(0, edge + 1)] if len(starts) else none
    last = starts[np.append(edge, len(starts) - 1)] if len(starts) else none
    place = place[np.append(0, edge + 1)] if len(starts) else none
    return hashes[place], place, first, last


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All integers of the given ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def group_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors that occur twice or more among a bucket's rows.

    Of an anchor seen once, its place is kept until another comes; of a frequent one no
    more than that is kept either.
    """
    bucket, state = None, None
    for batch in batches:
        buckets = batch.column("bucket").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(buckets)) + 1), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            rows = batch.slice(a, b - a)
            codes, ids, places = (rows.column(c).flatten() for c in ("codes", "ids", "places"))
            codes, told = codes.to_numpy(), np.zeros(len(codes), bool)
            if buckets[a] == bucket:
                codes = np.concatenate((state[0], codes))
                ids = pa.concat_arrays([state[1], ids])
                places = pa.concat_arrays([state[2], places])
                told = np.concatenate((state[3], told))
            bucket = buckets[a]
            order = np.argsort(codes, kind="stable")
            ranked = codes[order]
            first = np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)]
            alone = first & np.append(first[1:], True)[:len(ranked)]
            out = order[~alone & ~told[order]]
            yield pa.RecordBatch.from_pydict({"id": ids.take(out), "place": places.take(out)})
            keep = order[first]
            state = (codes[keep], ids.take(keep), places.take(keep),
                     told[keep] | ~alone[first])


class SeenHashes:
    """A growing set of hashes, kept as sorted runs that are merged once they are alike in size.

    Each hash is merged a logarithmic number of times, however many blocks add to the set.
    """

    def __init__(self) -> None:
        self.runs: list[np.ndarray] = []

    def add(self, hashes: np.ndarray) -> None:
        self.runs.append(np.sort(hashes))
        while len(self.runs) > 1 and len(self.runs[-2]) < 2 * len(self.runs[-1]):
            self.runs.append(np.sort(np.concatenate((self.runs.pop(), self.runs.pop())),
                                     kind="stable"))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found, order = np.zeros(len(hashes), bool), np.argsort(hashes)
        ranked = hashes[order]
        for run in filter(len, self.runs):
            at = np.minimum(np.searchsorted(run, ranked), len(run) - 1)
            found[order] |= run[at] == ranked
        return found


class Stretches:
    """Rows of one or more anchors, in order of anchor and text, with their repeats found."""

    def __init__(self, rows: pa.Table, length: int, hasher: SpanHasher) -> None:
        self.rows, self.length = rows.combine_chunks(), length
        data, self.offsets = utf8_bytes(self.column("body"))
        self.hasher = hasher.load(data)
        self.key = self.column("key").to_numpy().astype(np.uint64)
        self.lead = self.column("lead").to_numpy()

    def column(self, name: str) -> pa.Array:
        return self.rows.column(name).combine_chunks()

    def repeated(self, anchor: np.uint64 | None,
                 seen: SeenHashes) -> tuple[np.ndarray, np.ndarray, SeenHashes]:
        """Rows and offsets of stretches with an equal one before them.

        ``seen`` holds the stretches that earlier blocks had under ``anchor``. The third
        value is the same for this block's last anchor, which the next block may go on with.
        """
        begin, end = self.offsets[:-1], self.offsets[1:]
        place = mixed(self.key + mixed(self.lead.astype(np.uint64)))
        _, whole = np.unique(self.hasher.spans(begin, end) + place, return_index=True)
        again = np.ones(len(begin), bool)
        again[whole] = False
        whole = np.sort(whole)
        sizes = end - begin - self.length + 1
        at = ranges(begin[whole], sizes[whole])
        row = np.repeat(whole, sizes[whole])
        shared = self.key[row] == self.key[-1]
        if anchor == self.key[0]:
            shared |= self.key[row] == anchor
        # The first digit is the anchor and its place in the stretch, then halves of bytes.
        group = mixed(self.key[row] + (self.lead[row] - at + begin[row]).astype(np.uint64))
        left, half = np.arange(len(at)), self.length // 2
        for start, stop in ((0, half), (half, self.length)):
            group = mixed(group + self.hasher.spans(at[left] + start, at[left] + stop))
            order = np.argsort(group, kind="stable")
            ranked = group[order]
            first = np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)]
            alone = first & np.append(first[1:], True)[:len(ranked)]
            later = np.zeros(len(left), bool)
            later[order[~first]] = True
            # Stretches of an anchor that other blocks have too are sorted to the end.
            kept = np.sort(order[~alone | shared[left[order]]])
            left, group, later = left[kept], group[kept], later[kept]
        if anchor == self.key[0]:
            old = np.flatnonzero(self.key[row[left]] == anchor)
            later[old] |= seen.holds(group[old])
        if anchor != self.key[-1]:
            seen = SeenHashes()
        seen.add(group[~later & (self.key[row[left]] == self.key[-1])])
        copied, found = np.flatnonzero(again), left[later]
        return (np.concatenate((row[found], np.repeat(copied, sizes[copied]))),
                np.concatenate((at[found] - begin[row[found]],
                                ranges(np.zeros(len(copied), np.int64), sizes[copied]))), seen)


def find_repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(id, start, end) of bytes that also stand earlier, from rows sorted by anchor and text.

    Rows are taken in blocks. Of an anchor that goes on in the next block, only the hashes
    of its distinct stretches are kept.
    """
    hasher, waiting, size, anchor, seen = SpanHasher(), [], 0, None, SeenHashes()

    def work() -> Iterator[pa.RecordBatch]:
        nonlocal anchor, seen
        block = Stretches(pa.Table.from_batches(waiting), length, hasher)
        row, offset, seen = block.repeated(anchor, seen)
        anchor = block.key[-1]
        at = np.unique(row * (1 << 32) + offset)
        cut = np.flatnonzero(np.diff(at) != 1)
        first, last = np.append(0, cut + 1), np.append(cut, len(at) - 1)
        if len(at):
            row, start = at[first] >> 32, at[first] & 0xFFFFFFFF
            begin = block.column("first").to_numpy()[row]
            yield pa.RecordBatch.from_pydict({
                "id": block.column("id").take(pa.array(row)), "start": begin + start,
                "end": begin + (at[last] & 0xFFFFFFFF) + length})

    for batch in text_slices(batches, "body"):
        waiting.append(batch)
        size += batch.column("body").nbytes
        if size >= BLOCK_BYTES:
            yield from work()
            waiting, size = [], 0
    if waiting:
        yield from work()


def union_of(spans: list[dict]) -> list[list[int]]:
    """Overlapping and touching spans joined."""
    joined: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return joined


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by ``length`` bytes that also start earlier.

    Earlier means in a text with a smaller id, or before in the same text. Returns the id,
    ``kept`` (the remaining UTF-8 bytes, which may split a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed runs). ``length`` must exceed the anchor's 40
    bytes. Null and empty texts keep nothing and lose nothing. Equal rows count as one text and
    each return what is left of it; different texts under one id are ordered by their hashes.
    Rows without an id are left out; other columns are ignored; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")
                       ).where("id is not null")
    texts, plain_id = rows, F.col("id")
    if not rows.groupBy("id").count().where("count > 1").isEmpty():
        rows = rows.withColumn("id", F.struct("id", F.xxhash64("text").alias("text_hash")))
        texts, plain_id = rows.dropDuplicates(["id"]), F.col("id.id")
    kind = rows.schema["id"].dataType.simpleString()
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in text_slices(batches, "text", 4 << 20):
            data, offsets = utf8_bytes(batch.column("text"))
            hashes, place, _, _ = anchors(hasher, data, offsets, length)
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            row = np.searchsorted(offsets, place[order], side="right") - 1
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1)).astype(np.int32)
            lists = {"codes": pa.array((hashes[order] >> np.uint64(32)).astype(np.uint32)
                                       .view(np.int32)),
                     "ids": batch.column("id").take(pa.array(row)),
                     "places": pa.array((place[order] - offsets[row]).astype(np.int32))}
            yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets)} | {
                c: pa.ListArray.from_arrays(pa.array(ends), v) for c, v in lists.items()})

    marked = materialize(
        texts.mapInArrow(list_anchors, f"bucket bigint, codes array<int>, ids array<{kind}>, "
                                       "places array<int>")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(group_anchors, f"id {kind}, place int")
        .groupBy("id").agg(F.collect_list("place").alias("places")))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in text_slices(batches, "text"):
            data, offsets = utf8_bytes(batch.column("text"))
            hashes, place, first, last = anchors(hasher, data, offsets, length)
            marks = batch.column("places")
            wanted = marks.flatten().to_numpy() + np.repeat(
                offsets[:-1], pa.compute.list_value_length(marks).to_numpy())
            chosen = np.isin(place, wanted)
            hashes, place, first, last = (x[chosen] for x in (hashes, place, first, last))
            row = np.searchsorted(offsets, place, side="right") - 1
            sizes = last - first + length
            ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
            body = pa.Array.from_buffers(pa.binary(), len(sizes), [
                None, pa.py_buffer(ends), pa.py_buffer(data[ranges(first, sizes)])])
            yield pa.RecordBatch.from_pydict({
                "key": hashes.astype(np.int64), "id": batch.column("id").take(pa.array(row)),
                "first": first - offsets[row], "lead": place - first, "body": body})

    spans = (texts.join(marked, "id").mapInArrow(
                 send, f"key bigint, id {kind}, first bigint, lead bigint, body binary")
             .repartition("key").sortWithinPartitions("key", "id", "first")
             .mapInArrow(lambda batches: find_repeats(batches, length),
                         f"id {kind}, start bigint, end bigint")
             .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            kept, sizes, removed, runs = [], [], [], []
            for text, found in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                   batch.column("spans").to_pylist()):
                text, gone = text or b"", union_of(found or [])
                edges = [0, *(edge for span in gone for edge in span), len(text)]
                kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])]))
                sizes.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                runs.append(len(gone))
            yield with_columns(batch, ["id"], kept=pa.array(kept, pa.binary()), n_bytes=sizes,
                               n_removed=removed, n_spans=runs)

    return (rows.join(spans, "id", "left")
            .mapInArrow(cut, f"id {kind}, kept binary, n_bytes bigint, n_removed bigint, "
                             "n_spans bigint")
            .select(plain_id.alias(id_col), "kept", "n_bytes", "n_removed", "n_spans"))
