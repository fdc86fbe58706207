"""Packing documents into training sequences by minimum bin slack.

Documents become pieces of at most one sequence's length. How well pieces fit together
depends on their lengths alone, so packing works on the number of pieces per length: the
longest length left and a subset-sum over the others give the fullest feasible sequence,
which is used as often as the counts allow. Spark then hands every piece its place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lakeops.llm.arrays import text_slices
from lakeops.llm.word_ids import WordIds
from lakeops.session import materialize

CAPACITY = 2048
END_ID = 0
GROUP_ROWS = 20_000


def fullest(counts: dict[int, int], room: int) -> Counter:
    """The available lengths whose sum comes closest to ``room`` from below.

    Bit s of ``reach`` says that some choice of the lengths so far sums to s.
    """
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            grown = (reach | reach << length) & mask
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
        if reach >> room:
            break
    left, chosen = reach.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen[length] += 1
            left -= length
    return chosen


def fill_patterns(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """Sequences that use up ``counts`` (pieces per length): how often, and with what."""
    counts, patterns = {n: c for n, c in counts.items() if c}, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        pattern = fullest(counts, capacity - longest)
        pattern[longest] += 1
        counts[longest] += 1
        times = min(counts[n] // k for n, k in pattern.items())
        patterns.append((times, pattern))
        for n, k in pattern.items():
            counts[n] -= times * k
            if not counts[n]:
                del counts[n]
    return patterns


def token_pieces(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id",
                 text_col: str = "text", capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Token ids of every document and its end id, cut into pieces of ``capacity`` tokens.

    Returns per piece: the id, ``piece``, ``start`` (ids before it), ``length``,
    ``ids_crc32`` (of the little-endian 32-bit ids) and, ``with_ids``, the ids themselves.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(vocabulary.value)
        for batch in text_slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            row, start, size, crc, ids = [], [], [], [], []
            for i, found in enumerate(words.encode(texts)):
                found += end
                for at in range(0, len(found), width):
                    part = found[at:at + width]
                    row.append(i)
                    start.append(at // 4)
                    size.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, np.int32))
            columns = {"id": batch.column("id").take(pa.array(row)),
                       "piece": pa.array([s // capacity for s in start], pa.int32()),
                       "start": start, "length": size, "ids_crc32": crc}
            if with_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, schema + ", ids array<int>" * with_ids)
            .withColumnRenamed("id", id_col))


def pack(pieces: DataFrame, id_col: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, without gaps.

    ``pieces`` needs ``length`` (1 to ``capacity``) and ``piece`` beside the id. Only the
    number of pieces per length, ``capacity`` numbers at most, reaches the driver.
    """
    pieces = materialize(pieces)
    counts = dict(pieces.groupBy("length").count().collect())
    places, first = [], 0
    taken: Counter = Counter()
    for times, pattern in fill_patterns(counts, capacity):
        offset = 0
        for length, uses in sorted(pattern.items(), reverse=True):
            until = taken[length] + times * uses
            places.append((length, taken[length], until, uses, first, offset))
            taken[length] = until
            offset += length * uses
        first += times
    plan = pieces.sparkSession.createDataFrame(
        places, "length bigint, since bigint, until bigint, uses bigint, first bigint, "
                "place bigint")

    groups = sum(counts.values()) // GROUP_ROWS + 1
    grouped = pieces.withColumn(
        "group_no", F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group_no")
    sizes = (grouped.groupBy("length", "group_no").count()
             .withColumn("earlier", F.sum("count").over(before) - F.col("count"))
             .drop("count"))
    own = Window.partitionBy("length", "group_no").orderBy(id_col, "piece", "ids_crc32")
    ranked = (grouped.withColumn("nth", F.row_number().over(own))
              .join(sizes, ["length", "group_no"])
              .withColumn("rank", F.col("earlier") + F.col("nth") - 1))
    within = F.col("rank") - F.col("since")
    return (ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"])
                        & (F.col("rank") >= F.col("since")) & (F.col("rank") < F.col("until")))
            .select(*(pieces[c] for c in pieces.columns),
                    (F.col("first") + F.floor(within / F.col("uses"))).alias("sequence_id"),
                    (F.col("place") + within % F.col("uses") * ranked["length"])
                    .alias("offset")))


def pack_documents(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = CAPACITY,
                   end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenize documents and pack them into as few sequences of ``capacity`` as possible.

    Only documents longer than a sequence are cut. Null and empty texts are one end id;
    repeated rows are packed each; an empty table gives no rows; other columns are ignored.
    """
    return pack(token_pieces(docs, vocabulary_file, id_col, text_col, capacity, end_id,
                             with_ids), id_col, capacity)
