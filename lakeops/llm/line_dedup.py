"""Line deduplication through a sharded minimal perfect hash.

Long lines found in many documents are boilerplate. Their hashes are indexed by minimal
perfect hash functions, one per shard, whose slots hold a fingerprint, the line's document
count and the document that keeps it. Documents send the hashes of their long lines to
the shards' arrays, and get back those to drop.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from lakeops.llm.arrays import carried, mixed, text_slices, unpacked, with_columns
from lakeops.session import materialize

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
SHARD_LINES = 1 << 16
LEAST_COPIES = 16


def line_keys(text: bytes) -> list[bytes]:
    """Each line without white space at its ends and with A-Z in lower case."""
    return [line.strip() for line in text.lower().split(b"\n")]


def long_enough(key: bytes, min_length: int) -> bool:
    return len(key) >= min_length and (key.isascii() or len(key.decode()) >= min_length)


def line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """(id, high, low): 128-bit hashes of each document's distinct long lines."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            digests, counts = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                keys = {k for k in line_keys(text or b"") if long_enough(k, min_length)}
                digests += [xxhash.xxh3_128_digest(k) for k in keys]
                counts.append(len(keys))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(np.repeat(np.arange(batch.num_rows), counts)),
                "high": halves[:, 0].copy(), "low": halves[:, 1].copy()})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(read, f"id {kind}, high bigint, low bigint")


def perfect_hash(keys: np.ndarray) -> tuple[list, np.ndarray]:
    """A minimal perfect hash of distinct 64-bit keys and the slot of each key.

    Level by level, keys that land alone in a bit array own their bit; the others go on to
    the next level. A key's slot is the rank of its bit.
    """
    levels, slots, left, taken = [], np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
    while len(left):
        size = 2 * len(left) + 1
        place = positions(keys[left], len(levels), size)
        alone = np.bincount(place, minlength=size) == 1
        levels.append((np.packbits(alone), size, taken))
        settled = alone[place]
        slots[left[settled]] = taken + np.cumsum(alone)[place[settled]] - 1
        taken += int(alone.sum())
        left = left[~settled]
    return levels, slots


def positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mixed(keys.astype(np.uint64) + seed) % np.uint64(size)).astype(np.int64)


def find_slots(levels: list, keys: np.ndarray) -> np.ndarray:
    """Slots of the keys; keys that were never indexed get any slot or -1."""
    slots, left = np.full(len(keys), -1), np.arange(len(keys))
    for level, (bits, size, taken) in enumerate(levels):
        alone = np.unpackbits(bits, count=size)
        place = positions(keys[left], level, size)
        settled = alone[place] == 1
        slots[left[settled]] = taken + np.cumsum(alone, dtype=np.int64)[place[settled]] - 1
        left = left[~settled]
    return slots


def build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    """One shard's index: hash levels and the arrays of fingerprints, counts and keepers."""
    lines = lines.drop_duplicates(["high", "low"])
    _, clash = np.unique(lines["high"], return_index=True)
    rest = lines.drop(lines.index[clash])
    lines = lines.iloc[clash]
    levels, slots = perfect_hash(lines["high"].to_numpy())
    order = np.argsort(slots)
    arrays = [lines[c].to_numpy()[order] for c in ("low", "documents", "keeper")]
    extra = {(r.high, r.low): r.keeper for r in rest.itertuples()}
    return pd.DataFrame({"shard": lines["shard"].iloc[:1],
                         "arrays": [pickle.dumps((levels, arrays, extra))]})


def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look line hashes up in the arrays of their shard, which come before them."""
    shard, index = None, None
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(shards)) + 1), batch.num_rows]
        for start, stop in zip(edges, edges[1:]):
            rows = batch.slice(start, stop - start)
            if not rows.num_rows:
                continue
            if shards[start] != shard:
                shard, index = shards[start], None
            if rows.column("arrays")[0].is_valid:
                index = pickle.loads(rows.column("arrays")[0].as_py())
                rows = rows.slice(1)
                while rows.num_rows and rows.column("arrays")[0].is_valid:
                    rows = rows.slice(1)
            if index is None or not rows.num_rows:
                continue
            levels, (low_halves, _, keepers), extra = index
            high, low = (rows.column(c).to_numpy() for c in ("high", "low"))
            slots = find_slots(levels, high)
            found = (slots >= 0) & (low_halves[slots] == low)
            keeper = pa.array(keepers[slots], from_pandas=True)
            ids = rows.column("id")
            drop = found & (pa.compute.not_equal(ids, keeper).fill_null(True)
                            .to_numpy(zero_copy_only=False))
            for i in np.flatnonzero(~found) if extra else ():
                other = extra.get((high[i], low[i]))
                drop[i] = other is not None and other != ids[int(i)].as_py()
            at = np.flatnonzero(drop)
            yield pa.RecordBatch.from_pydict(
                {"id": ids.take(at), "high": high[at], "low": low[at]})


def dropped_lines(docs: DataFrame, min_length: int, min_documents: int) -> DataFrame:
    """(id, dropped): hashes of the lines that each document loses."""
    hashes = line_hashes(docs, min_length)
    common = materialize(
        hashes.groupBy("high", "low")
        .agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents))
    shards = common.count() // SHARD_LINES + 1
    shard = F.pmod(F.col("low"), F.lit(shards)).cast("int").alias("shard")
    # With few common lines, enough copies of their arrays keep every shuffle partition busy.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = max(LEAST_COPIES, partitions // shards)
    index = (common.select(shard, "high", "low", "documents", "keeper")
             .groupBy("shard").applyInPandas(build_shard, "shard int, arrays binary")
             .select("shard", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"),
                     "arrays"))
    routed = (hashes.select(shard, F.pmod(F.xxhash64("id"), F.lit(copies)).cast("int")
                            .alias("copy"), "id", "high", "low")
              .unionByName(index, allowMissingColumns=True)
              .repartition("shard", "copy")
              .sortWithinPartitions("shard", F.col("arrays").isNull()))
    kind = docs.schema["id"].dataType.simpleString()
    return (routed.select("shard", "id", "high", "low", "arrays")
            .mapInArrow(probe, f"id {kind}, high bigint, low bigint")
            .groupBy("id").agg(F.collect_set(F.struct("high", "low")).alias("dropped")))


def line_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS,
               carry: Sequence[str] = ()) -> DataFrame:
    """Drop long lines that many documents share, except in the last of those documents.

    A line's key is the line without white space at its ends and with A-Z lower-cased.
    Keys of at least ``min_length`` characters found in ``min_documents`` rows or more lose
    their lines everywhere but in the largest id holding them. Returns one row per input
    row: the id, ``kept_text``, ``n_lines`` (before dropping), ``n_dropped`` and the columns
    named in ``carry``. A null or empty text is one empty line; rows with a null id lose
    nothing; rows that share an id keep or lose a line together; an empty table gives no rows;
    other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), carried(carry))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            kept, lines, dropped = [], [], []
            for text, drops in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                   batch.column("dropped")):
                text = text or b""
                gone = {np.array([d["high"], d["low"]]).tobytes() for d in drops.as_py() or ()}
                if gone:
                    stay = [line for line, key in zip(text.split(b"\n"), line_keys(text))
                            if not (long_enough(key, min_length)
                                    and xxhash.xxh3_128_digest(key) in gone)]
                    kept.append(b"\n".join(stay).decode())
                    lines.append(text.count(b"\n") + 1)
                    dropped.append(lines[-1] - len(stay))
                else:
                    kept.append(text.decode())
                    lines.append(text.count(b"\n") + 1)
                    dropped.append(0)
            yield with_columns(batch, ["id", "rest"], kept_text=kept, n_lines=lines,
                               n_dropped=dropped)

    kind = docs.schema[id_col].dataType.simpleString()
    rest = texts.schema["rest"].dataType.simpleString()
    dropped = dropped_lines(texts.select("id", "text"), min_length, min_documents)
    return unpacked(texts.join(dropped, "id", "left").mapInArrow(
        rebuild, f"id {kind}, rest {rest}, kept_text string, n_lines bigint, n_dropped bigint"),
        id_col, carry)
