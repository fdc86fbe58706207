"""Bringing large files up to date by copying only the parts that changed.

Files are cut where their own content says so: wherever a hash of the last 64 bytes has ten
zero bits, about every kilobyte. An insertion therefore moves the parts behind it, but doesn't
change them. Parts are compared by their hashes in a join; neighbouring parts that stand
side by side in the old file too count as one. A task then builds each new file from old and
copied parts, and checks it before it takes the old one's place.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.session import materialize, ship_by_value
from lakeops.sources.files import CHUNK_BYTES, _filesystem, list_tree

ship_by_value(__name__)

LOOK_BACK = 64
CUT_BITS = np.uint64((1 << 10) - 1 << 54)
#: Parts without any cut in them, such as long runs of one byte, end after this many bytes.
LONGEST = 8192
#: Bytes of a file whose parts one task finds.
RANGE_BYTES = 64 << 20
PARTS_SCHEMA = "name string, start bigint, length int, hash binary"
BYTE_HASHES = np.frombuffer(b"".join(
    hashlib.blake2b(bytes([b]), digest_size=8).digest() for b in range(256)), "<u8")


class DamagedCopy(OSError):
    """A rebuilt file differs from its source."""


def cuts(data: bytes) -> np.ndarray:
    """Places after which a part ends. Each depends on the ``LOOK_BACK`` bytes before it only."""
    sums, width = BYTE_HASHES[np.frombuffer(data, np.uint8)], 1
    while width < LOOK_BACK and len(sums) > width:
        longer = sums.copy()
        longer[width:] += sums[:-width] << np.uint64(width)
        sums, width = longer, 2 * width
    return np.flatnonzero((sums & CUT_BITS) == 0) + 1


def parts_of(file, size: int, begin: int, end: int) -> Iterator[tuple[int, int, bytes]]:
    """(start, length, hash) of the parts of an open file that begin between two places."""
    context = min(begin, LOOK_BACK)
    start, at, kept = (0 if begin == 0 else None), begin, b""
    file.seek(begin - context)
    before = file.read(context)
    if context and len(cuts(before)) and cuts(before)[-1] == context:
        start = begin
    while at < size:
        block = file.read(min(CHUNK_BYTES, size - at))
        places = cuts(before + block) - len(before) + at
        edges = places[places > at].tolist() + ([size] if at + len(block) == size else [])
        kept, offset = kept + block, at - len(kept)
        for edge in dict.fromkeys(edges):
            while start is not None and start < edge:
                if start >= end:
                    return
                length = min(edge - start, LONGEST)
                part = kept[start - offset:start - offset + length]
                yield start, length, hashlib.blake2b(part, digest_size=16).digest()
                start += length
            start = edge
        if start is None or start >= end:
            if at + len(block) >= end and start is not None:
                return
        kept = kept[(at + len(block) if start is None else start) - offset:]
        before, at = (before + block)[-LOOK_BACK:], at + len(block)


def file_parts(files: DataFrame, root: str) -> DataFrame:
    """The parts of all listed files below ``root``; long files are read by several tasks."""
    ranges = files.where("length > 0").select("name", "length", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(RANGE_BYTES).cast("bigint")))
        .alias("begin"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = _filesystem(root)
        for batch in batches:
            for name, size, begin in batch.itertuples(index=False):
                with fs.open_input_file(f"{base}/{name}") as file:
                    yield pd.DataFrame(
                        [(name, *part) for part in parts_of(file, size, begin,
                                                            begin + RANGE_BYTES)],
                        columns=["name", "start", "length", "hash"])

    spread = ranges.repartition(4 * files.sparkSession.sparkContext.defaultParallelism,
                                "name", "begin")
    return spread.mapInPandas(read, PARTS_SCHEMA)


def recipes(new: DataFrame, old: DataFrame) -> DataFrame:
    """For each new file, the stretches it consists of: where each starts, its length, and
    where the old file of that name has it (null if it doesn't)."""
    held = old.groupBy("name", "hash", "length").agg(F.min("start").alias("old_start"))
    order = Window.partitionBy("name").orderBy("start")
    shift = F.col("old_start") - F.col("start")
    return (new.join(held, ["name", "hash", "length"], "left").select(
                "name", "start", "length", "old_start", shift.alias("shift"))
            .withColumn("new_stretch", (~F.col("shift").eqNullSafe(F.lag("shift").over(order)))
                        .cast("int"))
            .withColumn("stretch", F.sum("new_stretch").over(order))
            .groupBy("name", "stretch")
            .agg(F.min("start").alias("start"), F.sum("length").alias("length"),
                 F.min("old_start").alias("old_start"))
            .groupBy("name").agg(F.sort_array(F.collect_list(
                F.struct("start", "length", "old_start"))).alias("stretches")))


def _md5(fs: pafs.FileSystem, path: str) -> str:
    digest = hashlib.md5()
    with fs.open_input_stream(path) as file:
        while block := file.read(CHUNK_BYTES):
            digest.update(block)
    return digest.hexdigest()


def _rebuild(sfs, source: str, dfs, target: str, stretches: list, length: int) -> tuple:
    """Build the new file beside the old one, check it and swap them; returns its MD5 and the
    bytes copied from the source."""
    parent, _, leaf = target.rpartition("/")
    dfs.create_dir(parent, recursive=True)
    temp = f"{parent}/.{leaf}.{uuid.uuid4().hex}.part"
    digest, written, sent = hashlib.md5(), 0, 0
    is_there = dfs.get_file_info(target).type != pafs.FileType.NotFound
    old = dfs.open_input_file(target) if is_there else None
    try:
        with sfs.open_input_file(source) as new, dfs.open_output_stream(temp) as out:
            for stretch in stretches:
                kept = stretch["old_start"] is not None
                file, left = (old, stretch["length"]) if kept else (new, stretch["length"])
                file.seek(stretch["old_start"] if kept else stretch["start"])
                while left and (block := file.read(min(left, CHUNK_BYTES))):
                    digest.update(block)
                    out.write(block)
                    left, written = left - len(block), written + len(block)
                    sent += 0 if kept else len(block)
    finally:
        if old is not None:
            old.close()
    if (written, digest.hexdigest()) != (length, _md5(sfs, source)):
        dfs.delete_file(temp)  # the wrong copy this call made
        raise DamagedCopy(f"the rebuilt {target} differs from its source")
    dfs.move(temp, target)
    return digest.hexdigest(), sent


def sync_changed_parts(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Make every file of ``source_root`` equal below ``target_root``, and report each one:
    (name, length, md5, bytes_sent).

    Only parts that the target's old file lacks are copied. Equal files are left alone, so a
    second run sends nothing. Files that only the target has stay. Evaluate the result once;
    each evaluation synchronizes.
    """
    files = materialize(list_tree(spark, source_root).select("name", "length"))
    fs, base = _filesystem(target_root)
    there = fs.get_file_info(base).type != pafs.FileType.NotFound
    old = (list_tree(spark, target_root).join(files.select("name"), "name", "left_semi") if there
           else files.limit(0)).select("name", F.col("length").alias("old_length"))
    plan = recipes(file_parts(files, source_root),
                   file_parts(old.withColumnRenamed("old_length", "length"), target_root))
    work = materialize(files.join(plan, "name", "left").join(old, "name", "left"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (sfs, sbase), (dfs, dbase) = _filesystem(source_root), _filesystem(target_root)
        for batch in batches:
            for row in batch.itertuples(index=False):
                source, target = f"{sbase}/{row.name}", f"{dbase}/{row.name}"
                stretches = [] if row.stretches is None else [*row.stretches]
                md5, sent = None, 0
                if row.old_length == row.length and all(
                        s["old_start"] is not None for s in stretches):
                    md5 = _md5(dfs, target)
                if md5 is None or md5 != _md5(sfs, source):
                    md5, sent = _rebuild(sfs, source, dfs, target, stretches, row.length)
                yield pd.DataFrame({"name": [row.name], "length": [row.length], "md5": [md5],
                                    "bytes_sent": [sent]})

    return (work.repartition(4 * spark.sparkContext.defaultParallelism, "name")
            .mapInPandas(run, "name string, length bigint, md5 string, bytes_sent bigint"))
