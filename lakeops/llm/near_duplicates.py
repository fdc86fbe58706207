"""Near-duplicate documents by order MinHash, checked by banded alignment.

Phrases of five words are labelled with how often they occurred before. Each sketch takes
the few labelled phrases with the smallest hashes and keeps them in text order, so documents
that agree on a sketch share phrases in the same order. They are candidates, and an
alignment of their words decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from lakeops.llm.arrays import SpanHasher, mixed, text_slices, utf8_bytes, with_columns
from lakeops.llm.components import components
from lakeops.llm.quality_rules import SPACE, runs
from lakeops.session import materialize

PHRASE = 5
SKETCHES = 20
SAMPLED = 2
SIMILARITY = 0.8
MEMBERS_PER_TASK = 2000
PART_BYTES = 1 << 21
BRIEF = 4096
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_hashes(hasher: SpanHasher, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and where each text's words start."""
    data, offsets = utf8_bytes(texts)
    starts, ends = runs((~SPACE[data]).astype(np.uint8), offsets)
    return hasher.load(LOWER[data]).spans(starts, ends), np.searchsorted(starts, offsets)


def phrases(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, or of all words where there are fewer."""
    count = max(len(words) - size + 1, min(len(words), 1))
    total = np.zeros(count, np.uint64)
    for i in range(min(size, len(words))):
        total = mixed(total * np.uint64(31) + words[i:i + count])
    return total


def labelled(found: np.ndarray) -> np.ndarray:
    """Tell repeated phrases apart by their occurrence number; first ones stay as they are."""
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    if len(first) == len(found):
        return found
    number = np.arange(len(found)) - np.repeat(first, np.diff(np.append(first, len(found))))
    out = np.empty_like(found)
    out[order] = ranked + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return out


class OrderMinHash:
    """Sketches of word sequences: smallest labelled phrases, in text order."""

    def __init__(self, sketches: int, sampled: int, phrase: int) -> None:
        self.factors = np.random.default_rng(7).integers(
            1, 1 << 63, sketches, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.sampled, self.phrase = sampled, phrase

    def __call__(self, words: np.ndarray) -> np.ndarray:
        found = labelled(phrases(words, self.phrase))
        out = np.zeros(len(self.factors), np.uint64)
        block = max(1, 1_000_000 // max(len(found), 1))
        for at in range(0, len(out), block):
            hashes = found * self.factors[at:at + block, None]
            if len(found) > self.sampled:
                chosen = np.argpartition(hashes, self.sampled - 1, axis=1)[:, :self.sampled]
                chosen.sort(axis=1)
                hashes = np.take_along_axis(hashes, chosen, axis=1)
            for column in hashes.T:
                out[at:at + block] = mixed(out[at:at + block] * np.uint64(31) + column)
        return out.astype(np.int64)


def close(one: np.ndarray, other: np.ndarray, similarity: float) -> bool:
    """Whether two word sequences differ by few enough edits for their longer length.

    Only a band of the alignment table is worked out, as wide as those edits allow.
    """
    n, m = len(one), len(other)
    most = int((1 - similarity) * max(n, m) + 1e-9)
    if abs(n - m) > most:
        return False
    if max(n, m) - np.isin(labelled(one), labelled(other)).sum() > most:
        return False
    in_bits = most < n and max(n, m) <= BRIEF
    return (aligned_in_bits(one.tolist(), other.tolist(), most) if in_bits
            else aligned_by_reach(one, other, most))


def aligned_in_bits(one: list[int], other: list[int], most: int) -> bool:
    """Whether at most ``most`` edits make ``one`` into ``other``; it has more words than that.

    A column of the band is two integers, whose bits tell where the next row's distance is
    one more or one less. The distance is followed down the band's lower edge to the last
    row, then along it.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << 2 * most + 1) - 1
    more, less, distance = full >> most << most, 0, most
    edge = len(one) - most
    for column, word in enumerate(other):
        same = places.get(word, 0)
        same = (same >> column - most if column > most else same << most - column) & full
        level = ((same & more) + more ^ more | same | less) & full
        right_more, right_less = less | full ^ (level | more), level & more
        if column < edge:
            distance += not level >> 2 * most
        else:
            row = 2 * most - 1 - column + edge
            distance += (right_more >> row & 1) - (right_less >> row & 1)
        if distance > most + len(other) - max(column + 1, edge):
            return False
        level >>= 1
        more, less = right_less | full ^ (level | right_more), level & right_more
    return distance <= most


def aligned_by_reach(one: np.ndarray, other: np.ndarray, most: int) -> bool:
    """The same for long texts: how far each diagonal of the band gets with so many edits."""
    n, m = len(one), len(other)
    one, other = np.append(one, 1), np.append(other, 2)
    diagonals = np.arange(-most, most + 1)
    reach = np.full(2 * most + 3, -1)
    for edits in range(most + 1):
        band = slice(max(most - edits, 0) + 1, min(most + edits, 2 * most) + 2)
        k = diagonals[band.start - 1:band.stop - 1]
        if edits:
            at = np.maximum(np.maximum(reach[band] + 1, reach[band.start + 1:band.stop + 1] + 1),
                            reach[band.start - 1:band.stop - 1])
        else:
            at = np.zeros(1, np.int64)
        at = np.minimum(np.minimum(at, n), m - k)
        moving, width = np.flatnonzero((at >= 0) & (at + k >= 0)), 8
        while len(moving):
            ahead = at[moving, None] + np.arange(width)
            same = (one[np.minimum(ahead, n)]
                    == other[np.minimum(ahead + k[moving, None], m)])
            run = np.where(same.all(axis=1), width, same.argmin(axis=1))
            at[moving] += run
            moving, width = moving[run == width], min(width * 4, 4096)
        reach[band] = at
        if reach[most + 1 + m - n] >= n:
            return True
    return False


def verify(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Align every member with its centre, which comes before it."""
    hasher, centre, words = SpanHasher(), None, None
    for batch in text_slices(batches, "text"):
        every, ends = word_hashes(hasher, batch.column("text"))
        found = []
        for i, (group, member) in enumerate(zip(batch.column("centre").to_pylist(),
                                                batch.column("id").to_pylist())):
            own = every[ends[i]:ends[i + 1]]
            if group == member:
                centre, words = group, own.copy()
                found.append(False)
            else:
                found.append(group == centre and close(words, own, similarity))
        yield with_columns(batch, ["id", "centre"], close=found).filter(pa.array(
            [a != b for a, b in zip(batch.column("id").to_pylist(),
                                    batch.column("centre").to_pylist())]))


class Members:
    """Documents of one part of a bucket, found by the words they hold."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.words: list[np.ndarray] = []
        self.above: dict = {}
        self.held = None

    def add(self, row: tuple, words: np.ndarray) -> None:
        self.rows.append(row)
        self.words.append(words.copy())

    def root(self, name):
        while name in self.above:
            name = self.above[name]
        return name

    def sharing(self, words: np.ndarray, similarity: float) -> np.ndarray:
        """All members that may be close to ``words``.

        A close text lacks few of the words, so it holds one of any larger number of them;
        the rarest are looked up.
        """
        if self.held is None:
            held = np.concatenate([labelled(w) for w in self.words])
            order = np.argsort(held, kind="stable")
            self.held = held[order]
            self.owner = np.repeat(np.arange(len(self.words)), [*map(len, self.words)])[order]
        found = labelled(words)
        first, last = (np.searchsorted(self.held, found, side) for side in ("left", "right"))
        lacking = int((1 - similarity) * len(words) + 1e-9)
        rarest = np.argsort(last - first, kind="stable")[:lacking + 1]
        return np.unique(np.concatenate([self.owner[first[i]:last[i]] for i in rarest]))


def connect(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Link the classes of a bucket that hold close documents.

    The members of a part come first, then every document outside the bucket's main class,
    which is aligned with the members of other classes until one is close. Two documents
    meet in the first bucket that they share, and two outside the main class meet once.
    """
    hasher, part, members = SpanHasher(), None, Members()
    for batch in text_slices(batches, "text"):
        every, ends = word_hashes(hasher, batch.column("text"))
        links = []
        for i, (number, key, own_part, seeks, outside, member, name, keys) in enumerate(zip(*(
                batch.column(c).to_pylist() for c in (
                    "number", "key", "part", "seeks", "outside", "id", "class_id", "keys")))):
            if (number, key, own_part) != part:
                part, members = (number, key, own_part), Members()
            words, keys = every[ends[i]:ends[i + 1]], frozenset(keys)
            if not seeks:
                members.add((member, name, outside, keys), words)
                continue
            for at in members.sharing(words, similarity) if members.rows else ():
                other, other_name, other_outside, other_keys = members.rows[at]
                one, two = members.root(name), members.root(other_name)
                if (one != two and not (other_outside and other > member)
                        and min(keys & other_keys) == key
                        and close(members.words[at], words, similarity)):
                    members.above[one] = two
                    links.append((name, other_name))
        if links:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, batch.column("id").type) for c in zip(*links)], ["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY, sketches: int = SKETCHES,
                    sampled: int = SAMPLED, phrase: int = PHRASE) -> DataFrame:
    """Group documents whose words align to at least ``similarity``.

    Returns the id and ``class_id``, the smallest id of the group; groups follow chains of
    similar documents. Equal texts are always together (null counts as empty). Ids should
    be distinct; repeated ids are one document, null ids are left out; other columns are
    ignored; an empty table gives no rows.

    Documents that agree on two neighbouring sketches are aligned with the smallest id
    among them. Those that this leaves in different classes are aligned with each other,
    so that every close pair of candidates is in one class.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")
                        ).where("id is not null")
    kind = docs.schema[id_col].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, order = SpanHasher(), OrderMinHash(sketches, sampled, phrase)
        for batch in text_slices(batches, "text"):
            words, ends = word_hashes(hasher, batch.column("text"))
            found = [order(words[a:b]) if b > a else None for a, b in zip(ends, ends[1:])]
            exact = [xxhash.xxh3_128_digest(t or b"") for t in
                     batch.column("text").cast(pa.binary()).to_pylist()]
            # Neighbouring sketches together, so that a shared passage alone is no match.
            found = [None if f is None else mixed(
                f.view(np.uint64) * np.uint64(31) + np.roll(f, 1).view(np.uint64)
            ).view(np.int64) for f in found]
            yield with_columns(batch, ["id"], exact=pa.array(exact, pa.binary()),
                               size=np.diff(utf8_bytes(batch.column("text"))[1]),
                               sketches=pa.array(found, pa.list_(pa.int64())))

    sketched = materialize(texts.mapInArrow(
        sketch, f"id {kind}, exact binary, size bigint, sketches array<bigint>"))
    copies = sketched.groupBy("exact").agg(F.min("id").alias("first"))
    firsts = materialize(sketched.select("id", "exact").join(copies, "exact")
                         .select("id", "first"))
    keys = (sketched.join(firsts.where("id = first").select("id"), "id", "left_semi")
            .select("id", "size", F.posexplode("sketches").alias("number", "key")))
    shared = keys.groupBy("number", "key").agg(F.min("id").alias("centre"),
                                               F.count("*").alias("n")).where("n > 1")
    buckets = materialize(keys.join(shared.drop("n"), ["number", "key"]))
    needed = buckets.groupBy("id").agg(F.collect_set("key").alias("keys"))
    known = materialize(texts.join(needed, "id").dropDuplicates(["id"]))

    pairs = buckets.where("id != centre").select("id", "centre").distinct()
    sizes = pairs.groupBy("centre").agg(
        (F.floor(F.count("*") / MEMBERS_PER_TASK) + 1).alias("parts"))
    members = pairs.join(sizes, "centre").select(
        "id", "centre", F.pmod(F.xxhash64("id"), "parts").alias("part"))
    centres = sizes.select(F.col("centre").alias("id"), "centre", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    checked = materialize(
        members.union(centres).join(known.drop("keys"), "id").repartition("centre", "part")
        .sortWithinPartitions("centre", "part", F.col("id") != F.col("centre"))
        .select("id", "centre", "text")
        .mapInArrow(lambda batches: verify(batches, similarity),
                    f"id {kind}, centre {kind}, close boolean"))

    linked = components(checked.where("close").select(F.col("id").alias("a"),
                                                      F.col("centre").alias("b")))
    named = materialize(buckets.join(linked, "id", "left").select(
        "id", "number", "key", "size", F.coalesce("class_id", "id").alias("class_id")))
    divided = (named.groupBy("number", "key").agg(
        F.min_by("class_id", "id").alias("main"), F.min("class_id").alias("low"),
        F.max("class_id").alias("high"),
        (F.floor(F.sum("size") / PART_BYTES) + 1).alias("parts"))
        .where("low < high").drop("low", "high"))
    spread = named.join(divided, ["number", "key"]).withColumn(
        "outside", F.col("class_id") != F.col("main"))
    columns = ["id", "number", "key", "class_id", "outside"]
    seeking = spread.where("outside").select(*columns, F.lit(True).alias("seeks"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    met = (spread.select(*columns, F.lit(False).alias("seeks"),
                         F.pmod(F.xxhash64("id"), "parts").alias("part"))
           .union(seeking).join(known, "id").repartition("number", "key", "part")
           .sortWithinPartitions("number", "key", "part", "seeks", "id")
           .mapInArrow(lambda batches: connect(batches, similarity), f"a {kind}, b {kind}"))
    joined = components(met).select(F.col("id").alias("class_id"),
                                    F.col("class_id").alias("joined"))
    classes = (linked.union(joined.select("class_id", "class_id")).join(joined, "class_id", "left")
               .select("id", F.coalesce("joined", "class_id").alias("class_id")))
    return (firsts.join(classes.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "first").alias("class_id"))
            .distinct())
