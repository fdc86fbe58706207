"""Quality scores by a vote of similar labelled documents.

A document's terms are its words, punctuation marks, and the shapes of neighbouring ones
(such as two words in capitals, or one word twice). Latent-semantic analysis turns them into
a short vector. Every document is compared with all labelled vectors, and the most similar
ones vote with their labels, each by its similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakeops.llm.arrays import SpanHasher, text_slices, utf8_bytes
from lakeops.llm.quality_rules import KIND, runs

#: Labelled documents that vote, at most; chosen by the hashes of their ids.
LABELLED = 8192
NEIGHBOURS = 15
TOPICS = 64
WORD_TERMS = 2048
COMPARED_AT_ONCE = 512
SLICE_BYTES = 1 << 19
#: Similarities count in steps of this size, so that rounding can't change who votes.
STEP = 1e-4
#: Shapes of a token: capitals, leading capital, lower case, digits; or which mark it is.
SHAPES = 12
TERMS = WORD_TERMS + 2 * SHAPES * SHAPES + 1
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True


def shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A small number for the look of each token."""
    first, last = data[starts], data[ends - 1]
    word = np.where(UPPER[last], 0, np.where(UPPER[first], 1, np.where(DIGIT[first], 3, 2)))
    mark = 4 + first % 4 + 4 * (ends - starts > 1)
    return np.where(KIND[first] == 1, mark, word)


def term_counts(hasher: SpanHasher, texts: pa.Array) -> np.ndarray:
    """How often each text has each term; one row a text. The last term is in every text."""
    data, offsets = utf8_bytes(texts)
    starts, ends = runs(KIND[data], offsets)
    row = np.searchsorted(offsets, starts, side="right") - 1
    tokens = hasher.load(data).spans(starts, ends)
    look = shapes(data, starts, ends)
    near = np.flatnonzero(row[1:] == row[:-1])
    pair = (look[near] * SHAPES + look[near + 1]) * 2 + (tokens[near] == tokens[near + 1])
    places = np.concatenate((
        row * TERMS + (tokens % np.uint64(WORD_TERMS)).astype(np.int64),
        row[near] * TERMS + WORD_TERMS + pair,
        np.arange(1, len(texts) + 1) * TERMS - 1))
    return np.bincount(places, minlength=len(texts) * TERMS).reshape(-1, TERMS)


def term_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every term over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = SpanHasher(), np.zeros(TERMS, np.int64)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            held += np.count_nonzero(term_counts(hasher, batch.column("text")), axis=0)
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": term, "n": held[term]})

    held = np.zeros(TERMS)
    for term, n in (docs.select("text").mapInArrow(count, "term bigint, n bigint")
                    .groupBy("term").agg(F.sum("n")).collect()):
        held[term] = n
    return (1 + np.log((1 + held[-1]) / (1 + held))).astype(np.float32)


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Term vectors of length 1."""
    vectors = np.log1p(counts, dtype=np.float32) * weights
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def labelled_vectors(docs: DataFrame, labels: DataFrame, weights: np.ndarray,
                     limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Term vectors and labels of at most ``limit`` labelled documents, in a fixed order."""
    chosen = (labels.where("id is not null and label is not null").groupBy("id")
              .agg(F.avg("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(limit))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in text_slices(batches, "text", SLICE_BYTES):
            vectors = weighted(term_counts(hasher, batch.column("text")), weights)
            yield pa.RecordBatch.from_pydict({
                "label": batch.column("label"),
                "vector": [v.astype(np.float16).tobytes() for v in vectors]})

    rows = (docs.join(F.broadcast(chosen), "id").select("text", "label")
            .mapInArrow(read, "label double, vector binary")
            .orderBy("vector", "label").limit(limit).collect())
    vectors = np.frombuffer(b"".join(r["vector"] for r in rows), np.float16)
    return (vectors.reshape(-1, TERMS).astype(np.float32),
            np.array([r["label"] for r in rows], np.float32))


def topic_directions(vectors: np.ndarray, topics: int) -> np.ndarray:
    """The directions in which labelled term vectors differ most, one column each."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1][:, :topics].astype(np.float32)


def in_topics(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Latent vectors of length 1."""
    latent = vectors @ directions
    return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)


def vote(latent: np.ndarray, voters: np.ndarray, labels: np.ndarray,
         neighbours: int) -> np.ndarray:
    """Mean label of each vector's most similar voters, all those that tie included."""
    similar = np.maximum(np.rint(latent @ voters.T / STEP), 1)
    if neighbours < len(labels):
        least = np.partition(similar, -neighbours, axis=1)[:, -neighbours, None]
        similar *= similar >= least
    return (similar @ labels) / similar.sum(axis=1)


def quality_votes(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality",
                  labelled: int = LABELLED, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Score every document's quality from documents labelled 1 (good) or 0.

    Returns one row per input row: the id, ``score`` (0 to 1, higher is better) and
    ``predicted`` (1 from a score of 0.5). Only the text counts, so equal texts score alike.
    Null and empty texts are compared like others. Labels without an id or value are left
    out, and repeated ones averaged; without any usable label every score is 0.5. An empty
    table gives no rows. Other columns are ignored. At most ``labelled`` documents vote.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weights = term_weights(texts)
    known, marks = labelled_vectors(
        texts, labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")),
        weights, labelled)
    directions = topic_directions(known, TOPICS)
    voters = docs.sparkSession.sparkContext.broadcast((in_topics(known, directions), marks))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (others, their_labels) = SpanHasher(), voters.value
        for batch in text_slices(batches, "text", SLICE_BYTES):
            for start in range(0, batch.num_rows, COMPARED_AT_ONCE):
                part = batch.slice(start, COMPARED_AT_ONCE)
                scores = np.full(part.num_rows, 0.5)
                if len(their_labels):
                    counts = term_counts(hasher, part.column("text"))
                    latent = in_topics(weighted(counts, weights), directions)
                    scores = vote(latent, others, their_labels, neighbours)
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"),
                    "score": np.clip(np.round(scores.astype(np.float64), 4), 0, 1)})

    kind = docs.schema[id_col].dataType.simpleString()
    return (texts.mapInArrow(score, f"id {kind}, score double")
            .select(F.col("id").alias(id_col), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
