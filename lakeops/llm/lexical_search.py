"""Ranked lexical search of many queries over a corpus without an index.

An Aho-Corasick automaton holds the terms of all queries, each between two blanks. It runs
over the text itself, in which everything but terms has become blank, and so counts every
term's occurrences in one pass. Each hit then scores the queries that hold the term.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lakeops.llm.arrays import per_row, text_slices, utf8_bytes

TOP = 50
#: Text of the queries that one automaton holds, in bytes; each query counts a few more.
BLOCK_BYTES = 1 << 20
QUERY_BYTES = 64
#: Scores worked out at once.
SCORES = 1 << 21
#: First level of the ranking: tasks whose best documents are merged together.
MERGED_TASKS = 256
#: Letters and digits, A-Z in lower case, and all bytes of other scripts; else a blank.
TERM_BYTES = np.full(256, 32, np.uint8)
for _first, _last in (b"09", b"az", b"\x80\xff"):
    TERM_BYTES[_first:_last + 1] = np.arange(_first, _last + 1)
TERM_BYTES[65:91] = TERM_BYTES[97:123]


def term_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' terms as bytes with blanks between them, and where each text starts.

    A blank precedes every text, and one follows the last.
    """
    data, offsets = utf8_bytes(texts)
    return np.insert(TERM_BYTES[data], offsets, 32), offsets + np.arange(len(offsets))


def as_characters(data: np.ndarray) -> str:
    """One character a byte, so that positions are those of the bytes."""
    return data.tobytes().decode("latin-1")


class QueryTerms:
    """The terms of a block of queries, the automaton that finds them, and their queries."""

    def __init__(self, ids: list, texts: list[str | None]) -> None:
        self.ids = [*dict.fromkeys(ids)]
        place, holders = {query: i for i, query in enumerate(self.ids)}, {}
        for query, text in zip(ids, texts):
            data, _ = term_text(pa.array([text], pa.string()))
            for term in as_characters(data).split(" "):
                if term:
                    holders.setdefault(term, set()).add(place[query])
        self.terms = [*holders]
        self.sizes = np.array([len(holders[t]) for t in self.terms], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.queries = np.array([q for t in self.terms for q in sorted(holders[t])], np.int64)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, term in enumerate(self.terms):
            found.add_word(f" {term} ", number)
        found.make_automaton()
        return found


def occurrences(automaton: ahocorasick.Automaton, texts: pa.Array,
                terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms; then text, term and count of every query term found."""
    data, starts = term_text(texts)
    inside = data != 32
    lengths = per_row(inside[1:] & ~inside[:-1], starts)
    hits = np.fromiter(chain.from_iterable(automaton.iter(as_characters(data))), np.int64)
    row = np.searchsorted(starts, hits[::2] - 1, side="right") - 1
    found, times = np.unique(row * terms + hits[1::2], return_counts=True)
    return lengths, found // terms, found % terms, times


def corpus_statistics(docs: DataFrame, queries: QueryTerms) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents holding each query term."""
    terms = len(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, totals = queries.automaton(), np.zeros(terms + 2, np.int64)
        for batch in text_slices(batches, "text"):
            lengths, _, term, _ = occurrences(automaton, batch.column("text"), terms)
            totals[:terms] += np.bincount(term, minlength=terms)
            totals[terms:] += np.count_nonzero(lengths), lengths.sum()
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"part": filled, "total": totals[filled]})

    totals = np.zeros(terms + 2, np.int64)
    for part, total in (docs.select("text").mapInArrow(count, "part bigint, total bigint")
                        .groupBy("part").agg(F.sum("total")).collect()):
        totals[part] = total
    return int(totals[terms]), int(totals[terms + 1]), totals[:terms]


class BestDocuments:
    """The ``top`` highest scores of each query, equal ones by ascending id."""

    def __init__(self, queries: int, top: int) -> None:
        self.top, self.least = top, np.ones(queries, np.int64)
        self.query = self.score = self.doc = np.zeros(0, np.int64)
        self.unnamed = np.zeros(0, bool)

    def add(self, scores: np.ndarray, docs: np.ndarray, unnamed: np.ndarray) -> None:
        """Take one row of ``scores`` a document, one column a query."""
        row, query = np.nonzero(scores >= self.least)
        query, score = np.append(self.query, query), np.append(self.score, scores[row, query])
        doc, unnamed = np.append(self.doc, docs[row]), np.append(self.unnamed, unnamed[row])
        order = np.lexsort((doc, ~unnamed, -score, query))
        ordered = query[order]
        place = np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
        last = order[place == self.top - 1]
        self.least[query[last]] = score[last]
        kept = order[place < self.top]
        self.query, self.score = query[kept], score[kept]
        self.doc, self.unnamed = doc[kept], unnamed[kept]


def best_per_task(docs: DataFrame, queries: QueryTerms, top: int) -> DataFrame:
    """(query, doc, score): for each query, the best documents of every task."""
    n_docs, n_terms, holding = corpus_statistics(docs, queries)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                        for df in holding.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, best = queries.automaton(), BestDocuments(len(queries.ids), top)
        rows = max(SCORES // len(queries.ids), 1)
        for batch in (whole.slice(start, rows) for whole in text_slices(batches, "text")
                      for start in range(0, whole.num_rows, rows)):
            lengths, row, term, times = occurrences(
                automaton, batch.column("text"), len(weights))
            longer = np.array([50 + 50 * n * n_docs // max(n_terms, 1)
                               for n in lengths.tolist()], np.int64)
            points = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * longer[row]))
            held = queries.sizes[term]
            nth = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
            query = queries.queries[np.repeat(queries.starts[term], held) + nth]
            scores = np.zeros((batch.num_rows, len(queries.ids)), np.int64)
            np.add.at(scores, (np.repeat(row, held), query), np.repeat(points, held))
            doc = batch.column("doc")
            best.add(scores, doc.fill_null(0).to_numpy(),
                     doc.is_null().to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_pydict({
            "query": pa.array(queries.ids, pa.int64()).take(pa.array(best.query)),
            "doc": pa.array(best.doc, mask=best.unnamed), "score": best.score})

    return docs.mapInArrow(search, "query bigint, doc bigint, score bigint")


def ranked_search(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id",
                  text_col: str = "text", query_id_col: str = "item_id",
                  query_text_col: str = "text") -> DataFrame:
    """Find the ``top`` documents that match each query best.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z
    are lower-cased. Rare terms weigh more, and more occurrences in a shorter document score
    higher. All scores are whole numbers.

    Returns (query id, ``rank`` from 1, document id, ``score``) for scores above 0, equal
    ones by ascending document id, null first. Ids are whole numbers. Null texts have no
    terms, and queries without terms or matches give no rows, as do empty tables. Rows that
    share a query id are one query, null ids included; every document row ranks on its own.
    Other columns are ignored. Queries are searched in blocks of about 1 MB of text, each
    with an automaton of its own.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).cast("long").alias("query"),
                           F.col(query_text_col).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text") + QUERY_BYTES)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = spark.createDataFrame([], "query bigint, doc bigint, score bigint")
    for block in range(blocks):
        rows = (asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)
                .orderBy("query", "text").collect())
        terms = QueryTerms([r["query"] for r in rows], [r["text"] for r in rows])
        if terms.terms:
            found = found.union(best_per_task(texts, terms, top))

    def best(of: DataFrame, *groups: str) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc")
        return of.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    merged = best(found.withColumn("task", F.spark_partition_id() % MERGED_TASKS),
                  "query", "task")
    return best(merged.drop("rank", "task"), "query").select(
        F.col("query").alias(query_id_col), "rank", F.col("doc").alias(id_col), "score")
