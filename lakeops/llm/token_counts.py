"""Exact token counts by byte-pair merging, without producing any token.

Each word is a linked list of bytes with a heap of its adjacent pairs. Popping the pair of
lowest rank merges it; a word has as many tokens as it had bytes, less its merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from lakeops.llm.arrays import text_slices, with_columns

#: The split pattern of byte-level vocabularies.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_WORDS = 500_000
TOKEN_LIMIT = 512


def byte_names() -> dict[int, str]:
    """Vocabulary characters that stand for bytes: printable ones are their own names, the
    others take the code points from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {ord(name): chr(b) for b, name in
            [*((b, chr(b)) for b in own), *((b, chr(256 + i)) for i, b in enumerate(others))]}


class WordTokens(dict):
    """Token count of every word seen, worked out when first asked for."""

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        parsed, names = json.loads(vocabulary), byte_names()
        merges = (m.split(" ") if isinstance(m, str) else m
                  for m in parsed["model"]["merges"])
        self.ranks = {(a.translate(names), b.translate(names)): rank
                      for rank, (a, b) in enumerate(merges)}
        special = sorted((t["content"] for t in parsed["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or "(?!)")
        self.words = regex.compile(WORDS)

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        n = self.count_word(word)
        if len(word) < 100:
            self[word] = n
        return n

    def count_word(self, word: str) -> int:
        symbols = [*word.encode().decode("latin-1")]
        n, ranks = len(symbols), self.ranks
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:]))
                if pair in ranks]
        heapify(heap)
        merges = 0
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if j >= n or ranks.get((symbols[i], symbols[j])) != rank:
                continue
            symbols[i] += symbols[j]
            symbols[j] = ""
            merges += 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (right := ranks.get((symbols[i], symbols[k]))) is not None:
                    heappush(heap, (right, i))
            if (h := before[i]) >= 0 and (
                    left := ranks.get((symbols[h], symbols[i]))) is not None:
                heappush(heap, (left, h))
        return n - merges

    def count(self, text: str) -> int:
        """Tokens of a text; each special token's string is one token."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(
            sum(map(self.__getitem__, self.words.findall(part))) for part in parts)


def token_counts(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count every text's tokens under a byte-level BPE vocabulary (a tokenizers JSON file).

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). Null and empty texts have no tokens; other
    columns are ignored. No beginning or end tokens are added.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(vocabulary.value)
        for batch in text_slices(batches, "text"):
            yield with_columns(batch, ["id", "n_bytes"], n_tokens=[
                words.count(text or "") for text in batch.column("text").to_pylist()])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
                        .alias("n_bytes"))
            .mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
