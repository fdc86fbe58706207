"""SentencePiece encoding and decoding by best total piece score.

Ordinary texts are segmented word by word. Giant texts are cut into chunks that tasks work
on side by side: each chunk gives a matrix with the best score from every way the previous
chunk may reach into it to every way it may reach into the next. Products of neighbouring
matrices (maximum of sums) stand for longer stretches, and so on in rounds. On the way back
each stretch learns where the best path enters and leaves it, down to the single chunks, which
then find their own pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from lakeops.llm.arrays import SpanHasher, text_slices, with_columns
from lakeops.session import materialize

CHUNK = 32_768
#: Neighbouring matrices that one round combines.
COMBINED = 8
CACHED_WORDS = 400_000
MARK = "▁"
NEVER = -1e30
BLOCK = 4096


class Pieces(dict):
    """Best segmentation of every word seen, as (score, 32-bit ids).

    A word starts at a space mark that follows another character; no piece reaches past it.
    """

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        m, every = self.model, range(self.model.get_piece_size())
        self.scores = {m.id_to_piece(i): (m.get_score(i), i) for i in every if not (
            m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))}
        self.longest = max(map(len, self.scores))
        self.unknown = min(s for s, _ in self.scores.values() if s > -1e8) - 10
        self.bytes = {m.id_to_piece(i): i for i in every if m.is_byte(i)}
        if any(MARK in piece.lstrip(MARK) for piece in self.scores):
            raise ValueError("pieces that reach over spaces are not supported")
        self.words = regex.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
        self.table = [self.shown(i) for i in every]
        self.sizes = [len(m.id_to_piece(i)) for i in every]
        self.hasher = SpanHasher()
        names = [*self.scores]
        ends = np.cumsum([*map(len, names)])
        self.hasher.load(np.frombuffer("".join(names).encode("utf-32-le"), np.uint32))
        hashes = self.hasher.spans(np.append(0, ends[:-1]), ends)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.hashed_scores, self.hashed_ids = np.array([*self.scores.values()])[order].T
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.hashes >> np.uint64(44)] = True

    def shown(self, i: int) -> bytes:
        """The bytes a piece stands for."""
        piece = self.model.id_to_piece(i)
        if self.model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.model.is_control(i) else piece.replace(MARK, " ").encode()

    def fallback(self, char: str) -> list[int]:
        """Ids of a character that no piece covers: its bytes, or the unknown piece."""
        found = [self.bytes.get(f"<0x{b:02X}>") for b in char.encode()]
        return [self.model.unk_id()] if None in found else found

    def paths(self, text: str, start: int = 0, ahead: str = "") -> tuple[list, list]:
        """Best score of reaching each position from ``start``, and the step taken there.

        Positions beyond the text's end, inside ``ahead``, are reached by one piece that
        starts before the end.
        """
        whole, n = text + ahead, len(text)
        score = [NEVER] * (len(whole) + 1)
        step: list = [None] * (len(whole) + 1)
        score[start] = 0.0
        get = self.scores.get
        for i in range(start, n):
            base = score[i]
            if base == NEVER:
                continue
            for j in range(i + 1, min(i + self.longest, len(whole)) + 1):
                found = get(whole[i:j])
                if found is None:
                    if j > i + 1:
                        continue
                    found = (self.unknown, None)
                if base + found[0] > score[j]:
                    score[j] = base + found[0]
                    step[j] = (i, found[1])
        return score, step

    def ids(self, text: str, step: list, start: int, end: int) -> list[int]:
        """Ids on the best path from ``start`` to ``end``."""
        found = []
        while end > start:
            before, piece = step[end]
            found.append([piece] if piece is not None else self.fallback(text[before:end]))
            end = before
        return [i for ids in reversed(found) for i in ids]

    def learn(self, words: set[str]) -> None:
        """Segment many new words at once, ending by ending, in NumPy."""
        words = sorted((w for w in words if len(w) <= 60), key=len)
        for start in range(0, len(words), BLOCK):
            block = words[start:start + BLOCK]
            sizes = np.array([*map(len, block)])
            ends, lengths, rows, scores, ids = self.pieces_inside(block, sizes)
            best = np.full((len(block), sizes[-1] + 1), NEVER)
            best[:, 0] = 0
            step, piece = np.zeros(best.shape, np.int64), np.zeros(best.shape, np.int64)
            groups = np.flatnonzero(np.diff(ends * 64 - lengths, prepend=-1, append=-1)).tolist()
            for a, b in zip(groups, groups[1:]):
                end, size, row = ends[a], lengths[a], rows[a:b]
                score = scores[a:b] + best[row, end - size]
                better = score > best[row, end]
                chosen = row[better]
                best[chosen, end] = score[better]
                step[chosen, end], piece[chosen, end] = size, ids[a:b][better]
            self.trace_back(block, sizes, best, step, piece)

    def pieces_inside(self, words: list[str], sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece that occurs in the words: where it ends, its length, the word, its score
        and id; by end, longer ones first."""
        self.hasher.load(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32))
        row = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
        left, found = sizes[row] - place, []
        for size in range(1, min(self.longest, sizes[-1]) + 1):
            at = np.flatnonzero(left >= size)
            hashes = self.hasher.spans(at, at + size)
            if size > 1:
                likely = self.likely[hashes >> np.uint64(44)]
                at, hashes = at[likely], hashes[likely]
            score, ids = self.lookup(hashes, size)
            found.append((place[at] + size, np.full(len(at), size), row[at], score, ids))
        columns = [np.concatenate(c) for c in zip(*found)]
        order = np.argsort(columns[0] * 64 - columns[1], kind="stable")
        return tuple(c[order] for c in columns)

    def lookup(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the pieces with these hashes; id -1 is an unknown character."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return (np.where(known, self.hashed_scores[at], self.unknown if size == 1 else 2 * NEVER),
                np.where(known, self.hashed_ids[at], -1))

    def trace_back(self, words: list[str], sizes: np.ndarray, best: np.ndarray,
                   step: np.ndarray, piece: np.ndarray) -> None:
        rows, at = np.arange(len(words)), sizes.copy()
        ids = np.full((len(words), sizes[-1]), -2)
        for column in range(sizes[-1] - 1, -1, -1):
            going = rows[at > 0]
            ids[going, column] = piece[going, at[going]]
            at[going] -= step[going, at[going]]
        filled = ids != -2
        flat = ids[filled].astype("<i4").tobytes()
        ends = (4 * np.cumsum(filled.sum(axis=1))).tolist()
        strange = (ids == -1).any(axis=1).tolist()
        for word, a, b, score, odd in zip(words, [0, *ends], ends,
                                          best[rows, sizes].tolist(), strange):
            self[word] = score, self.spelled(word, flat[a:b]) if odd else flat[a:b]

    def spelled(self, word: str, ids: bytes) -> bytes:
        """The ids with unknown characters (-1) replaced by their own ids."""
        found, at = [], 0
        for i in np.frombuffer(ids, "<i4").tolist():
            found += self.fallback(word[at]) if i < 0 else [i]
            at += 1 if i < 0 else self.sizes[i]
        return np.array(found, "<i4").tobytes()

    def __missing__(self, word: str) -> tuple[float, bytes]:
        score, step = self.paths(word)
        found = score[-1], np.array(self.ids(word, step, 0, len(word)), "<i4").tobytes()
        if len(word) < 100:
            self[word] = found
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        if len(self) >= CACHED_WORDS:
            self.clear()
        split = [self.words.findall(self.model.normalize(text)) for text in texts]
        self.learn({w for words in split for w in words if w not in self})
        return [b"".join([self[w][1] for w in words]) for words in split]

    def split(self, chunk: str) -> tuple[str, list[str], str]:
        """The part before the chunk's first word start, its whole words, its last word."""
        cuts = [m.start() for m in regex.finditer(f"(?<=[^{MARK}]){MARK}", chunk)
                if m.start() >= self.longest]
        if not cuts:
            return chunk, [], ""
        words = self.words.findall(chunk[cuts[0]:cuts[-1]])
        self.learn({w for w in words if w not in self})
        return chunk[:cuts[0]], words, chunk[cuts[-1]:]

    def transfer(self, chunk: str, ahead: str) -> tuple[np.ndarray, str, bytes, str]:
        """Best score from each overhang into the chunk to each overhang out of it; then what
        tracing it back needs: the chunk's start, the ids of its whole words, and its end."""
        size = self.longest
        head, words, tail = self.split(chunk)
        ahead = ahead[:size - 1]
        matrix = np.full((size, size), NEVER)
        for entry in range(min(size, len(head) + 1)):
            score, _ = self.paths(head, entry, "" if tail else ahead)
            out = score[len(head):]
            matrix[entry, :len(out)] = out
        if tail:
            score, _ = self.paths(tail, 0, ahead)
            out = np.full(size, NEVER)
            out[:len(score) - len(tail)] = score[len(tail):]
            matrix = matrix[:, :1] + sum(self[w][0] for w in words) + out
        return np.maximum(matrix, NEVER), head, b"".join([self[w][1] for w in words]), tail

    def between(self, head: str, middle: bytes, tail: str, ahead: str, entry: int,
                leave: int) -> bytes:
        """Ids of a chunk whose first ``entry`` characters belong to the piece before it and
        whose last piece reaches ``leave`` characters beyond it."""
        last = tail or head
        _, step = self.paths(last, 0 if tail else entry, ahead[:self.longest - 1])
        end = np.array(self.ids(last + ahead, step, 0 if tail else entry, len(last) + leave),
                       "<i4").tobytes()
        if not tail:
            return end
        _, step = self.paths(head, entry)
        return np.array(self.ids(head, step, entry, len(head)), "<i4").tobytes() + middle + end

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join([self.table[i] for i in ids.tolist()]).decode(errors="replace")
        return text.removeprefix(" ")


class SharedPieces:
    """The pieces of a model, built when first used. As a broadcast value it lasts from task to
    task of a worker process, and so do the words that it has learnt."""

    def __init__(self, model_file: str) -> None:
        with open(model_file, "rb") as file:
            self.model = file.read()

    @cached_property
    def pieces(self) -> Pieces:
        return Pieces(self.model)


def combined(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The matrix of two neighbouring stretches together: the maximum over the overhangs
    between them. Which neighbours are combined first makes no difference."""
    return np.maximum((one[:, :, None] + other[None]).max(axis=1), NEVER)


def best_boundaries(matrices: list[np.ndarray], entry: int = 0, leave: int = 0) -> list[int]:
    """Overhangs at all boundaries on the best path that starts and ends with the given ones."""
    score = np.where(np.arange(len(matrices[0])) == entry, 0.0, NEVER)
    steps = []
    for matrix in matrices:
        sums = score[:, None] + matrix
        steps.append(sums.argmax(axis=0))
        score = sums.max(axis=0)
    states = [leave]
    for step in reversed(steps):
        states.append(int(step[states[-1]]))
    return states[::-1]


def squares(group: pd.DataFrame) -> list[np.ndarray]:
    """The matrices of neighbouring stretches, in order."""
    found = [np.frombuffer(m) for m in group.sort_values("number")["matrix"]]
    size = int(len(found[0]) ** 0.5)
    return [m.reshape(size, size) for m in found]


def path_through(matrices: DataFrame) -> DataFrame:
    """Where the best path of each text enters and leaves each of its chunks.

    ``matrices`` has (row, number, matrix). Rounds combine a few neighbours each until a text
    has only a few matrices left; the path through those is then refined round by round.
    """
    def combine(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": group["row"][:1], "number": group["number"][:1] // COMBINED,
                             "matrix": [reduce(combined, squares(group)).tobytes()]})

    def refine(group: pd.DataFrame) -> pd.DataFrame:
        states = best_boundaries(squares(group), group["entry"].iloc[0], group["leave"].iloc[0])
        group = group.sort_values("number")
        return pd.DataFrame({"row": group["row"], "number": group["number"],
                             "entry": states[:-1], "leave": states[1:]})

    stretch = F.floor(F.col("number") / COMBINED).alias("stretch")
    rounds, last = [matrices], matrices.agg(F.max("number")).first()[0] or 0
    while last >= COMBINED:
        rounds.append(materialize(rounds[-1].groupBy("row", stretch).applyInPandas(
            combine, "row string, number bigint, matrix binary")))
        last //= COMBINED
    ends = rounds[-1].select("row", F.lit(0).alias("stretch"), F.lit(0).alias("entry"),
                             F.lit(0).alias("leave")).distinct()
    for found in reversed(rounds):
        states = (found.select("*", stretch).join(ends, ["row", "stretch"])
                  .groupBy("row", "stretch")
                  .applyInPandas(refine, "row string, number bigint, entry bigint, leave bigint"))
        ends = states.withColumnRenamed("number", "stretch")
    return states


def cut_chunks(text: str, chunk: int, reach: int) -> list[tuple[str, str]]:
    """Chunks of a text, the last of them longer, each with the characters that follow."""
    edges = [*range(0, max(len(text) - chunk, 0) + 1, chunk), len(text)]
    edges = edges if len(text) else [0, 0]
    return [(text[a:b], text[b:b + reach]) for a, b in zip(edges, edges[1:])]


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                  text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Segment texts into the pieces of a SentencePiece model with the best total score.

    Returns one row per input row: the id and ``piece_ids``; an empty table gives no rows. Texts of more than ``chunk``
    normalized characters are worked on in chunks. Null and empty texts have no pieces;
    repeated rows are encoded each; other columns are ignored. Characters without a piece
    become byte pieces, so decoding gives the normalized text back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SharedPieces(model_file))
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    giant = F.char_length("text") > chunk

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = shared.value.pieces.encode(batch.column("text").to_pylist())
            yield with_columns(batch, ["id"], piece_ids=id_lists(found))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value.pieces
        for batch in text_slices(batches, "text", 1):
            row, text = batch.column("row")[0], batch.column("text")[0].as_py()
            for i, (part, ahead) in enumerate(
                    cut_chunks(pieces.model.normalize(text), chunk, pieces.longest)):
                yield pa.RecordBatch.from_pydict(
                    {"row": [row.as_py()], "id": batch.column("id"), "number": [i],
                     "part": [part], "ahead": [ahead]})

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "part"):
            found = [shared.value.pieces.transfer(p, a) for p, a in zip(
                batch.column("part").to_pylist(), batch.column("ahead").to_pylist())]
            matrix, head, middle, tail = zip(*found)
            yield with_columns(batch, ["row", "id", "number", "ahead"], head=head, middle=middle,
                               tail=tail, matrix=[m.tobytes() for m in matrix])

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "middle"):
            found = [shared.value.pieces.between(*row) for row in zip(
                *(batch.column(c).to_pylist()
                  for c in ("head", "middle", "tail", "ahead", "entry", "leave")))]
            yield with_columns(batch, ["row", "id", "number"], ids=id_lists(found))

    chunks = materialize(
        texts.where(giant).select(F.expr("uuid()").alias("row"), "id", "text")
        .mapInArrow(cut, f"row string, id {kind}, number bigint, part string, ahead string")
        .repartition("row", "number")
        .mapInArrow(segment, f"row string, id {kind}, number bigint, ahead string, head string, "
                             "middle binary, tail string, matrix binary"))
    states = path_through(chunks.select("row", "number", "matrix"))
    traced = (chunks.drop("matrix").join(states, ["row", "number"])
              .mapInArrow(trace, f"row string, id {kind}, number bigint, ids array<int>")
              .groupBy("row").agg(F.first("id").alias("id"), F.flatten(F.array_sort(
                  F.collect_list(F.struct("number", "ids")))["ids"]).alias("piece_ids")))
    return (texts.where(~giant).mapInArrow(whole, f"id {kind}, piece_ids array<int>")
            .unionByName(traced.select("id", "piece_ids"))
            .withColumnRenamed("id", id_col))


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id",
                  ids_col: str = "piece_ids", keep_ids: bool = False) -> DataFrame:
    """Turn piece ids back into text.

    Returns the id and ``text``, and ``piece_ids`` if asked for. Null ids are no pieces.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(SharedPieces(model_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value.pieces
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                yield with_columns(rows, ["id", "piece_ids"][:1 + keep_ids], text=[
                    pieces.decode(ids.values.to_numpy() if ids.is_valid else np.zeros(0, int))
                    for ids in rows.column("piece_ids")])

    kind = encoded.schema[id_col].dataType.simpleString()
    return (encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("piece_ids"))
            .mapInArrow(decode, f"id {kind}, " + "piece_ids array<int>, " * keep_ids
                        + "text string").withColumnRenamed("id", id_col))


def id_lists(found: list[bytes]) -> pa.Array:
    """An array of id lists from their 32-bit bytes."""
    ends = np.cumsum([0, *map(len, found)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.frombuffer(b"".join(found), "<i4")))
