"""Token ids of texts under a lower-casing BPE vocabulary with word ends.

Texts repeat their words, so ids are kept per word. New words are merged together, all
words of a batch at once in NumPy. Texts with unusual characters go to the library.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from itertools import chain

import numpy as np
import tokenizers

from lakeops.llm.token_counts import byte_names

CACHED_WORDS = 800_000
BLOCK = 4096
#: Longer words go to the library, as a block takes room for its longest word in every row.
LONG_WORD = 200
NONE = np.iinfo(np.int64).max
#: Anything but characters whose lower case and composition never depend on neighbours.
UNUSUAL = re.compile(r"[^\n\x20-\x7eÀ-ÿ]|<\|")
#: The vocabulary's split pattern, for lower-case texts of those characters.
PARTS = re.compile(r"[a-zß-öø-ÿ]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^ \na-z0-9ß-öø-ÿ]+")


class WordIds(dict):
    """Little-endian 32-bit token ids of every word seen."""

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        model = json.loads(vocabulary)["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        names = {chr(name): ord(byte) for name, byte in byte_names().items()}
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for name, byte in names.items():
            self.inner[byte], self.last[byte] = ids[name], ids[name + end]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = len(ids)
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges])
        self.merged = np.array([ids[a + b] for a, b in merges])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.vocabulary = vocabulary

    @cached_property
    def library(self) -> tokenizers.Tokenizer:
        library = tokenizers.Tokenizer.from_str(self.vocabulary)
        library.no_truncation()
        library.no_padding()
        return library

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of neighbouring symbols, NONE where they don't merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (right >= 0), self.order[at], NONE)

    def merge(self, words: list[str]) -> None:
        """Work out the ids of new words."""
        for word in (w for w in words if len(w) > LONG_WORD):
            found = self.library.encode(word, add_special_tokens=False)
            self[word] = np.array(found.ids, "<u4").tobytes()
        words = sorted((w for w in words if len(w) <= LONG_WORD), key=len)
        for start in range(0, len(words), BLOCK):
            block = words[start:start + BLOCK]
            raw = [w.encode() for w in block]
            lengths = np.array([len(r) for r in raw])
            inside = np.arange(lengths.max() + 1) < lengths[:, None]
            data = np.frombuffer(b"".join(raw), np.uint8)
            symbols = np.full(inside.shape, -1)
            symbols[inside] = self.inner[data]
            symbols[np.arange(len(block)), lengths - 1] = self.last[
                data[np.cumsum(lengths) - 1]]
            self.merge_rows(symbols)
            filled = symbols >= 0
            flat = symbols[filled].astype("<u4").tobytes()
            ends = (4 * np.cumsum(filled.sum(axis=1))).tolist()
            for word, a, b in zip(block, [0, *ends], ends):
                self[word] = flat[a:b]

    def merge_rows(self, symbols: np.ndarray) -> None:
        """Merge each row's lowest-ranked pair, leftmost first, until none is left."""
        rows, work = np.arange(len(symbols)), symbols.copy()
        ranks = self.ranks(work[:, :-1], work[:, 1:])
        columns = np.arange(work.shape[1])
        while len(rows):
            best = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), best]
            done = lowest == NONE
            if done.any():
                symbols[rows[done]] = work[done]
                rows, work, ranks = rows[~done], work[~done], ranks[~done]
                best, lowest = best[~done], lowest[~done]
            if not len(rows):
                return
            at = np.arange(len(rows))
            moved = np.minimum(columns + (columns > best[:, None]), columns[-1])
            work[at, best] = self.merged[lowest]
            work = np.take_along_axis(work, moved, axis=1)
            ranks = np.take_along_axis(ranks, np.minimum(moved[:, :-1], columns[-2]), axis=1)
            ranks[:, -1] = NONE
            ranks[at, best] = self.ranks(work[at, best], work[at, best + 1])
            left = np.maximum(best - 1, 0)
            ranks[at, left] = self.ranks(work[at, left], work[at, left + 1])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        if len(self) > CACHED_WORDS:
            self.clear()
        unusual = [i for i, text in enumerate(texts) if UNUSUAL.search(text)]
        split = [PARTS.findall(text.lower()) for text in texts]
        for i in unusual:
            split[i] = []
        self.merge([*set(chain.from_iterable(split)).difference(self)])
        found = [b"".join(map(self.__getitem__, words)) for words in split]
        if unusual:
            for i, encoding in zip(unusual, self.library.encode_batch_fast(
                    [texts[i] for i in unusual], add_special_tokens=False)):
                found[i] = np.array(encoding.ids, "<u4").tobytes()
        return found
