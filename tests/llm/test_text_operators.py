"""Corpus operators against plain computations over small made-up texts."""

from __future__ import annotations

import collections
import functools
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from lakeops.llm import repeated_passages
from lakeops.llm.chats import format_chats
from lakeops.llm.components import components
from lakeops.llm.fingerprints import GRAM, WINDOW, compare_versions, fingerprints
from lakeops.llm.line_dedup import line_dedup
from lakeops.llm.near_duplicates import Members, close, near_duplicates
from lakeops.llm.packing import pack_documents
from lakeops.llm.personal_data import (base_spans, codes, mask_personal_data, personal_data,
                                        valid)
from lakeops.llm.pieces import (Pieces, best_boundaries, combined, cut_chunks, decode_pieces,
                                encode_pieces)
from lakeops.llm.quality_rules import THRESHOLD, quality_rules
from lakeops.llm.repeated_passages import remove_repeated_passages
from lakeops.llm.token_counts import token_counts
from lakeops.sources.tables import read_table
from tests.conftest import data_dir

VOCABULARIES = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id bigint, text string, kept string, id int"


def made_up_texts(seed: int, count: int) -> dict[int, str | None]:
    """Invented texts that share lines and passages, with empty, null and odd ones."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeéß") for _ in range(rnd.randrange(1, 9)))
    lines = [" ".join(word() for _ in range(rnd.randrange(1, 30))) for _ in range(40)]
    texts: dict[int, str | None] = {
        i: "\n".join(rnd.choice(lines) for _ in range(rnd.randrange(8))) for i in range(count)}
    odd = [None, "", " \t\n\n ", "a" * 700, "<|endoftext|> x<|startoftext|>", "12\x1c3 ﬁ İ",
           texts[3], texts[3], "漢字 " * 30, "\r\n" + lines[0].upper() + "  "]
    return texts | dict(enumerate(odd, count))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(5, 150)


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with extra columns named as the operators' own."""
    rows = [(i, t, "clash", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_follow_the_window_rule(docs, texts):
    rows = {r["doc_id"]: [tuple(m) for m in r["text_marks"]]
            for r in fingerprints(docs, ["text"], ["doc_id"]).collect()}
    assert rows[153] == rows[153] and rows[156] == rows[157] == rows[3]
    for i, text in texts.items():
        text = text or ""
        positions = [p for _, p in rows[i]]
        assert positions == sorted(set(positions))
        for start in range(len(text) - GRAM - WINDOW + 2):
            assert any(start <= p < start + WINDOW for p in positions)
        assert bool(rows[i]) == bool(text)


def test_repeated_hash_takes_the_rightmost(spark):
    marks = fingerprints(spark.createDataFrame([(1, "a" * 100)], "doc_id int, text string"),
                         ["text"], ["doc_id"]).first()["text_marks"]
    assert [m["position"] for m in marks] == [*range(WINDOW - 1, 100 - GRAM + 1)]


def test_versions_are_compared_by_the_grams_at_their_marks(spark, texts):
    order = [t or "" for t in texts.values()]
    rows = [(i, t, t[:len(t) - len(t) // 2] + n[:len(t) // 2], n)
            for i, (t, n) in enumerate(zip(order, order[1:] + order[:1]))]
    pairs = spark.createDataFrame(rows, "id int, text string, edited string, next_text string")
    found = {r.id: r for r in compare_versions(pairs, ["id"]).collect()}

    def grams(text: str, marks: str) -> set[str]:
        places = [int(marks[i + 8:i + 16], 16) for i in range(0, len(marks), 16)]
        if len(text) >= GRAM:  # some gram of every window of neighbours is marked
            width = min(WINDOW, len(text) - GRAM + 1)
            assert all(any(a <= p < a + width for p in places)
                       for a in range(len(text) - GRAM - width + 2))
        return {text[p:p + GRAM] for p in places}

    def like(one: set, other: set) -> float:
        return len(one & other) / len(one | other) if one | other else 1.0

    for i, text, edited, following in rows:
        own = grams(text, found[i].fingerprint)
        assert found[i].near_edited == pytest.approx(
            like(own, grams(edited, found[i].edited_fingerprint)))
        assert found[i].near_next == pytest.approx(
            like(own, grams(following, found[(i + 1) % len(rows)].fingerprint)))
        if len(text) >= 2 * (GRAM + WINDOW - 1):
            assert found[i].near_edited > 0
    assert compare_versions(pairs.where("false"), ["id"]).count() == 0


def test_packing_fills_sequences_with_the_library_ids(docs, texts, empty):
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    library, capacity = tokenizers.Tokenizer.from_file(path), 64
    rows = pack_documents(docs, path, capacity=capacity).collect()
    expected = {}
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        for start in range(0, len(ids), capacity):
            part = np.array(ids[start:start + capacity], "<u4")
            expected[i, start // capacity] = start, len(part), zlib.crc32(part.tobytes())
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"])
            for r in rows} == expected
    places = collections.defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for found in places.values():
        found.sort()
        assert [o for o, _ in found] == [sum(n for _, n in found[:i]) for i in range(len(found))]
        assert sum(n for _, n in found) <= capacity
    total = sum(r["length"] for r in rows)
    assert len(places) <= math.ceil(total / capacity) + 1
    assert pack_documents(empty, path).count() == 0


def test_token_counts_equal_the_library(docs, texts, empty):
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"])
            for r in token_counts(docs, path, limit=100).collect()}
    for i, text in texts.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert rows[i] == (len((text or "").encode()), n, n > 100)
    assert token_counts(empty, path).count() == 0


def test_chats_keep_the_longest_snapshot(spark):
    """Made-up conversations, logged again after every turn."""
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", None)]
    rows = [(n, i, *turn) for n in range(1, 5) for i, turn in enumerate(turns[:n])]
    rows += [(9, i, *turn) for i, turn in enumerate(turns)] + [(9, 0, "user", "hi")]
    rows += [(10, 5, "user", "hi"), (10, 6, "assistant", "other"), (None, 0, "user", "x")]
    found = {r["conv_id"]: (r["n_turns"], r["n_copies"], r["chat"]) for r in format_chats(
        spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    ).collect()}
    said = "".join(f"<|im_start|>{r}\n{t or ''}<|im_end|>\n" for r, t in turns)
    assert found == {4: (4, 2, said), 10: (2, 1, "<|im_start|>user\nhi<|im_end|>\n"
                                                 "<|im_start|>assistant\nother<|im_end|>\n")}


def test_shared_lines_stay_in_the_last_document(docs, texts, empty):
    blank = " \t\n\r\x0b\x0c"
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(blank))
    holders = collections.defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    rows = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_text"])
            for r in line_dedup(docs).collect()}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5
                or max(holders[key(x)]) == i]
        assert rows[i] == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert line_dedup(empty).count() == 0


def test_repeated_passages_are_removed_to_the_byte(docs, texts, empty):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            part = data[start:start + 100]
            if part in seen:
                gone[start:start + 100] = True
            seen.add(part)
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        expected[i] = (np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data),
                       int(gone.sum()), runs)
    found = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"])
             for r in remove_repeated_passages(docs).collect()}
    assert found == expected
    assert remove_repeated_passages(empty).count() == 0


def test_repeated_rows_keep_one_text(spark):
    passage = "a passage of the test that is longer than a hundred bytes, so that it counts " * 2
    rows = [(1, passage), (1, passage), (2, passage + "!"), (3, "x" + passage), (3, "other")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = sorted((r["doc_id"], bytes(r["kept"]).decode())
                  for r in remove_repeated_passages(docs).collect())
    first = dict(map(tuple, remove_repeated_passages(docs.limit(1)).select(
        "doc_id", F.col("kept").cast("string")).collect()))[1]
    assert kept == [(1, first), (1, first), (2, "!"), (3, "other"), (3, "x")]


def test_a_common_phrase_is_compared_across_blocks(monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 1 << 10)
    rng, phrase = np.random.default_rng(3), b"a phrase that many of these made-up texts contain"
    sides = [bytes(rng.integers(97, 123, 40, dtype=np.uint8)) for _ in range(12)]
    rows = [(key, 100 * key + i, sides[rng.integers(12)] + phrase + sides[rng.integers(12)])
            for key in (5, 6, 9) for i in range(80)]
    batches = [pa.RecordBatch.from_pydict({
        "key": [key], "id": [i], "first": [0], "lead": [40], "body": pa.array([body], pa.binary())})
        for key, i, body in rows]
    found, expected, seen = set(), set(), set()
    for batch in repeated_passages.find_repeats(iter(batches), 100):
        for row in batch.to_pylist():
            found |= {(row["id"], at) for at in range(row["start"], row["end"])}
    for key, i, body in rows:
        for at in range(len(body) - 99):
            if (key, body[at:at + 100]) in seen:
                expected |= {(i, place) for place in range(at, at + 100)}
            seen.add((key, body[at:at + 100]))
    assert found == expected and expected


def test_a_very_long_word_is_packed(spark):
    docs = spark.createDataFrame(
        [(0, "ab" * 30_000)] + [(i, f"word{i} other") for i in range(1, 2000)],
        "doc_id bigint, text string")
    packed = pack_documents(docs, os.path.join(VOCABULARIES, "word_bpe_49k.json"))
    library = tokenizers.Tokenizer.from_file(os.path.join(VOCABULARIES, "word_bpe_49k.json"))
    expected = len(library.encode("ab" * 30_000, add_special_tokens=False).ids) + 1
    assert packed.where("doc_id = 0").agg(F.sum("length")).first()[0] == expected


def test_many_spans_and_codes_take_linear_time():
    def seconds(n: int) -> float:
        text = "10.20.30.40 code1234567890 " * n  # made up
        start = time.perf_counter()
        assert len([*codes(text, base_spans(text))]) == n
        return time.perf_counter() - start

    seconds(500)
    assert seconds(20_000) < 12 * seconds(5_000)


def edit_distance(one: list, other: list) -> int:
    last = list(range(len(other) + 1))
    for i, x in enumerate(one, 1):
        row = [i]
        for j, y in enumerate(other, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def test_banded_alignment_equals_edit_distance():
    rnd = random.Random(1)
    for _ in range(500):
        one = [rnd.randrange(3, 12) for _ in range(rnd.randrange(40))]
        other = [w for w in one if rnd.random() > 0.1]
        other.insert(rnd.randrange(len(other) + 1), 5)
        most = int(0.2 * max(len(one), len(other)) + 1e-9)
        assert close(np.array(one, np.uint64), np.array(other, np.uint64), 0.8) == (
            edit_distance(one, other) <= most)


def test_near_duplicates_group_copies_and_edited_copies(spark, empty):
    """Made-up texts: ten originals with edited and exact copies, and unrelated ones."""
    rnd = random.Random(4)
    words = lambda n: [f"w{rnd.randrange(5000)}" for _ in range(n)]
    rows, expected = [(900, None, "", 0), (901, "", "", 0)], {900: 900, 901: 900}
    for i in range(10):
        original = words(200)
        for copy in range(6):
            edited = [w if rnd.random() > 0.02 * (copy % 3) else "changed" for w in original]
            rows.append((i * 10 + copy, " ".join(edited), "", 0))
            expected[i * 10 + copy] = i * 10
        rows.append((500 + i, " ".join(words(200)), "", 0))
        expected[500 + i] = 500 + i
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert dict(map(tuple, found.collect())) == expected
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_follow_links_through_a_source(spark):
    """Made-up sources in the middle of excerpts that each lack another passage."""
    rnd, rows = random.Random(1), []
    for group in range(12):
        source = [f"w{rnd.randrange(50000)}" for _ in range(300)]
        for i in range(21):
            size = 0 if i == 10 else rnd.randrange(36, 45)
            at = rnd.randrange(300 - size) if size else 0
            rows.append((group * 100 + i, " ".join(source[:at] + source[at + size:]), "", 0))
    found = dict(map(tuple, near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert found == {i: i // 100 * 100 for i, *_ in rows}


def test_texts_of_one_template_are_not_aligned():
    """Made-up texts that share 70 of 100 words: none needs to be aligned with another."""
    members, texts = Members(), [np.array([*range(70), *range(100 * i, 100 * i + 30)], np.uint64)
                                 for i in range(1, 300)]
    for i, words in enumerate(texts):
        members.add((i,), words)
    assert all(members.sharing(words, 0.8).tolist() == [i] for i, words in enumerate(texts))


def test_components_name_classes_by_their_smallest_id(spark):
    links = [(5, 4), (4, 3), (3, 2), (9, 8), (2, 2), (8, 7), (5, 2)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a int, b int")).collect()))
    assert found == {3: 2, 4: 2, 5: 2, 8: 7, 9: 7}


def test_personal_data_patterns_equal_plain_regexes():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rnd = random.Random(2)
    parts = ["a", "1", "2", "@", ".", "-", "_", " ", "+", "(", "255", "4111111111111111", "b.c"]
    for _ in range(5000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randrange(25)))
        assert base_spans(text) == [
            (kind, *m.span()) for kind, pattern in patterns.items()
            for m in re.finditer(pattern, text) if kind == "email" or valid(kind, m[0])]


def test_weak_supervision_adds_credentials(spark, empty):
    """Made-up credentials among version numbers and plain words."""
    rnd = random.Random(6)
    rows = [(i, f'the token = "{rnd.getrandbits(160):040x}" of it', "", 0) for i in range(40)]
    rows += [(i, f"built with release-{i}.0.1.final of it", "", 0) for i in range(40, 80)]
    rows += [(80, None, "", 0), (81, "", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in personal_data(docs).collect()}
    # One of the credentials holds digits that make a valid card number.
    assert found == {i: ["secret"] if i < 40 else [] for i, *_ in rows} | {2: ["card", "secret"]}
    masked = dict(map(tuple, mask_personal_data(docs).collect()))
    assert masked[0] == 'the token = "<SECRET>" of it' and masked[80] is None
    assert personal_data(empty).count() == 0


def test_votes_find_names_and_short_passwords(spark):
    """People and passwords here are made up for the test."""
    people = ["Maria Lindqvist", "Thomas Okafor", "Ingvild Baker", "Peter J. Stone"]
    rows = [(i, f"We met. Contact: {people[i % 4]} has the key, password: {word}{i} and more.")
            for i, word in enumerate(["blue!", "Fox_", "r2d", "Zz#"] * 10)]
    rows += [(100, "The password is required. Of Of the Grey Hills we say nothing."),
             (101, "password: none"), (102, None), (103, "Summer Rain fell on Port Louis.")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: {s["kind"]: r["text"][s["start"]:s["end"]] for s in r["spans"]}
             for r in personal_data(docs).collect()}
    for i, text in rows[:40]:
        assert found[i] == {"name": people[i % 4],
                            "password": text.split("password: ")[1].split(" ")[0]}
    assert not any(found[i] for i, _ in rows[40:])


def test_pieces_decode_to_the_text_and_chunks_find_the_best_score(docs, texts, empty):
    path = os.path.join(VOCABULARIES, "piece_bpe_32k.model")
    encoded = encode_pieces(docs, path, chunk=100)
    assert dict(map(tuple, decode_pieces(encoded, path).collect())) == {
        i: text or "" for i, text in texts.items()}
    assert encode_pieces(empty, path).count() == 0
    with open(path, "rb") as file:
        pieces = Pieces(file.read())
    text = "▁" + "thxé漢tion" * 30
    chunks = cut_chunks(text, 40, pieces.longest)
    found = [pieces.transfer(*c) for c in chunks]
    states = best_boundaries([f[0] for f in found])
    ids = b"".join(pieces.between(*f[1:], c[1], a, b)
                   for f, c, a, b in zip(found, chunks, states, states[1:]))
    assert ids == pieces.encode([text[1:]])[0]
    # the product of all matrices is the matrix of one pass over the whole text
    whole, *_ = pieces.transfer(text, "")
    one_by_one = functools.reduce(combined, [f[0] for f in found])
    halves = combined(functools.reduce(combined, [f[0] for f in found[:3]]),
                      functools.reduce(combined, [f[0] for f in found[3:]]))
    assert np.allclose(one_by_one[0, 0], whole[0, 0]) and np.allclose(one_by_one, halves)


def test_chunks_combined_in_rounds_give_the_pieces_of_the_whole_text(spark):
    path = os.path.join(VOCABULARIES, "piece_bpe_32k.model")
    rnd = random.Random(8)
    texts = {i: "".join(rnd.choice(["the", "tion", " ", " x", "é漢", "ing"]) for _ in range(n))
             for i, n in enumerate([5, 400, 2500, 2500])}
    texts[3] = texts[3].replace(" ", "")
    docs = spark.createDataFrame([*texts.items()], "doc_id bigint, text string")
    in_chunks, whole = (dict(map(tuple, encode_pieces(docs, path, chunk=size).collect()))
                        for size in (40, 10 ** 6))
    assert in_chunks == whole


def test_quality_measures_and_verdicts(spark, docs, texts, empty):
    words = re.compile(r"[^\x20\x09-\x0D]+")
    trusted = spark.createDataFrame([(i,) for i in range(100)], "doc_id bigint")
    rows = {r["doc_id"]: r for r in quality_rules(docs, trusted).collect()}
    for i, text in texts.items():
        found, lines = words.findall(text or ""), (text or "").split("\n")
        windows = collections.Counter(zip(found, found[1:], found[2:]))
        repeated = {i + k for i in range(len(found) - 2) for k in range(3)
                    if windows[tuple(found[i:i + 3])] > 1}
        lines = [x for x in lines if words.search(x)]
        r = rows[i]
        assert [r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                               "n_repeat_words")] == [
            len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated)]
        assert r["base_failed"] == (len(found) < 50 or 100 * len(repeated) > 50 * len(found))
        assert not (r["kept"] and r["base_failed"])
    assert quality_rules(empty, trusted).count() == 0


def test_noise_scores_below_trusted_text(spark):
    """Made-up clean texts and texts full of symbols; half of the clean ones are trusted."""
    rnd = random.Random(8)
    clean = lambda: " ".join(f"w{rnd.randrange(40)}" for _ in range(120))
    noisy = lambda: " ".join(f"w{rnd.randrange(40)}&&&" for _ in range(120))
    rows = [(i, clean() if i < 200 else noisy(), "", 0) for i in range(240)]
    trusted = spark.createDataFrame([(i,) for i in range(100)], "doc_id bigint")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules(
        spark.createDataFrame(rows, SCHEMA), trusted).collect()}
    assert all(kept[i] == (i < 200) for i in kept)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_junk_scores_low_in_corpora_of_any_size(spark, size):
    docs, labels = (read_table(spark, data_dir(size), t) for t in ("documents", "labels"))
    scores = quality_rules(docs, labels.where("quality = 1")).join(labels, "doc_id")
    passed = dict(map(tuple, scores.groupBy("quality").agg(
        F.avg((F.col("score") >= THRESHOLD).cast("int"))).collect()))
    assert passed[1] > 0.95 and passed[0] < 0.05
