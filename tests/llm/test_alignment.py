"""Alignment of word sequences against a full distance table."""

import random

import numpy as np

from lakeops.llm.near_duplicates import aligned_by_reach, close, labelled


def distance(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def edited(words, rng):
    words = list(words)
    for _ in range(rng.randint(0, len(words) // 3 + 1)):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = [rng.randint(3, 9)] * rng.randint(0, 1)
        words = words or [3]
    return words


def test_close_agrees_with_the_full_table():
    rng, seen = random.Random(5), set()
    for _ in range(1500):
        one = [rng.randint(3, 20) for _ in range(rng.randint(1, 40))]
        other = edited(one, rng)
        most = int(0.2 * max(len(one), len(other)) + 1e-9)
        expected = distance(one, other) <= most
        a, b = np.array(one, np.uint64), np.array(other, np.uint64)
        assert close(a, b, 0.8) == expected
        if abs(len(one) - len(other)) <= most:
            assert aligned_by_reach(a, b, most) == expected
        seen.add(expected)
    assert seen == {True, False}


def test_first_occurrences_keep_their_label():
    once = labelled(np.array([5, 6, 7], np.uint64))
    twice = labelled(np.array([5, 6, 7, 5], np.uint64))
    assert list(once) == list(twice[:3])
    assert twice[3] not in once
