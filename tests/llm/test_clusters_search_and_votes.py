"""Clusters, ranked search and quality votes against plain computations on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeops.llm import lexical_search
from lakeops.llm.clustering import cluster_vectors, nearest
from lakeops.llm.lexical_search import ranked_search
from lakeops.llm.queries import quality_predictions
from lakeops.llm.quality_votes import quality_votes
from lakeops.sources.tables import read_table
from tests.conftest import data_dir

VECTORS = "vec_id bigint, embedding array<double>, id string, cluster int"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def made_up_vectors(count: int) -> list[tuple]:
    """Vectors in a few heaps, with repeated rows, ties and unusable ones."""
    rnd = random.Random(3)
    heaps = [[rnd.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + rnd.gauss(0, 0.1) for x in rnd.choice(heaps)]) for i in range(count)]
    odd = [None, [], [0.5] * 63, [0.5] * 63 + [None], [math.nan] * 64, [math.inf] + [0.0] * 63,
           [0.0] * 64, [-0.0] * 64, [2.0, -2.0] * 32, rows[0][1]]
    rows += [(count + i, v) for i, v in enumerate(odd)] + [rows[1], (None, [0.25] * 64)]
    return [(i, v, "clash", 1) for i, v in rows]


def plain_clusters(rows: list[tuple]) -> Counter:
    vectors = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows if v and len(v) == 64
               and all(x is not None and math.isfinite(x) for x in v)]

    def place(i):
        return sha256(f"1:{'' if i is None else i}".encode()).hexdigest()

    centroids = [v for _, v in sorted(vectors, key=lambda r: (place(r[0]), r[1]))[:16]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k)
                    for k, c in enumerate(centroids)) for _, v in vectors]

    for _ in range(3):
        own = [k for _, k in assigned()]
        for k in set(own):
            members = [v for (_, v), o in zip(vectors, own) if o == k]
            centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    found, inertia = assigned(), Counter()
    for distance, k in found:
        inertia[k] += distance
    return Counter((i, k, distance, inertia[k], inertia.total(),
                    sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                   for (i, _), (distance, k) in zip(vectors, found))


@pytest.mark.parametrize("count", [0, 300])
def test_clusters_equal_plain_means(spark, count):
    rows = made_up_vectors(count or 2)
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    assert Counter(map(tuple, cluster_vectors(table).collect())) == plain_clusters(rows)


def test_clusters_of_an_empty_table_and_of_huge_components(spark):
    assert cluster_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    useless = spark.createDataFrame([(1, [math.nan] * 64, "", 0)], VECTORS)
    assert cluster_vectors(useless).count() == 0
    with pytest.raises(Exception, match="component beyond 262144"):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64, "", 0)], VECTORS)).count()


def test_nearest_keeps_the_smaller_number_on_a_tie():
    centroids = np.zeros((4, 64), np.int64)
    centroids[:, 5] = 9, 3, -3, 3
    cluster, distance = nearest(np.zeros((2, 64), np.int64), centroids)
    assert cluster.tolist() == [1, 1] and distance.tolist() == [9, 9]


def plain_search(docs: list[tuple], queries: list[tuple], top: int) -> set[tuple]:
    held = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n = sum(1 for _, f in held if f)
    length = sum(f.total() for _, f in held)
    holding = Counter(term for _, f in held for term in f)
    asked, out = {}, set()
    for query, text in queries:
        asked.setdefault(query, set()).update(TERM.findall((text or "").translate(LOWER)))
    for query, terms in asked.items():
        found = []
        for i, f in held:
            m = 50 + 50 * f.total() * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * f[t] // (1000 * f[t] + 20 * m)) for t in terms if t in f)
            if score > 0:
                found.append((-score, i is not None, i or 0, i))
        out |= {(query, rank, i, -score)
                for rank, (score, _, _, i) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def searched(spark):
    rnd = random.Random(4)
    words = ["a", "aa", "ab", "B", "ß", "É", "é", "x1", "漢字", " ", "İ", "the", "The"]
    marks = [" ", "-", "\n", "_", "\x7f", ", "]
    text = lambda n: "".join(rnd.choice(words) + rnd.choice(marks) for _ in range(n))
    docs = [(i, text(rnd.randrange(40))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "a a  a"), (202, "a a  a"), (None, "the é x1"),
             *((300 + i, "copied ab text") for i in range(40)), (400, "the " * 60_000)]
    queries = [(i, text(rnd.randrange(1, 9))) for i in range(30)]
    queries += [(30, None), (31, " .-"), (32, "nowhere"), (33, "copied"), (33, "ß"), (34, "THE")]
    tables = (spark.createDataFrame([(i, t, 0) for i, t in docs],
                                    "doc_id bigint, text string, query int").repartition(6),
              spark.createDataFrame([(i, t, 0) for i, t in queries],
                                    "item_id bigint, text string, doc int"))
    return docs, queries, tables


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 500])
def test_ranked_search_equals_a_plain_ranking(searched, monkeypatch, block_bytes):
    docs, queries, tables = searched
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    found = [tuple(r) for r in ranked_search(*tables, top=15).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_search(docs, queries, 15)


def test_ranked_search_of_empty_tables(searched):
    _, _, (docs, queries) = searched
    assert ranked_search(docs.where("false"), queries).count() == 0
    assert ranked_search(docs, queries.where("false")).count() == 0


def test_votes_find_junk_among_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = (quality_predictions(spark, folder).where("held_out")
             .join(read_table(spark, folder, "labels"), "doc_id"))
    right, n = found.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")),
                         F.count("*")).first()
    assert n > 100 and right >= 0.97 * n


def test_votes_on_odd_rows(spark):
    good, junk = "A plain sentence about nothing much.", "BUY!! NOW!! CHEAP!! BUY!!"
    rows = [(i, good if i % 2 else junk, 0.5, "x") for i in range(40)]
    rows += [(40, None, 0.1, "x"), (41, "", 0.1, "x"), (42, junk, 0.1, "x"), (42, junk, 0.1, "x"),
             (None, good, 0.1, "x"), (43, good * 20_000, 0.1, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score double, label string")
    labels = spark.createDataFrame(
        [(i, i % 2, 1) for i in range(30)] + [(None, 1, 1), (3, None, 1), (5, 1, 1), (999, 0, 1)],
        "doc_id bigint, quality int, text int")
    found = quality_votes(docs, labels).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    by_id = {r["doc_id"]: r["predicted"] for r in found}
    assert by_id[38] == by_id[42] == 0 and by_id[39] == by_id[None] == by_id[43] == 1
    assert len({r["score"] for r in found if r["doc_id"] in (40, 41)}) == 1
    assert {r["score"] for r in quality_votes(docs, labels.where("false")).collect()} == {0.5}
    assert quality_votes(docs.where("false"), labels).count() == 0
