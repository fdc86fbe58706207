"""All stages of the corpus pipeline on made-up documents with repeated rows and odd ids."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from lakeops.sources.tables import read_table
from tests.conftest import data_dir

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars int, "
          "kept_text string, document int, score double")


@pytest.fixture(scope="module")
def tables(spark, scratch):
    """A folder with made-up documents, all of which with an id are trusted."""
    rnd = random.Random(2)
    words = read_table(spark, data_dir("sf0.001"), "documents").where(
        "lang = 'en' and n_chars > 2000").first()["text"].split()
    text = lambda: " ".join(rnd.choice(words) for _ in range(120))
    copied, named = text(), f"{text()} write to ann@made-up.invalid {text()}"
    rows = [(1, copied), (1, copied), (1, copied), (2, copied), (None, text()), (None, text()),
            (3, text()), (3, text()), (4, named), (5, None), (6, ""), (7, "too short")]
    folder = f"{scratch}/pipeline-tables"
    spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t), "clash", 7, 0.5) for i, t in rows],
                          SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(8)], "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet")
    return folder, copied, named, rows


def test_no_stage_loses_or_multiplies_rows(spark, tables):
    folder, copied, named, rows = tables
    docs, counts = read_table(spark, folder, "documents"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns and {r.kept_text for r in docs.collect()} == {"clash"}
        counts.append(docs.count())
    assert counts == [9, 9, 6, 6]
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(str(i) for i, _ in texts) == ["1", "3", "3", "4", "None", "None"]
    masked = dict(texts)[4]
    assert masked == named.replace("ann@made-up.invalid", "<EMAIL>")

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    library = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = sorted(library.encode(t, add_special_tokens=False).ids + [0] for _, t in texts)
    assert sorted(list(r.ids) for r in packed) == expected
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        sequence = sequences.setdefault(r.sequence_id, [])
        assert len(sequence) == r.offset
        sequence += r.ids
    assert max(map(len, sequences.values())) <= 2048 and np.all([*map(len, sequences.values())])


def test_an_empty_table_gives_no_sequences(spark, tables, fresh_dir):
    folder = tables[0]
    for name in ("documents", "labels"):
        read_table(spark, folder, name).limit(0).write.parquet(f"{fresh_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, fresh_dir).count() == 0
