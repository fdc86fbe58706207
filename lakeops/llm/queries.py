"""Corpus jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``.

Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeops.llm.chats import format_chats
from lakeops.llm.clustering import cluster_vectors
from lakeops.llm.lexical_search import ranked_search
from lakeops.llm.line_dedup import line_dedup
from lakeops.llm.near_duplicates import near_duplicates
from lakeops.llm.packing import pack_documents
from lakeops.llm.personal_data import KINDS, personal_data
from lakeops.llm.pieces import decode_pieces, encode_pieces
from lakeops.llm.quality_rules import quality_rules
from lakeops.llm.quality_votes import quality_votes
from lakeops.llm.repeated_passages import remove_repeated_passages
from lakeops.llm.token_counts import token_counts
from lakeops.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(column: str):
    return F.sha2(F.encode(column, "UTF-8"), 256)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens go in training sequences of 2048."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          vocabulary("word_bpe_49k.json"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that begins no longer one, rendered for training."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds 512."""
    return token_counts(read_table(spark, data_dir, "documents"),
                        vocabulary("byte_bpe_50k.json"))


def boilerplate_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once lines shared by five or more documents are dropped."""
    kept = line_dedup(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       sha256("kept_text").alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once bytes of passages seen earlier are removed."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, and all spans as text."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))

    def counted(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id",
        *(counted(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and a digest of the text they decode to."""
    model = vocabulary("piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), model)
    return decode_pieces(encoded, model, keep_ids=True).select(
        "doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"),
        sha256("text").alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it is good enough to train on."""
    labels = read_table(spark, data_dir, "labels").where("quality = 1")
    return quality_rules(read_table(spark, data_dir, "documents"), labels)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, and how closely each cluster lies together."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out for testing."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return (quality_votes(read_table(spark, data_dir, "documents"), labels)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search(read_table(spark, data_dir, "documents"),
                         read_table(spark, data_dir, "benchmark"))
