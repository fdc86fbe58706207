"""Corpus preparation: from raw documents to packed training sequences.

Stages run in order; each takes (spark, docs, data_dir), and what it returns is written
before the next stage reads it. All but the last keep the columns of ``documents``, and any
further ones. No stage multiplies rows or loses one for its id: rows with null or repeated ids
are documents like others, and an empty table gives no rows. Null and empty texts fail the
quality rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeops.llm.line_dedup import line_dedup
from lakeops.llm.near_duplicates import near_duplicates
from lakeops.llm.packing import pack_documents
from lakeops.llm.personal_data import mask_personal_data
from lakeops.llm.quality_rules import quality_rules
from lakeops.llm.queries import vocabulary
from lakeops.session import job_folder, materialize
from lakeops.sources.tables import read_table


def parcelled(docs: DataFrame, *left_out: str) -> DataFrame:
    """Id and text of every document, and its columns as one, which operators pass on; so none
    of them can clash with an operator's own."""
    return docs.select("doc_id", "text", F.struct(
        *(c for c in docs.columns if c not in left_out)).alias("document"))


def with_text(docs: DataFrame, found: DataFrame, column: str) -> DataFrame:
    """The columns of ``docs`` with the texts of ``column``, and their lengths."""
    changed = {"text": F.col(column), "n_chars": F.char_length(column)}
    return found.select(*(changed[f.name].cast(f.dataType).alias(f.name) if f.name in changed
                          else F.col("document")[f.name].alias(f.name) for f in docs.schema))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    labels = read_table(spark, data_dir, "labels").where("quality = 1")
    judged = quality_rules(parcelled(docs), labels, carry=["document"])
    return judged.where("kept").select("document.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop long lines that many documents share."""
    return with_text(docs, line_dedup(parcelled(docs, "text"), carry=["document"]), "kept_text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates.

    Where ids are null or repeat, rows are told apart by numbers of their own, so of equal rows
    one stays, and different texts under one id both do.
    """
    columns, key = docs.columns, "doc_id"
    unclear = docs.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1))
    if not unclear.isEmpty():
        key = "_".join(["row", *columns])
        docs = materialize(docs.withColumn(key, F.monotonically_increasing_id()))
    firsts = near_duplicates(docs, key).where(F.col(key) == F.col("class_id")).select(key)
    return docs.join(firsts, key, "left_semi").select(columns)


def mask_people(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return with_text(docs, mask_personal_data(parcelled(docs, "text"), carry=["document"]),
                     "masked_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences: the token ids of every piece, the
    sequence it belongs to and its place there."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is saved under the checkpoint folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = job_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
