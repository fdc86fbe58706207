"""Encrypting the name column of personal records and long document texts.

Every job takes the key explicitly; keys are never stored in this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.functions import crypto as C
from lakeops.sources.sinks import write_new_table
from lakeops.sources.tables import read_table

RECORD_COLUMNS = ["record_id", "nome", "idade", "sexo", "updated_at"]


def encrypt_roundtrip(records: DataFrame, key: bytes, column: str = "nome",
                      mode: str = "ECB") -> DataFrame:
    """Add ``<column>_encrypted`` (Base64 ciphertext) and ``<column>_decrypted`` (its
    decryption) to every row, keeping the input columns."""
    keyed, (k,) = C.with_keys(records, key)
    out = keyed.withColumn(f"{column}_encrypted", C.encrypt_to_base64(F.col(column), k, mode))
    return out.withColumn(f"{column}_decrypted", C.decrypt_from_base64(
        F.col(f"{column}_encrypted"), k, mode)).drop(k)


def encrypt_column(records: DataFrame, key: bytes, column: str = "nome",
                   mode: str = "ECB") -> DataFrame:
    """The records with ``column`` replaced by ``<column>_encrypted`` in the same place."""
    keyed, (k,) = C.with_keys(records, key)
    cols = [C.encrypt_to_base64(F.col(c), k, mode).alias(f"{c}_encrypted") if c == column
            else F.col(c) for c in records.columns]
    return keyed.select(*cols)


def decrypt_column(records: DataFrame, key: bytes, column: str = "nome",
                   mode: str = "ECB") -> DataFrame:
    """The records with ``<column>_encrypted`` replaced by the plaintext ``column``."""
    keyed, (k,) = C.with_keys(records, key)
    src = f"{column}_encrypted"
    cols = [C.decrypt_from_base64(F.col(c), k, mode).alias(column) if c == src
            else F.col(c) for c in records.columns]
    return keyed.select(*cols)


def encrypt_column_to_table(records: DataFrame, key: bytes, target: str,
                            column: str = "nome", mode: str = "ECB") -> DataFrame:
    """Write a new table holding the records with only the ciphertext of ``column``;
    an existing target is an error. Returns the written table."""
    out = encrypt_column(records, key, column, mode)
    write_new_table(out, target)
    return records.sparkSession.read.parquet(target)


def rotate_key_to_table(records: DataFrame, old_key: bytes, new_key: bytes, target: str,
                        column: str = "nome_encrypted", mode: str = "ECB") -> DataFrame:
    """Write a new table with ``column`` encrypted under ``new_key`` instead of ``old_key``.

    Plaintext exists only inside the expression. An existing target, or a value that the
    old key can't decrypt, fails the job; the old table is only read. Returns the new one.
    """
    keyed, (old, new) = C.with_keys(records, old_key, new_key)
    write_new_table(keyed.select(*(
        C.reencrypt(F.col(c), old, new, mode).alias(c) if c == column else F.col(c)
        for c in records.columns)), target)
    return records.sparkSession.read.parquet(target)


def text_encryption_sizes(documents: DataFrame, key: bytes, mode: str = "ECB") -> DataFrame:
    """Per document: plaintext bytes, ciphertext bytes and whether the round trip holds."""
    keyed, (k,) = C.with_keys(documents, key)
    text = F.col("text")
    return keyed.select(
        "doc_id",
        F.octet_length(text).cast("bigint").alias("plain_bytes"),
        C.cipher_length(text, k, mode).cast("bigint").alias("cipher_bytes"),
        C.roundtrip_holds(text, k, mode).alias("roundtrip_ok"))


def personal_records_roundtrip(spark: SparkSession, data_dir: str, key: bytes) -> DataFrame:
    """Encrypt and decrypt the name of every personal record."""
    return encrypt_roundtrip(read_table(spark, data_dir, "personal_records"), key)


def personal_records_encrypted(spark: SparkSession, data_dir: str, key: bytes,
                               target: str) -> DataFrame:
    """Write an encrypted copy of the personal records to ``target``."""
    return encrypt_column_to_table(read_table(spark, data_dir, "personal_records"), key, target)


def documents_encryption_sizes(spark: SparkSession, data_dir: str, key: bytes) -> DataFrame:
    """Encrypt every document text and report sizes and round trips."""
    return text_encryption_sizes(read_table(spark, data_dir, "documents"), key)
