"""AES column encryption: known vectors, key checks, round trips and redaction."""

from __future__ import annotations

import base64
import io
import subprocess
import sys
from contextlib import redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakeops.plans import crypto as jobs
from lakeops.sources.tables import read_table
from tests.conftest import data_dir

# made-up test key: "0123456789abcdef" written twice
KEY = b"0123456789abcdef0123456789abcdef"

KNOWN = [("João", "EpmfZuNsm6U1mjmQrmD83g=="), ("Maria", "SheA1+od0cn11WWe84wVow=="),
         ("Marceline", "UHSv2zU5Pa173A0f122bpA=="), ("Pedro", "mhNnBIKU1YsCyFDKdGJelw=="),
         ("", "iqNiQf3o3wVNwyXGxpW4ng=="), (None, None)]


def _people(spark, names):
    rows = [(i, n, 30, "F", None) for i, n in enumerate(names)]
    return spark.createDataFrame(
        rows, "record_id bigint, nome string, idade bigint, sexo string, updated_at timestamp_ntz")


def test_known_ciphertexts_and_roundtrip(spark):
    out = jobs.encrypt_roundtrip(_people(spark, [n for n, _ in KNOWN]), KEY).orderBy("record_id")
    got = [(r.nome_encrypted, r.nome_decrypted) for r in out.collect()]
    assert got == [(c, n) for n, c in KNOWN]


@pytest.mark.parametrize("size,block", [
    (16, "69c4e0d86a7b0430d8cdb78070b4c55a"),
    (24, "dda97ca4864cdfe06eaf70a0ec0d7191"),
    (32, "8ea2b7ca516745bfeafc49904b496089")])
def test_fips197_first_block(spark, size, block):
    key = bytes(range(size))
    plain = bytes.fromhex("00112233445566778899aabbccddeeff")
    df = spark.createDataFrame([(plain,)], "p binary")
    c = df.select(F.hex(F.aes_encrypt("p", F.lit(key), F.lit("ECB"))).alias("c")).first().c
    assert c.lower()[:32] == block


@pytest.mark.parametrize("key", [b"0123456789abcdef0123", b"", "short"])
def test_bad_key_rejected_before_reading(spark, key):
    with pytest.raises(ValueError):
        jobs.encrypt_roundtrip(_people(spark, ["x"]), key)


def test_key_with_quote_and_block_edges(spark):
    key = b"it's a 16B key!!"
    names = ["a" * 47, "b" * 48, "ç" * 24, "  spaced  ", "João"]
    out = jobs.encrypt_roundtrip(_people(spark, names), key).collect()
    for r in out:
        assert r.nome_decrypted == r.nome
        nbytes = len(r.nome.encode("utf-8"))
        assert len(base64.b64decode(r.nome_encrypted)) == 16 * (nbytes // 16 + 1)
        assert "\n" not in r.nome_encrypted


def test_equal_names_equal_ciphertexts(spark):
    out = jobs.encrypt_roundtrip(_people(spark, ["Ana", "Ana", "ana"]), KEY).collect()
    assert out[0].nome_encrypted == out[1].nome_encrypted != out[2].nome_encrypted


def test_decrypt_bad_values_give_null(spark):
    df = spark.createDataFrame([(1, "not base64!!", 1, "M", None), (2, "AAAA", 1, "M", None),
                                (3, None, 1, "M", None)],
                               "record_id bigint, nome_encrypted string, idade bigint, "
                               "sexo string, updated_at timestamp_ntz")
    assert [r.nome for r in jobs.decrypt_column(df, KEY).collect()] == [None, None, None]


def test_personal_records_roundtrip_and_decrypt(spark):
    recs = read_table(spark, data_dir("odd"), "personal_records")
    rt = jobs.encrypt_roundtrip(recs, KEY)
    assert rt.where(~F.col("nome_decrypted").eqNullSafe(F.col("nome"))).count() == 0
    back = jobs.decrypt_column(jobs.encrypt_column(recs, KEY), KEY)
    assert back.columns == recs.columns
    assert back.exceptAll(recs).count() == 0 and recs.exceptAll(back).count() == 0


def test_encrypted_table_has_no_plaintext(spark, fresh_dir):
    recs = read_table(spark, data_dir("odd"), "personal_records")
    out = jobs.encrypt_column_to_table(recs, KEY, f"{fresh_dir}/enc")
    assert out.columns == ["record_id", "nome_encrypted", "idade", "sexo", "updated_at"]
    assert out.count() == recs.count()
    with pytest.raises(Exception):
        jobs.encrypt_column_to_table(recs, KEY, f"{fresh_dir}/enc")


def test_document_sizes_and_roundtrip(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    out = jobs.text_encryption_sizes(docs, KEY)
    bad = out.where((F.col("cipher_bytes") != F.lit(16) * (F.floor(F.col("plain_bytes") / 16) + 1))
                    | ~F.col("roundtrip_ok"))
    assert bad.count() == 0
    assert out.count() == docs.count()


def test_key_not_in_printed_plan(spark):
    out = jobs.encrypt_roundtrip(_people(spark, ["x"]), KEY)
    buf = io.StringIO()
    with redirect_stdout(buf):
        out.explain(True)
    assert KEY.hex() not in buf.getvalue().lower()


def test_document_sizes_match_reference_sql(spark):
    from lakeops.plans.crypto_sql import DOCUMENT_ENCRYPTION_SIZES
    from tests.compare import assert_same_rows, duck_rows, spark_rows
    d = data_dir("odd")
    out = jobs.documents_encryption_sizes(spark, d, KEY)
    assert_same_rows(spark_rows(out), duck_rows(d, DOCUMENT_ENCRYPTION_SIZES))


def test_key_not_in_event_log(fresh_dir):
    script = f"""
from pyspark.sql import SparkSession
from lakeops.plans import crypto
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.eventLog.enabled", "true").config("spark.eventLog.compress", "false")
         .config("spark.eventLog.dir", "file://{fresh_dir}").getOrCreate())
rows = spark.createDataFrame([(1, "Ana")], "record_id int, nome string")
print(crypto.encrypt_roundtrip(rows, {KEY!r}).collect())
spark.range(3).count()
"""
    subprocess.run([sys.executable, "-c", script], check=True, timeout=120,
                   cwd=Path(__file__).resolve().parents[1])
    logged = b"".join(p.read_bytes() for p in Path(fresh_dir).rglob("*") if p.is_file()).lower()
    assert b"nome_encrypted" in logged
    for form in (KEY, KEY.hex().encode(), base64.b64encode(KEY).lower()):
        assert form not in logged


def test_key_rotation(spark, fresh_dir):
    # made-up second key
    new = b"another 16B key!"
    people = _people(spark, ["João", " Ana ", "", None])
    held = jobs.encrypt_column(people, KEY)
    out = jobs.rotate_key_to_table(held, KEY, new, f"{fresh_dir}/new")
    assert out.columns == held.columns
    names = [r.nome for r in jobs.decrypt_column(out, new).orderBy("record_id").collect()]
    assert names == ["João", " Ana ", "", None]
    with pytest.raises(Exception):
        jobs.rotate_key_to_table(held, new, KEY, f"{fresh_dir}/wrong")
