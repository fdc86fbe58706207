"""Landing-folder jobs: reference SQL, tree listing and copying, settled ingestion."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from lakeops.operators import files as ops
from lakeops.plans import files as jobs
from lakeops.plans import files_sql as sql
from lakeops.sources.tables import read_table
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir

CASES = [
    (jobs.file_checksums, sql.LANDING_FILE_CHECKSUMS),
    (jobs.duplicate_file_contents, sql.IDENTICAL_CONTENT_GROUPS),
    (jobs.folder_size_rollup, sql.FOLDER_SIZES_WITH_SUBFOLDERS),
    (jobs.manifest_verification, sql.MANIFEST_VERDICTS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, reference):
    d = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(d, reference))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_settled_selection_matches_reference_sql(spark, folder):
    d = data_dir(folder)
    got = ops.settled_files(read_table(spark, d, "landing_files"),
                            read_table(spark, d, "copy_manifest"), dt.datetime(2026, 4, 1))
    assert_same_rows(spark_rows(got.drop("content")), duck_rows(d, sql.SETTLED_FILES_TO_COPY))


# made-up file tree: empty, hidden, underscore, no extension, spaces, accents, CRLF
TREE = {"a.txt": b"hello", "sub/a.txt": b"world", "noext": b"x", "sp ace (1).txt": b"s",
        "empty.txt": b"", "_u.txt": b"u", ".h": b"h", "sub/deep/café.csv": b"c;d\r\n"}


def _write_tree(root):
    for name, data in TREE.items():
        p = os.path.join(root, name)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as f:
            f.write(data)


def test_ingest_twice_copies_nothing(spark, fresh_dir):
    d = data_dir("odd")
    files = read_table(spark, d, "landing_files")
    read_table(spark, d, "copy_manifest").write.parquet(f"{fresh_dir}/manifest/given")
    first = jobs.ingest_settled_files(spark, files, f"{fresh_dir}/manifest", f"{fresh_dir}/copy")
    expected = ops.settled_files(files, read_table(spark, d, "copy_manifest"),
                                 dt.datetime(2026, 4, 1)).drop("content")
    assert_same_rows(spark_rows(first), spark_rows(expected))
    second = jobs.ingest_settled_files(spark, files, f"{fresh_dir}/manifest", f"{fresh_dir}/copy")
    assert second.count() == 0


def test_recopy_list(spark, fresh_dir):
    verdicts = jobs.manifest_verification(spark, data_dir("odd"))
    jobs.write_recopy_list(verdicts, f"{fresh_dir}/recopy")
    names = {r.name for r in spark.read.parquet(f"{fresh_dir}/recopy").collect()}
    assert names == {r.name for r in verdicts.where(
        F.col("verdict").isin("missing", "failed", "stale")).collect()}
