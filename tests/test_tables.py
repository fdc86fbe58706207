"""Table upkeep and share catalog jobs: reference SQL, compaction, versions, shares."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakeops.operators import shares, upkeep
from lakeops.plans import tables as jobs
from lakeops.plans import tables_sql as sql
from lakeops.sources.tables import read_table
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir

CASES = [
    (jobs.table_history, sql.TABLE_COMMIT_HISTORY),
    (jobs.current_table_versions, sql.CURRENT_VERSION_PER_TABLE),
    (jobs.table_vacuum_candidates, sql.UNUSED_FILES_AFTER_30_DAYS),
    (jobs.table_growth, sql.DAILY_TABLE_GROWTH),
    (jobs.compaction_plan, sql.COMPACTION_PLAN_1GIB),
    (jobs.list_shared_tables, sql.SHARED_TABLE_NAMES),
    (jobs.resolve_shared_names, sql.SHARED_NAME_RESOLUTION),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, reference):
    d = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(d, reference))


def test_history_order(spark):
    rows = jobs.table_history(spark, data_dir("sf0.01")).collect()
    keys = [(r.table_path, -r.version) for r in rows]
    assert keys == sorted(keys)


def test_compact_all_tables(spark, fresh_dir):
    d = data_dir("sf0.01")
    orders = read_table(spark, d, "orders")
    lineitem = read_table(spark, d, "lineitem")
    orders.repartition(32).write.parquet(f"{fresh_dir}/orders")
    (lineitem.withColumn("flag", F.col("l_returnflag")).repartition(6)
     .write.partitionBy("flag").parquet(f"{fresh_dir}/items"))
    spark.createDataFrame([("plain notes",)], "value string").write.text(f"{fresh_dir}/notes")
    out = {r.table: r for r in upkeep.compact_all_tables(spark, fresh_dir).collect()}
    assert set(out) == {"orders", "items", "notes"}
    assert (out["orders"].status, out["orders"].files_before, out["orders"].files_after) == \
        ("ok", 32, 1)
    assert out["items"].status == "ok" and out["items"].files_after <= out["items"].files_before
    assert out["notes"].status == "error" and out["notes"].error
    assert out["notes"].files_after is None
    back = spark.read.parquet(f"{fresh_dir}/orders")
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0
    items = spark.read.parquet(f"{fresh_dir}/items")
    assert "flag" in items.columns and items.count() == lineitem.count()


def test_compaction_refuses_transaction_log(spark, fresh_dir):
    read_table(spark, data_dir("odd"), "nation").write.parquet(f"{fresh_dir}/t")
    spark.createDataFrame([("{}",)], "value string").write.text(f"{fresh_dir}/t/_delta_log")
    with pytest.raises(ValueError):
        upkeep.compact_table(spark, f"{fresh_dir}/t")


def test_restore_version(spark, fresh_dir):
    orders = read_table(spark, data_dir("sf0.01"), "orders")
    t = upkeep.VersionedTable(spark, f"{fresh_dir}/v")
    t.commit(orders.where(F.col("o_orderstatus") == "F"), "WRITE")
    t.commit(orders.where(F.col("o_orderstatus").isin("F", "O")), "WRITE")
    t.commit(orders, "WRITE")
    with pytest.raises(ValueError):
        t.restore(7)
    assert t.version() == 2
    t.restore(0)
    assert t.version() == 3
    current = t.read()
    expected = orders.where(F.col("o_orderstatus") == "F")
    assert current.exceptAll(expected).count() == 0 and expected.exceptAll(current).count() == 0
    hist = [(r.version, r.operation, r.source_version) for r in t.history().collect()]
    assert hist[0] == (3, "RESTORE", 0) and len(hist) == 4


def test_scan_shared_table(spark, fresh_dir):
    d = data_dir("odd")
    read_table(spark, d, "nation").write.parquet(f"{fresh_dir}/nation")
    catalog = spark.createDataFrame(
        [("nation", "geo", "ref", "parquet", f"{fresh_dir}/nation", None),
         ("NATION", "geo", "ref", "parquet", f"{fresh_dir}/elsewhere", None),
         ("dup", "geo", "ref", "parquet", "a", None), ("dup", "geo", "ref", "parquet", "b", None)],
        "name string, share string, schema string, format string, location string, comment string")
    got = shares.scan_shared_table(spark, catalog, "geo.ref.nation")
    assert got.count() == read_table(spark, d, "nation").count()
    for bad in ("geo.ref.missing", "geo.ref.dup", "nation"):
        with pytest.raises(LookupError):
            shares.scan_shared_table(spark, catalog, bad)


def test_compaction_keeps_columns_and_partition_text(spark, fresh_dir):
    path = f"{fresh_dir}/t"
    spark.range(2000).selectExpr("id", "'007' AS code").repartition(4).write.partitionBy(
        "code").parquet(path)
    spark.range(5).selectExpr("id", "id * 2 AS doubled", "'12' AS code").write.partitionBy(
        "code").mode("append").parquet(path)
    size = sum(f.stat().st_size for f in Path(path, "code=007").glob("*.parquet"))
    upkeep.compact_table(spark, path, target_bytes=size // 2)
    assert {p.name for p in Path(path).glob("code=*")} == {"code=007", "code=12"}
    assert len(list(Path(path, "code=007").glob("*.parquet"))) > 1
    back = spark.read.option("mergeSchema", "true").parquet(path)
    assert back.count() == 2005 and back.agg(F.sum("doubled")).first()[0] == 20


def test_restore_preview(spark, fresh_dir):
    table = upkeep.VersionedTable(spark, f"{fresh_dir}/v")
    table.commit(spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", None)],
                                       "k int, name string, n int"), "WRITE")
    table.commit(spark.createDataFrame([(1, "a", None), (2, "B", None), (4, "d", 1)],
                                       "k int, name string, n int"), "WRITE")
    got = sorted(tuple(r) for r in table.restore_preview(0, "k").collect())
    assert got == [(2, "changed", ["name", "n"]), (3, "added", None), (4, "removed", None)]
    with pytest.raises(ValueError):
        table.restore_preview(5, "k")


@pytest.mark.parametrize("column", [None, "o_orderpriority"])
def test_compact_small_files_leaves_large_ones_alone(spark, fresh_dir, column):
    orders = read_table(spark, data_dir("sf0.01"), "orders").withColumn(
        "o_orderpriority", F.concat("o_orderpriority", F.lit(" +:%")))
    path = f"{fresh_dir}/orders table"

    def files():
        return {str(f.relative_to(path)): f.stat().st_mtime_ns
                for f in Path(path).rglob("*.parquet")}

    def write(rows):
        writer = rows.write.mode("append")
        (writer.partitionBy(column) if column else writer).parquet(path)

    write(orders.where("o_orderkey % 10 > 0").coalesce(1))
    large = files()
    smallest = min((Path(path) / f).stat().st_size for f in large)
    write(orders.where("o_orderkey % 10 = 0").repartition(6))
    small = len(files()) - len(large)
    out = upkeep.compact_small_files(spark, path, 2 * smallest)
    after = files()
    assert out == {"replaced": small, "written": len(after) - len(large), "kept": len(large)}
    assert large.items() <= after.items() and out["written"] < small
    back = spark.read.parquet(path).select(*orders.columns)
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0
    assert upkeep.compact_small_files(spark, path, 2 * smallest)["replaced"] == 0


def test_compact_small_files_keeps_the_rows_of_a_file_together(spark, fresh_dir):
    path = f"{fresh_dir}/t"
    spark.range(0, 40_000, 1, 40).write.parquet(path)
    total = sum(f.stat().st_size for f in Path(path).glob("*.parquet"))
    out = upkeep.compact_small_files(spark, path, total // 2 + 1)
    assert out == {"replaced": 40, "written": 2, "kept": 0}
    ids = [[r.id for r in spark.read.parquet(str(f)).collect()]
           for f in Path(path).glob("*.parquet")]
    assert sorted(i for part in ids for i in part) == list(range(40_000))
    assert sum(b != a + 1 for part in ids for a, b in zip(part, part[1:])) < 40
