"""Streaming jobs: final results against reference SQL, restarts and micro-batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from lakeops.plans import streams_sql as sql
from lakeops.sources.tables import read_table
from lakeops.streaming import requests, runs
from lakeops.streaming.files import stream_new_files
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir


def _split(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files by ``order``, oldest first; return paths."""
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        p = f"{folder}/part-{i:03d}"
        ranked.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(paths, landing):
    """Move written batch files into the landing folder one batch at a time."""
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths):
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                os.replace(os.path.join(p, name), os.path.join(landing, f"{i:03d}-{name}"))
        yield i


def test_request_streams_survive_restarts(spark, fresh_dir):
    d = data_dir("odd")
    history = read_table(spark, d, "request_history")
    parts = _split(history, f"{fresh_dir}/parts", 4, "start_time")
    landing = f"{fresh_dir}/landing"
    for _ in _stage(parts, landing):
        ingest = requests.request_log_stream_ingest(
            spark, landing, f"{fresh_dir}/sink", f"{fresh_dir}/ck1")
        hourly = requests.stream_cost_per_hour(
            spark, landing, f"{fresh_dir}/states", f"{fresh_dir}/totals", f"{fresh_dir}/ck2")
    assert_same_rows(spark_rows(ingest), duck_rows(d, sql.DISTINCT_REQUEST_SNAPSHOTS))
    assert_same_rows(spark_rows(hourly), duck_rows(d, sql.HOURLY_FINAL_REQUEST_COST))


def test_run_stream_in_batches(spark, fresh_dir):
    d = data_dir("sf0.01")
    pages = read_table(spark, d, "inventory_pages")
    parts = _split(pages, f"{fresh_dir}/parts", 3, "page_id")
    landing = f"{fresh_dir}/landing"
    for _ in _stage(parts, landing):
        out = runs.stream_runs_upsert(spark, landing, f"{fresh_dir}/runs", f"{fresh_dir}/ck")
    assert_same_rows(spark_rows(out), duck_rows(d, sql.NEWEST_RUN_RECORDS))


def test_file_stream_copies_each_file_once(spark, fresh_dir):
    src, dst, man, ck = (f"{fresh_dir}/src", f"{fresh_dir}/dst", f"{fresh_dir}/m",
                         f"{fresh_dir}/ck")
    os.makedirs(f"{src}/sub")
    # made-up files; empty, hidden and underscore names are skipped by the stream source
    for name, data in {"a.txt": b"a", "sub/a.txt": b"b", "empty.txt": b"", "_u.txt": b"u",
                       ".h": b"h"}.items():
        with open(f"{src}/{name}", "wb") as f:
            f.write(data)
    stream_new_files(spark, src, dst, man, ck)
    with open(f"{src}/new.txt", "wb") as f:
        f.write(b"new")
    with open(f"{src}/a.txt", "wb") as f:
        f.write(b"changed")
    old = f"{src}/old.txt"
    with open(old, "wb") as f:
        f.write(b"old")
    os.utime(old, (1_000_000_000, 1_000_000_000))
    out = {r.name: r for r in stream_new_files(spark, src, dst, man, ck).collect()}
    assert sorted(out) == sorted(["a.txt", "sub/a.txt", "empty.txt", "_u.txt", ".h", "new.txt",
                                  "old.txt"])
    assert all(r.status == "copied" for r in out.values())
    with open(f"{dst}/a.txt", "rb") as f:
        assert f.read() == b"a"
    assert len(spark.read.option("recursiveFileLookup", "true").parquet(man).collect()) == len(out)


def test_rows_72_hours_late_are_kept(spark, fresh_dir):
    import datetime as dt

    base = dt.datetime(2026, 3, 10, 12, 0, 0)
    schema = ("request_id string, status string, login_name string, start_time timestamp_ntz, "
              "end_time timestamp_ntz, total_elapsed_time_ms bigint, data_processed_mb bigint, "
              "command string, query_text string")

    def row(rid, start, status="Completed"):
        # made-up request rows
        return (rid, status, "u@x.invalid", start, start + dt.timedelta(seconds=1), 1000, 20,
                "SELECT", "select 1")

    landing = f"{fresh_dir}/landing"
    batches = [
        [row("Q1", base), row("Q2", base + dt.timedelta(hours=5))],
        [row("Q3", base + dt.timedelta(hours=5) - dt.timedelta(hours=72)),
         row("Q1", base)],
        [row("Q4", base + dt.timedelta(hours=5) - dt.timedelta(hours=71, minutes=59)),
         row("Q3", base + dt.timedelta(hours=5) - dt.timedelta(hours=72)),
         row("Q5", base - dt.timedelta(days=30))],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{fresh_dir}/b{i}")
        for name in os.listdir(f"{fresh_dir}/b{i}"):
            if name.endswith(".parquet"):
                os.makedirs(landing, exist_ok=True)
                os.replace(f"{fresh_dir}/b{i}/{name}", f"{landing}/{i:03d}-{name}")
        out = requests.request_log_stream_ingest(spark, landing, f"{fresh_dir}/sink",
                                                 f"{fresh_dir}/ck")
        hourly = requests.stream_cost_per_hour(spark, landing, f"{fresh_dir}/st",
                                               f"{fresh_dir}/tot", f"{fresh_dir}/ck2")
    assert sorted(r.request_id for r in out.collect()) == [
        "Q1", "Q2", "Q3", "Q4", "Q5"]
    assert sum(r.requests for r in hourly.collect()) == 5


def test_file_stream_lists_many_folders_at_once(spark, fresh_dir):
    def jobs_for(tree, folders):
        for i in range(12 * folders):
            os.makedirs(f"{fresh_dir}/{tree}/{i % 12}/{i}")
            with open(f"{fresh_dir}/{tree}/{i % 12}/{i}/made-up.txt", "wb") as f:
                f.write(b"made-up file")
        scheduler = spark.sparkContext._jsc.sc().dagScheduler()
        before = scheduler.numTotalJobs()
        out = stream_new_files(spark, f"{fresh_dir}/{tree}", f"{fresh_dir}/{tree}-copy",
                               f"{fresh_dir}/{tree}-m", f"{fresh_dir}/{tree}-ck")
        assert out.count() == 12 * folders
        return scheduler.numTotalJobs() - before

    assert jobs_for("many", 40) < jobs_for("few", 2) + 10


def test_files_that_arrived_together_are_merged_at_once(spark, fresh_dir):
    landing = f"{fresh_dir}/landing"
    history = read_table(spark, data_dir("odd"), "request_history")
    history.repartition(5).write.parquet(landing)
    requests.request_log_stream_ingest(spark, landing, f"{fresh_dir}/sink", f"{fresh_dir}/c1")
    requests.stream_cost_per_hour(spark, landing, f"{fresh_dir}/st", f"{fresh_dir}/tot",
                                  f"{fresh_dir}/c2")
    for table in ("sink", "st", "tot"):
        assert len([n for n in os.listdir(f"{fresh_dir}/{table}") if n.startswith("v=")]) == 1
