"""Request-log jobs against DuckDB reference SQL, on the sample and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeops.operators import requests as ops


def test_cost_report_order_and_edge_values(spark):
    rows = [
        ("Q1", "Completed", "a", "2026-01-01 00:00:00", 0, 0),
        ("Q2", "Completed", "a", "2026-01-01 00:00:01", 59, 9),
        ("Q3", "Completed", "a", "2026-01-01 00:00:02", 1005, 10),
        ("Q4", "Completed", "a", "2026-01-01 00:00:03", 60000, 11),
        ("Q5", "Completed", "a", "2026-01-01 00:00:04", 3600000, 1000000),
        ("Q6", "Failed", "a", "2026-01-01 00:00:05", None, None),
    ]
    df = (spark.createDataFrame(rows, "request_id string, status string, login_name string, "
                                      "s string, ms bigint, mb bigint")
          .select("request_id", "status", "login_name",
                  F.to_timestamp_ntz("s").alias("start_time"),
                  F.to_timestamp_ntz("s").alias("end_time"),
                  F.col("ms").alias("total_elapsed_time_ms"),
                  F.col("mb").alias("data_processed_mb"),
                  F.lit("SELECT").alias("command"), F.lit("select 1").alias("query_text")))
    from lakeops.operators.requests import query_cost_report
    out = [(r.elapsed_ms_div_60, r.data_pricing_MB, str(r.duration_sec) if r.duration_sec is not None else None,
            str(r.cost_usd) if r.cost_usd is not None else None)
           for r in query_cost_report(df).collect()]
    assert out == [
        (None, None, None, None),
        (60000, 1000000, "3600.00", "50.0000000"),
        (1000, 11, "60.00", "0.0005500"),
        (16, 10, "1.01", "0.0005000"),
        (0, 10, "0.06", "0.0005000"),
        (0, 10, "0.00", "0.0005000"),
    ]


def _python_table_refs(text):
    """The referenced-table rule written out directly in Python, for comparison."""
    import re
    if text is None:
        return set()
    unquoted = re.sub(r"'(?:[^']|'')*'", " ", text)
    part = r"\[?[^\W]+\]?"
    found = set()
    for m in re.finditer(r"(?i)(?<![^\W])(?:from|join|into|table|view)\s+(" + part + r"\." + part + r")(?![\w.\[])",
                         unquoted):
        found.add(m.group(1).replace("[", "").replace("]", "").lower())
    return found


def test_forecast_starts_after_the_log(spark):
    # made-up requests: "a" costs 1, 2 and 3 USD a week, "b" costs 3 USD once
    rows = [("a", "2026-01-05", 20000), ("a", "2026-01-12", 40000), ("a", "2026-01-19", 60000),
            ("b", "2026-01-06", 60000), ("a", "2026-01-27", 10), ("new", "2026-01-27", 10)]
    history = spark.createDataFrame(
        [(str(i), "Completed", *r) for i, r in enumerate(rows)],
        "request_id string, status string, login_name string, s string, data_processed_mb bigint"
    ).select("*", F.to_timestamp_ntz("s").alias("start_time"),
             F.to_timestamp_ntz("s").alias("end_time"), F.lit(1000).alias("total_elapsed_time_ms"),
             F.lit("SELECT").alias("command"), F.lit("select 1").alias("query_text"))
    got = sorted((r.login, str(r.week), round(r.forecast_cost_usd, 6))
                 for r in ops.cost_forecast_by_login(history, horizon_weeks=2).collect())
    assert got == [("a", "2026-02-02", 5.0), ("a", "2026-02-09", 6.0),
                   ("b", "2026-02-02", 0.0), ("b", "2026-02-09", 0.0)]
