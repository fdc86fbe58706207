"""Pricing expressions against exact Python decimal arithmetic on random values."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeops.operators.requests import price_requests

SCHEMA = ("request_id string, status string, login_name string, start_time timestamp_ntz, "
          "end_time timestamp_ntz, total_elapsed_time_ms bigint, data_processed_mb bigint, "
          "command string, query_text string")

values = st.lists(st.tuples(st.one_of(st.none(), st.integers(-10**6, 10**10)),
                            st.one_of(st.none(), st.integers(-100, 10**9))),
                  min_size=1, max_size=40)


def _expected(ms, mb):
    billable = None if mb is None else (10 if mb < 10 else mb)
    div60 = None
    if ms is not None:
        q = abs(ms) // 60  # truncated toward zero
        div60 = q if ms >= 0 else -q
    sec = None if ms is None else (Decimal(ms) / 1000).quantize(Decimal("0.01"), ROUND_HALF_UP)
    cost = None if billable is None else (Decimal(billable) * Decimal("0.00005")).quantize(
        Decimal("0.0000001"))
    return div60, billable, sec, cost


def test_pricing_matches_decimal_arithmetic(spark):
    @settings(max_examples=15, deadline=None)
    @given(values)
    def check(pairs):
        t = dt.datetime(2026, 1, 1)
        rows = [(f"Q{i}", "Completed", "u", t, t, ms, mb, "SELECT", "x")
                for i, (ms, mb) in enumerate(pairs)]
        out = price_requests(spark.createDataFrame(rows, SCHEMA)).collect()
        got = [(r.elapsed_ms_div_60, r.data_pricing_MB, r.duration_sec, r.cost_usd) for r in out]
        assert got == [_expected(ms, mb) for ms, mb in pairs]

    check()
