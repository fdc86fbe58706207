"""Sessions and concurrency peaks against brute-force Python on made-up request rows
that cross hour buckets, midnight and minute edges, with equal start times."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from lakeops.operators.requests import login_sessions, peak_concurrent_queries

SCHEMA = ("request_id string, status string, login_name string, start_time timestamp_ntz, "
          "end_time timestamp_ntz, total_elapsed_time_ms bigint, data_processed_mb bigint, "
          "command string, query_text string")


def _made_up_log(spark, seed=3, n=400):
    rng = random.Random(seed)
    t0 = dt.datetime(2026, 2, 1, 22, 0)
    rows = []
    for i in range(n):
        login = rng.choice(["hot@x.invalid"] * 6 + ["a@x.invalid", "B@x.invalid", " b@x.invalid"])
        start = t0 + dt.timedelta(minutes=rng.choice([0, 1, 29, 31, 59, 60, 61, 90, 200, 1440])
                                  * rng.random() * 3)
        start = start.replace(microsecond=0)
        if rng.random() < 0.1 and rows:
            start = rows[-1][3]  # equal start times
        end = None if rng.random() < 0.1 else start + dt.timedelta(
            seconds=rng.choice([0, 1, 59, 60, 3600, 7200, 90000]))
        mb = None if rng.random() < 0.1 else rng.randint(0, 50)
        rows.append((f"Q{i}", "Completed", login, start, end, 1000, mb, "SELECT", "select 1"))
    # a request exactly 30 minutes after another's end, and one just past the gap
    rows.append(("Z1", "Completed", "gap@x.invalid", t0, t0 + dt.timedelta(minutes=5), 1, 1,
                 "SELECT", "x"))
    rows.append(("Z2", "Completed", "gap@x.invalid", t0 + dt.timedelta(minutes=35), None, 1, 1,
                 "SELECT", "x"))
    rows.append(("Z3", "Completed", "gap@x.invalid", t0 + dt.timedelta(minutes=65, seconds=1),
                 None, 1, 1, "SELECT", "x"))
    return spark.createDataFrame(rows, SCHEMA), rows


def _sessions_brute(rows, gap=dt.timedelta(minutes=30)):
    by_login = defaultdict(list)
    for r in rows:
        by_login[r[2].strip().lower()].append(r)
    out = []
    for login, rs in by_login.items():
        sessions = []
        for start in sorted({r[3] for r in rs}):
            here = [r for r in rs if r[3] == start]
            earlier = [x for x in rs if x[3] < start]
            prev = max((x[4] if x[4] is not None else x[3] for x in earlier), default=None)
            if not sessions or start > prev + gap:
                sessions.append([start, None, 0, 0])
            s = sessions[-1]
            for r in here:
                v = r[4] if r[4] is not None else r[3]
                s[1] = v if s[1] is None else max(s[1], v)
                s[2] += 1
                if r[6] is not None:
                    s[3] += 10 if r[6] < 10 else r[6]
        for s in sessions:
            out.append((login, s[0], s[1], s[2], Decimal(s[3]) * Decimal("0.00005")))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    df, rows = _made_up_log(spark)
    got = sorted((r.login, r.session_start, r.session_end, r.requests, r.cost_usd)
                 for r in login_sessions(df).collect())
    assert got == _sessions_brute(rows)
    gap = [r for r in got if r[0] == "gap@x.invalid"]
    assert len(gap) == 2


def _peaks_brute(rows):
    iv = [(r[3], r[4]) for r in rows if r[4] is not None and r[4] > r[3]]
    days = set()
    for s, e in iv:
        d = s.date()
        while dt.datetime.combine(d, dt.time()) < e:
            days.add(d)
            d += dt.timedelta(days=1)
    out = []
    for d in sorted(days):
        midnight = dt.datetime.combine(d, dt.time())
        cands = [midnight] + [s for s, _ in iv if s.date() == d]
        best = None
        for t in sorted(set(cands)):
            k = sum(1 for s, e in iv if s <= t < e)
            if best is None or k > best[0]:
                best = (k, t)
        if best[0] > 0:
            out.append((d, best[0], best[1]))
    return out


def test_peaks_match_brute_force(spark):
    df, rows = _made_up_log(spark, seed=11)
    got = sorted((r.day, r.peak, r.peak_at) for r in peak_concurrent_queries(df).collect())
    assert got == _peaks_brute(rows)


def test_hot_login_sessions_span_many_buckets(spark):
    df, rows = _made_up_log(spark, seed=5, n=800)
    hot = login_sessions(df).where(F.col("login") == "hot@x.invalid")
    assert hot.agg(F.sum("requests")).first()[0] == sum(1 for r in rows if r[2] == "hot@x.invalid")
