"""Seat costs and departed users over made-up crawls of one tenant."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from lakeops.operators.departures import departed_user_activity
from lakeops.operators.seat_costs import license_seat_cost


def user(name, department, *skus):
    return {"id": name, "userPrincipalName": f"{name}@example.invalid", "department": department,
            "assignedLicenses": [{"skuId": s, "disabledPlans": []} for s in skus]}


@pytest.fixture
def pages(spark):
    crawls = [(1, dt.datetime(2026, 1, 10), [user("ann", "Sales", "S1"), user("bob", None, "s1", "S1")]),
              (2, dt.datetime(2026, 2, 10), [user("ann", "Sales", "S1", "S2")])]
    return spark.createDataFrame(
        [(n, n, "t", "u", at, 200, json.dumps({"value": users})) for n, at, users in crawls],
        "page_id bigint, crawl_id bigint, tenant_id string, url string, fetched_at timestamp_ntz,"
        " status_code int, body string")


def test_seat_cost_per_month(spark, pages):
    prices = spark.createDataFrame(
        [("S1", "2026-01", 150), ("s1", "2026-01", 250), ("S1", "2026-02", 100), ("S1", "2025-12", 1)],
        "sku_id string, month string, seat_price_cents bigint")
    rows = {(r.month, r.department, r.sku_id): (r.seats, r.cost_usd)
            for r in license_seat_cost(pages, prices).collect()}
    assert rows == {("2026-01", "Sales", "s1"): (1, Decimal("2.50")),
                    ("2026-01", "(unknown)", "s1"): (1, Decimal("2.50")),
                    ("2026-02", "Sales", "s1"): (1, Decimal("1.00")),
                    ("2026-02", "Sales", "s2"): (1, None)}


def test_departed_user_still_active(spark, pages):
    history = spark.createDataFrame(
        [("Q1", " BOB@example.invalid", dt.datetime(2026, 1, 20)),
         ("Q2", "bob@example.invalid", dt.datetime(2026, 2, 20)),
         ("Q2", "bob@example.invalid", dt.datetime(2026, 2, 20)),
         ("Q3", "ann@example.invalid", dt.datetime(2026, 2, 21))],
        "request_id string, login_name string, start_time timestamp_ntz")
    audit = spark.createDataFrame(
        [("x", 1, "Bob@example.invalid", dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc))],
        "table_path string, version bigint, user_name string, committed_at timestamp")
    row, = departed_user_activity(pages, history, audit).collect()
    assert (row.user_id, row.requests, row.commits) == ("bob", 1, 1)
    assert (row.gone_at, row.last_active) == (dt.datetime(2026, 2, 10), dt.datetime(2026, 3, 1))
