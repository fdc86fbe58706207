"""Asking the API about holders of unnamed licenses, with a made-up service in files."""

from __future__ import annotations

import json
import os
from collections import defaultdict

from pyspark.sql import functions as F

from lakeops.operators.license_lookup import (license_detail_lookup, license_lookup_plan,
                                              representatives, unnamed_holdings)
from lakeops.sources.fetch import asked_wait, fetch_paged
from lakeops.sources.tables import read_table
from tests.conftest import data_dir

HOLDINGS = "tenant_id string, user_id string, sku_id string"


class UnsteadyService:
    """Answers each URL's next attempt from a file with one line an attempt: a dropped
    connection, a timeout, or [status, body, seconds to wait]."""

    def __init__(self, root: str) -> None:
        self.root = root

    def __call__(self, url: str) -> tuple:
        path = os.path.join(self.root, url.rsplit("/", 1)[-1])
        with open(path, encoding="utf-8") as file:
            answers = [json.loads(line) for line in file]
        with open(f"{path}.asked", "a+", encoding="utf-8") as log:
            log.seek(0)
            attempt = len(log.read())
            log.write("x")
        answer = answers[min(attempt, len(answers) - 1)]
        if answer == "drop":
            raise ConnectionResetError("made-up drop")
        if answer == "late":
            raise TimeoutError("made-up timeout")
        return tuple(answer)


def serve(root: str, name: str, *answers) -> None:
    with open(os.path.join(root, name), "w", encoding="utf-8") as file:
        file.writelines(json.dumps(a) + "\n" for a in answers)


def attempts(root: str, name: str) -> int:
    return os.path.getsize(os.path.join(root, f"{name}.asked"))


def test_lookup_retries_and_carries_on(spark, fresh_dir):
    found = json.dumps({"value": [{"skuId": "s1", "skuPartNumber": "ONE"}, {"skuId": "s2"},
                                  {"skuId": "S3", "skuPartNumber": "THREE"}]})
    serve(fresh_dir, "u1", "drop", "late", [429, "{}", 0.01], [200, found])
    serve(fresh_dir, "u2", [404, '{"error": {}}'])
    serve(fresh_dir, "u3", "drop")
    asked = representatives(spark.createDataFrame(
        [("t", "u1", "s1"), ("t", "u0", "s1"), ("t", "u1", "s2"), ("t", "u1", "s3"),
         ("t", "u2", "s4"), ("t", "u3", "s5")], HOLDINGS))
    url = F.concat(F.lit("https://api.invalid/"), "user_id")
    rows = license_detail_lookup(asked, url, UnsteadyService(fresh_dir), f"{fresh_dir}/saved",
                                 retries=3, pause_s=0).collect()
    assert sorted(map(tuple, rows)) == [
        ("t", "u1", 3, 200, 3, 1), ("t", "u2", 1, 404, None, None), ("t", "u3", 1, None, None, None)]
    assert [attempts(fresh_dir, u) for u in ("u1", "u2", "u3")] == [4, 1, 4]
    saved = {r.user_id: r.error for r in spark.read.parquet(f"{fresh_dir}/saved").collect()}
    assert saved == {"u1": None, "u2": "unusable page", "u3": "no answer: made-up drop"}


def test_a_dropped_connection_ends_a_chain_with_an_error_row(spark, fresh_dir):
    serve(fresh_dir, "a", [200, '{"@odata.nextLink": "https://api.invalid/b"}'])
    serve(fresh_dir, "b", "drop")
    starts = spark.createDataFrame([("https://api.invalid/a",)], "start_url string")
    rows = fetch_paged(starts, UnsteadyService(fresh_dir), retries=1, pause_s=0).collect()
    assert [(r.seq, r.status_code, r.error) for r in sorted(rows)] == [
        (0, 200, None), (1, None, "no answer: made-up drop")]


def test_waiting_times_follow_the_answer():
    assert asked_wait("7") == 7 and asked_wait(None) is None and asked_wait("soon") is None
    assert asked_wait("Thu, 01 Jan 1970 00:00:00 GMT") == 0


def plain_plan(holdings: list[tuple]) -> set[tuple]:
    held = defaultdict(lambda: defaultdict(set))
    for tenant, user, sku in holdings:
        held[tenant][user].add(sku)
    out = set()
    for tenant, users in held.items():
        open_skus, step = set().union(*users.values()), 0
        while open_skus:
            step += 1
            _, user = max((len(skus & open_skus), user) for user, skus in users.items())
            out.add((tenant, step, user, tuple(sorted(users[user] & open_skus))))
            open_skus -= users[user]
    return out


def test_plan_equals_a_plain_greedy_choice(spark):
    for size in ("odd", "sf0.01"):
        folder = data_dir(size)
        holdings = unnamed_holdings(read_table(spark, folder, "directory_pages"),
                                    read_table(spark, folder, "catalog_pages"))
        plan = license_lookup_plan(holdings).collect()
        assert plan and {(r.tenant_id, r.step, r.user_id, tuple(r.new_skus)) for r in plan} \
            == plain_plan(holdings.collect())
    assert license_lookup_plan(spark.createDataFrame([], HOLDINGS)).count() == 0
