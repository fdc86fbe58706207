"""Paged fetching on executors with a file-backed fetch (no network)."""

from __future__ import annotations

import json
import os
import tracemalloc

from lakeops.sources.fetch import fetch_paged, follow_pages, next_from_field, next_from_token
from lakeops.sources.paged_source import PagedListings


class FolderFetch:
    """fetch(url) reading made-up pages from files named after the URL's last part."""

    def __init__(self, root: str) -> None:
        self.root = root

    def __call__(self, url: str) -> tuple[int, str]:
        path = os.path.join(self.root, url.rsplit("/", 1)[-1].replace("?", "_").replace("&", "_"))
        if not os.path.exists(path):
            return 404, '{"error":"NotFound"}'
        with open(path, encoding="utf-8") as f:
            return 200, f.read()


def _page(root, name, records, link=None, **extra):
    body = {"value": records, **extra}
    if link:
        body["@odata.nextLink"] = link
    with open(os.path.join(root, name), "w", encoding="utf-8") as f:
        json.dump(body, f)


def test_chains_follow_links_and_stop_on_errors(spark, fresh_dir):
    h = "https://api.invalid/v1"
    _page(fresh_dir, "a1", [{"id": 1}], f"{h}/a2")
    _page(fresh_dir, "a2", [{"id": 2}], f"{h}/a3")
    _page(fresh_dir, "a3", [])
    _page(fresh_dir, "b1", [{"id": 3}], f"{h}/b2")
    _page(fresh_dir, "b2", [], f"{h}/b1")             # loops back
    _page(fresh_dir, "c1", [], "https://other.invalid/x")  # leaves the host
    _page(fresh_dir, "d1", [], f"{h}/missing")
    starts = spark.createDataFrame([(f"{h}/{s}",) for s in ("a1", "b1", "c1", "d1")],
                                   "start_url string")
    rows = fetch_paged(starts, FolderFetch(fresh_dir), retries=0, pause_s=0).collect()
    by = {}
    for r in rows:
        by.setdefault(r.start_url.rsplit("/", 1)[-1], []).append((r.seq, r.status_code, r.error))
    assert sorted(by["a1"]) == [(0, 200, None), (1, 200, None), (2, 200, None)]
    assert sorted(by["b1"])[-1][2] == "link repeats"
    assert sorted(by["c1"])[-1][2] == "link leaves the start host"
    assert sorted(by["d1"])[-1][1:] == (404, "unusable page")


def test_long_chains_do_not_keep_their_links():
    h = "https://api.invalid/v1?$select=" + "field," * 400  # made-up links of 2,400 characters

    def answer(url: str) -> tuple[int, str]:
        page = int(url.rsplit("=", 1)[1])
        return 200, json.dumps({"next": f"{h}&page={page + 1 if page < 9_999 else 5_000}"})

    tracemalloc.start()
    try:
        for last in follow_pages(f"{h}&page=0", answer, next_from_field("next"), 0, 0):
            pass
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert last[1:3] == (10_000, f"{h}&page=5000") and last[-1] == "link repeats"
    assert most < 5_000_000  # the links themselves take 24 MB


def test_continuation_tokens():
    pick = next_from_token()
    assert pick("https://x/q?id=1&continuationToken=abc", {"continuationToken": "def"}) == \
        "https://x/q?id=1&continuationToken=def"
    assert pick("https://x/q?id=1", {}) is None


class CountingListings(PagedListings):
    """A made-up service: each page links to the next one up to the number in its URL."""

    @classmethod
    def name(cls) -> str:
        return "counting_listing"

    def fetch(self):
        def answer(url: str) -> tuple[int, str]:
            start, page, last = url.rsplit("/", 2)[0], *map(int, url.rsplit("/", 2)[1:])
            more = {"next": f"{start}/{page + 1}/{last}"} if page < last else {}
            return 200, json.dumps({"value": [page], **more})
        return answer


def test_listings_are_a_data_source(spark):
    spark.dataSource.register(CountingListings)

    def reader():
        return spark.read.format("counting_listing").option("linkField", "next")

    pages = reader().option("urls", "https://api.invalid/1/40\nhttps://api.invalid/7/7").load()
    assert pages.rdd.getNumPartitions() == 2
    found = sorted((r.start_url, r.seq, json.loads(r.body)["value"][0]) for r in pages.collect())
    assert found == [("https://api.invalid/1/40", i, i + 1) for i in range(40)] + [
        ("https://api.invalid/7/7", 0, 7)]
    assert reader().load("https://api.invalid/3/5").count() == 3
