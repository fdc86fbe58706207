"""Fetching paged API listings on executors.

Each row of a start-URL table is one chain of pages. A task fetches the first page,
reads the next link from its JSON body, fetches that, and so on until a page has no
link, so chains are read in parallel across tasks (one chain is inherently serial).
Pages leave the task as they come, a few at a time; of those that have left, it keeps only
16-byte digests of their URLs, to notice a link that repeats. Every fetched page is returned as
a row, to be saved once: each evaluation fetches again.

The caller supplies ``fetch(url) -> (status_code, body)``, or with a third value, the seconds
that the service asks to wait; ``HttpFetch`` is a plain HTTPS client for services that accept
a bearer token. Dropped connections, timeouts, throttling, server errors and cut-off bodies
are tried again. A chain stops with an error row when that doesn't help, or when a link
repeats or points to another host.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from email.utils import parsedate_to_datetime
from itertools import batched, chain
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import DataFrame

from lakeops.session import ship_by_value

ship_by_value(__name__)

PAGES_SCHEMA = ("start_url string, seq int, url string, status_code int, body string, "
                "fetched_at timestamp, error string")

Fetch = Callable[[str], tuple]
#: Answers that another attempt may improve.
PASSING = frozenset({200, 408, 429, 500, 502, 503, 504})
LONGEST_WAIT_S = 300.0
PAGES_AT_ONCE = 16


def asked_wait(header: str | None) -> float | None:
    """Seconds that a Retry-After header asks to wait: a number, or a time to wait for."""
    if not header:
        return None
    try:
        return float(header)
    except ValueError:
        pass
    try:
        until = parsedate_to_datetime(header)
    except ValueError:
        return None
    return max(0.0, until.timestamp() - time.time())


class HttpFetch:
    """GET with an optional bearer token; returns (status, body text, seconds to wait)."""

    def __init__(self, token: str | None = None, timeout_s: float = 60.0,
                 headers: dict[str, str] | None = None) -> None:
        self.token = token
        self.timeout_s = timeout_s
        self.headers = dict(headers or {})

    def __call__(self, url: str) -> tuple[int, str, float | None]:
        headers = dict(self.headers)
        if self.token:
            headers["Authorization"] = f"Bearer {self.token}"
        req = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as err:
            return (err.code, err.read().decode("utf-8", errors="replace"),
                    asked_wait(err.headers.get("Retry-After")))


def next_from_field(field: str) -> Callable[[str, dict], str | None]:
    """Next URL taken from a body field holding the full link."""
    def pick(url: str, body: dict) -> str | None:
        value = body.get(field)
        return value if isinstance(value, str) and value else None
    return pick


def next_from_token(field: str = "continuationToken",
                    param: str = "continuationToken") -> Callable[[str, dict], str | None]:
    """Next URL built from a continuation token: the first URL plus ``&param=token``."""
    def pick(url: str, body: dict) -> str | None:
        token = body.get(field)
        if not token:
            return None
        first = url.split(f"&{param}=", 1)[0]
        return f"{first}&{param}={token}"
    return pick


def _object(status: int | None, body: str | None) -> dict | None:
    """The JSON object of a successful answer."""
    if status != 200:
        return None
    try:
        found = json.loads(body or "")
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def ask(fetch: Fetch, url: str, retries: int, pause_s: float) -> tuple:
    """Fetch one page: its status, body, JSON object (None if unusable) and error.

    Waits between attempts as long as the service asks, or else twice as long each time.
    """
    for attempt in range(retries + 1):
        wait = None
        try:
            status, body, *more = fetch(url)
            page, wait = _object(status, body), more[0] if more else None
            error = None if page is not None else "unusable page"
        except (OSError, http.client.HTTPException) as failure:
            status = body = page = None
            error = f"no answer: {failure}"
        if page is not None or (status is not None and status not in PASSING):
            break
        if attempt < retries:
            time.sleep(min(pause_s * 2 ** attempt if wait is None else wait, LONGEST_WAIT_S))
    return status, body, page, error


def follow_pages(start: str, fetch: Fetch, next_url, retries: int,
                 pause_s: float) -> Iterator[tuple]:
    """The pages of one chain as rows of ``PAGES_SCHEMA``, each as soon as it is there."""
    seen: set[bytes] = set()  # digests, as links are long and a chain may have many
    url, seq, host = start, 0, urlparse(start).netloc
    while url is not None:
        digest = hashlib.blake2b(url.encode("utf-8", "surrogatepass"), digest_size=16).digest()
        if digest in seen or urlparse(url).netloc != host:
            problem = "link repeats" if digest in seen else "link leaves the start host"
            yield start, seq, url, None, None, None, problem
            return
        seen.add(digest)
        status, body, page, error = ask(fetch, url, retries, pause_s)
        yield start, seq, url, status, body, dt.datetime.now(dt.timezone.utc), error
        url, seq = None if page is None else next_url(url, page), seq + 1


def fetch_paged(starts: DataFrame, fetch: Fetch, next_url=None, retries: int = 2,
                pause_s: float = 1.0) -> DataFrame:
    """Fetch every page of every chain starting at ``starts.start_url``."""
    follow_next = next_url or next_from_field("@odata.nextLink")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pages = chain.from_iterable(follow_pages(start, fetch, follow_next, retries, pause_s)
                                    for starts in batches for start in starts["start_url"])
        for rows in batched(pages, PAGES_AT_ONCE):
            frame = pd.DataFrame(rows, columns=["start_url", "seq", "url", "status_code",
                                                "body", "fetched_at", "error"])
            yield frame.astype({"seq": "int32", "status_code": "Int32"})

    chains = starts.select("start_url").distinct()
    spread = chains.repartition(max(1, starts.sparkSession.sparkContext.defaultParallelism),
                                "start_url")
    return spread.mapInPandas(run, PAGES_SCHEMA)
