"""Paged API listings as a Spark data source.

    spark.dataSource.register(PagedListings)
    pages = spark.read.format("paged_listing").option("token", token).load(start_url)

Each start URL is one partition, whose pages are fetched one after the other and handed to
Spark as they come.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from lakeops.session import ship_by_value
from lakeops.sources.fetch import (PAGES_SCHEMA, Fetch, HttpFetch, follow_pages,
                                   next_from_field, next_from_token)

ship_by_value(__name__)


class ChainReader(DataSourceReader):
    """Reads one chain of pages per partition."""

    def __init__(self, starts: list[str], fetch: Fetch, next_url, retries: int,
                 pause_s: float) -> None:
        self.starts, self.fetch, self.next_url = starts, fetch, next_url
        self.retries, self.pause_s = retries, pause_s

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(start) for start in self.starts]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return follow_pages(partition.value, self.fetch, self.next_url, self.retries,
                            self.pause_s)


class PagedListings(DataSource):
    """Every page of every listing that starts at a given URL.

    The start URLs are the path or, one a line, the option ``urls``. ``linkField`` names the
    field with the next page's URL, or ``tokenField`` one with a continuation token; ``token``
    is a bearer token; ``retries`` and ``pauseSeconds`` rule further attempts. Subclasses may
    replace ``fetch`` to reach other services.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_listing"

    def schema(self) -> str:
        return PAGES_SCHEMA

    def fetch(self) -> Fetch:
        return HttpFetch(self.options.get("token"))

    def reader(self, schema) -> ChainReader:
        options = self.options
        starts = [*dict.fromkeys((options.get("urls") or options.get("path") or "").split())]
        if not starts:
            raise ValueError("give a start URL to load, or several in the option urls")
        token = options.get("tokenField")
        return ChainReader(
            starts, self.fetch(),
            next_from_token(token) if token
            else next_from_field(options.get("linkField", "@odata.nextLink")),
            int(options.get("retries", 2)), float(options.get("pauseSeconds", 1)))
