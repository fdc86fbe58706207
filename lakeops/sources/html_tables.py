"""The first HTML table of each saved web page, as rows of header-named text cells.

Web pages are not well-formed XML (unclosed ``<br>``, omitted end tags), so the table is
read by a small tolerant parser built on the standard library's ``html.parser``. It runs
inside ``mapInPandas``: pages are parsed in parallel on executors, one page at a time,
and only pages that contain ``<table`` are handed to Python at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.session import ship_by_value

ship_by_value(__name__)

CELLS_SCHEMA = "page_id bigint, row_no int, cells map<string,string>"


def _span(attrs: list[tuple[str, str | None]], name: str) -> int:
    for k, v in attrs:
        if k == name and v:
            m = re.match(r"\s*(\d+)", v)
            if m and int(m.group(1)) > 0:
                return int(m.group(1))
    return 1


class _FirstTableReader(HTMLParser):
    """Collects the cells of the first top-level ``<table>`` outside script, style and
    comments. Omitted end tags close at the next cell, row or table end."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.done = False
        self.skip = 0
        self.rows: list[list[tuple[str | None, int, int]]] = []
        self.row: list[tuple[str | None, int, int]] | None = None
        self.cell: list[str] | None = None
        self.spans = (1, 1)

    def _close_cell(self) -> None:
        if self.cell is not None:
            text = " ".join("".join(self.cell).split())
            if self.row is None:
                self.row = []
            self.row.append((text or None, self.spans[0], self.spans[1]))
            self.cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag in ("script", "style"):
            self.skip += 1
            return
        if self.skip:
            return
        if tag == "table":
            self.depth += 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell = []
            self.spans = (_span(attrs, "rowspan"), _span(attrs, "colspan"))
        elif tag == "br" and self.cell is not None:
            self.cell.append(" ")

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
            return
        if self.skip:
            return
        if tag == "table" and self.depth > 0:
            if self.depth == 1:
                self._close_row()
                self.done = True
            self.depth -= 1
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if not self.done and not self.skip and self.depth == 1 and self.cell is not None:
            self.cell.append(data)


def first_table_grid(html: str) -> list[list[str | None]]:
    """The first table of ``html`` as a grid; rowspan and colspan fill every position."""
    reader = _FirstTableReader()
    reader.feed(html or "")
    reader.close()
    if not reader.done:
        reader._close_row()
    grid: list[dict[int, str | None]] = []
    pending: dict[tuple[int, int], str | None] = {}
    for r, row in enumerate(reader.rows):
        placed: dict[int, str | None] = {}
        c = 0
        for text, rowspan, colspan in row:
            while (r, c) in pending or c in placed:
                if (r, c) in pending:
                    placed[c] = pending.pop((r, c))
                c += 1
            for dc in range(colspan):
                placed[c + dc] = text
                for dr in range(1, rowspan):
                    pending[(r + dr, c + dc)] = text
            c += colspan
        for (pr, pc) in [k for k in pending if k[0] == r]:
            placed[pc] = pending.pop((pr, pc))
        grid.append(placed)
    width = max((max(g) + 1 for g in grid if g), default=0)
    return [[g.get(i) for i in range(width)] for g in grid]


def table_rows(html: str) -> list[tuple[int, dict[str, str | None]]]:
    """(row_no, cells) for each row after the header row of the first table."""
    grid = first_table_grid(html)
    if not grid:
        return []
    header = grid[0]
    out = []
    for i, row in enumerate(grid[1:], start=1):
        cells: dict[str, str | None] = {}
        for j, name in enumerate(header):
            if name is not None and name not in cells:
                cells[name] = row[j] if j < len(row) else None
        out.append((i, cells))
    return out


def _rows_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        page_ids, row_nos, cells = [], [], []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for row_no, c in table_rows(html):
                page_ids.append(page_id)
                row_nos.append(row_no)
                cells.append(c)
        yield pd.DataFrame({"page_id": pd.Series(page_ids, dtype="int64"),
                            "row_no": pd.Series(row_nos, dtype="int32"),
                            "cells": cells})


def first_table_cells(pages: DataFrame, id_col: str = "page_id",
                      html_col: str = "html") -> DataFrame:
    """``(page_id, row_no, cells)`` for every row of each page's first table."""
    candidates = (pages
                  .where(F.lower(F.col(html_col)).contains("<table"))
                  .select(F.col(id_col).cast("bigint").alias("page_id"),
                          F.col(html_col).alias("html")))
    return candidates.mapInPandas(_rows_of_batches, CELLS_SCHEMA)
