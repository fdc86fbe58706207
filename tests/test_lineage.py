"""What logged SQL reads, writes and may reveal, against plain readings of the same log."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from lakeops.operators.lineage import table_lineage, unread_tables
from lakeops.sources.tables import read_table
from tests.conftest import data_dir

LOG = ("request_id string, status string, login_name string, start_time timestamp_ntz, "
       "end_time timestamp_ntz, total_elapsed_time_ms bigint, data_processed_mb bigint, "
       "command string, query_text string")
PART = r"(?:\[\w+\]|\w+)"
NAME = rf"({PART}(?:\.{PART}){{1,2}})(?![\w.\[])"


def log(spark, *rows):
    """A made-up log of (id, day, MB, SQL) rows."""
    return spark.createDataFrame(
        [(i, "Completed", "Ann@x.invalid ", dt.datetime(2026, 1, 1) + dt.timedelta(days=day),
          None, 1, mb, "", text) for i, day, mb, text in rows], LOG)


def plain_pieces(text: str) -> list[tuple[str, str]]:
    """(kind, piece) of a SQL text, read character by character."""
    out, i = [], 0
    while i < len(text):
        start = i
        if text[i] == "'":
            i += 1
            while i < len(text) and (text[i] != "'" or text[i:i + 2] == "''"):
                i += 2 if text[i] == "'" else 1
            i += 1
            out.append(("string", text[start:i]))
        elif text[i:i + 2] == "--":
            while i < len(text) and text[i] != "\n":
                i += 1
            out.append(("comment", text[start:i]))
        elif text[i:i + 2] == "/*":
            end = text.find("*/", i + 2)
            i = len(text) if end < 0 else end + 2
            out.append(("block", text[start:i]))
        else:
            i += 1
            out.append(("text", text[start]))
    return out


def plain_statement(text: str | None) -> str:
    return "".join(piece if kind in ("text", "block") else " "
                   for kind, piece in plain_pieces(text or ""))


def found(pattern: str, statement: str) -> list[str]:
    gap = r"(?:\s+|(?=\[))"
    return [m.lower().replace("[", "").replace("]", "")
            for m in re.findall(pattern.replace(" ", r"\s+") + gap + NAME, statement, re.I)]


WRITES = r"^\s*(?:create table|create external table|create view|insert into)"
READS = r"(?<!\w)(?:from|join)"


def completed(history):
    return {r.request_id: r for r in history.collect() if r.status == "Completed"}.values()


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_lineage_equals_a_plain_reading(spark, size):
    history = read_table(spark, data_dir(size), "request_history")
    expected = defaultdict(list)
    for r in completed(history):
        statement = plain_statement(r.query_text)
        for target in found(WRITES, statement):
            for source in set(found(READS, statement)):
                expected[target, source].append(r.start_time)
    rows = table_lineage(history).collect()
    assert rows and {(r.target, r.source): tuple(r)[2:] for r in rows} == {
        k: (len(v), min(v), max(v)) for k, v in expected.items()}


def test_strings_and_comments_cannot_hide_each_other(spark):
    history = log(
        spark, ("a", 0, 1, "CREATE\n VIEW [Dbo].[v] AS SELECT '-- it''s', x FROM dbo.T1 -- FROM a.b"),
        ("b", 1, 1, "insert into s.d.t select 1 from x.y join[z].w on '' = '--' join q.ß\n--'\n, r"),
        ("c", 2, 1, "-- note\nCREATE TABLE k.l AS SELECT * FROM a.b.c.d JOIN m.n"),
        ("d", 3, 1, "SELECT 'CREATE TABLE a.b' FROM c.d"), ("e", 4, 1, None))
    assert {(r.target, r.source) for r in table_lineage(history).collect()} == {
        ("dbo.v", "dbo.t1"), ("s.d.t", "x.y"), ("s.d.t", "z.w"), ("s.d.t", "q.ß"), ("k.l", "m.n")}


def test_unread_tables_look_through_views(spark):
    history = log(
        spark, ("1", 0, 5, "INSERT INTO a.base VALUES (1)"),
        ("2", 1, 0, "CREATE VIEW a.v AS SELECT * FROM a.base"),
        ("3", 2, 0, "CREATE VIEW a.top AS SELECT * FROM a.v JOIN a.top ON 1 = 1"),
        ("4", 3, 30, "INSERT INTO a.other VALUES (1)"),
        ("5", 20, 0, "SELECT * FROM a.top"),
        ("6", 21, 0, "CREATE VIEW a.v AS SELECT * FROM a.other"),
        ("7", 22, 40, "INSERT INTO a.base VALUES (2)"), ("8", 23, None, "INSERT INTO a.base VALUES (3)"),
        ("9", 40, 0, "SELECT * FROM a.top"),
        ("10", 41, 0, "CREATE TABLE a.gone AS SELECT 1"), ("11", 42, 0, "DROP TABLE a.gone"))
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    rows = unread_tables(history, day(30)).collect()
    assert [tuple(r) for r in rows] == [("a.base", day(20), 2, Decimal("0.0020000"))]
    later = {r.table_name: r.last_read for r in unread_tables(history, day(60)).collect()}
    assert later == {"a.base": day(20), "a.v": day(40), "a.top": day(40), "a.other": day(40)}


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_unread_tables_equal_a_plain_reading(spark, size):
    history = read_table(spark, data_dir(size), "request_history")
    writes, dropped, views, reads = defaultdict(list), {}, defaultdict(list), set()
    for r in completed(history):
        statement = plain_statement(r.query_text)
        names = set(found(READS, statement))
        reads |= {(name, r.start_time) for name in names}
        for name in found(WRITES, statement):
            writes[name].append((r.start_time, r.data_processed_mb))
        for name in found(r"^\s*create view", statement):
            views[name].append((r.start_time, names))
        for name in found(r"^\s*(?:drop table|drop external table|drop view)", statement):
            dropped[name] = max(dropped.get(name, r.start_time), r.start_time)
    todo, seen = [*reads], set()
    while todo:
        name, at = read = todo.pop()
        if read not in seen:
            seen.add(read)
            earlier = [v for v in views[name] if v[0] < at]
            todo += [(n, at) for n in (max(earlier, key=lambda v: v[0])[1] if earlier else ())]
    last = {}
    for name, at in seen:
        last[name] = max(last.get(name, at), at)
    since, expected = dt.datetime(2026, 3, 2), set()
    for name, all_writes in writes.items():
        newest = max(at for at, _ in all_writes)
        if dropped.get(name, newest) <= newest and last.get(name, dt.datetime.min) < since:
            unserved = [mb for at, mb in all_writes if at > last.get(name, dt.datetime.min)]
            cost = sum(max(mb, 10) * Decimal("0.00005") for mb in unserved if mb is not None)
            expected.add((name, last.get(name), len(unserved), cost))
    assert expected == {tuple(r) for r in unread_tables(history, since).collect()}
