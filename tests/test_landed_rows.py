"""Typed rows of landed files, from files written out by hand."""

from decimal import Decimal

from lakeops.operators.landed_rows import HEADER, landed_lines


def test_rows_and_reasons(spark):
    good = f"﻿{HEADER}\r\n7;1.50;água;2026-01-31T08:00:00Z\r\n\r\n;;;\r\n"
    bad = f"{HEADER}\n1;2\nx;1;a;\n1;1.234;a;\n1;1;a;2026-02-31T08:00:00Z\n"
    files = [("in/a.txt", good), ("in/b", bad), ("in/c.txt", "id;other\n1;2"),
             ("in/_SUCCESS", good), ("in/.x.crc", good), ("in/empty", "")]
    rows = [(path, bytearray(text.encode()), len(text.encode())) for path, text in files]
    rows.append(("in/unfinished", bytearray(good.encode()), 9999))
    found = {(r.path, r.line_no): r for r in landed_lines(
        spark.createDataFrame(rows, "path string, content binary, length bigint")).collect()}
    assert {key: r.reason for key, r in found.items()} == {
        ("in/a.txt", 2): None, ("in/a.txt", 4): None,
        ("in/b", 2): "fields", ("in/b", 3): "id", ("in/b", 4): "valor", ("in/b", 5): "ts",
        ("in/c.txt", 1): "header", ("in/c.txt", 2): "header"}
    first, empty = found["in/a.txt", 2], found["in/a.txt", 4]
    assert (first.id, first.valor, first.descricao) == (7, Decimal("1.50"), "água")
    assert first.ts is not None
    assert (empty.id, empty.valor, empty.descricao, empty.ts) == (None,) * 4
