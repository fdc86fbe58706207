"""The first-table reader on hand-written HTML with the usual dirt."""

from __future__ import annotations

from lakeops.sources.html_tables import first_table_cells, table_rows

PAGE = (
    "<html><head><script>var t = '<table><tr><td>no</td></tr></table>';</script>"
    "<style>table{}</style></head><body><!-- <table><tr><td>c</td></tr></table> -->"
    "<table><thead><tr><th>Nome do produto</th><th>GUID</th><th>Planos</th></tr></thead>"
    "<tbody><tr><td><strong>Caf&eacute; &amp; Ch&aacute;</strong></td><td>g1</td><td>a<br>b<br/>c"
    "<tr><td rowspan=\"2\">Dup</td><td>g2</td><td colspan=\"1\">  x \n y </td></tr>"
    "<tr><td>G2</td><td></td></tr>"
    "<tr><td colspan=\"2\">wide</td><td>z</td></tr>"
    "</tbody></table><table><tr><th>Other</th></tr><tr><td>ignored</td></tr></table></body></html>"
)


def test_table_rows_cleanup():
    rows = table_rows(PAGE)
    assert rows == [
        (1, {"Nome do produto": "Café & Chá", "GUID": "g1", "Planos": "a b c"}),
        (2, {"Nome do produto": "Dup", "GUID": "g2", "Planos": "x y"}),
        (3, {"Nome do produto": "Dup", "GUID": "G2", "Planos": None}),
        (4, {"Nome do produto": "wide", "GUID": "wide", "Planos": "z"}),
    ]


def test_page_without_table_gives_no_rows():
    assert table_rows("<html><body><p>moved</p></body></html>") == []
    assert table_rows("") == []


def test_first_table_cells_in_spark(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    pages = spark.createDataFrame([(1, "u", t, PAGE), (2, "v", t, "<p>none</p>")],
                                  "page_id bigint, url string, fetched_at timestamp_ntz, html string")
    out = {(r.page_id, r.row_no): r.cells for r in first_table_cells(pages).collect()}
    assert set(out) == {(1, 1), (1, 2), (1, 3), (1, 4)}
    assert out[(1, 3)]["GUID"] == "G2" and out[(1, 3)]["Planos"] is None


def test_round_trip_of_rendered_tables():
    import html

    from hypothesis import given, settings
    from hypothesis import strategies as st

    word = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc", "Zs", "Zl", "Zp")),
                   min_size=1, max_size=8)
    cell = st.lists(word, min_size=1, max_size=3).map(" ".join)

    @settings(max_examples=60, deadline=None)
    @given(st.lists(cell, min_size=1, max_size=4, unique=True),
           st.lists(st.lists(st.one_of(cell, st.none()), min_size=4, max_size=4),
                    min_size=0, max_size=5))
    def check(header, rows):
        width = len(header)
        body = "".join("<tr>" + "".join(f"<td>{html.escape(c) if c else ''}</td>"
                                        for c in r[:width]) + "</tr>" for r in rows)
        page = ("<table><tr>" + "".join(f"<th>{html.escape(h)}</th>" for h in header)
                + "</tr>" + body + "</table>")
        got = table_rows(page)
        assert got == [(i + 1, {h: r[j] for j, h in enumerate(header)})
                       for i, r in enumerate(rows)]

    check()
