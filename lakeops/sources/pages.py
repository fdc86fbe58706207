"""Saved API response pages: parsing, choosing the usable fetch of each page, records.

A saved page is a row with at least ``url``, ``fetched_at``, ``status_code`` and ``body``
(the JSON text the API returned). A listing page is a JSON object with a ``value`` array
of records and, except on its last page, a link (or continuation token) to the next page.

Records are kept as ``map<string,string>``: a key that is absent stays absent (not just
null), strings are unescaped, and nested objects or arrays are kept as compact JSON text
in source key order. Typed fields are read from that map with ``from_json`` where needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_TYPE = "map<string,string>"
_CORRUPT = "_corrupt_body"


def parse_pages(pages: DataFrame, link_field: str | None = "@odata.nextLink",
                body_col: str = "body", link_fields: list[str] | None = None,
                object_when: Column | None = None) -> DataFrame:
    """Add the parsed body to each saved page, parsing each body once.

    New columns: ``parses`` (the body is a JSON object), ``records`` (its ``value``
    array, elements as maps; null without one), ``has_value``, ``next_link`` (the first
    present of the link fields) and ``object`` (the whole body as a map, only for rows
    where ``object_when`` holds, such as pages holding one bare record).

    A body with text after its object is bad JSON. A body whose fields have unexpected types
    is flagged by the single typed parse; only those rows are parsed again, to tell a valid
    object from bad JSON. Elements of ``value`` that are no objects are null records.
    """
    links = list(link_fields) if link_fields is not None else ([link_field] if link_field else [])
    fields = [f"`value` array<{RECORD_TYPE}>"] + [f"`{name}` string" for name in links]
    fields.append(f"`{_CORRUPT}` string")
    body = F.col(body_col)
    typed = F.from_json(body, ", ".join(fields),
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    withp = pages.withColumn("_p", typed)
    p = F.col("_p")
    clean = p[_CORRUPT].isNull()
    # the mark after the body is the array's second element only if the body is one value
    alone = F.get_json_object(F.concat(F.lit("["), body, F.lit(",7]")), "$[1]") == "7"
    parses = (p.isNotNull() & (clean | F.from_json(body, RECORD_TYPE).isNotNull())
              & F.coalesce(alone, F.lit(False)))
    elements = F.from_json(body, "`value` array<string>")["value"]
    records = F.when(parses & clean, p["value"]).when(
        parses, F.transform(elements, lambda e: F.from_json(e, RECORD_TYPE)))
    link = F.coalesce(*[p[name] for name in links]) if links else F.lit(None).cast("string")
    obj = (F.when(object_when, F.from_json(body, RECORD_TYPE)) if object_when is not None
           else F.lit(None).cast(RECORD_TYPE))
    return withp.select(*pages.columns, parses.alias("parses"), records.alias("records"),
                        records.isNotNull().alias("has_value"),
                        F.when(parses, link).alias("next_link"), obj.alias("object"))


def is_usable(status_col: str = "status_code") -> Column:
    """A fetch that succeeded: HTTP 200 and a body that parses as a JSON object."""
    return (F.col(status_col) == 200) & F.col("parses")


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order_cols`` (a partial aggregation).

    Rows tied in every ordering column must be identical (exact repeats).
    """
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), order)
                                   .alias("_r"))
    return picked.select(*keys, *[F.col("_r")[c].alias(c) for c in others])


def only_fields(rec: Column, fields: Sequence[str]) -> Column:
    """A record without its other fields."""
    return F.map_filter(rec, lambda name, _: name.isin(*fields))


def usable_pages(parsed: DataFrame, keys: list[str],
                 fields: Sequence[str] | None = None) -> DataFrame:
    """Per ``keys`` (for example crawl and url) the latest-fetched usable fetch, without its
    body.

    ``fields`` names the record fields that a report reads; the others are dropped before
    the pages are shuffled.
    """
    rows = parsed.where(is_usable()).drop("body")
    if fields is not None:
        rows = rows.withColumns({
            "records": F.transform("records", lambda rec: only_fields(rec, fields)),
            "object": only_fields(F.col("object"), fields)})
    return latest_per_key(rows, keys, ["fetched_at"])


def page_records(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record of each page's ``value`` array, with its 0-based ``pos``."""
    return pages.select(*keep, F.posexplode("records").alias("pos", "rec"))


def field(name: str, rec: str = "rec") -> Column:
    """A record field as text (nested values as JSON text); null when absent or null."""
    return F.col(rec)[name]
