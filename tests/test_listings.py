"""Listings of any layout: flattened records, exported tables and field types."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from lakeops.operators.inventory import ListingError
from lakeops.operators.listings import flatten_listings, listing_field_types, save_listing_tables
from lakeops.plans import inventory as jobs
from lakeops.sources.tables import read_table
from tests.conftest import data_dir

PAGES = ("page_id bigint, listing string, url string, fetched_at timestamp_ntz, "
         "status_code int, body string")


def made_up_pages(spark, *rows):
    """(page_id, listing, url, minute, status, body) rows."""
    return spark.createDataFrame(
        [(i, listing, url, None, status, body, minute)
         for i, listing, url, minute, status, body in rows], PAGES + ", minute int").withColumn(
        "fetched_at", F.expr("timestamp_ntz'2026-01-01' + make_interval(0,0,0,0,0,minute)")).drop(
        "minute")


def test_fields_of_any_depth_keep_their_text(spark, fresh_dir):
    body = ('{"value": [{"a": {"b": {"c": 1.50, "d": {}}}, "list": [1, {"é": "x, y"}, 2e3],'
            ' "no": null, "yes": true, "text": "{\\"k\\": 1}"},'
            ' {"tags": {"env": "p", "Env": "q"}, "a": "drifted"}, 7]}')
    raw = made_up_pages(
        spark, (1, "things", "u1", 0, 500, '{"error": 1}'), (2, "things", "u1", 1, 200, body),
        (3, "things", "u1", 1, 200, '{"value": []} cut'), (4, "run", "u2", 0, 200, '{"id": 9}'),
        (5, "things", "u3", 0, 200, '{"value": []}'))
    flat = flatten_listings(raw)
    found = {(r.page_id, r.position, r.listing): r.fields for r in flat.collect()}
    assert found == {
        (2, 0, "things"): {"a.b.c": "1.50", "list": '[1,{"é":"x, y"},2e3]', "no": None,
                           "yes": "true", "text": '{"k": 1}'},
        (2, 1, "things"): {"tags.env": "p", "tags.Env": "q", "a": "drifted"},
        (4, 0, "run"): {"id": "9"}}

    flat.write.parquet(f"{fresh_dir}/records")
    columns = save_listing_tables(f"{fresh_dir}/records", fresh_dir, spark)
    assert columns == {"run": ["id"], "things": ["a", "a.b.c", "list", "no", "tags.Env",
                                                 "tags.env", "text", "yes"]}
    csv = spark.read.text(f"{fresh_dir}/csv/things").collect()
    assert csv[0].value == "a,a.b.c,list,no,tags.Env,tags.env,text,yes"
    assert spark.read.parquet(f"{fresh_dir}/tables/run").collect() == [("9",)]


@pytest.mark.parametrize("record", ['{"a.b": 1, "a": {"b": 2}}', '{"a": 1, "a": 2}'])
def test_fields_of_one_name_are_an_error(spark, record):
    raw = made_up_pages(spark, (1, "things", "u", 0, 200, f'{{"value": [{record}]}}'))
    with pytest.raises(Exception, match="two fields of a record are named a"):
        flatten_listings(raw).collect()


def test_error_body_without_refetch_is_an_error(spark):
    with pytest.raises(ListingError, match="no successful fetch of u"):
        flatten_listings(made_up_pages(spark, (1, "things", "u", 0, 429, "{}")))


def plain_flat(record, prefix=""):
    out = {}
    for name, value in record.items():
        if isinstance(value, dict):
            out |= plain_flat(value, f"{prefix}{name}.")
        elif isinstance(value, (list, bool)):
            out[prefix + name] = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        else:
            out[prefix + name] = value if value is None else str(value)
    return out


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_saved_listings_equal_a_plain_reading(spark, size):
    best = {}
    for r in read_table(spark, data_dir(size), "inventory_pages").collect():
        try:
            page = json.loads(r.body) if r.status_code == 200 else None
        except ValueError:
            page = None
        if isinstance(page, dict):
            best[r.url] = max(best.get(r.url, (r.fetched_at, -1)), (r.fetched_at, r.page_id, r.listing, page))
    expected = {(page_id, i): (listing, plain_flat(record))
                for _, page_id, listing, page in best.values()
                for i, record in enumerate([page] if listing == "run" else page["value"])}
    found = jobs.flatten_listings(spark, data_dir(size)).collect()
    assert len(found) == len(expected)
    assert {(r.page_id, r.position): (r.listing, r.fields) for r in found} == expected


def test_field_types_follow_all_values(spark):
    def page(i, url, minute, *records):
        return i, "things", url, minute, 200, json.dumps({"value": records})

    raw = made_up_pages(
        spark, page(1, "u1", 0, {"old": 1}),
        page(2, "u1", 5, {"n": 1, "m": 1, "b": True, "x": None, "l": [], "o": {}}, {"n": 2.5}),
        page(3, "u2", 9, {"n": None, "m": "one", "b": False, "deep": {"er": -3}}, 5))
    directory = raw.limit(0).withColumn("crawl_id", F.lit(1).cast("bigint"))
    rows = listing_field_types(directory, raw).collect()
    assert {(r.field, r.type, r.records, r.filled) for r in rows} == {
        ("n", "number", 3, 2), ("m", "string", 2, 2), ("b", "boolean", 2, 2), ("x", "null", 1, 0),
        ("l", "array", 1, 1), ("deep.er", "integer", 1, 1)}
    seen = {r.field: (r.first_seen.minute, r.last_seen.minute) for r in rows}
    assert seen["n"] == (5, 9) and seen["l"] == (5, 5)


def test_copies_of_a_page_count_once(spark):
    folder = data_dir("odd")
    directory = read_table(spark, folder, "directory_pages")
    listings = read_table(spark, folder, "inventory_pages")
    once = listing_field_types(directory, listings)
    twice = listing_field_types(directory.union(directory), listings)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where("listing = 'users' and field = 'id' and type = 'string'").count() == 1
