"""Saved API listings of any layout: flat records, and the fields that listings deliver."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakeops.operators import inventory
from lakeops.session import ship_by_value
from lakeops.sources import pages as P
from lakeops.sources.json_fields import (Number, Object, as_text, opened, parse_object,
                                         records_of)
from lakeops.sources.sinks import CSV_OPTIONS, write_new_table

ship_by_value(__name__)

BARE_RECORD = "run"
FLAT_SCHEMA = "page_id bigint, position int, listing string, fields map<string,string>"
#: Pages whose records are in memory at the same time.
PAGES_AT_ONCE = 16
#: Types in the order of their bits; a field's values may have several.
TYPES = ("boolean", "integer", "number", "array", "string")


class FieldNameClash(ValueError):
    """Two fields of a record get the same flattened name."""


def flat_fields(record: Object) -> dict[str, str | None]:
    """Dotted field names of a record and their values as text."""
    found: dict[str, str | None] = {}
    for name, value in opened(record):
        if name in found:
            raise FieldNameClash(f"two fields of a record are named {name}")
        found[name] = as_text(value)
    return found


def flatten_listings(raw: DataFrame) -> DataFrame:
    """One row per record of every listing: (page_id, position, listing, fields).

    Per url only the latest usable fetch counts; a url without one is an error. Only the
    chosen pages' ids are shuffled, and their bodies are parsed where they are read.
    """
    parsed = P.parse_pages(raw, None).where(P.is_usable())
    newest = parsed.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("last"))
    inventory.check_fetched(raw, newest)

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("position", pa.int32()),
                           ("listing", pa.string()),
                           ("fields", pa.map_(pa.string(), pa.string()))])
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                rows = [{"page_id": page["page_id"], "position": position,
                         "listing": page["listing"], "fields": list(flat_fields(record).items())}
                        for page in batch.slice(start, PAGES_AT_ONCE).to_pylist()
                        for position, record in enumerate(records_of(
                            parse_object(page["body"]) or Object(), page["listing"] == BARE_RECORD))
                        if isinstance(record, Object)]
                yield pa.RecordBatch.from_pylist(rows, kinds)

    chosen = newest.select(F.col("last.page_id").alias("page_id"))
    return (raw.join(chosen, "page_id", "left_semi").select("page_id", "listing", "body")
            .mapInArrow(flatten, FLAT_SCHEMA))


def save_listing_tables(flat_path: str, folder: str, spark) -> dict[str, list[str]]:
    """Write a table and a CSV export for each listing of the flat records at ``flat_path``.

    Each has a column for every field name that any of its records has, in order of name.
    Names may differ in case only, so a session of its own tells them apart. Returns the
    columns of each listing.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    flat = session.read.parquet(flat_path)
    names = (flat.select("listing", F.explode(F.map_keys("fields")).alias("name")).distinct()
             .groupBy("listing").agg(F.sort_array(F.collect_list("name")).alias("names")))
    columns = {listing: found for listing, found in names.collect()}
    for listing, found in columns.items():
        table = flat.where(F.col("listing") == listing).select(
            *(F.col("fields")[name].alias(name) for name in found))
        write_new_table(table, f"{folder}/tables/{listing}")
        table.write.options(**CSV_OPTIONS).csv(f"{folder}/csv/{listing}")
    return columns


def type_bit(value: object) -> int:
    """The bit of the narrowest type that fits a value; 0 for null."""
    if value is None:
        return 0
    if isinstance(value, bool):
        kind = "boolean"
    elif isinstance(value, Number):
        kind = "number" if set(value) & set(".eE") else "integer"
    else:
        kind = "array" if isinstance(value, list) else "string"
    return 1 << TYPES.index(kind)


def page_fields(body: str | None, is_record: bool) -> list[dict] | None:
    """How often a page's records have and fill each field, and with which types."""
    page = parse_object(body)
    if page is None:
        return None
    found: dict[str, list[int]] = {}
    for record in records_of(page, is_record):
        if isinstance(record, Object):
            values: dict[str, int] = {}
            for name, value in opened(record):
                values[name] = values.get(name, 0) | type_bit(value)
            for name, bits in values.items():
                counts = found.setdefault(name, [0, 0, 0])
                counts[0] += 1
                counts[1] += bits > 0
                counts[2] |= bits
    return [{"field": name, "records": n, "filled": filled, "types": bits}
            for name, (n, filled, bits) in found.items()]


def listing_field_types(directory_raw: DataFrame, inventory_raw: DataFrame) -> DataFrame:
    """Every field of every listing with its common type and how often it is filled.

    Pages are summed up where they are read, so only field counts are shuffled. Types combine
    as sets of bits, in any order: whole and other numbers are numbers, other mixtures text.
    """
    crawled = directory_raw.select(F.lit("users").alias("listing"), "crawl_id", "url",
                                   "fetched_at", "page_id", "status_code", "body")
    others = inventory_raw.select("listing", F.lit(None).cast("bigint").alias("crawl_id"), "url",
                                  "fetched_at", "page_id", "status_code", "body")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pages in batches:
            found = [page_fields(body, listing == BARE_RECORD)
                     for listing, body in zip(pages["listing"], pages["body"])]
            yield pages.drop(columns="body").assign(found=found)

    counted = (crawled.unionByName(others).where("status_code = 200").drop("status_code")
               .mapInPandas(count, "listing string, crawl_id bigint, url string, "
                                   "fetched_at timestamp_ntz, page_id bigint, found array<struct<"
                                   "field:string,records:bigint,filled:bigint,types:int>>")
               .where("found is not null"))
    newest = P.latest_per_key(counted.withColumn("crawled", F.col("listing") == "users"),
                              ["crawled", "crawl_id", "url"], ["fetched_at", "page_id"])
    bits = F.col("types")
    numbers = (1 << TYPES.index("integer")) | (1 << TYPES.index("number"))
    kind = F.when(bits == 0, "null").when(bits == numbers, "number")
    for place, name in enumerate(TYPES):
        kind = kind.when(bits == 1 << place, name)
    return (newest.select("listing", "fetched_at", F.inline("found"))
            .groupBy("listing", "field")
            .agg(F.sum("records").alias("records"), F.sum("filled").alias("filled"),
                 F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
                 F.bit_or("types").alias("types"))
            .select("listing", "field", kind.otherwise("string").alias("type"), "records",
                    "filled", "first_seen", "last_seen"))
