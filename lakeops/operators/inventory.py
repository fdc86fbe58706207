"""Workspace inventories from saved management-API listing pages.

Listings: ``resources`` (per subscription and resource group), ``pipelines``,
``triggers`` and ``runs`` (per workspace, paged), and ``run`` (one bare run object per
page). Per url only the latest usable fetch counts (HTTP 200, body parses as a JSON
object). Records are maps of raw field text; nested objects are read with ``from_json``
and declared types.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeops.functions.timefn import instant_from_text
from lakeops.operators.chains import BrokenChainError
from lakeops.session import materialize
from lakeops.sources import pages as P

PAGE_COLUMNS = ["page_id", "listing", "subscription_id", "resource_group", "workspace",
                "url", "fetched_at"]

PROPERTIES_PIPELINE = (
    "struct<folder:struct<name:string>,description:string,lastPublishTime:string,"
    "activities:array<struct<name:string,type:string,"
    "typeProperties:struct<pipeline:struct<referenceName:string>>>>>")
PROPERTIES_TRIGGER = (
    "struct<type:string,runtimeState:string,"
    "pipelines:array<struct<pipelineReference:struct<referenceName:string>>>,"
    "typeProperties:struct<recurrence:struct<frequency:string,interval:bigint,"
    "startTime:string,timeZone:string>>>")
SKU_TYPE = "struct<name:string,tier:string>"
INVOKED_BY_TYPE = "struct<id:string,name:string,invokedByType:string>"

# minutes per fixed-length schedule unit; months are calendar months
UNIT_MINUTES = {"Minute": 1, "Hour": 60, "Day": 1440, "Week": 10080}


class ListingError(ValueError):
    """A listing page has no successful fetch, or its next page was not saved."""


def parsed(raw: DataFrame) -> DataFrame:
    """Parse every saved page once: records, the next link of paged listings, and the
    whole object of bare run pages."""
    return P.parse_pages(raw, link_fields=["nextLink", "continuationToken"],
                         object_when=F.col("listing") == "run")


def usable(raw: DataFrame, listings: list[str],
           fields: Sequence[str] | None = None) -> DataFrame:
    """Latest usable fetch per url of the given listings, with all record fields or some."""
    p = parsed(raw.where(F.col("listing").isin(*listings)))
    return P.usable_pages(p, ["url"], fields)


def check_fetched(rows: DataFrame, good: DataFrame) -> None:
    """Fail when a url of ``rows`` is none of ``good``, the usable pages: an error body was
    never refetched."""
    lost = rows.select("url").distinct().join(good.select("url"), "url", "left_anti")
    bad = lost.limit(1).collect()
    if bad:
        raise ListingError(f"no successful fetch of {bad[0]['url']}")


def check_complete(raw: DataFrame, listings: list[str]) -> None:
    """Fail when a url of the listings has no usable fetch (an error body that was never
    refetched) or when a page's next page was not saved."""
    rows = raw.where(F.col("listing").isin(*listings))
    good = usable(raw, listings, ())
    check_fetched(rows, good)
    first = F.regexp_replace("url", r"&continuationToken=[^&]*", "")
    nxt = (good.where(F.col("next_link").isNotNull())
           .select(F.when(F.col("listing") == "runs",
                          F.concat(first, F.lit("&continuationToken="), F.col("next_link")))
                   .otherwise(F.col("next_link")).alias("url")))
    gone = nxt.join(good.select("url"), "url", "left_anti").limit(1).collect()
    if gone:
        raise BrokenChainError(f"linked page was not saved: {gone[0]['url']}")


def records(pages: DataFrame) -> DataFrame:
    """Records of usable pages: value-array elements, or the bare object of a 'run' page."""
    found = (F.when(F.col("has_value"), F.col("records"))
             .when(F.col("listing") == "run", F.array(F.col("object"))))
    return pages.select(*PAGE_COLUMNS, F.posexplode(found).alias("pos", "rec"))


def _f(name: str) -> Column:
    return P.field(name)


def _instant(text: Column) -> Column:
    return instant_from_text(text)


# ------------------------------------------------------------------------------------
# Flat inventories
# ------------------------------------------------------------------------------------

def resource_inventory(raw: DataFrame, subscription: str | None = None,
                       group: str | None = None) -> DataFrame:
    """Every resource of every listed subscription and resource group (repeats kept)."""
    pages = usable(raw, ["resources"],
                   ("id", "name", "type", "location", "kind", "sku", "tags"))
    if subscription is not None:
        pages = pages.where(F.col("subscription_id") == F.lit(subscription))
    if group is not None:
        pages = pages.where(F.col("resource_group") == F.lit(group))
    sku = F.from_json(_f("sku"), SKU_TYPE)
    return records(pages).select(
        "subscription_id", "resource_group",
        _f("id").alias("id"), _f("name").alias("name"), _f("type").alias("type"),
        _f("location").alias("location"), _f("kind").alias("kind"),
        sku["name"].alias("sku_name"), sku["tier"].alias("sku_tier"),
        F.from_json(_f("tags"), "map<string,string>").alias("tags"))


def workflow_inventory(raw: DataFrame, workspace: str | None = None) -> DataFrame:
    """Pipeline definitions with folder, activity count and the pipelines they call."""
    pages = usable(raw, ["pipelines"], ("id", "name", "etag", "properties"))
    if workspace is not None:
        pages = pages.where(F.col("workspace") == F.lit(workspace))
    props = F.from_json(_f("properties"), PROPERTIES_PIPELINE)
    acts = props["activities"]
    called = F.transform(F.filter(acts, lambda a: a["type"] == "ExecutePipeline"),
                         lambda a: a["typeProperties"]["pipeline"]["referenceName"])
    return records(pages).select(
        "workspace", _f("id").alias("id"), _f("name").alias("name"), _f("etag").alias("etag"),
        props["folder"]["name"].alias("properties_folder_name"),
        props["description"].alias("properties_description"),
        F.coalesce(F.size(acts), F.lit(0)).cast("int").alias("activity_count"),
        F.coalesce(called, F.array().cast("array<string>")).alias("called"),
        props["lastPublishTime"].alias("properties_lastPublishTime"))


def trigger_inventory(raw: DataFrame, workspace: str | None = None) -> DataFrame:
    """Triggers with state, schedule and target pipelines."""
    pages = usable(raw, ["triggers"], ("id", "name", "properties"))
    if workspace is not None:
        pages = pages.where(F.col("workspace") == F.lit(workspace))
    props = F.from_json(_f("properties"), PROPERTIES_TRIGGER)
    rec = props["typeProperties"]["recurrence"]
    targets = F.transform(props["pipelines"], lambda p: p["pipelineReference"]["referenceName"])
    return records(pages).select(
        "workspace", _f("id").alias("id"), _f("name").alias("name"),
        props["type"].alias("properties_type"),
        props["runtimeState"].alias("properties_runtimeState"),
        rec["frequency"].alias("frequency"), rec["interval"].alias("interval"),
        rec["startTime"].alias("startTime"), rec["timeZone"].alias("timeZone"),
        F.coalesce(targets, F.array().cast("array<string>")).alias("pipelines"))


# ------------------------------------------------------------------------------------
# Runs
# ------------------------------------------------------------------------------------

RUN_FIELDS = ("runId", "pipelineName", "status", "message", "runStart", "runEnd",
              "durationInMs", "invokedBy", "lastUpdated")


def run_records(raw: DataFrame, fields: Sequence[str] = RUN_FIELDS) -> DataFrame:
    """Every run record seen, typed, with the fetch time of its page. Fields that aren't asked
    for are null."""
    inv = F.from_json(_f("invokedBy"), INVOKED_BY_TYPE)
    return records(usable(raw, ["runs", "run"], fields)).select(
        "workspace", "listing", "fetched_at", "page_id", "pos",
        _f("runId").alias("runId"), _f("pipelineName").alias("pipelineName"),
        _f("status").alias("status"), _f("message").alias("message"),
        _instant(_f("runStart")).alias("runStart"), _instant(_f("runEnd")).alias("runEnd"),
        _f("durationInMs").try_cast("bigint").alias("durationInMs"),
        inv["name"].alias("invokedBy_name"),
        inv["invokedByType"].alias("invokedBy_invokedByType"),
        _instant(_f("lastUpdated")).alias("lastUpdated"))


RUN_COLUMNS = ["workspace", "runId", "pipelineName", "status", "runStart", "runEnd",
               "durationInMs", "invokedBy_name", "invokedBy_invokedByType", "lastUpdated",
               "message"]


def latest_runs(runs: DataFrame) -> DataFrame:
    """Per runId the record with the greatest lastUpdated, ties to the later fetch."""
    return P.latest_per_key(runs.where(F.col("runId").isNotNull()), ["runId"],
                            ["lastUpdated", "fetched_at", "page_id", "pos"])


def run_status_lookup(raw: DataFrame, run_ids: DataFrame | None = None) -> DataFrame:
    """Latest record of the asked runs; by default the runIds of the bare run pages."""
    runs = materialize(run_records(raw))
    if run_ids is None:
        # every run page's own run is asked for
        asked = (runs.where(F.col("listing") == "run").select("runId")
                 .where(F.col("runId").isNotNull()).distinct())
    else:
        asked = run_ids.select("runId").distinct()
    return latest_runs(runs.join(asked, "runId", "left_semi")).select(*RUN_COLUMNS)


def runs_latest(raw: DataFrame) -> DataFrame:
    """One row per run in its most recently updated state."""
    return latest_runs(run_records(raw)).select(
        "workspace", "runId", "pipelineName", "status", "runStart", "runEnd", "durationInMs",
        "invokedBy_invokedByType", "lastUpdated")


def workflow_run_stats(raw: DataFrame) -> DataFrame:
    """Run counts, outcomes and durations per workspace and pipeline."""
    latest = latest_runs(run_records(raw, (
        "runId", "pipelineName", "status", "durationInMs", "lastUpdated")))
    st = F.col("status")
    return latest.groupBy("workspace", "pipelineName").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(st == "Succeeded", 1)).alias("succeeded"),
        F.count(F.when(st == "Failed", 1)).alias("failed"),
        F.count(F.when(st == "Cancelled", 1)).alias("cancelled"),
        F.count(F.when(st == "InProgress", 1)).alias("in_progress"),
        F.avg("durationInMs").alias("avg_duration_ms"),
        F.max("durationInMs").alias("max_duration_ms"))


def run_duration_percentiles_approx(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile duration of successful runs per workspace."""
    ok = latest_runs(run_records(
        raw, ("runId", "status", "durationInMs", "lastUpdated"))).where(
        (F.col("status") == "Succeeded") & F.col("durationInMs").isNotNull())
    pct = F.percentile_approx("durationInMs", [0.5, 0.95], accuracy)
    return (ok.groupBy("workspace")
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
            .select("workspace", "n", F.col("_p")[0].cast("bigint").alias("p50"),
                    F.col("_p")[1].cast("bigint").alias("p95")))


GUID_PATTERN = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def message_signature(message: Column, width: int = 60) -> Column:
    """Error message with ids and numbers masked: lower-case, GUIDs to <id>, digit runs
    to #, white space collapsed, trimmed, first ``width`` characters."""
    m = F.lower(F.coalesce(message, F.lit("")))
    m = F.regexp_replace(m, GUID_PATTERN, "<id>")
    m = F.regexp_replace(m, r"[0-9]+", "#")
    m = F.trim(F.regexp_replace(m, r"(?U)\s+", " "))
    return F.substring(m, 1, width)


def failure_message_groups(raw: DataFrame) -> DataFrame:
    """Failed runs grouped by masked error message."""
    failed = latest_runs(run_records(
        raw, ("runId", "pipelineName", "status", "message", "lastUpdated"))).where(
        F.col("status") == "Failed")
    return (failed.groupBy(message_signature(F.col("message")).alias("signature"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_distinct("workspace", "pipelineName").alias("pipelines"),
                 F.min("runId").alias("example_run_id")))


def workflow_outages(raw: DataFrame) -> DataFrame:
    """Unbroken series of failed runs of a pipeline, each with the success that ended it.

    All runs of an outage have the same number of successes after them. That count runs within
    a day, on top of the count of all later days, so a busy pipeline is spread over its days.
    """
    runs = latest_runs(run_records(raw, (
        "runId", "pipelineName", "status", "message", "runStart", "lastUpdated"))).where(
        F.col("runStart").isNotNull() & F.col("status").isin("Succeeded", "Failed"))
    keys = ["workspace", "pipelineName"]
    runs = materialize(runs.select(
        *keys, "runId", "runStart", "message", (F.col("status") == "Succeeded").alias("ok"),
        F.floor(F.unix_micros("runStart") / 86_400_000_000).alias("day")))
    later_days = (Window.partitionBy(*keys).orderBy(F.desc("day"))
                  .rowsBetween(Window.unboundedPreceding, -1))
    days = (runs.groupBy(*keys, "day").agg(F.count_if("ok").alias("n"))
            .select(*(F.col(k).alias(f"_{k}") for k in (*keys, "day")),
                    F.coalesce(F.sum("n").over(later_days), F.lit(0)).alias("later")))
    same_day = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in (*keys, "day")]
    rest_of_day = (Window.partitionBy(*keys, "day").orderBy(F.desc("runStart"), F.desc("runId"))
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.min(F.when(~F.col("ok"), F.struct("runStart", "runId", "message")))
    return (runs.join(days, same_day)
            .withColumn("successes", F.col("later") + F.count_if("ok").over(rest_of_day))
            .groupBy(*keys, "successes")
            .agg(first.alias("first"), F.count_if(~F.col("ok")).alias("failed_runs"),
                 F.max(F.when(F.col("ok"), F.col("runStart"))).alias("recovered_at"))
            .where("failed_runs > 0")
            .select(*keys, F.col("first.runId").alias("first_run_id"),
                    F.col("first.runStart").alias("started_at"), "failed_runs", "recovered_at",
                    F.col("first.message").alias("message")))


# ------------------------------------------------------------------------------------
# Pipelines, triggers and schedules
# ------------------------------------------------------------------------------------

def pipeline_edges(raw: DataFrame) -> DataFrame:
    """``(workspace, pipeline, callee)`` for every Execute Pipeline activity."""
    inv = workflow_inventory(raw)
    return (inv.select("workspace", F.col("name").alias("pipeline"),
                       F.explode("called").alias("callee"))
            .where(F.col("callee").isNotNull() & F.col("pipeline").isNotNull())
            .distinct())


def workflow_call_closure(raw: DataFrame) -> DataFrame:
    """Every pipeline reachable through Execute Pipeline activities, with the least depth.

    Breadth-first search as repeated joins: each round extends the newest pairs by one
    edge and keeps the pairs not seen before, so the number of rounds is the longest
    shortest call path.
    """
    inv = materialize(workflow_inventory(raw).select("workspace", "name", "called"))
    edges = materialize(inv.select("workspace", F.col("name").alias("pipeline"),
                                   F.explode("called").alias("callee"))
                        .where(F.col("callee").isNotNull() & F.col("pipeline").isNotNull())
                        .distinct())
    defined = inv.select("workspace", F.col("name").alias("callee")).distinct()
    reached = edges.select("workspace", "pipeline", "callee", F.lit(1).alias("depth"))
    frontier = reached
    depth = 1
    while True:
        step = (frontier.select("workspace", "pipeline", F.col("callee").alias("via"))
                .join(edges.select("workspace", F.col("pipeline").alias("via"), "callee"),
                      ["workspace", "via"])
                .select("workspace", "pipeline", "callee").distinct())
        new = step.join(reached.select("workspace", "pipeline", "callee"),
                        ["workspace", "pipeline", "callee"], "left_anti")
        depth += 1
        new = new.withColumn("depth", F.lit(depth)).checkpoint()
        if new.limit(1).count() == 0:
            break
        reached = reached.unionByName(new)
        frontier = new
    flagged = defined.withColumn("callee_exists", F.lit(True))
    return (reached.join(flagged, ["workspace", "callee"], "left")
            .select("workspace", "pipeline", "callee", F.col("depth").cast("int"),
                    F.coalesce("callee_exists", F.lit(False)).alias("callee_exists")))


def latest_triggers(raw: DataFrame) -> DataFrame:
    """One definition per (workspace, trigger name): the later-fetched one."""
    props = F.from_json(_f("properties"), PROPERTIES_TRIGGER)
    recs = records(usable(raw, ["triggers"], ("name", "properties"))).select(
        "workspace", "fetched_at", "page_id", "pos", _f("name").alias("trigger"),
        props.alias("props"))
    return P.latest_per_key(recs.where(F.col("trigger").isNotNull()),
                            ["workspace", "trigger"], ["fetched_at", "page_id", "pos"])


def _utc_micros(ts: dt.datetime) -> int:
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def started_schedules(raw: DataFrame) -> DataFrame:
    """Started triggers with a usable recurrence: unit, interval and start (micros)."""
    t = latest_triggers(raw)
    rec = F.col("props.typeProperties.recurrence")
    return (t.where((F.col("props.runtimeState") == "Started")
                    & rec["frequency"].isNotNull() & (rec["interval"] > 0)
                    & rec["startTime"].isNotNull())
            .select("workspace", "trigger",
                    rec["frequency"].alias("frequency"), rec["interval"].alias("interval"),
                    F.unix_micros(_instant(rec["startTime"])).alias("start_us"),
                    F.coalesce(F.transform(F.col("props.pipelines"),
                                           lambda p: p["pipelineReference"]["referenceName"]),
                               F.array().cast("array<string>")).alias("pipelines"))
            .where(F.col("start_us").isNotNull()))


def _period_us() -> Column:
    unit = F.col("frequency")
    minutes = F.lit(None).cast("bigint")
    for name, m in UNIT_MINUTES.items():
        minutes = F.when(unit == name, F.lit(m)).otherwise(minutes)
    return minutes * F.col("interval") * F.lit(60_000_000)


def _monthly_firings(monthly: DataFrame, s_us: int, e_us: int) -> DataFrame:
    """Each firing of monthly schedules in [s_us, e_us), at ``at`` (UTC microseconds)."""
    day_us = 86_400_000_000
    start_day = F.floor(F.col("start_us") / day_us)
    start_date = F.date_from_unix_date(start_day.cast("int"))
    n_months = F.ceil(F.months_between(F.date_from_unix_date(F.lit(e_us // day_us).cast("int")),
                                       start_date)).cast("int") + 1
    ks = monthly.select("*", F.explode(F.sequence(F.lit(0), F.greatest(n_months, F.lit(0)),
                                                  F.col("interval").cast("int"))).alias("k"))
    fire_day = F.unix_date(F.add_months(start_date, F.col("k"))).cast("bigint")
    at = fire_day * day_us + F.col("start_us") - start_day * day_us
    return ks.withColumn("at", at).where((F.col("at") >= s_us) & (F.col("at") < e_us))


def trigger_schedule_expansion(raw: DataFrame,
                               start: dt.datetime = dt.datetime(2026, 1, 1),
                               end: dt.datetime = dt.datetime(2026, 4, 1)) -> DataFrame:
    """Expected firings per UTC day of every started schedule trigger in [start, end).

    Fixed-length units are counted per day arithmetically (no row per firing); calendar
    months produce one row per firing, a handful per trigger.
    """
    s_us, e_us = _utc_micros(start), _utc_micros(end)
    day_us = 86_400_000_000
    sched = materialize(started_schedules(raw).withColumn("period", _period_us()))

    fixed = sched.where(F.col("period").isNotNull())
    first_day = F.floor(F.greatest(F.col("start_us"), F.lit(s_us)) / day_us).cast("bigint")
    days = fixed.select("*", F.explode(F.sequence(first_day, F.lit((e_us - 1) // day_us)))
                        .alias("d"))
    days = (days
            .withColumn("_lo", F.greatest(F.col("d") * day_us, F.lit(s_us), F.col("start_us"))
                        - F.col("start_us"))
            .withColumn("_hi", F.least((F.col("d") + 1) * day_us, F.lit(e_us)) - F.col("start_us")))
    # firings k >= 0 with lo <= k * period < hi, in exact integer arithmetic
    k_lo = F.expr("(_lo + period - 1) div period")
    k_hi = F.expr("(_hi + period - 1) div period") - 1
    counted = days.where(F.col("_hi") > 0).select(
        "workspace", "trigger", "pipelines", F.col("d"),
        (k_hi - k_lo + 1).cast("bigint").alias("firings"))

    monthly = sched.where(F.col("frequency") == "Month")
    month_rows = _monthly_firings(monthly, s_us, e_us).select(
        "workspace", "trigger", "pipelines", F.floor(F.col("at") / day_us).cast("bigint").alias("d"),
        F.lit(1).cast("bigint").alias("firings"))
    monthly_days = month_rows.groupBy("workspace", "trigger", "pipelines", "d").agg(
        F.sum("firings").alias("firings"))
    return (counted.unionByName(monthly_days)
            .where(F.col("firings") > 0)
            .select("workspace", "trigger", F.date_from_unix_date(F.col("d").cast("int"))
                    .alias("day"), "firings", "pipelines"))


def missed_scheduled_runs(raw: DataFrame, start: dt.datetime = dt.datetime(2026, 1, 1),
                          end: dt.datetime = dt.datetime(2026, 4, 1),
                          tolerance_minutes: int = 15) -> DataFrame:
    """Scheduled firings with no run of a target pipeline that the trigger started within
    ``tolerance_minutes`` of the firing.

    Each run started by a fixed-period trigger is assigned to the latest firing at or before
    its start (an equi-join key ``k``); monthly firings meet the runs of their day. So
    matching needs no range join.
    """
    s_us, e_us = _utc_micros(start), _utc_micros(end)
    tol = tolerance_minutes * 60_000_000
    every = materialize(started_schedules(raw).withColumn("period", _period_us())
                        .select("workspace", "trigger", "start_us", "period", "frequency",
                                "interval", F.explode("pipelines").alias("pipeline")))
    sched = (every.where(F.col("period").isNotNull())
             .withColumn("_s", F.greatest(F.lit(s_us) - F.col("start_us"), F.lit(0)))
             .withColumn("_e", F.lit(e_us) - F.col("start_us")))
    k0 = F.expr("(_s + period - 1) div period")
    k1 = F.expr("(_e + period - 1) div period") - 1
    firings = (sched.where(F.col("_e") > 0)
               .select("workspace", "trigger", "pipeline", "start_us", "period",
                       F.explode(F.sequence(k0, k1)).alias("k")))
    runs = (latest_runs(run_records(
        raw, ("runId", "pipelineName", "runStart", "invokedBy", "lastUpdated")))
            .where(F.col("invokedBy_invokedByType") == "ScheduleTrigger")
            .select("workspace", F.col("invokedBy_name").alias("trigger"),
                    F.col("pipelineName").alias("pipeline"),
                    F.unix_micros("runStart").alias("run_us")))
    served = (runs.join(sched.select("workspace", "trigger", "pipeline", "start_us", "period"),
                        ["workspace", "trigger", "pipeline"])
              .where(F.col("run_us") >= F.col("start_us"))
              .withColumn("k", F.expr("(run_us - start_us) div period"))
              .where(F.col("run_us") - F.col("start_us") - F.col("k") * F.col("period") <= tol)
              .select("workspace", "trigger", "pipeline", "k").distinct())
    missed = firings.join(served, ["workspace", "trigger", "pipeline", "k"], "left_anti").select(
        "workspace", "trigger", "pipeline",
        (F.col("start_us") + F.col("k") * F.col("period")).alias("at"))

    target, day_us = ["workspace", "trigger", "pipeline"], 86_400_000_000
    monthly = _monthly_firings(every.where(F.col("frequency") == "Month"), s_us, e_us).select(
        *target, "at")
    days = F.array_distinct(F.array(F.floor(F.col("at") / day_us),
                                    F.floor((F.col("at") + tol) / day_us)))
    met = (monthly.withColumn("day", F.explode(days))
           .join(runs.withColumn("day", F.floor(F.col("run_us") / day_us)), [*target, "day"])
           .where((F.col("run_us") - F.col("at")).between(0, tol))
           .select(*target, "at").distinct())
    return (missed.unionByName(monthly.join(met, [*target, "at"], "left_anti"))
            .select(*target, F.timestamp_micros("at").alias("scheduled_at")))


# ------------------------------------------------------------------------------------
# Resources and workspace summaries
# ------------------------------------------------------------------------------------

def latest_resources(raw: DataFrame) -> DataFrame:
    """One record per resource id: the later-fetched one."""
    recs = records(usable(raw, ["resources"], ("id", "type", "tags"))).select(
        "subscription_id", "resource_group", "fetched_at", "page_id", "pos",
        _f("id").alias("id"), _f("type").alias("type"),
        F.map_contains_key("rec", "tags").alias("has_tags_key"),
        F.from_json(_f("tags"), "map<string,string>").alias("tags"))
    return P.latest_per_key(recs.where(F.col("id").isNotNull()), ["id"],
                            ["fetched_at", "page_id", "pos"])


def tag_value(tags: Column, key_lower: str) -> Column:
    """Value of the tag whose key lower-cases to ``key_lower``; the smallest such key wins."""
    hits = F.map_filter(tags, lambda k, v: F.lower(k) == F.lit(key_lower))
    first_key = F.array_min(F.map_keys(hits))
    return F.when(first_key.isNotNull(), F.element_at(tags, first_key))


def resources_by_cost_center(raw: DataFrame) -> DataFrame:
    """Distinct resources per cost center, environment and type."""
    r = latest_resources(raw)
    return (r.groupBy(tag_value(F.col("tags"), "costcenter").alias("cost_center"),
                      F.lower(tag_value(F.col("tags"), "env")).alias("env"), "type")
            .agg(F.count(F.lit(1)).alias("resources")))


def untagged_resources(raw: DataFrame) -> DataFrame:
    """Resources with no tags, or with no cost-center tag."""
    r = latest_resources(raw)
    no_tags = F.col("tags").isNull() | (F.size("tags") == 0)
    reason = (F.when(no_tags, "no_tags")
              .when(~F.exists(F.map_keys("tags"), lambda k: F.lower(k) == "costcenter"),
                    "no_cost_center"))
    return (r.select("id", "subscription_id", "resource_group", "type", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def stale_workflows(raw: DataFrame, as_of: dt.datetime = dt.datetime(2026, 4, 1),
                    days: int = 30) -> DataFrame:
    """Pipelines with no run started in the ``days`` before ``as_of``."""
    defs = (records(usable(raw, ["pipelines"], ("name",)))
            .select("workspace", _f("name").alias("pipeline"))
            .where(F.col("pipeline").isNotNull()).distinct())
    last = (run_records(raw, ("pipelineName", "runStart")).groupBy("workspace", F.col("pipelineName").alias("pipeline"))
            .agg(F.max("runStart").alias("last_run_start")))
    cutoff = _utc_micros(as_of) - days * 86_400_000_000
    return (defs.join(last, ["workspace", "pipeline"], "left")
            .where(F.col("last_run_start").isNull()
                   | (F.unix_micros("last_run_start") < F.lit(cutoff)))
            .select("workspace", "pipeline", "last_run_start"))


def workspace_activity_summary(raw: DataFrame) -> DataFrame:
    """Per workspace: pipelines, started triggers, runs and failure rate.

    The pages are parsed once; the counts are one conditional aggregation and the
    failed runs come from the same parsed records.
    """
    good = P.usable_pages(parsed(raw), ["url"],
                          ("name", "properties", "runId", "status", "lastUpdated"))
    state = F.from_json(_f("properties"), "struct<runtimeState:string>")["runtimeState"]
    recs = materialize(records(good).select(
        "workspace", "listing", "fetched_at", "page_id", "pos",
        _f("name").alias("name"), state.alias("state"), _f("runId").alias("runId"),
        _f("status").alias("status"), _instant(_f("lastUpdated")).alias("lastUpdated")))
    spaces = good.where(F.col("workspace").isNotNull()).select("workspace").distinct()
    listing = F.col("listing")
    counts = recs.groupBy("workspace").agg(
        F.count_distinct(F.when(listing == "pipelines", F.col("name"))).alias("pipelines"),
        F.count_distinct(F.when((listing == "triggers") & (F.col("state") == "Started"),
                                F.col("name"))).alias("started_triggers"),
        F.count_distinct(F.when(listing.isin("runs", "run"), F.col("runId"))).alias("runs"))
    latest = latest_runs(recs.where(listing.isin("runs", "run"))
                         .select("workspace", "fetched_at", "page_id", "pos", "runId",
                                 "status", "lastUpdated"))
    failed = (latest.where(F.col("status") == "Failed")
              .groupBy("workspace").agg(F.count(F.lit(1)).alias("failed")))
    out = (spaces.join(counts, "workspace", "left").join(failed, "workspace", "left")
           .na.fill(0, ["pipelines", "started_triggers", "runs", "failed"]))
    return out.select(
        "workspace", F.col("pipelines").cast("bigint"), F.col("started_triggers").cast("bigint"),
        F.col("runs").cast("bigint"), F.col("failed").cast("bigint"),
        F.try_divide(F.col("failed"), F.when(F.col("runs") > 0, F.col("runs")))
        .alias("failure_rate"))


# ------------------------------------------------------------------------------------
# Page validation
# ------------------------------------------------------------------------------------

def _verdicts(p: DataFrame, source: str, same_page: list[str]) -> DataFrame:
    bare_run_ok = F.col("listing") == "run" if "listing" in p.columns else F.lit(False)
    verdict = (F.when(F.col("status_code") != 200, "http_error")
               .when(~F.col("parses"), "bad_json")
               .when(~F.col("has_value") & ~bare_run_ok, "no_value")
               .otherwise("ok"))
    nrec = (F.when(F.col("has_value"), F.size("records"))
            .when(bare_run_ok & F.col("parses"), F.lit(1)))
    judged = p.select(*same_page, "page_id", "fetched_at", verdict.alias("verdict"),
                      F.when(verdict == "ok", nrec).cast("int").alias("records"))
    newest = judged.groupBy(*same_page).agg(F.max("fetched_at").alias("newest"))
    return (judged.join(newest, same_page)
            .select(F.lit(source).alias("source"), "page_id", "verdict", "records",
                    (F.col("newest") > F.col("fetched_at")).alias("superseded"))
            .distinct())


def validate_response_pages(directory_raw: DataFrame, inventory_raw: DataFrame) -> DataFrame:
    """A verdict per saved page: http_error, bad_json, no_value or ok."""
    d = _verdicts(P.parse_pages(directory_raw, None), "directory", ["crawl_id", "url"])
    i = _verdicts(parsed(inventory_raw), "inventory", ["url"])
    return d.unionByName(i)
