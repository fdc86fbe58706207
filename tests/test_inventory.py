"""Inventory jobs against DuckDB reference SQL and hand-built pages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from lakeops.operators import inventory as ops
from lakeops.plans import inventory as jobs
from lakeops.plans import inventory_sql as sql
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir

CASES = [
    (jobs.resource_inventory, sql.RESOURCE_INVENTORY),
    (jobs.workflow_inventory, sql.PIPELINE_INVENTORY),
    (jobs.trigger_inventory, sql.TRIGGER_INVENTORY),
    (jobs.run_status_lookup, sql.RUN_STATUS_OF_LOOKED_UP_RUNS),
    (jobs.runs_latest, sql.LATEST_RUN_STATES),
    (jobs.workflow_run_stats, sql.RUN_STATS_PER_PIPELINE),
    (jobs.workflow_call_closure, sql.PIPELINE_CALL_CLOSURE),
    (jobs.trigger_schedule_expansion, sql.DAILY_TRIGGER_FIRINGS),
    (jobs.resources_by_cost_center, sql.RESOURCES_PER_COST_CENTER),
    (jobs.untagged_resources, sql.UNCHARGEABLE_RESOURCES),
    (jobs.stale_workflows, sql.STALE_PIPELINES),
    (jobs.workspace_activity_summary, sql.WORKSPACE_ACTIVITY),
    (jobs.failure_message_groups, sql.FAILED_RUN_MESSAGE_GROUPS),
    (jobs.validate_response_pages, sql.PAGE_VERDICTS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, reference):
    d = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, d)), duck_rows(d, reference))


def _inventory(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, listing string, subscription_id string, resource_group string, "
              "workspace string, url string, fetched_at timestamp_ntz, status_code int, body string")


def test_error_body_without_refetch_fails(spark):
    t = dt.datetime(2026, 1, 1)
    ok = json.dumps({"value": [{"id": "r1", "tags": {"CostCenter": "A", "costcenter": "B"}}]})
    raw = _inventory(spark, [
        (1, "resources", "s", "g", None, "u1", t, 200, ok),
        (2, "resources", "s", "g", None, "u2", t, 500, '{"error":{"code":"InternalServerError"}}'),
    ])
    with pytest.raises(ValueError):
        ops.check_complete(raw, ["resources"])
    fixed = _inventory(spark, [
        (1, "resources", "s", "g", None, "u1", t, 200, ok),
        (2, "resources", "s", "g", None, "u2", t, 500, '{"error":{"code":"InternalServerError"}}'),
        (3, "resources", "s", "g", None, "u2", t + dt.timedelta(seconds=5), 200, '{"value":[]}'),
    ])
    ops.check_complete(fixed, ["resources"])
    tags = ops.resource_inventory(fixed).collect()[0].tags
    assert tags == {"CostCenter": "A", "costcenter": "B"}
    assert ops.resources_by_cost_center(fixed).collect()[0].cost_center == "A"


def test_missing_linked_page_fails(spark):
    t = dt.datetime(2026, 1, 1)
    raw = _inventory(spark, [
        (1, "pipelines", "s", "g", "w", "p1", t, 200, '{"value":[],"nextLink":"p2"}')])
    with pytest.raises(ValueError):
        ops.check_complete(raw, ["pipelines"])


def test_call_closure_cycle_and_missing_callee(spark):
    t = dt.datetime(2026, 1, 1)

    def pipe(name, callees):
        acts = [{"name": f"x{i}", "type": "ExecutePipeline",
                 "typeProperties": {"pipeline": {"referenceName": c}}} for i, c in enumerate(callees)]
        return {"name": name, "properties": {"activities": acts}}

    body = json.dumps({"value": [pipe("a", ["b"]), pipe("b", ["c", "zz"]), pipe("c", ["a"]),
                                 pipe("d", [])]})
    raw = _inventory(spark, [(1, "pipelines", "s", "g", "w", "p1", t, 200, body)])
    got = {(r.pipeline, r.callee): (r.depth, r.callee_exists)
           for r in ops.workflow_call_closure(raw).collect()}
    assert got[("a", "a")] == (3, True)
    assert got[("a", "zz")] == (2, False)
    assert got[("c", "b")] == (2, True)
    assert not any(p == "d" for p, _ in got)
    assert len(got) == 3 * 3 + 3


def test_percentiles_within_rank_tolerance(spark):
    d = data_dir("sf0.01")
    got = {r.workspace: r for r in jobs.run_duration_percentiles_approx(spark, d).collect()}
    values = {}
    for r in jobs.runs_latest(spark, d).collect():
        if r.status == "Succeeded" and r.durationInMs is not None:
            values.setdefault(r.workspace, []).append(r.durationInMs)
    assert set(got) == set(values)
    for ws, vals in values.items():
        n = len(vals)
        for q, p in ((0.5, got[ws].p50), (0.95, got[ws].p95)):
            assert p in vals
            lo = sum(1 for v in vals if v < p) + 1
            hi = sum(1 for v in vals if v <= p)
            exact = -(-int(q * n * 1000000) // 1000000)
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n


def test_page_verdicts_for_odd_bodies(spark):
    t = dt.datetime(2026, 1, 1)
    # made-up saved pages: a value that is not an array, a cut-off body, a bare run
    inv_rows = _inventory(spark, [
        (1, "pipelines", "s", "g", "w", "u1", t, 200, '{"value":"not a list"}'),
        (2, "pipelines", "s", "g", "w", "u2", t, 200, '{"value":[{"name":"p"}'),
        (3, "run", "s", "g", "w", "u3", t, 200, '{"runId":"r1","status":"Failed"}'),
        (4, "runs", "s", "g", "w", "u4", t, 200, '[1, 2]'),
        (5, "runs", "s", "g", "w", "u5", t, 429, '{"error":{"code":"TooManyRequests"}}'),
        (6, "runs", "s", "g", "w", "u5", t + dt.timedelta(seconds=1), 200, '{"value":[]}'),
    ])
    directory = spark.createDataFrame(
        [], "page_id bigint, crawl_id bigint, tenant_id string, url string, "
            "fetched_at timestamp_ntz, status_code int, body string")
    got = {r.page_id: (r.verdict, r.records, r.superseded)
           for r in ops.validate_response_pages(directory, inv_rows).collect()}
    assert got == {1: ("no_value", None, False), 2: ("bad_json", None, False),
                   3: ("ok", 1, False), 4: ("bad_json", None, False),
                   5: ("http_error", None, True), 6: ("ok", 0, False)}


def test_missed_monthly_firings(spark):
    # made-up trigger that fires on the last minute of a day, and its only run
    trigger = {"name": "t", "properties": {
        "runtimeState": "Started", "pipelines": [{"pipelineReference": {"referenceName": "p"}}],
        "typeProperties": {"recurrence": {"frequency": "Month", "interval": 1,
                                          "startTime": "2026-01-10T23:59:00Z"}}}}
    run = {"runId": "r", "pipelineName": "p", "status": "Succeeded",
           "runStart": "2026-02-11T00:01:00Z", "lastUpdated": "2026-02-11T00:02:00Z",
           "invokedBy": {"name": "t", "invokedByType": "ScheduleTrigger"}}
    t = dt.datetime(2026, 4, 1)
    raw = _inventory(spark, [
        (1, "triggers", "s", "g", "w", "u1", t, 200, json.dumps({"value": [trigger]})),
        (2, "runs", "s", "g", "w", "u2", t, 200, json.dumps({"value": [run]}))])
    got = sorted(str(r.scheduled_at) for r in ops.missed_scheduled_runs(raw).collect())
    assert got == ["2026-01-10 23:59:00", "2026-03-10 23:59:00"]
