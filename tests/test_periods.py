"""Outages, restorable versions and settled files against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from lakeops.operators.inventory import latest_runs, run_records, workflow_outages
from lakeops.operators.upkeep import restorable_versions
from lakeops.sources.tables import read_table
from tests.conftest import data_dir

SIZES = pytest.mark.parametrize("size", ["odd", "sf0.01"])


@SIZES
def test_outages_equal_a_plain_loop(spark, size):
    raw = read_table(spark, data_dir(size), "inventory_pages")
    series = defaultdict(list)
    for r in latest_runs(run_records(raw)).collect():
        if r.runStart and r.status in ("Succeeded", "Failed"):
            series[r.workspace, r.pipelineName].append(r)
    expected = set()
    for (workspace, pipeline), runs in series.items():
        open_runs = []
        for r in sorted(runs, key=lambda r: (r.runStart, r.runId)) + [None]:
            if r is not None and r.status == "Failed":
                open_runs.append(r)
            elif open_runs:
                first = open_runs[0]
                expected.add((workspace, pipeline, first.runId, first.runStart, len(open_runs),
                              r and r.runStart, first.message))
                open_runs = []
    rows = workflow_outages(raw).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


@SIZES
def test_restorable_versions_equal_a_plain_count(spark, size):
    audit, actions, files = (read_table(spark, data_dir(size), t) for t in (
        "table_audit", "table_file_actions", "table_files"))
    sizes = {r.file_path: r.size_bytes for r in files.collect()}
    log = defaultdict(set)
    for r in actions.collect():
        log[r.table_path].add((r.version, r.file_path, r.action))
    expected = set()
    for table, version, at in {(r.table_path, r.version, r.committed_at) for r in audit.collect()}:
        state = {file: action for v, file, action in sorted(log[table]) if v <= version}
        held = [file for file, action in state.items() if action == "add"]
        missing = sum(file not in sizes for file in held)
        expected.add((table, version, at, len(held), missing,
                      sum(sizes.get(file, 0) for file in held), missing == 0))
    rows = restorable_versions(audit, actions, files).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def plain_settled(events) -> set[tuple]:
    by_path = defaultdict(list)
    for e in events:
        renamed = e.change_type == "Renamed"
        by_path[e.path].append((e.event_time, e.event_id, renamed or e.change_type == "Created",
                                e.change_type != "Deleted"))
        if renamed and e.old_path is not None and e.old_path != e.path:
            by_path[e.old_path].append((e.event_time, e.event_id, False, False))
    out, pause = set(), dt.timedelta(minutes=10)
    for path, changes in by_path.items():
        bursts = []
        for change in sorted(changes):
            if not bursts or change[0] - bursts[-1][-1][0] >= pause:
                bursts.append([])
            bursts[-1].append(change)
        out |= {(path, b[0][0], b[-1][0], b[-1][0] + pause, len(b))
                for b in bursts if any(c[2] for c in b) and b[-1][3]}
    return out
