"""The run-failure classifier learns a planted signal and is scored on held-out runs."""

from __future__ import annotations

import datetime as dt
import json
import random

from lakeops.operators.run_model import run_failure_classifier


def test_learns_failing_pipeline(spark):
    rng = random.Random(7)
    t0 = dt.datetime(2026, 1, 1)
    runs = []
    for i in range(3000):
        pipe = rng.choice(["p_ok_a", "p_ok_b", "p_flaky"])
        fail_p = 0.85 if pipe == "p_flaky" else 0.03
        start = t0 + dt.timedelta(minutes=37 * i)
        runs.append({"runId": f"r{i}", "pipelineName": pipe,
                     "invokedBy": {"name": "tr", "invokedByType": "ScheduleTrigger"},
                     "runStart": start.strftime("%Y-%m-%dT%H:%M:%SZ"),
                     "lastUpdated": start.strftime("%Y-%m-%dT%H:%M:%SZ"),
                     "durationInMs": 1000,
                     "status": "Failed" if rng.random() < fail_p else "Succeeded"})
    # made-up run listing pages, 100 runs per page
    pages = [(k, "runs", "s", "g", "ws", f"u{k}", t0, 200,
              json.dumps({"value": runs[k * 100:(k + 1) * 100]})) for k in range(30)]
    raw = spark.createDataFrame(
        pages, "page_id bigint, listing string, subscription_id string, resource_group string, "
               "workspace string, url string, fetched_at timestamp_ntz, status_code int, body string")
    rows = run_failure_classifier(raw).collect()
    assert 500 <= len(rows) <= 700
    acc = sum(r.failed == r.predicted_failed for r in rows) / len(rows)
    majority = max(sum(r.failed for r in rows), sum(not r.failed for r in rows)) / len(rows)
    assert acc > majority + 0.1
    flaky = [r.failure_probability for r in rows if r.pipelineName == "p_flaky"]
    steady = [r.failure_probability for r in rows if r.pipelineName != "p_flaky"]
    assert min(flaky) > max(steady)
