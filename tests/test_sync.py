"""Copying changed parts of files: equal results, few bytes sent, nothing on a second run."""

from __future__ import annotations

import hashlib
import io
import os
import random

import pytest

from lakeops.sources import sync
from lakeops.sources.sync import cuts, parts_of, sync_changed_parts


def write(root: str, name: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "wb") as file:
        file.write(data)


def test_parts_cover_the_file_whatever_the_ranges(monkeypatch):
    data = random.Random(1).randbytes(60_000) + b"a" * 40_000 + random.Random(2).randbytes(9_000)
    whole = [*parts_of(io.BytesIO(data), len(data), 0, len(data))]
    assert [s for s, _, _ in whole] == [0] + [s + n for s, n, _ in whole][:-1]
    assert sum(n for _, n, _ in whole) == len(data) and max(n for _, n, _ in whole) <= 8192
    for block in (700, 5_000, 1 << 20):
        monkeypatch.setattr(sync, "CHUNK_BYTES", block)
        ranged = [part for begin in range(0, len(data), 13_000)
                  for part in parts_of(io.BytesIO(data), len(data), begin, begin + 13_000)]
        # long runs without a cut belong to the range in which they begin
        assert [p for p in ranged if p[0] < 60_000] == [p for p in whole if p[0] < 60_000]


def test_a_cut_depends_on_the_bytes_before_it_only():
    data = random.Random(3).randbytes(50_000)
    shifted = cuts(b"inserted" + data) - 8
    assert [c for c in cuts(data).tolist() if c > 64] == [c for c in shifted.tolist() if c > 64]


def test_only_changed_parts_are_sent(spark, fresh_dir):
    rnd = random.Random(4)
    source, target = f"{fresh_dir}/source", f"{fresh_dir}/target"
    old = rnd.randbytes(3_000_000)
    inserted = [rnd.randbytes(n) for n in (10, 5_000, 40_000)]
    new = inserted[0] + old[:900_000] + inserted[1] + old[900_000:2_000_000] + inserted[2] \
        + old[2_300_000:]
    files = {"a/large": (old, new), "same": (old[:9_000], old[:9_000]), "empty": (None, b""),
             "new file": (None, old[:70_000]), "runs": (b"x" * 50_000, b"x" * 60_000 + b"y"),
             "shorter": (old[:50_000], old[:20_000]), "emptied": (b"1", b"")}
    for name, (before, after) in files.items():
        write(source, name, after)
        if before is not None:
            write(target, name, before)
    write(target, "only here", b"stays")

    rows = {r.name: r for r in sync_changed_parts(spark, source, target).collect()}
    assert set(rows) == set(files)
    for name, (_, after) in files.items():
        with open(f"{target}/{name}", "rb") as file:
            assert file.read() == after
        assert (rows[name].length, rows[name].md5) == (len(after), hashlib.md5(after).hexdigest())
    assert 45_010 <= rows["a/large"].bytes_sent <= 45_010 + 3 * 16_384
    assert rows["same"].bytes_sent == rows["emptied"].bytes_sent == 0
    assert rows["new file"].bytes_sent == 70_000
    times = {name: os.stat(f"{target}/{name}").st_mtime_ns for name in files}
    assert all(r.bytes_sent == 0 for r in sync_changed_parts(spark, source, target).collect())
    assert times == {name: os.stat(f"{target}/{name}").st_mtime_ns for name in files}
    assert not [n for _, _, names in os.walk(target) for n in names if n.endswith(".part")]


def test_a_damaged_copy_never_replaces_the_old_file(spark, fresh_dir):
    local = sync.pafs.LocalFileSystem()
    write(fresh_dir, "source", b"new content")
    write(fresh_dir, "target", b"old content")
    wrong = [{"start": 0, "length": 11, "old_start": 0}]
    with pytest.raises(sync.DamagedCopy):
        sync._rebuild(local, f"{fresh_dir}/source", local, f"{fresh_dir}/target", wrong, 11)
    assert sorted(os.listdir(fresh_dir)) == ["source", "target"]
    with open(f"{fresh_dir}/target", "rb") as file:
        assert file.read() == b"old content"
