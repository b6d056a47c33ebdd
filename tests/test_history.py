"""Versions of result records and checked batches, against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from varzea.operators.history import record_versions
from varzea.plans.history import publish_batches
from varzea.registry import RESULT_FIELDS
from varzea.sources import tables
from varzea.sources.store import latest_version, write_table

SCHEMA = ", ".join(f"{f} string" for f in RESULT_FIELDS) + ", batch_file string, landed_at timestamp_ntz"


def _row(match, score, batch, day):
    record = {f: "x" for f in RESULT_FIELDS} | {"id": match, "placar_casa": score, "rodada": None}
    return (*[record[f] for f in RESULT_FIELDS], batch, dt.datetime(2025, 1, 1) + dt.timedelta(days=day))


def test_versions_follow_changes(spark):
    rows = [_row("a", s, f"f{i}", i) for i, s in enumerate(["1", "1", "2", None, None, "1"])] + [_row("a", "1", "f0", 0)]
    got = [(r["version"], r["placar_casa"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
           for r in record_versions(spark.createDataFrame(rows, SCHEMA)).orderBy("version").collect()]
    assert got == [(1, "1", 1, 3), (2, "2", 3, 4), (3, None, 4, 6), (4, "1", 6, None)]


def _expected(rows):
    """The report and the table by merging one batch after the other."""
    table, report = {}, []
    batches = {}
    for row in rows:
        batches.setdefault(row[-2], []).append(row)
    for name, batch in sorted(batches.items(), key=lambda b: (min(r[-1] for r in b[1]), b[0])):
        records = {r[:-2] for r in batch}
        at = RESULT_FIELDS.index("id")
        ids = [r[at] for r in records]
        good = None not in ids and len(set(ids)) == len(ids)
        new = sum(i not in table for i in ids) if good else 0
        changed = sum(r[at] in table and table[r[at]] != r for r in records) if good else 0
        if good:
            table |= {r[at]: r for r in records}
        report.append((name, len(batch), good, new, changed, len(table)))
    return sorted(report), sorted(table.values(), key=str)


@pytest.fixture(scope="module")
def landed():
    """Made-up landings: repeats, corrections, null ids and batches that contradict themselves."""
    draw = random.Random(5)
    rows = [_row(draw.choice("abcdefghijkl"), draw.choice(["0", "1", None]), f"file{b:02d}", b // 2)
            for b in range(16) for _ in range(draw.choice([1, 2, 3]))]
    return [*rows, rows[0], _row(None, "1", "file03", 1)]


def test_publishing_equals_merging_one_by_one(spark, landed):
    report, table = _expected(landed)
    assert {r[2] for r in report} == {True, False}
    once = tempfile.mkdtemp(prefix="checked-")
    got = publish_batches(spark.createDataFrame(landed, SCHEMA), once)
    assert sorted(tuple(r) for r in got.collect()) == report

    parts = tempfile.mkdtemp(prefix="checked-")
    for last in ("file05", "file05", "file10", "file99"):
        so_far = spark.createDataFrame([r for r in landed if r[-2] <= last], SCHEMA)
        got = publish_batches(so_far, parts)
        # What a run leaves that stops before its last write: never read, and passed over later.
        write_table(so_far, f"{parts}/results/v=999999999999-{last}{got.count()}-{random.random()}")
    assert sorted(tuple(r) for r in got.collect()) == report
    for folder in (once, parts):
        version = latest_version(spark, f"{folder}/batches").rsplit("/", 1)[1]
        stored = spark.read.parquet(f"{folder}/results/{version}").collect()
        assert sorted((tuple(r) for r in stored), key=str) == table
