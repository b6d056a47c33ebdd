"""Merges, quality rules and audits: small cases, odd rows, and agreement with
reference SQL on the stored feeds."""

from __future__ import annotations

import datetime as dt

import pytest

from same_rows import assert_same_rows, duck
from varzea.operators import audit
from varzea.plans import reference_sql as ref
from varzea.plans import audit as plans

SCHEMA = "id string, v string, landed_at timestamp_ntz"


def _batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _as_dict(df):
    return {r["id"]: r["v"] for r in df.collect()}


def test_rescheduled_band_join_matches_all_pairs(spark):
    rows = []
    for i, day in enumerate(["01/03/2025", "10/03/2025", "15/03/2025", "29/03/2025", "30/03/2025", "xx"]):
        rows.append((f"k{i}", "Liga", "2025", "A", "B", day, dt.datetime(2025, 1, 1 + i)))
    cal = spark.createDataFrame(
        rows, "id string, Campeonato string, temporada string, time_casa string, time_visitante string, "
              "data string, landed_at timestamp_ntz")
    played = spark.createDataFrame([("k2",)], "id string")
    got = {(r["old_id"], r["new_id"]): r["days_moved"] for r in audit.rescheduled_fixtures(cal, played).collect()}
    want = {}
    parsed = {r[0]: dt.datetime.strptime(r[5], "%d/%m/%Y").date() for r in rows if r[5] != "xx"}
    for o, od in parsed.items():
        for n, nd in parsed.items():
            if o != n and o != "k2" and od != nd and abs((nd - od).days) <= 14 and int(o[1]) < int(n[1]):
                want[(o, n)] = (nd - od).days
    assert got == want


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name,sql", [
    ("append_new_keys", ref.APPEND_NEW_KEYS_SQL),
    ("upsert_by_key", ref.UPSERT_BY_KEY_SQL),
    ("load_raw_tables", ref.LOAD_RAW_TABLES_SQL),
    ("expect_or_drop", ref.EXPECT_OR_DROP_SQL),
    ("expectation_report", ref.EXPECTATION_REPORT_SQL),
    ("expect_unique", ref.EXPECT_UNIQUE_SQL),
    ("ingestion_audit", ref.INGESTION_AUDIT_SQL),
    ("score_corrections", ref.SCORE_CORRECTIONS_SQL),
    ("late_arrivals", ref.LATE_ARRIVALS_SQL),
    ("feed_reconciliation", ref.FEED_RECONCILIATION_SQL),
    ("rescheduled_fixtures", ref.RESCHEDULED_FIXTURES_SQL),
    ("team_name_conflicts", ref.TEAM_NAME_CONFLICTS_SQL),
])
def test_against_reference_sql(spark, small_dir, con, name, sql):
    assert_same_rows(getattr(plans, name)(spark, small_dir), con, sql)


def test_ingestion_law_and_drift(spark, small_dir):
    for r in plans.ingestion_audit(spark, small_dir).collect():
        assert r["final_keys"] == r["stored_keys"] + r["new_keys"]
    drift = {r["stem"]: r for r in plans.statistics_schema_drift(spark, small_dir).collect()}
    assert len([s for s, r in drift.items() if r["in_registry"]]) == 34
    assert drift["cartoes_vermelhos"]["in_registry"] is False
    assert drift["cartoes_vermelhos"]["first_seen"] > drift["gols_esperados_xg"]["first_seen"]
