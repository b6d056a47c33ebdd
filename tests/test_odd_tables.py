"""The layer, gold, merge and audit queries on the small tables with nulls,
repeated rows and repeated keys, against their reference SQL."""

from __future__ import annotations

import os

import pytest

from same_rows import assert_same_rows, duck
from varzea.plans import reference_sql as ref
from varzea.plans import audit, gold, reports


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


CASES = [
    (gold.matches_complete, ref.MATCHES_COMPLETE_SQL),
    (gold.team_performance, ref.TEAM_PERFORMANCE_SQL),
    (gold.attack_defense_metrics, ref.ATTACK_DEFENSE_METRICS_SQL),
    (gold.silver_calendar, ref.SILVER_CALENDAR_SQL),
    (reports.league_tables_all, ref.LEAGUE_TABLES_ALL_SQL),
    (reports.competition_season_kpis, ref.COMPETITION_SEASON_KPIS_SQL),
    (audit.score_corrections, ref.SCORE_CORRECTIONS_SQL),
    (audit.upsert_by_key, ref.UPSERT_BY_KEY_SQL),
    (audit.team_name_conflicts, ref.TEAM_NAME_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)
