"""Layer, gold and report jobs against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from same_rows import assert_same_rows, duck
from varzea.plans import reference_sql as ref
from varzea.plans import gold as G
from varzea.plans import reports as R


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_bronze_and_silver(spark, small_dir, con):
    assert_same_rows(G.bronze_results(spark, small_dir), con, ref.BRONZE_RESULTS_SQL)
    assert_same_rows(G.bronze_calendar(spark, small_dir), con, ref.BRONZE_CALENDAR_SQL)
    assert_same_rows(G.silver_finished_matches(spark, small_dir), con, ref.SILVER_FINISHED_MATCHES_SQL)
    assert_same_rows(G.silver_calendar(spark, small_dir), con, ref.SILVER_CALENDAR_SQL)
    assert_same_rows(G.filter_lookback(spark, small_dir, "2025-12-14", 2), con, ref.FILTER_LOOKBACK_SQL)


def test_matches_complete(spark, small_dir, con):
    got = G.matches_complete(spark, small_dir)
    assert len(got.columns) == 51
    assert_same_rows(got, con, ref.MATCHES_COMPLETE_SQL)
    ids = got.select("match_id")
    assert ids.count() == ids.distinct().count()


def test_gold_facts(spark, small_dir, con):
    assert_same_rows(G.team_performance(spark, small_dir), con, ref.TEAM_PERFORMANCE_SQL)
    assert_same_rows(G.head_to_head(spark, small_dir), con, ref.HEAD_TO_HEAD_SQL)
    assert_same_rows(G.attack_defense_metrics(spark, small_dir), con, ref.ATTACK_DEFENSE_METRICS_SQL)
    assert_same_rows(G.xg_analysis(spark, small_dir), con, ref.XG_ANALYSIS_SQL)


def test_reports(spark, small_dir, con):
    assert_same_rows(R.league_table(spark, small_dir), con, ref.LEAGUE_TABLE_SQL)
    assert_same_rows(R.league_tables_all(spark, small_dir), con, ref.LEAGUE_TABLES_ALL_SQL)
    assert_same_rows(
        R.standings_as_of(spark, small_dir), con, ref.STANDINGS_AS_OF_SQL
    )
    assert_same_rows(R.season_kpis(spark, small_dir), con, ref.SEASON_KPIS_SQL)
    assert_same_rows(R.competition_season_kpis(spark, small_dir), con, ref.COMPETITION_SEASON_KPIS_SQL)
    assert_same_rows(R.statistics_coverage(spark, small_dir), con, ref.STATISTICS_COVERAGE_SQL)


def test_rivalry_and_empty_season(spark, small_dir):
    matches = G.match_table(spark, small_dir)
    a, b = R.most_played_pair(matches)
    assert a and b
    got = R.rivalry_summary(spark, small_dir, a, b)
    assert 1 <= got.count() <= 2
    goals = {}
    for r in matches.select("home_team", "away_team", "home_score", "away_score").collect():
        if {r["home_team"], r["away_team"]} == {a, b}:
            goals.setdefault((r["home_team"], r["away_team"]), []).append((r["home_score"], r["away_score"]))
    assert len(goals) == got.count()
    for r in got.collect():
        met = goals[r["home_team"], r["away_team"]]
        known = [(h, x) for h, x in met if h is not None and x is not None]
        assert (r["total_matches"], r["home_wins"], r["away_wins"]) == (
            len(met), sum(h > x for h, x in known), sum(h < x for h, x in known))
        assert r["draws"] == r["total_matches"] - r["home_wins"] - r["away_wins"]
        assert r["avg_goals"] == (pytest.approx(sum(map(sum, known)) / len(known)) if known else None)
    empty = R.season_kpis(spark, small_dir, "No Such League", "1900")
    rows = empty.collect()
    assert len(rows) == 1 and rows[0]["total_matches"] == 0 and rows[0]["total_goals"] is None


def test_approx_kpis_within_bound(spark, small_dir):
    exact = {(r[0], r[1]): r for r in R.competition_season_kpis(spark, small_dir).collect()}
    approx = R.season_kpis_approx(spark, small_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r[0], r[1])]
        for col in ("total_matches", "total_teams"):
            if e[col] == 0:
                assert r[col] == 0
            else:
                assert abs(r[col] - e[col]) <= 0.05 * e[col]
        assert r["total_goals"] == e["total_goals"]
