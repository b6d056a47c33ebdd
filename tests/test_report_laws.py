"""Laws linking the report queries to each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from varzea.operators import gold as G
from varzea.operators import reports as R
from varzea.plans import gold as plans


def test_standings_after_season_end_equal_full_table(spark, small_dir):
    matches = plans.match_table(spark, small_dir)
    pair = matches.groupBy("championship", "season").count().orderBy(F.desc("count"), "championship").first()
    champ, season = pair["championship"], pair["season"]
    late = R.standings_as_of(matches, champ, season, "2099-12-31")
    full = R.league_tables_all(G.team_performance(matches)).where(
        (F.col("championship") == champ) & (F.col("season") == season)
    ).select("position", "team", "country", "total_games", "total_points", "goal_difference", "points_per_game")
    assert sorted(map(tuple, late.collect())) == sorted(map(tuple, full.collect()))


def test_each_competition_row_equals_single_season_kpis(spark, small_dir):
    matches = plans.match_table(spark, small_dir)
    rows = R.competition_season_kpis(matches).orderBy(F.desc("total_matches")).limit(3).collect()
    for r in rows:
        one = R.season_kpis(matches, r["championship"], r["season"]).first()
        assert tuple(one) == tuple(r)[2:]


def test_league_table_with_few_teams(spark, small_dir):
    perf = G.team_performance(plans.match_table(spark, small_dir))
    small = perf.groupBy("championship", "season").count().orderBy("count", "championship", "season").first()
    table = R.league_table(perf, small["championship"], small["season"], k=20).collect()
    assert len(table) == min(20, small["count"])
    assert [r["position"] for r in table] == list(range(1, len(table) + 1))
    points = [(r["total_points"], r["goal_difference"]) for r in table]
    assert points == sorted(points, reverse=True)
