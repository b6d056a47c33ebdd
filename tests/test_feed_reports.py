"""Quality of landed files, daily summaries, team profiles and misspelt names. Rows are made up for the tests."""

from __future__ import annotations

import statistics as st
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from varzea.operators import names, profiles, summaries
from varzea.plans.gold import match_table
from varzea.streaming import monitor


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _land(feed, path, part, parts):
    feed.where(F.pmod(F.xxhash64("batch_file"), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(path)


def test_counts_don_t_depend_on_micro_batches(spark, tiny_dir, tmp_path):
    for feed, (table, _, rules) in monitor.CHECKS.items():
        landed = spark.read.parquet(f"{tiny_dir}/{table}.parquet")
        whole = monitor.violations(landed, feed)
        path, root = str(tmp_path / feed), str(tmp_path / "counts")
        for part in range(2):
            _land(landed, path, part, 2)
            found = monitor.watch_feed(spark, feed, f"{path}/*.parquet", root)
        assert _rows(found.drop("feed")) == _rows(whole) == _rows(monitor.watch_feed(spark, feed, f"{path}/*.parquet", root).drop("feed"))
        assert whole.select("rule").distinct().count() == len(rules)


def test_limit_stops_the_stream_and_stores_nothing(spark, tmp_path):
    row = "'f{0}' AS batch_file, 'm' AS id, 'A' AS time_casa, 'B' AS time_visitante, '01/01/2025' AS data, '16:00' AS hora, '{1}' AS placar_casa, '0' AS placar_visitante"
    path, root = str(tmp_path / "landed"), str(tmp_path / "counts")

    def land(name, *scores):
        for score in scores:
            spark.range(1).selectExpr(*row.format(name, score).split(", ")).write.mode("append").parquet(path)

    land(1, "1", "2", "-")
    assert monitor.watch_feed(spark, "results", f"{path}/*.parquet", root, limit=0.5).agg(F.sum("violations")).first()[0] == 1
    land(2, "-", "-", "1")
    with pytest.raises(Exception, match="valid_scores in 2 of 3 rows"):
        monitor.watch_feed(spark, "results", f"{path}/*.parquet", root, limit=0.5)
    found = monitor.watch_feed(spark, "results", f"{path}/*.parquet", root)  # the next run takes the same files
    assert {(r.batch_file, r.violations) for r in found.where("rule = 'valid_scores'").collect()} == {("f1", 1), ("f2", 2)}


def test_yearly_figures_from_daily_summaries(spark, small_dir):
    matches = match_table(spark, small_dir, ("expected_goals_xg",)).where("match_datetime is not null").collect()
    days = summaries.daily_summaries(match_table(spark, small_dir, ("expected_goals_xg",)))
    halves = [days.where("day(day) % 2 = 0"), days.where("day(day) % 2 = 1")]
    groups = defaultdict(list)
    for m in matches:
        groups[m.country, m.match_datetime.year].append(m)
    got = {(r.country, r.year): r for r in summaries.yearly_kpis(halves[1].union(halves[0])).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        goals, xg = ([v for v in (m[c] for m in rows) if v is not None] for c in ("total_goals", "total_xg"))
        r = got[key]
        assert r.total_matches == len(rows) and r.total_goals == (sum(goals) if goals else None)
        assert r.avg_goals_per_match == (pytest.approx(st.mean(goals)) if goals else None)
        assert r.avg_xg_per_match == (pytest.approx(st.mean(xg)) if xg else None)
        assert r.total_teams == pytest.approx(len({m.home_team for m in rows}), rel=0.05)
        if xg:
            assert sum(x <= r.median_total_xg for x in xg) >= 0.45 * len(xg) and sum(x >= r.median_total_xg for x in xg) >= 0.45 * len(xg)
        else:
            assert r.median_total_xg is None


def test_profiles_take_new_statistics(spark):
    results = spark.createDataFrame([(f"m{i}", "L", "2025", home, away) for i, (home, away) in enumerate(["AB", "CD", "AD"])],
                                    "match_id string, championship string, season string, home_team string, away_team string")
    landed = spark.createDataFrame([("m0", "1", "2", "55%", None), ("m1", "2", "80% (5/6)", None, None), ("m2", "1", "4", "x", None)],
                                   "id string, passes_home string, passes_away string, new_home string, new_away string")
    got = {(r.team, r.metric): (r.matches, r.mean_value, r.percentile) for r in
           profiles.team_metric_profiles(profiles.match_statistics(results, landed)).collect()}
    assert got == {("A", "passes"): (2, 1.0, 0.0), ("B", "passes"): (1, 2.0, 50.0), ("C", "passes"): (1, 2.0, 50.0),
                   ("D", "passes"): (2, 5.0, 100.0), ("A", "new"): (1, 55.0, None)}


def test_misspelt_names_find_their_team(spark):
    known = spark.createDataFrame([("União Balaba",), ("Uniao Balaba",), ("Real Baviul",), ("X",), (None,)], "team string")
    want = {"União Balbaa": "União Balaba", "uniÃo balaba": "União Balaba", "Unio Balaba": "Uniao Balaba", "Rael Baviul": "Real Baviul",
            "Real Bavjul": "Real Baviul", "Real Bavi": None, "": None, None: None}
    asked = spark.createDataFrame([(s,) for s in want], "spelling string")
    assert {r.spelling: r.team for r in names.link_names(asked, known).collect()} == want
