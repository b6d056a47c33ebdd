"""Form, ratings, correlations and projections against hand-worked rows and direct computation."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from varzea.operators.chances import expected_points_table
from varzea.operators.projection import project_standings
from varzea.operators.ratings import team_strength_ratings
from varzea.operators.reports import statistic_outcome_correlation, team_form

MATCH = ("match_id string, match_datetime timestamp_ntz, championship string, season string, country string, "
         "home_team string, away_team string, match_result string")
RESULT = "match_id string, championship string, season string, home_team string, away_team string, home_score int, away_score int"


def test_team_form(spark):
    played = [("Home Win", "A", "B"), ("Away Win", "A", "B"), ("Draw", "B", "A"), ("Away Win", "B", "A"),
              ("Home Win", "A", "C"), ("Home Win", "A", "C"), ("Away Win", "A", "C")]
    rows = [(f"m{i}", f"2025-01-{i + 1:02d} 20:00:00", "L", "2025", "X", h, a, r) for i, (r, h, a) in enumerate(played)]
    rows.append(("m9", None, "L", "2025", "X", "A", "C", "Away Win"))
    matches = spark.createDataFrame(rows, MATCH.replace("timestamp_ntz", "string")).withColumn(
        "match_datetime", F.col("match_datetime").cast("timestamp_ntz"))
    got = {r["team"]: (r["matches"], r["form"], r["form_points"]) for r in team_form(matches, "2025-01-06").collect()}
    assert got == {"A": (5, "LDWWW", 10), "B": (4, "LWDL", 4), "C": (2, "LL", 0)}


def test_correlation(spark):
    shown = [("12", "3"), ("5", "85% (9/10)"), ("40%", "7"), ("-", "2"), (None, None)]
    goals = [(2, 0), (0, 1), (3, 1), (1, 1), (0, 0)]
    results = spark.createDataFrame([(f"m{i}", "L", "s", "A", "B", *g) for i, g in enumerate(goals)], RESULT)
    statistics = spark.createDataFrame(
        [(f"m{i}", *s, "1.3", "0.2") for i, s in enumerate(shown)],
        "id string, chutes_home string, chutes_away string, igual_home string, igual_away string")
    got = {r["metric"]: (r["matches"], r["correlation"]) for r in statistic_outcome_correlation(results, statistics).collect()}
    assert got["chutes"] == (3, pytest.approx(np.corrcoef([9, -5, 33], [2, -1, 2])[0, 1], abs=1e-6))
    assert got["igual"] == (5, None)


def test_ratings_are_the_least_squares_fit(spark):
    draw = random.Random(3)
    teams = "ABCDEF"
    rows = [(f"m{i}", "L", "2025", *draw.sample(teams, 2), draw.randrange(5), draw.randrange(4)) for i in range(40)]
    rows += [("own", "L", "2025", "A", "A", 4, 0), ("void", "L", "2025", "A", "B", None, 1), ("one", "L", "2024", "A", "B", 1, 1)]
    got = {(r["season"], r["team"]): r for r in team_strength_ratings(spark.createDataFrame(rows, RESULT)).collect()}
    left, right = [], []
    for _, _, season, home, away, scored, conceded in rows:
        if season == "2025" and scored is not None:
            left.append([(t == home) - (t == away) for t in teams] + [1])
            right.append(scored - conceded)
    left += [[float(t == other) for other in teams] + [0] for t in teams]
    fit = np.linalg.lstsq(np.array(left, float), np.array(right + [0] * len(teams), float), rcond=None)[0]
    for team, rating in zip(teams, fit):
        assert got["2025", team]["rating"] == pytest.approx(rating, abs=5.1e-5)
        assert got["2025", team]["home_advantage"] == pytest.approx(fit[-1], abs=5.1e-5)
        assert got["2025", team]["matches"] == sum(team in r[3:5] for r in rows if r[2] == "2025" and r[5] is not None)
    assert got["2024", "A"]["rating"] == 0 and team_strength_ratings(spark.createDataFrame([], RESULT)).count() == 0


def test_projection_equals_enumeration(spark):
    results = ["Home Win"] * 5 + ["Draw"] * 3 + ["Away Win"] * 2
    matches = spark.createDataFrame([(f"m{i}", None, "L", "old", "X", "A", "B", r) for i, r in enumerate(results)], MATCH)
    standing = {"A": (10, 3), "B": (10, 5), "C": (9, 0), "D": (0, 0)}
    performance = spark.createDataFrame(
        [("L", "now", t, p, g) for t, (p, g) in standing.items() if t != "D"],
        "championship string, season string, team string, total_points bigint, goal_difference bigint")
    games = [("A", "C"), ("C", "B"), ("D", "A"), ("A", "C")]
    fixtures = spark.createDataFrame([("L", "now", *g) for g in games],
                                     "championship string, season string, home_team string, away_team string")
    first, expected = dict.fromkeys(standing, 0.0), dict.fromkeys(standing, 0.0)
    for ends in itertools.product(((3, 0, 0.5), (1, 1, 0.3), (0, 3, 0.2)), repeat=len(games)):
        points, chance = {t: p for t, (p, _) in standing.items()}, 1.0
        for (home, away), (h, a, p) in zip(games, ends):
            points[home] += h
            points[away] += a
            chance *= p
        first[min(points, key=lambda t: (-points[t], -standing[t][1], t))] += chance
        for t in points:
            expected[t] += chance * points[t]
    got = project_standings(performance, matches, fixtures).collect()
    assert len(got) == 4 and sum(r["first_chance"] for r in got) == pytest.approx(1)
    for r in got:
        assert r["first_chance"] == pytest.approx(first[r["team"]], abs=0.02)
        assert r["expected_points"] == pytest.approx(expected[r["team"]])
        assert r["remaining"] == sum(r["team"] in g for g in games)


def test_expected_points_equal_the_sum_over_scores(spark):
    def goals(mean, k):
        return math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else float(k == 0)

    played = [(2, 1, 1.0, 1.0), (0, 0, 0.0, 2.35), (1, 3, 3.1, 0.4), (0, 1, 0.0, 0.0), (4, 4, 900.0, 905.0)]
    ignored = [(1, None, 1.0, 1.0), (1, 0, None, 1.0), (1, 0, -0.5, 1.0)]
    rows = [(None, "s", "A", f"B{i}", *m) for i, m in enumerate(played + ignored)]
    got = {r["team"]: r for r in expected_points_table(spark.createDataFrame(
        rows, "championship string, season string, home_team string, away_team string, home_score int, away_score int, "
              "expected_goals_xg_home double, expected_goals_xg_away double")).collect()}
    total = 0.0
    for i, (home, away, x, y) in enumerate(played):
        top = 1500 if x > 100 else 60
        mine, other = ([goals(mean, k) for k in range(top)] for mean in (x, y))
        draw = sum(p * q for p, q in zip(mine, other))
        below = [0.0, *itertools.accumulate(mine)]
        lost = sum(q * below[k] for k, q in enumerate(other))
        assert got[f"B{i}"]["expected_points"] == pytest.approx(3 * lost + draw, abs=1e-9)
        assert got[f"B{i}"]["points"] == (3 if away > home else home == away)
        total += 3 * (1 - lost - draw) + draw
    assert got["B0"]["expected_points"] == pytest.approx(1.3457, abs=5e-5)
    assert len(got) == 6 and got["A"]["matches"] == 5 and got["A"]["points"] == 5
    assert got["A"]["expected_points"] == pytest.approx(total, abs=1e-8)
