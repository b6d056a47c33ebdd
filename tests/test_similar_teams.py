"""Similar teams against a search through all profiles, on small made-up profiles."""

from __future__ import annotations

import math
import random

import pytest

from varzea.operators.similarity import similar_teams

PROFILE = "team string, championship string, season string, metric string, percentile double"


def _nearest(profiles, key):
    """Distances of all profiles of other teams, nearest first."""
    return sorted(math.dist(profiles[key], other) for name, other in profiles.items() if name[0] != key[0])


def test_nearest_profiles_are_found(spark):
    draw = random.Random(5)
    metrics = [f"metric.{i}" for i in range(12)]
    profiles, rows = {}, []
    for i in range(900):
        key = (f"T{i % 450}", f"L{i % 7}", str(2000 + i // 450))
        known = {m: round(draw.uniform(0, 100), 2) for m in metrics if draw.random() < 0.9}
        profiles[key] = [known.get(m, 50.0) for m in metrics]
        rows += [(*key, m, v) for m, v in known.items()] + [(*key, metrics[0], known.get(metrics[0]))]
    draw.shuffle(rows)
    got = similar_teams(spark.createDataFrame(rows, PROFILE)).collect()
    assert len(got) == 5 * len(profiles) == len({(r["team"], r["championship"], r["season"], r["rank"]) for r in got})
    near = 0
    for r in got:
        key, other = (tuple(r[p + c] for c in ("team", "championship", "season")) for p in ("", "similar_"))
        assert key[0] != other[0] and r["distance"] == pytest.approx(math.dist(profiles[key], profiles[other]), abs=1e-9)
        near += r["distance"] <= _nearest(profiles, key)[4] + 1e-9
    assert near >= 0.95 * len(got)


def test_few_equal_and_nameless_teams(spark):
    rows = [("A", "L", "1", "x", 10.0), ("A", "L", "2", "x", 10.0), ("B", "L", "1", "x", 10.0), (None, "L", "1", "x", None)]
    got = {(r["team"], r["season"], r["rank"]): (r["similar_team"], r["distance"])
           for r in similar_teams(spark.createDataFrame(rows, PROFILE)).collect()}
    assert len(got) == 2 + 2 + 3 + 3
    assert got["A", "1", 1] == ("B", 0.0) and got["A", "2", 2] == (None, 40.0) and got[None, "1", 3][1] == 40.0
    assert similar_teams(spark.createDataFrame([], PROFILE)).count() == 0
