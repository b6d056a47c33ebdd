"""Team strength from goal differences, adjusted for opponents and home advantage.

A match says that its goal difference is the home advantage plus the difference of the
two ratings; one more observation per team says that its rating is zero. Least squares
over both is the ridge fit with penalty 1 on ratings and none on the home advantage, and
has exactly one solution. Spark sums the matches per pair of teams, and each season is
solved by itself from these sums, all seasons side by side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.functions.numbers import round_half_up

_SOLVED = "season string, team string, matches bigint, rating double, home_advantage double"


def _solve(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season from its pairs of teams (``games``, sum of ``goals``).

    Conjugate gradients need the pairs only, never a matrix of all teams. The home
    advantage is the mean of what the ratings leave, so it is taken out of the equations.
    """
    teams, place = np.unique(np.concatenate([pairs["home_team"], pairs["away_team"]]).astype(str), return_inverse=True)
    home, away = place[:len(pairs)], place[len(pairs):]
    games, goals = pairs["games"].to_numpy(float), pairs["goals"].to_numpy(float)

    def per_team(values: np.ndarray) -> np.ndarray:
        return np.bincount(home, values, len(teams)) - np.bincount(away, values, len(teams))

    def left(ratings: np.ndarray) -> np.ndarray:
        gaps = games * (ratings[home] - ratings[away])
        return per_team(gaps - games * gaps.sum() / games.sum()) + ratings

    ratings = np.zeros(len(teams))
    rest = per_team(goals - games * goals.sum() / games.sum())
    step, size = rest.copy(), rest @ rest
    # No eigenvalue is below 1, so the error is never larger than what is left of the equations.
    for _ in range(20 * len(teams) + 100):
        if size <= 1e-22:
            break
        image = left(step)
        part = size / (step @ image)
        ratings += part * step
        rest -= part * image
        step, size = rest + (rest @ rest) / size * step, rest @ rest
    advantage = (goals - games * (ratings[home] - ratings[away])).sum() / games.sum()
    # A match of a team against itself is one match of that team.
    matches = np.bincount(home, games, len(teams)) + np.bincount(away, games * (home != away), len(teams))
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team": teams, "matches": matches.astype(np.int64),
                         "rating": ratings, "home_advantage": advantage})


def team_strength_ratings(results: DataFrame) -> DataFrame:
    """Rating of every team per season, in goals against an average team, over all its
    championships, with the season's home advantage.

    ``results`` is silver finished matches; those without a season, a team or a score
    don't count. A season's group holds one row per pair of teams that met, however
    many matches they played.
    """
    pairs = results.dropna(subset=["season", "home_team", "away_team", "home_score", "away_score"]).groupBy(
        "season", "home_team", "away_team",
    ).agg(F.count(F.lit(1)).alias("games"), F.sum(F.col("home_score") - F.col("away_score")).alias("goals"))
    return pairs.groupBy("season").applyInPandas(_solve, _SOLVED).select(
        "season", "team", "matches", round_half_up(F.col("rating"), 4).alias("rating"),
        round_half_up(F.col("home_advantage"), 4).alias("home_advantage"))
