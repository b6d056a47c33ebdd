"""Projection of running league tables to the end of their announced fixtures.

Expected points are sums. The chance of finishing first depends on how all fixtures
of a table fall together, so it is simulated. The season ends of a table are drawn in
blocks that run side by side, and Spark sums how often each team came first. Table and
block number seed the generator: a rerun gives the same chances.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.session import work_root

TABLE = ["championship", "season"]
#: Simulated season ends per table. The standard error is at most 0.5 / sqrt(40,000) = 0.0025.
SIMULATIONS = 40_000
_BLOCK = 2_000


def outcome_shares(matches: DataFrame, championships: DataFrame) -> DataFrame:
    """Shares of home wins, draws and away wins of each of ``championships`` over all
    seasons; one without matches takes those of all matches."""
    def share(result: str, name: str):
        return F.avg((F.col("match_result") == result).cast("double")).alias(name)

    shares = [share("Home Win", "p_home"), share("Draw", "p_draw"), share("Away Win", "p_away")]
    own = matches.groupBy(F.col("championship").alias("_own")).agg(*shares)
    overall = matches.agg(*[s.alias(f"all_{i}") for i, s in enumerate(shares)])
    found = championships.join(own, F.col("championship").eqNullSafe(F.col("_own")), "left").join(F.broadcast(overall))
    return found.select("championship", *[
        F.coalesce(F.col(p), F.col(f"all_{i}"), F.lit(1 / 3)).alias(p) for i, p in enumerate(("p_home", "p_draw", "p_away"))])


def _firsts(table: pd.DataFrame) -> pd.DataFrame:
    """How often each team of one table ranks first in one block of simulated season ends.

    Rows are teams (``team``, ``points``, ``goal_difference``) with the fixtures they
    play at home (``away_teams``), the outcome shares and the block's number.
    """
    table = table.assign(_none=table["team"].isna()).sort_values(
        ["goal_difference", "_none", "team"], ascending=[False, True, True], kind="stable").reset_index(drop=True)
    place = {team: i for i, team in enumerate(table["team"])}
    games = [(i, place[away]) for i, row in enumerate(table["away_teams"]) if row is not None for away in sorted(row)]
    p_home, p_draw = table["p_home"].iloc[0], table["p_draw"].iloc[0]
    name = "\n".join(str(table[c].iloc[0]) for c in [*TABLE, "block"])
    rng = np.random.default_rng(zlib.crc32(name.encode()))
    points = np.repeat(table["points"].to_numpy(np.int64)[:, None], _BLOCK, axis=1)
    for home, away in games:
        drawn = rng.random(_BLOCK)
        wins, draws = drawn < p_home, (drawn >= p_home) & (drawn < p_home + p_draw)
        points[home] += 3 * wins + draws
        points[away] += 3 * ~(wins | draws) + draws
    # Rows are in tie-break order, and argmax takes the first of equals.
    return table.assign(firsts=np.bincount(points.argmax(axis=0), minlength=len(table)))[[*TABLE, "team", "firsts"]]


def project_standings(performance: DataFrame, matches: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Expected final points and chance of finishing first per team of each table with
    open ``fixtures`` (championship, season, home_team, away_team).

    ``performance`` is team performance and ``matches`` the match table. Equal points
    are ranked by present goal difference, then team name.
    """
    work_root(fixtures.sparkSession)
    open_tables = fixtures.select(*[F.col(c).alias(f"_{c}") for c in TABLE]).distinct()
    shares = outcome_shares(matches, fixtures.select("championship").distinct()).withColumnRenamed("championship", "_of")
    played = performance.join(
        open_tables, F.col("championship").eqNullSafe(F.col("_championship")) & F.col("season").eqNullSafe(F.col("_season")),
        "left_semi",
    ).select(*TABLE, "team", F.col("total_points").alias("points"), "goal_difference",
             F.lit(0).alias("at_home"), F.lit(0).alias("away"), F.lit(None).cast("string").alias("opponent"))

    def side(team: str, at_home: int, opponent):
        return F.struct(F.col(team).alias("team"), F.lit(0).cast("long").alias("points"),
                        F.lit(0).cast("long").alias("goal_difference"), F.lit(at_home).alias("at_home"),
                        F.lit(1 - at_home).alias("away"), opponent.cast("string").alias("opponent"))

    to_play = fixtures.select(*TABLE, F.inline(F.array(
        side("home_team", 1, F.col("away_team")), side("away_team", 0, F.lit(None)))))
    teams = played.unionByName(to_play).groupBy(*TABLE, "team").agg(
        F.sum("points").alias("points"), F.sum("goal_difference").alias("goal_difference"),
        F.sum("at_home").alias("at_home"), F.sum("away").alias("away"), F.collect_list("opponent").alias("away_teams"),
    ).join(shares, F.col("championship").eqNullSafe(F.col("_of"))).drop("_of")
    expected = F.col("points") + F.col("at_home") * (3 * F.col("p_home") + F.col("p_draw")) \
        + F.col("away") * (3 * F.col("p_away") + F.col("p_draw"))
    table = teams.withColumn("expected_points", expected).withColumn("remaining", F.col("at_home") + F.col("away"))
    columns = [*TABLE, "team", "points", "goal_difference", "remaining", "expected_points", "first_chance"]

    blocks = SIMULATIONS // _BLOCK
    table = table.checkpoint()
    firsts = table.select(
        *TABLE, "team", "points", "goal_difference", "away_teams", "p_home", "p_draw",
        F.explode(F.sequence(F.lit(1), F.lit(blocks))).alias("block"),
    ).groupBy(*TABLE, "block").applyInPandas(_firsts, "championship string, season string, team string, firsts bigint")
    chances = firsts.groupBy(*[F.col(c).alias(f"_{c}") for c in (*TABLE, "team")]).agg(
        (F.sum("firsts") / (blocks * _BLOCK)).alias("first_chance"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*TABLE, "team")]
    return table.join(chances, same).select(*columns)
