"""Team standings kept as sums, so that a match can be taken out again.

A match adds one share to each of its two teams. All measures are whole numbers or
decimals, which add and subtract without rounding: a corrected match is taken out by
adding its old share with the sign turned, however often that happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.functions.numbers import round_half_up
from varzea.operators.gold import team_sides

GROUP = ("team", "championship", "season", "country")
_COUNTS = {
    "games_home": "location = 'home'", "games_away": "location = 'away'",
    "total_wins": "outcome = 'win'", "total_draws": "outcome = 'draw'", "total_losses": "outcome = 'loss'",
}
_GOALS = {"total_goals_scored": "scored", "total_goals_conceded": "conceded"}
_MEANS = ("possession", "xg", "shots_on_target", "total_shots")
_VENUES = ("home", "away")
#: Columns that a stored table needs besides the public ones to go on adding and subtracting.
SUMS = tuple(f"{part}_{mean}_{venue}" for mean in _MEANS for venue in _VENUES for part in ("sum", "n"))


def match_shares(matches: DataFrame, sign: int) -> DataFrame:
    """What each match adds to its two teams, times ``sign``."""
    sides = team_sides(matches, ("scored", "conceded", *_MEANS))
    share = {name: f"int({rule})" for name, rule in _COUNTS.items()}
    share |= {name: f"coalesce({goals}, 0)" for name, goals in _GOALS.items()}
    for mean in _MEANS:
        for venue in _VENUES:
            here = f"location = '{venue}' and {mean} is not null"
            share[f"sum_{mean}_{venue}"] = f"cast(if({here}, {mean}, 0) as decimal(24, 6))"
            share[f"n_{mean}_{venue}"] = f"int({here})"
    return sides.selectExpr(*GROUP, *[
        f"cast({sign} * {value} as {'decimal(24, 6)' if name.startswith('sum') else 'bigint'}) as {name}" for name, value in share.items()])


def with_standings(shares: DataFrame) -> DataFrame:
    """Standings of the teams with a match left, followed by the columns in ``SUMS``."""
    names = [c for c in shares.columns if c not in GROUP]
    total = shares.groupBy(*GROUP).agg(*[
        F.sum(n).cast("decimal(24, 6)" if n.startswith("sum") else "bigint").alias(n) for n in names])

    def mean(name: str):
        halves = [F.coalesce(F.expr(f"try_divide(double(sum_{name}_{v}), n_{name}_{v})"), F.lit(0.0)) for v in _VENUES]
        return round_half_up((halves[0] + halves[1]) / 2, 2).alias(f"avg_{name}")

    return total.where("games_home + games_away > 0").select(
        *GROUP, (F.col("games_home") + F.col("games_away")).alias("total_games"), *_COUNTS,
        (F.col("total_wins") * 3 + F.col("total_draws")).alias("total_points"), *_GOALS,
        (F.col("total_goals_scored") - F.col("total_goals_conceded")).alias("goal_difference"),
        *[mean(name) for name in _MEANS], *SUMS)


def from_sums(shares: DataFrame) -> DataFrame:
    """Standings with the columns of ``team_performance``."""
    return with_standings(shares).drop(*SUMS)
