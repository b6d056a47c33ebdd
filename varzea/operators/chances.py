"""Points that the chances of a match deserved.

Home and away goals are taken as independent Poisson variables with the expected goals
as means. The probabilities of one score after the other are summed per match, in
logarithms, so that no mean is too large for the first term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _win_and_draw(mine: str, other: str) -> str:
    """SQL for a struct with the probabilities of more goals than the ``other`` side (``win``) and of equal goals (``draw``)."""
    # Goals beyond twelve standard deviations and thirty more add less than a double can show.
    most = f"cast(ceil(greatest({mine}, {other}) + 12 * sqrt(greatest({mine}, {other})) + 30) as int)"

    def next_log(log: str, mean: str) -> str:
        return f"if(k = 0, -{mean}, s.{log} + coalesce(ln({mean}), -1e9D) - ln(k))"

    # ``below``: probability that the other side scores less than k.
    step = (
        f"transform(array(named_struct('m', {next_log('m', mine)}, 'o', {next_log('o', other)})), t -> named_struct("
        "'m', t.m, 'o', t.o, 'below', s.below + exp(t.o), 'win', s.win + exp(t.m) * s.below, "
        "'draw', s.draw + exp(t.m + t.o)))[0]"
    )
    return f"aggregate(sequence(0, {most}), named_struct('m', 0D, 'o', 0D, 'below', 0D, 'win', 0D, 'draw', 0D), (s, k) -> {step})"


def expected_points_table(matches: DataFrame) -> DataFrame:
    """Points won and points deserved per championship, season and team.

    ``matches`` is the match table; those without both scores or both expected goals,
    or with negative expected goals, don't count.
    """
    xg = ("expected_goals_xg_home", "expected_goals_xg_away")
    counted = matches.dropna(subset=["home_score", "away_score", *xg]).where(f"{xg[0]} >= 0 and {xg[1]} >= 0").select(
        "championship", "season", "home_team", "away_team", "home_score", "away_score",
        *[F.col(c).cast("double").alias(name) for c, name in zip(xg, ("xh", "xa"))])

    def side(team: str, scored: str, conceded: str, mine: str, other: str) -> str:
        return (f"named_struct('team', {team}, 'points', if({scored} > {conceded}, 3L, if({scored} = {conceded}, 1L, 0L)), "
                f"'chance', {_win_and_draw(mine, other)})")

    sides = counted.select("championship", "season", F.expr(
        f"inline(array({side('home_team', 'home_score', 'away_score', 'xh', 'xa')}, "
        f"{side('away_team', 'away_score', 'home_score', 'xa', 'xh')}))"))
    return sides.groupBy("championship", "season", "team").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("points").alias("points"),
        F.sum(3 * F.col("chance.win") + F.col("chance.draw")).alias("expected_points"))
