"""Outcome prediction for scheduled fixtures from past results and statistics.

A Poisson rating model, fitted with two grouped aggregations:

* per championship and season, the mean home and away goals;
* per team, championship and season, attack and defence ratios: goals scored
  and conceded per game (blended with expected goals when the statistics
  have them), shrunk toward the league mean by ``prior_games`` pseudo-games,
  divided by that mean.

A fixture's expected goals are ``home mean x home attack x away defence`` and
``away mean x away attack x home defence``; the outcome probabilities sum the
two independent Poisson laws with SQL higher-order functions, so everything
stays in JVM expressions.

How far ratings foretell results differs between data sets. The probabilities are
therefore blended with the plain shares of home wins, draws and away wins, by the
weight that predicts the latest fifth of the finished matches best from the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varzea.operators.gold import team_sides

KEYS = ["championship", "season"]


def team_ratings(played: DataFrame, prior_games: float = 3.0,
                 xg_weight: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Attack and defence ratios per team, championship and season, and the
    leagues' mean home and away goals."""
    league = played.groupBy(*KEYS).agg(
        F.avg("home_score").alias("mu_home"), F.avg("away_score").alias("mu_away")
    ).withColumn("mu", (F.col("mu_home") + F.col("mu_away")) / 2)
    sides = team_sides(played, ("scored", "conceded", "xg", "xg_against"))
    attack_signal = F.when(F.col("xg").isNotNull(), (1 - xg_weight) * F.col("scored") + xg_weight * F.col("xg")) \
        .otherwise(F.col("scored"))
    defence_signal = F.when(
        F.col("xg_against").isNotNull(), (1 - xg_weight) * F.col("conceded") + xg_weight * F.col("xg_against")
    ).otherwise(F.col("conceded"))
    per_team = sides.groupBy("team", *KEYS).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(attack_signal).alias("attack_sum"),
        F.sum(defence_signal).alias("defence_sum"),
    )
    rated = per_team.join(league, KEYS)
    k = F.lit(prior_games)

    def ratio(total: str) -> Column:
        per_game = (F.col(total) + k * F.col("mu")) / (F.col("games") + k)
        return F.coalesce(F.try_divide(per_game, F.col("mu")), F.lit(1.0))

    return rated.select(
        "team", *KEYS, "games", ratio("attack_sum").alias("attack"), ratio("defence_sum").alias("defence"),
    ), league


OUTCOMES = {"p_home_win": "Home Win", "p_draw": "Draw", "p_away_win": "Away Win"}
#: Weights of the ratings that are tried against the plain shares.
BLENDS = tuple(i / 10 for i in range(11))


def _poisson(lam: str) -> Column:
    """Probabilities of 0, 1, 2, ... up to ``most`` goals."""
    return F.expr(f"aggregate(sequence(1, most), array(exp(-{lam})), "
                  f"(p, i) -> array_append(p, p[i - 1] * {lam} / i))")


def outcome_shares(played: DataFrame) -> dict[str, float]:
    """The share of each outcome among finished matches, one match of each added."""
    counts = played.agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(F.col("match_result") == result).alias(name) for name, result in OUTCOMES.items()]).first()
    return {name: (counts[name] + 1) / (counts["n"] + 3) for name in OUTCOMES}


def rating_weight(played: DataFrame, prior_games: float) -> float:
    """The blend with the lowest log loss on the latest fifth of ``played``; 0 without matches to try it on."""
    cut = played.agg(F.percentile_approx(F.unix_micros(F.col("match_datetime").cast("timestamp")), 0.8)).first()[0]
    if cut is None:
        return 0.0
    early = F.unix_micros(F.col("match_datetime").cast("timestamp")) <= cut
    past, recent = played.where(early), played.where(~early)
    shares = outcome_shares(past)
    tried = rated_outcomes(past, recent, prior_games).join(recent.select("match_id", "match_result"), "match_id")

    def loss(weight: float) -> Column:
        chances = [F.when(F.col("match_result") == result, weight * F.col(name) + (1 - weight) * shares[name])
                   for name, result in OUTCOMES.items()]
        return F.avg(-F.log(F.greatest(F.coalesce(*chances), F.lit(1e-12))))

    losses = tried.agg(*[loss(w).alias(str(w)) for w in BLENDS]).first()
    return 0.0 if losses[0] is None else min(zip(losses, BLENDS))[1]


def predict_match_outcome(played: DataFrame, fixtures: DataFrame, prior_games: float = 3.0) -> DataFrame:
    """Probabilities and predicted outcome for each fixture.

    ``played`` has match-table columns (finished matches with both scores) and is
    read several times, so pass a stored table; ``fixtures`` has match_id,
    championship, season, match_datetime, home_team, away_team.
    """
    weight, shares = rating_weight(played, prior_games), outcome_shares(played)
    out = rated_outcomes(played, fixtures, prior_games).withColumns(
        {name: weight * F.col(name) + (1 - weight) * share for name, share in shares.items()})
    best = F.greatest(*OUTCOMES)
    return out.withColumn(
        "predicted_outcome",
        F.when(F.col("p_home_win") == best, "Home Win").when(F.col("p_away_win") == best, "Away Win")
        .otherwise("Draw"),
    )


def rated_outcomes(played: DataFrame, fixtures: DataFrame, prior_games: float) -> DataFrame:
    """Expected goals and outcome probabilities of ``fixtures`` by the ratings alone.

    Teams or leagues without history get average ratings (1.0) and the overall
    mean goals.
    """
    ratings, league = team_ratings(played, prior_games)
    overall = played.agg(F.avg("home_score").alias("g_home"), F.avg("away_score").alias("g_away")).first()
    g_home = float(overall["g_home"] or 1.4)
    g_away = float(overall["g_away"] or 1.1)
    home = ratings.select(F.col("team").alias("home_team"), *KEYS,
                          F.col("attack").alias("home_attack"), F.col("defence").alias("home_defence"))
    away = ratings.select(F.col("team").alias("away_team"), *KEYS,
                          F.col("attack").alias("away_attack"), F.col("defence").alias("away_defence"))
    f = (
        fixtures.select("match_id", *KEYS, "match_datetime", "home_team", "away_team")
        .join(league.select(*KEYS, "mu_home", "mu_away"), KEYS, "left")
        .join(home, ["home_team", *KEYS], "left")
        .join(away, ["away_team", *KEYS], "left")
    )
    one = F.lit(1.0)
    lam_h = F.coalesce("mu_home", F.lit(g_home)) * F.coalesce("home_attack", one) * F.coalesce("away_defence", one)
    lam_a = F.coalesce("mu_away", F.lit(g_away)) * F.coalesce("away_attack", one) * F.coalesce("home_defence", one)
    probs = f.withColumn("lh", lam_h).withColumn("la", lam_a).withColumn(
        "most", F.expr("int(greatest(lh, la) + 10 * sqrt(greatest(lh, la)) + 15)")  # what is left is below 1e-9
    ).withColumn(
        "ph", _poisson("lh")).withColumn("pa", _poisson("la"))
    grid = probs.withColumn(
        "w_home",
        F.expr("aggregate(sequence(1, size(ph) - 1), 0D, (acc, i) -> acc + ph[i] * "
               "aggregate(slice(pa, 1, i), 0D, (s, x) -> s + x))"),
    ).withColumn(
        "w_draw", F.expr("aggregate(sequence(0, size(ph) - 1), 0D, (acc, i) -> acc + ph[i] * pa[i])")
    ).withColumn(
        "w_away",
        F.expr("aggregate(sequence(1, size(pa) - 1), 0D, (acc, j) -> acc + pa[j] * "
               "aggregate(slice(ph, 1, j), 0D, (s, x) -> s + x))"),
    )
    total = F.col("w_home") + F.col("w_draw") + F.col("w_away")
    return grid.select(
        "match_id", *KEYS, "match_datetime", "home_team", "away_team",
        F.round("lh", 3).alias("expected_home_goals"),
        F.round("la", 3).alias("expected_away_goals"),
        (F.col("w_home") / total).alias("p_home_win"),
        (F.col("w_draw") / total).alias("p_draw"),
        (F.col("w_away") / total).alias("p_away_win"),
    )


def finished_before(matches: DataFrame, as_of: Column) -> DataFrame:
    """Matches with both scores kicked off on or before ``as_of``."""
    return matches.where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull() & (F.col("match_datetime") <= as_of)
    )
