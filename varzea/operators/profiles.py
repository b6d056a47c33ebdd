"""Team profiles over every landed statistic, whichever the site shows.

A match's statistics are stored as one VARIANT value, so a statistic that the site
adds later needs no new column and no change to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varzea.functions.numbers import round_half_up, statistic_value_sql

_SHOWN = "map<string, struct<home: string, away: string>>"


def match_statistics(results: DataFrame, statistics: DataFrame) -> DataFrame:
    """Match, competition, teams and ``shown``, a VARIANT object from statistic to its home and away text.

    ``results`` is silver finished matches, ``statistics`` one landed row per id; every pair of
    ``<stem>_home`` and ``<stem>_away`` columns is taken, and values that are not shown are left out.
    """
    stems = [c.removesuffix("_home") for c in statistics.columns
             if c.endswith("_home") and f"{c.removesuffix('_home')}_away" in statistics.columns]
    pairs = ", ".join(f"struct('{s}' AS stem, struct(`{s}_home` AS home, `{s}_away` AS away) AS pair)" for s in stems)
    shown = f"to_variant_object(map_from_entries(filter(array({pairs}), x -> x.pair.home IS NOT NULL OR x.pair.away IS NOT NULL)))"
    return results.select("match_id", "championship", "season", "home_team", "away_team").join(
        statistics.select(F.col("id").alias("match_id"), F.expr(shown).alias("shown")), "match_id")


def team_metric_profiles(stored: DataFrame) -> DataFrame:
    """Mean of each statistic per team, championship and season, and its percentile among the other teams there.

    The percentile counts the teams with a lower mean and half of those with the same one; a team
    without others to compare with has none.
    """
    sides = stored.select("championship", "season", "home_team", "away_team", F.explode(F.col("shown").cast(_SHOWN)).alias("metric", "pair"))
    values = sides.select("championship", "season", "metric", F.inline(F.expr(
        "array(struct(home_team AS team, pair.home AS shown), struct(away_team AS team, pair.away AS shown))"))).select(
        "championship", "season", "team", "metric", F.expr(f"try_cast({statistic_value_sql('shown', 'double')} AS DECIMAL(28, 9))").alias("value"))
    group = ("championship", "season", "metric")
    means = values.where("value IS NOT NULL").groupBy(*group, "team").agg(
        F.count("value").alias("matches"), round_half_up(F.sum("value").cast("double") / F.count("value"), 4).alias("mean_value"))
    lower = F.rank().over(Window.partitionBy(*group).orderBy("mean_value")) - 1
    equal = F.count(F.lit(1)).over(Window.partitionBy(*group, "mean_value")) - 1
    others = F.count(F.lit(1)).over(Window.partitionBy(*group)) - 1
    return means.select(
        "championship", "season", "team", "metric", "matches", "mean_value",
        round_half_up(F.try_divide(100.0 * (lower + equal / 2), others), 2).alias("percentile"))
