"""Small daily summaries of the match table, and yearly figures that come from them alone.

A day's summary holds sums and two sketches, one of the teams and one of the total
expected goals. Summaries of any days combine in any order, so a year over a long history costs
a few rows a day, and a corrected match changes the summary of its own day only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Registers of the team sketch as a power of two: a standard error of 0.8%.
TEAM_BITS = 14


def daily_summaries(matches: DataFrame) -> DataFrame:
    """One row per country and day of ``match_datetime``; matches without a kick-off are left out."""
    return matches.where("match_datetime is not null").groupBy("country", F.to_date("match_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("total_goals").alias("goals"), F.count("total_goals").alias("scored_matches"),
        F.sum(F.col("total_xg").cast("decimal(20, 6)")).alias("xg"), F.count("total_xg").alias("xg_matches"),
        F.hll_sketch_agg("home_team", TEAM_BITS).alias("teams"),
        F.kll_sketch_agg_double(F.col("total_xg")).alias("xg_values"),
    )


def yearly_kpis(summaries: DataFrame) -> DataFrame:
    """Headline figures per country and calendar year. Teams and the median are estimates, the rest is exact."""
    year = summaries.groupBy("country", F.year("day").alias("year")).agg(
        F.sum("matches").alias("total_matches"), F.sum("goals").alias("total_goals"), F.sum("scored_matches").alias("_scored"),
        F.sum("xg").cast("double").alias("_xg"), F.sum("xg_matches").alias("_xg_matches"),
        F.hll_union_agg("teams").alias("_teams"), F.kll_merge_agg_double("xg_values").alias("_values"))
    return year.select(
        "country", "year", "total_matches", "total_goals",
        F.try_divide(F.col("total_goals").cast("double"), "_scored").alias("avg_goals_per_match"),
        F.try_divide("_xg", "_xg_matches").alias("avg_xg_per_match"),
        F.hll_sketch_estimate("_teams").alias("total_teams"),
        F.when(F.col("_xg_matches") > 0, F.kll_sketch_get_quantile_double("_values", F.lit(0.5))).alias("median_total_xg"),
    )
