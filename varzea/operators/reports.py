"""Reports over the gold tables: standings, KPIs, rivalries and xG rankings.

Standings of every competition are one window partitioned by (championship,
season), whose groups hold a season's teams only. Top-k reports use
``orderBy().limit(k)`` so Spark keeps k rows per task before merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varzea.functions.dates import day_end
from varzea.functions.numbers import round_half_up, statistic_value_sql
from varzea.operators.gold import team_performance, team_sides


def standings_order() -> tuple[Column, ...]:
    """Points and goal difference descending, then team and country ascending."""
    return (
        F.col("total_points").desc(),
        F.col("goal_difference").desc(),
        F.col("team").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
    )


def points_per_game() -> Column:
    return F.when(F.col("total_games") != 0, round_half_up(F.col("total_points") / F.col("total_games"), 2))


def _numbered(top: DataFrame, order) -> DataFrame:
    """Number an already limited frame 1..k in ``order`` (k rows, one task)."""
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def league_table(performance: DataFrame, championship: str, season: str, k: int = 20) -> DataFrame:
    """Top ``k`` teams of one championship and season by points, then goal difference."""
    rows = performance.where((F.col("championship") == championship) & (F.col("season") == season))
    order = standings_order()
    top = rows.orderBy(*order).limit(k)
    return _numbered(top, order).select(
        "position", "team", "total_games", "total_wins", "total_draws", "total_losses",
        "total_points", "goal_difference", points_per_game().alias("points_per_game"),
    ).orderBy("position")


def league_tables_all(performance: DataFrame) -> DataFrame:
    """Full standings of every championship and season, with positions."""
    w = Window.partitionBy("championship", "season").orderBy(*standings_order())
    return performance.select(
        "championship", "season", F.row_number().over(w).cast("int").alias("position"),
        "team", "country", "total_games", "total_points", "goal_difference",
        points_per_game().alias("points_per_game"),
    )


def standings_as_of(matches: DataFrame, championship: str, season: str, as_of) -> DataFrame:
    """Standings of one championship season counting matches up to the end of ``as_of``."""
    played = matches.where(
        (F.col("championship") == championship)
        & (F.col("season") == season)
        & (F.col("match_datetime") <= day_end(as_of))
    )
    perf = team_performance(played)
    w = Window.partitionBy("championship", "season").orderBy(*standings_order())
    return perf.select(
        F.row_number().over(w).cast("int").alias("position"),
        "team", "country", "total_games", "total_points", "goal_difference",
        points_per_game().alias("points_per_game"),
    )


def xg_overperformers(xg: DataFrame, season: str, min_matches: int = 10, k: int = 10) -> DataFrame:
    """Teams of one season, across championships, by their mean goals-minus-xG
    surplus averaged over the venues they played at."""
    sides = xg.where(F.col("season") == season).select(
        F.inline(
            F.array(
                F.struct(F.col("home_team").alias("team"), F.lit(True).alias("home"),
                         F.col("xg_overperformance_home").alias("surplus")),
                F.struct(F.col("away_team").alias("team"), F.lit(False).alias("home"),
                         F.col("xg_overperformance_away").alias("surplus")),
            )
        )
    )
    per_team = sides.groupBy("team").agg(
        F.avg(F.when(F.col("home"), F.col("surplus"))).alias("h"),
        F.count(F.when(F.col("home"), 1)).alias("nh"),
        F.avg(F.when(~F.col("home"), F.col("surplus"))).alias("a"),
        F.count(F.when(~F.col("home"), 1)).alias("na"),
    )
    known = F.col("h").isNotNull().cast("int") + F.col("a").isNotNull().cast("int")
    mean = F.when(known > 0, (F.coalesce("h", F.lit(0.0)) + F.coalesce("a", F.lit(0.0))) / known)
    scored = per_team.select(
        "team",
        round_half_up(mean, 2).alias("xg_overperformance"),
        (F.col("nh") + F.col("na")).alias("total_matches"),
    ).where(F.col("total_matches") >= min_matches)
    order = (F.col("xg_overperformance").desc_nulls_last(), F.col("team").asc_nulls_last())
    top = scored.orderBy(*order).limit(k)
    return _numbered(top, order).select("position", "team", "xg_overperformance", "total_matches").orderBy("position")


def rivalry_summary(matches: DataFrame, team_a: str, team_b: str) -> DataFrame:
    """Every meeting of two teams, one row per home/away orientation."""
    h, a = F.col("home_team"), F.col("away_team")
    met = matches.where(((h == team_a) & (a == team_b)) | ((h == team_b) & (a == team_a)))
    return met.groupBy("home_team", "away_team").agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.count(F.when(F.col("match_result") == "Home Win", 1)).alias("home_wins"),
        F.count(F.when(F.col("match_result") == "Away Win", 1)).alias("away_wins"),
        F.count(F.when(F.col("match_result") == "Draw", 1)).alias("draws"),
        F.avg("total_goals").alias("avg_goals"),
    )


def _kpi_columns(approximate: bool) -> list[Column]:
    if approximate:
        matches = F.hll_sketch_estimate(F.hll_sketch_agg("match_id", F.lit(14)))
        teams = F.hll_sketch_estimate(F.hll_sketch_agg("home_team", F.lit(14)))
    else:
        matches = F.count_distinct("match_id")
        teams = F.count_distinct("home_team")
    return [
        matches.alias("total_matches"),
        F.sum("total_goals").cast("bigint").alias("total_goals"),
        round_half_up(F.avg("total_goals"), 2).alias("avg_goals_per_match"),
        round_half_up(F.avg("total_xg"), 2).alias("avg_xg_per_match"),
        teams.alias("total_teams"),
    ]


def season_kpis(matches: DataFrame, championship: str, season: str) -> DataFrame:
    """One row of headline figures for one championship season (also when empty)."""
    rows = matches.where((F.col("championship") == championship) & (F.col("season") == season))
    return rows.agg(*_kpi_columns(False))


def competition_season_kpis(matches: DataFrame, approximate: bool = False) -> DataFrame:
    """Headline figures of every championship and season. With ``approximate``
    the two distinct counts are HyperLogLog++ estimates (1% relative standard
    deviation), which merge per task instead of shuffling every distinct key."""
    return matches.groupBy("championship", "season").agg(*_kpi_columns(approximate))


def statistics_coverage(matches: DataFrame, statistics_ids: DataFrame) -> DataFrame:
    """Share of matches with a statistics row and with both xG values."""
    ids = statistics_ids.select("match_id").distinct().withColumn("_has_stats", F.lit(True))
    joined = matches.join(ids, "match_id", "left")
    out = joined.groupBy("championship", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("_has_stats"), 1)).alias("with_statistics"),
        F.count(
            F.when(F.col("expected_goals_xg_home").isNotNull() & F.col("expected_goals_xg_away").isNotNull(), 1)
        ).alias("with_xg"),
    )
    return out.withColumn(
        "coverage_pct", round_half_up(F.col("with_statistics") * 100 / F.col("matches"), 2)
    )


def team_form(matches: DataFrame, as_of: str, last: int = 5) -> DataFrame:
    """Results of each team's ``last`` matches of a season up to the end of ``as_of``,
    oldest first ('LDWW'), and the points from them, over all championships."""
    played = team_sides(matches.where(F.col("match_datetime") <= day_end(as_of)), (), keep=("match_datetime",))
    sides = played.select(
        "team", "season", F.upper(F.substring("outcome", 1, 1)).alias("letter"),
        F.struct("match_datetime", "match_id", F.col("location") == "away").alias("_order"),
    )
    # Spark keeps the first rows of each group before the shuffle already.
    latest_first = Window.partitionBy("team", "season").orderBy(F.col("_order").desc())
    recent = sides.withColumn("_rank", F.row_number().over(latest_first)).where(F.col("_rank") <= last)
    letters = F.transform(F.array_sort(F.collect_list(F.struct("_order", "letter"))), lambda x: x["letter"])
    return recent.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("matches"), F.array_join(letters, "").alias("form"),
        F.sum(F.when(F.col("letter") == "W", 3).when(F.col("letter") == "D", 1).otherwise(0)).alias("form_points"),
    )


def statistic_outcome_correlation(results: DataFrame, statistics: DataFrame) -> DataFrame:
    """Pearson correlation of each statistic's home-minus-away value with the goal
    difference, per championship.

    ``results`` is silver finished matches, ``statistics`` one landed row per id. Every
    metric with a home and an away column is taken, known or not. The correlation is
    null with fewer than two matches or where either difference never varies.
    """
    stems = [c.removesuffix("_home") for c in statistics.columns
             if c.endswith("_home") and f"{c.removesuffix('_home')}_away" in statistics.columns]
    scored = results.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).select(
        "match_id", "championship", (F.col("home_score") - F.col("away_score")).alias("goals"))
    shown = F.array(*[F.struct(F.lit(s).alias("metric"), F.col(f"{s}_home").alias("home"), F.col(f"{s}_away").alias("away"))
                      for s in stems])
    long = scored.join(statistics, F.col("match_id") == F.col("id")).select("championship", "goals", F.inline(shown))

    def value(side: str) -> str:  # decimals, so that equal differences compare as equal
        return f"try_cast({statistic_value_sql(side, 'double')} AS DECIMAL(28,9))"

    pairs = long.select("championship", "metric", "goals", F.expr(f"{value('home')} - {value('away')}").alias("lead"))
    goals = F.when(F.col("lead").isNotNull(), F.col("goals"))
    lead = F.col("lead").cast("double")
    varies = (F.min("lead") < F.max("lead")) & (F.min(goals) < F.max(goals))
    return pairs.groupBy("championship", "metric").agg(
        F.count("lead").alias("matches"),
        F.when(varies, F.covar_pop(lead, goals)).alias("_together"),
        (F.stddev_pop(lead) * F.stddev_pop(goals)).alias("_apart"),
    ).select("championship", "metric", "matches",
             F.round(F.when(F.col("_together").isNotNull(), F.col("_together") / F.col("_apart")), 6).alias("correlation"))
