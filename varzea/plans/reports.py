"""Report jobs over a data folder, with the default league and season.

Defaults name the flagship competition of the bundled example data; every job
accepts other parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.operators import chances, gold, layers, predict, profiles, projection, ratings, reports, similarity, summaries
from varzea.operators.merge import by_keys
from varzea.plans.gold import feed_layers, match_table
from varzea.session import table_folder
from varzea.sources import tables
from varzea.sources.store import replace_table

CHAMPIONSHIP = "Liga Suprema Valdoriana"
SEASON = "2024/2025"
STANDINGS_DAY = "2025-02-15"

#: The statistics that reports on expected goals read.
XG = ("expected_goals_xg",)


def league_table(spark: SparkSession, data_dir: str, championship: str = CHAMPIONSHIP,
                 season: str = SEASON, k: int = 20) -> DataFrame:
    """Top ``k`` of one league season by points, then goal difference."""
    perf = gold.team_performance(match_table(spark, data_dir, ()))
    return reports.league_table(perf, championship, season, k)


def league_tables_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings of every championship and season."""
    return reports.league_tables_all(gold.team_performance(match_table(spark, data_dir, ())))


def standings_as_of(spark: SparkSession, data_dir: str, championship: str = CHAMPIONSHIP,
                    season: str = SEASON, as_of: str = STANDINGS_DAY) -> DataFrame:
    """Standings of one league season as they stood at the end of ``as_of``."""
    return reports.standings_as_of(match_table(spark, data_dir, ()), championship, season, as_of)


def xg_overperformers(spark: SparkSession, data_dir: str, season: str = SEASON,
                      min_matches: int = 10, k: int = 10) -> DataFrame:
    """Top ``k`` teams of a season by mean goals-minus-xG surplus."""
    return reports.xg_overperformers(gold.xg_analysis(match_table(spark, data_dir, XG)), season, min_matches, k)


def most_played_pair(matches: DataFrame) -> tuple[str, str]:
    """The two teams that met most often (either orientation), names in order.

    Returns one bounded row to the Spark driver: the pair is a parameter of a report,
    not data.
    """
    a = F.least("home_team", "away_team")
    b = F.greatest("home_team", "away_team")
    row = (
        matches.where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
        .groupBy(a.alias("a"), b.alias("b"))
        .count()
        .orderBy(F.col("count").desc(), "a", "b")
        .first()
    )
    return (row["a"], row["b"]) if row else ("", "")


def rivalry_summary(spark: SparkSession, data_dir: str, team_a: str | None = None,
                    team_b: str | None = None) -> DataFrame:
    """All meetings of two teams; without names, the most frequent pairing."""
    matches = match_table(spark, data_dir, ())
    if team_a is None or team_b is None:
        team_a, team_b = most_played_pair(matches)
    return reports.rivalry_summary(matches, team_a, team_b)


def season_kpis(spark: SparkSession, data_dir: str, championship: str = CHAMPIONSHIP,
                season: str = SEASON) -> DataFrame:
    """Headline figures of one league season."""
    return reports.season_kpis(match_table(spark, data_dir, XG), championship, season)


def competition_season_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of every championship and season."""
    return reports.competition_season_kpis(match_table(spark, data_dir, XG))


def season_kpis_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``competition_season_kpis`` with estimated distinct counts."""
    return reports.competition_season_kpis(match_table(spark, data_dir, XG), approximate=True)


def statistics_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of matches with statistics and with xG per championship and season."""
    with_statistics = tables.stats_feed(spark, data_dir).select("id", "date", "landed_at")
    return reports.statistics_coverage(
        match_table(spark, data_dir, XG), layers.silver_statistics(layers.bronze_statistics(layers.raw_table(with_statistics))))


def predict_match_outcome(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Outcome probabilities of the scheduled fixtures not yet played.

    Ratings use the finished matches kicked off up to ``as_of`` (default: the
    latest finished kick-off); fixtures are calendar matches after it without
    a result.
    """
    lay = feed_layers(spark, data_dir)
    matches = replace_table(match_table(spark, data_dir, XG), table_folder(spark, data_dir, "prediction/matches"))
    if as_of is None:
        latest = matches.where(F.col("home_score").isNotNull()).agg(F.max("match_datetime")).first()[0]
        cutoff = F.lit(latest).cast("timestamp_ntz")
    else:
        cutoff = F.lit(as_of).cast("timestamp_ntz")
    played = predict.finished_before(matches, cutoff)
    fixtures = lay["silver_calendar"].where(F.col("match_datetime") > cutoff).join(
        lay["silver_finished_matches"].select("match_id"), "match_id", "left_anti"
    )
    return predict.predict_match_outcome(played, fixtures)


def team_form(spark: SparkSession, data_dir: str, as_of: str = STANDINGS_DAY) -> DataFrame:
    """Last five results of every team and season as of a day, and the points from them."""
    return reports.team_form(match_table(spark, data_dir, ()), as_of)


def statistic_outcome_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each match statistic goes with the goal difference, per championship."""
    results = layers.silver_finished_matches(layers.bronze_results(layers.raw_table(tables.results_feed(spark, data_dir))))
    return reports.statistic_outcome_correlation(results, layers.raw_table(tables.stats_feed(spark, data_dir)))


def project_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected final points and title chances of every league season with announced fixtures."""
    matches = replace_table(match_table(spark, data_dir, ()), table_folder(spark, data_dir, "projection/matches"))
    landed = tables.fixtures_feed(spark, data_dir)
    day = F.to_date("landed_at")
    latest = landed.join(landed.agg(F.max(day).alias("_day")), day == F.col("_day"), "left_semi")
    announced = by_keys(layers.raw_table(latest), matches.withColumnRenamed("match_id", "id"), ["id"], "left_anti")
    fixtures = announced.select(
        F.col("Campeonato").alias("championship"), F.col("temporada").alias("season"),
        *[F.trim(F.substring_index(F.col(c), "\n", 1)).alias(name)
          for c, name in (("time_casa", "home_team"), ("time_visitante", "away_team"))])
    return projection.project_standings(gold.team_performance(matches), matches, fixtures)


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal-difference ratings of all teams per season, adjusted for opponents and venue."""
    results = layers.silver_finished_matches(layers.bronze_results(layers.raw_table(tables.results_feed(spark, data_dir))))
    return ratings.team_strength_ratings(results)


def expected_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points won and points deserved by expected goals, per team of every league season."""
    return chances.expected_points_table(match_table(spark, data_dir, XG))


def yearly_kpis_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly headline figures per country from the stored daily summaries."""
    stored = replace_table(summaries.daily_summaries(match_table(spark, data_dir, ("expected_goals_xg",))),
                           table_folder(spark, data_dir, "gold/daily_summaries"))
    return summaries.yearly_kpis(stored)


def team_metric_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's mean and percentile in every landed statistic, from the stored statistics of each match."""
    results = layers.silver_finished_matches(layers.bronze_results(layers.raw_table(tables.results_feed(spark, data_dir))))
    stored = replace_table(profiles.match_statistics(results, layers.raw_table(tables.stats_feed(spark, data_dir))),
                           table_folder(spark, data_dir, "silver/match_statistics"))
    return profiles.team_metric_profiles(stored)


def similar_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every team of a season the five of other teams, anywhere, that play most like it."""
    return similarity.similar_teams(team_metric_profiles(spark, data_dir))
