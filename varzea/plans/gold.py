"""Jobs that build the layered tables and the gold facts from a data folder.

Each job takes the folder holding the landed feeds, builds what it needs from
them and, where it publishes a table, writes it under the session's work
folder and returns it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varzea.operators import gold, layers
from varzea.registry import METRICS, SIDES
from varzea.session import table_folder
from varzea.sources import tables
from varzea.sources.store import replace_table


def feed_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Raw, bronze and silver tables of the three feeds (lazy plans)."""
    return layers.silver_layers(
        tables.results_feed(spark, data_dir),
        tables.fixtures_feed(spark, data_dir),
        tables.stats_feed(spark, data_dir),
    )


def match_table(spark: SparkSession, data_dir: str, statistics: tuple[str, ...] | None = None) -> DataFrame:
    """The central match table as a lazy plan over the feeds.

    The latest row of a key is picked whole, so columns are chosen before the
    pick: ``statistics`` names those that the caller needs (default: all), and
    the others are neither read nor shuffled and stay null.
    """
    stats = tables.stats_feed(spark, data_dir)
    if statistics is not None:
        wanted = {f"{m.raw}_{side}" for m in METRICS if m.silver in statistics for side in SIDES}
        stats = stats.select("id", "date", "landed_at", *[c for c in stats.columns if c in wanted])
    kickoffs = tables.fixtures_feed(spark, data_dir).select(
        "id", "data", "hora", "time_casa", "time_visitante", "landed_at")
    lay = layers.silver_layers(tables.results_feed(spark, data_dir), kickoffs, stats)
    return gold.matches_complete(lay["silver_finished_matches"], lay["typed_statistics"], lay["silver_calendar"])


def _publish(spark: SparkSession, data_dir: str, df: DataFrame, layer: str, name: str) -> DataFrame:
    return replace_table(df, table_folder(spark, data_dir, f"{layer}/{name}"))


def _publish_fact(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    matches = match_table(spark, data_dir, gold.FACT_STATISTICS[name])
    return _publish(spark, data_dir, gold.FACTS[name](matches), "gold", name)


def bronze_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze calendar: the nine fixture fields of the raw calendar, written."""
    return _publish(spark, data_dir, feed_layers(spark, data_dir)["bronze_calendar"], "bronze", "calendar")


def bronze_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze results: the eleven result fields of the raw results, written."""
    return _publish(spark, data_dir, feed_layers(spark, data_dir)["bronze_results"], "bronze", "results")


def bronze_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze statistics: id, date and the registry metrics per side, written."""
    return _publish(spark, data_dir, feed_layers(spark, data_dir)["bronze_statistics"], "bronze", "statistics")


def silver_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver statistics under English names (values still as displayed), written."""
    return _publish(spark, data_dir, feed_layers(spark, data_dir)["silver_statistics"], "silver", "fact_statistics")


def type_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed statistics: counts as int, xG-type values and possession as double."""
    return feed_layers(spark, data_dir)["typed_statistics"]


def silver_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver calendar table, written."""
    return _publish(spark, data_dir, feed_layers(spark, data_dir)["silver_calendar"], "silver", "fact_calendar")


def silver_finished_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver finished-matches table, written."""
    return _publish(spark, data_dir, feed_layers(spark, data_dir)["silver_finished_matches"], "silver", "fact_finished_matches")


def filter_lookback(spark: SparkSession, data_dir: str, as_of: str = "2025-12-14", days: int | None = 2) -> DataFrame:
    """Silver results of the lookback window ending ``as_of``."""
    return layers.filter_lookback(feed_layers(spark, data_dir)["silver_finished_matches"], as_of, days)


def matches_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold match table, written (overwritten on each refresh)."""
    return _publish(spark, data_dir, match_table(spark, data_dir), "gold", "dim_matches_complete")


def team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold team-performance table, written."""
    return _publish_fact(spark, data_dir, "fact_team_performance")


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold head-to-head table, written."""
    return _publish_fact(spark, data_dir, "fact_head_to_head")


def attack_defense_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold attack/defence table, written."""
    return _publish_fact(spark, data_dir, "fact_attack_defense_metrics")


def xg_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold expected-goals analysis table, written."""
    return _publish_fact(spark, data_dir, "fact_xg_analysis")


def refresh_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the match table from the current silver rows, then the four
    facts from the stored match table; each replaces its previous content.
    Returns the new match table."""
    return publish_gold(match_table(spark, data_dir), table_folder(spark, data_dir, "gold"))


def publish_gold(matches: DataFrame, folder: str) -> DataFrame:
    """Replace the match table and its four facts under ``folder``; returns the stored match table."""
    stored = replace_table(matches, f"{folder}/dim_matches_complete")
    for name, fact in gold.FACTS.items():
        replace_table(fact(stored), f"{folder}/{name}")
    return stored
