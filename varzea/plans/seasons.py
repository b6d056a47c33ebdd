"""The match table stored season by season, refreshed where landed data changes it."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.operators import gold, quality
from varzea.operators.layers import silver_layers
from varzea.operators.merge import by_keys
from varzea.session import new_run_dir
from varzea.sources import tables
from varzea.sources.store import folder_names, latest_version, replace_table, write_table

FIRST_LOAD = "2025-12-01 00:00:00"
FEEDS = ("results", "calendar", "statistics")


def season_folder(table: str, season: str) -> str:
    """Folder of one season's matches; any text can be a season."""
    return f"{table}/season={quote(season, safe='')}"


def stored_matches(spark: SparkSession, table: str, season: str | None = None) -> DataFrame | None:
    """The stored matches, of one season if given; None if there are none. Only that season's files are read."""
    folders = [season_folder(table, season)] if season is not None else [f"{table}/{n}" for n in folder_names(spark, table, "season=")]
    paths = [p for p in (latest_version(spark, f) for f in folders) if p]
    return spark.read.parquet(*paths) if paths else None


def refresh_seasons(feeds: dict[str, DataFrame], table: str, since: str | None = None) -> DataFrame:
    """Merge what landed from ``since`` on (everything if None) into the match table in the folder ``table``.

    ``feeds`` are the landed results, calendar and statistics, old rows included; only matches with a new row
    are computed again. Results that fail a quality rule leave the table or stay out of it, and are added
    to ``<table>-rejected`` with the rules they fail. A season in which no match changes isn't written.

    Returns one row per season: matches before and after, changed matches, and whether it was rewritten.
    """
    spark = feeds["results"].sparkSession
    landed = [f.where(F.col("landed_at") >= F.lit(since).cast("timestamp_ntz")) if since else f for f in feeds.values()]
    run = new_run_dir(spark, "season-refresh")
    touched = write_table(landed[0].select("id").union(landed[1].select("id")).union(landed[2].select("id")).distinct(), f"{run}/touched")
    layers = silver_layers(*[by_keys(feeds[name], touched, ["id"], "left_semi") for name in FEEDS])
    results = layers["silver_finished_matches"]
    failing = results.withColumn("failed_rules", quality.failed_rules()).where("size(failed_rules) > 0")
    failing.write.mode("append").parquet(f"{table}-rejected")
    fresh = write_table(
        gold.matches_complete(quality.expect_or_drop(results), layers["typed_statistics"], layers["silver_calendar"]), f"{run}/fresh")

    stored = stored_matches(spark, table)
    old = fresh.limit(0) if stored is None else stored
    both = by_keys(old, touched.select(F.col("id").alias("match_id")), ["match_id"], "left_semi").withColumn("_new", F.lit(0)).unionByName(
        fresh.withColumn("_new", F.lit(1)))
    row = F.struct(*fresh.columns)
    changed = write_table(both.groupBy("season", "match_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(row).alias("a"), F.max(row).alias("b")).where("n = 1 or not a <=> b").select("season", "match_id"), f"{run}/changed")

    before = {r["season"]: r["count"] for r in old.groupBy("season").count().collect()}
    counts = {r["season"]: r["count"] for r in changed.groupBy("season").count().collect()}
    report = []
    for season in sorted(before.keys() | counts.keys()):
        after = before.get(season, 0)
        if season in counts:  # one write per changed season
            mine = changed.where(F.col("season") == season)
            kept = by_keys(old.where(F.col("season") == season), mine, ["match_id"], "left_anti")
            added = by_keys(fresh.where(F.col("season") == season), mine, ["match_id"], "left_semi")
            after = replace_table(kept.unionByName(added), season_folder(table, season)).count()
        report.append((season, before.get(season, 0), after, counts.get(season, 0), season in counts))
    return spark.createDataFrame(
        report, "season string, matches_before bigint, matches_after bigint, changed_matches bigint, rewritten boolean")


def refresh_changed_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load what landed before ``FIRST_LOAD``, then refresh with the rest; returns the refresh's report."""
    feeds = {"results": tables.results_feed(spark, data_dir), "calendar": tables.fixtures_feed(spark, data_dir),
             "statistics": tables.stats_feed(spark, data_dir)}
    table = f"{new_run_dir(spark, 'seasons')}/matches"
    early = F.col("landed_at") < F.lit(FIRST_LOAD).cast("timestamp_ntz")
    refresh_seasons({name: feed.where(early) for name, feed in feeds.items()}, table)
    return refresh_seasons(feeds, table, FIRST_LOAD)
