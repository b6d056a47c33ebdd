"""End-to-end jobs: publishing the layered tables, clustering the match table,
feed snapshots and the daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.operators import gold
from varzea.operators.layers import layers_of_raw
from varzea.plans import crawl
from varzea.plans.audit import load_raw
from varzea.plans.gold import feed_layers, match_table, publish_gold
from varzea.registry import CALENDAR_FIELDS
from varzea.session import table_folder, work_root
from varzea.sources import tables
from varzea.sources.json_files import write_json_snapshot as write_snapshot_files
from varzea.sources.store import latest_version, replace_table
from varzea.streaming import pages as pages_stream

LAYERS = ("raw", "bronze", "silver", "gold")
LAYER_COMMENTS = {
    "raw": "Landed feeds merged by match key, latest sighting winning",
    "bronze": "Fixed landed field lists, values as landed",
    "silver": "English names, typed values",
    "gold": "Match table and the facts computed from it",
}
# Published tables: (layer, table, comment).
PUBLISHED = (
    ("bronze", "calendar", "Fixture records, nine landed fields"),
    ("bronze", "results", "Result records, eleven landed fields"),
    ("bronze", "statistics", "Match statistics, id, date and the registry metrics per side"),
    ("silver", "fact_calendar", "Fixtures with kick-off timestamps"),
    ("silver", "fact_finished_matches", "Results with integer scores and kick-off"),
    ("silver", "fact_statistics", "Match statistics under English names"),
    ("gold", "dim_matches_complete", "Each result with statistics, outcome, totals and shot accuracy"),
    ("gold", "fact_team_performance", "Games, results, points, goals and means per team and season"),
    ("gold", "fact_xg_analysis", "Goals against expected goals per match"),
    ("gold", "fact_head_to_head", "Outcomes and goals per ordered team pair and season"),
    ("gold", "fact_attack_defense_metrics", "Attacking and defensive means per team, season and venue"),
)


def _layer_tables(spark: SparkSession, data_dir: str, matches: DataFrame) -> dict[tuple[str, str], DataFrame]:
    lay = feed_layers(spark, data_dir)
    return {
        ("bronze", "calendar"): lay["bronze_calendar"],
        ("bronze", "results"): lay["bronze_results"],
        ("bronze", "statistics"): lay["bronze_statistics"],
        ("silver", "fact_calendar"): lay["silver_calendar"],
        ("silver", "fact_finished_matches"): lay["silver_finished_matches"],
        ("silver", "fact_statistics"): lay["silver_statistics"],
        ("gold", "fact_team_performance"): gold.team_performance(matches),
        ("gold", "fact_xg_analysis"): gold.xg_analysis(matches),
        ("gold", "fact_head_to_head"): gold.head_to_head(matches),
        ("gold", "fact_attack_defense_metrics"): gold.attack_defense_metrics(matches),
    }


def setup_layers(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Create the four namespaces if absent and publish the eleven layered tables
    with comments; returns the published (layer, table_name) pairs.

    Tables live under ``warehouse`` (default: ``<work root>/warehouse``). Each
    run writes new version folders and then points the catalog tables at
    them, so a second run replaces what readers see without deleting files
    and keeps the namespaces.
    """
    root = (warehouse or f"{work_root(spark)}/warehouse").rstrip("/")
    for layer in LAYERS:
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {layer} COMMENT '{LAYER_COMMENTS[layer]}' "
            f"LOCATION '{root}/{layer}.db'"
        )
    stored_matches = replace_table(match_table(spark, data_dir), f"{root}/gold.db/dim_matches_complete")
    frames = _layer_tables(spark, data_dir, stored_matches)
    for layer, name, comment in PUBLISHED:
        folder = f"{root}/{layer}.db/{name}"
        if (layer, name) in frames:
            replace_table(frames[(layer, name)], folder)
        spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
        spark.sql(f"CREATE TABLE {layer}.{name} USING parquet LOCATION '{latest_version(spark, folder)}' COMMENT '{comment}'")
    published = [(layer, name) for layer, name, _ in PUBLISHED]
    listed = {
        (layer, r["tableName"]) for layer in LAYERS for r in spark.sql(f"SHOW TABLES IN {layer}").collect()
    }
    rows = [p for p in published if p in listed]
    return spark.createDataFrame(rows, "layer string, table_name string")


def cluster_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the match table so files hold rows close in (championship, season,
    kick-off, home team), so Parquet min/max statistics let readers skip files on
    any of the four."""
    matches = replace_table(match_table(spark, data_dir), table_folder(spark, data_dir, "clustered/source"))
    clustered = z_order(matches, ["championship", "season", "match_datetime", "home_team"])
    return replace_table(clustered, table_folder(spark, data_dir, "clustered/dim_matches_complete"))


def range_starts(df: DataFrame, column: str, ranges: int) -> list:
    """The lowest values of about ``ranges`` ranges that hold equally many distinct values of ``column``."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct().repartitionByRange(ranges, column)
    lowest = values.withColumn("_range", F.spark_partition_id()).groupBy("_range").agg(F.min(column).alias("low"))
    return sorted(r["low"] for r in lowest.collect())


def z_order(df: DataFrame, columns: list[str], bits: int = 6, files: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted by a Z-order value over ``columns``.

    Each column is cut into ``2**bits`` ranges of its whole values, whose bounds
    are all that reaches the Spark driver; the bits of the four range numbers
    are interleaved into one long. ``df`` is read once per column, so pass a
    stored table. Nulls count as the lowest range.
    """
    numbers = []
    for c in columns:
        starts = F.array(*[F.lit(v) for v in range_starts(df, c, 1 << bits)]).cast(f"array<{df.schema[c].dataType.simpleString()}>")
        below = F.size(F.filter(starts, lambda start: start <= F.col(c)))
        numbers.append(F.greatest(below - 1, F.lit(0)).cast("long"))
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for i, number in enumerate(numbers):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * len(numbers) + i))
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("_z", z).repartitionByRange(n, "_z").sortWithinPartitions("_z").drop("_z")


def write_json_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the calendar feed snapshot with the latest landed calendar."""
    feed = tables.fixtures_feed(spark, data_dir)
    last_day = feed.agg(F.max(F.to_date("landed_at")).alias("_day"))
    latest = feed.join(last_day, F.to_date("landed_at") == F.col("_day")).select(*CALENDAR_FIELDS)
    return write_snapshot_files(latest, table_folder(spark, data_dir, "calendar/landed"))


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run from stored pages to gold; returns the refreshed match table.

    What the crawl finds joins the landed feeds: results and statistics of matches
    that they lack, and the fixtures of the latest crawl. The feeds are upserted
    into the raw tables of the last run, and the silver and gold tables are
    rebuilt from those.
    """
    results, fixtures, statistics = (read(spark, data_dir) for read in (
        tables.results_feed, tables.fixtures_feed, tables.stats_feed))
    pages = tables.listing_pages(spark, data_dir)
    crawl.collect_statistics_worklist(spark, data_dir)
    crawl.quarantine_failed_pages(spark, data_dir)
    found = {
        "raw_results": (results, crawl.new_results(pages, results, 2)),
        "raw_calendar": (fixtures, crawl.latest_fixtures(pages)),
        "raw_statistics": (statistics, crawl.new_statistics(spark, data_dir, statistics)),
    }
    root = table_folder(spark, data_dir, "daily")
    raw = load_raw({name: feed.unionByName(new, allowMissingColumns=True) for name, (feed, new) in found.items()},
                   f"{root}/raw")
    lay = layers_of_raw(raw["raw_results"], raw["raw_calendar"], raw["raw_statistics"])
    silver = {
        name: replace_table(lay[source], f"{root}/silver/{name}")
        for name, source in (("fact_finished_matches", "silver_finished_matches"), ("fact_calendar", "silver_calendar"),
                             ("fact_statistics", "typed_statistics"))
    }
    return publish_gold(
        gold.matches_complete(silver["fact_finished_matches"], silver["fact_statistics"], silver["fact_calendar"]),
        f"{root}/gold")


def stream_statistics_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver table of every displayed match statistic, brought up to date with the stored match pages."""
    folder = table_folder(spark, data_dir, "stream/statistics_pages")
    # A pattern, because the table may be one file or a folder of files.
    pages = f"{data_dir.rstrip('/')}/match_pages.parquet*"
    return pages_stream.stream_statistics_pages(spark, pages, folder, f"{folder}/checkpoint")
