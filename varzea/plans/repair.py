"""Upkeep of the statistics feed: gaps are closed from stored pages or listed for the next crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.operators import extract, gaps, layers
from varzea.session import table_folder
from varzea.sources import tables
from varzea.sources.json_files import write_url_worklist
from varzea.sources.store import new_version_name, replace_table


def repair_statistics(spark: SparkSession, data_dir: str, statistics: DataFrame) -> DataFrame:
    """Close the gaps of the ``statistics`` feed and report each.

    Writes the feed with the records recovered from stored match pages as the table
    ``repaired/stats_feed``, and the addresses still to be fetched, each once, as a
    work list beside it.
    """
    folder = table_folder(spark, data_dir, "repaired")
    results = layers.silver_finished_matches(layers.bronze_results(layers.raw_table(tables.results_feed(spark, data_dir))))
    rows = replace_table(extract.extract_statistic_rows(tables.match_pages(spark, data_dir), keep=("fetched_at",)),
                         f"{folder}/statistic_rows")
    shown = extract.extract_results(tables.listing_pages(spark, data_dir), None, keep=("href", "fetched_at"))
    report = replace_table(gaps.statistics_gaps(results, statistics, gaps.statistics_links(shown), rows), f"{folder}/gaps")

    closed = report.where("status = 'recovered'").select(F.col("match_id").alias("id"))
    latest = extract.rows_of_latest_page(rows.join(closed, "id", "left_semi"))
    fetched = latest.select("page_id", F.col("fetched_at").alias("landed_at")).distinct()
    records = extract.pivot_statistics(latest).join(fetched, "page_id").drop("page_id")
    replace_table(statistics.unionByName(records, allowMissingColumns=True), f"{folder}/stats_feed")

    urls = report.where("status = 'to_fetch'").select("url").distinct().withColumn("list", F.lit(0))
    worklist = f"{folder}/statistics_urls"
    write_url_worklist(extract.number_rows(urls, "list", "url", "position"), f"{worklist}/{new_version_name(spark, worklist)}")
    return report


def repair_missing_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of the landed statistics feed: recovered, to fetch, or without a link."""
    return repair_statistics(spark, data_dir, tables.stats_feed(spark, data_dir))
