"""Crawl jobs over stored pages: results, fixtures, statistics links and rows.

They replace live fetching with pages already stored in ``listing_pages`` and
``match_pages``; the data logic (what to extract, which window, how to merge)
is the crawl's.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from varzea.operators import extract as X
from varzea.operators import gold
from varzea.operators.layers import layers_of_raw, pick_per_key
from varzea.operators.merge import append_new_keys, by_keys
from varzea.registry import CALENDAR_FIELDS, RESULT_FIELDS
from varzea.session import table_folder
from varzea.sources import tables
from varzea.sources.json_files import read_url_worklist as read_worklist_file
from varzea.sources.json_files import write_json_snapshot, write_url_worklist
from varzea.sources.store import current_table, new_version_name, replace_table

_log = logging.getLogger(__name__)


def expand_endpoint_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concrete listing URLs of every crawl target."""
    return X.expand_endpoint_urls(tables.crawl_targets(spark, data_dir))


def extract_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_competitions(tables.listing_pages(spark, data_dir))


def fill_round_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    elements = X.listing_elements(tables.listing_pages(spark, data_dir))
    return X.fill_round_headers(elements).select("page_id", "pos", "round")


def resolve_match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.resolve_match_dates(tables.listing_pages(spark, data_dir))


def extract_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_fixtures(tables.listing_pages(spark, data_dir))


def extract_results(spark: SparkSession, data_dir: str, days: int | None = 2) -> DataFrame:
    return X.extract_results(tables.listing_pages(spark, data_dir), days)


def extract_statistics_links(spark: SparkSession, data_dir: str, days: int | None = 2) -> DataFrame:
    return X.extract_statistics_links(tables.listing_pages(spark, data_dir), days)


def extract_statistic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_statistic_rows(tables.match_pages(spark, data_dir))


def normalize_metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.normalize_metric_labels(X.extract_statistic_rows(tables.match_pages(spark, data_dir)))


def quarantine_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure records of the statistics work list, written next to the feed."""
    pages = tables.listing_pages(spark, data_dir)
    failures = X.quarantine_failed_pages(X.extract_statistics_links(pages), tables.match_pages(spark, data_dir))
    return replace_table(failures, table_folder(spark, data_dir, "ingest_statistics/failures"))


def new_results(pages: DataFrame, stored: DataFrame, days: int | None) -> DataFrame:
    """Page results of matches that ``stored`` lacks: the first sighting of each,
    landed when its page was fetched."""
    extracted = X.extract_results(pages, days, keep=("fetched_at",))
    first = pick_per_key(
        extracted.select(F.struct("fetched_at", "page_id", "pos").alias("_order"), *RESULT_FIELDS),
        "id", "_order", latest=False,
    ).select(*RESULT_FIELDS, F.col("_order.fetched_at").alias("landed_at"))
    return by_keys(first, stored, ["id"], "left_anti")


def _merge_new_results(spark: SparkSession, data_dir: str, days: int | None, job: str) -> DataFrame:
    """Append landed and then page results of unseen ids to the feed stored by the last run."""
    folder = table_folder(spark, data_dir, f"{job}/results_feed")
    landed = tables.results_feed(spark, data_dir)
    stored = append_new_keys(current_table(spark, folder), landed).select(*RESULT_FIELDS)
    added = new_results(tables.listing_pages(spark, data_dir), stored, days).select(*RESULT_FIELDS)
    counts = Observation(f"{job}_counts")
    merged = stored.withColumn("_stored", F.lit(True)).unionByName(added.withColumn("_stored", F.lit(False)))
    merged = merged.observe(
        counts,
        F.count_if(F.col("_stored")).alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).drop("_stored")
    out = replace_table(merged, folder)
    _log.info("%s: stored feed rows before and after the merge: %s", job, counts.get)
    return out


def ingest_results_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily results crawl: results of the two days before each page's fetch,
    appended to the stored results feed for ids not stored yet."""
    return _merge_new_results(spark, data_dir, 2, "ingest_results")


def backfill_results_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-all results crawl: every match of every results page, stored rows winning."""
    return _merge_new_results(spark, data_dir, None, "backfill_results")


def _last_crawl_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Pages of ``kind`` fetched on the latest fetch day of that kind."""
    kinds = X.listing_headers(pages).where(F.col("kind") == kind).select(
        "page_id", F.to_date("fetched_at").alias("day")
    )
    last_day = kinds.agg(F.max("day").alias("day"))
    chosen = kinds.join(last_day, "day").select("page_id")
    return pages.join(chosen, "page_id", "left_semi")


def latest_fixtures(pages: DataFrame) -> DataFrame:
    """Fixtures of the latest crawl, landed when their page was fetched."""
    found = X.extract_fixtures(_last_crawl_pages(pages, "fixtures"), keep=("fetched_at",))
    return found.select(*CALENDAR_FIELDS, F.col("fetched_at").alias("landed_at"))


def ingest_fixture_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar snapshot rebuilt from the fixtures pages of the latest crawl."""
    calendar = latest_fixtures(tables.listing_pages(spark, data_dir)).select(*CALENDAR_FIELDS)
    return write_json_snapshot(calendar, table_folder(spark, data_dir, "calendar/crawled"))


def collect_statistics_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics work list of the latest results crawl, stored as one JSON array."""
    pages = _last_crawl_pages(tables.listing_pages(spark, data_dir), "results")
    links = X.extract_statistics_links(pages)
    listed = X.number_rows(links, "page_id", "pos", "position").select("position", "url")
    folder = table_folder(spark, data_dir, "worklist/statistics_urls")
    path = f"{folder}/{new_version_name(spark, folder)}"
    write_url_worklist(listed, path)
    return read_worklist_file(spark, path)


def read_url_worklist(spark: SparkSession, path: str) -> DataFrame:
    """A stored work list as numbered rows."""
    return read_worklist_file(spark, path)


def pivot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every stored match page as one wide record per page."""
    rows = X.extract_statistic_rows(tables.match_pages(spark, data_dir))
    return X.pivot_statistics(replace_table(rows, table_folder(spark, data_dir, "pivot_statistics/rows")))


def new_statistics(spark: SparkSession, data_dir: str, stored: DataFrame) -> DataFrame:
    """Statistics records of the latest work list's pages (latest fetch per address)
    for match keys that ``stored`` lacks, landed when their page was fetched."""
    pages = tables.match_pages(spark, data_dir)
    listing = _last_crawl_pages(tables.listing_pages(spark, data_dir), "results")
    worklist = X.extract_statistics_links(listing).select("url").distinct()
    chosen = X.latest_page_per_url(pages.select("page_id", "url", "fetched_at")).join(worklist, "url", "left_semi")
    fetched = pages.join(chosen.select("page_id"), "page_id", "left_semi")
    rows = replace_table(X.extract_statistic_rows(fetched), table_folder(spark, data_dir, "crawl/statistic_rows"))
    wide = X.pivot_statistics(rows).join(pages.select("page_id", "fetched_at"), "page_id")
    fields = ["id", "date"] + [c for c in wide.columns if c.endswith("_home") or c.endswith("_away")]
    first = pick_per_key(
        wide.select(F.struct("fetched_at", "page_id").alias("_order"), *fields), "id", "_order", latest=False
    ).select(*fields, F.col("_order.fetched_at").alias("landed_at"))
    return by_keys(first, stored, ["id"], "left_anti")


def ingest_statistics_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics crawl: appends the records of newly crawled pages to the stored
    statistics feed. Returns the merged feed with all its columns; a record from a
    page has no batch file."""
    folder = table_folder(spark, data_dir, "ingest_statistics/stats_feed")
    stored = append_new_keys(current_table(spark, folder), tables.stats_feed(spark, data_dir))
    merged = stored.unionByName(new_statistics(spark, data_dir, stored), allowMissingColumns=True)
    return replace_table(merged, folder)


def rebuild_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the match table from all stored pages, without the landed feeds.

    Each match takes its result, fixture and statistics from the page fetched last
    that shows them. The three rebuilt feeds (statistics with every displayed metric)
    and the match table are written; returns the match table.
    """
    folder = table_folder(spark, data_dir, "rebuilt")
    listing = tables.listing_pages(spark, data_dir)

    def last_shown(found: DataFrame, fields: tuple[str, ...], name: str) -> DataFrame:
        rows = found.select(F.struct("fetched_at", "page_id", "pos").alias("_order"), *fields)
        last = pick_per_key(rows, "id", "_order").select(*fields, F.col("_order.fetched_at").alias("landed_at"))
        return replace_table(last, f"{folder}/{name}")

    results = last_shown(X.extract_results(listing, None, keep=("fetched_at",)), RESULT_FIELDS, "results_feed")
    calendar = last_shown(X.extract_fixtures(listing, keep=("fetched_at",)), CALENDAR_FIELDS, "fixtures_feed")
    rows = replace_table(X.extract_statistic_rows(tables.match_pages(spark, data_dir), keep=("fetched_at",)),
                         f"{folder}/statistic_rows")
    statistics = replace_table(X.pivot_statistics(X.rows_of_latest_page(rows)).drop("page_id"), f"{folder}/stats_feed")
    lay = layers_of_raw(results, calendar, statistics)
    matches = gold.matches_complete(lay["silver_finished_matches"], lay["typed_statistics"], lay["silver_calendar"])
    return replace_table(matches, f"{folder}/dim_matches_complete")
