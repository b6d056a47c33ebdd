"""Merge, quality and audit jobs over the landed feeds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from varzea.operators import audit, merge, quality
from varzea.operators.layers import raw_table
from varzea.plans.gold import feed_layers
from varzea.registry import RESULT_FIELDS
from varzea.session import table_folder
from varzea.sources import tables
from varzea.sources.store import current_buckets, current_table, replace_buckets, replace_table

AUDIT_DAY = "2025-12-14"
_log = logging.getLogger(__name__)
_KEEP = list(RESULT_FIELDS) + ["batch_file", "landed_at"]


def append_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored results feed after an insert-only merge of what has landed."""
    folder = table_folder(spark, data_dir, "stored/results_feed")
    landed = tables.results_feed(spark, data_dir).select(*_KEEP)
    return replace_table(merge.append_new_keys(current_table(spark, folder), landed), folder)


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw results table after upserting what has landed, as its new current version."""
    folder = table_folder(spark, data_dir, "raw/raw_results")
    landed = tables.results_feed(spark, data_dir).select(*_KEEP)
    # The stored table keeps the column order of its first load, which another job may have run.
    return replace_buckets(merge.upsert_by_key(current_buckets(spark, folder, "id"), landed), folder, "id").select(*_KEEP)


def load_raw(feeds: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Upsert each feed into the raw table of its name under ``folder``.

    A key that is null or would be stored twice stops the load before any table
    is written. Returns the raw tables as they are now.
    """
    keys = {name: raw_table(feed.select("id", "landed_at")) for name, feed in feeds.items()}
    quality.assert_unique(quality.expect_unique(keys), list(keys))
    return {
        name: replace_buckets(
            merge.upsert_by_key(current_buckets(feed.sparkSession, f"{folder}/{name}", "id"), feed), f"{folder}/{name}", "id")
        for name, feed in feeds.items()
    }


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the three landed feeds into their raw tables and report row counts."""
    feeds = {
        "raw_results": tables.results_feed(spark, data_dir),
        "raw_calendar": tables.fixtures_feed(spark, data_dir),
        "raw_statistics": tables.stats_feed(spark, data_dir),
    }
    stored = load_raw(feeds, table_folder(spark, data_dir, "raw"))
    counts = [(name, feed.count(), stored[name].count()) for name, feed in feeds.items()]
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, final_rows bigint")


def expect_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver results passing every quality rule; dropped rows are counted per rule."""
    obs = Observation("results_quality")
    kept = quality.expect_or_drop(feed_layers(spark, data_dir)["silver_finished_matches"], observation=obs)
    out = replace_table(kept, table_folder(spark, data_dir, "silver/fact_finished_matches_checked"))
    _log.info("results dropped per rule: %s", obs.get)
    return out


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed statistics, every row kept, and report the warning-rule
    violations counted on the way."""
    obs = Observation("statistics_quality")
    rows = quality.observe_violations(feed_layers(spark, data_dir)["typed_statistics"], obs)
    replace_table(rows, table_folder(spark, data_dir, "silver/fact_statistics_checked"))
    counts = obs.get
    report = [(rule, counts[rule], counts["total_rows"]) for rule in quality.STATISTICS_RULES]
    return spark.createDataFrame(report, "rule string, violations bigint, total_rows bigint")


def expect_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key uniqueness of the three landed feeds and their raw tables."""
    lay = feed_layers(spark, data_dir)
    return quality.expect_unique({
        "results_feed": tables.results_feed(spark, data_dir),
        "fixtures_feed": tables.fixtures_feed(spark, data_dir),
        "stats_feed": tables.stats_feed(spark, data_dir),
        "raw_results": lay["raw_results"],
        "raw_calendar": lay["raw_calendar"],
        "raw_statistics": lay["raw_statistics"],
    })


def ingestion_audit(spark: SparkSession, data_dir: str, as_of: str = AUDIT_DAY) -> DataFrame:
    """Per-feed key counts of the ``as_of`` batch."""
    return audit.ingestion_audit({
        "results": tables.results_feed(spark, data_dir).select("id", "landed_at"),
        "calendar": tables.fixtures_feed(spark, data_dir).select("id", "landed_at"),
        "statistics": tables.stats_feed(spark, data_dir).select("id", "landed_at"),
    }, as_of)


def score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.score_corrections(tables.results_feed(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_arrivals(tables.results_feed(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.feed_reconciliation(
        tables.results_feed(spark, data_dir).select("id"),
        tables.fixtures_feed(spark, data_dir).select("id"),
        tables.stats_feed(spark, data_dir).select("id"),
    )


def rescheduled_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.rescheduled_fixtures(
        raw_table(tables.fixtures_feed(spark, data_dir)), tables.results_feed(spark, data_dir).select("id")
    )


def statistics_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.statistics_schema_drift(tables.stats_feed(spark, data_dir))


def team_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.team_name_conflicts(tables.results_feed(spark, data_dir), tables.fixtures_feed(spark, data_dir))


def assign_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.assign_match_keys(tables.results_feed(spark, data_dir), tables.fixtures_feed(spark, data_dir))
