"""Readers of the stored tables a data folder holds.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Readers select
the columns they need so the scan reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("results_feed", "fixtures_feed", "stats_feed")
PAGES = ("crawl_targets", "listing_pages", "match_pages")
#: Stored (compressed) pages that one task parses, at most: a minute or two of work.
PARSED_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def results_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "results_feed")


def fixtures_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fixtures_feed")


def stats_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stats_feed")


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the files under ``path``."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(found).getLength()


def read_pages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of pages, spread over enough tasks for CPU-heavy parsing.

    A scan's tasks follow the size of splits and row groups, and one of them can hold
    pages for half an hour of regular expressions. When the scan has fewer partitions
    than the cluster's default parallelism, or than one per ``PARSED_BYTES`` of the
    table, the rows are dealt round-robin to that many (a shuffle of the pages), so no
    task grows with the table.
    """
    df = read_table(spark, data_dir, name)
    size = stored_bytes(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
    target = max(spark.sparkContext.defaultParallelism, -(-size // PARSED_BYTES))
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, data_dir, "listing_pages")


def match_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, data_dir, "match_pages")


def crawl_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_targets")
