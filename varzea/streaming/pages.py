"""Upkeep of match statistics as statistics pages are fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varzea.functions.text import metric_stem
from varzea.operators.extract import extract_statistic_rows
from varzea.operators.layers import pick_per_key
from varzea.sources.store import has_files
from varzea.streaming.feeds import _run

#: One row per page and match: the page's place in time, the date and every displayed metric.
SILVER_COLUMNS = (
    "match_id string, fetched struct<fetched_at: timestamp_ntz, page_id: bigint>, match_date date, "
    "metrics array<struct<metric: string, home_value: string, away_value: string>>"
)


def page_statistics(pages: DataFrame) -> DataFrame:
    """One row per readable page with statistics, in the columns of ``SILVER_COLUMNS``.

    A metric shown twice keeps its last row. A page's metrics stay together, so a later
    page replaces all of an earlier one's, even those that it lacks.
    """
    rows = extract_statistic_rows(pages, keep=("fetched_at",)).withColumn("metric", metric_stem(F.col("label")))
    shown = rows.groupBy("id", "date", "fetched_at", "page_id", "metric").agg(
        F.max_by(F.struct("home", "away"), "pos").alias("_last"))
    metric = F.struct("metric", F.col("_last.home").alias("home_value"), F.col("_last.away").alias("away_value"))
    return shown.groupBy("id", "date", "fetched_at", "page_id").agg(F.sort_array(F.collect_list(metric)).alias("metrics")).select(
        F.col("id").alias("match_id"), F.struct(F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "page_id").alias("fetched"),
        F.try_to_date("date", "dd/MM/yyyy").alias("match_date"), "metrics",
    )


def stream_statistics_pages(spark: SparkSession, pages_path: str, root: str, checkpoint: str,
                            max_files: int | None = None) -> DataFrame:
    """Add newly stored pages to the silver statistics under ``root``; returns the current
    table, one row per match and metric.

    ``pages_path`` is a path or pattern of Parquet files of pages. The latest page wins
    whatever order pages arrive in, and a page that a replayed micro-batch stores again counts once.
    """
    table, schema = f"{root.rstrip('/')}/silver/statistics", StructType.fromDDL(SILVER_COLUMNS)
    reader = spark.readStream.schema("page_id bigint, url string, fetched_at timestamp_ntz, html string")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def each_batch(pages: DataFrame, batch_id: int) -> None:
        page_statistics(pages.repartition(spark.sparkContext.defaultParallelism)).write.mode("append").parquet(table)

    _run(reader.parquet(pages_path).writeStream.foreachBatch(each_batch), checkpoint)
    rows = spark.read.schema(schema).parquet(table) if has_files(spark, table) else spark.createDataFrame([], schema)
    return pick_per_key(rows, "match_id", "fetched").select("match_id", "match_date", F.inline("metrics")).select(
        "match_id", "metric", "match_date", "home_value", "away_value")
