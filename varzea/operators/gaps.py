"""Played matches without statistics, and how each gap can be closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.operators.extract import statistics_url
from varzea.operators.layers import pick_per_key


def statistics_links(shown: DataFrame) -> DataFrame:
    """Statistics address of each match (``match_id``, ``url``) on the page fetched last that links it.

    ``shown`` is extracted results with ``href`` and ``fetched_at``.
    """
    linked = shown.where(F.col("href").isNotNull()).select(
        F.col("id").alias("match_id"), F.struct("fetched_at", "page_id", "pos").alias("_order"), statistics_url(F.col("href")).alias("url"))
    return pick_per_key(linked, "match_id", "_order").select("match_id", "url")


def statistics_gaps(results: DataFrame, statistics: DataFrame, links: DataFrame, recovered: DataFrame) -> DataFrame:
    """Silver ``results`` with both scores that the ``statistics`` feed lacks.

    ``status`` is ``recovered`` if the match is among the ids of ``recovered`` (statistics
    read from stored pages), else ``to_fetch`` if ``links`` has its address, else ``no_link``.
    """
    missing = results.dropna(subset=["match_id", "home_score", "away_score"]).select("match_id").join(
        statistics.select(F.col("id").alias("match_id")), "match_id", "left_anti")
    found = recovered.select(F.col("id").alias("match_id")).distinct().withColumn("_found", F.lit(True))
    status = F.when(F.col("_found"), "recovered").when(F.col("url").isNotNull(), "to_fetch").otherwise("no_link")
    return missing.join(links, "match_id", "left").join(found, "match_id", "left").select(
        "match_id", status.alias("status"), "url")
