"""Loads that must stop, and reports on small made-up tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from varzea.operators import extract, reports
from varzea.plans import audit
from varzea.sources import store


def test_unfinished_version_is_not_current(spark, tmp_path):
    good = f"{tmp_path}/{store.new_version_name(spark, str(tmp_path))}"
    spark.range(3).write.parquet(good)
    os.makedirs(f"{tmp_path}/{store.new_version_name(spark, str(tmp_path))}")
    assert store.latest_version(spark, str(tmp_path)) == good


def test_null_key_stops_the_load(spark, small_dir, tmp_path):
    for name in ("results_feed", "fixtures_feed", "stats_feed"):
        feed = spark.read.parquet(f"{small_dir}/{name}.parquet").limit(50)
        if name == "stats_feed":
            feed = feed.withColumn("id", F.when(F.col("landed_at") > F.lit("1900-01-01").cast("timestamp"), None).otherwise(F.col("id")))
        feed.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ValueError, match="raw_statistics"):
        audit.load_raw_tables(spark, str(tmp_path))


def test_labels_outside_the_registry_are_kept(spark):
    rows = [(1, 0, "a", "01/01/2025", "Cartões vermelhos", "1", "0"), (1, 1, "a", "01/01/2025", "Cartões vermelhos", "2", "0")]
    wide = extract.pivot_statistics(spark.createDataFrame(rows, "page_id long, pos int, id string, date string, label string, home string, away string"))
    assert tuple(wide.select("cartoes_vermelhos_home", "cartoes_vermelhos_away").first()) == ("2", "0")


def test_approximate_counts_of_small_groups(spark):
    rows = spark.range(19 * 1500).selectExpr(
        "string(id div 19) as championship", "'s' as season", "concat('team ', id) as home_team", "id as match_id", "1 as total_goals", "1.0D as total_xg")
    counts = rows.groupBy("championship", "season").agg(*reports._kpi_columns(approximate=True))
    assert counts.where("abs(total_teams - 19) > 0.95 or abs(total_matches - 19) > 0.95").count() == 0


def test_surplus_is_averaged_over_venues(spark):
    rows = [("A", "B", 1.0, -1.0), ("A", "C", 2.0, 0.0), ("B", "A", 0.5, -0.5), ("C", "B", 0.0, 4.0)]
    xg = spark.createDataFrame([(*r, "2025") for r in rows] + [("A", "B", 9.0, 9.0, "2024")],
                               "home_team string, away_team string, xg_overperformance_home double, xg_overperformance_away double, season string")
    # B: 0.5 at home, (-1 + 4) / 2 away. A: 1.5 and -0.5. C has two matches only.
    got = [tuple(r) for r in reports.xg_overperformers(xg, "2025", min_matches=3).collect()]
    assert got == [(1, "B", 1.0, 3), (2, "A", 0.5, 3)]
