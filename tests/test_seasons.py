"""The match table stored by season. Feeds are small tables made up for the tests."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from varzea.operators import gold
from varzea.operators.layers import silver_layers
from varzea.plans import seasons
from varzea.sources import tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _files(table):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{table}/**/*.parquet", recursive=True)}


@pytest.fixture(scope="module")
def feeds(spark, tiny_dir):
    return {"results": tables.results_feed(spark, tiny_dir), "calendar": tables.fixtures_feed(spark, tiny_dir),
            "statistics": tables.stats_feed(spark, tiny_dir)}


def test_corrections_move_and_remove_matches(spark, feeds, tmp_path):
    table = str(tmp_path / "matches")
    first = feeds["results"].where("placar_casa rlike '^[0-9]+$'").orderBy("id", "landed_at").limit(1).cache()
    rest = {n: feeds[n].limit(0) for n in ("calendar", "statistics")}
    season = first.first().temporada
    seasons.refresh_seasons({"results": first} | rest, table)

    def corrected(day, **values):
        return first.withColumns({k: F.lit(v) for k, v in values.items()} | {"landed_at": F.lit(day).cast("timestamp_ntz")})

    moved = first.unionByName(corrected("2030-01-01", temporada="a/b ç"))
    report = {r.season: tuple(r)[1:] for r in seasons.refresh_seasons({"results": moved} | rest, table, "2030-01-01").collect()}
    assert report == {season: (1, 0, 1, True), "a/b ç": (0, 1, 1, True)}
    assert seasons.stored_matches(spark, table, "a/b ç").count() == 1
    gone = moved.unionByName(corrected("2030-01-02", temporada="a/b ç", placar_casa="-"))
    seasons.refresh_seasons({"results": gone} | rest, table, "2030-01-02")
    assert seasons.stored_matches(spark, table).count() == 0
    rejected = spark.read.parquet(f"{table}-rejected").collect()
    assert [r.failed_rules for r in rejected] == [["valid_scores"]]


def test_one_season_reads_only_its_files(spark, feeds, tmp_path):
    table = str(tmp_path / "matches")
    found = [r.season for r in seasons.refresh_seasons(feeds, table).collect()]
    one = seasons.stored_matches(spark, table, found[0])
    assert len(found) > 1 and all(seasons.season_folder("", found[0]) in f.replace("%25", "%") for f in one.inputFiles())
    assert one.select("season").distinct().count() == 1
