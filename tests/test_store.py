"""Tables that outlive a run, the daily run over them, and reports that read only what they use."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from varzea.plans import audit, crawl, gold, pipeline, reports
from varzea.session import table_folder
from varzea.sources import store, tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_failed_write_changes_nothing(spark, tmp_path):
    folder = str(tmp_path / "t")
    assert store.current_table(spark, folder) is None
    store.replace_table(spark.range(3), folder)
    failing = spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        store.replace_table(failing, folder)
    assert store.current_table(spark, folder).count() == 3
    store.replace_table(store.current_table(spark, folder).where("id > 0"), folder)
    assert store.current_table(spark, folder).count() == 2


def test_loads_merge_into_the_stored_tables(spark, tmp_path):
    """Made-up feeds: the second landing lacks the first one's match and corrects another."""
    data = str(tmp_path / "data")
    columns = "id string, campeonato string, temporada string, rodada string, data string, hora string, time_casa string, " \
              "time_visitante string, origem string, placar_casa string, placar_visitante string, batch_file string, landed_at timestamp_ntz"

    def row(key, goals, day):
        return (key, "L", "2025", None, "01/01/2025", "16:00", "A", "B", "V", goals, "0", day, None)

    def land(rows):
        landed = F.to_timestamp_ntz(F.col("batch_file"), F.lit("yyyy-MM-dd"))
        spark.createDataFrame(rows, columns).withColumn("landed_at", landed).write.mode("overwrite").parquet(f"{data}/results_feed.parquet")

    land([row("m1", "1", "2025-01-02"), row("m2", "1", "2025-01-02")])
    audit.upsert_by_key(spark, data), audit.append_new_keys(spark, data)
    land([row("m2", "2", "2025-01-03"), row("m3", "3", "2025-01-03")])
    upserted, appended = audit.upsert_by_key(spark, data), audit.append_new_keys(spark, data)
    assert {r["id"]: r["placar_casa"] for r in upserted.collect()} == {"m1": "1", "m2": "2", "m3": "3"}
    assert {r["id"]: r["placar_casa"] for r in appended.collect()} == {"m1": "1", "m2": "1", "m3": "3"}
    assert _rows(store.current_table(spark, table_folder(spark, data, "raw/raw_results"))) == _rows(upserted)


def test_daily_run_brings_crawled_matches_to_gold(spark, small_dir):
    landed = tables.results_feed(spark, small_dir).select("id").distinct()
    crawled = crawl.new_results(tables.listing_pages(spark, small_dir), landed, 2)
    only_on_pages = {r["id"] for r in crawled.select("id").collect()}
    matches = pipeline.daily_refresh(spark, small_dir)
    assert only_on_pages
    assert only_on_pages <= {r["match_id"] for r in matches.where(F.col("home_score").isNotNull()).collect()}
    assert matches.count() == landed.count() + len(only_on_pages)
    again = pipeline.daily_refresh(spark, small_dir)
    assert _rows(again) == _rows(matches)


def test_reports_read_only_their_statistics(spark, tiny_dir):
    plan = reports.season_kpis(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "gols_esperados_xg_home" in plan and "posse_de_bola" not in plan and "cruzamentos" not in plan
    whole = gold.match_table(spark, tiny_dir)
    for name, fact in gold.gold.FACTS.items():
        pruned = gold.match_table(spark, tiny_dir, gold.gold.FACT_STATISTICS[name])
        assert _rows(fact(pruned)) == _rows(fact(whole)), name


def test_clustered_files_skip(spark, tmp_path):
    """Each name shares its first letters, so only whole values tell them apart."""
    rows = spark.range(4096).selectExpr("concat('same beginning ', lpad(id % 64, 2, '0')) as a", "id div 64 as b")
    folder = str(tmp_path / "z")
    pipeline.z_order(store.write_table(rows, str(tmp_path / "in")), ["a", "b"], files=16).write.parquet(folder)
    spread = spark.read.parquet(folder).groupBy(F.input_file_name()).agg(F.count_distinct("a").alias("a"), F.count_distinct("b").alias("b"))
    assert spread.where("a > 32 or b > 32").count() == 0
    assert spark.read.parquet(folder).count() == 4096
