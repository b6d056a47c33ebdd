"""Match table and statistics kept from stored pages alone."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from varzea.functions.text import metric_stem
from varzea.operators import extract as X
from varzea.plans import crawl
from varzea.sources import tables
from varzea.streaming.pages import stream_statistics_pages


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streamed_statistics_ignore_order_and_splits(spark, tiny_dir):
    pages = tables.match_pages(spark, tiny_dir)
    stored = pages.unionByName(  # a later fetch of some pages that shows one statistic less
        pages.where("page_id % 5 = 0").withColumn("page_id", F.col("page_id") + 1_000_000)
        .withColumn("fetched_at", F.expr("fetched_at + interval 1 day"))
        .withColumn("html", F.regexp_replace("html", "Escanteios", ""))).cache()
    found = []
    for parts in (1, 4):
        root = tempfile.mkdtemp(prefix="pages-")
        for part in reversed(range(parts)):
            stored.where(F.col("page_id") % parts == part).coalesce(1).write.mode("append").parquet(f"{root}/pages")
            out = stream_statistics_pages(spark, f"{root}/pages/*.parquet", f"{root}/tables", f"{root}/checkpoint")
        stored_rows = spark.read.option("recursiveFileLookup", True).parquet
        before = stored_rows(f"{root}/tables/silver/statistics").count()
        again = stream_statistics_pages(spark, f"{root}/pages/*.parquet", f"{root}/tables", f"{root}/checkpoint")
        assert before == stored_rows(f"{root}/tables/silver/statistics").count()
        found += [_rows(out), _rows(again)]
    assert found[0] and all(f == found[0] for f in found)
    direct = X.rows_of_latest_page(X.extract_statistic_rows(stored, keep=("fetched_at",)))
    keys = direct.select("id", metric_stem(F.col("label"))).distinct()
    assert _rows(keys) == sorted(r[:2] for r in found[0])


def test_rebuilt_matches_agree_with_the_pages(spark, tiny_dir):
    rebuilt = crawl.rebuild_from_pages(spark, tiny_dir)
    shown = crawl.extract_results(spark, tiny_dir, days=None)
    assert _rows(rebuilt.select("match_id")) == _rows(shown.select("id").distinct())
    assert len(rebuilt.columns) == 51 and rebuilt.where("total_shots_home IS NOT NULL").count() > 0
    again = crawl.rebuild_from_pages(spark, tiny_dir)
    assert rebuilt.exceptAll(again).isEmpty() and again.exceptAll(rebuilt).isEmpty()


def test_parsing_tasks_do_not_grow_with_the_table(spark, tmp_path, monkeypatch):
    pages = spark.range(2_000).selectExpr("id as page_id", "sha2(cast(id as string), 512) as html")
    pages.coalesce(1).write.parquet(f"{tmp_path}/match_pages.parquet")
    monkeypatch.setattr(tables, "PARSED_BYTES", 10_000)
    found = tables.match_pages(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() >= 2_000 * 128 / 2 / 10_000 and found.count() == 2_000
