"""Pipeline jobs, storage round trips and prediction quality."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F
from varzea.operators import predict as P
from varzea.plans import crawl, gold, pipeline
from varzea.sources import tables
from varzea.sources.store import write_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_setup_layers_twice(spark, tiny_dir):
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    first = _rows(pipeline.setup_layers(spark, tiny_dir, warehouse))
    second = _rows(pipeline.setup_layers(spark, tiny_dir, warehouse))
    assert len(first) == 11 and first == second
    comment = spark.sql("DESCRIBE TABLE EXTENDED gold.dim_matches_complete").where(F.col("col_name") == "Comment")
    assert comment.count() == 1
    assert spark.table("gold.dim_matches_complete").count() == gold.match_table(spark, tiny_dir).count()


def test_cluster_keeps_rows(spark, tiny_dir):
    clustered = pipeline.cluster_matches(spark, tiny_dir)
    assert _rows(clustered) == _rows(gold.match_table(spark, tiny_dir))


def test_crawl_laws(spark, small_dir):
    daily = crawl.ingest_results_pages(spark, small_dir)
    backfill = crawl.backfill_results_history(spark, small_dir)
    assert daily.count() == daily.select("id").distinct().count()
    assert daily.join(backfill, "id", "left_anti").count() == 0


def test_prediction_on_held_out_matches(spark, small_dir):
    """Matches before a cut-off predict the later ones better than guessing
    uniformly, and no worse than always quoting the outcomes' past shares."""
    matches = write_table(gold.match_table(spark, small_dir), tempfile.mkdtemp(prefix="matches-") + "/m")
    cut = F.lit("2025-01-01").cast("timestamp_ntz")
    train = P.finished_before(matches, cut)
    test = matches.where((F.col("match_datetime") > cut) & F.col("home_score").isNotNull())
    pred = P.predict_match_outcome(train, test).join(test.select("match_id", "match_result"), "match_id")
    chosen = (F.when(F.col("match_result") == "Home Win", F.col("p_home_win"))
              .when(F.col("match_result") == "Away Win", F.col("p_away_win")).otherwise(F.col("p_draw")))
    r = pred.agg(F.avg(-F.log(chosen)).alias("logloss"), F.count(F.lit(1)).alias("n"),
                 F.max(F.abs(F.col("p_home_win") + F.col("p_draw") + F.col("p_away_win") - 1)).alias("err")).first()
    assert r["n"] == test.count() and r["n"] > 100
    shares = P.outcome_shares(train)
    counts = {row["match_result"]: row["count"] for row in test.groupBy("match_result").count().collect()}
    base = -sum(counts.get(result, 0) * math.log(shares[name]) for name, result in P.OUTCOMES.items()) / r["n"]
    print("log loss", r["logloss"], "of past shares", base)
    assert r["logloss"] < math.log(3) and r["logloss"] <= base + 1e-9
    assert r["err"] < 1e-9
