"""Physical plans of the gold path: JVM-only, one shuffle per fact, pruned scans."""

from __future__ import annotations

import tempfile

from varzea.operators import extract
from varzea.operators import gold as G
from varzea.plans import gold as plans
from varzea.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_path_has_no_python(spark, tiny_dir):
    matches = plans.match_table(spark, tiny_dir)
    for df in (matches, G.team_performance(matches), G.xg_analysis(matches), G.head_to_head(matches)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_one_exchange_per_fact_over_stored_matches(spark, tiny_dir):
    path = tempfile.mkdtemp(prefix="matches-") + "/m"
    plans.match_table(spark, tiny_dir).write.parquet(path)
    stored = spark.read.parquet(path)
    for fact in (G.team_performance, G.attack_defense_metrics, G.head_to_head):
        df = fact(stored)
        df.collect()
        final = _plan(df).split("== Initial Plan ==")[0]
        assert final.count("Exchange hashpartitioning") == 1, final


def test_scans_read_only_needed_columns(spark, tiny_dir):
    path = tempfile.mkdtemp(prefix="matches-") + "/m"
    plans.match_table(spark, tiny_dir).write.parquet(path)
    df = G.head_to_head(spark.read.parquet(path))
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "possession_home" not in read and "home_score" in read


def test_statistics_pages_are_split_once(spark, tiny_dir):
    pages = tables.match_pages(spark, tiny_dir)
    for df in (extract.extract_statistic_rows(pages), extract.statistic_row_chunks(pages)):
        # One split at the primary row class and one, instead, at the alternate one.
        assert _plan(df).count("split(html") == 2
