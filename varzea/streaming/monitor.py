"""Quality of the feeds as they land: broken rules per landed file, and a stop where too many rows break them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.functions.dates import kickoff_sql
from varzea.functions.numbers import int_text_sql, round_half_up_sql, statistic_value_sql
from varzea.operators.quality import RESULT_RULES, STATISTICS_RULES
from varzea.session import table_folder
from varzea.sources.store import finished_folders, write_once
from varzea.streaming.feeds import _run

_log = logging.getLogger(__name__)
_TEAMS = {"home_team": "time_casa", "away_team": "time_visitante"}
#: Per feed: table, typed columns that its rules read, and the rules. Every landed row is checked, also those silver leaves out.
CHECKS = {
    "results": ("results_feed", _TEAMS | {
        "match_id": "id", "match_date": kickoff_sql("data", "hora"),
        "home_score": int_text_sql("placar_casa"), "away_score": int_text_sql("placar_visitante")}, RESULT_RULES),
    "calendar": ("fixtures_feed", _TEAMS | {"match_datetime": kickoff_sql("data", "hora")}, {
        "valid_teams": RESULT_RULES["valid_teams"], "valid_datetime": "match_datetime IS NOT NULL"}),
    "statistics": ("stats_feed", {"match_id": "id"} | {
        f"{name}_{side}": round_half_up_sql(statistic_value_sql(f"{stem}_{side}", "double"), digits)
        for name, stem, digits in (("expected_goals_xg", "gols_esperados_xg", 2), ("possession", "posse_de_bola", 1)) for side in ("home", "away")
    }, {"valid_match_id": RESULT_RULES["valid_match_id"]} | STATISTICS_RULES),
}


class TooManyViolations(RuntimeError):
    """A micro-batch broke a rule in a greater share of its rows than allowed."""


def violations(landed: DataFrame, feed: str) -> DataFrame:
    """(batch_file, rule, total_rows, violations) of landed rows; a rule that is null is broken."""
    _, columns, rules = CHECKS[feed]
    typed = landed.selectExpr("batch_file", *[f"{sql} AS {name}" for name, sql in columns.items()])
    counted = typed.groupBy("batch_file").agg(F.count(F.lit(1)).alias("total_rows"), *[
        F.count_if(~F.coalesce(F.expr(rule), F.lit(False))).alias(name) for name, rule in rules.items()])
    return counted.unpivot(["batch_file", "total_rows"], list(rules), "rule", "violations").select("batch_file", "rule", "total_rows", "violations")


def watch_feed(spark: SparkSession, feed: str, pattern: str, root: str, limit: float | None = None) -> DataFrame:
    """Check what has landed under ``pattern`` (Parquet files) since the last run; returns all counts so far.

    Each micro-batch logs its violations when it ends. With a ``limit``, a micro-batch that breaks a
    rule in a greater share of its rows raises :class:`TooManyViolations` before any of its counts is
    stored, and is checked again by the next run.
    """
    counts = f"{root.rstrip('/')}/{feed}"
    schema = "batch_file string, rule string, total_rows bigint, violations bigint"

    def each_batch(landed: DataFrame, batch_id: int) -> None:
        found = violations(landed, feed).persist()
        shares = {r["rule"]: (r["v"], r["n"]) for r in found.groupBy("rule").agg(F.sum("violations").alias("v"), F.sum("total_rows").alias("n")).collect()}
        _log.info("%s, micro-batch %s: broken rules %s", feed, batch_id, {rule: v for rule, (v, _) in shares.items() if v})
        bad = [f"{rule} in {v} of {n} rows" for rule, (v, n) in shares.items() if limit is not None and v > limit * n]
        if bad:
            raise TooManyViolations(f"{feed}: {', '.join(bad)}")
        write_once(found, counts, f"batch={batch_id:012d}")
        found.unpersist()

    stream = spark.readStream.schema(spark.read.parquet(pattern).schema).option("maxFilesPerTrigger", 1000).parquet(pattern)
    _run(stream.writeStream.foreachBatch(each_batch), f"{counts}-checkpoint")
    folders = finished_folders(spark, counts, "batch=")
    stored = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return stored.groupBy(F.lit(feed).alias("feed"), "batch_file", "rule").agg(
        F.sum("total_rows").alias("total_rows"), F.sum("violations").alias("violations"))


def monitor_feed_quality(spark: SparkSession, data_dir: str, limit: float | None = None) -> DataFrame:
    """Broken quality rules per feed, landed file and rule, brought up to date with what has landed."""
    root = table_folder(spark, data_dir, "stream/quality")
    found = None
    for feed, (table, _, _) in CHECKS.items():
        # A pattern, because the table may be one file or a folder of files.
        one = watch_feed(spark, feed, f"{data_dir.rstrip('/')}/{table}.parquet*", root, limit)
        found = one if found is None else found.unionByName(one)
    return found
