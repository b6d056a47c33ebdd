"""Audits of the landed feeds: ingestion counts, corrections, late arrivals,
cross-feed coverage, rescheduled fixtures, statistic stems and name variants.

Every audit is a grouped aggregation keyed by match id, stem or name; a key
landed many times is pre-aggregated on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varzea.functions.dates import as_date, parse_day
from varzea.functions.text import match_key
from varzea.registry import REGISTRY_STEMS

RESCHEDULE_WINDOW_DAYS = 14


def ingestion_audit(feeds: dict[str, DataFrame], as_of) -> DataFrame:
    """Per feed: keys stored before ``as_of``, the day's batch rows and keys, new
    keys and final keys (rows landed after ``as_of`` are ignored)."""
    day = as_date(as_of)
    out = None
    for name, feed in feeds.items():
        landed = F.to_date("landed_at")
        per_id = feed.where(landed <= day).groupBy("id").agg(
            F.min("landed_at").alias("first"),
            F.count_if(landed == day).alias("on_day"),
        )
        first_day = F.to_date("first")
        one = per_id.agg(
            F.lit(name).alias("feed"),
            F.count_if(first_day < day).alias("stored_keys"),
            F.sum("on_day").cast("bigint").alias("batch_rows"),
            F.count_if(F.col("on_day") > 0).alias("batch_keys"),
            F.count_if((F.col("on_day") > 0) & (first_day == day)).alias("new_keys"),
            F.count(F.lit(1)).alias("final_keys"),
        ).withColumn("batch_rows", F.coalesce("batch_rows", F.lit(0)).cast("bigint"))
        out = one if out is None else out.unionByName(one)
    return out


def _score_text() -> Column:
    return F.concat(
        F.coalesce(F.col("placar_casa"), F.lit("null")), F.lit("-"), F.coalesce(F.col("placar_visitante"), F.lit("null"))
    )


def score_corrections(results: DataFrame) -> DataFrame:
    """Matches whose landed score changed between sightings."""
    per_id = results.groupBy("id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct(F.struct("placar_casa", "placar_visitante")).alias("distinct_scores"),
        F.min(F.struct(F.col("landed_at"), _score_text().alias("s"))).alias("first"),
        F.max(F.struct(F.col("landed_at"), _score_text().alias("s"))).alias("last"),
    )
    return per_id.where(F.col("distinct_scores") > 1).select(
        "id", F.col("first.s").alias("first_score"), F.col("last.s").alias("last_score"), "sightings", "distinct_scores"
    )


def late_arrivals(results: DataFrame, days: int = 2) -> DataFrame:
    """Results first landed more than ``days`` after their match day."""
    valid = results.select("id", "campeonato", "landed_at", parse_day(F.col("data")).alias("match_day")).where(
        F.col("match_day").isNotNull()
    )
    per_id = valid.groupBy("id").agg(
        F.min(F.struct("landed_at", "campeonato", "match_day")).alias("first")
    )
    delay = F.datediff(F.to_date("first.landed_at"), F.col("first.match_day"))
    return per_id.select(
        "id", F.col("first.campeonato").alias("campeonato"), F.col("first.match_day").alias("match_day"),
        F.col("first.landed_at").alias("first_landed"), delay.alias("delay_days"),
    ).where(F.col("delay_days") > days)


def feed_reconciliation(results: DataFrame, calendar: DataFrame, statistics: DataFrame) -> DataFrame:
    """Which feeds hold each match key."""
    def flags(df: DataFrame, r: bool, c: bool, s: bool) -> DataFrame:
        return df.select("id", F.lit(r).alias("r"), F.lit(c).alias("c"), F.lit(s).alias("s"))

    ids = flags(results, True, False, False).unionByName(flags(calendar, False, True, False)).unionByName(
        flags(statistics, False, False, True)
    )
    per_id = ids.groupBy("id").agg(
        F.max("r").alias("in_results"), F.max("c").alias("in_calendar"), F.max("s").alias("in_statistics")
    )
    return per_id.withColumn("match_day", parse_day(F.substring("id", -10, 10)))


def rescheduled_fixtures(raw_calendar: DataFrame, result_ids: DataFrame,
                         window_days: int = RESCHEDULE_WINDOW_DAYS) -> DataFrame:
    """Pairs of calendar rows for the same competition, season and teams whose
    dates differ by at most ``window_days``, the older landed first and never
    played under its key.

    Written as a band join: dates fall in buckets of ``window_days`` days and
    each replacement probes its own and the two neighbouring buckets, so only
    rows within reach of each other are compared, never all pairs of a group.
    """
    keys = ["Campeonato", "temporada", "time_casa", "time_visitante"]
    dated = raw_calendar.select(*keys, "id", "landed_at", parse_day(F.col("data")).alias("day")).where(
        F.col("day").isNotNull()
    )
    bucket = F.floor(F.unix_date("day") / window_days)
    unplayed = dated.join(result_ids.select("id").distinct(), "id", "left_anti")
    old = unplayed.select(*keys, F.col("id").alias("old_id"), F.col("landed_at").alias("old_landed"),
                          F.col("day").alias("old_date"), bucket.alias("b"))
    new = dated.select(
        *keys, F.col("id").alias("new_id"), F.col("landed_at").alias("new_landed"), F.col("day").alias("new_date"),
        F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("b"),
    )
    pairs = old.join(new, keys + ["b"])
    gap = F.datediff("new_date", "old_date")
    return pairs.where(
        (F.col("old_date") != F.col("new_date")) & (F.abs(gap) <= window_days)
        & (F.col("old_landed") < F.col("new_landed"))
    ).select("old_id", "new_id", "old_date", "new_date", gap.alias("days_moved"))


def statistics_schema_drift(stats: DataFrame) -> DataFrame:
    """Each landed statistic stem (and every registry stem): whether the registry
    knows it, how many rows fill it, first and last landing time."""
    landed = sorted({c[: -len("_home")] for c in stats.columns if c.endswith("_home")}
                    | {c[: -len("_away")] for c in stats.columns if c.endswith("_away")})
    aggs = []
    for stem in landed:
        present = None
        for side in ("home", "away"):
            if f"{stem}_{side}" in stats.columns:
                p = F.col(f"`{stem}_{side}`").isNotNull()
                present = p if present is None else present | p
        aggs += [
            F.count_if(present).alias(f"{stem}__n"),
            F.min(F.when(present, F.col("landed_at"))).alias(f"{stem}__first"),
            F.max(F.when(present, F.col("landed_at"))).alias(f"{stem}__last"),
        ]
    wide = stats.agg(*aggs) if aggs else stats.sparkSession.range(1).select()
    entries = [
        F.struct(F.lit(s).alias("stem"), F.col(f"{s}__n").alias("rows_present"),
                 F.col(f"{s}__first").alias("first_seen"), F.col(f"{s}__last").alias("last_seen"))
        for s in landed
    ]
    entries += [
        F.struct(F.lit(s).alias("stem"), F.lit(0).cast("bigint").alias("rows_present"),
                 F.lit(None).cast("timestamp_ntz").alias("first_seen"), F.lit(None).cast("timestamp_ntz").alias("last_seen"))
        for s in REGISTRY_STEMS if s not in landed
    ]
    long = wide.select(F.inline(F.array(*entries)))
    return long.select("stem", F.col("stem").isin(*REGISTRY_STEMS).alias("in_registry"),
                       "rows_present", "first_seen", "last_seen")


def team_names(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct non-null team names of the two listing feeds."""
    names = None
    for df in (results, calendar):
        for c in ("time_casa", "time_visitante"):
            one = df.select(F.col(c).alias("name"))
            names = one if names is None else names.unionByName(one)
    return names.where(F.col("name").isNotNull()).distinct()


def team_name_conflicts(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Team names written differently: same text before the first newline,
    trimmed, but different raw text."""
    names = team_names(results, calendar)
    base = F.regexp_replace(F.substring_index("name", "\n", 1), r"^\s+|\s+$", "")
    grouped = names.groupBy(base.alias("base")).agg(F.collect_list("name").alias("variants"))
    return grouped.where(F.size("variants") > 1).select(
        "base", F.array_sort("variants").alias("variants"), F.size("variants").cast("int").alias("n_variants")
    )


def assign_match_keys(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """The match key of every distinct (home, away, date text) triple of the feeds."""
    cols = ["time_casa", "time_visitante", "data"]
    triples = results.select(*cols).unionByName(calendar.select(*cols)).where(
        F.col("time_casa").isNotNull() & F.col("time_visitante").isNotNull() & F.col("data").isNotNull()
    ).distinct()
    return triples.withColumn("match_key", match_key(F.col("time_casa"), F.col("time_visitante"), F.col("data")))
