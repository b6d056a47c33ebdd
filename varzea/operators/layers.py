"""Raw, bronze and silver layers of the three feeds.

* raw: one row per match key, the latest landed sighting winning.
* bronze: the fixed landed field lists, values untouched (absent metrics as
  typed nulls so a feed without some statistic still loads).
* silver: English names, typed scores and kick-off timestamps; statistics are
  typed in ``type_statistics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.functions.dates import as_date, kickoff_sql, within_lookback
from varzea.functions.numbers import int_text_sql, round_half_up_sql, statistic_value_sql
from varzea.registry import CALENDAR_FIELDS, METRICS, RESULT_FIELDS, SIDES, statistics_fields

# Decimals kept when typing fractional statistics.
_DOUBLE_DIGITS = {"possession": 1}


def project_or_null(df: DataFrame, names, dtype: str = "string") -> DataFrame:
    """Select ``names`` resolved case-insensitively; absent ones as typed nulls."""
    lowered = {c.lower(): c for c in df.columns}
    exprs = [
        f"`{lowered[n.lower()]}` AS `{n}`" if n.lower() in lowered else f"CAST(NULL AS {dtype}) AS `{n}`"
        for n in names
    ]
    return df.selectExpr(*exprs)


def pick_per_key(df: DataFrame, key: str | list[str] = "id", order: str = "landed_at",
                 latest: bool = True) -> DataFrame:
    """One row per ``key``: the row with the greatest (or smallest) ``order``.

    Rows tied on ``order`` are broken by the remaining columns, so the choice is
    deterministic and exact duplicates collapse to one row. Written as a
    grouped ``max``/``min`` over a struct, which Spark pre-aggregates on the map
    side: a key landed thousands of times costs one row per map task, not a
    skewed group in one reducer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = df.columns
    others = [c for c in columns if c not in keys and c != order]
    packed = ", ".join([f"`{order}`"] + [f"`{c}`" for c in others])
    pick = F.expr(f"{'max' if latest else 'min'}(struct({packed}))").alias("_row")
    out = df.groupBy(*keys).agg(pick)
    return out.selectExpr(*[f"`{c}`" if c in keys else f"_row.`{c}` AS `{c}`" for c in columns])


def raw_table(feed: DataFrame) -> DataFrame:
    """The raw table of a feed: one row per id, the latest landed row winning."""
    return pick_per_key(feed, "id", "landed_at", latest=True)


def bronze_calendar(raw: DataFrame) -> DataFrame:
    return project_or_null(raw, CALENDAR_FIELDS)


def bronze_results(raw: DataFrame) -> DataFrame:
    return project_or_null(raw, RESULT_FIELDS)


def bronze_statistics(raw: DataFrame) -> DataFrame:
    """id, date and the registry metrics per side; metrics the feed lacks are nulls."""
    return project_or_null(raw, statistics_fields())


def silver_calendar(bronze: DataFrame) -> DataFrame:
    """English names, kick-off timestamp; fixtures lacking a team are dropped."""
    return bronze.where(F.col("time_casa").isNotNull() & F.col("time_visitante").isNotNull()).selectExpr(
        "id AS match_id", "Campeonato AS championship", "temporada AS season", "rodada AS round",
        "time_casa AS home_team", "time_visitante AS away_team", "origem AS country",
        f"{kickoff_sql('data', 'hora')} AS match_datetime",
    )


def silver_finished_matches(bronze: DataFrame) -> DataFrame:
    """English names, integer scores (``-`` is null) and kick-off; keeps every row."""
    return bronze.selectExpr(
        "id AS match_id", "campeonato AS championship", "temporada AS season", "rodada AS round",
        "time_casa AS home_team", "time_visitante AS away_team", "origem AS country",
        f"{int_text_sql('placar_casa')} AS home_score",
        f"{int_text_sql('placar_visitante')} AS away_score",
        f"{kickoff_sql('data', 'hora')} AS match_date",
    )


def silver_statistics(bronze: DataFrame) -> DataFrame:
    """English metric names; rows without id or date are dropped. Values stay text."""
    renamed = ["id AS match_id", "date AS match_date"]
    renamed += [f"`{m.raw}_{s}` AS `{m.silver}_{s}`" for m in METRICS for s in SIDES]
    return bronze.where(F.col("id").isNotNull() & F.col("date").isNotNull()).selectExpr(*renamed)


def type_statistics(silver: DataFrame) -> DataFrame:
    """Displayed statistics to numbers: counts to int, xG-type values to doubles
    (2 decimals, possession 1); the match date to a date."""
    cols = ["match_id", "try_to_date(match_date, 'dd/MM/yyyy') AS match_date"]
    for m in METRICS:
        for s in SIDES:
            name = f"{m.silver}_{s}"
            value = statistic_value_sql(name, m.kind)
            if m.kind == "double":
                value = round_half_up_sql(value, _DOUBLE_DIGITS.get(m.silver, 2))
            cols.append(f"{value} AS `{name}`")
    return silver.selectExpr(*cols)


def filter_lookback(silver_results: DataFrame, as_of, days: int | None = 2) -> DataFrame:
    """Silver results whose match date lies in ``[as_of - days, as_of]``."""
    day = F.to_date(F.col("match_date"))
    return silver_results.where(within_lookback(day, as_date(as_of), days))


def silver_layers(results_feed: DataFrame, fixtures_feed: DataFrame, stats_feed: DataFrame) -> dict[str, DataFrame]:
    """All layers of the three feeds, by table name."""
    return layers_of_raw(raw_table(results_feed), raw_table(fixtures_feed), raw_table(stats_feed))


def layers_of_raw(raw_results: DataFrame, raw_calendar: DataFrame, raw_statistics: DataFrame) -> dict[str, DataFrame]:
    """All layers over three raw tables, by table name."""
    b_results = bronze_results(raw_results)
    b_calendar = bronze_calendar(raw_calendar)
    b_statistics = bronze_statistics(raw_statistics)
    s_statistics = silver_statistics(b_statistics)
    return {
        "raw_results": raw_results,
        "raw_calendar": raw_calendar,
        "raw_statistics": raw_statistics,
        "bronze_results": b_results,
        "bronze_calendar": b_calendar,
        "bronze_statistics": b_statistics,
        "silver_finished_matches": silver_finished_matches(b_results),
        "silver_calendar": silver_calendar(b_calendar),
        "silver_statistics": s_statistics,
        "typed_statistics": type_statistics(s_statistics),
    }
