"""Reference SQL of the layer, gold and report queries, for DuckDB.

These statements restate what each query returns in plain SQL over the landed
tables (registered as views named ``results_feed``, ``fixtures_feed``,
``stats_feed``). Tests run them in DuckDB and compare with the Spark jobs.
Rounding is half up on the value first rounded to 9 decimals, as in Spark.
"""

from __future__ import annotations

from varzea.plans.audit import AUDIT_DAY
from varzea.plans.reports import CHAMPIONSHIP, SEASON, STANDINGS_DAY
from varzea.registry import METRICS, SIDES, statistics_fields

_INT = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_PERCENT = r"^([+-]?[0-9]+(\.[0-9]+)?)%$"
_FRACTION = r"^[0-9]+(\.[0-9]+)?%\s*\(\s*[0-9]+\s*/\s*([0-9]+)\s*\)$"


def rnd(expr: str, digits: int) -> str:
    return f"CAST(ROUND(TRY_CAST(({expr}) AS DECIMAL(38,9)), {digits}) AS DOUBLE)"


def _latest(table: str, columns: list[str]) -> str:
    """One row per id: latest landed_at, ties broken by the other columns."""
    others = [c for c in columns if c not in ("id", "landed_at")]
    order = ", ".join(["landed_at DESC"] + [f'"{c}" DESC NULLS LAST' for c in others])
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {order}) AS _rn "
        f"FROM {table}) WHERE _rn = 1"
    )


_RESULT_COLS = ["id", "origem", "campeonato", "temporada", "rodada", "data", "hora", "time_casa",
                "time_visitante", "placar_casa", "placar_visitante", "batch_file", "landed_at"]
_CALENDAR_COLS = ["id", "Campeonato", "temporada", "rodada", "data", "hora", "time_casa", "time_visitante",
                  "origem", "batch_file", "landed_at"]


def _stat_value(name: str, kind: str) -> str:
    v = f"regexp_replace(\"{name}\", '^\\s+|\\s+$', '', 'g')"
    number = (
        f"CASE WHEN regexp_full_match({v}, '{_NUMBER}') THEN {v} "
        f"WHEN regexp_full_match({v}, '{_PERCENT}') THEN regexp_extract({v}, '{_PERCENT}', 1) "
        f"WHEN regexp_full_match({v}, '{_FRACTION}') THEN regexp_extract({v}, '{_FRACTION}', 2) END"
    )
    if kind == "int":
        return f"CASE WHEN regexp_full_match(({number}), '{_INT}') THEN TRY_CAST(({number}) AS INTEGER) END"
    digits = 1 if name.startswith("possession") else 2
    return rnd(f"TRY_CAST(({number}) AS DOUBLE)", digits)


def _kickoff(date_col: str, time_col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({time_col}, '[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN TRY_STRPTIME({date_col} || ' ' || {time_col}, '%d/%m/%Y %H:%M') END"
    )


_BRONZE_STATISTICS = ", ".join(f'"{c}"' for c in statistics_fields())
_SILVER_STATISTICS = ", ".join(
    ["id AS match_id", "date AS match_date"]
    + [f'"{m.raw}_{s}" AS "{m.silver}_{s}"' for m in METRICS for s in SIDES]
)
_TYPED_STATISTICS = ", ".join(
    ["match_id", "TRY_STRPTIME(match_date, '%d/%m/%Y')::DATE AS match_date"]
    + [f'{_stat_value(f"{m.silver}_{s}", m.kind)} AS "{m.silver}_{s}"' for m in METRICS for s in SIDES]
)

#: All layers as common table expressions, from the raw tables to typed statistics.
LAYERS_CTE = f"""
raw_results AS ({_latest('results_feed', _RESULT_COLS)}),
raw_calendar AS ({_latest('fixtures_feed', _CALENDAR_COLS)}),
raw_statistics AS ({_latest('stats_feed', [*statistics_fields(), 'batch_file', 'landed_at'])}),
silver_finished_matches AS (
  SELECT id AS match_id, campeonato AS championship, temporada AS season, rodada AS round,
         time_casa AS home_team, time_visitante AS away_team, origem AS country,
         CASE WHEN regexp_full_match(placar_casa, '{_INT}') THEN TRY_CAST(placar_casa AS INTEGER) END AS home_score,
         CASE WHEN regexp_full_match(placar_visitante, '{_INT}') THEN TRY_CAST(placar_visitante AS INTEGER) END AS away_score,
         {_kickoff('data', 'hora')} AS match_date
  FROM raw_results),
silver_calendar AS (
  SELECT id AS match_id, Campeonato AS championship, temporada AS season, rodada AS round,
         time_casa AS home_team, time_visitante AS away_team, origem AS country,
         {_kickoff('data', 'hora')} AS match_datetime
  FROM raw_calendar WHERE time_casa IS NOT NULL AND time_visitante IS NOT NULL),
bronze_statistics AS (SELECT {_BRONZE_STATISTICS} FROM raw_statistics),
silver_statistics AS (SELECT {_SILVER_STATISTICS} FROM bronze_statistics WHERE id IS NOT NULL AND date IS NOT NULL),
typed_statistics AS (SELECT {_TYPED_STATISTICS} FROM silver_statistics)"""


_MATCH_STATS = (
    "big_chances", "expected_assists_xa", "goalkeeper_saves", "tackles", "interceptions",
    "yellow_cards", "fouls_committed", "corners", "offsides", "shots_inside_box", "crosses",
    "final_third_passes", "through_balls", "clearances",
)


def _acc(side: str) -> str:
    return (
        f"CASE WHEN s.total_shots_{side} > 0 THEN "
        f"{rnd(f's.shots_on_target_{side} / s.total_shots_{side} * 100', 2)} ELSE 0.0 END"
    )


MATCHES_COMPLETE_CTE = f"""
matches_complete AS (
  SELECT r.match_id, COALESCE(r.match_date, c.match_datetime) AS match_datetime,
         r.championship, r.season, r.round, r.country, r.home_team, r.away_team, r.home_score, r.away_score,
         CASE WHEN r.home_score > r.away_score THEN 'Home Win' WHEN r.home_score < r.away_score THEN 'Away Win'
              ELSE 'Draw' END AS match_result,
         r.home_score + r.away_score AS total_goals,
         s.expected_goals_xg_home, s.expected_goals_xg_away,
         s.expected_goals_xg_home + s.expected_goals_xg_away AS total_xg,
         s.possession_home, s.possession_away, s.total_shots_home, s.total_shots_away,
         s.shots_on_target_home, s.shots_on_target_away,
         {_acc('home')} AS shot_accuracy_home_pct, {_acc('away')} AS shot_accuracy_away_pct,
         {', '.join(f's.{c}_home, s.{c}_away' for c in _MATCH_STATS)}
  FROM silver_finished_matches r
  LEFT JOIN typed_statistics s ON r.match_id = s.match_id
  LEFT JOIN silver_calendar c ON r.match_id = c.match_id)"""

TEAM_PERFORMANCE_CTE = f"""
sides AS (
  SELECT home_team AS team, championship, season, country, 'home' AS location,
         CASE match_result WHEN 'Home Win' THEN 'win' WHEN 'Away Win' THEN 'loss' ELSE 'draw' END AS outcome,
         home_score AS scored, away_score AS conceded, possession_home AS possession,
         expected_goals_xg_home AS xg, shots_on_target_home AS shots_on_target, total_shots_home AS total_shots
  FROM matches_complete
  UNION ALL
  SELECT away_team, championship, season, country, 'away',
         CASE match_result WHEN 'Away Win' THEN 'win' WHEN 'Home Win' THEN 'loss' ELSE 'draw' END,
         away_score, home_score, possession_away, expected_goals_xg_away, shots_on_target_away, total_shots_away
  FROM matches_complete),
team_agg AS (
  SELECT team, championship, season, country,
         COUNT(*) AS total_games,
         COUNT(*) FILTER (WHERE location = 'home') AS games_home,
         COUNT(*) FILTER (WHERE location = 'away') AS games_away,
         COUNT(*) FILTER (WHERE outcome = 'win') AS total_wins,
         COUNT(*) FILTER (WHERE outcome = 'draw') AS total_draws,
         COUNT(*) FILTER (WHERE outcome = 'loss') AS total_losses,
         CAST(COALESCE(SUM(scored), 0) AS BIGINT) AS total_goals_scored,
         CAST(COALESCE(SUM(conceded), 0) AS BIGINT) AS total_goals_conceded,
         AVG(possession) FILTER (WHERE location = 'home') AS possession_h,
         AVG(possession) FILTER (WHERE location = 'away') AS possession_a,
         AVG(xg) FILTER (WHERE location = 'home') AS xg_h,
         AVG(xg) FILTER (WHERE location = 'away') AS xg_a,
         AVG(shots_on_target) FILTER (WHERE location = 'home') AS sot_h,
         AVG(shots_on_target) FILTER (WHERE location = 'away') AS sot_a,
         AVG(total_shots) FILTER (WHERE location = 'home') AS ts_h,
         AVG(total_shots) FILTER (WHERE location = 'away') AS ts_a
  FROM sides GROUP BY ALL),
team_performance AS (
  SELECT team, championship, season, country, total_games, games_home, games_away,
         total_wins, total_draws, total_losses, 3 * total_wins + total_draws AS total_points,
         total_goals_scored, total_goals_conceded, total_goals_scored - total_goals_conceded AS goal_difference,
         {rnd('(COALESCE(possession_h, 0) + COALESCE(possession_a, 0)) / 2', 2)} AS avg_possession,
         {rnd('(COALESCE(xg_h, 0) + COALESCE(xg_a, 0)) / 2', 2)} AS avg_xg,
         {rnd('(COALESCE(sot_h, 0) + COALESCE(sot_a, 0)) / 2', 2)} AS avg_shots_on_target,
         {rnd('(COALESCE(ts_h, 0) + COALESCE(ts_a, 0)) / 2', 2)} AS avg_total_shots
  FROM team_agg)"""

XG_ANALYSIS_CTE = f"""
xg_analysis AS (
  SELECT match_id, match_datetime, championship, season, home_team, away_team, home_score, away_score,
         expected_goals_xg_home, expected_goals_xg_away,
         {rnd('home_score - expected_goals_xg_home', 2)} AS xg_overperformance_home,
         {rnd('away_score - expected_goals_xg_away', 2)} AS xg_overperformance_away,
         CASE WHEN expected_goals_xg_home > 0 THEN {rnd('home_score / expected_goals_xg_home * 100', 2)} END
           AS conversion_efficiency_home_pct,
         CASE WHEN expected_goals_xg_away > 0 THEN {rnd('away_score / expected_goals_xg_away * 100', 2)} END
           AS conversion_efficiency_away_pct,
         CASE WHEN home_score - expected_goals_xg_home > 1 THEN 'Home Overperformed'
              WHEN away_score - expected_goals_xg_away > 1 THEN 'Away Overperformed'
              WHEN expected_goals_xg_home - home_score > 1 THEN 'Home Underperformed'
              WHEN expected_goals_xg_away - away_score > 1 THEN 'Away Underperformed'
              ELSE 'As Expected' END AS performance_classification
  FROM matches_complete
  WHERE expected_goals_xg_home IS NOT NULL AND expected_goals_xg_away IS NOT NULL)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


MATCHES_COMPLETE_SQL = _with(LAYERS_CTE, MATCHES_COMPLETE_CTE) + "\nSELECT * FROM matches_complete"


TEAM_PERFORMANCE_SQL = _with(LAYERS_CTE, MATCHES_COMPLETE_CTE, TEAM_PERFORMANCE_CTE) + (
        "\nSELECT * FROM team_performance"
    )


XG_ANALYSIS_SQL = _with(LAYERS_CTE, MATCHES_COMPLETE_CTE, XG_ANALYSIS_CTE) + "\nSELECT * FROM xg_analysis"


HEAD_TO_HEAD_SQL = _with(LAYERS_CTE, MATCHES_COMPLETE_CTE) + """
SELECT home_team, away_team, championship, season, COUNT(*) AS total_matches,
       COUNT(*) FILTER (WHERE match_result = 'Home Win') AS home_wins,
       COUNT(*) FILTER (WHERE match_result = 'Away Win') AS away_wins,
       COUNT(*) FILTER (WHERE match_result = 'Draw') AS draws,
       CAST(SUM(home_score) AS BIGINT) AS total_goals_home, CAST(SUM(away_score) AS BIGINT) AS total_goals_away,
       AVG(home_score) AS avg_goals_home, AVG(away_score) AS avg_goals_away,
       MAX(home_score) AS max_goals_home, MAX(away_score) AS max_goals_away
FROM matches_complete GROUP BY ALL"""


_AD = (
    ("avg_shots", "total_shots"), ("avg_shots_on_target", "shots_on_target"),
    ("avg_shots_inside_box", "shots_inside_box"), ("avg_big_chances", "big_chances"),
    ("avg_shot_accuracy", None), ("avg_xa", "expected_assists_xa"), ("avg_crosses", "crosses"),
    ("avg_final_third_passes", "final_third_passes"), ("avg_through_balls", "through_balls"),
    ("avg_saves_made", "goalkeeper_saves"), ("avg_tackles", "tackles"), ("avg_interceptions", "interceptions"),
    ("avg_clearances", "clearances"), ("avg_goals_conceded", None),
)


def _venue(s: str, o: str) -> str:
    cols = ", ".join(f"{src}_{s} AS {src}" for _, src in _AD if src)
    return (
        f"SELECT {s}_team AS team, championship, season, '{s}' AS location, {cols}, "
        f"{o}_score AS conceded FROM matches_complete"
    )


_AD_MEANS = ", ".join(
    "AVG(CASE WHEN total_shots > 0 THEN shots_on_target / total_shots * 100 END) AS avg_shot_accuracy"
    if name == "avg_shot_accuracy"
    else "AVG(conceded) AS avg_goals_conceded" if name == "avg_goals_conceded"
    else f"AVG({src}) AS {name}"
    for name, src in _AD
)

ATTACK_DEFENSE_METRICS_SQL = _with(LAYERS_CTE, MATCHES_COMPLETE_CTE) + f"""
, sides AS ({_venue('home', 'away')} UNION ALL {_venue('away', 'home')})
SELECT team, championship, season, {_AD_MEANS}, location FROM sides GROUP BY team, championship, season, location"""


_STANDINGS = "total_points DESC, goal_difference DESC, team ASC NULLS LAST, country ASC NULLS LAST"
_PPG = f"CASE WHEN total_games <> 0 THEN {rnd('total_points / total_games', 2)} END"


LEAGUE_TABLE_SQL = _with(LAYERS_CTE, MATCHES_COMPLETE_CTE, TEAM_PERFORMANCE_CTE) + f"""
SELECT CAST(row_number() OVER (ORDER BY {_STANDINGS}) AS INTEGER) AS position, team, total_games, total_wins,
       total_draws, total_losses, total_points, goal_difference, {_PPG} AS points_per_game
FROM team_performance WHERE championship = '{CHAMPIONSHIP}' AND season = '{SEASON}'
ORDER BY position LIMIT 20"""


LEAGUE_TABLES_ALL_SQL = _with(LAYERS_CTE, MATCHES_COMPLETE_CTE, TEAM_PERFORMANCE_CTE) + f"""
SELECT championship, season,
       CAST(row_number() OVER (PARTITION BY championship, season ORDER BY {_STANDINGS}) AS INTEGER) AS position,
       team, country, total_games, total_points, goal_difference, {_PPG} AS points_per_game
FROM team_performance"""


_PLAYED_PERFORMANCE_CTE = TEAM_PERFORMANCE_CTE.replace("FROM matches_complete", "FROM played")

STANDINGS_AS_OF_SQL = _with(LAYERS_CTE, MATCHES_COMPLETE_CTE) + f""",
played AS (SELECT * FROM matches_complete WHERE championship = '{CHAMPIONSHIP}' AND season = '{SEASON}'
           AND match_datetime < DATE '{STANDINGS_DAY}' + INTERVAL 1 DAY),{_PLAYED_PERFORMANCE_CTE}
SELECT CAST(row_number() OVER (ORDER BY {_STANDINGS}) AS INTEGER) AS position, team, country, total_games,
       total_points, goal_difference, {_PPG} AS points_per_game
FROM team_performance"""


_KPIS = f"""COUNT(DISTINCT match_id) AS total_matches, CAST(SUM(total_goals) AS BIGINT) AS total_goals,
       {rnd('AVG(total_goals)', 2)} AS avg_goals_per_match, {rnd('AVG(total_xg)', 2)} AS avg_xg_per_match,
       COUNT(DISTINCT home_team) AS total_teams"""


SEASON_KPIS_SQL = _with(LAYERS_CTE, MATCHES_COMPLETE_CTE) + f"""
SELECT {_KPIS} FROM matches_complete WHERE championship = '{CHAMPIONSHIP}' AND season = '{SEASON}'"""


COMPETITION_SEASON_KPIS_SQL = _with(LAYERS_CTE, MATCHES_COMPLETE_CTE) + f"""
SELECT championship, season, {_KPIS} FROM matches_complete GROUP BY championship, season"""


STATISTICS_COVERAGE_SQL = _with(LAYERS_CTE, MATCHES_COMPLETE_CTE) + f"""
, agg AS (
  SELECT m.championship, m.season, COUNT(*) AS matches,
         COUNT(*) FILTER (WHERE m.match_id IN (SELECT match_id FROM silver_statistics)) AS with_statistics,
         COUNT(*) FILTER (WHERE expected_goals_xg_home IS NOT NULL AND expected_goals_xg_away IS NOT NULL) AS with_xg
  FROM matches_complete m GROUP BY m.championship, m.season)
SELECT championship, season, matches, with_statistics, with_xg,
       {rnd('100.0 * with_statistics / matches', 2)} AS coverage_pct FROM agg"""


SILVER_FINISHED_MATCHES_SQL = _with(LAYERS_CTE) + "\nSELECT * FROM silver_finished_matches"


SILVER_CALENDAR_SQL = _with(LAYERS_CTE) + "\nSELECT * FROM silver_calendar"


BRONZE_RESULTS_SQL = _with(LAYERS_CTE) + (
        "\nSELECT id, campeonato, temporada, rodada, data, hora, time_casa, time_visitante, origem, "
        "placar_casa, placar_visitante FROM raw_results"
    )


BRONZE_CALENDAR_SQL = _with(LAYERS_CTE) + (
        '\nSELECT id, "Campeonato", temporada, rodada, data, hora, time_casa, time_visitante, origem FROM raw_calendar'
    )


FILTER_LOOKBACK_SQL = _with(LAYERS_CTE) + f"""
SELECT * FROM silver_finished_matches
WHERE CAST(match_date AS DATE) BETWEEN DATE '{AUDIT_DAY}' - INTERVAL 2 DAY AND DATE '{AUDIT_DAY}'"""


# ------------------------------------------------------------ merges and audits

_KEEP = ["id", "campeonato", "temporada", "rodada", "data", "hora", "time_casa", "time_visitante", "origem",
         "placar_casa", "placar_visitante", "batch_file", "landed_at"]


def _ordered_pick(table: str, columns: list[str], latest: bool) -> str:
    others = [c for c in columns if c not in ("id", "landed_at")]
    if latest:
        order = ", ".join(["landed_at DESC"] + [f'"{c}" DESC NULLS LAST' for c in others])
    else:
        order = ", ".join(["landed_at ASC"] + [f'"{c}" ASC NULLS FIRST' for c in others])
    cols = ", ".join(f'"{c}"' for c in columns)
    return (
        f"SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY id ORDER BY {order}) AS _rn "
        f"FROM {table}) WHERE _rn = 1"
    )


APPEND_NEW_KEYS_SQL = _ordered_pick("results_feed", _KEEP, latest=False)


UPSERT_BY_KEY_SQL = _ordered_pick("results_feed", _KEEP, latest=True)


LOAD_RAW_TABLES_SQL = """
SELECT 'raw_results' AS table_name, COUNT(*) AS rows_read, COUNT(DISTINCT id) AS final_rows FROM results_feed
UNION ALL SELECT 'raw_calendar', COUNT(*), COUNT(DISTINCT id) FROM fixtures_feed
UNION ALL SELECT 'raw_statistics', COUNT(*), COUNT(DISTINCT id) FROM stats_feed"""


EXPECT_OR_DROP_SQL = _with(LAYERS_CTE) + """
SELECT * FROM silver_finished_matches
WHERE COALESCE(match_id IS NOT NULL, FALSE) AND COALESCE(home_team IS NOT NULL AND away_team IS NOT NULL, FALSE)
  AND COALESCE(match_date IS NOT NULL, FALSE) AND COALESCE(home_score >= 0 AND away_score >= 0, FALSE)"""


EXPECTATION_REPORT_SQL = _with(LAYERS_CTE) + """
SELECT 'realistic_xg' AS rule,
       COUNT(*) FILTER (WHERE NOT COALESCE(expected_goals_xg_home >= 0 AND expected_goals_xg_away >= 0, FALSE))
         AS violations, COUNT(*) AS total_rows FROM typed_statistics
UNION ALL
SELECT 'valid_possession',
       COUNT(*) FILTER (WHERE NOT COALESCE(possession_home + possession_away BETWEEN 95 AND 105, FALSE)),
       COUNT(*) FROM typed_statistics"""


EXPECT_UNIQUE_SQL = _with(LAYERS_CTE) + "\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT id) AS distinct_keys, "
    f"COUNT(DISTINCT id) = COUNT(*) AS passed FROM {name}"
    for name in ("results_feed", "fixtures_feed", "stats_feed", "raw_results", "raw_calendar", "raw_statistics")
)


INGESTION_AUDIT_SQL = "\nUNION ALL".join(f"""
SELECT '{feed}' AS feed,
       COUNT(*) FILTER (WHERE first_day < DATE '{AUDIT_DAY}') AS stored_keys,
       CAST(COALESCE(SUM(on_day), 0) AS BIGINT) AS batch_rows,
       COUNT(*) FILTER (WHERE on_day > 0) AS batch_keys,
       COUNT(*) FILTER (WHERE on_day > 0 AND first_day = DATE '{AUDIT_DAY}') AS new_keys,
       COUNT(*) AS final_keys
FROM (SELECT id, CAST(MIN(landed_at) AS DATE) AS first_day,
             COUNT(*) FILTER (WHERE CAST(landed_at AS DATE) = DATE '{AUDIT_DAY}') AS on_day
      FROM {table} WHERE CAST(landed_at AS DATE) <= DATE '{AUDIT_DAY}' GROUP BY id)"""
    for feed, table in (("results", "results_feed"), ("calendar", "fixtures_feed"), ("statistics", "stats_feed")))


SCORE_CORRECTIONS_SQL = """
WITH s AS (SELECT id, landed_at, placar_casa, placar_visitante,
                  COALESCE(placar_casa, 'null') || '-' || COALESCE(placar_visitante, 'null') AS sc
           FROM results_feed)
SELECT id, first(sc ORDER BY landed_at ASC, sc ASC) AS first_score,
       first(sc ORDER BY landed_at DESC, sc DESC) AS last_score,
       COUNT(*) AS sightings, COUNT(DISTINCT {'a': placar_casa, 'b': placar_visitante}) AS distinct_scores
FROM s GROUP BY id HAVING COUNT(DISTINCT {'a': placar_casa, 'b': placar_visitante}) > 1"""


LATE_ARRIVALS_SQL = f"""
WITH v AS (SELECT id, campeonato, landed_at, CAST(TRY_STRPTIME(data, '%d/%m/%Y') AS DATE) AS match_day
           FROM results_feed),
f AS (SELECT id,
             first(campeonato ORDER BY landed_at ASC, campeonato ASC NULLS FIRST, match_day ASC) AS campeonato,
             first(match_day ORDER BY landed_at ASC, campeonato ASC NULLS FIRST, match_day ASC) AS match_day,
             MIN(landed_at) AS first_landed
      FROM v WHERE match_day IS NOT NULL GROUP BY id)
SELECT id, campeonato, match_day, first_landed,
       CAST(date_diff('day', match_day, CAST(first_landed AS DATE)) AS INTEGER) AS delay_days
FROM f WHERE date_diff('day', match_day, CAST(first_landed AS DATE)) > 2"""


FEED_RECONCILIATION_SQL = """
WITH ids AS (SELECT id, 1 AS r, 0 AS c, 0 AS s FROM results_feed
             UNION ALL SELECT id, 0, 1, 0 FROM fixtures_feed
             UNION ALL SELECT id, 0, 0, 1 FROM stats_feed)
SELECT id, MAX(r) = 1 AS in_results, MAX(c) = 1 AS in_calendar, MAX(s) = 1 AS in_statistics,
       CAST(TRY_STRPTIME(right(id, 10), '%d/%m/%Y') AS DATE) AS match_day
FROM ids GROUP BY id"""


RESCHEDULED_FIXTURES_SQL = _with(LAYERS_CTE) + f""",
d AS (SELECT *, CAST(TRY_STRPTIME(data, '%d/%m/%Y') AS DATE) AS day FROM raw_calendar)
SELECT o.id AS old_id, n.id AS new_id, o.day AS old_date, n.day AS new_date,
       CAST(date_diff('day', o.day, n.day) AS INTEGER) AS days_moved
FROM d o JOIN d n
  ON o."Campeonato" = n."Campeonato" AND o.temporada = n.temporada
 AND o.time_casa = n.time_casa AND o.time_visitante = n.time_visitante
WHERE o.day IS NOT NULL AND n.day IS NOT NULL AND o.day <> n.day
  AND abs(date_diff('day', o.day, n.day)) <= 14 AND o.landed_at < n.landed_at
  AND o.id NOT IN (SELECT id FROM results_feed)"""


TEAM_NAME_CONFLICTS_SQL = """
WITH n AS (SELECT time_casa AS name FROM results_feed UNION SELECT time_visitante FROM results_feed
           UNION SELECT time_casa FROM fixtures_feed UNION SELECT time_visitante FROM fixtures_feed),
b AS (SELECT regexp_replace(split_part(name, chr(10), 1), '^\\s+|\\s+$', '', 'g') AS base, name
      FROM n WHERE name IS NOT NULL)
SELECT base, list_sort(list(name)) AS variants, CAST(COUNT(*) AS INTEGER) AS n_variants
FROM b GROUP BY base HAVING COUNT(*) > 1"""


TYPE_STATISTICS_SQL = _with(LAYERS_CTE) + "\nSELECT * FROM typed_statistics"


SILVER_STATISTICS_SQL = _with(LAYERS_CTE) + "\nSELECT * FROM silver_statistics"
