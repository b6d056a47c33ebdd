"""Gold tables: the central match table and the facts computed from it.

The three inputs are keyed by ``match_id`` with one row per key, so the two
left joins of ``matches_complete`` are key-to-key; Spark shuffles each side once
on ``match_id`` and reuses that partitioning for the second join. Team facts
reshape every match into a home side and an away side with ``inline`` so one
scan and one aggregation serve both venues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.functions.numbers import round_half_up

# Statistics carried into the match table, in column order (each per side).
MATCH_STATISTICS = (
    "big_chances", "expected_assists_xa", "goalkeeper_saves", "tackles", "interceptions",
    "yellow_cards", "fouls_committed", "corners", "offsides", "shots_inside_box", "crosses",
    "final_third_passes", "through_balls", "clearances",
)

# Means of attack_defense_metrics: output name -> own-side statistic.
ATTACK_DEFENSE_MEANS = (
    ("avg_shots", "total_shots"),
    ("avg_shots_on_target", "shots_on_target"),
    ("avg_shots_inside_box", "shots_inside_box"),
    ("avg_big_chances", "big_chances"),
    ("avg_shot_accuracy", None),
    ("avg_xa", "expected_assists_xa"),
    ("avg_crosses", "crosses"),
    ("avg_final_third_passes", "final_third_passes"),
    ("avg_through_balls", "through_balls"),
    ("avg_saves_made", "goalkeeper_saves"),
    ("avg_tackles", "tackles"),
    ("avg_interceptions", "interceptions"),
    ("avg_clearances", "clearances"),
    ("avg_goals_conceded", None),
)


def _accuracy_sql(side: str) -> str:
    on, shots = f"s.shots_on_target_{side}", f"s.total_shots_{side}"
    return (f"CASE WHEN {shots} > 0 THEN CAST(round(try_cast({on} / {shots} * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) "
            f"ELSE 0.0D END AS shot_accuracy_{side}_pct")


def matches_complete(results: DataFrame, statistics: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each result with its typed statistics and calendar kick-off.

    ``results`` is silver finished matches, ``statistics`` typed statistics and
    ``calendar`` silver calendar, each one row per ``match_id``. The projection
    is SQL text so its 51 columns are parsed once on the JVM side.
    """
    r = results.alias("r")
    s = statistics.alias("s")
    c = calendar.select("match_id", F.col("match_datetime").alias("calendar_datetime")).alias("c")
    joined = r.join(s, F.col("r.match_id") == F.col("s.match_id"), "left").join(
        c, F.col("r.match_id") == F.col("c.match_id"), "left"
    )
    cols = [
        "r.match_id AS match_id",
        "coalesce(r.match_date, c.calendar_datetime) AS match_datetime",
        "r.championship AS championship", "r.season AS season", "r.round AS round", "r.country AS country",
        "r.home_team AS home_team", "r.away_team AS away_team", "r.home_score AS home_score",
        "r.away_score AS away_score",
        "CASE WHEN r.home_score > r.away_score THEN 'Home Win' WHEN r.home_score < r.away_score THEN 'Away Win' "
        "ELSE 'Draw' END AS match_result",
        "r.home_score + r.away_score AS total_goals",
        "s.expected_goals_xg_home AS expected_goals_xg_home", "s.expected_goals_xg_away AS expected_goals_xg_away",
        "s.expected_goals_xg_home + s.expected_goals_xg_away AS total_xg",
        "s.possession_home AS possession_home", "s.possession_away AS possession_away",
        "s.total_shots_home AS total_shots_home", "s.total_shots_away AS total_shots_away",
        "s.shots_on_target_home AS shots_on_target_home", "s.shots_on_target_away AS shots_on_target_away",
        _accuracy_sql("home"), _accuracy_sql("away"),
    ]
    for stat in MATCH_STATISTICS:
        cols += [f"s.{stat}_home AS {stat}_home", f"s.{stat}_away AS {stat}_away"]
    return joined.selectExpr(*cols)


# Fields of a team side: (name in side struct, home-match source, away-match source).
_SIDE_FIELDS = (
    ("team", "home_team", "away_team"),
    ("scored", "home_score", "away_score"),
    ("conceded", "away_score", "home_score"),
    ("possession", "possession_home", "possession_away"),
    ("xg", "expected_goals_xg_home", "expected_goals_xg_away"),
    ("xg_against", "expected_goals_xg_away", "expected_goals_xg_home"),
    ("shots_on_target", "shots_on_target_home", "shots_on_target_away"),
    ("total_shots", "total_shots_home", "total_shots_away"),
    ("shots_inside_box", "shots_inside_box_home", "shots_inside_box_away"),
    ("big_chances", "big_chances_home", "big_chances_away"),
    ("expected_assists_xa", "expected_assists_xa_home", "expected_assists_xa_away"),
    ("crosses", "crosses_home", "crosses_away"),
    ("final_third_passes", "final_third_passes_home", "final_third_passes_away"),
    ("through_balls", "through_balls_home", "through_balls_away"),
    ("goalkeeper_saves", "goalkeeper_saves_home", "goalkeeper_saves_away"),
    ("tackles", "tackles_home", "tackles_away"),
    ("interceptions", "interceptions_home", "interceptions_away"),
    ("clearances", "clearances_home", "clearances_away"),
)


def team_sides(matches: DataFrame, fields: tuple[str, ...] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per match, one per team: ``location`` ('home'/'away'), the
    team's own statistics, its goals for and against and its outcome
    (``win``/``draw``/``loss``), with the match columns named in ``keep``."""
    wanted = [f for f in _SIDE_FIELDS if fields is None or f[0] in fields or f[0] == "team"]
    home_outcome = F.when(F.col("match_result") == "Home Win", "win").when(
        F.col("match_result") == "Away Win", "loss").otherwise("draw")
    away_outcome = F.when(F.col("match_result") == "Away Win", "win").when(
        F.col("match_result") == "Home Win", "loss").otherwise("draw")
    home = F.struct(
        F.lit("home").alias("location"), home_outcome.alias("outcome"),
        *[F.col(h).alias(name) for name, h, _ in wanted],
    )
    away = F.struct(
        F.lit("away").alias("location"), away_outcome.alias("outcome"),
        *[F.col(a).alias(name) for name, _, a in wanted],
    )
    return matches.select(
        "match_id", "championship", "season", "country", *keep, F.inline(F.array(home, away))
    )


def team_performance(matches: DataFrame) -> DataFrame:
    """Games, results, points, goals and four venue-averaged means per team,
    championship, season and country."""
    sides = team_sides(matches, ("scored", "conceded", "possession", "xg", "shots_on_target", "total_shots"))
    is_home = F.col("location") == "home"
    is_away = F.col("location") == "away"

    def venue_mean(col: str, venue):
        return F.avg(F.when(venue, F.col(col)))

    agg = sides.groupBy("team", "championship", "season", "country").agg(
        F.count(F.lit(1)).alias("total_games"),
        F.count(F.when(is_home, 1)).alias("games_home"),
        F.count(F.when(is_away, 1)).alias("games_away"),
        F.count(F.when(F.col("outcome") == "win", 1)).alias("total_wins"),
        F.count(F.when(F.col("outcome") == "draw", 1)).alias("total_draws"),
        F.count(F.when(F.col("outcome") == "loss", 1)).alias("total_losses"),
        F.coalesce(F.sum("scored"), F.lit(0)).cast("bigint").alias("total_goals_scored"),
        F.coalesce(F.sum("conceded"), F.lit(0)).cast("bigint").alias("total_goals_conceded"),
        *[
            venue_mean(c, v).alias(f"{c}_{n}")
            for c in ("possession", "xg", "shots_on_target", "total_shots")
            for n, v in (("h", is_home), ("a", is_away))
        ],
    )

    def halved(c: str):
        return round_half_up((F.coalesce(F.col(f"{c}_h"), F.lit(0.0)) + F.coalesce(F.col(f"{c}_a"), F.lit(0.0))) / 2, 2)

    return agg.select(
        "team", "championship", "season", "country", "total_games", "games_home", "games_away",
        "total_wins", "total_draws", "total_losses",
        (F.col("total_wins") * 3 + F.col("total_draws")).alias("total_points"),
        "total_goals_scored", "total_goals_conceded",
        (F.col("total_goals_scored") - F.col("total_goals_conceded")).alias("goal_difference"),
        halved("possession").alias("avg_possession"),
        halved("xg").alias("avg_xg"),
        halved("shots_on_target").alias("avg_shots_on_target"),
        halved("total_shots").alias("avg_total_shots"),
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Outcome counts and goal sums, means and maxima per ordered team pair,
    championship and season."""
    return matches.groupBy("home_team", "away_team", "championship", "season").agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.count(F.when(F.col("match_result") == "Home Win", 1)).alias("home_wins"),
        F.count(F.when(F.col("match_result") == "Away Win", 1)).alias("away_wins"),
        F.count(F.when(F.col("match_result") == "Draw", 1)).alias("draws"),
        F.sum("home_score").cast("bigint").alias("total_goals_home"),
        F.sum("away_score").cast("bigint").alias("total_goals_away"),
        F.avg("home_score").alias("avg_goals_home"),
        F.avg("away_score").alias("avg_goals_away"),
        F.max("home_score").alias("max_goals_home"),
        F.max("away_score").alias("max_goals_away"),
    )


def attack_defense_metrics(matches: DataFrame) -> DataFrame:
    """Fourteen unrounded means per team, championship, season and venue."""
    sides = team_sides(matches)
    means = []
    for name, source in ATTACK_DEFENSE_MEANS:
        if name == "avg_shot_accuracy":
            value = F.when(F.col("total_shots") > 0, F.col("shots_on_target") / F.col("total_shots") * 100)
        elif name == "avg_goals_conceded":
            value = F.col("conceded")
        else:
            value = F.col(source)
        means.append(F.avg(value).alias(name))
    out = sides.groupBy("team", "championship", "season", "location").agg(*means)
    return out.select("team", "championship", "season", *[n for n, _ in ATTACK_DEFENSE_MEANS], "location")


def xg_analysis(matches: DataFrame) -> DataFrame:
    """Goals minus xG, conversion rate and a five-way class per match with both
    xG values."""
    m = matches.where(F.col("expected_goals_xg_home").isNotNull() & F.col("expected_goals_xg_away").isNotNull())
    hs, as_ = F.col("home_score"), F.col("away_score")
    hx, ax = F.col("expected_goals_xg_home"), F.col("expected_goals_xg_away")
    classification = (
        F.when(hs - hx > 1, "Home Overperformed")
        .when(as_ - ax > 1, "Away Overperformed")
        .when(hx - hs > 1, "Home Underperformed")
        .when(ax - as_ > 1, "Away Underperformed")
        .otherwise("As Expected")
    )
    return m.select(
        "match_id", "match_datetime", "championship", "season", "home_team", "away_team",
        "home_score", "away_score", "expected_goals_xg_home", "expected_goals_xg_away",
        round_half_up(hs - hx, 2).alias("xg_overperformance_home"),
        round_half_up(as_ - ax, 2).alias("xg_overperformance_away"),
        F.when(hx > 0, round_half_up(hs / hx * 100, 2)).alias("conversion_efficiency_home_pct"),
        F.when(ax > 0, round_half_up(as_ / ax * 100, 2)).alias("conversion_efficiency_away_pct"),
        classification.alias("performance_classification"),
    )


#: The facts computed from the match table: table name -> function.
FACTS = {
    "fact_team_performance": team_performance,
    "fact_xg_analysis": xg_analysis,
    "fact_head_to_head": head_to_head,
    "fact_attack_defense_metrics": attack_defense_metrics,
}
#: The statistics that each of them reads.
FACT_STATISTICS = {
    "fact_team_performance": ("possession", "expected_goals_xg", "shots_on_target", "total_shots"),
    "fact_xg_analysis": ("expected_goals_xg",),
    "fact_head_to_head": (),
    "fact_attack_defense_metrics": ("shots_on_target", "total_shots", *(s for _, s in ATTACK_DEFENSE_MEANS if s)),
}
