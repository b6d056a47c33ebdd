"""Metric registry and fixed column lists of the landed feeds.

One registry drives every wide schema in the pipeline: the bronze projection of
the statistics feed, the English silver names and the numeric types applied when
statistics are typed.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Metric:
    raw: str  # stem as landed, e.g. ``gols_esperados_xg``
    silver: str  # English stem used from silver on
    kind: str  # "int" or "double"


# The 34 match statistics the pipeline knows, as (landed stem, silver stem, type).
# Landed stems are the conformed Portuguese labels of the statistics page.
METRICS: tuple[Metric, ...] = (
    Metric("assistencias_esperadas_xa", "expected_assists_xa", "double"),
    Metric("bolas_na_trave", "woodwork_hits", "int"),
    Metric("cartoes_amarelos", "yellow_cards", "int"),
    Metric("chances_claras", "big_chances", "int"),
    Metric("cruzamentos", "crosses", "int"),
    Metric("defesas_do_goleiro", "goalkeeper_saves", "int"),
    Metric("desarmes", "tackles", "int"),
    Metric("duelos_ganhos", "duels_won", "int"),
    Metric("erros_que_resultaram_em_finalizacao", "errors_leading_to_shot", "int"),
    Metric("erros_que_resultaram_em_gol", "errors_leading_to_goal", "int"),
    Metric("escanteios", "corners", "int"),
    Metric("faltas", "fouls_committed", "int"),
    Metric("faltas_cobradas", "fouls_drawn", "int"),
    Metric("finalizacoes_bloqueadas", "blocked_shots", "int"),
    Metric("finalizacoes_de_dentro_da_area", "shots_inside_box", "int"),
    Metric("finalizacoes_de_fora_da_area", "shots_outside_box", "int"),
    Metric("finalizacoes_no_alvo", "shots_on_target", "int"),
    Metric("finalizacoes_para_fora", "shots_off_target", "int"),
    Metric("total_de_finalizacoes", "total_shots", "int"),
    Metric("gols_de_cabeca", "headed_goals", "int"),
    Metric("gols_esperados_xg", "expected_goals_xg", "double"),
    Metric("gols_evitados", "goals_prevented", "double"),
    Metric("impedimentos", "offsides", "int"),
    Metric("interceptacoes", "interceptions", "int"),
    Metric("laterais_cobrados", "throw_ins", "int"),
    Metric("passes", "total_passes", "int"),
    Metric("passes_em_profundidade_certos", "through_balls", "int"),
    Metric("passes_longos", "long_passes", "int"),
    Metric("passes_no_terco_final", "final_third_passes", "int"),
    Metric("posse_de_bola", "possession", "double"),
    Metric("rebatidas", "clearances", "int"),
    Metric("toques_dentro_da_area_adversaria", "touches_in_opposition_box", "int"),
    Metric("xg_das_finalizacoes_no_alvo_xgot", "xgot", "double"),
    Metric("xgot_enfrentado", "xgot_faced", "double"),
)

REGISTRY_STEMS: tuple[str, ...] = tuple(m.raw for m in METRICS)
SIDES: tuple[str, ...] = ("home", "away")

# Landed field names of the two listing feeds, in bronze column order.
CALENDAR_FIELDS: tuple[str, ...] = (
    "id", "Campeonato", "temporada", "rodada", "data", "hora", "time_casa", "time_visitante", "origem",
)
RESULT_FIELDS: tuple[str, ...] = (
    "id", "campeonato", "temporada", "rodada", "data", "hora", "time_casa", "time_visitante", "origem",
    "placar_casa", "placar_visitante",
)
LANDING_FIELDS: tuple[str, ...] = ("batch_file", "landed_at")


def statistics_fields() -> list[str]:
    """Bronze statistics columns: id, date, then each registry stem per side."""
    return ["id", "date"] + [f"{m.raw}_{s}" for m in METRICS for s in SIDES]


def silver_metric(name: str) -> Metric:
    for m in METRICS:
        if m.silver == name:
            return m
    raise KeyError(name)
