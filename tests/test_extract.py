"""Extraction from small hand-written pages, and consistency with the stored pages.

Every page here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from varzea.operators import extract as X
from varzea.sources import tables

FETCHED = dt.datetime(2025, 1, 10, 7, 0)


def _header(season="2024/2025", name="Liga Teste", country="VALDÓRIA", crumbs=True):
    second = f'<a class="breadcrumb__link" href="/x/">{country}</a>' if crumbs else ""
    return (
        '<div id="header"><nav class="breadcrumb"><a class="breadcrumb__link" href="/">FUTEBOL</a>'
        f'{second}</nav><div class="heading"><div class="heading__title"><div class="heading__name">{name}</div>'
        f'</div><div class="heading__info">{season}</div></div></div>'
    )


def _match(time, home, away, hs=None, as_=None, href=None):
    link = f'<a href="{href}" class="eventRowLink"></a>' if href else ""
    t = f'<div class="event__time">{time}</div>' if time is not None else ""
    scores = ""
    if hs is not None:
        scores = (f'<div class="event__score event__score--home">{hs}</div>'
                  f'<div class="event__score event__score--away">{as_}</div>')
    return (f'<div class="event__match event__match--static">{link}{t}'
            f'<div class="event__homeParticipant"><img class="logo" src="/l.png">{home}</div>'
            f'<div class="event__awayParticipant">{away}</div>{scores}</div>')


def _round(text):
    return f'<div class="event__round event__round--static">{text}</div>'


def _page(kind, body, **header):
    return (f'<html><body>{_header(**header)}<div class="container__fsbody"><div id="live-table">'
            f'<div class="event event--{kind}"><div class="sportName soccer">{body}</div></div></div></div>'
            '</body></html>')


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp_ntz, html string")


def test_listing_pages(spark):
    results_body = (
        _match("09.01. 18:00", "Alfa<br><span class=\"redCard\">1</span>", "Beta &amp; Cia", "2", "1",
               "https://x.test/jogo/ab/?mid=Z9")
        + _round("RODADA 2")
        + _match("10.01. 20:00", "Gama", "Delta", "-", "-", "https://x.test/jogo/cd/?mid=Q1/")
        + _match(None, "Sem", "Hora", "0", "0")
        + _match("01.01. 20:00", "Velho", "Jogo", "1", "1", "https://x.test/jogo/ef/")
    )
    fixtures_body = _round("RODADA 3") + _match("05.02. 16:00", "São Paulo", "Atlético-MG")
    empty_results = (
        '<html><body>' + _header() + '<div class="container__fsbody"><div id="live-table"><div class="wclNoData">'
        '<span data-testid="wcl-scores-simpleText-02">Jogo não encontrado</span></div></div></div></body></html>'
    )
    pages = _pages(spark, [
        (1, "u1", FETCHED, _page("results", results_body)),
        (2, "u2", FETCHED, _page("fixtures", fixtures_body, crumbs=False)),
        (3, "u3", FETCHED, empty_results),
        (4, "u4", FETCHED, _page("results", results_body, crumbs=False)),
    ])
    comps = {r["page_id"]: r for r in X.extract_competitions(pages).collect()}
    assert set(comps) == {1, 2}
    assert comps[1]["country"] == "Valdória" and comps[1]["season"] == "2024/2025"
    assert comps[2]["country"] == "Desconhecido"

    rounds = {(r["page_id"], r["pos"]): r["round"] for r in X.fill_round_headers(X.listing_elements(pages)).collect()}
    assert rounds[(1, 1)] is None and rounds[(1, 3)] == "RODADA 2" and rounds[(2, 2)] == "RODADA 3"

    results = X.extract_results(pages).orderBy("pos").collect()
    assert [r["pos"] for r in results] == [1, 3]
    first = results[0]
    assert first["time_casa"] == "Alfa" and first["time_visitante"] == "Beta & Cia"
    assert first["id"] == "Alfa_vs_Beta_Cia_09/01/2025" and first["rodada"] is None and first["hora"] == "18:00"
    assert results[1]["placar_casa"] == "-"
    assert X.extract_results(pages, None).count() == 3

    fixtures = X.extract_fixtures(pages).collect()
    assert len(fixtures) == 1 and fixtures[0]["id"] == "Sao_Paulo_vs_Atletico-MG_05/02/2025"
    assert fixtures[0]["origem"] == "Desconhecido"

    links = X.extract_statistics_links(pages).orderBy("posicao").collect()
    assert [(r["page_id"], r["url"]) for r in links] == [
        (1, "https://x.test/jogo/ab/resumo/estatisticas/0/"),
        (1, "https://x.test/jogo/cd/resumo/estatisticas/0/"),
        (4, "https://x.test/jogo/ab/resumo/estatisticas/0/"),
        (4, "https://x.test/jogo/cd/resumo/estatisticas/0/"),
    ]
    assert [r["posicao"] for r in links] == [1, 2, 3, 4]


def _stat_row(home, label, away, row="wcl-row_2oCpS", h="wcl-homeValue_3Q-7P", c="wcl-category_6sT1J",
              a="wcl-awayValue_Y-QR1"):
    return (f'<div class="{row}"><div class="{h}"><strong>{home}</strong></div>'
            f'<div class="{c}"><strong>{label}</strong></div><div class="{a}"><strong>{away}</strong></div></div>')


def _match_page(start, home, away, rows):
    return (
        '<html><body><div class="duelParticipant">'
        f'<div class="duelParticipant__startTime"><div>{start}</div></div>'
        f'<div class="duelParticipant__home"><div class="participant__participantName"><a href="/t/">{home}</a></div></div>'
        '<div class="detailScore__wrapper">1-0</div>'
        f'<div class="duelParticipant__away"><div class="participant__participantName"><a href="/t/">{away}</a></div></div>'
        f'</div><div class="section">{rows}</div></body></html>'
    )


def test_statistics_pages_and_failures(spark):
    rows = (_stat_row("1.2", "Gols esperados (xG)", "0.4") + _stat_row("3", "Escanteios", "")
            + _stat_row("2", "Escanteios", "5") + _stat_row("55%", "Posse de bola", "45%"))
    alt = _stat_row("7", "Faltas", "9", row="wcl-row_OFViZ", h="wcl-homeValue_-iJBW", c="wcl-category_7qsgP",
                    a="wcl-awayValue_rQvxs")
    fallback = _stat_row("4", "Desarmes", "6", h="wcl-homeValue_Zz81q", c="wcl-category_Qa19x",
                         a="wcl-awayValue_Kp2Lm")
    pages = _pages(spark, [
        (10, "https://x.test/jogo/ab/resumo/estatisticas/0/", FETCHED, _match_page("09.01.2025 18:00", "Alfa", "Beta", rows)),
        (11, "https://x.test/jogo/cd/resumo/estatisticas/0/", FETCHED, _match_page("Adiado", "Gama", "Delta", rows)),
        (12, "https://x.test/jogo/ef/resumo/estatisticas/0/", FETCHED, _match_page("10.01.2025 18:00", "E", "F", alt)),
        (13, "https://x.test/jogo/gh/resumo/estatisticas/0/", FETCHED, _match_page("10.01.2025 18:00", "G", "H", fallback)),
        (14, "https://x.test/jogo/ij/resumo/estatisticas/0/", FETCHED, _match_page("10.01.2025 18:00", "I", "J", "")),
    ])
    got = X.extract_statistic_rows(pages).collect()
    by_page = {}
    for r in got:
        by_page.setdefault(r["page_id"], []).append(r)
    assert sorted(by_page) == [10, 12, 13]
    assert [r["pos"] for r in sorted(by_page[10], key=lambda r: r["pos"])] == [1, 3, 4]
    assert by_page[10][0]["id"] == "Alfa_vs_Beta_09/01/2025" and by_page[10][0]["date"] == "09/01/2025"
    assert by_page[12][0]["label"] == "Faltas" and by_page[13][0]["home"] == "4"

    wide = {r["page_id"]: r for r in X.pivot_statistics(X.extract_statistic_rows(pages)).collect()}
    assert wide[10]["escanteios_home"] == "2" and wide[10]["escanteios_away"] == "5"
    assert wide[10]["posse_de_bola_home"] == "55%"

    worklist = spark.createDataFrame([
        ("https://x.test/jogo/ab/resumo/estatisticas/0/", 1), ("https://x.test/jogo/cd/resumo/estatisticas/0/", 2),
        ("https://x.test/jogo/zz/resumo/estatisticas/0/", 3), ("https://x.test/jogo/ij/resumo/estatisticas/0/", 4),
        ("https://x.test/jogo/zz/resumo/estatisticas/0/", 5),
    ], "url string, posicao int")
    failures = {r["posicao"]: r["erro"] for r in X.quarantine_failed_pages(worklist, pages).collect()}
    assert failures == {2: "bad_header", 3: "missing_page", 4: "no_statistics", 5: "missing_page"}


def test_stored_pages_agree_with_landed_statistics(spark, small_dir):
    """Statistics read from the stored match pages mostly equal the landed
    statistics feed for the same match (the feed has its own revisions)."""
    wide = X.pivot_statistics(X.extract_statistic_rows(tables.match_pages(spark, small_dir)))
    feed = tables.stats_feed(spark, small_dir)

    def squash(c):
        return F.regexp_replace(F.col(c), r"\s+", " ")

    joined = wide.alias("w").join(feed.alias("f"), "id")
    same = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(squash("w.gols_esperados_xg_home").eqNullSafe(squash("f.gols_esperados_xg_home"))).alias("xg"),
        F.count_if(squash("w.passes_home").eqNullSafe(squash("f.passes_home"))).alias("passes"),
    ).first()
    assert same["n"] > 100
    assert same["xg"] >= 0.9 * same["n"] and same["passes"] >= 0.8 * same["n"]


def test_pages_are_parsed_once_and_after_they_are_dealt_out(spark, tiny_dir):
    for pages, job in ((tables.match_pages, X.extract_statistic_rows), (tables.listing_pages, X.extract_fixtures)):
        plan = job(pages(spark, tiny_dir))._jdf.queryExecution().executedPlan().toString()
        parsing, dealt, scan = plan.partition("RoundRobinPartitioning")
        assert dealt and "ArrowEvalPython" not in scan
        assert parsing.count("ArrowEvalPython") == 2  # one for the page's texts, one for those of its elements
