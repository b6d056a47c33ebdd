"""Extraction of fixtures, results, links and statistics from stored pages.

Pages are rows ``(page_id, url, fetched_at, html)``. Elements are located with
class-anchored Java regular expressions (``regexp_extract_all`` keeps document
order), exploded into rows and read with ``regexp_extract``; all of it runs in
JVM expressions on the executors holding the pages. Only the final text
clean-up of extracted fields (HTML entities) runs in an Arrow UDF.

"Text" of an element is its markup with ``<br>`` read as a newline, tags
removed, entities decoded and white space trimmed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varzea.functions.dates import complete_listing_date, format_day, within_lookback
from varzea.functions.text import (
    ascii_fold, capitalize_first, cut_at_newline, decode_entities, html_text, match_key, metric_stem,
)
from varzea.registry import REGISTRY_STEMS
from varzea.session import work_root

STATISTICS_SUFFIX = "/resumo/estatisticas/0/"
NO_RESULTS_MARKER = "Jogo não encontrado"
UNKNOWN_COUNTRY = "Desconhecido"


def _cls(name: str) -> str:
    """Regex for a ``class`` attribute holding the class token ``name``."""
    return r'class="(?:[^"]*\s)?' + re.escape(name) + r'(?:\s[^"]*)?"'


def _cls_containing(part: str) -> str:
    return r'class="[^"]*' + re.escape(part) + r'[^"]*"'


def _inner(class_regex: str) -> str:
    """Regex whose group 2 is the content of the first element with that class."""
    return r"(?s)<(\w+)\b[^>]*?\b" + class_regex + r"[^>]*>(.*?)</\1>"


def _has(col: Column, class_regex: str) -> Column:
    return col.rlike(class_regex)


def _extract(col: Column, regex: str, group: int) -> Column:
    return F.regexp_extract(col, regex, group)


def _markup(col: Column, regex: str) -> Column:
    """The first element that ``regex`` finds, tags included; null if there is none.

    Its text is that of its content, and no second run is needed to tell an empty element from none."""
    return F.get(F.regexp_extract_all(col, F.lit(regex), F.lit(0)), 0)


def _chunks(col: Column, token: str) -> Column:
    """Every ``div`` carrying the class token, in document order, each up to the
    next one: one ``split`` pass at the element starts, prefix dropped."""
    start = r'(?=<div\s[^>]*class="(?:[^"]*\s)?' + re.escape(token) + r'[\s"])'
    parts = F.split(col, start)
    return F.slice(parts, 2, 1 << 30)


def _nonempty(col: Column) -> Column:
    return F.when(col != "", col)


# ---------------------------------------------------------------- crawl targets

def expand_endpoint_urls(targets: DataFrame) -> DataFrame:
    """One URL per crawl target and endpoint; templates that do not start with
    ``http`` after substitution are dropped."""
    exploded = targets.select("target_id", "url_template", F.explode("endpoints").alias("endpoint"))
    url = F.replace(F.col("url_template"), F.lit("{endpoint}"), F.col("endpoint"))
    return exploded.select("target_id", "endpoint", url.alias("url")).where(F.col("url").startswith("http"))


# ---------------------------------------------------------------- listing pages

_HEADER_FIELDS = ("kind", "empty", "season", "championship", "country")


def _listing_kind(html: Column) -> Column:
    return F.when(_has(html, _cls("event--results")), "results").when(_has(html, _cls("event--fixtures")), "fixtures")


def listing_headers(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per listing page: kind, emptiness, season, championship and country.

    Columns: page_id, fetched_at, those named in ``keep``, kind ('results', 'fixtures' or
    null), empty, season, championship, country (null without a second breadcrumb link).
    """
    html = F.col("html")
    marker = _extract(html, r'(?s)<(\w+)\b[^>]*data-testid="wcl-scores-simpleText-02"[^>]*>(.*?)</\1>', 2)
    marker = F.when(html.contains("wcl-scores-simpleText-02"), marker)
    empty = html.rlike(r'\bid="no-match-found"') | F.coalesce(html_text(marker).contains(NO_RESULTS_MARKER), F.lit(False))
    info = _inner(_cls("heading__info"))
    name = r"(?s)\b" + _cls("heading__title") + r"[^>]*>.*?<(\w+)\b[^>]*?\b" + _cls("heading__name") + r"[^>]*>(.*?)</\1>"
    crumbs = F.regexp_extract_all(
        html, F.lit(r"(?s)<a\b[^>]*?\b" + _cls("breadcrumb__link") + r"[^>]*>(.*?)</a>"), F.lit(1)
    )
    texts = pages.select(
        "page_id", "fetched_at", *keep,
        _listing_kind(html).alias("kind"),
        empty.alias("empty"),
        html_text(F.when(html.rlike(info), _extract(html, info, 2))).alias("season"),
        html_text(F.when(html.rlike(name), _extract(html, name, 2))).alias("championship"),
        html_text(F.get(crumbs, 1)).alias("country"),
    )
    return texts.withColumn("country", capitalize_first(F.col("country")))


def extract_competitions(pages: DataFrame) -> DataFrame:
    """Season, competition and country of every non-empty listing page.

    Results pages without a country breadcrumb are skipped; fixtures pages use
    ``Desconhecido`` for it.
    """
    h = listing_headers(pages)
    country = _competition_country(F.col("kind"), F.col("country"))
    return (
        h.where(F.col("kind").isNotNull() & ~F.col("empty"))
        .select("page_id", "kind", "season", "championship", country.alias("country"))
        .where(F.col("country").isNotNull())
    )


def _element_start(name: str) -> str:
    return r'(?=<div\s[^>]*class="(?:[^"]*\s)?event__' + name + r'[\s"])'


def listing_elements(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Round headers and match elements of each page, numbered ``pos`` 1, 2, ...
    in document order, with their raw fields (text still encoded) and the
    page columns named in ``keep``. ``round_raw`` of a match is the nearest
    header above it (null before the first).

    A page is split at its round headers and each part at its matches, so a
    header reaches its matches before they become rows."""
    def at_matches(part: Column) -> Column:
        return F.split(part, _element_start("match"))

    def with_place(chunks: Column, i: Column) -> Column:
        before = F.size(F.flatten(F.slice("parts", F.lit(1), i)))
        return F.struct(before.alias("before"), chunks.alias("chunks"))

    parts = pages.select("page_id", *keep, F.transform(F.split("html", _element_start("round")), at_matches).alias("parts"))
    part = parts.select("page_id", *keep, F.inline(F.transform("parts", with_place)))
    header = F.when(F.col("before") > 0, _extract(F.get("chunks", 0), r"(?s)^<div[^>]*>(.*?)</div>", 1))
    exploded = part.select("page_id", *keep, "before", header.alias("round_raw"), F.posexplode("chunks").alias("pos0", "chunk"))
    # What stands before a page's first element is no element.
    exploded = exploded.where(F.col("before") + F.col("pos0") > 0)
    c = F.col("chunk")
    link_tag = _extract(c, r"<a\b[^>]*?\b" + _cls("eventRowLink") + r"[^>]*>", 0)

    def field(cls: str) -> Column:
        return _markup(c, _inner(_cls(cls)))

    return exploded.select(
        "page_id", *keep,
        (F.col("before") + F.col("pos0")).alias("pos"),
        F.when(F.col("pos0") == 0, "round").otherwise("match").alias("element"),
        "round_raw",
        field("event__time").alias("time_raw"),
        field("event__homeParticipant").alias("home_raw"),
        field("event__awayParticipant").alias("away_raw"),
        field("event__score--home").alias("home_score_raw"),
        field("event__score--away").alias("away_score_raw"),
        F.when(link_tag != "", _extract(link_tag, r'\bhref="([^"]*)"', 1)).alias("href_raw"),
    )


def fill_round_headers(elements: DataFrame, **texts: Column) -> DataFrame:
    """Each match element with the text of the nearest round header above it on
    its page (null before the first header); header rows are dropped. Other
    ``texts`` of the element are read in the same step."""
    return elements.where(F.col("element") == "match").withColumns({"round": html_text(F.col("round_raw")), **texts})


def listing_matches(pages: DataFrame, kind: str | None = None) -> DataFrame:
    """Match elements with page context, round, cleaned fields and resolved date;
    with ``kind``, those of non-empty pages of that kind.

    The page header is read once per page and carried through the explode,
    so no join back to the pages is needed. Columns: page_id, pos, kind,
    empty, season, championship, country, fetched_at, as_of, round,
    time_text, home, away, home_ascii, away_ascii, home_score, away_score,
    href, match_date.
    """
    if kind:
        pages = pages.where(_listing_kind(F.col("html")) == kind)
    with_header = listing_headers(pages, keep=("html",))
    if kind:
        with_header = with_header.where(~F.col("empty"))
    keep = ("fetched_at",) + _HEADER_FIELDS
    home, away = html_text(F.col("home_raw")), html_text(F.col("away_raw"))
    matches = fill_round_headers(
        listing_elements(with_header, keep),
        time_text=html_text(F.col("time_raw")),
        home=home, away=away, home_ascii=ascii_fold(home), away_ascii=ascii_fold(away),
        home_score=html_text(F.col("home_score_raw")),
        away_score=html_text(F.col("away_score_raw")),
        href=decode_entities(F.col("href_raw")),
    )
    return matches.select(
        "page_id", "pos", *_HEADER_FIELDS, "fetched_at", F.to_date("fetched_at").alias("as_of"), "round", "time_text",
        "home", "away", "home_ascii", "away_ascii", "home_score", "away_score", "href",
    ).withColumn(
        "match_date", complete_listing_date(F.col("time_text"), F.col("season"), F.col("as_of"), F.col("kind"))
    )


def resolve_match_dates(pages: DataFrame) -> DataFrame:
    """Year-completed date of every match element whose time starts ``dd.MM.``."""
    return listing_matches(pages).where(F.col("match_date").isNotNull()).select("page_id", "pos", "match_date")


def _competition_country(kind: Column, country: Column) -> Column:
    """Country of a listed competition: fixtures pages without one use
    ``Desconhecido``; results pages without one are skipped (null)."""
    return F.when(country.isNull() & (kind == "fixtures"), F.lit(UNKNOWN_COUNTRY)).otherwise(country)


def _folded_key(date_text: Column) -> Column:
    """Match key of rows with ``home_ascii`` and ``away_ascii``."""
    return match_key(cut_at_newline(F.col("home_ascii")), cut_at_newline(F.col("away_ascii")), date_text, folded=True)


def _listing_records(pages: DataFrame, kind: str) -> DataFrame:
    origem = _competition_country(F.col("kind"), F.col("country"))
    m = listing_matches(pages, kind).where(
        origem.isNotNull() & F.col("time_text").isNotNull() & F.col("home").isNotNull()
        & F.col("away").isNotNull() & F.col("match_date").isNotNull()
    )
    home, away = cut_at_newline(F.col("home")), cut_at_newline(F.col("away"))
    data = format_day(F.col("match_date"))
    hora = F.get(F.split(F.regexp_replace(F.col("time_text"), r"^\s+", ""), r"\s+"), 1)
    return m.select(
        "page_id", "pos", "as_of", "match_date", "fetched_at", "home_score", "away_score", "href",
        _folded_key(data).alias("id"), origem.alias("origem"), F.col("championship").alias("_champ"),
        F.col("season").alias("temporada"), F.col("round").alias("rodada"), data.alias("data"), hora.alias("hora"),
        home.alias("time_casa"), away.alias("time_visitante"),
    )


def extract_fixtures(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nine-field fixture records of every fixtures page with a competition row,
    and the page columns named in ``keep``."""
    rec = _listing_records(pages, "fixtures")
    return rec.select(
        "page_id", "pos", "id", "origem", F.col("_champ").alias("Campeonato"), "temporada", "rodada", "data",
        "hora", "time_casa", "time_visitante", *keep,
    )


def extract_results(pages: DataFrame, days: int | None = 2, keep: tuple[str, ...] = ()) -> DataFrame:
    """Eleven-field result records of results pages, keeping matches dated within
    ``days`` before each page's fetch date (``days=None``: every match), and the
    page columns named in ``keep`` (``href`` is the match's own link)."""
    rec = _listing_records(pages, "results").where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
        & within_lookback(F.col("match_date"), F.col("as_of"), days)
    )
    return rec.select(
        "page_id", "pos", "id", "origem", F.col("_champ").alias("campeonato"), "temporada", "rodada", "data",
        "hora", "time_casa", "time_visitante",
        F.col("home_score").alias("placar_casa"), F.col("away_score").alias("placar_visitante"), *keep,
    )


def statistics_url(href: Column) -> Column:
    """Match link to its statistics page address: drop ``/?mid=...`` segments and
    trailing slashes, append the statistics path."""
    no_mid = F.regexp_replace(href, r"/\?mid=[^/]*", "")
    return F.concat(F.regexp_replace(no_mid, r"/+$", ""), F.lit(STATISTICS_SUFFIX))


def number_rows(df: DataFrame, group: str, within: str, name: str) -> DataFrame:
    """Number all rows 1, 2, ... in order of (``group``, ``within``).

    Rows are range-partitioned and sorted on the two columns, checkpointed so
    both uses below see the same placement, and counted per partition; the
    Spark driver receives one count per partition (bounded by the partition count,
    never by the data) and each row adds its partition's offset to its index
    within the partition. No step holds all rows in one task.
    """
    spark = df.sparkSession
    work_root(spark)
    parts = max(1, spark.sparkContext.defaultParallelism)
    ordered = df.repartitionByRange(parts, group, within).sortWithinPartitions(group, within)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m")
    ).checkpoint()
    counts = {r["_p"]: r["n"] for r in tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(total)
        total += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_p") + 1) if offsets else F.lit(0)
    local = F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)
    return tagged.withColumn(name, (offset + local + 1).cast("int")).drop("_p", "_m")


def extract_statistics_links(pages: DataFrame, days: int | None = 2) -> DataFrame:
    """Statistics page address of every recent match on non-empty results pages,
    numbered ``posicao`` in order of page then position."""
    m = listing_matches(pages, "results").where(
        F.col("href").isNotNull()
        & within_lookback(F.col("match_date"), F.col("as_of"), days)
    )
    links = m.select("page_id", "pos", statistics_url(F.col("href")).alias("url"))
    return number_rows(links, "page_id", "pos", "posicao").select("page_id", "pos", "url", "posicao")


# ---------------------------------------------------------------- match pages

_ROW_PRIMARY = "wcl-row_2oCpS"
_ROW_ALTERNATE = "wcl-row_OFViZ"
# Value and label selectors of a statistics row, in order of preference.
_HOME_SELECTORS = (
    ("wcl-homeValue_3Q-7P", _cls("wcl-homeValue_3Q-7P")),
    ("wcl-homeValue_-iJBW", _cls("wcl-homeValue_-iJBW")),
    ("homeValue", _cls_containing("homeValue")),
)
_AWAY_SELECTORS = (
    ("wcl-awayValue_Y-QR1", _cls("wcl-awayValue_Y-QR1")),
    ("wcl-awayValue_rQvxs", _cls("wcl-awayValue_rQvxs")),
    ("awayValue", _cls_containing("awayValue")),
)
_LABEL_SELECTORS = (
    ("wcl-category_6sT1J", _cls("wcl-category_6sT1J")),
    ("wcl-category_7qsgP", _cls("wcl-category_7qsgP")),
    ("category", _cls_containing("category")),
)


def _first_selector(chunk: Column, selectors) -> Column:
    """The first selector's element that exists in the row, even if empty.

    ``selectors`` are (literal part of the class, class regex); the literal is
    a cheap pre-check so the regex runs only where it can match."""
    return F.coalesce(*[F.when(chunk.contains(literal), _markup(chunk, _inner(sel))) for literal, sel in selectors])


def match_page_headers(pages: DataFrame, *keep: str | Column) -> DataFrame:
    """Per statistics page: ``page_id``, ``keep``, match date and the two team names (null if
    unreadable), these also folded to ASCII."""
    html = F.col("html")
    start = r"(?s)\b" + _cls("duelParticipant__startTime") + r"[^>]*>(.*?)(?=<div\b[^>]*?\bclass=\"[^\"]*duelParticipant__|$)"

    def team(side: str) -> Column:
        other = "duelParticipant__away" if side == "home" else "duelParticipant__startTime"
        rx = (
            r"(?s)\b" + _cls(f"duelParticipant__{side}") + r"[^>]*>(?:(?!" + other + r").)*?\b"
            + _cls("participant__participantName") + r"[^>]*>(?:(?!</div>).)*?<a\b[^>]*>(.*?)</a>"
        )
        return html_text(_extract(html, rx, 1))

    texts = pages.select("page_id", *keep, html_text(_extract(html, start, 1)).alias("match_date"),
                         team("home").alias("home"), team("away").alias("away"),
                         ascii_fold(team("home")).alias("home_ascii"), ascii_fold(team("away")).alias("away_ascii"))
    first_token = F.get(F.split(F.regexp_replace("match_date", r"^\s+", ""), r"\s+"), 0)
    return texts.withColumns({
        "match_date": F.try_to_date(first_token, "dd.MM.yyyy"),
        "home": _nonempty(F.col("home")),
        "away": _nonempty(F.col("away")),
    })


def _row_chunks(html: Column) -> Column:
    return F.when(html.rlike(_cls(_ROW_PRIMARY)), _chunks(html, _ROW_PRIMARY)).otherwise(
        _chunks(html, _ROW_ALTERNATE)
    )


def _exploded(pages: DataFrame, *keep: str) -> DataFrame:
    """One row per element of ``rows``, numbered ``pos0`` from 0.

    Before a plain explode Spark filters out empty arrays, and for that it would split
    every page again, twice."""
    return pages.select(*keep, F.posexplode_outer("rows").alias("pos0", "chunk")).where(F.col("chunk").isNotNull())


def _row_fields(exploded: DataFrame, *keep: str) -> DataFrame:
    c = F.col("chunk")
    return exploded.select(
        "page_id", *keep,
        (F.col("pos0") + 1).cast("int").alias("pos"),
        html_text(_first_selector(c, _LABEL_SELECTORS)).alias("label"),
        html_text(_first_selector(c, _HOME_SELECTORS)).alias("home"),
        html_text(_first_selector(c, _AWAY_SELECTORS)).alias("away"),
    )


def statistic_row_chunks(pages: DataFrame) -> DataFrame:
    """Statistics rows of each page (primary row class, else the alternate),
    numbered ``pos`` 1, 2, ..., with label, home and away texts."""
    return _row_fields(_exploded(pages.select("page_id", _row_chunks(F.col("html")).alias("rows")), "page_id"))


def _filled(name: str) -> Column:
    return F.col(name).isNotNull() & (F.col(name) != "")


def _kept(rows: DataFrame) -> DataFrame:
    return rows.where(_filled("label") & _filled("home") & _filled("away"))


def extract_statistic_rows(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every (label, home value, away value) row of readable statistics pages, and
    the page columns named in ``keep``.

    One pass over the pages: the header and match key are computed once per
    page, then the page's rows are exploded and read."""
    per_page = match_page_headers(pages, *keep, _row_chunks(F.col("html")).alias("rows"))
    readable = per_page.where(
        F.col("match_date").isNotNull() & F.col("home").isNotNull() & F.col("away").isNotNull()
    )
    date_text = format_day(F.col("match_date"))
    keyed = readable.select(
        "page_id", *keep,
        _folded_key(date_text).alias("id"),
        date_text.alias("date"),
        "rows",
    )
    rows = _kept(_row_fields(_exploded(keyed, "page_id", *keep, "id", "date"), *keep, "id", "date"))
    return rows.select("page_id", "pos", "id", "date", "label", "home", "away", *keep)


def rows_of_latest_page(rows: DataFrame) -> DataFrame:
    """Of statistic rows with ``fetched_at``, those of each match's latest page that has any."""
    latest = rows.groupBy("id").agg(F.max(F.struct("fetched_at", "page_id")).alias("_latest")).select(
        "id", "_latest.page_id")
    return rows.join(latest, ["id", "page_id"], "left_semi")


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """One page per url: the latest fetch, ties to the smallest page_id."""
    best = F.max(F.struct(F.col("fetched_at"), (-F.col("page_id")).alias("neg_id"), F.col("page_id")))
    return pages.groupBy("url").agg(best.alias("_b")).select("url", F.col("_b.page_id").alias("page_id"))


def quarantine_failed_pages(worklist: DataFrame, pages: DataFrame) -> DataFrame:
    """Work items that produced no statistics: ``missing_page``, ``bad_header`` or
    ``no_statistics``, with the item's position."""
    listed = latest_page_per_url(pages.select("page_id", "url", "fetched_at")).join(
        worklist.select("url").distinct(), "url", "left_semi")
    fetched = pages.join(listed.select("page_id"), "page_id", "left_semi")
    headers = match_page_headers(fetched, "url").select(
        "page_id", "url",
        (F.col("match_date").isNotNull() & F.col("home").isNotNull() & F.col("away").isNotNull()).alias("header_ok"),
    )
    kept = _kept(statistic_row_chunks(fetched)).select("page_id").distinct().withColumn("has_rows", F.lit(True))
    outcome = F.when(~F.col("header_ok"), "bad_header").when(F.col("has_rows").isNull(), "no_statistics").otherwise("")
    pages_read = headers.join(kept, "page_id", "left").select("url", outcome.alias("outcome")).distinct()
    items = worklist.select("url", "posicao").join(pages_read, "url", "left")
    return items.select(
        "url", F.coalesce("outcome", F.lit("missing_page")).alias("erro"), F.col("posicao").cast("int")
    ).where(F.col("erro") != "")


def normalize_metric_labels(statistic_rows: DataFrame) -> DataFrame:
    """Each distinct displayed label with its column stem and registry membership."""
    labels = statistic_rows.select("label").distinct()
    stem = metric_stem(F.col("label"))
    return labels.select("label", stem.alias("stem")).withColumn(
        "in_registry", F.col("stem").isin(*REGISTRY_STEMS)
    )


def pivot_statistics(rows: DataFrame, stems: list[str] | None = None) -> DataFrame:
    """Statistic rows to one wide record per page: ``id``, ``date`` and
    ``<stem>_home`` / ``<stem>_away`` text columns. When a label repeats on a
    page the later row wins. ``stems`` fixes the columns; by default they are
    the registry's and then, by name, those of all other displayed labels."""
    keyed = rows.withColumn("stem", metric_stem(F.col("label")))
    if stems is None:
        found = {r["stem"] for r in keyed.select("stem").distinct().collect()} - {None, ""}
        stems = [*REGISTRY_STEMS, *sorted(found.difference(REGISTRY_STEMS))]
    keyed = keyed.where(F.col("stem").isin(*stems))
    wide = keyed.groupBy("page_id", "id", "date").pivot("stem", stems).agg(
        F.max_by("home", "pos").alias("home"), F.max_by("away", "pos").alias("away")
    )
    return wide.select(
        "page_id", "id", "date", *[F.col(f"{s}_{side}").alias(f"{s}_{side}") for s in stems for side in ("home", "away")]
    )
