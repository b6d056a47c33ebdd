"""Column helpers on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from varzea.functions.dates import complete_listing_date, kickoff, within_lookback
from varzea.functions.numbers import int_text, round_half_up, statistic_value, statistic_value_sql
from varzea.functions.text import capitalize_first, cut_at_newline, html_text, metric_stem, slug


def test_slug_examples(spark):
    names = ["São Paulo", "Atlético-MG", "Bodø/Glimt", "Preußen Münster", "北京", "  Two   spaces\nline ", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(slug(F.col("name"))).collect()]
    assert got == ["Sao_Paulo", "Atletico-MG", "BodGlimt", "Preuen_Munster", "", "Two_spaces_line", None]


def test_slug_is_idempotent(spark):
    names = ["São Paulo", "Barola & Esporte Clube", "Clube d'Ávila", "A  B"]
    df = spark.createDataFrame([(n,) for n in names], "name string").select(slug(F.col("name")).alias("s"))
    again = df.select(F.col("s"), slug(F.col("s")).alias("ss")).collect()
    assert all(r["s"] == r["ss"] for r in again)


def test_metric_stem_examples(spark):
    labels = ["Gols esperados (xG)", "Passes no terço final", "Cartões vermelhos", "GOLS ESPERADOS (XG)", " _x_ "]
    df = spark.createDataFrame([(v,) for v in labels], "label string")
    got = [r[0] for r in df.select(metric_stem(F.col("label"))).collect()]
    assert got == ["gols_esperados_xg", "passes_no_terco_final", "cartoes_vermelhos", "gols_esperados_xg", "x"]


def test_html_text_and_cuts(spark):
    frags = ["Babadu Sub-23<br><span class=\"redCard\">1</span>", "Barola &amp; Esporte", " <b>x</b>&#39;y ", None]
    df = spark.createDataFrame([(v,) for v in frags], "f string")
    got = [r[0] for r in df.select(html_text(F.col("f"))).collect()]
    assert got == ["Babadu Sub-23\n1", "Barola & Esporte", "x'y", None]
    cut = [r[0] for r in df.select(cut_at_newline(html_text(F.col("f")))).collect()]
    assert cut[0] == "Babadu Sub-23"


def test_capitalize_first(spark):
    df = spark.createDataFrame([("AMÉRICA DO SUL",), ("VALDÓRIA",), ("",)], "c string")
    got = [r[0] for r in df.select(capitalize_first(F.col("c"))).collect()]
    assert got == ["América do sul", "Valdória", ""]


def test_numbers(spark):
    values = ["12", "1.37", "55%", "85% (340/400)", "59%\n(23/39)", "-", "", None, "-0.42", "99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    ints = [r[0] for r in df.select(statistic_value(F.col("v"), "int")).collect()]
    dbls = [r[0] for r in df.select(statistic_value(F.col("v"), "double")).collect()]
    assert ints == [12, None, 55, 400, 39, None, None, None, None, None]
    assert dbls[:5] == [12.0, 1.37, 55.0, 400.0, 39.0] and dbls[5:8] == [None, None, None] and dbls[8] == -0.42
    via_sql = df.selectExpr(f"{statistic_value_sql('v', 'int')} AS i", f"{statistic_value_sql('v', 'double')} AS d")
    assert [r["i"] for r in via_sql.collect()] == ints
    assert [r["d"] for r in via_sql.collect()] == dbls
    scores = spark.createDataFrame([("2",), ("-",), ("+3",), ("1.0",), (None,)], "s string")
    assert [r[0] for r in scores.select(int_text(F.col("s"))).collect()] == [2, None, 3, None, None]


def test_round_half_up(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_up(F.col("x"), 2)).collect()] == [1.01, 2.68, -1.01, None]


def test_kickoff(spark):
    rows = [("05/01/2025", "19:30"), ("31/02/2025", "10:00"), ("05/01/2025", "25:00"), (None, "10:00"),
            ("05/01/2025", None)]
    df = spark.createDataFrame(rows, "d string, h string")
    got = [r[0] for r in df.select(kickoff(F.col("d"), F.col("h"))).collect()]
    assert got == [dt.datetime(2025, 1, 5, 19, 30), None, None, None, None]


def test_listing_dates(spark):
    rows = [
        ("05.01. 18:00", "2024/2025", dt.date(2024, 12, 30), "fixtures", dt.date(2025, 1, 5)),
        ("30.12. 18:00", "2024/2025", dt.date(2024, 12, 30), "fixtures", dt.date(2024, 12, 30)),
        ("31.12. 18:00", "2024/2025", dt.date(2025, 1, 1), "results", dt.date(2024, 12, 31)),
        ("29.02. 18:00", "2023/2024", dt.date(2023, 12, 1), "fixtures", dt.date(2024, 2, 29)),
        ("29.02. 18:00", "2025", dt.date(2025, 3, 1), "results", None),
        ("12.03. 18:00", "2024", dt.date(2025, 3, 1), "results", dt.date(2024, 3, 12)),
        ("Adiado", "2024", dt.date(2025, 3, 1), "results", None),
    ]
    df = spark.createDataFrame(rows, "t string, s string, a date, k string, want date")
    got = df.select(complete_listing_date(F.col("t"), F.col("s"), F.col("a"), F.col("k")).alias("d"), "want")
    assert all(r["d"] == r["want"] for r in got.collect())


def test_lookback_window(spark):
    days = [dt.date(2025, 1, d) for d in range(7, 12)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    kept = df.where(within_lookback(F.col("d"), F.lit(dt.date(2025, 1, 10)), 2)).collect()
    assert sorted(r[0].day for r in kept) == [8, 9, 10]
    assert df.where(within_lookback(F.col("d"), F.lit(dt.date(2025, 1, 10)), None)).count() == 5
