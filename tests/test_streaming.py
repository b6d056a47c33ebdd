"""Streaming jobs over small landing folders written by the test.

Landed rows are made up for the test: two teams, one corrected score, one
statistics row arriving after its result, one restart with nothing new.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from varzea.operators import gold, layers
from varzea.streaming import feeds as S


def _land(folder: str, name: str, records: list[dict]) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        for r in records:
            fh.write(json.dumps(r, ensure_ascii=False) + "\n")


def _result(mid, home, away, hs, as_, landed, day="05/01/2025"):
    return {"id": mid, "campeonato": "Liga Teste", "temporada": "2025", "rodada": "RODADA 1", "data": day,
            "hora": "16:00", "time_casa": home, "time_visitante": away, "origem": "Valdória",
            "placar_casa": hs, "placar_visitante": as_, "batch_file": landed[:10], "landed_at": landed}


def _stats(mid, xg_home, xg_away, landed):
    return {"id": mid, "date": "05/01/2025", "gols_esperados_xg_home": xg_home, "gols_esperados_xg_away": xg_away,
            "posse_de_bola_home": "55%", "posse_de_bola_away": "45%", "batch_file": landed[:10],
            "landed_at": landed}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_file_ingestion_reads_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="stream-ingest-")
    landing = os.path.join(root, "landing")
    _land(landing, "2025/01/06/results_000.json", [_result("A_vs_B_05/01/2025", "A", "B", "1", "0",
                                                           "2025-01-06T06:00:00")])
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    S.ingest_landed_files(spark, landing, table, ckpt)
    _land(landing, "2025/01/07/results_000.json", [_result("C_vs_D_05/01/2025", "C", "D", "2", "2",
                                                           "2025-01-07T06:00:00")])
    S.ingest_landed_files(spark, landing, table, ckpt)
    S.ingest_landed_files(spark, landing, table, ckpt)
    rows = S.read_ingested(spark, table).collect()
    assert len(rows) == 2
    assert sorted(r["_source_file"].rsplit("/", 3)[-2] for r in rows) == ["06", "07"]


def test_silver_and_gold_streams_equal_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-gold-")
    land = {f: os.path.join(root, "landing", f) for f in ("results", "statistics", "calendar")}
    tables_dir, ckpt = os.path.join(root, "tables"), os.path.join(root, "ckpt")
    results = [
        _result("A_vs_B_05/01/2025", "A", "B", "1", "0", "2025-01-06T06:00:00"),
        _result("B_vs_A_12/01/2025", "B", "A", "2", "2", "2025-01-13T06:00:00", "12/01/2025"),
    ]
    correction = [_result("A_vs_B_05/01/2025", "A", "B", "1", "1", "2025-01-07T06:00:00")]
    late_stats = [_stats("A_vs_B_05/01/2025", "0.8", "1.4", "2025-01-20T06:00:00")]
    _land(land["results"], "r1.json", results)
    _land(land["calendar"], "c1.json", [])
    _land(land["statistics"], "s1.json", [])
    S.stream_gold(spark, land, tables_dir, ckpt)
    _land(land["results"], "r2.json", correction)
    _land(land["statistics"], "s2.json", late_stats)
    store = S.stream_gold(spark, land, tables_dir, ckpt)
    store = S.stream_gold(spark, land, tables_dir, ckpt)

    def batch(feed):
        return spark.read.schema(S.landed_schema(feed)).json(land[feed])

    batch_results, batch_stats, batch_calendar = batch("results"), batch("statistics"), batch("calendar")
    lay = layers.silver_layers(batch_results, batch_calendar, batch_stats)
    want = gold.matches_complete(lay["silver_finished_matches"], lay["typed_statistics"], lay["silver_calendar"])
    assert _rows(store.matches_view(spark)) == _rows(want)
    assert _rows(store.standings_view(spark)) == _rows(gold.team_performance(want))
    by_id = {r["match_id"]: r for r in store.matches_view(spark).collect()}
    assert by_id["A_vs_B_05/01/2025"]["away_score"] == 1
    assert by_id["A_vs_B_05/01/2025"]["expected_goals_xg_home"] == 0.8
    standings = {r["team"]: r for r in store.standings_view(spark).collect()}
    assert standings["A"]["total_games"] == 2 and standings["A"]["total_draws"] == 2


def test_silver_stream_applies_corrections(spark):
    root = tempfile.mkdtemp(prefix="stream-silver-")
    landing = os.path.join(root, "landing")
    first = [_result("A_vs_B_05/01/2025", "A", "B", "1", "0", "2025-01-06T06:00:00")]
    later = [_result("A_vs_B_05/01/2025", "A", "B", "-", "-", "2025-01-08T06:00:00")]
    _land(landing, "b2.json", later)
    out = S.stream_silver(spark, "results", landing, os.path.join(root, "t"), os.path.join(root, "c"))
    _land(landing, "b1.json", first)
    out = S.stream_silver(spark, "results", landing, os.path.join(root, "t"), os.path.join(root, "c"))
    rows = out.collect()
    assert len(rows) == 1 and rows[0]["home_score"] is None


def test_insert_only_stream_keeps_first_sighting(spark):
    root = tempfile.mkdtemp(prefix="stream-append-")
    landing = os.path.join(root, "landing")
    _land(landing, "b1.json", [_result("A_vs_B_05/01/2025", "A", "B", "1", "0", "2025-01-06T06:00:00"),
                               _result("A_vs_B_05/01/2025", "A", "B", "1", "0", "2025-01-06T06:00:00")])
    args = ("results", landing, os.path.join(root, "t"), os.path.join(root, "c"))
    S.stream_append_new_keys(spark, *args)
    _land(landing, "b2.json", [_result("A_vs_B_05/01/2025", "A", "B", "3", "3", "2025-01-07T06:00:00"),
                               _result("C_vs_D_05/01/2025", "C", "D", "0", "0", "2025-01-07T06:00:00")])
    S.stream_append_new_keys(spark, *args)
    out = S.stream_append_new_keys(spark, *args)
    assert out.columns == S.landed_schema("results").fieldNames()
    got = {r["id"]: r["placar_casa"] for r in out.collect()}
    assert got == {"A_vs_B_05/01/2025": "1", "C_vs_D_05/01/2025": "0"} and out.count() == 2


def test_evolving_schema_adds_columns(spark):
    root = tempfile.mkdtemp(prefix="stream-evolve-")
    landing = os.path.join(root, "landing")
    _land(landing, "b1.json", [{"id": "m1", "gols_esperados_xg_home": "1.2"}])
    args = (landing, os.path.join(root, "t"), os.path.join(root, "c"))
    S.ingest_evolving_schema(spark, *args)
    _land(landing, "b2.json", [{"id": "m2", "gols_esperados_xg_home": "0.4", "cartoes_vermelhos_home": "1"}])
    out = S.ingest_evolving_schema(spark, *args)
    rows = {r["id"]: r for r in out.collect()}
    assert set(rows) == {"m1", "m2"}
    assert rows["m1"]["cartoes_vermelhos_home"] is None and rows["m2"]["cartoes_vermelhos_home"] == "1"
    again = S.ingest_evolving_schema(spark, *args)
    assert again.count() == 2


def test_standings_survive_a_stop_between_writes(spark, monkeypatch):
    """A correction moves a match to another league, and the run stops before the standings are stored."""
    root = tempfile.mkdtemp(prefix="stream-stop-")
    land = {"results": os.path.join(root, "landing")}
    args = (os.path.join(root, "tables"), os.path.join(root, "ckpt"))
    _land(land["results"], "r1.json", [_result("A_vs_B_05/01/2025", "A", "B", "1", "0", "2025-01-06T06:00:00")])
    S.stream_gold(spark, land, *args)
    moved = _result("A_vs_B_05/01/2025", "A", "B", "1", "0", "2025-01-07T06:00:00") | {"campeonato": "Outra Liga"}
    _land(land["results"], "r2.json", [moved])

    def stopping(df, folder):
        raise RuntimeError("stopped")

    monkeypatch.setattr(S, "replace_table", stopping)
    with pytest.raises(Exception, match="stopped"):
        S.stream_gold(spark, land, *args)
    monkeypatch.undo()
    store = S.stream_gold(spark, land, *args)
    assert {(r["team"], r["championship"]) for r in store.standings_view(spark).collect()} == {
        ("A", "Outra Liga"), ("B", "Outra Liga")}


def test_unfinished_batches_are_not_read(spark, tmp_path):
    """What a stopped attempt wrote has no success marker; the replay writes its rows once."""
    from varzea.sources.store import finished_folders, write_once

    base = str(tmp_path / "log")
    write_once(spark.range(3), base, "batch=000000000001")
    stopped = finished_folders(spark, base, "batch=")[0]
    os.rename(f"{stopped}/_SUCCESS", f"{stopped}/_stopped")
    write_once(spark.range(3), base, "batch=000000000001")
    write_once(spark.range(3), base, "batch=000000000001")
    assert spark.read.parquet(*finished_folders(spark, base, "batch=")).count() == 3


def test_standings_need_no_stored_match(spark):
    """Corrections, a changed team name and late statistics reach the standings while the match table is out of reach."""
    root = tempfile.mkdtemp(prefix="stream-signed-")
    land = {f: os.path.join(root, "landing", f) for f in ("results", "statistics")}
    args = (os.path.join(root, "tables"), os.path.join(root, "ckpt"))
    first = [_result(f"m{n}", "A", "BC"[n % 2], str(n), "1", "2025-01-06T06:00:00") for n in range(6)]
    _land(land["results"], "r1.json", first)
    _land(land["statistics"], "s1.json", [_stats(f"m{n}", f"0.{n}", "1.1", "2025-01-06T07:00:00") for n in range(3)])
    store = S.stream_gold(spark, land, *args)
    os.rename(store.matches, f"{store.matches}-away")
    _land(land["results"], "r2.json", [
        _result("m1", "A", "C", "0", "3", "2025-01-08T06:00:00"), _result("m2", "A2", "B", "2", "1", "2025-01-08T06:00:00"),
        _result("m3", "A", "C", "9", "9", "2025-01-01T06:00:00")])  # the last one landed before what is known
    _land(land["statistics"], "s2.json", [_stats("m1", "0.7", "-", "2025-01-09T06:00:00"), _stats("m5", "2.25", "0.05", "2025-01-09T06:00:00")])
    S.stream_gold(spark, land, *args)

    def landed(feed):
        return spark.read.schema(S.landed_schema(feed)).json(land[feed])

    lay = layers.silver_layers(landed("results"), spark.createDataFrame([], S.landed_schema("calendar")), landed("statistics"))
    want = gold.team_performance(gold.matches_complete(lay["silver_finished_matches"], lay["typed_statistics"], lay["silver_calendar"]))
    assert store.standings_view(spark).columns == want.columns and _rows(store.standings_view(spark)) == _rows(want)
    assert spark.read.parquet(store.matches).count() == 3  # only what changed was written


def test_replayed_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="stream-replay-")
    row = ["2025-01-06 06:00:00", *(_result("m1", "A", "B", "2", "1", "")[f] for f in S._row_fields("results")[1:-1]), "b"]
    changed = spark.createDataFrame([("m1", None, None, None, json.dumps(row), None, None)], f"id string, {S.VERSIONS}")
    store = S.MatchStore(root)
    for batch_id in (0, 0, 1, 1):
        store.apply(changed if batch_id == 0 else changed.limit(0), batch_id)
    assert store.matches_view(spark).count() == 1
    assert {r.team: r.total_points for r in store.standings_view(spark).collect()} == {"A": 3, "B": 0}
