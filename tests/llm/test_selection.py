"""Decontamination, sharding, source mix and the pipeline."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from varzea.llm import decontaminate, mixing, sharding
from varzea.llm.corpus import read_table


@pytest.fixture(scope="module")
def benchmark(spark, texts):
    items = [(1, texts[0]), (2, "one two"), (3, None), (4, "..."), (5, texts[10].upper()), (5, texts[10]), (None, texts[12]), (10, " ".join(texts[20].split()[:12]))]
    return spark.createDataFrame(items, "item_id long, text string")


def plain_matches(items: list, text: str | None) -> tuple:
    def words(t: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(10, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found |= {str(item)} - {"None"}
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block", [decontaminate.BLOCK_BYTES, 300])
def test_matches_equal_plain_search(docs, texts, benchmark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    items = [tuple(r) for r in benchmark.collect()]
    rows = decontaminate.with_matches(docs, benchmark, "m").select("doc_id", "m.n_words", "m.n_hit", "m.items").collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == {n: plain_matches(items, t) for n, t in enumerate(texts)}


def test_contaminated_documents_and_passages_go(odd_docs, texts, benchmark, no_docs):
    kept = decontaminate.without_contaminated(odd_docs, benchmark)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert kept.columns == odd_docs.columns and 0 not in ids and 1 in ids and None in ids
    cut = decontaminate.without_passages(odd_docs, benchmark)
    assert cut.columns == odd_docs.columns and cut.count() == odd_docs.count()
    assert decontaminate.with_matches(cut, benchmark, "m").where("m.n_hit > 0 and doc_id in (0, 10, 20)").count() == 0
    assert decontaminate.without_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    assert decontaminate.without_contaminated(no_docs, benchmark).count() == 0


def test_growth_moves_rows_only_to_the_new_shard(spark):
    ids = spark.range(3000)
    for shards in (1, 2, 7, 40, 100):
        rows = ids.select(sharding.jump("id", shards).alias("a"), sharding.jump("id", shards + 1)["shard"].alias("b")).collect()
        assert all(r.b == (shards if r.a.next == shards else r.a.shard) and 0 <= r.a.shard < shards for r in rows)
        assert sum(r.b == shards for r in rows) == pytest.approx(3000 / (shards + 1), abs=5 * (3000 / (shards + 1)) ** 0.5)


def test_a_key_with_many_jumps_takes_the_long_way(spark, monkeypatch):
    want = spark.range(500).select(sharding.jump("id", 60)["shard"]).collect()
    monkeypatch.setattr(sharding, "JUMPS", 2)
    assert spark.range(500).select(sharding.jump("id", 60)["shard"]).collect() == want


def test_slots_have_no_gaps(odd_docs, no_docs):
    slots = defaultdict(list)
    for r in sharding.shard_layout(odd_docs, shards=5).collect():
        slots[r.shard].append(r.slot)
        assert r.size >= 16 and r.grown_shard in (r.shard, 5) and 0 <= r.text_crc32 < 1 << 32
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_layout(no_docs).count() == 0


def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[n % 3] for n, s in enumerate(order)}
    target, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), 1.5 * sum(sizes.values())
    while left > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        target = {s: t + left * weight[s] / total if s in open_ else t for s, t in target.items()}
        left = sum(max(0.0, target[s] - 2 * sizes[s]) for s in open_)
        full = {s for s in open_ if target[s] >= 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in full}
        open_ -= full
    return target


def test_mix_meets_its_targets(spark, small_dir, docs, no_docs):
    for table in (docs, read_table(spark, small_dir, "documents")):
        rows = mixing.mix_report(table).join(table.select("doc_id", "source"), "doc_id").collect()
        sizes, taken, target = defaultdict(int), defaultdict(int), {}
        for r in rows:
            sizes[r.source] += r.size
            taken[r.source] += r.taken
            target[r.source] = r.target
            assert 0 <= r.taken <= 2 * r.size and r.taken % max(1, r.size) == 0
        assert target == pytest.approx(plain_targets(sizes))
        assert all(r.source_size == sizes[r.source] for r in rows)
        largest = max(r.size for r in rows)
        assert all(abs(taken[s] - target[s]) <= largest / 2 for s in sizes)
        assert sorted(map(tuple, mixing.mix_report(table.repartition(5)).collect()), key=str) == sorted(map(tuple, mixing.mix_report(table).collect()), key=str)
    assert mixing.mix_report(no_docs).count() == 0


def test_mixed_rows_repeat_as_reported(odd_docs, no_docs):
    mixed = mixing.mixed(odd_docs)
    assert mixed.columns == odd_docs.columns
    times = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    for r in mixing.mix_report(odd_docs).where("doc_id <> 4 and size > 0").collect():
        assert times.get(r.doc_id, 0) == r.taken // r.size
    assert mixing.mixed(no_docs).count() == 0


def test_mix_meets_its_target_without_ids(spark):
    rows = [(None, "word " * (1 + i % 7) + str(i), "abc"[i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = defaultdict(int), {}
    for r in mixing.mix_report(docs).collect():
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - target[s]) <= 8 for s in target)
    mixed = mixing.mixed(docs).select(mixing.word_count("text").alias("n")).agg(F.sum("n")).first()[0]
    assert mixed == sum(taken.values())


def test_a_column_named_like_the_shard_stays(spark):
    docs = spark.createDataFrame([(i, f"own {i}", "x") for i in range(50)], "doc_id long, Shard string, _shard string")
    placed = sharding.with_shard(docs)
    assert placed.columns == ["doc_id", "__shard", "_shard", "shard"]
    assert all(r["__shard"] == f"own {r.doc_id}" and 0 <= r["shard"] < sharding.SHARDS for r in placed.collect())


def test_pipeline_stages_hand_on_documents(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, tiny_dir).collect(), stage(spark, docs, tiny_dir).schema)
        assert docs.columns[: len(columns)] == columns, name
        assert docs.count() > 0
    assert docs.where(F.col("shard").between(0, sharding.SHARDS - 1)).count() == docs.count()
