"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import random

import numpy as np

from varzea.llm import periodic_runs as runs


def plain_runs(words: list, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(min_words, min_periods * period):
                found.setdefault((start, length), period)  # a multiple of the period gives the same stretch
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_words(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([2, 3, 20])) for _ in range(rng.randrange(1, 60))]
    for _ in range(rng.randrange(3)):
        root = [rng.randrange(4) for _ in range(rng.randrange(1, 7))]
        at = rng.randrange(len(words))
        words[at:at] = (root * 9)[: rng.randrange(1, 9 * len(root) + 1)]
    return words


def test_runs_equal_plain_search():
    rng = random.Random(5)
    for _ in range(600):
        words = made_up_words(rng)
        numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
        numbered = np.array([numbers[w] for w in words], np.int64)
        for limits in ((6, 4), (2, 2), (5, 3)):
            assert runs.find_runs(numbered, *limits) == plain_runs(words, *limits), (words, limits)


def test_long_loops_take_linear_work():
    assert runs.find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    assert runs.find_runs(np.arange(120_000) % 30_000) == [(0, 120_000, 30_000)]


def test_documents(spark, docs, odd_docs, no_docs):
    texts = ["a b a b a b a b c", "x  x\tx x x\nx", "x x x x x", None, " \n", "é é é é é é é ü"]
    made_up = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in runs.periodic_runs(made_up).collect()}
    assert got == {0: ([(0, 8, 2)], "a b c"), 1: ([(0, 6, 1)], "x"), 2: ([], "x x x x x"), 3: ([], ""), 4: ([], ""), 5: ([(0, 7, 1)], "é ü")}
    assert runs.periodic_runs(odd_docs).count() == odd_docs.count()
    assert runs.run_report(no_docs).count() == 0


def test_report_names_the_strongest_run(spark):
    text = "a a a a a a b " + "c d " * 7 + "e " + "f " * 7
    row = runs.run_report(spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 7, 14, 2, 7000) and row[1][1:6] == (0, None, None, None, None)
