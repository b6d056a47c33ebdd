"""Stretches in which a text repeats the same words over and over, and the text without the repeats.

A *run* is a stretch of words with a period: words that lie the period apart are
equal. Generated and scraped texts that got stuck in a loop consist of such runs.

**Method.** A text's suffixes are sorted by their words. Suffixes that share a
prefix of exactly d words lie on both sides of a boundary of depth d in that
order. Where two of them start d words apart, the d words stand there twice in a
row and then stop repeating: a *branching square*, and every run ends in one.
It suffices to take the suffixes on the smaller side of each boundary and to look
up, in the inverse order, whether the suffix d words before or after is on the
other side; no tree is built and a text of n words costs about n log n steps.
Each square is then rotated to the left as long as its period holds, which gives
the whole run; squares of a repeated root rotate into the run of the root.

Texts are handled one at a time inside tasks, at about 100 bytes of memory a word.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.llm.corpus import document_function, utf8

#: A run has at least this many words and repeats its period at least this often.
MIN_WORDS = 6
MIN_PERIODS = 4


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(suffixes in order, place of each suffix, words shared by neighbours in the order).

    ``words`` are numbers below their count. Prefixes are ranked by one, two, four and so on
    words until all ranks differ; the same ranks then measure what neighbours share.
    """
    n = len(words)
    ranks, step = [words], 1
    while True:
        key = ranks[-1] * (n + 1)
        key[: n - step] += ranks[-1][step:] + 1  # a suffix that ends sorts first
        order = np.argsort(key, kind="stable")
        in_order = key[order]
        place = np.empty(n, np.int64)
        place[order] = np.concatenate([[0], np.cumsum(in_order[1:] != in_order[:-1])])
        if place[order[-1]] == n - 1:
            break
        ranks.append(place)
        step *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks[level], -1)
        same = (rank[a] == rank[b]) << level
        a += same
        b += same
    return order, place, a - order[:-1]


def boundaries(shared: list[int]) -> tuple[list[int], list[int]]:
    """For each boundary between neighbours, the last earlier one that is not deeper and the first later one less deep."""
    before, after = [-1] * len(shared), [len(shared)] * len(shared)
    open_ = []
    for at, depth in enumerate(shared):
        while open_ and shared[open_[-1]] > depth:
            after[open_.pop()] = at
        if open_:
            before[at] = open_[-1]
        open_.append(at)
    return before, after


def branching_squares(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of every stretch that repeats its first half and doesn't go on with that period."""
    order, place, shared = suffix_order(words)
    before, after = (np.array(x) for x in boundaries(shared.tolist()))
    at = np.flatnonzero(shared)
    depth, before, after = shared[at], before[at] + 1, after[at] + 1
    middle = at + 1  # the sides are before..middle and middle..after
    left = middle - before <= after - middle
    small, size = np.where(left, before, middle), np.where(left, middle - before, after - middle)
    other, other_end = np.where(left, middle, before), np.where(left, after, middle)

    row = np.repeat(np.arange(len(at)), size)
    suffix = order[np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + small[row]]
    starts, periods = [], []
    for partner in (suffix + depth[row], suffix - depth[row]):
        inside = np.flatnonzero((partner >= 0) & (partner < len(words)))
        found = place[partner[inside]]
        hit = inside[(found >= other[row[inside]]) & (found < other_end[row[inside]])]
        starts.append(np.minimum(suffix[hit], partner[hit]))
        periods.append(depth[row[hit]])
    return np.concatenate(starts), np.concatenate(periods)


def _rotated(words: np.ndarray, start: int, period: int) -> int:
    """The first word from which on the period holds up to ``start``."""
    size = 16
    while start:
        first = max(0, start - size)
        differ = np.flatnonzero(words[first:start] != words[first + period : start + period])
        if differ.size:
            return first + int(differ[-1]) + 1
        start, size = first, 2 * size
    return 0


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, in that order; ``period`` is the run's smallest."""
    if len(words) < min_words:
        return []
    start, period = branching_squares(words)
    end = start + 2 * period
    first = end - min_periods * period  # where the shortest run with this end would start
    far = np.flatnonzero(first >= 0)
    far = far[words[first[far]] == words[first[far] + period[far]]]
    runs: dict[int, list[tuple[int, int]]] = {}
    for at in far[np.argsort(period[far], kind="stable")].tolist():
        s, p, e = int(start[at]), int(period[at]), int(end[at])
        known = runs.setdefault(e, [])
        if any(p % q == 0 and begin <= s for begin, q in known):
            continue
        begin = _rotated(words, s, p)
        if e - begin >= max(min_words, min_periods * p):
            known.append((begin, p))
    return sorted((begin, e - begin, p) for e, found in runs.items() for begin, p in found)


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """One row (doc_id, runs, collapsed) per row of ``docs``.

    ``runs`` holds start (word number from 0), length and period of every run in words,
    ordered by start. ``collapsed`` is the text's words, a space apart, without the words that
    repeat a run's first period. Null, empty and blank texts have no run and an empty
    ``collapsed``; repeated rows and rows without an id each get a row.
    """

    def make():
        def one(content: bytes) -> tuple:
            found = content.split()
            numbers: dict[bytes, int] = {}
            words = np.array([numbers.setdefault(w, len(numbers)) for w in found], np.int64)
            runs = find_runs(words, min_words, min_periods) if len(numbers) < len(found) else []
            if runs:
                keep = np.ones(len(found), bool)
                for start, length, period in runs:
                    keep[start + period : start + length] = False
                found = [found[i] for i in np.flatnonzero(keep).tolist()]
            return runs, b" ".join(found)

        return one

    read = document_function("runs array<struct<start: long, length: long, period: long>>, collapsed binary", make)
    return docs.select(F.col(doc_id).alias("doc_id"), read(utf8(text)).alias("found")).select(
        "doc_id", "found.runs", F.col("found.collapsed").cast("string").alias("collapsed"))


def run_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of runs, the run repeated most often and digests of all runs and of the collapsed text.

    The run repeated most often has the greatest length / period (of equal ones the first); a document
    without runs has nulls there. Digests are SHA-256 in lowercase hex: of the runs' ``start,length,period``
    lines, and of the collapsed text.
    """
    strongest = F.expr(
        "reduce(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>), (best, run) -> "
        "if(best is null or run.length * best.period > best.length * run.period, run, best))"
    )
    lines = F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return periodic_runs(docs, doc_id, text).withColumn("best", strongest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
