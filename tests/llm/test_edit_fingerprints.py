"""Edit fingerprints: equal texts, planted edits, and groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from varzea.llm import edit_fingerprints as edits


def plain_fingerprint(text: str) -> bytes:
    """One walk at a time, keeping every note."""
    bits, notes = edits.draws()
    out = bytearray(edits.WALKS * edits.SAMPLES)
    padded = text + "\0" * edits.NOTE
    for walk in range(edits.WALKS):
        at = step = 0
        while at < len(text):
            note = 0
            for c in padded[at : at + edits.NOTE]:
                note = (note * 0x01000193 ^ ord(c)) & 0xFFFFFFFF
            for w, sampler in notes.get(step, ()):
                if w == walk:
                    out[sampler] = (note * 2654435761 & 0xFFFFFFFF) >> 24
            kind = ((ord(text[at]) * 2654435761 & 0xFFFFFFFF) >> 8) % edits.KINDS
            at += int(bits[step % edits.PERIOD, walk, 0]) >> kind & 1
            step += 1
    return bytes(out)


def test_equals_plain_walk(texts):
    texts = [t or "" for t in texts if len(t or "") < 3000]
    assert [x.tobytes() for x in edits.fingerprints(texts)] == [plain_fingerprint(t) for t in texts]
    assert edits.fingerprints([]).shape == (0, 128)


def test_likeness_falls_with_edits():
    rng = random.Random(2)
    texts = ["".join(rng.choice("abcdefgh ijklmnop") for _ in range(4000)) for _ in range(60)]

    def changed(text: str, times: int) -> str:
        for _ in range(times):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "x", "xy"]) + text[at + 1 :]
        return text

    plain = edits.fingerprints(texts)
    near = [(plain == edits.fingerprints([changed(t, n) for t in texts])).mean() for n in (0, 2, 20, 200)]
    assert near[0] == 1 and near[0] > near[1] > near[2] > near[3] and near[1] > 0.85
    assert (plain[1:] == plain[:-1]).mean() < 0.05


def test_columns(spark, odd_docs, no_docs):
    rows = edits.with_fingerprints(odd_docs, ["text", "lang"], ["a", "b"]).withColumn("near", edits.likeness("a", "b")).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.near <= 1 and len(r.a) == 128 for r in rows)
    assert {r.a for r in rows if not r.text} == {bytes(128)}
    assert edits.near_copies(edits.with_fingerprints(no_docs, ["text"], ["print"])).count() == 0


def test_groups_equal_comparison_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 256, (12, 128), dtype=np.uint8)
    prints = [b.tobytes() for b in base]
    for b in base[:6]:
        for changed in (5, 12, 24, 60):
            copy = b.copy()
            copy[rng.choice(128, changed, replace=False)] ^= 1
            prints.append(copy.tobytes())
    rows = [(i, p) for i, p in enumerate(prints)] + [(99, prints[3]), (None, rng.bytes(128))]

    values = np.array([list(p) for _, p in rows])
    bands = values.reshape(len(rows), -1, edits.BAND)
    group = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            for j in range(len(rows)):
                if (values[i] == values[j]).mean() >= edits.NEAR and (bands[i] == bands[j]).all(axis=1).any():
                    group[i] = min(group[i], group[j])
    want = {p: rows[group[i]][0] for i, (_, p) in enumerate(rows)}
    table = spark.createDataFrame(rows, "doc_id long, print binary")
    for size in (edits.GROUP, 2):  # two: every band is dealt over many groups
        monkeypatch.setattr(edits, "GROUP", size)
        assert {bytes(r.print): r.group_id for r in edits.near_copies(table).collect()} == want
