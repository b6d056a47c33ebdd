"""Document fingerprints whose differences follow the edit distance, and near copies found with them.

**Fingerprint.** A walk reads a text from its first character on. At every step it notes the
next few characters and then, by a random bit drawn for this step and the character it
stands on, stays or moves on. All texts share the same random bits, so two texts give the
same notes while they are equal, and after an edit the walks tend to fall into step again.
Few edits thus become few steps whose notes differ, and steps, unlike edits, can be
sampled: each of ``WALKS * SAMPLES`` samplers keeps the note of one step, the one with the
smallest random draw among all that the walk took. For two texts that is the same step,
unless it lies in the surplus of the longer one. The share of equal samples estimates the
share of equal notes over the longer walk.

**Near copies.** The samples are cut into bands. Texts with an equal band are compared in
all samples, and those that agree in at least ``NEAR`` of them are linked; links form groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varzea.llm.components import components
from varzea.llm.corpus import stored

WALKS = 4
SAMPLES = 32
SEED = 42
#: Characters in a note.
NOTE = 4
#: Samples in a band, all of one walk; and the share of equal samples that makes two texts near copies.
BAND = 8
NEAR = 0.8
#: Fingerprints with an equal band that are compared in one group; more are dealt over several groups.
GROUP = 10_000
#: Kinds of characters that draw different bits, and the kind that ends a text and never moves on.
KINDS = 62
#: Steps after which the random bits start over.
PERIOD = 1 << 16
#: Characters that are walked together, at about 20 bytes of memory each.
BLOCK = 1 << 22
#: Steps after which finished texts are put aside.
CHECK_EVERY = 128


@cache
def draws() -> tuple[np.ndarray, dict[int, list[tuple[int, int]]]]:
    """Random bits by step and walk, one for each kind; and by step the (walk, sampler) that take a note there.

    A sampler takes a new note whenever the step's draw is smaller than all before. Only these steps are drawn:
    after step s the next is beyond t with probability (s + 1) / (t + 1).
    """
    rng = np.random.default_rng(SEED)
    notes: dict[int, list[tuple[int, int]]] = {}
    for sampler in range(WALKS * SAMPLES):
        step = 0
        while step < 1 << 40:
            notes.setdefault(step, []).append((sampler // SAMPLES, sampler))
            step = int((step + 1) / (1 - rng.random()))
    return rng.integers(0, 1 << KINDS, (PERIOD, WALKS, 1)), notes


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``WALKS * SAMPLES`` bytes per text; zeros for an empty text.

    Texts of like length walk together, up to ``BLOCK`` characters (or one longer text) at a time.
    """
    out = np.zeros((len(texts), WALKS * SAMPLES), np.uint8)
    length = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(length, kind="stable")
    block = np.cumsum(length[order]) // BLOCK
    for rows in np.split(order, np.flatnonzero(np.diff(block)) + 1):
        out[rows] = _walk([texts[i] for i in rows])
    return out


def _walk(texts: list[str]) -> np.ndarray:
    bits, notes = draws()
    out = np.zeros((len(texts), WALKS * SAMPLES), np.uint8)
    length = np.array([len(t) for t in texts], np.int64)
    gap = "\0" * NOTE
    codes = np.frombuffer(gap.join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = (codes * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(KINDS)
    note = codes.copy()
    for ahead in range(1, NOTE):
        note *= np.uint32(0x01000193)
        note[:-ahead] ^= codes[ahead:]
    note = (note * np.uint32(2654435761) >> np.uint32(24)).astype(np.uint8)
    end = np.cumsum(length + NOTE) - NOTE
    kind = kind.astype(np.uint8)
    kind[end] = KINDS
    row = np.flatnonzero(length)
    end = end[row]
    at = np.repeat((end - length[row])[None], WALKS, axis=0)
    step = 0
    while row.size:
        for walk, sampler in notes.get(step, ()):
            here = at[walk]
            on = here < end
            out[row[on], sampler] = note[here[on]]
        at += (bits[step % PERIOD] >> kind[at]) & 1
        step += 1
        if step % CHECK_EVERY == 0:
            on = (at < end).any(axis=0)
            if not on.all():
                row, end, at = row[on], end[on], at[:, on]
    return out


def with_fingerprints(docs: DataFrame, texts: list[str], names: list[str]) -> DataFrame:
    """``docs`` with the binary fingerprint of each column in ``texts`` under ``names``.

    A null text is empty; empty texts have a fingerprint of zeros. Equal texts have equal fingerprints.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for versions in batches:
            found = fingerprints([t or "" for t in versions.flatten().to_pylist()])
            prints = pa.array([x.tobytes() for x in found], pa.binary())
            yield pa.ListArray.from_arrays(np.arange(0, len(prints) + 1, len(texts), dtype=np.int32), prints)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    read = F.arrow_udf(run, returnType="array<binary>").asNondeterministic()
    taken = "_prints"
    while taken in docs.columns:
        taken = f"_{taken}"
    versions = F.array(*[F.coalesce(F.col(t).cast("string"), F.lit("")) for t in texts])
    return docs.withColumn(taken, read(versions)).withColumns({n: F.col(taken)[i] for i, n in enumerate(names)}).drop(taken)


def likeness(a: str, b: str) -> Column:
    """The share of equal samples of two binary fingerprint columns."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pair in batches:
            x, y = (np.frombuffer(b"".join(p.to_pylist()), np.uint8).reshape(len(p), -1) for p in pair)
            yield pa.array((x == y).mean(axis=1) if len(x) else np.zeros(0))

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returnType="double")(F.col(a), F.col(b))


def near_links(prints: np.ndarray, near: float) -> list[tuple[int, int]]:
    """Places of linked fingerprints that span every group among ``prints``: each reached one is compared with the rest."""
    links, rest = [], np.arange(len(prints))
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            close = (prints[rest] == prints[at]).mean(axis=1) >= near
            links += [(at, x) for x in rest[close].tolist()]
            reached += rest[close].tolist()
            rest = rest[~close]
    return links


def near_copies(printed: DataFrame, near: float = NEAR) -> DataFrame:
    """(print, group_id) of every distinct fingerprint in ``printed`` (doc_id, print).

    ``group_id`` is the smallest doc_id that links lead to; null if no member has one. Two texts that agree
    in 80% of their samples share one of the 16 bands in about 95 of 100 cases, in 90% nearly always.
    """
    distinct = stored(printed.groupBy("print").agg(F.min("doc_id").alias("doc_id")).withColumn("no", F.xxhash64("print")), "edit-prints")
    bands = [F.xxhash64(F.lit(b), F.substring("print", 1 + b * BAND, BAND)) for b in range(WALKS * SAMPLES // BAND)]
    banded = stored(distinct.select("no", F.explode(F.array(*bands)).alias("band")), "edit-bands")
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    # Each row of a large band meets those of every other cell of the band in one group.
    cells = banded.join(shared, "band").select("no", "band", F.expr(f"1 + size div {GROUP}").alias("cells")).select(
        "no", "band", F.expr("pmod(no, cells)").alias("i"), F.explode(F.expr("sequence(0, cells - 1)")).alias("j"))
    groups = cells.select("no", F.xxhash64("band", F.least("i", "j"), F.greatest("i", "j")).alias("group"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("group", "no", "print"))))
        for _, group in groupby(rows, key=lambda r: r[0]):
            _, no, found = zip(*group)
            links = near_links(np.frombuffer(b"".join(found), np.uint8).reshape(len(found), -1), near) if len(no) > 1 else []
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([no[i] for i, _ in links]), pa.array([no[j] for _, j in links])], names=["a", "b"])

    links = groups.join(distinct.select("no", "print"), "no").repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long")
    roots = components(links).withColumnRenamed("node", "no")
    rooted = distinct.join(roots, "no", "left").withColumn("root", F.coalesce("root", "no"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("group_id"))
    return rooted.join(least, "root").select("print", "group_id")
