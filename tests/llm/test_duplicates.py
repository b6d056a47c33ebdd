"""Near duplicates, components and repeated text against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import xxhash

from varzea.llm import repeated_text, simhash
from varzea.llm.components import components


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def smallest_reachable(nodes: list, linked) -> dict:
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            least = min(group[b] for b in nodes if a == b or linked(a, b))
            if least < group[a]:
                group[a], changed = least, True
    return group


def test_keys_meet_within_four_bits():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 1 << 64, 200, dtype=np.uint64)
    for bits in range(5):
        b = np.array([x ^ np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, bits, replace=False).astype(np.uint64)) if bits else x for x in a])
        (row_a, key_a), (row_b, key_b) = simhash.keys_of(a), simhash.keys_of(b)
        assert all(set(key_a[row_a == i]) & set(key_b[row_b == i]) for i in range(len(a)))


def test_groups_equal_brute_force(docs, texts):
    prints = {n: plain_fingerprint(t) for n, t in enumerate(texts)}
    group = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {n: (prints[n], group[n]) for n in prints}


def test_one_of_each_group_stays(docs, odd_docs, no_docs):
    groups = simhash.near_duplicate_groups(docs).collect()
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({r.component_id for r in groups}) and ids.count(None) == 1
    assert simhash.keep_one_per_group(no_docs).count() == 0 == simhash.near_duplicate_groups(no_docs).count()


def test_groups_without_an_id_of_their_own_stay_apart(spark):
    rows = [(None, "the mill turns under green light"), (None, "seven boats left before the storm came"),
            (1, "a stone bridge leads to the old town"), (1, "nobody reads letters from the harbour")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == set(rows) and len(kept) == len(rows)


def test_long_runs_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(5)
    prints = sorted({0xABCDEF << 30 | sum(1 << rng.randrange(12) for _ in range(3)) for _ in range(150)})
    monkeypatch.setattr(simhash, "BLOCK", 16)
    import pyarrow as pa

    batches = [pa.RecordBatch.from_pydict({"key": [1] * len(p), "print": p}) for p in (prints[:70], prints[70:])]
    found = [r for b in simhash._links(iter(batches), 2) for r in b.to_pylist()]
    blocks = [np.frombuffer(r["block"], np.int64) for r in found if r["block"]]
    assert sorted(np.concatenate(blocks).tolist()) == prints
    links = {(r["a"], r["b"]) for r in found if r["a"] is not None}
    for i, x in enumerate(blocks):
        for y in blocks[i + 1 :]:
            both = np.concatenate([x, y])
            links |= {(int(both[a]), int(both[b])) for a, b in simhash.forest(both, 2)}

    def near(a: int, b: int) -> bool:
        return (a ^ b).bit_count() <= 2

    assert all(near(a, b) for a, b in links)
    assert smallest_reachable(prints, near) == smallest_reachable(prints, lambda a, b: (a, b) in links or (b, a) in links)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 31)}, **{i: 100 for i in range(101, 140)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_repeats(texts: list[str | None]) -> dict:
    seen, out = set(), {}
    for n, text in enumerate(texts):
        x = (text or "").encode()
        gone = np.zeros(len(x) + 2, int)
        for p in range(len(x) - 99):
            if x[p : p + 100] in seen:
                gone[p + 1 : p + 101] = 1
            seen.add(x[p : p + 100])
        kept = bytes(b for b, g in zip(x, gone[1:]) if not g)
        out[n] = (len(x), len(x) - len(kept), int((np.diff(gone) == 1).sum()), kept)
    return out


def test_repeated_text_equals_brute_force(docs, texts, no_docs):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.without_repeats(docs).collect()}
    assert got == plain_repeats(texts)
    assert repeated_text.without_repeats(no_docs).count() == 0


def test_long_texts_are_cut_into_overlapping_pieces(docs, texts, monkeypatch):
    monkeypatch.setattr(repeated_text, "PIECE", 1 << 12)
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"text": [(t or "").encode() for t in texts]})
    windows = set()
    for parts, rows, places in repeated_text.pieces(batch):
        found = repeated_text.Records(parts)
        for first, last, piece in zip(found.first, found.last, found.piece):
            start = places[piece] - found.begin[piece]
            windows |= {(rows[piece], int(p + start)) for p in range(first, last + 1)}
    assert windows == {(n, p) for n, t in enumerate(texts) for p in range(len((t or "").encode()) - 99)}


def test_merged_runs_are_sorted_and_know_their_prefixes():
    rng = np.random.default_rng(2)
    runs = []
    for size in (40, 1, 0, 25):
        rows = rng.integers(97, 99, (size, repeated_text.WIDTH)).astype(np.uint8)
        rows[:, 8:] = 97  # few differences, late ones among them
        rows[:, 160] = rng.integers(97, 99, size)
        rows = rows[np.lexsort(rows.T[::-1])]
        back, lcp = repeated_text.decoded(*repeated_text.front_coded(rows))
        assert (back == rows).all()
        runs.append((rows, lcp))
    order, lcp = repeated_text.merge_runs(runs)
    merged = np.concatenate([r for r, _ in runs])[order]
    assert [r.tobytes() for r in merged] == sorted(r.tobytes() for r in merged)
    assert (lcp == repeated_text.shared(merged)).all()


def test_repeated_rows_and_rows_without_id(odd_docs):
    rows = repeated_text.without_repeats(odd_docs).where("doc_id is null or doc_id = 4").collect()
    assert len(rows) == 3 and len({bytes(r.kept) for r in rows}) == 2


def test_repeated_rows_keep_their_text(spark, texts):
    text, other, zeros = texts[2] * 3, texts[9] * 3, "\0" * 150
    own = plain_repeats([text, other, zeros])
    rows = [(1, text), (1, text), (2, text), (3, zeros), (3, zeros), (None, other), (None, other), (None, "short"), (None, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for parts in (docs, docs.coalesce(1)):
        got = sorted((r.doc_id or 9, bytes(r.kept)) for r in repeated_text.without_repeats(parts).collect())
        assert got == sorted([(1, own[0][3]), (1, own[0][3]), (2, b""), (3, own[2][3]), (3, own[2][3]),
                              (9, own[1][3]), (9, b""), (9, b"short"), (9, b"short")])


def test_common_line_is_dealt_to_many_slices(spark, monkeypatch):
    rng = random.Random(11)
    line = "All rights reserved by the towns along the river, see the notes."
    texts = ["".join(rng.choices("abcdefgh ", k=90)) + line + "".join(rng.choices("abcdefgh ", k=90)) for _ in range(300)]
    texts += [texts[5], texts[7][20:], texts[9][:170]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = docs.selectExpr("doc_id as doc", "xxhash64(cast(text as binary)) as version", "cast(text as binary) as text")

    monkeypatch.setattr(repeated_text, "FREQUENT", 100)
    sizes = Counter()
    for r in repeated_text.sorted_runs(rows, 16).where("info is not null").select("slice", "info").collect():
        sizes[r.slice] += len(r.info)
    assert max(sizes.values()) < 0.2 * sum(sizes.values())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.without_repeats(docs).collect()}
    assert got == plain_repeats(texts)
