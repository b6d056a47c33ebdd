"""Near-duplicate documents by SimHash fingerprints, found with Golay-code keys.

A document's 64-bit fingerprint holds, per bit, the majority vote of its word
shingles' hashes. Documents whose fingerprints differ in at most four bits are
linked, and links form groups.

**Keys.** A fingerprint is cut into three segments. The binary Golay code puts a
codeword within distance 3 of every 23-bit word, so two segments that differ in
at most two bits have a codeword within distance 4 of both: the one nearest to
the word halfway between them. A segment's *nearby codewords* (1 or 6 of them)
therefore meet whenever it holds at most two errors. Four errors over three
segments leave either

* a segment without errors beside one with at most two: six keys of an exact
  segment and a nearby codeword of another, or
* one or two errors in each: a nearby codeword of the first and of the second
  segment with an error-free third of the last.

Every key fixes 31 to 33 bits, so unrelated fingerprints seldom meet. Equal
fingerprints are merged before keys are made; rows that meet under a key are
compared bit by bit, and only the links of a spanning forest leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm.components import components
from varzea.llm.corpus import document_function, free_name, read_table, stored, utf8

SHINGLE_WORDS = 4
MAX_BITS = 4  # the keys are built for four; fewer only needs a stricter comparison
SEED = 42
#: First bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the [23, 12, 7] Golay code: x^11+x^9+x^7+x^6+x^5+x+1.
GENERATOR = 0b101011100011
#: Fingerprints under one key that a task compares at once; more are compared in blocks.
BLOCK = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, unsigned; zero for a text without words.

    A bit is set if it is set in over half of the shingle hashes, repeats
    included. A text of fewer words than a shingle has one shingle, all of them.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    count = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[: count - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts, ends[len(words) - count :].tolist())], dtype="<u8"
    )
    votes = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed long column ``name``."""

    def make():
        def one(x: bytes) -> tuple:
            value = fingerprint(x, shingle_words)
            return (value - (1 << 64) if value >> 63 else value,)

        return one

    return docs.withColumn(name, document_function("v long", make)(utf8(text))["v"])


@cache
def golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code's check bits by message, and by syndrome the error patterns of at most four bits.

    The patterns of syndrome s are ``errors[first[s]:first[s + 1]]``.
    """
    checks = np.arange(1 << 12) << 11
    for bit in range(22, 10, -1):
        checks = np.where(checks >> bit & 1, checks ^ (GENERATOR << (bit - 11)), checks)
    errors = np.array([sum(1 << i for i in at) for n in range(5) for at in combinations(range(23), n)])
    syndromes = checks[errors >> 11] ^ (errors & 2047)
    order = np.argsort(syndromes, kind="stable")
    return checks, np.searchsorted(syndromes[order], np.arange((1 << 11) + 1)), errors[order]


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, message number) of every codeword within four bits of each 23-bit word."""
    checks, first, errors = golay()
    syndromes = checks[words >> 11] ^ (words & 2047)
    row, at = _ranges(first[syndromes], first[syndromes + 1])
    return row, (words[row] ^ errors[at]) >> 11


def _ranges(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, position) for every position from first[row] up to end[row]."""
    count = end - first
    row = np.repeat(np.arange(len(first)), count)
    return row, np.arange(len(row)) + np.repeat(first - np.cumsum(count) + count, count)


def keys_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs: fingerprints within four bits of each other share a key."""
    prints = prints.astype(np.uint64)
    segment = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]

    found = [near_codewords(part) for part in segment]
    rows, keys = [], []
    kind = 0
    for exact in range(3):
        for other in range(3):
            if other != exact:
                row, number = found[other]
                rows.append(row)
                keys.append(kind << 40 | segment[exact][row] << 12 | number)
                kind += 1
    (row_a, a), (row_b, b) = found[0], found[1]
    first = np.searchsorted(row_b, np.arange(len(prints) + 1))
    pair, at = _ranges(first[row_a], first[row_a + 1])
    row, a, b = row_a[pair], a[pair], b[at]
    for third in range(3):
        rows.append(row)
        keys.append((kind + third) << 40 | ((segment[2][row] >> (7 * third)) & 127) << 24 | a << 12 | b)
    return np.concatenate(rows), np.concatenate(keys)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of bits that differ (of unsigned numbers: a sign would not count as a bit)."""
    return np.bitwise_count((a ^ b).astype(np.uint64))


def forest(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Positions of linked fingerprints that span every group among ``prints``.

    Each step compares one reached fingerprint with those not reached yet, so a
    dense group of n costs about n comparisons and gives n - 1 links.
    """
    links = []
    rest = np.arange(len(prints))
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            close = _apart(prints[rest], prints[at]) <= max_bits
            new = rest[close].tolist()
            links += [(at, x) for x in new]
            reached += new
            rest = rest[~close]
    return links


def _run_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links among the rows of each key; the rows of a key are adjacent."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(keys)))
    first = np.repeat(starts, sizes)
    close = _apart(prints, prints[first]) <= max_bits
    linked = np.flatnonzero(close & (first != np.arange(len(keys))))
    a, b = [prints[first[linked]]], [prints[linked]]
    # Most runs are stars around their first row; the others are searched in full.
    for r in np.flatnonzero((np.add.reduceat(~close, starts) > 0) & (sizes > 2) if len(starts) else []):
        part = prints[starts[r] : starts[r] + sizes[r]]
        found = forest(part, max_bits)
        a.append(part[[i for i, _ in found]] if found else part[:0])
        b.append(part[[j for _, j in found]] if found else part[:0])
    pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1) if linked.size or len(a) > 1 else np.zeros((2, 0), np.int64)
    return pairs[0], pairs[1]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by key, and the blocks of keys with over ``BLOCK`` rows.

    Rows are compared as they stream by; a long run is compared block by block,
    and its blocks also leave the task, to be compared with each other elsewhere.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("key", pa.int64()), ("block", pa.binary())])

    def links(keys, prints):
        a, b = _run_links(keys, prints, max_bits)
        nothing = pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *nothing], schema=schema)

    def block(key, prints):
        return pa.RecordBatch.from_pylist([{"key": int(key), "block": prints.tobytes()}], schema=schema)

    keys, prints, split_key = np.zeros(0, np.int64), np.zeros(0, np.int64), None
    for batch in chain(batches, [None]):
        if batch is not None:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["print"].to_numpy()])
        if not len(keys):
            continue
        if split_key is not None and (batch is None or keys[-1] != split_key):  # the last block of a split run
            end = int(np.searchsorted(keys, split_key, "right"))
            yield block(split_key, prints[:end])
            split_key = None
        last = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
        yield links(keys[:last], prints[:last])
        keys, prints = keys[last:], prints[last:]
        while len(keys) > BLOCK:
            split_key = int(keys[0])
            yield links(keys[:BLOCK], prints[:BLOCK])
            yield block(split_key, prints[:BLOCK])
            keys, prints = keys[BLOCK:], prints[BLOCK:]


def _block_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    for batch in batches:
        for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
            a, b = np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)
            both = np.concatenate([a, b])
            links = forest(both, max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(both[i]) for i, _ in links], pa.int64()), pa.array([int(both[j]) for _, j in links], pa.int64())],
                schema=schema,
            )


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that span the groups of the distinct fingerprints ``prints.print``."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find fingerprints that differ in at most four bits")

    def make_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["print"].to_numpy()
            for at in range(0, len(values), 1 << 13):
                part = values[at : at + (1 << 13)]
                row, key = keys_of(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[row])], names=["key", "print"])

    keyed = prints.mapInArrow(make_keys, "key long, print long").repartition("key").sortWithinPartitions("key")
    found = stored(keyed.mapInArrow(lambda b: _links(b, max_bits), "a long, b long, key long, block binary"), "simhash-links")
    blocks = found.where("block is not null").select("key", "block", F.xxhash64("block").alias("no"))
    pairs = (
        blocks.selectExpr("key", "block as x", "no as i")
        .join(blocks.selectExpr("key", "block as y", "no as j"), "key")
        .where("i < j")
        .repartition("key", "i", "j")
        .select("x", "y")
        .mapInArrow(lambda b: _block_links(b, max_bits), "a long, b long")
    )
    return found.where("a is not null").select("a", "b").union(pairs)


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per document.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits. Null, empty and blank texts have fingerprint
    zero and link like any other; repeated rows each get a row; rows without an
    id take part and can only name a group that holds no id. An empty table
    gives an empty result.
    """
    ids = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    printed = stored(with_fingerprint(ids, "text", "print", shingle_words).select("doc_id", "print"), "simhash-prints")
    groups = group_of_print(printed, max_bits)
    return printed.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def group_of_print(printed: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(print, root, component_id) of every distinct fingerprint in ``printed`` (doc_id, print).

    ``root`` is a fingerprint that tells groups apart; ``component_id`` can be null or shared.
    """
    distinct = stored(printed.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "simhash-distinct")
    roots = components(fingerprint_links(distinct.select("print"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "doc_id", F.coalesce("root", "print").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(least, "root").select("print", "root", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each group stays,
    the one with the smallest id, and of repeated rows one."""
    mark, row = free_name(docs, "print"), free_name(docs, "row_in_table")
    rows = stored(with_fingerprint(docs, text, mark, shingle_words).withColumn(row, F.monotonically_increasing_id()), "simhash-rows")
    printed = rows.select(F.col(doc_id).alias("doc_id"), F.col(mark).alias("print"), F.col(row).alias("row"))
    kept = (
        printed.join(group_of_print(printed, max_bits), "print")
        .groupBy("root")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "print", "row")).alias("kept"))
        .select(F.col("kept.row").alias("kept_row"))
    )
    return rows.join(kept, rows[row] == kept["kept_row"], "left_semi").select(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
