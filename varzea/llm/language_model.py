"""Scores of texts under a context-tree weighting model of bytes, learned from the corpus.

**Model.** A byte is eight binary choices. Each choice has a Krichevsky-Trofimov
estimate in every context of 0 to 5 preceding bytes, and context-tree weighting mixes
these depths: a node's weight compares how well its own estimate and those of its
children coded the training text. A text ends with a byte that UTF-8 never uses.
Letters A to Z are read as a to z, by the model as by the baseline.

**Training.** Tasks count the six-byte strings of their texts. The counts are merged
by a hash of the three latest context bytes, so each subtree from depth three on
lies in one task; the tree above has at most 2^16 contexts and is built from sums.
A second pass gives every counted string its final log-probability.

**Scoring.** The strings' log-probabilities are sent to all tasks. Should they exceed
``MODEL_STRINGS``, only the most frequent are sent, and a text's other strings are looked
up where their subtree lies, so scores don't depend on what is sent. A string that was
never seen takes a share of the probability that its context has left over: the share that
the next shorter context gives it among all bytes that were not seen here. The
probabilities of the next byte therefore sum to one in every context.

**Baseline.** A unigram model of words. Its most frequent words are sent to all tasks
as well; the others are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varzea.llm.corpus import is_held_out, read_table, stored, utf8

DEPTH = 5
FOLDS, HELD_OUT_FOLD = 10, 0
#: Strings of full depth and words that are sent to all tasks, at most; the others are looked up.
MODEL_STRINGS, FREQUENT_WORDS = 4_000_000, 1_000_000
#: Bytes of text that are worked on at once.
BLOCK = 1 << 21
START, END = b"\0" * DEPTH, b"\xff"
#: The key of a word's end token.
END_TOKEN = 0

_U = np.uint64
_FEW = 1 << 12  # counts of words from here on are not told apart when the frequent ones are chosen


# Counts by key, as sorted arrays

def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the counts of equal keys."""
    if not parts:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    keys, counts = np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Tally:
    """Counts by key that are merged whenever they have doubled."""

    def __init__(self):
        self.parts, self.size, self.limit = [], 0, BLOCK

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.size += len(keys)
        if self.size > self.limit:
            self.parts = [merged(self.parts)]
            self.size = len(self.parts[0][0])
            self.limit = max(BLOCK, 2 * self.size)

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        return merged(self.parts)


def strings(pieces: list[bytes]) -> np.ndarray:
    """The key of the string that ends at each byte of the pieces but their first ``DEPTH``.

    From the highest byte down, a key has the context, latest byte first, and the next byte.
    """
    a = np.frombuffer(b"".join(pieces), np.uint8).astype(_U)
    key = a[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        key |= a[DEPTH - back : len(a) - back] << _U(8 * (DEPTH + 1 - back))
    if len(pieces) == 1:
        return key
    ends = np.cumsum([len(p) for p in pieces])[:-1]
    inside = np.ones(len(key), bool)
    inside[(ends[:, None] - DEPTH + np.arange(DEPTH)).ravel()] = False
    return key[inside]


def blocks(texts: Iterable[bytes]) -> Iterator[tuple[list[bytes], list[int]]]:
    """Pieces of texts with the context before them, about ``BLOCK`` bytes at a time, and each piece's text."""
    pieces, owners, size = [], [], 0
    for n, text in enumerate(texts):
        whole = START + text.lower() + END
        for at in range(DEPTH, len(whole), BLOCK):
            pieces.append(whole[at - DEPTH : at + BLOCK])
            owners.append(n)
            size += len(pieces[-1])
            if size >= BLOCK:
                yield pieces, owners
                pieces, owners, size = [], [], 0
    if pieces:
        yield pieces, owners


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) | 1  # END_TOKEN stays free


# Training

_COUNTS = "kind string, slice long, keys binary, counts binary"


def slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each string, by its three latest context bytes."""
    return _dealt(keys >> _U(24), slices)


def _dealt(keys: np.ndarray, slices: int) -> np.ndarray:
    return (keys * _U(0x9E3779B97F4A7C15) >> _U(33)) % _U(slices)


def _size_class(counts: np.ndarray) -> np.ndarray:
    """Counts in classes, 64 for each doubling: below ``_FEW`` for every count, and 0 for one."""
    return (np.log2(counts) * 64).astype(np.int64)


def _count(slices: int):
    """Rows of packed counts of a task's strings and words, one for each slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, words = {"string": Tally(), "word": Tally()}, Counter()

        def flush():
            keys = np.fromiter(map(word_key, words), _U, len(words))
            found["word"].add(keys, np.fromiter(words.values(), np.int64, len(words)))
            words.clear()

        for batch in batches:
            texts = batch["text"].to_pylist()
            found["word"].add(np.array([END_TOKEN], _U), np.array([len(texts)]))
            for text in texts:
                words.update(text.lower().split())
                if len(words) > 500_000:
                    flush()
            for pieces, _ in blocks(texts):
                keys = np.sort(strings(pieces))
                first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                found["string"].add(keys[first], np.diff(np.append(first, len(keys))))
        flush()
        for kind, tally in found.items():
            keys, counts = tally.total()
            part = slice_of(keys, slices) if kind == "string" else _dealt(keys, slices)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(slices + 1))
            for n in range(slices):
                own = order[cuts[n] : cuts[n + 1]]
                if len(own):
                    yield pa.RecordBatch.from_pylist([{"kind": kind, "slice": n, "keys": keys[own].tobytes(), "counts": counts[own].tobytes()}])

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each kind and slice, from rows sorted by them."""
    at, tally = None, Tally()

    def done():
        keys, counts = tally.total()
        return pa.RecordBatch.from_pylist([{"kind": at[0], "slice": at[1], "keys": keys.tobytes(), "counts": counts.tobytes()}])

    for batch in batches:
        for kind, part, keys, counts in zip(*(batch[c].to_pylist() for c in ("kind", "slice", "keys", "counts"))):
            if (kind, part) != at:
                if at:
                    yield done()
                at, tally = (kind, part), Tally()
            tally.add(np.frombuffer(keys, _U), np.frombuffer(counts, np.int64))
    if at:
        yield done()


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Packed counts (kind, slice, keys, counts) of the strings and words in ``docs.text`` (binary)."""
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = docs.select("text").mapInArrow(_count(slices), _COUNTS)
    return stored(counted.repartition("kind", "slice").sortWithinPartitions("kind", "slice").mapInArrow(_merge, _COUNTS), "lm-counts")


_STIRLING = np.array([1 / 12, -1 / 360, 1 / 1260])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4))
    x = x + 5
    return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + sum(c / x ** (2 * i + 1) for i, c in enumerate(_STIRLING)) - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - 2 * 0.5723649429247001 - _log_gamma(zeros + ones + 1.0)


class Level:
    """The nodes of one bit choice in the contexts of one depth: counts and coding probabilities."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        """``below``: log-probability of each row's deeper nodes; without, the rows are strings of full depth."""
        self.keys, self.node = np.unique(keys, return_inverse=True)
        self.zeros, self.ones = (np.bincount(self.node, x, len(self.keys)) for x in (zeros, ones))
        self.estimate = log_estimate(self.zeros, self.ones)
        if below is None:
            self.coded = self.estimate
        else:
            self.coded = np.logaddexp(self.estimate, np.bincount(self.node, below, len(self.keys))) - np.log(2)

    def stop(self) -> np.ndarray:
        """The weight of each node's own estimate against the deeper ones."""
        return np.exp(np.minimum(0.0, self.estimate - np.log(2) - self.coded))

    def one(self) -> np.ndarray:
        return (self.ones + 0.5) / (self.zeros + self.ones + 1.0)


def _node(keys: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """Nodes of strings: the latest ``depth`` context bytes with the next byte's first ``bit`` bits."""
    context = keys >> _U(8 * (DEPTH + 1 - depth)) if depth else np.zeros_like(keys)
    return context << _U(8) | _U(1 << bit) | (keys & _U(255)) >> _U(8 - bit)


def _levels(keys: np.ndarray, counts: np.ndarray, bit: int, top: int) -> dict[int, Level]:
    """The levels of a bit choice from full depth up to ``top``."""
    chosen = (keys >> _U(7 - bit) & _U(1)).astype(float)
    out = {DEPTH: Level(_node(keys, DEPTH, bit), counts * (1 - chosen), counts * chosen, None)}
    for depth in range(DEPTH - 1, top - 1, -1):
        lower = out[depth + 1]
        out[depth] = Level(_up(lower.keys), lower.zeros, lower.ones, lower.coded)
    return out


LOCAL = 3  # from this depth on a subtree lies in one task


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of each slice's subtrees by the node they hang from, and how many strings are in each class of counts."""
    for batch in batches:
        for packed, numbers in zip(batch["keys"].to_pylist(), batch["counts"].to_pylist()):
            keys, counts = np.frombuffer(packed, _U), np.frombuffer(numbers, np.int64)
            for bit in range(8):
                level = _levels(keys, counts, bit, LOCAL)[LOCAL]
                nodes, at = np.unique(_up(level.keys), return_inverse=True)
                sums = [np.bincount(at, x, len(nodes)) for x in (level.zeros, level.ones, level.coded)]
                yield pa.RecordBatch.from_arrays([pa.array(nodes.astype(np.int64)), *map(pa.array, sums)], names=["node", "zeros", "ones", "coded"])
            few, strings_of = np.unique(_size_class(counts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(-1 - few), *[pa.array(strings_of.astype(float))] * 3], names=["node", "zeros", "ones", "coded"])


def mix_down(levels: dict[int, Level], depths: range, share: np.ndarray, left: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
    """P(1) at each of ``depths`` as if it were the deepest, and what is passed on below them.

    ``share`` is what the depths above add to P(1), ``left`` the weight they leave. All
    results have a value for each row that the last level was made of.
    """
    out = []
    for depth in depths:
        level = levels[depth]
        stop, one = level.stop(), level.one()
        out.append(share + left * one)
        share, left = share + left * stop * one, left * (1 - stop)
        out, share, left = [x[level.node] for x in out], share[level.node], left[level.node]
    return out, share, left


def upper_tree(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, coded: np.ndarray) -> np.ndarray:
    """For each node above the subtrees: P(1) at depths 0 to 2, share and left, as columns."""
    levels = {LOCAL - 1: Level(nodes, zeros, ones, coded)}
    for depth in range(LOCAL - 2, -1, -1):
        lower = levels[depth + 1]
        levels[depth] = Level(_up(lower.keys), lower.zeros, lower.ones, lower.coded)
    size = len(levels[0].keys)
    out, share, left = mix_down(levels, range(LOCAL), np.zeros(size), np.ones(size))
    return np.stack([*out, share, left], axis=1)


def _tagged(keys: np.ndarray, depth: int) -> np.ndarray:
    """Keys of strings with ``depth`` bytes of context, told apart by depth."""
    own = (keys >> _U(8 * (DEPTH + 1 - depth))) << _U(8) | keys & _U(255) if depth else keys & _U(255)
    return own | _U(depth + 1) << _U(56)


def _by_depth(keys: np.ndarray, counts: np.ndarray, upper: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each depth the strings of a slice, their log10 probabilities, their counts, and their scores with a byte of context less."""
    nodes, table = upper
    total = np.zeros((DEPTH + 1, len(keys)))
    for bit in range(8):
        levels = _levels(keys, counts, bit, LOCAL)
        above = table[np.searchsorted(nodes, _up(levels[LOCAL].keys))]
        low, _, _ = mix_down(levels, range(LOCAL, DEPTH + 1), above[:, LOCAL], above[:, LOCAL + 1])
        node = levels[LOCAL].node
        for depth in range(LOCAL + 1, DEPTH + 1):
            node = node[levels[depth].node]
        chosen = (keys >> _U(7 - bit) & _U(1)) == 1
        for depth, one in enumerate([*(above[node, d] for d in range(LOCAL)), *low]):
            total[depth] += np.log10(np.where(chosen, one, 1 - one))
    for depth in range(DEPTH + 1):
        own, first, of = np.unique(_tagged(keys, depth), return_index=True, return_inverse=True)
        shorter = total[depth - 1, first] if depth else np.full(len(own), -np.log10(256))
        yield own, total[depth, first].astype(np.float32), np.bincount(of, counts), shorter.astype(np.float32)


def _sent(upper: tuple[np.ndarray, np.ndarray], least: int):
    """Packed strings to send to all tasks: all, or if ``least`` is not 0 the short ones and the full ones from that class of counts on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, numbers in zip(batch["keys"].to_pylist(), batch["counts"].to_pylist()):
                found = _by_depth(np.frombuffer(packed, _U), np.frombuffer(numbers, np.int64), upper)
                for depth, (keys, scores, counts, _) in enumerate(found):
                    if least and depth >= LOCAL:
                        kept = (_size_class(counts) >= least) & (depth == DEPTH)
                        keys, scores = keys[kept], scores[kept]
                    yield pa.RecordBatch.from_pylist([{"keys": keys.tobytes(), "scores": scores.tobytes()}])

    return run


def _whole_slices(upper: tuple[np.ndarray, np.ndarray]):
    """The packed model of each slice's subtrees, with every string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, packed, numbers in zip(*(batch[c].to_pylist() for c in ("slice", "keys", "counts"))):
                found = list(_by_depth(np.frombuffer(packed, _U), np.frombuffer(numbers, np.int64), upper))[LOCAL:]
                keys, scores, _, shorter = (np.concatenate(x) for x in zip(*found))
                keys, scores = with_escapes(keys, scores, shorter)
                yield pa.RecordBatch.from_pylist([{"slice": part, "query": False, "keys": keys.tobytes(), "data": scores.tobytes()}])

    return run


def with_escapes(keys: np.ndarray, scores: np.ndarray, shorter: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The strings' scores and, for each context, the log10 factor that strings not seen in it put to their score in the next shorter one.

    The factor is what the strings seen here leave over, divided by what they leave over in the shorter
    context. ``shorter`` holds their scores there; without it, ``keys`` must include the shorter strings.
    """
    keys, first = np.unique(keys, return_index=True)
    scores = scores[first]
    if shorter is None:
        depth = keys >> _U(56)
        at = np.searchsorted(keys, _up(keys & _U((1 << 56) - 1)) | depth - _U(1) << _U(56))
        shorter = np.where(depth == 1, np.float32(-np.log10(256)), scores[np.minimum(at, len(keys) - 1)])
    else:
        shorter = shorter[first]
    starts = np.flatnonzero(np.append(True, keys[1:] >> _U(8) != keys[:-1] >> _U(8))[: len(keys)])
    # Rounding must not close a context for what was not seen in it.
    left, rest = (np.log10(np.maximum(1 - np.add.reduceat(10.0 ** x.astype(float), starts), 1e-7)) if len(starts) else np.zeros(0)
                  for x in (scores, shorter))
    return np.concatenate([keys, keys[starts] >> _U(8) | _ESCAPE]), np.concatenate([scores, (left - rest).astype(np.float32)])


_ESCAPE = _U(1) << _U(63)


class Model:
    """Looks up the scores of strings."""

    BITS = 23

    def __init__(self, keys: np.ndarray, scores: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.scores = np.append(keys[order], ~_U(0)), np.append(scores[order], np.float32(0))
        self.tables, rest = [], np.arange(len(keys))
        for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):  # what finds its place taken goes to the second table
            table = np.full(1 << self.BITS, len(keys), np.int32)
            at = self.place(self.keys[rest], factor)
            table[at] = rest
            self.tables.append((factor, table))
            rest = rest[table[at] != rest]

    def place(self, keys: np.ndarray, factor: int) -> np.ndarray:
        return ((keys ^ keys >> _U(29)) * _U(factor)) >> _U(64 - self.BITS)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(score, whether known) of each key."""
        factor, table = self.tables[0]
        at = table[self.place(keys, factor)]
        missed = np.flatnonzero(self.keys[at] != keys)
        factor, table = self.tables[1]
        at[missed] = table[self.place(keys[missed], factor)]
        missed = missed[self.keys[at[missed]] != keys[missed]]
        at[missed] = np.searchsorted(self.keys, keys[missed])
        known = np.ones(len(keys), bool)
        known[missed] = self.keys[at[missed]] == keys[missed]
        return self.scores[at], known

    def score(self, keys: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each string after the others."""
        out, known = self.find(_tagged(keys, DEPTH))
        out = np.where(known, out, 0).astype(float)
        rest = np.flatnonzero(~known)
        for depth in range(DEPTH, -1, -1):
            left, seen = self.find(_tagged(keys[rest], depth) >> _U(8) | _ESCAPE)
            out[rest] += np.where(seen, left, 0)
            if depth == 0:
                break
            found, known = self.find(_tagged(keys[rest], depth - 1))
            out[rest] += np.where(known, found, 0)
            rest = rest[~known]
        out[rest] -= np.log10(256)
        return out


def _up(nodes: np.ndarray) -> np.ndarray:
    """The same bit choice with one byte of context less."""
    return (nodes >> _U(16)) << _U(8) | nodes & _U(255)


def _arrow(rows: DataFrame) -> dict[str, np.ndarray]:
    table = rows.toArrow()
    return {c: table[c].to_numpy() for c in table.column_names}


def upper_part(counts: DataFrame) -> tuple[tuple[np.ndarray, np.ndarray] | None, int]:
    """The tree above the subtrees, and the least class of counts to send, 0 if all strings are."""
    packed = counts.where("kind = 'string'").select("keys", "counts")
    sums = _arrow(packed.mapInArrow(_subtrees, "node long, zeros double, ones double, coded double").groupBy("node").agg(
        *[F.sum(c).alias(c) for c in ("zeros", "ones", "coded")]).orderBy("node"))
    below = sums["node"] < 0
    if below.all():
        return None, 0
    few = np.zeros(_FEW + 1)
    few[-1 - sums["node"][below]] = sums["zeros"][below]
    nodes = sums["node"][~below].astype(_U)
    return (nodes, upper_tree(nodes, *(sums[c][~below] for c in ("zeros", "ones", "coded")))), _least(few, MODEL_STRINGS)


def train(counts: DataFrame, part: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys and scores of the model that is sent to all tasks, from the packed counts of strings."""
    upper, least = part or upper_part(counts)
    if upper is None:
        return np.zeros(0, _U), np.zeros(0, np.float32)
    found = counts.where("kind = 'string'").select("keys", "counts").mapInArrow(_sent(upper, least), "keys binary, scores binary").toArrow()
    keys = np.frombuffer(b"".join(found["keys"].to_pylist()), _U)
    scores = np.frombuffer(b"".join(found["scores"].to_pylist()), np.float32)
    if not least:
        return with_escapes(keys, scores)
    full = keys >> _U(56) == DEPTH + 1
    short = with_escapes(keys[~full], scores[~full])
    return np.append(short[0], keys[full]), np.append(short[1], scores[full])


_LOOKED_UP = "slice long, query boolean, keys binary, data binary"


def look_up(counts: DataFrame, upper: tuple, sent, queries: DataFrame) -> DataFrame:
    """Sums of scores (row, rest) of strings that were not sent, from packed rows (slice, query, keys, data); data has each string's row."""
    models = counts.where("kind = 'string'").select("slice", "keys", "counts").mapInArrow(_whole_slices(upper), _LOOKED_UP)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, scores = sent.value[:2]
        short = (keys & ~_ESCAPE) >> np.where(keys & _ESCAPE, _U(48), _U(56)) != DEPTH + 1
        short = keys[short], scores[short]
        at, model = None, None
        for batch in batches:
            for part, query, packed, data in zip(*(batch[c].to_pylist() for c in ("slice", "query", "keys", "data"))):
                own = np.frombuffer(packed, _U)
                if part != at:
                    none = np.zeros(0, _U), np.zeros(0, np.float32)
                    found = none if query else (own, np.frombuffer(data, np.float32))
                    at, model = part, Model(np.append(short[0], found[0]), np.append(short[1], found[1]))
                if query:
                    rows, of = np.unique(np.frombuffer(data, np.int64), return_inverse=True)
                    yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.bincount(of, model.score(own)))], names=["row", "rest"])

    both = models.union(queries).repartition("slice").sortWithinPartitions("slice", "query")
    return both.mapInArrow(run, "row long, rest double").groupBy("row").agg(F.sum("rest").alias("rest"))


def _least(few: np.ndarray, most: int) -> int:
    """The smallest count so that at most ``most`` entries have it or more."""
    return int(np.argmax(np.append(np.cumsum(few[::-1])[::-1] <= most, True)))


# Words

def word_table(counts: DataFrame) -> tuple[dict, DataFrame]:
    """The most frequent words with the totals, and the counts of the other words as rows (key, n)."""
    packed = counts.where("kind = 'word'").select("keys", "counts")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for numbers in batch["counts"].to_pylist():
                n = np.frombuffer(numbers, np.int64)
                few, at, words = np.unique(np.minimum(n, _FEW), return_inverse=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(few), pa.array(words), pa.array(np.bincount(at, n).astype(np.int64))], names=["n", "words", "tokens"])

    sums = _arrow(packed.mapInArrow(spread, "n long, words long, tokens long").groupBy("n").agg(F.sum("words").alias("words"), F.sum("tokens").alias("tokens")))
    few = np.zeros(_FEW + 1)
    few[sums["n"]] = sums["words"]
    least = _least(few, FREQUENT_WORDS)

    def rows(frequent: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for keys, numbers in zip(batch["keys"].to_pylist(), batch["counts"].to_pylist()):
                    n = np.frombuffer(numbers, np.int64)
                    own = (n >= least) == frequent
                    yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(keys, np.int64)[own]), pa.array(n[own])], names=["key", "n"])

        return packed.mapInArrow(run, "key long, n long")

    top = _arrow(rows(True))
    order = np.argsort(top["key"])
    return {"keys": top["key"][order], "counts": top["n"][order], "tokens": int(sums["tokens"].sum()), "distinct": int(sums["words"].sum())}, rows(False)


# Scoring

def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its score under the model and under the word baseline.

    The model learns from the documents outside the held-out fold. Null and empty
    texts consist of their end alone; repeated rows get a row each; rows without an
    id are trained on. If no row is left to train on, every byte has the probability
    1/256 and every token is unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), is_held_out(doc_id, FOLDS, HELD_OUT_FOLD).alias("held_out"), utf8(text).alias("text"))
    counts = corpus_counts(rows.where("not held_out"))
    frequent, others = word_table(counts)
    upper, least = upper_part(counts)
    sent = spark.sparkContext.broadcast((*train(counts, (upper, least)), frequent))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, scores, words = sent.value
        model, known = Model(keys, scores), {}

        def value(word: bytes) -> float:
            """log10(count + 0.1), or its key as a negative number below -1 if the word must be looked up."""
            return place(word_key(word) if word else END_TOKEN)

        def place(key: int):
            signed = key - (1 << 64) if key >> 63 else key
            at = int(np.searchsorted(words["keys"], signed))
            if at < len(words["keys"]) and words["keys"][at] == signed:
                return float(np.log10(words["counts"][at] + 0.1))
            return signed

        end = value(b"")
        for batch in batches:
            texts = batch["text"].to_pylist()
            score = np.zeros(len(texts))
            for pieces, owners in blocks(texts):
                if least:
                    own = strings(pieces)
                    parts, found = model.find(_tagged(own, DEPTH))
                    parts = np.where(found, parts, 0).astype(float)
                    yield from others_of(own[~found], np.repeat(batch["row"].to_numpy()[owners], [len(p) - DEPTH for p in pieces])[~found])
                else:
                    parts = model.score(strings(pieces))
                starts = np.cumsum([0, *(len(p) - DEPTH for p in pieces[:-1])])
                np.add.at(score, owners, np.add.reduceat(parts, starts))
            tokens, sums, rare = [], [], []
            for text in texts:
                own = text.lower().split()
                if len(known) > 500_000:
                    known.clear()
                for word in set(own).difference(known):
                    known[word] = value(word)
                values = [known[w] for w in own] + [end]
                looked_up = [v for v in values if type(v) is int]
                tokens.append(len(values))
                sums.append(sum(v for v in values if type(v) is float))
                rare.append(looked_up)
            yield filled({"row": batch["row"], "doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": pa.array(tokens, pa.int64()),
                          "known": pa.array(sums, pa.float64()), "rare": pa.array(rare, pa.list_(pa.int64())), "score": pa.array(score)})

    def others_of(keys: np.ndarray, owners: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Strings to look up, with their texts' rows, packed by slice."""
        part = slice_of(keys, slices).astype(np.int64)
        order = np.argsort(part, kind="stable")
        keys, owners, part = keys[order], owners[order], part[order]
        own, first = np.unique(part, return_index=True)
        cuts = [*first.tolist(), len(part)]
        packed = [[x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for x in (keys, owners)]
        yield filled({"slice": pa.array(own), "keys": pa.array(packed[0], pa.binary()), "data": pa.array(packed[1], pa.binary())})

    kind = StructType.fromDDL(f"row long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, known double, "
                              "rare array<long>, score double, slice long, keys binary, data binary")
    fields = to_arrow_schema(kind)

    def filled(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(size, f.type) for f in fields], names=fields.names)

    found = stored(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(run, kind), "lm-scores")
    scored = found.where("slice is null").drop("slice", "keys", "data")
    if least:
        rest = look_up(counts, upper, sent, found.where("slice is not null").select("slice", F.lit(True).alias("query"), "keys", "data"))
        scored = scored.join(rest, "row", "left").withColumn("score", F.col("score") + F.coalesce("rest", F.lit(0.0)))
    looked_up = (
        scored.select("row", F.explode("rare").alias("key")).join(others, "key", "left").groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_sum"), F.count("n").alias("rare_known"))
    )
    spread = float(np.log10(frequent["tokens"] + 0.1 * (frequent["distinct"] + 1)))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_tokens") - F.size("rare") + F.coalesce("rare_known", F.lit(0))).cast("long").alias("n_known"),
        F.lit(frequent["tokens"]).cast("long").alias("train_tokens"),
        (F.col("known") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * spread).alias("base_score"), "score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all texts of the ``documents`` table."""
    return score_texts(read_table(spark, data_dir, "documents"))
