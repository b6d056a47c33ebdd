"""Removal of passages that occur earlier in the corpus, by distributed suffix sorting.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a
document with a smaller id, or earlier in the same one.

**Which suffixes.** Sorting the suffix at every byte is not needed. In each window of
``LENGTH`` bytes the 32-byte string with the smallest hash is its *anchor*, so equal
windows have equal anchors at equal offsets, and neighbouring windows mostly share
theirs. A *record* is an anchor with the windows it stands for: the suffix that
starts there, and the text before it read backwards. A filter of fixed size drops
anchors that occur once; where it errs, a record is sorted in vain.

**Sorting.** A task sorts its records, merges equal ones and sends them off as
front-coded runs: each string without the prefix it shares with the one before. A
loser tree merges the runs of a slice. It knows how much of each waiting string
agrees with the last one it gave out, and compares only what comes after. Records go to
slices by their anchor. A short line that is common amid different text would fill one
slice, so records of such an anchor are split into their windows, dealt by all their bytes.

**Decision.** Two records have the window with k bytes before the anchor in common if
their suffixes agree in ``LENGTH`` - k bytes and their backward texts in k. The
sorted order gives the classes of both, and in each class all but the earliest
window go.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varzea.llm.corpus import document_function, read_table, utf8

LENGTH, GRAM = 100, 32
BEFORE = LENGTH - GRAM  # most bytes that a window has before its anchor
WIDTH = LENGTH + BEFORE
#: Size of the filter of repeated anchors, as a power of two of bits, and of its parts.
FILTER_BITS, PART_BITS = 28, 21
PIECE = 1 << 20
#: Records that a task sorts at once.
RUN = 200_000
#: Records of an anchor from which on they are split, unless an even slice holds more.
FREQUENT = 50_000

_U = np.uint64
_SPOT = _U(PIECE * 2 - 1)  # the low bits of a hash give way to the position


class Records:
    """Anchors of texts, with the windows they stand for."""

    def __init__(self, pieces: list[bytes]):
        x = self.text = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.array([len(p) for p in pieces])
        self.begin = np.cumsum(sizes) - sizes
        if len(x) < LENGTH:
            self.first = self.last = self.anchor = self.piece = np.zeros(0, np.int64)
            self.hash = self.grams = np.zeros(0, _U)
            return
        h, power, size = x.astype(_U) + _U(1), 0x9E3779B97F4A7C15, 1
        while size < GRAM:
            h = h[:-size] * _U(power) + h[size:]
            power, size = power * power % (1 << 64), size * 2
        h = self.grams = (h ^ h >> _U(31)) * _U(0xC2B2AE3D27D4EB4F)
        spot = (h & ~_SPOT) | np.arange(len(h), dtype=_U)
        size = 1
        while size * 2 <= BEFORE + 1:  # the least value of ever longer stretches
            spot = np.minimum(spot[:-size], spot[size:])
            size *= 2
        more = BEFORE + 1 - size
        spot = np.minimum(spot[:-more], spot[more:]) & _SPOT
        piece = np.repeat(np.arange(len(pieces)), sizes)
        window = np.flatnonzero(piece[: len(spot)] == piece[LENGTH - 1 :])
        spot = spot[window].astype(np.int64)
        new = np.flatnonzero(np.append(True, (spot[1:] != spot[:-1]) | (window[1:] != window[:-1] + 1))[: len(spot)])
        self.first, self.last = window[new], window[np.append(new[1:], len(window))[: len(new)] - 1]
        self.anchor, self.piece = spot[new], piece[window[new]]
        self.hash = h[self.anchor]

    def only(self, chosen: np.ndarray | slice) -> "Records":
        out = copy(self)
        for name in ("first", "last", "anchor", "piece", "hash"):
            setattr(out, name, getattr(self, name)[chosen])
        return out

    def window_hash(self, start: np.ndarray) -> np.ndarray:
        """A hash of all bytes of the windows that start there."""
        out = np.zeros(len(start), _U)
        for at in (*range(0, BEFORE, GRAM), BEFORE):
            out = (out ^ self.grams[start + at]) * _U(0x9E3779B97F4A7C15)
            out ^= out >> _U(32)
        return out

    def context_hash(self) -> np.ndarray:
        """A hash of each record's bytes, as far as its windows reach."""
        return self.window_hash(self.first) * _U(3) ^ self.window_hash(self.last)

    def windows(self) -> "Records":
        """A record for each window, which has the hash of the window and not of the anchor."""
        size = self.last - self.first + 1
        out = self.only(np.repeat(np.arange(len(size)), size))
        out.first = out.last = out.first + np.arange(len(out.first)) - np.repeat(np.cumsum(size) - size, size)
        out.hash = out.window_hash(out.first)
        return out

    def strings(self) -> np.ndarray:
        """A row for each record: the suffix and the text before it backwards, as far as its windows reach, zero beyond."""
        right = self.anchor[:, None] + np.arange(LENGTH)
        left = self.anchor[:, None] - 1 - np.arange(BEFORE)
        x, end = self.text, len(self.text) - 1
        return np.concatenate([np.where(right < (self.last + LENGTH)[:, None], x[np.minimum(right, end)], 0),
                               np.where(left >= self.first[:, None], x[np.maximum(left, 0)], 0)], axis=1).astype(np.uint8)


def pieces(batch: pa.RecordBatch) -> Iterator[tuple[list[bytes], list[int], list[int]]]:
    """Pieces of the texts, each text's row and the piece's place in it, about ``PIECE`` bytes at a time.

    Pieces of a long text overlap so that every window lies in one of them.
    """
    parts, rows, places, size = [], [], [], 0
    for row, text in enumerate(batch["text"].to_pylist()):
        for at in range(0, max(1, len(text) - LENGTH + 1), PIECE // 2):
            part = text[at : at + PIECE // 2 + LENGTH - 1]
            if size + len(part) > PIECE:
                yield parts, rows, places
                parts, rows, places, size = [], [], [], 0
            parts.append(part)
            rows.append(row)
            places.append(at)
            size += len(part)
    if parts:
        yield parts, rows, places


# The filter of repeated anchors

def _bits(hashes: np.ndarray) -> np.ndarray:
    """Each anchor's bit. Its hash is the least of many and so mostly small; hashing it again uses the whole filter."""
    return ((hashes ^ hashes >> _U(32)) * _U(0xD6E8FEB86659FD93) >> _U(64 - FILTER_BITS)).astype(np.uint32)


_OFTEN = np.dtype([("bit", np.uint32), ("n", np.int64)])
_FOUND = "part long, bits binary, often binary, size long"


def _packed(*columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.int64()))],
                                      names=["part", "bits", "often", "size"])


def _anchors(slices: int):
    """A task's anchors as bits of each part, with the different records of those that have a large share of them.

    An anchor with a large share of all records has one in some task.
    """

    def sent(found):
        records = np.sort(np.concatenate(found))  # an anchor's bit, then its context
        bits = (records >> _U(64 - FILTER_BITS)).astype(np.uint32)
        different = bits[np.append(True, records[1:] != records[:-1])]
        first = np.flatnonzero(np.append(True, different[1:] != different[:-1]))
        often = np.zeros(len(first), _OFTEN)
        often["bit"], often["n"] = different[first], np.diff(np.append(first, len(different)))
        often = often[(often["n"] > 1) & (often["n"] * 2 * slices >= len(different))]
        bits = bits[np.append(True, bits[1:] != bits[:-1]) | np.append(True, np.append(True, bits[2:] != bits[:-2]))[: len(bits)]]  # twice tells as much as often
        edges = np.arange((1 << FILTER_BITS - PART_BITS) + 1)
        cuts, often_cuts, sizes = (np.searchsorted(x >> np.uint32(PART_BITS), edges) for x in (bits, often["bit"], different))
        own = [n for n in range(len(cuts) - 1) if cuts[n] < cuts[n + 1]]
        return _packed(own, [bits[cuts[n] : cuts[n + 1]].tobytes() for n in own],
                       [often[often_cuts[n] : often_cuts[n + 1]].tobytes() for n in own], [int(sizes[n + 1] - sizes[n]) for n in own])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for parts, _, _ in pieces(batch):
                records = Records(parts)
                found.append(_bits(records.hash).astype(_U) << _U(64 - FILTER_BITS) | records.context_hash() >> _U(FILTER_BITS))
                size += len(found[-1])
                if size > 4_000_000:
                    yield sent(found)
                    found, size = [], 0
        if size:
            yield sent(found)

    return run


def _repeated(slices: int, frequent: int):
    """For each part a bitmap of the values that occur twice, and those with many records, from rows sorted by part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, once, twice, often, size = None, None, None, Counter(), 0

        def done():
            many = np.array([(bit, n) for bit, n in often.items() if n >= max(frequent, size / slices)], _OFTEN)
            return _packed([at], [np.packbits(twice).tobytes()], [many.tobytes()], [size])

        for batch in batches:
            for part, packed, counts, records in zip(*(batch[c].to_pylist() for c in ("part", "bits", "often", "size"))):
                if part != at:
                    if at is not None:
                        yield done()
                    at, once, twice, often, size = part, np.zeros(1 << PART_BITS, bool), np.zeros(1 << PART_BITS, bool), Counter(), 0
                bits = np.frombuffer(packed, np.uint32) & np.uint32((1 << PART_BITS) - 1)
                twice[bits[once[bits]]] = True
                once[bits] = True
                twice[bits[1:][bits[1:] == bits[:-1]]] = True
                size += records
                for bit, n in np.frombuffer(counts, _OFTEN).tolist():
                    often[bit] += n
        if at is not None:
            yield done()

    return run


def repeated_anchors(texts: DataFrame, slices: int) -> tuple[bytes, np.ndarray]:
    """The filter, a bitmap of 2^28 bits whatever the size of the corpus, and the bits of anchors that would fill a slice."""
    sent = texts.mapInArrow(_anchors(slices), _FOUND).repartition("part").sortWithinPartitions("part")
    out, often, total = bytearray(1 << FILTER_BITS - 3), [np.zeros(0, _OFTEN)], 0
    size = 1 << PART_BITS - 3
    for row in sent.mapInArrow(_repeated(slices, FREQUENT), _FOUND).toLocalIterator():
        out[row.part * size : (row.part + 1) * size] = row.bits
        often.append(np.frombuffer(row.often, _OFTEN))
        total += row.size
    often = np.concatenate(often)
    return bytes(out), often["bit"][often["n"] >= max(FREQUENT, total / slices)]


# Sorted runs

def shared(strings: np.ndarray) -> np.ndarray:
    """For each row how many bytes it shares with the row before."""
    if len(strings) < 2:
        return np.zeros(len(strings), np.int64)
    differ = strings[1:] != strings[:-1]
    return np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), WIDTH))


def front_coded(strings: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted rows as shared lengths and the bytes after them, compressed."""
    lcp = shared(strings)
    tails = strings[np.arange(WIDTH) >= lcp[:, None]].tobytes()
    return lcp.astype(np.uint8).tobytes(), zstandard.ZstdCompressor(level=3).compress(tails)


def decoded(lcps: bytes, tails: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The rows that ``front_coded`` packed, and their shared lengths."""
    lcp = np.frombuffer(lcps, np.uint8).astype(np.int64)
    own = np.arange(WIDTH) >= lcp[:, None]
    out = np.zeros((len(lcp), WIDTH), np.uint8)
    out[own] = np.frombuffer(zstandard.ZstdDecompressor().decompress(tails), np.uint8)
    source = np.maximum.accumulate(np.where(own, np.arange(len(lcp), dtype=np.int32)[:, None], 0), axis=0)
    return np.take_along_axis(out, source, axis=0), lcp


def agreement(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    if a[known:] == b[known:]:
        return len(a)
    low, high = known, len(a)
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The order of all rows of sorted runs (strings, shared lengths), and what each shares with the one before.

    Rows are numbered through the runs. Every loser in the tree keeps how many bytes
    it shares with the last row given out. Of two rows the one that shares more comes
    first; only if both share as much are the bytes after that compared.
    """
    texts = [[s.tobytes() for s in strings] for strings, _ in runs]
    lcps = [lcp.tolist() for _, lcp in runs]
    begin = np.cumsum([0, *(len(t) for t in texts)]).tolist()
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    at = [0] * leaves
    ended = (-1, None, -1)

    def head(run: int, fresh: bool):
        if run >= len(texts) or at[run] >= len(texts[run]):
            return ended
        return (0 if fresh else lcps[run][at[run]], texts[run][at[run]], run)

    def play(a, b):
        """(winner, loser), the loser's shared length counted against the winner."""
        if b[2] < 0 or a[0] > b[0] and a[2] >= 0:
            return a, b
        if a[2] < 0 or b[0] > a[0]:
            return b, a
        same = agreement(a[1], b[1], a[0])
        if a[1][same : same + 1] <= b[1][same : same + 1]:
            return a, (same, b[1], b[2])
        return b, (same, a[1], a[2])

    tree = [ended] * leaves

    def build(node: int):
        if node >= leaves:
            return head(node - leaves, True)
        winner, tree[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    order, out = [], []
    while winner[2] >= 0:
        lcp, _, run = winner
        order.append(begin[run] + at[run])
        out.append(lcp)
        at[run] += 1
        winner, node = head(run, False), (run + leaves) // 2
        while node:
            winner, tree[node] = play(winner, tree[node])
            node //= 2
    return np.array(order, np.int64), np.array(out, np.int64)


_RECORD = np.dtype([("doc", np.int64), ("version", np.int64), ("anchor", np.int64), ("least", np.uint8), ("most", np.uint8)])


def new_place(info: np.ndarray) -> np.ndarray:
    """Which records, sorted by place, lie elsewhere than the one before."""
    place = info[["doc", "version", "anchor"]]
    return np.append(True, place[1:] != place[:-1])[: len(info)]


def earliest(info: np.ndarray, lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of sorted records: which stand first in their group of equal ones, which of a group is the earliest, and which are later.

    Equal strings can stand for different windows only at a text's edge; those count as different.
    Records of one place come from repeated rows of a document, and none of them is later than the others.
    """
    same = np.append(False, (lcp[1:] == WIDTH) & (info["least"][1:] == info["least"][:-1]) & (info["most"][1:] == info["most"][:-1]))[: len(info)]
    group = np.cumsum(~same) - 1
    order = np.lexsort((info["anchor"], info["version"], info["doc"], group))
    first = order[np.append(True, group[order][1:] != group[order][:-1])[: len(info)]]
    place = info[["doc", "version", "anchor"]]
    return np.flatnonzero(~same), first, place != place[first][group]


def spans(info: np.ndarray, gone: np.ndarray | None = None) -> pa.RecordBatch:
    """The removed stretches of each record: of all its windows, or of those marked by bytes before the anchor."""
    if gone is None:
        row, begin, end = np.arange(len(info)), info["anchor"] - info["most"], info["anchor"] - info["least"] + LENGTH
    else:
        edge = np.diff(np.pad(gone.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        row, most = np.nonzero(edge == -1)
        least = np.nonzero(edge == 1)[1]
        begin, end = info["anchor"][row] - (most - 1), info["anchor"][row] - least + LENGTH
    doc, version = info["doc"][row], info["version"][row]
    order = np.lexsort((begin, version, doc))
    doc, version, begin, end = doc[order], version[order], begin[order], end[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (version[1:] != version[:-1]) | (begin[1:] > end[:-1]))[: len(doc)]
    first = np.flatnonzero(new)
    ends = np.maximum.reduceat(end, first) if len(first) else end
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in (doc[first], version[first], begin[first], ends)], names=["doc", "version", "begin", "end"])


_ROW = pa.schema([("doc", pa.int64()), ("version", pa.int64()), ("begin", pa.int64()), ("end", pa.int64()),
                  ("slice", pa.int64()), ("shared", pa.binary()), ("tails", pa.binary()), ("info", pa.binary())])
_DDL = "doc long, version long, begin long, end long, slice long, shared binary, tails binary, info binary"


def _filled(batch: pa.RecordBatch) -> pa.RecordBatch:
    names = batch.schema.names
    return pa.RecordBatch.from_arrays([batch[f.name] if f.name in names else pa.nulls(batch.num_rows, f.type) for f in _ROW], schema=_ROW)


def split(found: Records, often: np.ndarray) -> Iterator[Records]:
    """The records, those marked ``often`` as single windows, a thousand records at a time."""
    yield found.only(~often)
    many = found.only(often)
    for at in range(0, len(many.anchor), 1000):
        yield many.only(slice(at, at + 1000)).windows()


def _runs(anchors, slices: int):
    """A task's records as sorted runs for each slice, and the stretches that repeat within the task."""

    def over(found: pa.RecordBatch) -> pa.RecordBatch:
        """Stretches travel with the runs, dealt by document."""
        return _filled(found.append_column("slice", pa.array(found["doc"].to_numpy() % slices)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = np.frombuffer(anchors.value[0], np.uint8), anchors.value[1]
        held, size = [], 0

        def sent():
            strings, info, part = (np.concatenate(c) for c in zip(*held))
            order = np.argsort(strings.view(f"S{WIDTH}").ravel(), kind="stable")
            order = order[np.argsort(part[order], kind="stable")]
            strings, info, part = strings[order], info[order], part[order]
            lcp = np.where(np.append(True, part[1:] != part[:-1]), 0, shared(strings))
            place, first, later = earliest(info, lcp)
            yield over(spans(info[later]))
            strings, info, part = strings[place], info[first], part[place]
            cuts = np.searchsorted(part, np.arange(slices + 1))
            for n in np.flatnonzero(cuts[1:] > cuts[:-1]).tolist():
                own = slice(cuts[n], cuts[n + 1])
                lcps, tails = front_coded(strings[own])
                yield _filled(pa.RecordBatch.from_arrays([pa.array([n]), pa.array([lcps]), pa.array([tails]), pa.array([info[own].tobytes()])], names=["slice", "shared", "tails", "info"]))

        for batch in batches:
            docs, versions = batch["doc"].to_numpy(), batch["version"].to_numpy()
            for parts, rows, places in pieces(batch):
                found = Records(parts)
                bits = _bits(found.hash)
                found = found.only((known[bits >> np.uint32(3)] >> (np.uint32(7) - (bits & np.uint32(7))) & 1).astype(bool))
                for own in split(found, np.isin(_bits(found.hash), often)):
                    info = np.zeros(len(own.anchor), _RECORD)
                    row = np.array(rows)[own.piece]
                    info["doc"], info["version"] = docs[row], versions[row]
                    info["anchor"] = own.anchor - own.begin[own.piece] + np.array(places)[own.piece]
                    info["least"], info["most"] = own.anchor - own.last, own.anchor - own.first
                    held.append((own.strings(), info, (own.hash % _U(slices)).astype(np.int64)))
                    size += len(info)
                    if size > RUN:
                        yield from sent()
                        held, size = [], 0
        if size:
            yield from sent()

    return run


def repeated_windows(strings: np.ndarray, info: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Which windows of sorted, distinct records occur earlier; a column for each number of bytes before the anchor."""
    size = len(info)
    gone = np.zeros((size, BEFORE + 1), bool)
    rank = np.empty(size, np.int64)
    by_place = np.lexsort((info["anchor"], info["version"], info["doc"]))
    new = new_place(info[by_place])
    rank[by_place] = np.cumsum(new) - 1
    by_place = by_place[new]
    left = np.zeros(size, np.int64)
    for k in range(BEFORE + 1):
        if k:
            left = np.unique(left << 8 | strings[:, LENGTH + k - 1], return_inverse=True)[1]
        right = np.cumsum(lcp < LENGTH - k)
        has = (info["least"] <= k) & (k <= info["most"])
        window = np.unique((np.unique(right[has] * size + left[has], return_inverse=True)[1]) * size + rank[has])
        again = window[1:][window[1:] // size == window[:-1] // size] % size
        gone[by_place[again], k] = True
    return gone


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed stretches: those that arrive, and those from the runs of each slice. Rows are sorted by slice."""

    def done(rows):
        runs = [decoded(lcps, tails) for lcps, tails, _ in rows]
        info = np.concatenate([np.frombuffer(i, _RECORD) for _, _, i in rows])
        order, lcp = merge_runs(runs)
        strings, info = np.concatenate([s for s, _ in runs])[order], info[order]
        place, first, later = earliest(info, lcp)
        yield spans(info[later])
        strings, info = strings[place], info[first]
        # A group's first row shares with the row before what the group does; it may have moved within equal rows.
        lcp = lcp[place]
        alone = (lcp < GRAM) & np.append(lcp[1:] < GRAM, True)[: len(lcp)]
        kept = ~alone
        if kept.any():
            yield spans(info[kept], repeated_windows(strings[kept], info[kept], lcp[kept]))

    at, rows = None, []
    for batch in batches:
        known = pc.is_valid(batch["begin"])
        yield batch.filter(known).select(["doc", "version", "begin", "end"])
        batch = batch.filter(pc.invert(known))
        for part, *row in zip(*(batch[c].to_pylist() for c in ("slice", "shared", "tails", "info"))):
            if part != at and rows:
                yield from done(rows)
                rows = []
            at = part
            rows.append(row)
    if rows:
        yield from done(rows)


def sorted_runs(texts: DataFrame, slices: int) -> DataFrame:
    """The records that may repeat, as packed runs for each slice, and the stretches found on the way."""
    known = texts.sparkSession.sparkContext.broadcast(repeated_anchors(texts, slices))
    return texts.mapInArrow(_runs(known, slices), _DDL)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Stretches (doc, version, begin, end) that occur earlier, from rows (doc, version, text as binary).

    ``version`` tells apart texts with the same id; stretches may overlap. Slices and
    the tasks that merge them grow in number with the input's partitions.
    """
    tasks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), texts.rdd.getNumPartitions())
    slices = 4 * tasks
    runs = sorted_runs(texts, slices).repartition(tasks, "slice").sortWithinPartitions("slice")
    return runs.mapInArrow(_decide, "doc long, version long, begin long, end long")


def cut(text: bytes, begins: list[int], ends: list[int]) -> tuple[bytes, int]:
    """The text without the stretches, and the number of maximal stretches."""
    kept, at, count = [], 0, 0
    for begin, end in sorted(zip(begins, ends)):
        if begin > at or not count:
            kept.append(text[at:begin])
            count += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), count


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (doc_id, n_bytes, n_removed, n_spans, kept) per document; ``kept`` is the rest of the text as bytes.

    Null texts are empty. Repeated rows of an id and text are one document and get
    the same result each; different texts of one id are ordered by their hash.
    Rows without an id are documents of their own and come last; of equal ones the
    first keeps its text.
    """
    last = F.lit((1 << 63) - 1)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id).cast("long"), last).alias("doc"), utf8(text).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    gone = repeated_spans(rows.select("doc", "version", "text")).groupBy("doc", "version").agg(F.collect_list(F.struct("begin", "end")).alias("gone"))

    def make():
        def one(x: dict) -> tuple:
            gone = x["gone"] or []
            kept, count = cut(x["text"], [g["begin"] for g in gone], [g["end"] for g in gone])
            return len(x["text"]), len(x["text"]) - len(kept), count, kept

        return one

    copy = F.row_number().over(Window.partitionBy("doc", "version").orderBy("doc"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.length("text").cast("long").alias("end")))
    found = rows.join(gone, ["doc", "version"], "left").withColumn("copy", copy).withColumn(
        "gone", F.when(F.col("doc_id").isNull() & (F.col("copy") > 1) & (F.length("text") >= LENGTH), whole).otherwise(F.col("gone")))
    result = document_function("n_bytes long, n_removed long, n_spans long, kept binary", make)(F.struct("text", "gone"))
    return found.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def first_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text of the ``documents`` table, as counts and a digest."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
