"""Removal of benchmark passages from training documents.

The benchmark's word windows form a hash set that every task holds while it scans
its documents once. A window is looked up by a hash of its word numbers and each
hit is verified word by word. The set is sent in blocks of bounded size, and the
documents are scanned once per block, so a benchmark of any size fits; the usual
benchmark is a single block.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm.corpus import document_function, free_name, read_table, utf8

WINDOW_WORDS = 10
#: Bytes of benchmark text in one broadcast block, about.
BLOCK_BYTES = 8_000_000

#: A-Z in lower case; every other ASCII character but a-z and 0-9 separates words.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


class Passages:
    """Word windows of benchmark items, for lookup by hash."""

    def __init__(self, items: list[tuple[object, bytes]], window_words: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = defaultdict(set)
        for item_id, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            size = min(window_words, len(ids))
            for at in range(len(ids) - size + 1) if size else ():
                owners[tuple(ids[at : at + size])].add(item_id)
        self.by_size: dict[int, tuple[np.ndarray, dict[tuple[int, ...], set]]] = {}
        for size in sorted({len(w) for w in owners}):
            own = {w: o for w, o in owners.items() if len(w) == size}
            self.by_size[size] = np.unique(_hashes(np.array(list(own), np.uint64).ravel(), size)[::size]), own

    def find(self, text: bytes) -> tuple[int, np.ndarray, set]:
        """(number of words, which of them lie in an occurring window, the items of those windows)."""
        words = words_of(text)
        known = self.numbers.get
        ids = np.fromiter((known(w, 0) for w in words), np.uint64, len(words))
        hit, items = np.zeros(len(words) + 1, np.int64), set()
        for size, (hashes, owners) in self.by_size.items():
            if len(ids) < size:
                continue
            unknown = np.concatenate([[0], np.cumsum(ids == 0)])
            at = np.flatnonzero(unknown[size:] == unknown[:-size])
            if not len(at):
                continue
            found = _hashes(ids, size)[at]
            place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            for i in at[hashes[place] == found].tolist():
                if own := owners.get(tuple(ids[i : i + size].tolist())):
                    hit[i] += 1
                    hit[i + size] -= 1
                    items |= own
        return len(words), np.cumsum(hit[:-1]) > 0, items


def _hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word numbers."""
    out = np.zeros(len(ids) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + (ids[k : len(ids) - size + 1 + k] ^ np.uint64(0xD1B54A32D192ED03))
        out ^= out >> np.uint64(29)
    return out


def _passages(benchmark: DataFrame, item_id: str, text: str, window_words: int) -> list:
    """The benchmark as broadcast blocks of about ``BLOCK_BYTES`` of text each, one at least."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), utf8(text).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    send = benchmark.sparkSession.sparkContext.broadcast
    return [
        send([(r.id, bytes(r.text)) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == n).collect()])
        for n in range(blocks)
    ]


def with_matches(docs: DataFrame, benchmark: DataFrame, name: str, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with a struct column ``name`` of n_words, n_hit, hit and items.

    A window is ``window_words`` consecutive words of an item; an item of fewer
    words is one window, an item without words has none. ``n_hit`` counts the
    document's words inside any occurrence of a window, ``hit`` has a bit for each
    word, ``items`` lists the ids of items with occurring windows as sorted
    strings. Null texts have no words. Repeated items count once; an item without
    an id marks words but is not listed. An empty benchmark matches nothing.
    """
    out, found = docs, F.struct(F.lit(None).cast("binary").alias("hit"), F.array().cast("array<string>").alias("items"))
    for sent in _passages(benchmark, item_id, item_text, window_words):

        def make(sent=sent):
            passages = Passages(sent.value, window_words)

            def one(x: dict) -> tuple:
                count, hit, items = passages.find(x["text"])
                if x["hit"] is not None:
                    hit |= np.unpackbits(np.frombuffer(x["hit"], np.uint8), count=count).astype(bool)
                items = sorted({*x["items"], *(i for i in items if i is not None)})
                return count, int(hit.sum()), np.packbits(hit).tobytes(), items

            return one

        mark = free_name(out, name)
        found = document_function("n_words long, n_hit long, hit binary, items array<string>", make)(
            F.struct(utf8(text).alias("text"), found["hit"].alias("hit"), found["items"].alias("items"))
        )
        out = out.select(*docs.columns, found.alias(mark))
        found = F.col(mark)
    return out.select(*docs.columns, found.alias(name))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents in which no benchmark window occurs."""
    mark = free_name(docs, "match")
    return with_matches(docs, benchmark, mark, text, **options).where(F.col(mark)["n_hit"] == 0).select(*docs.columns)


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """All documents, their texts without the words that lie in benchmark windows.

    Each removed word goes with the separators after it; other texts stay as they are.
    """
    mark = free_name(docs, "match")

    def make():
        def one(x: dict) -> tuple:
            hit = np.unpackbits(np.frombuffer(x["hit"], np.uint8))
            kept, at = [], 0
            for n, word in enumerate(_WORD.finditer(x["text"])):
                if hit[n]:
                    kept.append(x["text"][at : word.start()])
                    at = word.end()
            return (b"".join([*kept, x["text"][at:]]).decode("utf-8", "replace"),)

        return one

    cut = document_function("text string", make)(F.struct(utf8(text).alias("text"), F.col(mark)["hit"].alias("hit")))
    marked = with_matches(docs, benchmark, mark, text, **options)
    clean = F.when(F.col(mark)["n_hit"] > 0, cut["text"]).otherwise(F.col(text))
    return marked.select(*[clean.alias(c) if c == text else F.col(c) for c in docs.columns])


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: how many of its words repeat ``benchmark`` items, and which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    match = F.col("match")
    return with_matches(docs, read_table(spark, data_dir, "benchmark"), "match").select(
        "doc_id", match["n_words"].alias("n_words"), match["n_hit"].alias("n_hit"),
        F.size(match["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", match["items"]), 256).alias("items_sha256"),
        (match["n_hit"] > 0).alias("contaminated"),
    )
