"""Quality rules on word repetition and on how well a text compresses.

Prose compresses within a narrow band. Repetitive text compresses far better, and
random strings far worse. The band depends on the length, as a longer text gives
the compressor more to refer to, and on the corpus. So the limits are taken per
length class from the ratios of all texts: the quartiles and twice the distance
between them on either side. Whole texts are held to the band of their length and
fixed chunks of longer texts to that of the chunk's, so a page of repetition inside
a long document shows too. The last chunk ends with the text, so no part is left out; a
single chunk far outside the band is enough to reject a text.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm.corpus import document_function, read_table, stored, utf8

CHUNK_BYTES = 4096
#: Share of a text's chunks that may lie outside their band.
BAD_CHUNKS = 0.2
#: Length classes to each doubling of the length.
CLASSES = 2
#: A chunk this many times as far from the median as its limit rejects the whole text.
FAR = 1.1
#: Quartile distances between a quartile and its limit, and the least distance from the median to a limit.
FENCE, SLACK = 2.0, 0.1
WINDOW_WORDS = 8
MIN_WORDS = 20
#: Share of a text's words that may be repeated.
MAX_REPEATED = 0.3

_SYMBOLS = bytes(c for c in range(256) if c not in b"#*$%&|<>")
#: All but the bytes that continue a character.
_NOT_LATER = bytes(c for c in range(256) if not 0x80 <= c < 0xC0)


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside a window of ``window`` words (a power of two) that occurs twice or more, first occurrence included."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    size = 1
    while size < window:  # number the distinct pairs of equal-sized neighbours: exact, without hashes
        ids = np.unique(ids[:-size] << 32 | ids[size:], return_inverse=True)[1]
        size *= 2
    again = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + window, -1)
    return int((np.cumsum(edge[:-1]) > 0).sum())


def ratios(text: bytes, compress) -> tuple[float, list[float]]:
    """Length over compressed length of the whole text and of its chunks, the last of which ends with the text."""
    whole = len(text) / max(1, len(compress(text)))
    if len(text) <= CHUNK_BYTES:
        return whole, []
    starts = [*range(0, len(text) - CHUNK_BYTES, CHUNK_BYTES), len(text) - CHUNK_BYTES]
    return whole, [CHUNK_BYTES / len(compress(text[i : i + CHUNK_BYTES])) for i in starts]


def measure(text: bytes, compress) -> tuple:
    words = text.split()
    chars = sum(map(len, words)) - len(text.translate(None, _NOT_LATER))
    lines = [x for x in text.split(b"\n") if x.strip()]
    whole, chunks = ratios(text, compress)
    return (len(words), chars, len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            len(text), whole, chunks)


def with_measures(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``name`` of the text's counts and compression ratios.

    Words are split at ASCII white space. ``n_dup_lines`` counts lines with a word
    that equal an earlier line, ``n_repeat_words`` the words in 8-word windows that
    occur twice or more. A null text counts as empty.
    """

    def make():
        compress = zstandard.ZstdCompressor(level=3).compress
        return lambda x: measure(x, compress)

    schema = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "n_bytes long, ratio double, chunks array<double>")
    return docs.withColumn(name, document_function(schema, make)(utf8(text)))


def _length_class(n_bytes: Column) -> Column:
    return F.floor(F.log2(F.greatest(n_bytes, F.lit(1))) * CLASSES).cast("int")


def compression_limits(measures: DataFrame) -> DataFrame:
    """(class, chunk, low, high, middle): the band of each length class, and that of chunks.

    Texts of one length and ratio count once, so copies don't narrow a band. The
    fewer texts a class has, the wider its band.
    """
    whole = measures.where("n_bytes > 0").select(_length_class(F.col("n_bytes")).alias("class"), F.lit(False).alias("chunk"), "n_bytes", "ratio")
    parts = measures.select(F.lit(0).alias("class"), F.lit(True).alias("chunk"), F.lit(0).cast("long").alias("n_bytes"), F.explode("chunks").alias("ratio"))
    quartiles = whole.union(parts).distinct().groupBy("class", "chunk").agg(
        F.percentile_approx("ratio", [0.25, 0.5, 0.75], 10_000).alias("q"), F.count("*").alias("n"))
    low, middle, high = (F.col("q")[i] for i in range(3))
    slack = middle * F.greatest(F.lit(SLACK), 1 / F.sqrt("n"))
    return quartiles.select("class", "chunk", F.least(low - FENCE * (high - low), middle - slack).alias("low"),
                            F.greatest(high + FENCE * (high - low), middle + slack).alias("high"), middle.alias("middle"))


def verdicts(measures: DataFrame) -> DataFrame:
    """``measures`` (the measures as columns) with ``base_failed`` and ``kept``.

    A text fails the base rules if it has few words or repeats too many of them.
    It is kept if it passes and compresses as texts of its length do.
    """
    limits = compression_limits(measures)
    own = limits.where("not chunk").select(F.col("class").alias("of_class"), "low", "high")
    chunk = limits.where("chunk").select(F.col("low").alias("chunk_low"), F.col("high").alias("chunk_high"), "middle")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 100 * MAX_REPEATED * F.col("n_words"))
    bad = F.size(F.filter("chunks", lambda r: ~r.between(F.col("chunk_low"), F.col("chunk_high"))))
    far = F.exists("chunks", lambda r: ~r.between(*(F.col("middle") + FAR * (F.col(limit) - F.col("middle")) for limit in ("chunk_low", "chunk_high"))))
    # Both tables of limits are bounded: two rows for each doubling of the length, and one row.
    return (
        measures.join(F.broadcast(own), _length_class(F.col("n_bytes")) == F.col("of_class"), "left")
        .join(F.broadcast(chunk), F.lit(True), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.col("ratio").between(F.col("low"), F.col("high")) & ((F.size("chunks") == 0) | (bad <= BAD_CHUNKS * F.size("chunks")) & ~far))
        .select(*measures.columns, "base_failed", "kept")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document of the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measures = stored(with_measures(docs, "measures").select("doc_id", "measures.*"), "quality-measures")
    return verdicts(measures).drop("n_bytes", "ratio", "chunks")
