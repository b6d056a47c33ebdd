"""A quality classifier trained without labels.

Simple heuristics vote on every text: good, bad or no opinion. Expectation
maximisation finds how reliable each heuristic is from how they agree, which gives
every combination of votes a probability of good text. These probabilities train a
linear scorer on hashed byte trigrams, which then also judges texts on which the
heuristics are silent or split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm.corpus import document_function, free_name, read_table, stored, utf8
from varzea.llm.quality_rules import repeated_words

#: Documents that the scorer is trained on, at most.
TRAINING_DOCUMENTS = 6_000
HASH_BITS = 16
ROUNDS, STEPS = 100, 150

_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_LETTERS = _UPPER + _LOWER + bytes(range(128, 256))
_OTHER = bytes(c for c in range(256) if c not in _LETTERS)
_SYMBOLS = b"#*$%&|<>{}[]\\^~=_@+"
_ENDS = (b".", b"!", b"?", b'"', b":", b";", b"\xe2\x80\x9d")


def _vote(value: float, bad: float, good: float) -> int:
    """-1 on the bad side of ``bad``, 1 on the good side of ``good``, else 0."""
    if bad > good:
        value, bad, good = -value, -bad, -good
    return -1 if value < bad else int(value > good)


def votes(text: bytes) -> list[int]:
    """Each heuristic's vote: symbols, letters, plain words, capitals, word length, repetition, variety, line ends, length."""
    words = text.split()
    n, size = len(words), max(1, len(text))
    if not n:
        return [0] * 8 + [-1]
    upper, lower = size - len(text.translate(None, _UPPER)), size - len(text.translate(None, _LOWER))
    mean = sum(map(len, words)) / n
    lines = [x for x in (x.strip() for x in text.split(b"\n")) if x]
    return [
        _vote((size - len(text.translate(None, _SYMBOLS))) / size, 0.05, 0.01),
        _vote(len(text.translate(None, _OTHER)) / sum(map(len, words)), 0.8, 0.93),
        _vote(sum(not w.rstrip(b".,;:!?\"')")[-1:].translate(None, _LETTERS) and not w.endswith(b"!!") for w in words) / n, 0.7, 0.93),
        _vote(upper / max(1, upper + lower), 0.4, 0.1),
        _vote(abs(mean - 6.5), 5.0, 2.5),
        _vote(repeated_words(words) / n, 0.3, 0.05),
        _vote(len(set(words)) / n, 0.15, 0.3),
        _vote(sum(x.endswith(_ENDS) for x in lines) / len(lines), 0.3, 0.7),
        _vote(n, 10, 50),
    ]



def agree(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """P(good | votes) for each row of votes, by expectation maximisation.

    Given the true class, heuristics are taken to vote independently. At the start
    a text is bad if any heuristic says so, as there are many ways to be bad.
    """
    counts = counts / counts.sum()
    good = np.where((patterns < 0).any(axis=1), 0.1, 0.9)
    for _ in range(ROUNDS):
        both = np.stack([1 - good, good]) * counts
        prior = (both.sum(axis=1) + 0.001) / (both.sum() + 0.002)
        log = np.log(prior)[:, None] + np.zeros((2, len(counts)))
        for k in range(patterns.shape[1]):
            for vote in (-1, 0, 1):
                own = patterns[:, k] == vote
                rate = (both[:, own].sum(axis=1) + 0.001) / (both.sum(axis=1) + 0.003)
                log[:, own] += np.log(rate)[:, None]
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return good


def features(text: bytes) -> np.ndarray:
    """The hashed trigram at each byte of the text; a short text is padded."""
    x = np.frombuffer(b"  " + text, np.uint8).astype(np.uint32)
    return ((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)


def train(rows: list[tuple[bytes, float]]) -> np.ndarray:
    """Weights of the scorer, the last for the intercept, by logistic regression on (text, P(good)) rows."""
    size = 1 << HASH_BITS
    row, column, value = [], [], []
    for n, (text, _) in enumerate(rows):
        at, count = np.unique(features(text), return_counts=True)
        row.append(np.full(len(at), n))
        column.append(at)
        value.append(np.sqrt(count / count.sum()) if len(at) else count.astype(float))
    weights, slope = np.zeros(size + 1), np.full(size + 1, 1e-6)
    if not rows:
        return weights
    row, column, value = np.concatenate(row), np.concatenate(column), np.concatenate(value)
    target = np.array([p for _, p in rows])
    for _ in range(STEPS):
        margin = np.bincount(row, value * weights[column], len(rows)) + weights[-1]
        error = 1 / (1 + np.exp(-margin)) - target
        gradient = np.append(np.bincount(column, value * error[row], size), error.sum()) / len(rows) + 1e-6 * weights
        slope += gradient**2
        weights -= 0.3 * gradient / np.sqrt(slope)
    return weights


def score(text: bytes, weights: np.ndarray) -> float:
    counts = np.bincount(features(text), minlength=0)
    at = np.flatnonzero(counts)
    margin = weights[-1] + (np.sqrt(counts[at] / max(1, counts.sum())) @ weights[at] if len(at) else 0.0)
    return float(1 / (1 + np.exp(-margin)))


def with_quality_score(docs: DataFrame, name: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the quality of ``text`` as a double column ``name``, between 0 and 1.

    The heuristics' agreement is counted over all documents; the table of vote
    combinations has 3^9 rows at most. The scorer is trained on at most
    ``TRAINING_DOCUMENTS`` documents, those with the smallest hashed ids. Null and
    empty texts get the score of a text without trigrams.
    """
    spark = docs.sparkSession
    voted = stored(docs.select(F.col(doc_id).alias("id"), document_function("v array<int>", lambda: lambda x: (votes(x),))(utf8(text))["v"].alias("votes")), "votes")
    seen = voted.groupBy("votes").count().collect()
    if not seen:
        return docs.withColumn(name, F.lit(None).cast("double"))
    good = agree(np.array([r["votes"] for r in seen]), np.array([r["count"] for r in seen], float))
    posterior = spark.createDataFrame([(r["votes"], float(p)) for r, p in zip(seen, good)], "votes array<int>, good double")
    chosen = voted.orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS).join(F.broadcast(posterior), "votes").select("id", "good").dropDuplicates(["id"])
    rows = docs.select(F.col(doc_id).alias("id"), utf8(text).alias("text")).join(F.broadcast(chosen), "id").select("text", "good")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = [x for b in batches for x in zip(b["text"].to_pylist(), b["good"].to_pylist())]
        yield pa.RecordBatch.from_arrays([pa.array([train(sample).tobytes()])], names=["weights"])

    weights = rows.repartition(1).mapInArrow(fit, "weights binary").collect()
    sent = spark.sparkContext.broadcast(bytes(weights[0]["weights"]) if weights else np.zeros((1 << HASH_BITS) + 1).tobytes())

    def make():
        own = np.frombuffer(sent.value)
        return lambda x: (score(x, own),)

    return docs.withColumn(name, document_function("v double", make)(utf8(text))["v"])


def of_good_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that are likelier good than bad."""
    mark = free_name(docs, "quality")
    return with_quality_score(docs, mark, doc_id, text).where(F.col(mark) >= 0.5).select(*docs.columns)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned quality of every document of the ``documents`` table, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_quality_score(docs, "score").select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))
