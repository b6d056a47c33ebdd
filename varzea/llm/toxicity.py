"""Toxic documents, seen through disguised spelling.

Insults hide behind digits and symbols (``1d10t``), stretched letters
(``looooser``) or gaps (``s t u p i d``). Such a spelling is read as a noisy copy of
a plain word: each character opens a few ways to have been written, and the Viterbi
path through this lattice under a character trigram model is the restored word. Among
spaced characters a word can end after each, so the path also finds the words.

A word scores by the marks it carries, itself or one of its beginnings. Marks are
learned from labelled documents: those that occur in toxic ones far more often than
chance lets a harmless word do. The text scores as its worst word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm.corpus import document_function, free_name, is_held_out, read_table, stored, utf8
from varzea.session import local_session

THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 3, 1
#: Lengths of word beginnings that can be marks.
BEGINNINGS = (4, 5, 6)
#: Scores or counts that a task remembers.
MEMORY = 400_000
#: Marks in at least so many documents aren't tested against chance.
CHANCE_BELOW = 60
#: Size of the filter of labelled ids. When it fills up, more texts are shuffled; the model stays the same.
FILTER_BITS = 1 << 24
#: Harmless documents of a mark that always count, however often it is repeated in toxic ones.
HARMLESS_IN_FULL = 5

#: Characters that stand for letters.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou", "#": "aeiou", "%": "aeiou",
}
#: Costs in nats of a stand-in letter, of a stretched letter, of a separator put in between and of a stray stand-in.
STAND_IN, STRETCHED, BETWEEN, STRAY = 1.0, 0.5, 1.0, 8.0

_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "@$") + "«»“”„’‘…–—¿¡"
_LETTERS = re.compile(r"[^\W\d_]+")
_SPACED = re.compile(r"(?<!\S)\S(?:\s{1,3}\S){2,}(?!\S)")
_STRETCHED = re.compile(r"(.)\1\1")


class CharacterModel:
    """Trigram log-probabilities of letters within words."""

    def __init__(self, counts: dict[str, int]):
        self.triples, self.pairs = counts, Counter()
        for triple, n in counts.items():
            self.pairs[triple[:2]] += n
        self.letters = len({t[2] for t in counts}) + 1

    def cost(self, before: str, letter: str) -> float:
        return -math.log((self.triples.get(before + letter, 0) + 0.05) / (self.pairs.get(before, 0) + 0.05 * self.letters))

    def restore(self, written: str, several: bool = False) -> str:
        """The likeliest plain word behind a spelling, or ``several`` words with spaces between."""
        paths = {"  ": (0.0, "")}
        for c in written:
            if several:
                paths["  "] = min((cost + self.cost(before, " "), f"{word} ") if before != "  " else (cost, word) for before, (cost, word) in paths.items())
            new: dict[str, tuple[float, str]] = {}
            for before, (cost, word) in paths.items():
                if c.isalpha():
                    ways = [(c, 0.0)] + ([("", STRETCHED)] if word.endswith(c) else [])
                else:
                    ways = [(x, STAND_IN) for x in LOOKALIKES.get(c, "")] + [("", STRAY if c in LOOKALIKES else BETWEEN)]
                for letter, extra in ways:
                    state = before[1] + letter if letter else before
                    total = cost + extra + (self.cost(before, letter) if letter else 0.0)
                    if state not in new or total < new[state][0]:
                        new[state] = (total, word + letter)
            paths = new
        return min((cost + self.cost(before, " "), word) for before, (cost, word) in paths.items())[1]


class Scorer:
    """Scores texts by the marks of their words."""

    def __init__(self, marks: dict[str, float], triples: dict[str, int], background: float):
        self.marks, self.model, self.background = marks, CharacterModel(triples), background
        self.known: dict[str, float] = {}

    def plain(self, word: str) -> float:
        return max((self.marks.get(m, 0.0) for m in marks_of(word)), default=0.0)

    def chunk(self, chunk: str) -> float:
        """The score of a run of characters without white space, in lower case."""
        if (score := self.known.get(chunk)) is None:
            if len(self.known) >= MEMORY:
                self.known.clear()
            parts = _LETTERS.findall(chunk)
            score = max(map(self.plain, parts), default=0.0)
            core = chunk.lstrip(_EDGES).rstrip(_EDGES + "$@")
            if parts and (len(parts) > 1 or not core.isalpha() or _STRETCHED.search(core)):
                score = max(score, self.plain(self.model.restore(core)))
            self.known[chunk] = score
        return score

    def spaced(self, run: str) -> float:
        """The score of characters that stood apart: as one word, and as the words they most likely spell."""
        score = self.chunk(run)
        if _LETTERS.search(run):
            score = max(score, *map(self.plain, self.model.restore(run, several=True).split(" ")))
        return score

    def text(self, text: str) -> float:
        text = text.lower()
        score = max(map(self.chunk, set(text.split())), default=0.0)
        for spaced in _SPACED.finditer(text):
            score = max(score, self.spaced("".join(spaced[0].split())))
        return max(score, self.background)


def marks_of(word: str) -> list[str]:
    return [f"{word} ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts (kind, key, n) over (text, toxic) rows, to be summed over all tasks.

    ``toxic`` and ``harmless`` are the documents with a mark, ``word`` how often a word is read.
    """
    counts: Counter[tuple[str, str]] = Counter()
    marks = lru_cache(MEMORY)(marks_of)
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = _LETTERS.findall(text.lower())
            own = set(words)
            counts.update(("toxic" if label else "harmless", m) for m in {m for w in own for m in marks(w)})
            counts.update(("word", w) for w in (words if label else own))
            if len(counts) >= MEMORY:
                yield _counted(counts)
                counts.clear()
    yield _counted(counts)


def _counted(counts: Counter[tuple[str, str]]) -> pa.RecordBatch:
    kind, key = zip(*counts) if counts else ((), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(kind, pa.string()), pa.array(key, pa.string()), pa.array(counts.values(), pa.int64())], names=["kind", "key", "n"])


def not_by_chance(found: dict[tuple[bool, int, int], int], share: float) -> list[tuple[bool, int, int, float]]:
    """(whole word, documents, toxic ones, share of such marks that chance doesn't explain).

    ``found`` counts the marks by the first three, ``share`` is that of toxic documents.
    """
    out = []
    for whole, total, n in found:
        if n:
            alike = {k: c for (w, t, k), c in found.items() if (w, t) == (whole, total)}
            chance = sum(math.comb(total, k) * share**k * (1 - share) ** (total - k) for k in range(n, total + 1))
            out.append((whole, total, n, max(0.0, 1 - sum(alike.values()) * chance / sum(c for k, c in alike.items() if k >= n))))
    return out


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """The model as rows (kind, key, value), learned from every document with a label and a text."""
    known = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("toxic"))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    return fit_rows(likely_in(texts, known, "id").join(known, "id").select("text", "toxic"))


def likely_in(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``known``; no other row is lost.

    A join then shuffles the texts that it needs, not all of them. The keys of ``known`` set
    bits in a filter of ``FILTER_BITS``, which is all that each task gets of them.
    """
    if rows.schema[key].dataType != known.schema[key].dataType:  # equal keys would have different hashes
        return rows
    spot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    word, bit = F.shiftright(spot, 6), spot.bitwiseAND(F.lit(63)).cast("int")
    filled = known.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    found = rows.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(filled), "_word")
    return found.where(F.getbit("_bits", "_bit") == 1).select(*rows.columns)


def fit_rows(rows: DataFrame) -> DataFrame:
    """The model (kind, key, value) of (text, toxic) rows: marks with their precision, letter triples, background score.

    A mark has as much evidence as it has toxic documents, but no
    more than different words that it follows in them, so that near copies of a document
    don't vouch for each other; its harmless documents are scaled down alike, but never
    below ``HARMLESS_IN_FULL``, as little evidence doesn't outweigh them. Among marks seen
    in equally many documents, the share that harmless words would reach by chance is
    taken off the precision.
    """
    context = rows.sparkSession.sparkContext
    rows = stored(rows, "toxicity-texts")
    n_rows, n_toxic = rows.agg(F.count("*"), F.count_if(F.col("toxic") != 0)).first()
    counts = stored(rows.mapInArrow(tally, "kind string, key string, n long").groupBy("kind", "key").agg(
        F.sum("n").alias("n")), "toxicity-counts")

    def documents(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))

    seen = stored(counts.where("kind != 'word'").groupBy("key").agg(
        documents("toxic").alias("toxic"), documents("harmless").alias("harmless")), "toxicity-seen")
    # Only what is not mostly harmless can be a mark, so few words need their neighbours looked at.
    likely = context.broadcast({r["key"] for r in seen.where("toxic >= 3 and toxic >= harmless").select("key").collect()})

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = {(m, before) for text in batch["text"].to_pylist() for words in [_LETTERS.findall(text.lower())]
                     for before, w in zip(["", *words], words) for m in marks_of(w) if m in likely.value}
            key, before = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(key, pa.string()), pa.array(before, pa.string())], names=["key", "before"])

    after = rows.where("toxic != 0").select("text").mapInArrow(neighbours, "key string, before string").distinct().groupBy("key").agg(
        F.count("*").alias("contexts"))
    seen = seen.join(after, "key", "left").withColumn("n", F.least("toxic", "contexts")).selectExpr(
        "key", "endswith(key, ' ') as whole", "if(n >= 3, n, 0) as n",
        f"if(n >= 3, n + greatest(cast(ceil(harmless * n / toxic) as long), least(harmless, {HARMLESS_IN_FULL})), harmless) as total")
    few = seen.where(F.col("total").between(1, CHANCE_BELOW - 1)).groupBy("whole", "total", "n").count()
    trust = rows.sparkSession.createDataFrame(
        not_by_chance({(r["whole"], r["total"], r["n"]): r["count"] for r in few.collect()}, n_toxic / max(1, n_rows)),
        "whole boolean, total long, n long, trust double")
    # A beginning speaks for many words, so it must be clear of harmless ones.
    clear = seen.where("n >= 3 and n >= if(whole, 0.5D, 0.98D) * total")
    marks = stored(clear.join(F.broadcast(trust), ["whole", "total", "n"], "left").selectExpr(
        "'mark' as kind", "key", "coalesce(trust, 1D) * n / (total + 0.2D) as value").where("value > 0.3"), "toxicity-marks")

    known = context.broadcast({r["key"] for r in marks.select("key").collect()})
    words = counts.where("kind = 'word'")
    rare = 1 + (words.agg(F.sum("n")).first()[0] or 0) // 2000

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for word, n in zip(batch["key"].to_pylist(), batch["n"].to_pylist()):
                n += rare * any(m in known.value for m in marks_of(word))  # else few spellings would be restored to them
                padded = f"  {word} "
                for i in range(len(padded) - 2):
                    found[padded[i : i + 3]] += n
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["key", "n"])

    def unmarked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = sum(not any(m in known.value for w in set(_LETTERS.findall(text.lower())) for m in marks_of(w)) for text in batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64())], names=["n"])

    missed = rows.where("toxic != 0").select("text").mapInArrow(unmarked, "n long").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    return marks.union(
        words.select("key", "n").mapInArrow(triples, "key string, n long").groupBy("key").agg(F.sum("n").cast("double").alias("value"))
        .select(F.lit("triple"), "key", "value")
    ).union(missed.select(F.lit("background"), F.lit(""), (F.col("n") + 0.5) / (F.col("n") + n_rows - n_toxic + 10)))


def parts_of(model: DataFrame) -> tuple[dict[str, float], dict[str, float], float]:
    """(marks with their precision, letter triples, background score) of a model."""
    parts: dict[str, dict[str, float]] = {"mark": {}, "triple": {}, "background": {}}
    for kind, key, value in model.collect():
        parts[kind][key] = value
    return parts["mark"], parts["triple"], parts["background"].get("", 0.0)


def learn(rows: list[tuple[str, int]]) -> tuple[dict[str, float], dict[str, float], float]:
    """The parts of the model of a few (text, toxic) rows at hand."""
    return parts_of(fit_rows(local_session().createDataFrame(rows, "text string, toxic int")))


def with_toxicity(docs: DataFrame, model: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``docs`` with the toxicity of ``text`` as a double column ``name``, between 0 and 1.

    Null, empty and wordless texts score as the labelled documents do in which no
    mark was found. The model, sent to all tasks, holds no texts: it grows with the
    words that mark toxic documents and with the letter triples in use.
    """
    sent = docs.sparkSession.sparkContext.broadcast(parts_of(model))

    def make():
        scorer = Scorer(*sent.value)
        return lambda x: (min(1.0, scorer.text(x.decode("utf-8", "replace"))),)

    return docs.withColumn(name, document_function("v double", make)(utf8(text))["v"])


def toxicity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model learned from the labelled documents outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out("doc_id", FOLDS, HELD_OUT_FOLD))
    return stored(fit(read_table(spark, data_dir, "documents"), labels), "toxicity-model")


def without_toxic(docs: DataFrame, model: DataFrame, text: str = "text") -> DataFrame:
    """The documents that score below ``THRESHOLD``."""
    score = free_name(docs, "toxicity")
    return with_toxicity(docs, model, score, text).where(F.col(score) < THRESHOLD).select(*docs.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was kept from the model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_toxicity(docs, toxicity_model(spark, data_dir), "score").select(
        "doc_id", is_held_out("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
