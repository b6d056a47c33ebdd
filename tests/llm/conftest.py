"""Documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("river stone walks under green light of many small towns and the old mill turns".split()) +
                    rng.choice(["", "s", "ed", "er"]) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Prose, copies, near copies, shared passages, blanks, a null and a long text."""
    rng = random.Random(7)
    passage = sentence(rng, 60)
    base = [sentence(rng, rng.randrange(5, 200)) for _ in range(40)]
    near = sentence(rng, 400)
    return [
        *base, base[3], base[3], near, near.replace("river", "lake", 1), f"{base[5]} {passage} {base[6]}", f"{base[8]} {passage}",
        None, "", " \n\t ", "one", "one two", "é" * 120, "é" * 120, "ab" * 300, "Ünïcödé wörds ännd 日本語 text " * 12,
        " ".join(sentence(rng, 50) for _ in range(400)), "\x00null \x00byte",
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(n, t, "en", None if n % 11 == 0 else f"src{n % 4}", len(t or "")) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def odd_docs(spark, docs):
    """The same with a repeated row, a row without an id, and a column named like what operators add."""
    from pyspark.sql import functions as F

    extra = spark.createDataFrame([(4, docs.where("doc_id = 4").first().text, "en", "src0", 1), (None, "no id here", None, None, None)], SCHEMA)
    return docs.union(extra).withColumns({c: F.lit("x") for c in ("print", "match", "toxicity", "shard_", "draw", "row_in_group", "quality", "size")})


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
