"""Preparation of a training corpus from the ``documents`` table, stage by stage.

Every stage takes the documents its predecessor kept; ``run`` writes each result to
a table in the shared work folder, so a stage starts from files and not from the
plans before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varzea.llm.corpus import read_table, stored
from varzea.llm.decontaminate import without_contaminated
from varzea.llm.mixing import mixed
from varzea.llm.sharding import with_shard
from varzea.llm.simhash import keep_one_per_group
from varzea.llm.toxicity import toxicity_model, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    return without_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no passage of the benchmark occurs."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as their source's target takes them; a repeated document is a repeated row."""
    return mixed(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed documents with the shard each belongs to."""
    return with_shard(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
