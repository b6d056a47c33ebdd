"""Assignment of documents to shards by jump consistent hashing, in Spark expressions.

A key's hash seeds a row of pseudo-random jumps over ever larger shard numbers;
its shard is the last number before the jump that leaves the range. Adding a shard
moves a key only if its next jump lands exactly there, so n + 1 shards take about
one row in n + 1 from the n before, all of them into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varzea.llm.corpus import free_name, read_table, utf8

SHARDS = 40
#: Parts of a shard that are numbered side by side.
SLOT_PARTS = 256
#: Jumps unrolled for every key. A key makes about ln(shards) jumps; one with more takes the long way.
JUMPS = 32


def jump(key: str, shards: int) -> Column:
    """A struct of the key's shard among ``shards`` and of its ``next`` jump, beyond them.

    Among ``shards + 1`` shards the key belongs to the new one if ``next`` equals
    ``shards``, and else stays. Null keys count as one key.
    """
    if shards < 1:
        raise ValueError("there must be a shard at least")

    def walk(steps: int, start: str, s: str) -> str:
        leap = f"(({s}.next + 1) * {1 << 31}L) div (shiftrightunsigned(xxhash64({s}.state), 33) + 1)"
        return (
            f"aggregate(sequence(1, {steps}), {start}, ({s}, i) -> if({s}.next < {shards}, "
            f"named_struct('shard', {s}.next, 'next', {leap}, 'state', xxhash64({s}.state)), {s}))"
        )

    first = walk(JUMPS, f"named_struct('shard', -1L, 'next', 0L, 'state', xxhash64(`{key}`))", "s")
    # A jump always leads to a higher number, so as many steps as shards are enough for any key.
    return F.expr(f"transform(array({first}), t -> if(t.next < {shards}, {walk(shards, 't', 'u')}, t))[0]")


def with_shard(docs: DataFrame, key: str = "doc_id", shards: int = SHARDS, name: str = "shard") -> DataFrame:
    """``docs`` with the row's shard (0 to ``shards - 1``) as int column ``name``, without a shuffle.

    A column of that name in ``docs`` stays, with an underscore in front (more if that is taken).
    """
    kept = free_name(docs, name)
    key = kept if key.lower() == name.lower() else key
    return docs.withColumnRenamed(name, kept).withColumn(name, jump(key, shards)["shard"].cast("int"))


def shard_layout(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """Where every document goes: shard, place in the shard and shard after growth by one.

    ``size`` is the text's UTF-8 length plus 16, ``text_crc32`` its checksum; a
    null text counts as empty. ``slot`` numbers a shard's rows from 0 without
    gaps: rows are dealt to parts by a hash of their id, each part is numbered by
    id, and the parts' row counts give where each begins, so no task holds a whole
    shard. Repeated rows get a slot each.
    """
    ids = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    placed = ids.withColumn("place", jump("doc_id", shards)).select(
        "doc_id", "text", F.col("place.shard").cast("int").alias("shard"),
        F.when(F.col("place.next") == shards, F.lit(shards)).otherwise(F.col("place.shard")).cast("int").alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(SLOT_PARTS)).cast("int").alias("part"),
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = placed.groupBy("shard", "part").count().select(
        F.col("shard").alias("in_shard"), F.col("part").alias("in_part"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"),
    )
    sized = placed.select(
        "doc_id", (F.length(utf8("text")) + 16).cast("long").alias("size"), F.crc32(utf8("text")).alias("text_crc32"),
        "shard", "grown_shard", "part",
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    numbered = sized.withColumn("at", F.row_number().over(within) - 1)
    # At most ``shards * SLOT_PARTS`` rows.
    return numbered.join(
        F.broadcast(begins), (F.col("shard") == F.col("in_shard")) & (F.col("part") == F.col("in_part"))
    ).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
             (F.col("begin") + F.col("at")).cast("long").alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard layout of the ``documents`` table."""
    return shard_layout(read_table(spark, data_dir, "documents"))
