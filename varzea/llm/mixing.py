"""Mixing sources to target weights, in Spark operations.

Each source gets a budget of words. It is met first by complete epochs of the
source and then by a weighted random selection without replacement after
Efraimidis and Spirakis: a document draws the key u^(1/quality) and the largest
keys are taken until the words run out. Where a source's keys are cut is found
by summing words over ever finer intervals of the key, so no task ever sorts a
source; applying the cut is a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varzea.llm.corpus import WORD, read_table, stored

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
#: Bits of a draw, and of it the bits that each refinement of the cut looks at.
DRAW_BITS, STEP_BITS = 40, 10


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(length: str, size: str) -> Column:
    """Quality by mean word length: texts that read like prose are drawn with four times the weight."""
    mean = F.coalesce(F.col(length), F.lit(0)) / F.greatest(F.col(size), F.lit(1))
    return F.when(mean.between(3, 14), 1.0).otherwise(0.25)


def unnamed_text(doc_id: str, text: str) -> Column:
    """The text of a row without an id, which takes the id's place in the draw; else null."""
    return F.when(F.col(doc_id).isNull(), F.xxhash64(text))


def draw(doc_id: str, unnamed: str, weight: Column, seed: int) -> Column:
    """The document's place in its source's random order: 2^40 (1 - u^(1/weight)), smallest first."""
    # The hash passes over nulls, so either the id or the text counts.
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, unnamed), 11) + 0.5) / float(1 << 53)
    return F.floor((1 - F.pow(u, 1 / weight)) * float(1 << DRAW_BITS)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from (source, size).

    Sources in code point order, null last, weigh 3, 1, 2 and so on and share 1.5
    times all words by weight. A target stops at twice its source's words; what
    is over goes to the other sources by weight until none is above. Sorted by
    words per weight, the sources that stop come first, so the common share of the
    others follows from running sums over the table of sources.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), (order % len(WEIGHTS) + 1).cast("int"))
    limit = F.col("source_size") * float(MAX_EPOCHS)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # What a unit of weight gets if exactly the sources before this one stop at their limit. Any other set of
    # stopped sources gives less than the right one, so the largest is the common share.
    unit = (F.col("words") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    ranked = total.withColumns({"weight": weight, "limit": limit}).withColumn(
        "words", F.sum("source_size").over(everything) * TOTAL_SHARE).withColumn("unit", unit)
    return ranked.withColumn("common", F.max("unit").over(everything)).select(
        "source", "source_size", F.least("limit", F.col("common") * F.col("weight")).alias("target"))


def mix_plan(sized: DataFrame) -> DataFrame:
    """How often the documents of each source are taken, from rows (source, size, draw).

    Every document is taken ``epochs`` times and once more if its draw is below
    ``cut`` or equals ``last``. The last document is the one whose size best
    closes the gap that whole documents up to the cut leave.
    """
    plan = stored(source_targets(sized).withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    ).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
     .withColumns({"cut": F.lit(0).cast("long"), "reached": F.lit(0).cast("long")}), "mix-plan")
    for shift in range(DRAW_BITS - STEP_BITS, -1, -STEP_BITS):
        # ``cut`` begins the interval in which the budget runs out; look for the part of it where it does.
        width = 1 << (shift + STEP_BITS)
        inside = _join(sized, plan).where(f"draw >= cut and draw < cut + {width}L")
        parts = inside.groupBy("source", F.expr(f"draw - pmod(draw, {1 << shift}L)").alias("begin")).agg(F.sum("size").alias("words"))
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy("begin"))
        over = _join(parts.withColumn("so_far", so_far), plan).where("reached + so_far > budget").groupBy("source").agg(
            F.min(F.struct("begin", (F.col("reached") + F.col("so_far") - F.col("words")).alias("reached"))).alias("next"))
        plan = stored(_join(plan.drop("cut", "reached"), over, "left").select(
            *[c for c in plan.columns if c not in ("cut", "reached")],
            F.coalesce("next.begin", F.lit(0)).cast("long").alias("cut"),
            F.coalesce("next.reached", F.lit(0)).cast("long").alias("reached")), "mix-plan")
    gap = F.abs(F.col("size") - (F.col("budget") - F.col("reached")))
    last = _join(sized, plan).where("draw >= cut").where(gap < F.col("budget") - F.col("reached")).groupBy("source").agg(
        F.min(F.struct(gap.alias("gap"), "draw"))["draw"].alias("last"))
    return stored(_join(plan, last, "left").select("source", "source_size", "target", "epochs", "cut", "last"), "mix-plan")


def _join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """A join on the source; null is a source too."""
    named = right.withColumnRenamed("source", "of_source")
    return left.join(named, left["source"].eqNullSafe(named["of_source"]), how).drop("of_source")


#: How often a row joined with its source's plan is taken.
TIMES = "epochs + if(draw < cut or draw <=> last, 1, 0)"


def _sized(docs: DataFrame, doc_id: str, text: str, source: str, seed: int) -> DataFrame:
    words = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), F.length(text).alias("length"),
                        word_count(text).alias("size"), unnamed_text(doc_id, text).alias("unnamed"))
    return words.withColumn("draw", draw("doc_id", "unnamed", prose_weight("length", "size"), seed)).drop("length", "unnamed")


def mix_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """Per document its size in words, its source's size and target, and the words the mix takes of it.

    Null and empty texts have no words, null is a source of its own, repeated rows
    are taken alike; rows without an id are told apart by their text. Reruns give the same mix. An empty table gives an empty result.
    """
    sized = stored(_sized(docs, doc_id, text, source, seed), "mix-sizes")
    return _join(sized, mix_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.expr(TIMES)).cast("long").alias("taken"))


def mixed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    sized = stored(_sized(docs, doc_id, text, source, seed).drop("doc_id"), "mix-sizes")
    plan = mix_plan(sized).select("source", "epochs", "cut", "last")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source).cast("string").alias("source"),
                       F.length(text).alias("length"), word_count(text).alias("size"), F.col(doc_id).alias("doc_id"),
                       unnamed_text(doc_id, text).alias("unnamed"))
    drawn = rows.select("row", "source", draw("doc_id", "unnamed", prose_weight("length", "size"), seed).alias("draw"))
    times = _join(drawn, plan).select("row", F.explode(F.expr(f"array_repeat(0, {TIMES})")))
    return times.select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of each document of the ``documents`` table."""
    return mix_report(read_table(spark, data_dir, "documents"))
