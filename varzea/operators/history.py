"""Histories of landed records: versions over time and checked batches.

Both compare each row of a match with the one before it. A match is seen once per
landing, so a window over one match id holds few rows, whatever the table's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varzea.operators.layers import pick_per_key
from varzea.registry import RESULT_FIELDS

_VERSION_FIELDS = ("campeonato", "temporada", "rodada", "data", "hora", "time_casa", "time_visitante",
                   "origem", "placar_casa", "placar_visitante")


def _record() -> Column:
    return F.struct(*RESULT_FIELDS)


def record_versions(feed: DataFrame) -> DataFrame:
    """Every version of each result record with the time span in which it held.

    A sighting equal to the one before it adds no version; a return to an earlier
    state does. Rows of one id landed at the same time count as one sighting, chosen
    as an upsert would choose it. ``valid_to`` is null for the version that holds now.
    """
    others = [f for f in RESULT_FIELDS if f != "id"]
    sightings = feed.groupBy("id", "landed_at").agg(F.max(F.struct(*others)).alias("_row")).select(
        "id", "landed_at", "_row.*")
    in_time = Window.partitionBy("id").orderBy("landed_at")
    begins = sightings.withColumn("_same", _record().eqNullSafe(F.lag(_record()).over(in_time))).where(~F.col("_same"))
    return begins.select(
        "id", F.row_number().over(in_time).alias("version"), *_VERSION_FIELDS,
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_time).alias("valid_to"),
    )


def check_batches(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct records of each batch file and the outcome of its key check.

    A batch fails if an id is null or has two differing records. Returns the records
    (with ``batch_file``) and one row per batch: batch_file, rows_read, first_landed,
    published.
    """
    records = landed.groupBy("batch_file", *RESULT_FIELDS).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("landed_at").alias("_landed"))
    per_id = records.groupBy("batch_file", "id").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_rows").alias("_rows"), F.min("_landed").alias("_landed"))
    batches = per_id.groupBy("batch_file").agg(
        F.sum("_rows").alias("rows_read"), F.min("_landed").alias("first_landed"),
        (F.count_if(F.col("id").isNull() | (F.col("_versions") > 1)) == 0).alias("published"),
    )
    return records.drop("_rows", "_landed"), batches


def merge_batches(stored: DataFrame, records: DataFrame, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the published batches into ``stored`` in landing order, in one pass.

    Returns the merged table and, per batch that held rows, the ids it inserted and
    those whose record it changed.
    """
    passed = batches.where("published").select(
        F.col("batch_file").alias("_batch"), F.struct("first_landed", "batch_file").alias("_order"))
    incoming = records.join(passed, F.col("batch_file").eqNullSafe(F.col("_batch"))).select("_order", *RESULT_FIELDS)
    before = stored.select(F.lit(None).cast(incoming.schema["_order"].dataType).alias("_order"), *RESULT_FIELDS)
    rows = before.unionByName(incoming)
    in_order = Window.partitionBy("id").orderBy("_order")
    seen = rows.select("_order", _record().alias("_now"), F.lag(_record()).over(in_order).alias("_before"))
    changes = seen.where(F.col("_order").isNotNull()).groupBy(F.col("_order.batch_file").alias("batch_file")).agg(
        F.count_if(F.col("_before").isNull()).alias("new_ids"),
        F.count_if(F.col("_before").isNotNull() & ~F.col("_now").eqNullSafe(F.col("_before"))).alias("changed_ids"),
    )
    return pick_per_key(rows, "id", "_order").select(*RESULT_FIELDS), changes
