"""Jobs that keep the history of landed results and publish checked batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varzea.operators import history
from varzea.operators.merge import by_keys
from varzea.registry import RESULT_FIELDS
from varzea.session import table_folder, work_root
from varzea.sources import tables
from varzea.sources.store import latest_version, new_version_name, replace_table, write_table


def match_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each result record with its time span, written."""
    versions = history.record_versions(tables.results_feed(spark, data_dir))
    return replace_table(versions, table_folder(spark, data_dir, "history/results"))


def publish_batches(landed: DataFrame, folder: str) -> DataFrame:
    """Merge the batch files of ``landed`` that ``folder`` has not seen into its results table.

    ``folder`` holds ``results``, ``quarantine`` (the rows of failed batches) and
    ``batches`` (one row per batch file seen, which is returned). All three are written
    under one version name, ``batches`` last: a version counts once its batches are
    written, so a run that breaks off publishes nothing and the next one repeats it.
    """
    spark = landed.sparkSession
    work_root(spark)
    current = latest_version(spark, f"{folder}/batches")
    if current is None:
        known, stored, set_aside = None, landed.select(*RESULT_FIELDS).limit(0), None
    else:
        version = current.rsplit("/", 1)[1]
        known, stored, set_aside = (spark.read.parquet(f"{folder}/{t}/{version}") for t in ("batches", "results", "quarantine"))
        landed = by_keys(landed, known, ["batch_file"], "left_anti")
    records, batches = history.check_batches(landed)
    records, batches = records.checkpoint(), batches.checkpoint()
    if known is not None and batches.isEmpty():
        return known

    merged, changes = history.merge_batches(stored, records, batches)
    failed = by_keys(records, batches.where(~F.col("published")), ["batch_file"], "left_semi")
    counted = batches.join(changes.withColumnRenamed("batch_file", "_batch"),
                           F.col("batch_file").eqNullSafe(F.col("_batch")), "left")
    # One row per batch file, so the running sum over all of them fits one task.
    so_far = Window.orderBy("first_landed", "batch_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    report = counted.select(
        "batch_file", "rows_read", "published", F.coalesce("new_ids", F.lit(0)).alias("new_ids"),
        F.coalesce("changed_ids", F.lit(0)).alias("changed_ids"),
        (F.lit(stored.count()) + F.sum(F.coalesce("new_ids", F.lit(0))).over(so_far)).alias("table_rows"),
    )
    version = new_version_name(spark, f"{folder}/batches")
    write_table(merged, f"{folder}/results/{version}")
    write_table(failed if set_aside is None else set_aside.unionByName(failed), f"{folder}/quarantine/{version}")
    return write_table(report if known is None else known.unionByName(report), f"{folder}/batches/{version}")


def publish_checked_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed results files that pass the key check; one row per file seen so far."""
    return publish_batches(tables.results_feed(spark, data_dir), table_folder(spark, data_dir, "checked"))
