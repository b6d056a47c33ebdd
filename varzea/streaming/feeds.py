"""Structured Streaming jobs over landed feed files.

Landing folders receive JSON Lines files under new names and never rewrite
them. Every job keeps its progress in a checkpoint and runs with
``trigger(availableNow=True)``: it processes what has landed since the last
committed batch and stops, so a scheduled run resumes exactly where committed
progress ends and a run with no new files adds nothing.

The latest row of every match key lives in Spark's own state store, so a
micro-batch compares new rows with the state of their keys only. What changed is
appended to plain Parquet tables (:func:`append_changes`), whose readers take the
newest row per key. A replayed batch appends the same rows again, which changes
nothing for readers.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from varzea.operators import gold, layers, standings
from varzea.operators.layers import pick_per_key
from varzea.operators.merge import by_keys
from varzea.registry import CALENDAR_FIELDS, RESULT_FIELDS, statistics_fields
from varzea.sources.store import current_table, finished_folders, has_files, replace_table, write_once

FEED_FIELDS = {
    "results": RESULT_FIELDS,
    "calendar": CALENDAR_FIELDS,
    "statistics": tuple(statistics_fields()),
}


def landed_schema(feed: str, extra_fields=()) -> StructType:
    """Schema of landed records of ``feed``: text fields plus landing metadata."""
    fields = [StructField(f, StringType(), True) for f in list(FEED_FIELDS[feed]) + list(extra_fields)]
    fields += [StructField("batch_file", StringType(), True), StructField("landed_at", TimestampNTZType(), True)]
    return StructType(fields)


def _read_landing(spark: SparkSession, landing_dir: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.json(landing_dir)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------- file ingestion

def ingest_landed_files(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                        fields=RESULT_FIELDS, max_files: int | None = None) -> None:
    """Append every record of newly landed files to the bronze landing table with
    its source file and ingestion time. The file sink commits each batch to its
    own log, so a replayed batch is never appended twice."""
    schema = StructType([StructField(f, StringType(), True) for f in fields])
    stream = _read_landing(spark, landing_dir, schema, max_files).select(
        *fields,
        F.col("_metadata.file_path").alias("_source_file"),
        F.current_timestamp().alias("_ingestion_timestamp"),
    )
    _run(stream.writeStream.format("parquet").option("path", table_dir), checkpoint)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The bronze landing table as committed by the file sink."""
    return spark.read.parquet(table_dir)


# --------------------------------------------------------------- tables of changes

def append_changes(df: DataFrame, path: str, batch_id: int) -> None:
    """Append the rows that micro-batch ``batch_id`` changed to the table at ``path``."""
    df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def newest_rows(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    """The row that the last micro-batch left for each ``key``; empty before the first one."""
    full = StructType([*schema.fields, StructField("_batch", LongType(), True)])
    if not has_files(spark, path):
        return spark.createDataFrame([], schema)
    return pick_per_key(spark.read.schema(full).parquet(path), key, "_batch").drop("_batch")


# --------------------------------------------------------------- silver tables

def _typed(feed: str, landed: DataFrame) -> DataFrame:
    """Silver rows of landed rows of ``feed``."""
    if feed == "results":
        return layers.silver_finished_matches(layers.bronze_results(landed))
    if feed == "calendar":
        return layers.silver_calendar(layers.bronze_calendar(landed))
    return layers.type_statistics(layers.silver_statistics(layers.bronze_statistics(landed)))


def stream_silver(spark: SparkSession, feed: str, landing_dir: str, root: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """Carry newly landed rows of ``feed`` through bronze to silver; returns the
    current silver table. Later-landed rows replace earlier ones by match key.

    The stream's state holds the latest landed row per key; a micro-batch hands on the keys it
    changed. A key whose latest row silver leaves out is stored as gone.
    """
    bronze, silver = f"{root.rstrip('/')}/{feed}/bronze", f"{root.rstrip('/')}/{feed}/silver"
    schema = landed_schema(feed)
    empty = _typed(feed, spark.createDataFrame([], schema)).withColumn("_gone", F.lit(False))

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        append_changes(changed, bronze, batch_id)
        landed = changed.sparkSession.read.schema(StructType([*schema.fields, StructField("_batch", LongType(), True)])).parquet(
            bronze).where(F.col("_batch") == batch_id).drop("_batch").distinct()
        typed = _typed(feed, landed).withColumn("_gone", F.lit(False))
        gone = by_keys(landed.select(F.col("id").alias("match_id")), typed, ["match_id"], "left_anti").withColumn("_gone", F.lit(True))
        append_changes(typed.unionByName(gone, allowMissingColumns=True), silver, batch_id)

    latest = pick_per_key(_read_landing(spark, landing_dir, schema, max_files), "id", "landed_at")
    _run(latest.writeStream.outputMode("update").foreachBatch(each_batch), checkpoint)
    return newest_rows(spark, silver, empty.schema, "match_id").where("not _gone").drop("_gone")


# --------------------------------------------------------------- gold upkeep

FEED_ORDER = ("results", "statistics", "calendar")
VERSIONS = ", ".join(f"{when}_{feed} string" for when in ("before", "after") for feed in FEED_ORDER)


def _row_fields(feed: str) -> list[str]:
    """Fields of a landed row in the order in which rows of one key compare."""
    return ["landed_at", *(f for f in landed_schema(feed).fieldNames() if f != "landed_at")]


def _order_of(row: str) -> list[tuple[bool, str]]:
    """A landed row, kept as a JSON array, as Spark orders structs: value by value, nulls first."""
    return [(value is not None, value or "") for value in json.loads(row)]


def _latest_sightings(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep each feed's latest row of one match; give them as they were and as they are now, if any has changed."""
    before = tuple(state.get) if state.exists else (None,) * len(FEED_ORDER)
    after = list(before)
    for rows in chunks:
        for feed, row in zip(rows["feed"], rows["row"]):
            at = FEED_ORDER.index(feed)
            if after[at] is None or _order_of(row) > _order_of(after[at]):
                after[at] = row
    if tuple(after) != before:
        state.update(tuple(after))
        yield pd.DataFrame([[*key, *before, *after]], columns=["id", *(v.split()[0] for v in VERSIONS.split(", "))])


def _landed_rows(changed: DataFrame, when: str, feed: str) -> DataFrame:
    """The rows of ``feed`` held in ``changed`` before or after the change, as they landed."""
    schema = landed_schema(feed)
    values = changed.select(F.from_json(f"{when}_{feed}", "array<string>").alias("v")).where("v is not null")
    return values.select(*[F.col("v")[i].cast(schema[n].dataType).alias(n) for i, n in enumerate(_row_fields(feed))])


def _matches(changed: DataFrame, when: str) -> DataFrame:
    """Match-table rows of the changed matches before or after the change."""
    typed = {feed: _typed(feed, _landed_rows(changed, when, feed)) for feed in FEED_ORDER}
    return gold.matches_complete(typed["results"], typed["statistics"], typed["calendar"])


class MatchStore:
    """The stored match table and team standings, kept current from the three feeds.

    A micro-batch gets each changed match as it was and as it is. The match table takes the
    new row; the standings subtract what the old row had added and add the new one's
    share. Neither the match table nor earlier landed rows are read for that.
    """

    def __init__(self, root: str):
        self.matches = f"{root.rstrip('/')}/gold/matches"
        self.standings = f"{root.rstrip('/')}/gold/standings"

    def matches_view(self, spark: SparkSession) -> DataFrame:
        """Current match table."""
        schema = _matches(spark.createDataFrame([], f"id string, {VERSIONS}"), "after").schema
        return newest_rows(spark, self.matches, schema, "match_id")

    def standings_view(self, spark: SparkSession) -> DataFrame:
        """Current team standings, with the columns of ``team_performance``."""
        stored = current_table(spark, self.standings)
        if stored is None:
            return standings.from_sums(standings.match_shares(self.matches_view(spark), 1))
        return stored.drop(*standings.SUMS, "_batch")

    def apply(self, changed: DataFrame, batch_id: int) -> None:
        """Bring both tables up to date with one micro-batch of changed matches."""
        changed = changed.persist()
        after = _matches(changed, "after")
        append_changes(after, self.matches, batch_id)
        stored = current_table(changed.sparkSession, self.standings)
        if stored is None or stored.where(F.col("_batch") >= batch_id).isEmpty():  # else replayed: it has been added
            shares = standings.match_shares(after, 1).unionByName(standings.match_shares(_matches(changed, "before"), -1))
            if stored is not None:
                shares = shares.unionByName(stored.select(*shares.columns))
            replace_table(standings.with_standings(shares).withColumn("_batch", F.lit(batch_id).cast("long")), self.standings)
        changed.unpersist()


def stream_gold(spark: SparkSession, landing_dirs: dict[str, str], root: str, checkpoint_root: str,
                max_files: int | None = None) -> MatchStore:
    """Read the feeds in ``landing_dirs`` (results, statistics, calendar) as one stream and
    update the match table and the standings after every micro-batch.

    The folders named must stay the same from run to run, as the checkpoint belongs to them.
    """
    store = MatchStore(root)
    landed = None
    for feed in FEED_ORDER:
        if feed not in landing_dirs:
            continue
        values = F.to_json(F.array(*[F.col(n).cast("string") for n in _row_fields(feed)]))
        rows = _read_landing(spark, landing_dirs[feed], landed_schema(feed), max_files).select(
            "id", F.lit(feed).alias("feed"), values.alias("row"))
        landed = rows if landed is None else landed.unionByName(rows)
    changed = landed.groupBy("id").applyInPandasWithState(
        _latest_sightings, f"id string, {VERSIONS}", ", ".join(f"{feed} string" for feed in FEED_ORDER), "update", "NoTimeout")
    _run(changed.writeStream.outputMode("update").foreachBatch(store.apply), f"{checkpoint_root.rstrip('/')}/matches")
    return store


# --------------------------------------------------------------- insert-only stream

def stream_append_new_keys(spark: SparkSession, feed: str, landing_dir: str, table_dir: str, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    """Insert-only merge of newly landed files into a stored table: each
    micro-batch adds its first row of every id not stored yet.

    A replayed batch finds its committed output and adds nothing.
    """
    schema = landed_schema(feed)
    base = table_dir.rstrip("/")

    def table() -> DataFrame:
        folders = finished_folders(spark, base, "batch=")
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        first = pick_per_key(batch.select(*schema.fieldNames()), "id", "landed_at", latest=False)
        new = by_keys(first, table(), ["id"], "left_anti")
        write_once(new, base, f"batch={batch_id:012d}")

    stream = _read_landing(spark, landing_dir, schema, max_files)
    _run(stream.writeStream.foreachBatch(each_batch), checkpoint)
    return table()


# --------------------------------------------------------------- evolving schema

def ingest_evolving_schema(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str) -> DataFrame | None:
    """Ingest landed JSON Lines files whose flat records may gain new keys.

    The columns of a micro-batch are the keys of its own records, so a key is
    kept whenever its file lands and no file is read twice. The table is read
    back over the union of all columns: rows landed before a key existed are
    null there. None before the first record has landed.
    """
    base = table_dir.rstrip("/")

    def each_batch(lines: DataFrame, batch_id: int) -> None:
        keys = lines.select(F.explode(F.json_object_keys("value"))).distinct().collect()
        if keys:
            schema = StructType([StructField(k, StringType(), True) for k in sorted(r[0] for r in keys)])
            record = F.from_json("value", schema).alias("_record")
            write_once(lines.select(record, "_source_file").select("_record.*", "_source_file"), base, f"batch={batch_id:012d}")

    lines = spark.readStream.option("recursiveFileLookup", True).text(landing_dir)
    stream = lines.select("value", F.col("_metadata.file_path").alias("_source_file"))
    _run(stream.writeStream.foreachBatch(each_batch), checkpoint)
    folders = finished_folders(spark, base, "batch=")
    return spark.read.option("mergeSchema", True).parquet(*folders) if folders else None
