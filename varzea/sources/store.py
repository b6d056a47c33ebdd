"""Tables as Parquet folders that are never changed in place.

A table has one lasting folder and each write is a new version inside it; the
newest version whose write succeeded is the table. A failed write therefore
changes nothing for readers, and a job may read the table that it replaces.
Streams write each micro-batch to a folder of its own by the same rule.

A table that is merged into by key can be kept in buckets: its rows lie in files by
the hash of the key, so a merge reads them in place and shuffles the new rows only.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path`` (never replacing existing data)
    and return the table read back, which also cuts the plan's lineage."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def folder_names(spark: SparkSession, folder: str, prefix: str, finished: bool = False) -> list[str]:
    """Names of the folders ``<prefix>...`` under ``folder``, sorted; only successfully written ones if ``finished``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = [st.getPath() for st in fs.listStatus(root) if st.getPath().getName().startswith(prefix)]
    return sorted(p.getName() for p in found if not finished or fs.exists(path(p, "_SUCCESS")))


def finished_folders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Paths of the folders ``<prefix>...`` under ``folder`` whose write has succeeded."""
    return [f"{folder.rstrip('/')}/{name}" for name in folder_names(spark, folder, prefix, finished=True)]


def next_number(spark: SparkSession, folder: str, prefix: str) -> int:
    """One more than the number that follows ``prefix`` in any folder name under ``folder``."""
    names = folder_names(spark, folder, prefix)
    return 1 + max((int(n.removeprefix(prefix).split("-")[0]) for n in names), default=0)


def new_version_name(spark: SparkSession, folder: str) -> str:
    """A folder name that sorts after every earlier version in ``folder`` (a count, then a random tail)."""
    return f"v={next_number(spark, folder, 'v='):012d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest version under ``folder`` whose write succeeded, or None."""
    versions = finished_folders(spark, folder, "v=")
    return versions[-1] if versions else None


def current_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table kept in ``folder``, or None before its first write."""
    path = latest_version(spark, folder)
    return None if path is None else spark.read.parquet(path)


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Make ``df`` the content of the table kept in ``folder``; returns it read back."""
    return write_table(df, f"{folder.rstrip('/')}/{new_version_name(df.sparkSession, folder)}")


def _bucket_table_name(path: str) -> str:
    return f"buckets_{hashlib.sha256(path.encode()).hexdigest()[:24]}"


def bucket_count(path: str) -> int | None:
    """In how many buckets a version was written, from its folder name; None for a plain one."""
    found = re.search(r"-b(\d+)$", path)
    return int(found[1]) if found else None


def current_buckets(spark: SparkSession, folder: str, key: str) -> DataFrame | None:
    """The table kept in ``folder``, or None before its first write.

    If :func:`replace_buckets` wrote it, Spark knows that its rows lie by the hash of ``key``.
    """
    path = latest_version(spark, folder)
    if path is None or bucket_count(path) is None:
        return current_table(spark, folder)
    name = _bucket_table_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
                  f"INTO {bucket_count(path)} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def replace_buckets(df: DataFrame, folder: str, key: str, buckets: int | None = None) -> DataFrame:
    """Make ``df`` the content of the table kept in ``folder``, stored in buckets of ``key``.

    The number of buckets stays as it is unless ``buckets`` names another; a new table
    takes the session's number of shuffle partitions. Spark's catalog lists the current
    version only; files of earlier versions stay.
    """
    spark = df.sparkSession
    before = latest_version(spark, folder)
    number = buckets or (before and bucket_count(before)) or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{folder.rstrip('/')}/{new_version_name(spark, folder)}-b{number}"
    df.write.bucketBy(number, key).sortBy(key).option("path", path).format("parquet").saveAsTable(_bucket_table_name(path))
    if before:
        spark.sql(f"DROP TABLE IF EXISTS {_bucket_table_name(before)}")
    return spark.table(_bucket_table_name(path))


def write_once(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``<folder>/<name>-<random>`` unless an earlier attempt at ``name`` succeeded.

    A replayed micro-batch thus adds nothing, and what a stopped attempt left
    behind has no success marker, so :func:`finished_folders` passes over it.
    """
    if not finished_folders(df.sparkSession, folder, f"{name}-"):
        write_table(df, f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:8]}", partition_by)


def has_files(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has succeeded."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
