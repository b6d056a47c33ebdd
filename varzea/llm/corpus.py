"""Shared helpers of the corpus operators: tables, per-document functions, work tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varzea.session import new_run_dir

#: The ASCII characters that separate words; every other character belongs to a word.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def utf8(text: str | Column) -> Column:
    """The text's UTF-8 bytes; a null text has none."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string").cast("binary"), F.lit(b""))


def document_function(schema: str, make: Callable[[], Callable[[object], tuple]]) -> Callable[[Column], Column]:
    """A column function from a text's bytes (or a struct holding them) to a struct of ``schema``.

    ``make`` runs once per task and returns the function applied to each text,
    so a model is unpacked once. The result counts as nondeterministic, which
    keeps Spark from evaluating it a second time when it is filtered on.
    """
    kind = StructType.fromDDL(schema)
    arrow = to_arrow_schema(kind)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = make()
        for texts in batches:
            rows = [one(x.as_py()) for x in texts]
            columns = list(zip(*rows)) if rows else [[] for _ in arrow]
            yield pa.StructArray.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, arrow, strict=True)], fields=list(arrow)
            )

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returnType=kind).asNondeterministic()


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new table in the shared work folder and read back.

    This cuts the lineage: a lost executor costs the tasks that were running,
    never the steps before the table.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def is_held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether the row's id falls into the fold kept back from training."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds == fold, F.lit(False))
