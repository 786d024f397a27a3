"""Row identity and written intermediate tables for the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.session import scratch_path

#: Identity of a row: its id (null reads as -1) and a hash of its text.
KEY = ["_id", "_hash"]


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(_id, _hash, text)`` of every row; a null text reads as empty.

    Both key columns are never null, so plain equality joins find every row.
    Rows that agree in id and text share a key; rows that share only the id
    do not.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("_id"),
                       F.xxhash64(text).alias("_hash"), text.alias("text"))


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id and text are not those of a key ``(_id, _hash)``."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    keyed_rows = docs.select(row, F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id"),
                             F.xxhash64(F.coalesce("text", F.lit(""))).alias("_hash"))
    return keyed_rows.join(keys, KEY, "left_anti").select("_row.*")


def original_id(docs: DataFrame, id_col: str = "doc_id") -> Column:
    """``_id`` with -1 turned back into null where the ids may be null."""
    return F.nullif(F.col("_id"), F.lit(-1)).cast(docs.schema[id_col].dataType).alias(id_col)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    What follows then starts from files that every executor can read, so a
    lost executor costs only its own tasks, and several later steps share one
    computation.  The files stay until the checkpoint folder is cleaned.
    """
    path = scratch_path(df.sparkSession, f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
