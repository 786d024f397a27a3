"""Readers for the landed tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Readers always
name the columns they need, so the scan's ``ReadSchema`` holds only those and
filters written afterwards reach the Parquet reader as ``PushedFilters``.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sightline.session import ensure_utc

# Landed inputs and histories, by table name.
TABLES = (
    "search_keywords",
    "search_pages",
    "video_events",
    "metadata_pages",
    "comment_pages",
    "image_fetches",
    "stored_assets",
    "video_history",
    "statistics_history",
    "topic_history",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Scan one landed table, keeping only ``columns`` when given."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_history(spark: SparkSession, root: str, name: str,
                 columns: Iterable[str] | None = None) -> DataFrame:
    """Scan a lake history (``video_history``, ``statistics_history`` or ``topic_history``)."""
    if name not in ("video_history", "statistics_history", "topic_history"):
        raise ValueError(f"not a history table: {name}")
    return read_table(spark, root, name, columns)


KEYWORD_COLUMNS = ("keyword_id", "keyword", "relevance_language", "region_code", "max_results",
                   "safe_search", "topic")


def read_keywords(spark: SparkSession, source: str, jdbc_options: dict[str, str] | None = None) -> DataFrame:
    """The keyword dimension's seven columns, from a tables folder or a JDBC table.

    With ``jdbc_options`` (``url``, ``dbtable``, credentials...) ``source`` is
    ignored and the table is read through Spark's JDBC source; otherwise
    ``source`` is the folder holding ``search_keywords.parquet``.
    """
    if jdbc_options:
        ensure_utc(spark)
        return spark.read.format("jdbc").options(**jdbc_options).load().select(*KEYWORD_COLUMNS)
    return read_table(spark, source, "search_keywords", KEYWORD_COLUMNS)
