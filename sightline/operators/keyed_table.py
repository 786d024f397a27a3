"""A stored table with one row per key, in hash buckets: a merge rewrites only the buckets it touches.

``<folder>/data/commit=<id>/bucket=<n>`` holds the rows that one merge wrote,
``<folder>/versions/<number>`` says which commit holds each bucket.  The version
is written last, so readers see a merge as a whole or not at all, and a merge
that was cut short leaves only files that no version names.  One merge may run
at a time.  Earlier versions stay readable until their files are deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.session import checkpoint_root
from sightline.sources import files

VERSION_SCHEMA = "bucket int, commit string, buckets int"


def _versions(spark: SparkSession, folder: str) -> tuple[list[str], list[str]]:
    """Names of all version folders, and of the completed ones, oldest first."""
    root = os.path.join(folder, "versions")
    names = files.child_names(spark, root)
    return names, [n for n in names if files.completed_at(spark, os.path.join(root, n)) is not None]


def _bucket_commits(spark: SparkSession, folder: str, version: str | None = None) -> tuple[dict[int, str], int | None]:
    """The commit that holds each bucket, and the table's number of buckets."""
    completed = _versions(spark, folder)[1]
    if version is None and not completed:
        return {}, None
    rows = spark.read.schema(VERSION_SCHEMA).parquet(os.path.join(folder, "versions", version or completed[-1])).collect()
    return {r["bucket"]: r["commit"] for r in rows}, rows[0]["buckets"] if rows else None


def _stored(spark: SparkSession, folder: str, commits: Mapping[int, str], schema) -> DataFrame:
    data = os.path.join(folder, "data")
    paths = [os.path.join(data, f"commit={commit}", f"bucket={bucket}") for bucket, commit in sorted(commits.items())]
    if not paths:
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).option("basePath", data).parquet(*paths)
    return table.drop("commit")


def read_rows(spark: SparkSession, folder: str, schema: str, version: str | None = None) -> DataFrame:
    """The table's rows, of the newest version or a given one; none when nothing was merged yet."""
    return _stored(spark, folder, _bucket_commits(spark, folder, version)[0], schema).drop("bucket")


def merge_rows(spark: SparkSession, folder: str, rows: DataFrame, key: str, fold: Mapping[str, Column],
               buckets: int = 256) -> str | None:
    """Merge ``rows`` into the table and return the new version's name.

    ``fold`` names an aggregate for every column but the key, such as
    ``{"last": F.max("last")}``.  Stored rows pass through it again, so it must
    not depend on order or repeats.  ``buckets`` counts when the table is first
    written and should leave a few hundred megabytes in each.  No rows write no
    version; the current one's name, or None, is returned.
    """
    checkpoint_root(spark)
    commits, known = _bucket_commits(spark, folder)
    buckets = known or buckets
    folded = [column.alias(name) for name, column in fold.items()]
    # Reduced before it meets the stored rows: a key with many new rows brings one.
    fresh = rows.groupBy(key).agg(*folded).withColumn(
        "bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")).checkpoint()
    touched = {r["bucket"] for r in fresh.select("bucket").distinct().collect()}
    names, completed = _versions(spark, folder)
    if not touched:
        return completed[-1] if completed else None
    stored = _stored(spark, folder, {b: c for b, c in commits.items() if b in touched}, fresh.schema)
    commit = uuid.uuid4().hex
    stored.unionByName(fresh).repartition("bucket").groupBy("bucket", key).agg(*folded) \
        .write.partitionBy("bucket").parquet(os.path.join(folder, "data", f"commit={commit}"))
    version = f"{int(names[-1]) + 1 if names else 1:012d}"
    commits |= dict.fromkeys(touched, commit)
    spark.createDataFrame([(b, c, buckets) for b, c in sorted(commits.items())], VERSION_SCHEMA) \
        .coalesce(1).write.parquet(os.path.join(folder, "versions", version))
    return version
