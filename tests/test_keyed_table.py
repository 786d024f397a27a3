"""Merges into a keyed table rewrite only the buckets of their keys, and repeats change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sightline.operators.keyed_table import merge_rows, read_rows

SCHEMA = "key string, last long"


def stored_files(folder):
    return {os.path.join(path, name) for path, _, names in os.walk(os.path.join(folder, "data"))
            for name in names if name.endswith(".parquet")}


def merge(spark, folder, rows):
    return merge_rows(spark, folder, spark.createDataFrame(rows, SCHEMA), "key", {"last": F.max("last")}, buckets=16)


def contents(spark, folder, version=None):
    return sorted((r["key"], r["last"]) for r in read_rows(spark, folder, SCHEMA, version).collect())


def test_a_small_merge_leaves_the_other_buckets_files(spark, tmp_path):
    folder = str(tmp_path / "table")
    first = merge(spark, folder, [(f"k{n}", n) for n in range(200)])
    before = stored_files(folder)
    merge(spark, folder, [("k7", 1000), ("k7", 5), ("new", 1)])
    added = stored_files(folder) - before
    assert before <= stored_files(folder) and 1 <= len(added) <= 2
    want = {f"k{n}": n for n in range(200)}
    assert contents(spark, folder) == sorted((want | {"k7": 1000, "new": 1}).items())
    assert contents(spark, folder, first) == sorted(want.items())


def test_repeats_older_rows_and_empty_merges_change_nothing(spark, tmp_path):
    folder = str(tmp_path / "table")
    assert merge(spark, folder, []) is None and contents(spark, folder) == []
    merge(spark, folder, [("a", 3), ("b", 2), ("", 1)])
    version = merge(spark, folder, [("a", 1), ("b", 2)])
    assert merge(spark, folder, []) == version
    assert contents(spark, folder) == [("", 1), ("a", 3), ("b", 2)]


def test_a_merge_cut_short_is_not_seen(spark, tmp_path):
    folder = str(tmp_path / "table")
    merge(spark, folder, [("a", 1)])
    # A version folder without its completion marker, as a stopped merge leaves it.
    os.makedirs(os.path.join(folder, "versions", "000000000002"))
    assert contents(spark, folder) == [("a", 1)]
    assert merge(spark, folder, [("a", 2)]) == "000000000003"
    assert contents(spark, folder) == [("a", 2)]
