"""Date ranges are compared from stored daily summaries, and new days leave earlier ones alone."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from sightline.plans.keyword_periods import compare_periods, keyword_period_overlap, store_daily_summaries

SCHEMA = "keyword_id string, video_id string, created_at string"
FIRST, SECOND = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


def answers(df):
    return {r["keyword_id"]: tuple(int(v) for v in r[1:]) for r in df.collect()}


def data_files(folder):
    return {(path, name, os.stat(os.path.join(path, name)).st_mtime_ns)
            for path, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_kept_gained_and_lost(spark, tables):
    def day(n):
        return f"2026-03-{n:02d}T10:00:00Z"

    root = tables(video_history=([
        ("k", "a", day(1)), ("k", "a", day(1)), ("k", "b", day(7)), ("k", "", day(2)),
        ("k", "b", day(8)), ("k", "B", day(14)), ("new", "a", day(14)), ("old", "a", day(7)),
        ("k", "c", "2026-03-14"), ("never", "c", None)], SCHEMA))
    assert answers(keyword_period_overlap(spark, root)) == {
        "k": (3, 2, 1, 1, 2, 4), "new": (0, 1, 0, 1, 0, 1), "old": (1, 0, 0, 0, 1, 1)}
    first_week = (dt.date(2026, 3, 1), dt.date(2026, 3, 2))
    assert answers(keyword_period_overlap(spark, root, first_week, first_week)) == {"k": (2, 2, 2, 0, 0, 2)}


def test_no_history_gives_no_rows(spark, tables):
    assert keyword_period_overlap(spark, tables(video_history=([], SCHEMA))).count() == 0


def test_a_new_day_leaves_earlier_summaries(spark, tmp_path):
    store = str(tmp_path / "store")

    def land(name, rows):
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / name / "video_history.parquet"))
        return str(tmp_path / name)

    early = [("k", "a", f"{FIRST}T01:00:00Z"), ("k", "b", f"{SECOND}T01:00:00Z")]
    store_daily_summaries(spark, land("one", early), store)
    before = data_files(os.path.join(store, f"day={FIRST}"))
    more = [*early, ("k", "c", f"{SECOND}T23:00:00Z"), ("k", "a", "2026-03-03T00:00:00Z")]
    root = land("two", more)
    store_daily_summaries(spark, root, store)
    assert data_files(os.path.join(store, f"day={FIRST}")) == before
    got = compare_periods(spark, store, (FIRST, FIRST), (SECOND, dt.date(2026, 3, 3)))
    assert answers(got) == {"k": (1, 3, 1, 2, 0, 3)}


def test_large_keywords_stay_within_five_percent(spark, tmp_path):
    n = 60_000
    ids = spark.range(n).select((F.col("id") % 20).cast("string").alias("keyword_id"), F.col("id").alias("n"))
    ids = ids.unionByName(spark.range(n).select(F.lit("hot").alias("keyword_id"), F.col("id").alias("n")))
    # The first half of the ids only on the first day, the next quarter on both, the last only on the second.
    days = F.when(F.col("n") < n // 2, F.array(F.lit(str(FIRST)))).when(
        F.col("n") < n * 3 // 4, F.array(F.lit(str(FIRST)), F.lit(str(SECOND)))).otherwise(F.array(F.lit(str(SECOND))))
    ids.select("keyword_id", F.col("n").cast("string").alias("video_id"), F.explode(days).alias("day")) \
        .select("keyword_id", "video_id", F.concat("day", F.lit("T05:00:00Z")).alias("created_at")) \
        .write.parquet(str(tmp_path / "video_history.parquet"))
    got = answers(keyword_period_overlap(spark, str(tmp_path), (FIRST, FIRST), (SECOND, SECOND)))
    assert len(got) == 21
    for keyword, values in got.items():
        total = n if keyword == "hot" else n // 20
        shares = (0.75, 0.5, 0.25, 0.25, 0.5, 1.0)
        assert all(abs(v - share * total) <= 0.05 * total for v, share in zip(values, shares, strict=True)), (keyword, values)
