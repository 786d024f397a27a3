"""Comparing what keywords surfaced in two date ranges, from stored daily summaries.

A summary is a theta sketch of the videos that one keyword surfaced on one day:
at most some 64 KB however many there were.  Sketches can be united, intersected
and subtracted, so any two ranges of days are compared without reading the
history again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import utc_text_day
from sightline.session import ensure_utc, scratch_path
from sightline.sources import files
from sightline.sources.tables import read_history

# Sketches are exact up to 2^12 ids; beyond, the typical error is 1.6 % of the videos in either range.
SKETCH_BITS = 12
SUMMARY_SCHEMA = "keyword_id string, videos binary, day date"
Days = tuple[dt.date, dt.date]


def _stored_days(spark: SparkSession, store: str) -> list[dt.date]:
    names = files.child_names(spark, store)
    return sorted(dt.date.fromisoformat(n.removeprefix("day=")) for n in names if n.startswith("day=2"))


def store_daily_summaries(spark: SparkSession, root: str, store: str, since: dt.date | None = None) -> str:
    """Summarise the history's days from ``since`` on into ``store``, one folder for each day.

    By default the last stored day, which may have been incomplete, and all later
    ones are read; earlier summaries stay as they are.  After late sightings of an
    earlier day, name that day.  A rerun gives the same summaries.
    """
    ensure_utc(spark)
    sightings = read_history(spark, root, "video_history", ["keyword_id", "video_id", "created_at"])
    stored = _stored_days(spark, store)
    since = since or (stored[-1] if stored else None)
    if since:  # These texts sort by time, so the reader can skip older row groups.
        sightings = sightings.where(F.col("created_at") >= since.isoformat())
    # The prefix lets the sketch count an empty id, which it would skip.
    summaries = sightings.withColumn("day", utc_text_day("created_at")).where("day is not null") \
        .groupBy("keyword_id", "day") \
        .agg(F.theta_sketch_agg(F.concat(F.lit("v"), "video_id"), SKETCH_BITS).alias("videos"))
    summaries.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("day").parquet(store)
    return store


def compare_periods(spark: SparkSession, store: str, earlier: Days | None = None, later: Days | None = None) -> DataFrame:
    """Estimated numbers of videos each keyword surfaced in two date ranges, both ends included.

    By default ``later`` is the 7 days that end with the last stored day and
    ``earlier`` the 7 days before ``later``.  Reads the stored summaries of these days only.
    """
    if later is None:
        last = (_stored_days(spark, store) or [dt.date(2000, 1, 1)])[-1]
        later = (last - dt.timedelta(days=6), last)
    if earlier is None:
        earlier = (later[0] - dt.timedelta(days=7), later[0] - dt.timedelta(days=1))
    in_earlier, in_later = (F.col("day").between(F.lit(a), F.lit(b)) for a, b in (earlier, later))

    def united(days: Column) -> Column:
        return F.theta_union_agg(F.when(days, F.col("videos")), SKETCH_BITS)

    ranges = spark.read.schema(SUMMARY_SCHEMA).parquet(store).where(in_earlier | in_later) \
        .groupBy("keyword_id").agg(united(in_earlier).alias("a"), united(in_later).alias("b"))
    sketches = {"earlier_videos": F.col("a"), "later_videos": F.col("b"), "kept": F.theta_intersection("a", "b"),
                "gained": F.theta_difference("b", "a"), "lost": F.theta_difference("a", "b"),
                "all_videos": F.theta_union("a", "b", SKETCH_BITS)}
    return ranges.select("keyword_id", *[F.theta_sketch_estimate(s).cast("double").alias(n) for n, s in sketches.items()])


def keyword_period_overlap(spark: SparkSession, root: str, earlier: Days | None = None, later: Days | None = None,
                           store: str | None = None) -> DataFrame:
    """Videos each keyword kept, gained and lost between two date ranges.

    ``store`` keeps the daily summaries between runs, and a run adds the new days;
    without it they go to a new folder below the shared checkpoint folder.
    """
    store = store or scratch_path(spark, "keyword-days", uuid.uuid4().hex)
    return compare_periods(spark, store_daily_summaries(spark, root, store), earlier, later)
