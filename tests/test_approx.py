"""Approximate jobs stay within their stated error against exact computations."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from sightline.functions.columns import coerce_count, utc_text_day
from sightline.plans import history


def test_distinct_video_estimates_within_bounds(spark, sf001):
    est = history.approx_distinct_videos_per_keyword(spark, sf001)
    vh = spark.read.parquet(os.path.join(sf001, "video_history.parquet"))
    exact = vh.groupBy("keyword_id", utc_text_day("created_at").alias("day")).agg(
        F.countDistinct("video_id").alias("exact"))
    rows = est.join(exact, ["keyword_id", "day"], "full_outer").collect()
    assert rows and all(r["exact"] is not None and r["videos_estimate"] is not None for r in rows)
    errs = [abs(r["videos_estimate"] - r["exact"]) / r["exact"] for r in rows]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_view_percentiles_within_one_percent_of_rank(spark, sf001):
    got = {r["day"]: r for r in history.approx_view_percentiles(spark, sf001).collect()}
    sh = spark.read.parquet(os.path.join(sf001, "statistics_history.parquet")).where(
        F.col("video_id").isNotNull() & F.col("_timestamp").isNotNull())
    sh = sh.withColumn("day", F.to_date(F.timestamp_millis("_timestamp")))
    cur = sh.groupBy("video_id", "day").agg(
        F.max_by("view_count", F.struct("_timestamp", "created_at", "id")).alias("vc"))
    exact = cur.groupBy("day").agg(F.sort_array(F.collect_list(coerce_count("vc"))).alias("vals"))
    for row in exact.collect():
        vals, n = row["vals"], len(row["vals"])
        g = got[row["day"]]
        assert g["videos"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == g[col]]
            assert ranks, (row["day"], col)
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 0.5), (row["day"], col)
