"""Keyword planning: which searches to add, and which to keep when quota is short."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.session import scratch_path
from sightline.sources.landing import decode_payload, is_error_page
from sightline.sources.tables import read_history, read_table

TAGGED_PAGE = "items array<struct<snippet struct<tags: array<string>, channelId: string>>>"

# Keywords whose gains one pass works out together; a pass returns at most 2^12 counts.
CANDIDATES = 12


def _compared(text: Column) -> Column:
    """Lower case without outer white space."""
    return F.lower(F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def keyword_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Tags of collected videos that no keyword searches for yet, with their videos and channels.

    A video's tags come from its latest response that found it.  Keywords are
    compared without their ``*`` wildcards.
    """
    pages = read_table(spark, root, "metadata_pages", ["request_id", "video_id", "fetched_at", "payload", "error"])
    found = decode_payload(pages.where(~is_error_page()), TAGGED_PAGE).where(F.size("doc.items") > 0)
    latest = Window.partitionBy("video_id").orderBy(F.desc("fetched_at"), F.desc("request_id"))
    videos = (found.select("video_id", "fetched_at", "request_id", F.get("doc.items", F.lit(0))["snippet"].alias("s"))
              .withColumn("_r", F.row_number().over(latest)).where("_r = 1"))
    tags = videos.select("video_id", F.col("s.channelId").alias("channel_id"),
                         F.explode(F.array_distinct(F.transform("s.tags", _compared))).alias("tag"))
    keywords = read_table(spark, root, "search_keywords", ["keyword"]).select(
        _compared(F.replace("keyword", F.lit("*"), F.lit(""))).alias("tag"))
    return tags.where("tag <> ''").join(keywords, "tag", "left_anti").groupBy("tag").agg(
        F.count(F.lit(1)).alias("videos"), F.countDistinct("channel_id").alias("channels"))


def _gains(left: DataFrame, candidates: list[str]) -> tuple[dict[str, int], dict[int, int]]:
    """Videos of every keyword, and videos by the set of ``candidates`` that find them (a bit mask)."""
    mask = sum((F.array_contains("keywords", k).cast("int") * (1 << i) for i, k in enumerate(candidates)), F.lit(0))
    groups = F.concat(F.array(F.struct(F.lit(None).cast("string").alias("keyword"), mask.alias("mask"))),
                      F.transform("keywords", lambda k: F.struct(k.alias("keyword"), F.lit(0).alias("mask"))))
    counts = left.select(F.explode(groups).alias("g"), "videos").groupBy("g.keyword", "g.mask").agg(
        F.sum("videos").alias("n")).collect()
    return ({r["keyword"]: r["n"] for r in counts if r["keyword"] is not None},
            {r["mask"]: r["n"] for r in counts if r["keyword"] is None})


def keyword_cover_order(spark: SparkSession, root: str) -> DataFrame:
    """Keywords in the order of the videos that each adds to those before it.

    Videos are counted once per distinct set of keywords that finds them.  What
    a keyword adds can only fall while others are chosen.  So each pass counts
    what every keyword adds now, follows the few that added most before exactly,
    and chooses among these for as long as the best one beats all others' counts.
    The number of passes and what they return depend on the number of keywords,
    not on the number of videos.
    """
    pairs = read_history(spark, root, "video_history", ["keyword_id", "video_id"]).distinct()
    path = scratch_path(spark, "keyword-sets", uuid.uuid4().hex)
    (pairs.groupBy("video_id").agg(F.array_sort(F.collect_set("keyword_id")).alias("keywords"))
     .groupBy("keywords").agg(F.count(F.lit(1)).alias("videos")).write.parquet(path))
    sets = spark.read.parquet(path)

    totals = {r["k"]: r["n"] for r in sets.select(F.explode("keywords").alias("k"), "videos")
              .groupBy("k").agg(F.sum("videos").alias("n")).collect()}
    bound, order, covered = dict(totals), [], 0

    def first(k: str) -> tuple[int, str]:
        return -bound[k], k

    while bound:
        ranked = sorted(bound, key=first)
        if bound[ranked[0]] == 0:  # nothing is left to add
            order += [(k, len(order) + i, totals[k], 0, covered) for i, k in enumerate(ranked, 1)]
            break
        candidates = ranked[:CANDIDATES]
        chosen = F.array(*[F.lit(row[0]) for row in order]).cast("array<string>")
        gains, masks = _gains(sets.where(~F.arrays_overlap("keywords", chosen)), candidates)
        bound = {k: gains.get(k, 0) for k in bound}
        outside = min(ranked[CANDIDATES:], key=first, default=None)
        bits = {k: 1 << i for i, k in enumerate(candidates)}
        while bits:
            for k, bit in bits.items():
                bound[k] = sum(n for mask, n in masks.items() if mask & bit)
            best = min(bits, key=first)
            if outside is not None and first(outside) < first(best):
                break
            covered += bound[best]
            order.append((best, len(order) + 1, totals[best], bound.pop(best), covered))
            taken = bits.pop(best)
            masks = {mask: n for mask, n in masks.items() if not mask & taken}
    return spark.createDataFrame(order, "keyword_id string, rank int, videos long, added long, covered long")
