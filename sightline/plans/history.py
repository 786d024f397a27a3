"""Analytics over the three lake histories: current state, trends and keyword reach.

``video_history``, ``statistics_history`` and ``topic_history`` are
append-only landings keyed by ``video_id`` with an epoch-ms landing time
``_timestamp``.  Jobs here choose current rows, count distinct entities per
day or keyword and compare keywords, using partial aggregates so that a video
or keyword holding a large share of the rows is reduced before any shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.columns import (
    coerce_count,
    count_text_class,
    default_denylist,
    engagement_score,
    epoch_ms_day,
    has_relevant_category,
    parse_utc_text,
    qualify_topics,
    topic_label,
    utc_text_day,
)
from sightline.operators.keyed_table import merge_rows, read_rows
from sightline.operators.ranking import top_k_per_group
from sightline.operators.snapshots import latest_row, latest_rows
from sightline.session import ensure_utc
from sightline.sources.tables import read_history

HISTORIES = ("video_history", "statistics_history", "topic_history")
COUNT_COLUMNS = ("view_count", "like_count", "comment_count", "favorite_count")


def _h(spark: SparkSession, root: str, name: str, cols: Sequence[str] | None = None) -> DataFrame:
    ensure_utc(spark)
    return read_history(spark, root, name, cols)


# ------------------------------------------------------- current rows ----

def latest_snapshot(spark: SparkSession, root: str, lower_ms: int | None = None) -> DataFrame:
    """Every statistics row at its video's greatest landing time, ties and repeats kept."""
    return latest_rows(_h(spark, root, "statistics_history"), lower=lower_ms)


def last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Latest landing time of each video in each of the three histories (one shuffle)."""
    names = {"video_history": "last_video_ms", "statistics_history": "last_statistics_ms",
             "topic_history": "last_topic_ms"}
    parts = []
    for name, out in names.items():
        h = _h(spark, root, name, ["video_id", "_timestamp"]).where(F.col("video_id").isNotNull())
        parts.append(h.select("video_id", *[
            (F.col("_timestamp") if o == out else F.lit(None).cast("bigint")).alias(o)
            for o in names.values()]))
    allrows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allrows.groupBy("video_id").agg(*[F.max(o).alias(o) for o in names.values()])


def current_statistics(spark: SparkSession, root: str) -> DataFrame:
    """One statistics row per video: greatest landing time, then created_at, then id."""
    return latest_row(_h(spark, root, "statistics_history"))


def latest_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one current statistics row per video, all columns unchanged."""
    return current_statistics(spark, root)


def relevance(topics: DataFrame, denylist: Sequence[str] | None = None) -> DataFrame:
    """Per video: relevant when some latest topic row has a category outside the denylist."""
    deny = default_denylist() if denylist is None else qualify_topics(denylist)
    latest = latest_rows(topics)
    return latest.groupBy("video_id").agg(
        F.bool_or(has_relevant_category("topic_categories", deny)).alias("relevant"),
        F.max("_timestamp").alias("last_ms"))


def relevant_topics(spark: SparkSession, root: str, denylist: Sequence[str] | None = None) -> DataFrame:
    """Each video marked relevant or not from its latest topic rows."""
    return relevance(_h(spark, root, "topic_history", ["video_id", "topic_categories", "_timestamp"]),
                     denylist)


def topic_labels(spark: SparkSession, root: str) -> DataFrame:
    """Readable category labels of each video's latest topic rows."""
    latest = latest_rows(_h(spark, root, "topic_history", ["video_id", "topic_categories", "_timestamp"]))
    return latest.select("video_id", F.explode("topic_categories").alias("url")) \
        .select("video_id", topic_label("url").alias("label")).distinct()


def scored(stats: DataFrame, view_weight: int = 1, like_weight: int = 1,
           comment_weight: int = 1) -> DataFrame:
    counts = stats.withColumns({c: coerce_count(c) for c in COUNT_COLUMNS})
    return counts.withColumn("score", engagement_score(
        F.col("view_count"), F.col("like_count"), F.col("comment_count"),
        view_weight, like_weight, comment_weight))


def engagement_scores(spark: SparkSession, root: str, view_weight: int = 1, like_weight: int = 1,
                      comment_weight: int = 1) -> DataFrame:
    """Coerced counts and weighted score of every video's current statistics row."""
    cur = current_statistics(spark, root)
    return scored(cur, view_weight, like_weight, comment_weight).select(
        "video_id", *COUNT_COLUMNS, "score", "_timestamp")


# ------------------------------------------------------ current state ----

STATE_VIDEO = ("_timestamp", "created_at", "id", "search_id", "title", "channel_id", "keyword_id")
STATE_STATS = ("_timestamp", "created_at", "id", "view_count", "like_count", "comment_count")
STATE_TYPES = {
    "v": "struct<" + ",".join(f"{c}:{'bigint' if c == '_timestamp' else 'string'}" for c in STATE_VIDEO) + ">",
    "s": "struct<_timestamp:bigint,created_at:string,id:string,view_count:bigint,like_count:bigint,comment_count:bigint>",
    "t": "struct<_timestamp:bigint,relevant:boolean>"}


def _state_fold() -> dict[str, Column]:
    return {name: F.max(name) for name in STATE_TYPES}


def state_contributions(videos: DataFrame | None, stats: DataFrame | None, topics: DataFrame | None,
                        denylist: Sequence[str] | None = None) -> DataFrame:
    """Turn history rows into per-video state contributions ``(video_id, v, s, t)``.

    ``v``, ``s`` and ``t`` are structs whose maximum is the state: the video
    and statistics structs order by (landing time, created_at, id); the topic
    struct is (landing time, relevant), so its maximum is the latest time and,
    among rows tied there, true if any is relevant.  Merging contributions is
    a maximum, so batches may arrive in any order, repeat or arrive late.
    """
    deny = default_denylist() if denylist is None else qualify_topics(denylist)
    nulls = {name: F.lit(None).cast(kind) for name, kind in STATE_TYPES.items()}
    parts = []
    ok = F.col("video_id").isNotNull() & F.col("_timestamp").isNotNull()
    if videos is not None:
        parts.append(videos.where(ok).select(
            "video_id", F.struct(*STATE_VIDEO).alias("v"), nulls["s"].alias("s"), nulls["t"].alias("t")))
    if stats is not None:
        s = stats.where(ok).withColumns({c: coerce_count(c) for c in ("view_count", "like_count",
                                                                        "comment_count")})
        parts.append(s.select("video_id", nulls["v"].alias("v"), F.struct(*STATE_STATS).alias("s"),
                              nulls["t"].alias("t")))
    if topics is not None:
        parts.append(topics.where(ok).select(
            "video_id", nulls["v"].alias("v"), nulls["s"].alias("s"),
            F.struct("_timestamp", has_relevant_category("topic_categories", deny)
                     .alias("relevant")).alias("t")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_state(contributions: DataFrame) -> DataFrame:
    """Fold contributions (or an old state plus new contributions) into one row per video."""
    return contributions.groupBy("video_id").agg(*[column.alias(name) for name, column in _state_fold().items()])


def state_view(state: DataFrame) -> DataFrame:
    """Readable current-state rows of videos known to the video history."""
    return state.where(F.col("v").isNotNull()).select(
        "video_id", F.col("v.id").alias("id"), F.col("v.search_id").alias("search_id"),
        F.col("v.title").alias("title"), F.col("v.channel_id").alias("channel_id"),
        F.col("v.keyword_id").alias("keyword_id"), F.col("v._timestamp").alias("last_seen_ms"),
        F.col("s.view_count").alias("view_count"), F.col("s.like_count").alias("like_count"),
        F.col("s.comment_count").alias("comment_count"),
        (F.col("s.view_count") + F.col("s.like_count") + F.col("s.comment_count")).alias("score"),
        F.col("t.relevant").alias("relevant"))


def _state_inputs(spark: SparkSession, root: str):
    return (_h(spark, root, "video_history", ["video_id", *STATE_VIDEO]),
            _h(spark, root, "statistics_history", ["video_id", *STATE_STATS]),
            _h(spark, root, "topic_history", ["video_id", "topic_categories", "_timestamp"]))


def video_current_state(spark: SparkSession, root: str,
                        denylist: Sequence[str] | None = None) -> DataFrame:
    """One current-state row per video, merged from all three histories."""
    v, s, t = _state_inputs(spark, root)
    return state_view(merge_state(state_contributions(v, s, t, denylist)))


def upsert_current_state(spark: SparkSession, state_dir: str, videos: DataFrame | None = None,
                         stats: DataFrame | None = None, topics: DataFrame | None = None,
                         denylist: Sequence[str] | None = None, buckets: int = 256) -> str | None:
    """Merge a batch of landings into the keyed state table below ``state_dir``; return its version.

    Only the hash buckets of the batch's videos are read and written anew.
    Rerunning a batch, or applying an older landing, leaves the state unchanged.
    Read it with ``stored_current_state``.
    """
    return merge_rows(spark, state_dir, state_contributions(videos, stats, topics, denylist), "video_id",
                      _state_fold(), buckets)


def stored_current_state(spark: SparkSession, state_dir: str, version: str | None = None) -> DataFrame:
    """Current-state rows of the table that ``upsert_current_state`` keeps, of its newest or a given version."""
    columns = ", ".join(f"{name} {kind}" for name, kind in STATE_TYPES.items())
    return state_view(read_rows(spark, state_dir, f"video_id string, {columns}", version))


# ------------------------------------------------------------ quality ----

def history_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored and rows left after removing exact repeats, per history.

    A sighting lands once at a time, so its id and landing time tell repeats
    apart from later landings and no other column is read.  The number of groups
    is the distinct row count, the sum of their sizes the stored row count.
    """
    parts = []
    for name in HISTORIES:
        groups = _h(spark, root, name, ["id", "_timestamp"]).groupBy("id", "_timestamp").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_before"),
                                F.count(F.lit(1)).alias("rows_after"))
                     .select(F.lit(name).alias("table_name"), "rows_before", "rows_after"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def compact_histories(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write a copy of each history without exact repeats; latest-row choices are unchanged."""
    paths = {}
    for name in HISTORIES:
        path = os.path.join(out_dir, name + ".parquet")
        _h(spark, root, name).distinct().write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def count_parse_quality(spark: SparkSession, root: str) -> DataFrame:
    """How stored count texts parse, per count column and outcome class."""
    h = _h(spark, root, "statistics_history", list(COUNT_COLUMNS))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), count_text_class(c).alias("class"))
                      for c in COUNT_COLUMNS])
    return h.select(F.explode(pairs).alias("p")).groupBy("p.column_name", "p.class") \
        .agg(F.count(F.lit(1)).alias("rows"))


def lineage_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and topic rows whose sighting id never landed in the videos history."""
    known = _h(spark, root, "video_history", ["id"]).distinct()
    parts = []
    for name in ("statistics_history", "topic_history"):
        per_id = _h(spark, root, name, ["id", "video_id", "search_id"]).groupBy("id").agg(
            F.min("video_id").alias("video_id"), F.min("search_id").alias("search_id"),
            F.count(F.lit(1)).alias("rows"))
        parts.append(per_id.join(known, "id", "left_anti")
                     .select(F.lit(name).alias("source"), "id", "video_id", "search_id", "rows"))
    return parts[0].unionByName(parts[1])


# -------------------------------------------------------------- trends ----

def _daily_current_views(spark: SparkSession, root: str) -> DataFrame:
    """Per (video, UTC day): coerced view count of the day's current statistics row."""
    h = _h(spark, root, "statistics_history", ["video_id", "_timestamp", "created_at", "id",
                                               "view_count"])
    h = h.where(F.col("video_id").isNotNull() & F.col("_timestamp").isNotNull())
    h = h.withColumn("day", epoch_ms_day("_timestamp"))
    cur = h.groupBy("video_id", "day").agg(
        F.max_by(F.col("view_count"), F.struct("_timestamp", "created_at", "id")).alias("vc"))
    return cur.select("video_id", "day", coerce_count("vc").alias("view_count"))


def daily_engagement_growth(spark: SparkSession, root: str) -> DataFrame:
    """Daily view count per video and the views gained since its previous observed day."""
    daily = _daily_current_views(spark, root)
    w = Window.partitionBy("video_id").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_views = F.lag("view_count").over(w)
    return daily.select("video_id", "day", "view_count", prev_day.alias("previous_day"),
                        (F.col("view_count") - prev_views).alias("views_gained"))


def approx_view_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Daily p50/p90/p99 of current view counts, from a mergeable quantile sketch."""
    daily = _daily_current_views(spark, root)
    q = F.percentile_approx("view_count", [0.5, 0.9, 0.99], accuracy)
    return daily.groupBy("day").agg(F.count(F.lit(1)).alias("videos"), q.alias("q")).select(
        "day", "videos", F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))


def topic_category_trends(spark: SparkSession, root: str) -> DataFrame:
    """Videos carrying each topic label per day, from each video's latest rows of the day."""
    t = _h(spark, root, "topic_history", ["video_id", "topic_categories", "_timestamp"])
    t = t.where(F.col("video_id").isNotNull() & F.col("_timestamp").isNotNull())
    t = t.withColumn("day", epoch_ms_day("_timestamp"))
    latest = latest_rows(t, key=["video_id", "day"])
    labels = latest.select("day", "video_id", F.explode("topic_categories").alias("url")) \
        .select("day", topic_label("url").alias("label"), "video_id")
    return labels.groupBy("day", "label").agg(F.countDistinct("video_id").alias("videos"))


def keyword_top_videos(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each keyword's ``k`` most engaging videos ever surfaced, by current score."""
    pairs = _h(spark, root, "video_history", ["keyword_id", "video_id"]) \
        .where(F.col("keyword_id").isNotNull() & F.col("video_id").isNotNull()).distinct()
    scores = scored(current_statistics(spark, root)).select("video_id", "score")
    joined = pairs.join(scores, "video_id")
    ranked = top_k_per_group(joined, ["keyword_id"], k,
                             [F.col("score").desc(), F.col("video_id").asc()], "rank")
    return ranked.select("keyword_id", F.col("rank").cast("int"), "video_id", "score")


# ------------------------------------------------------ keyword reach ----

def _sightings(spark: SparkSession, root: str, cols: Sequence[str]) -> DataFrame:
    h = _h(spark, root, "video_history", list(cols))
    return h.withColumn("day", utc_text_day("created_at"))


def keyword_yield(spark: SparkSession, root: str) -> DataFrame:
    """Runs, sightings, videos and first-time videos per keyword and day."""
    s = _sightings(spark, root, ["keyword_id", "search_id", "id", "video_id", "created_at"])
    first = s.groupBy("video_id").agg(F.min(parse_utc_text("created_at")).alias("_first"))
    first = first.select("video_id", F.to_date("_first").alias("first_day"))
    counts = s.groupBy("keyword_id", "day").agg(
        F.countDistinct("search_id").alias("runs"), F.countDistinct("id").alias("sightings"),
        F.countDistinct("video_id").alias("videos"))
    kv = s.select("keyword_id", "day", "video_id").distinct().join(first, "video_id")
    new = kv.groupBy("keyword_id", "day").agg(
        F.count_if(F.col("first_day") == F.col("day")).alias("new_videos"))
    return counts.join(new, ["keyword_id", "day"], "left").select(
        "keyword_id", "day", "runs", "sightings", "videos",
        F.coalesce("new_videos", F.lit(0)).cast("bigint").alias("new_videos"))


def keyword_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Keyword pairs that surfaced the same videos: shared, combined and Jaccard.

    Videos are first collapsed into their distinct keyword sets (each set is
    bounded by the keyword dimension) and counted; pairs are then enumerated
    once per distinct set, weighted by its number of videos, never once per
    video.
    """
    kv = _h(spark, root, "video_history", ["keyword_id", "video_id"]) \
        .where(F.col("keyword_id").isNotNull() & F.col("video_id").isNotNull()).distinct()
    sizes = kv.groupBy("keyword_id").agg(F.count(F.lit(1)).alias("n"))
    sets = kv.groupBy("video_id").agg(F.array_sort(F.collect_set("keyword_id")).alias("ks"))
    weighted = sets.where(F.size("ks") >= 2).groupBy("ks").agg(F.count(F.lit(1)).alias("w"))
    a = weighted.select("ks", "w", F.posexplode("ks").alias("i", "keyword_a"))
    pairs = a.select("w", "keyword_a", F.explode(F.slice("ks", F.col("i") + 2, F.size("ks")))
                     .alias("keyword_b"))
    shared = pairs.groupBy("keyword_a", "keyword_b").agg(F.sum("w").alias("shared"))
    sa = sizes.select(F.col("keyword_id").alias("keyword_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("keyword_id").alias("keyword_b"), F.col("n").alias("nb"))
    out = shared.join(sa, "keyword_a").join(sb, "keyword_b")
    combined = F.col("na") + F.col("nb") - F.col("shared")
    return out.select("keyword_a", "keyword_b", F.col("shared").cast("bigint"),
                      combined.cast("bigint").alias("combined"),
                      (F.col("shared") / combined).cast("double").alias("jaccard"))


def video_discovery(spark: SparkSession, root: str) -> DataFrame:
    """First and last discovery, sighting and keyword counts, and publish-to-discovery lag."""
    s = _h(spark, root, "video_history", ["video_id", "created_at", "published_at", "id",
                                          "keyword_id"]).where(F.col("video_id").isNotNull())
    s = s.withColumn("_c", parse_utc_text("created_at"))
    agg = s.groupBy("video_id").agg(
        F.min("_c").alias("first_seen"), F.max("_c").alias("last_seen"),
        F.countDistinct("id").alias("sightings"), F.countDistinct("keyword_id").alias("keywords"),
        F.min_by(F.col("published_at"), F.struct("_c", "id")).alias("_pub"))
    lag = F.unix_seconds("first_seen") - F.unix_seconds(parse_utc_text("_pub"))
    return agg.select("video_id", "first_seen", "last_seen", "sightings", "keywords",
                      lag.cast("bigint").alias("discovery_lag_s"))


def channel_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct videos, sightings and keywords surfacing each channel per day."""
    s = _sightings(spark, root, ["channel_id", "video_id", "id", "keyword_id", "created_at"])
    s = s.where(F.col("channel_id").isNotNull())
    return s.groupBy("channel_id", "day").agg(
        F.countDistinct("video_id").alias("videos"), F.countDistinct("id").alias("sightings"),
        F.countDistinct("keyword_id").alias("keywords"))


def channel_keyword_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keywords and search runs that surfaced each channel, over the whole history."""
    s = _h(spark, root, "video_history", ["channel_id", "keyword_id", "search_id"])
    return s.where(F.col("channel_id").isNotNull()).groupBy("channel_id").agg(
        F.countDistinct("keyword_id").alias("keywords"), F.countDistinct("search_id").alias("runs"))


def approx_distinct_videos_per_keyword(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct videos per keyword and day (fixed-size sketches)."""
    s = _sightings(spark, root, ["keyword_id", "video_id", "created_at"])
    return s.groupBy("keyword_id", "day").agg(
        F.approx_count_distinct("video_id", rsd).cast("double").alias("videos_estimate"))
