"""Daily engagement digest and the jobs built on it.

The digest answers: which relevant videos, last seen on a given day, had the
most engagement?  For each of the three lake histories it takes every video's
latest landing, keeps it only when that landing falls in the day's window,
filters videos by topic relevance, scores the latest statistics and returns
the global top N.

All three histories are read once each and joined on ``video_id``; the top N
is a ``TakeOrderedAndProject``, never a sort of the whole candidate set.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.columns import (
    MILLIS_PER_DAY,
    coerce_count,
    composite_key,
    default_denylist,
    engagement_score,
    epoch_ms_day,
    has_relevant_category,
    language_code,
    qualify_topics,
    topic_slug,
)
from sightline.operators.ranking import global_rank, top_k_per_group
from sightline.operators.ranking import top_n as first_rows
from sightline.operators.snapshots import latest_row, latest_rows
from sightline.session import ensure_utc
from sightline.sources.tables import read_history

DEFAULT_TOP_N = 100

# The window ends one second before midnight, inclusive, so the last 999 ms of
# a day belong to no window.
WINDOW_LENGTH_MS = MILLIS_PER_DAY - 1000

DIGEST_COLUMNS = (
    "video_id", "id", "search_id", "relevance_language", "data_owner", "title",
    "description", "image_url", "video_url", "publish_time", "created_at", "keyword",
    "keyword_id", "topic", "comment_count", "like_count", "view_count", "favorite_count",
)

VIDEO_COLUMNS = (
    "video_id", "id", "search_id", "relevance_language", "data_owner", "title",
    "description", "image_url", "video_url", "publish_time", "published_at", "created_at",
    "keyword", "keyword_id", "topic", "_timestamp",
)
STATISTICS_COLUMNS = ("video_id", "id", "created_at", "view_count", "like_count",
                      "comment_count", "favorite_count", "_timestamp")
TOPIC_COLUMNS = ("video_id", "topic_categories", "_timestamp")


def _run_date(run_date: dt.date | str | None) -> dt.date:
    if run_date is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(run_date, str):
        return dt.date.fromisoformat(run_date)
    if isinstance(run_date, dt.datetime):
        return run_date.date()
    return run_date


def digest_window(run_date: dt.date | str | None = None, half_open: bool = False,
                  tz: str = "UTC") -> tuple[int, int]:
    """Epoch-ms bounds of the day before ``run_date``: 00:00:00.000 .. 23:59:59.000 inclusive.

    ``half_open=True`` ends the window 1 ms before the next midnight instead,
    so no landing falls between two days.  ``tz`` names the zone whose
    midnights bound the day.
    """
    from zoneinfo import ZoneInfo

    zone = dt.timezone.utc if tz in ("UTC", "Z") else ZoneInfo(tz)
    day = _run_date(run_date) - dt.timedelta(days=1)
    start_dt = dt.datetime(day.year, day.month, day.day, tzinfo=zone)
    nxt = day + dt.timedelta(days=1)
    next_dt = dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=zone)
    start = int(start_dt.timestamp() * 1000)
    end = int(next_dt.timestamp() * 1000) - (1 if half_open else 1000)
    return start, end


def _start_ms(day: dt.date) -> int:
    """Epoch ms of the day's first moment in UTC."""
    return digest_window(day + dt.timedelta(days=1))[0]


def _check_top_n(n: int) -> int:
    if n is None or isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"top_n must be a non-negative integer, got {n!r}")
    return n


def coerced_counts(stats: DataFrame) -> DataFrame:
    """Replace the four text counts by their coerced integer values."""
    return stats.withColumns({c: coerce_count(c) for c in
                              ("view_count", "like_count", "comment_count", "favorite_count")})


class DigestInputs:
    """The three per-video inputs of one digest day, as lazy DataFrames."""

    def __init__(self, spark: SparkSession, root: str, run_date=None, as_of: bool = False,
                 denylist: Sequence[str] | None = None, half_open: bool = False, tz: str = "UTC"):
        ensure_utc(spark)
        self.start, self.end = digest_window(run_date, half_open, tz)
        deny = default_denylist() if denylist is None else qualify_topics(denylist)
        upper = self.end if as_of else None
        window = F.col("_timestamp").between(self.start, self.end)

        topics = latest_rows(read_history(spark, root, "topic_history", TOPIC_COLUMNS),
                             lower=self.start, upper=upper).where(window)
        self.relevant = (topics.where(has_relevant_category("topic_categories", deny))
                         .select("video_id").distinct())

        stats = latest_row(read_history(spark, root, "statistics_history", STATISTICS_COLUMNS),
                           lower=self.start, upper=upper).where(window)
        self.statistics = coerced_counts(stats).select(
            "video_id", "view_count", "like_count", "comment_count", "favorite_count")

        videos = latest_row(read_history(spark, root, "video_history", VIDEO_COLUMNS),
                            lower=self.start, upper=upper).where(window)
        self.videos = videos.drop("_timestamp")

    def candidates(self, view_weight: int = 1, like_weight: int = 1,
                   comment_weight: int = 1) -> DataFrame:
        """Relevant videos with latest statistics and video rows in the window, scored."""
        joined = (self.statistics.join(self.relevant, "video_id", "left_semi")
                  .join(self.videos, "video_id", "inner"))
        return joined.withColumn("score", engagement_score(
            F.col("view_count"), F.col("like_count"), F.col("comment_count"),
            view_weight, like_weight, comment_weight))


def rank_order() -> tuple[Column, Column]:
    """Digest order: score descending, then video_id ascending."""
    return F.col("score").desc(), F.col("video_id").asc()


def finish_digest(ranked: DataFrame) -> DataFrame:
    """Late projection: topic slug, published language code and the 18 output columns."""
    out = ranked.withColumns({
        "topic": topic_slug("topic"),
        "relevance_language": language_code("relevance_language"),
    })
    return out.select(*DIGEST_COLUMNS)


def daily_digest(spark: SparkSession, root: str, run_date=None, top_n: int = DEFAULT_TOP_N,
                 denylist: Sequence[str] | None = None, half_open: bool = False,
                 tz: str = "UTC") -> DataFrame:
    """The previous day's ``top_n`` most engaging relevant videos.

    A video's latest landing in each history must fall inside the window; a
    video landed again after the window is not in that day's digest.
    """
    _check_top_n(top_n)
    inputs = DigestInputs(spark, root, run_date, as_of=False, denylist=denylist,
                          half_open=half_open, tz=tz)
    return finish_digest(first_rows(inputs.candidates(), top_n, rank_order()))


def daily_digest_as_of(spark: SparkSession, root: str, run_date=None,
                       top_n: int = DEFAULT_TOP_N,
                       denylist: Sequence[str] | None = None, half_open: bool = False,
                       tz: str = "UTC") -> DataFrame:
    """The digest with every history cut at the window end first, so reruns repeat."""
    _check_top_n(top_n)
    inputs = DigestInputs(spark, root, run_date, as_of=True, denylist=denylist,
                          half_open=half_open, tz=tz)
    return finish_digest(first_rows(inputs.candidates(), top_n, rank_order()))


def digest_candidates(spark: SparkSession, root: str, run_date=None,
                      denylist: Sequence[str] | None = None) -> DataFrame:
    """Every video the digest ranks before its top-N cut, with score and rank."""
    inputs = DigestInputs(spark, root, run_date, as_of=False, denylist=denylist)
    cands = inputs.candidates().select("video_id", "id", "search_id", "view_count", "like_count",
                                       "comment_count", "score")
    return global_rank(cands, rank_order(), "rank").withColumn("rank", F.col("rank").cast("int"))


def digest_funnel(spark: SparkSession, root: str, run_date=None, top_n: int = DEFAULT_TOP_N,
                  denylist: Sequence[str] | None = None) -> DataFrame:
    """Distinct videos surviving each digest stage: relevant, engaged, joined, sent."""
    _check_top_n(top_n)
    inputs = DigestInputs(spark, root, run_date, as_of=False, denylist=denylist)
    flags = (inputs.relevant
             .join(inputs.statistics.select("video_id", F.lit(True).alias("_s")), "video_id", "left")
             .join(inputs.videos.select("video_id", F.lit(True).alias("_v")), "video_id", "left"))
    counts = flags.agg(
        F.count(F.lit(1)).alias("relevant"),
        F.count_if(F.col("_s").isNotNull()).alias("engaged"),
        F.count_if(F.col("_s").isNotNull() & F.col("_v").isNotNull()).alias("joined"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("relevant").alias("stage"), F.col("relevant").alias("rows")),
        F.struct(F.lit("engaged").alias("stage"), F.col("engaged").alias("rows")),
        F.struct(F.lit("joined").alias("stage"), F.col("joined").alias("rows")),
        F.struct(F.lit("sent").alias("stage"),
                 F.least(F.col("joined"), F.lit(top_n).cast("bigint")).alias("rows")),
    )).alias("s")).select("s.stage", "s.rows")


def digest_publish(spark: SparkSession, root: str, run_date=None, top_n: int = DEFAULT_TOP_N,
                   denylist: Sequence[str] | None = None) -> DataFrame:
    """Two messages per digest row: the topic message and the HTTP body.

    The topic body keeps the plain sighting ``id`` and is keyed ``search_id|id``;
    the HTTP body carries the composite id.  Nulls are written as JSON null.
    """
    digest = daily_digest(spark, root, run_date, top_n, denylist)
    return digest_payloads(digest)


def digest_payloads(digest: DataFrame) -> DataFrame:
    key = composite_key("search_id", "id")
    fields = [F.col(c) for c in DIGEST_COLUMNS]
    http_fields = [key.alias("id") if c == "id" else F.col(c) for c in DIGEST_COLUMNS]
    opts = {"ignoreNullFields": "false"}
    keyed = digest.where(F.col("search_id").isNotNull() & F.col("id").isNotNull())
    return keyed.select(F.explode(F.array(
        F.struct(F.lit("topic").alias("channel"), F.col("video_id"), key.alias("message_key"),
                 F.to_json(F.struct(*fields), opts).alias("body")),
        F.struct(F.lit("http").alias("channel"), F.col("video_id"),
                 F.lit(None).cast("string").alias("message_key"),
                 F.to_json(F.struct(*http_fields), opts).alias("body")),
    )).alias("m")).select("m.channel", "m.video_id", "m.message_key", "m.body")


# ------------------------------------------------------------ backfill ----

def _day_window_col(ts: Column) -> Column:
    """UTC day whose digest window holds the landing time; null for the last 999 ms of a day."""
    in_window = (ts % F.lit(MILLIS_PER_DAY)) <= F.lit(WINDOW_LENGTH_MS)
    return F.when(in_window, epoch_ms_day(ts))


def backfill_candidates(spark: SparkSession, root: str, first_day=None, last_day=None,
                        denylist: Sequence[str] | None = None) -> DataFrame:
    """Scored candidates of the bounded digest of every day, in one set-based plan.

    With history cut at a day's window end, a video's latest rows sit inside
    that day's window exactly when the video has landings in the window, and
    then they are its latest landings *of that day*.  So every day's bounded
    digest is a per-(video, day) latest-row selection: no loop over days and
    one scan per history.
    """
    ensure_utc(spark)
    deny = default_denylist() if denylist is None else qualify_topics(denylist)

    def prepared(name: str, cols: Sequence[str]) -> DataFrame:
        h = read_history(spark, root, name, cols).where(
            F.col("video_id").isNotNull() & F.col("_timestamp").isNotNull())
        h = h.withColumn("digest_date", _day_window_col(F.col("_timestamp")))
        h = h.where(F.col("digest_date").isNotNull())
        # The day is computed, so only a plain range on the landing time reaches the reader.
        if first_day is not None:
            h = h.where((F.col("digest_date") >= F.lit(_run_date(first_day)))
                        & (F.col("_timestamp") >= _start_ms(_run_date(first_day))))
        if last_day is not None:
            h = h.where((F.col("digest_date") <= F.lit(_run_date(last_day)))
                        & (F.col("_timestamp") < _start_ms(_run_date(last_day) + dt.timedelta(days=1))))
        return h

    vd = ["video_id", "digest_date"]
    topics = latest_rows(prepared("topic_history", TOPIC_COLUMNS), key=vd)
    relevant = (topics.where(has_relevant_category("topic_categories", deny))
                .select("video_id", "digest_date").distinct())

    stats = latest_row(prepared("statistics_history", STATISTICS_COLUMNS), key=vd)
    stats = coerced_counts(stats).select("video_id", "digest_date", "view_count", "like_count",
                                         "comment_count")
    videos = latest_row(prepared("video_history", ("video_id", "id", "search_id", "created_at",
                                                   "topic", "_timestamp")), key=vd)
    videos = videos.select("video_id", "digest_date", "id", "search_id", "topic")

    joined = (stats.join(relevant, ["video_id", "digest_date"], "left_semi")
              .join(videos, ["video_id", "digest_date"], "inner"))
    return joined.withColumn("score", engagement_score(
        F.col("view_count"), F.col("like_count"), F.col("comment_count")))


def digest_backfill(spark: SparkSession, root: str, first_day=None, last_day=None,
                    top_n: int = DEFAULT_TOP_N,
                    denylist: Sequence[str] | None = None) -> DataFrame:
    """The bounded digest of every day in ``[first_day, last_day]``, ranked per day.

    ``digest_date`` is the day the digest covers (its run date minus one).
    Default bounds are the first and last UTC day of any landing, i.e. no bound.
    """
    _check_top_n(top_n)
    cands = backfill_candidates(spark, root, first_day, last_day, denylist)
    ranked = top_k_per_group(cands, ["digest_date"], top_n, rank_order(), "rank")
    return ranked.select("digest_date", F.col("rank").cast("int").alias("rank"), "video_id",
                         "score", "id", "search_id")


def digest_topic_mix(spark: SparkSession, root: str, first_day=None, last_day=None,
                     top_n: int = DEFAULT_TOP_N,
                     denylist: Sequence[str] | None = None) -> DataFrame:
    """Share of each keyword topic among each day's bounded digest rows.

    Shows which topics the relevance filter lets into the ranking.  The topic
    is the digest's (spaces as underscores) from each ranked video's chosen
    row; ``share`` is the topic's rows over the day's rows.
    """
    _check_top_n(top_n)
    cands = backfill_candidates(spark, root, first_day, last_day, denylist)
    ranked = top_k_per_group(cands, ["digest_date"], top_n, rank_order(), "rank")
    per_topic = ranked.groupBy("digest_date", topic_slug("topic").alias("topic")).agg(
        F.count(F.lit(1)).alias("rows"))
    day_total = F.sum("rows").over(Window.partitionBy("digest_date"))
    return per_topic.select("digest_date", "topic", "rows",
                            (F.col("rows") / day_total).cast("double").alias("share"))


def history_day_span(spark: SparkSession, root: str) -> tuple[dt.date | None, dt.date | None]:
    """First and last UTC day of any landing time in the three histories (one small aggregate)."""
    parts = [read_history(spark, root, n, ["_timestamp"])
             for n in ("video_history", "statistics_history", "topic_history")]
    allts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    row = allts.agg(F.min("_timestamp").alias("lo"), F.max("_timestamp").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None, None
    return _utc_day(row["lo"]), _utc_day(row["hi"])


def _utc_day(ms: int) -> dt.date:
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()


def digest_day_over_day(spark: SparkSession, root: str, first_day=None, last_day=None,
                        top_n: int = DEFAULT_TOP_N,
                        denylist: Sequence[str] | None = None) -> DataFrame:
    """Per day after the first: videos new to, staying in or dropped from the bounded digest."""
    if first_day is None or last_day is None:
        lo, hi = history_day_span(spark, root)
        first_day = first_day if first_day is not None else lo
        last_day = last_day if last_day is not None else hi
    if first_day is None:
        return spark.createDataFrame([], "digest_date date, video_id string, status string, "
                                         "rank int, previous_rank int")
    first, last = _run_date(first_day), _run_date(last_day)
    bf = digest_backfill(spark, root, first, last, top_n, denylist).select(
        "digest_date", "video_id", "rank")
    # Each row speaks for its own day and, as the previous rank, for the day after.
    spoken = bf.select("video_id", F.explode(F.array(
        F.struct("digest_date", F.col("rank"), F.lit(None).cast("int").alias("previous_rank")),
        F.struct(F.date_add("digest_date", 1).alias("digest_date"), F.lit(None).cast("int").alias("rank"),
                 F.col("rank").alias("previous_rank")))).alias("d")).select("video_id", "d.*")
    days = spoken.where((F.col("digest_date") > F.lit(first)) & (F.col("digest_date") <= F.lit(last)))
    both = days.groupBy("digest_date", "video_id").agg(F.max("rank").alias("rank"),
                                                       F.max("previous_rank").alias("previous_rank"))
    status = (F.when(F.col("rank").isNotNull() & F.col("previous_rank").isNotNull(), "stayed")
              .when(F.col("rank").isNotNull(), "new").otherwise("dropped"))
    return both.select("digest_date", "video_id", status.alias("status"),
                       F.col("rank").cast("int"), F.col("previous_rank").cast("int"))


def publish_digest(spark: SparkSession, root: str, out_dir: str, run_date=None,
                   top_n: int = DEFAULT_TOP_N, transport=None, topic_format: str = "json",
                   denylist: Sequence[str] | None = None) -> dict[str, str]:
    """Compute the digest once, publish its topic messages, POST its bodies, keep receipts.

    The digest is written first, and both deliveries read that written table,
    so the topic and the HTTP endpoint receive the same rows even if a task
    is retried.  POSTs are at least once; the composite id in each body is
    the receiver's deduplication key.
    """
    import os

    from sightline.sources.remote import post_json
    from sightline.sources.sinks import write_topic

    _check_top_n(top_n)
    day_dir = os.path.join(out_dir, "digest", f"run_date={_run_date(run_date).isoformat()}")
    daily_digest(spark, root, run_date, top_n, denylist).write.mode("overwrite").parquet(day_dir)
    payloads = digest_payloads(spark.read.parquet(day_dir))
    topic = payloads.where(F.col("channel") == "topic").select(
        F.lit("pipe").alias("topic"), F.col("message_key").alias("key"), F.col("body").alias("value"))
    write_topic(topic, os.path.join(out_dir, "topics"), _run_date(run_date).isoformat(), topic_format)
    http = payloads.where(F.col("channel") == "http").select(
        F.get_json_object("body", "$.id").alias("delivery_id"), "body")
    receipts_dir = os.path.join(out_dir, "receipts")
    post_json(http, transport, channel="digest").write.mode("append").parquet(receipts_dir)
    return {"digest": day_dir, "topics": os.path.join(out_dir, "topics"), "receipts": receipts_dir}


def write_digest_backfill(spark: SparkSession, root: str, out_dir: str, first_day=None, last_day=None,
                          top_n: int = DEFAULT_TOP_N,
                          denylist: Sequence[str] | None = None) -> str:
    """Write the backfill with one partition per ``digest_date``.

    Dynamic partition overwrite replaces exactly the days being rebuilt, so
    rerunning a day replaces its partition and leaves the others.
    """
    (digest_backfill(spark, root, first_day, last_day, top_n, denylist)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("digest_date").parquet(out_dir))
    return out_dir
