"""Continuous forms of the ingestion jobs, as checkpointed Structured Streaming queries.

Each ``start_*`` function starts a query that reads a landing table as a file
stream and writes through an idempotent sink into ``out_dir``; its checkpoint
lives in ``out_dir/checkpoint``.  Stopping and restarting a query with the
same ``out_dir`` resumes where it stopped and adds no duplicate rows.  The
matching ``*_stream(spark, root)`` functions run a query over everything
landed so far (``availableNow``) in a fresh folder below the shared
checkpoint folder and return the resulting table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline.functions.columns import coerce_count, composite_key, parse_utc_text
from sightline.plans import assets, comments, metadata, search
from sightline.plans.digest import DEFAULT_TOP_N, daily_digest, digest_payloads
from sightline.plans.events import decode_records, first_per_key
from sightline.session import ensure_utc, scratch_path
from sightline.sources import files
from sightline.sources.remote import post_json
from sightline.sources.tables import read_table, table_path
from sightline.streaming.sinks import (
    BATCH,
    FRESH,
    KeyedBatches,
    current_rows,
    greatest_values,
    output_path,
    read_batch,
    read_batches,
    write_batch,
    write_keyed,
)

FORWARD_FIELDS = ("video_id", "data_owner", "relevance_language", "title", "description",
                  "image_url", "video_url", "publish_time", "keyword", "keyword_id")


def landing_stream(spark: SparkSession, root: str, name: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table read as a file stream with its declared (stored) schema."""
    ensure_utc(spark)
    path = table_path(root, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def stream_path(spark: SparkSession, path: str) -> str:
    """Path form the file stream source accepts.

    A landing table is normally a folder of files and is passed unchanged.  A
    table stored as a single file is given as a one-file glob pattern, since
    the file source treats a plain path as the folder its files live in.
    """
    if files.is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def _use_disk_backed_state(spark: SparkSession) -> None:
    """Keep keyed streaming state in RocksDB unless the session already chose a provider.

    Per-video and per-key state grows with the data; RocksDB keeps it on local
    disk with checkpointed snapshots instead of in executor heap.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _start(df: DataFrame, sink, out_dir: str, name: str, available_now: bool,
           output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
              .outputMode(output_mode).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _start_keyed(src: DataFrame, sink: KeyedBatches, out_dir: str, name: str, available_now: bool) -> StreamingQuery:
    _use_disk_backed_state(src.sparkSession)
    return _start(sink.landings(src), sink, out_dir, name, available_now, output_mode="update")


def _fresh_dir(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, "streams", f"{name}-{uuid.uuid4().hex}")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _result(spark: SparkSession, out: str, name: str, empty: DataFrame) -> DataFrame:
    """The table a stream wrote, or ``empty`` (same columns, no rows) when it wrote none."""
    got = current_rows(spark, out, name)
    return got if got is not None else empty


# --------------------------------------------------------------- search ----

def start_search_ingest(spark: SparkSession, root: str, out_dir: str, owner: str = search.DEFAULT_OWNER,
                        available_now: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Search pages -> videos, searches and rejected hits of the runs that each batch names."""

    def compute(usable: DataFrame) -> dict[str, DataFrame]:
        keywords = read_table(usable.sparkSession, root, "search_keywords", search.KEYWORD_COLUMNS)
        items = search.items_of(usable)
        rejected = items.where(F.col("item.id.videoId").isNull()
                               | F.col("item.snippet.thumbnails").isNull())
        return {
            "videos": search.hits_of(usable, keywords, owner),
            "searches": search.log_of(usable, keywords, owner),
            "rejected_hits": rejected.select("request_id", "page_no", "item_index",
                                             F.to_json("item").alias("item")),
        }

    sink = KeyedBatches(out_dir, "request_id", compute,
                        {"videos": "search_id", "searches": "id", "rejected_hits": "request_id"},
                        prepare=search.usable_search_pages)
    src = landing_stream(spark, root, "search_pages", max_files_per_trigger)
    return _start_keyed(src, sink, out_dir, "search_ingest", available_now)


def search_ingest_stream(spark: SparkSession, root: str, owner: str = search.DEFAULT_OWNER) -> DataFrame:
    """Keyword-search ingestion run as a stream over everything landed; returns the videos table."""
    out = _fresh_dir(spark, "search_ingest")
    _run(start_search_ingest(spark, root, out, owner, available_now=True))
    empty = search.keyword_search_ingest(spark, root, owner).limit(0)
    return _result(spark, out, "videos", empty).select(*search.HIT_COLUMNS)


# ------------------------------------------------------------- metadata ----

def start_metadata_ingest(spark: SparkSession, root: str, out_dir: str,
                          owner: str = metadata.DEFAULT_OWNER, available_now: bool = False,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Metadata responses -> part outcomes, the six part tables and rejected parts.

    Each batch recomputes the sightings it names.
    """

    def compute(responses: DataFrame) -> dict[str, DataFrame]:
        return {
            "outcomes": metadata.part_outcomes(responses),
            "rejected_parts": metadata.rejected_parts(responses),
            **metadata.part_tables(responses, owner),
        }

    keys = {name: "id" for name in metadata.PART_TABLES}
    keys.update(outcomes="content_id", rejected_parts="content_id")
    sink = KeyedBatches(out_dir, "content_id", compute, keys, prepare=metadata.complete_responses)
    src = landing_stream(spark, root, "metadata_pages", max_files_per_trigger)
    return _start_keyed(src, sink, out_dir, "metadata_ingest", available_now)


def metadata_stream(spark: SparkSession, root: str) -> DataFrame:
    """Metadata ingestion run as a stream; returns the part-outcome table."""
    out = _fresh_dir(spark, "metadata_ingest")
    _run(start_metadata_ingest(spark, root, out, available_now=True))
    empty = metadata.metadata_ingest(spark, root).limit(0)
    return _result(spark, out, "outcomes", empty).select(
        "request_id", "content_id", "video_id", "part", "outcome")


# ------------------------------------------------------------- comments ----

def start_comment_ingest(spark: SparkSession, root: str, out_dir: str,
                         owner: str = comments.DEFAULT_OWNER, available_now: bool = False,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Comment pages -> threads, comments and crawl status of the sightings that each batch names."""

    def compute(landed: DataFrame) -> dict[str, DataFrame]:
        kept = comments.kept_of(comments.threads_of(comments.used_of(landed)))
        return {
            "video_comments": comments.comment_rows_of(kept, owner),
            "video_comment_threads": comments.thread_rows_of(kept, owner),
            "crawl_status": comments.crawl_status_of(landed),
        }

    sink = KeyedBatches(out_dir, "content_id", compute,
                        {"video_comments": "content_id", "video_comment_threads": "content_id",
                         "crawl_status": "content_id"},
                        prepare=comments.landed_comment_pages)
    src = landing_stream(spark, root, "comment_pages", max_files_per_trigger)
    return _start_keyed(src, sink, out_dir, "comment_ingest", available_now)


def comment_stream(spark: SparkSession, root: str, owner: str = comments.DEFAULT_OWNER) -> DataFrame:
    """Comment ingestion run as a stream; returns the comments table."""
    out = _fresh_dir(spark, "comment_ingest")
    _run(start_comment_ingest(spark, root, out, owner, available_now=True))
    empty = comments.comment_ingest(spark, root, owner).limit(0)
    return _result(spark, out, "video_comments", empty).select(*comments.COMMENT_COLUMNS)


# ----------------------------------------------------------- thumbnails ----

def start_thumbnail_ingest(spark: SparkSession, root: str, out_dir: str,
                           owner: str = assets.DEFAULT_OWNER, base: str = assets.DEFAULT_BASE,
                           available_now: bool = False,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Image downloads -> blob store (each hash once, across all batches) and manifest.

    Blobs of a batch are written before its manifest rows are written.  The
    store itself is the seen-set: a hash already stored, in ``stored_assets``
    or by an earlier batch, is never written again.
    """
    store_dir = os.path.join(out_dir, "blobs")

    def sink(batch: DataFrame, batch_id: int) -> None:
        ok = assets.successful_fetches(batch)
        known = read_table(batch.sparkSession, root, "stored_assets", ["image_hash"])
        written = read_batches(batch.sparkSession, store_dir)
        if written is not None:
            known = known.unionByName(written.where(F.col(BATCH) < batch_id).select("image_hash"))
        fresh = assets.blobs_not_stored(ok, known)
        write_batch(assets.new_blob_rows(batch, fresh), store_dir, batch_id)
        # A download lands whole, so its manifest row needs no earlier landing.
        write_keyed(assets.manifest_rows(ok.dropDuplicates(["fetch_id"]), owner, base), "fetch_id", out_dir,
                    "video_thumbnails", batch_id)

    src = landing_stream(spark, root, "image_fetches", max_files_per_trigger)
    return _start(src, sink, out_dir, "thumbnail_ingest", available_now)


def thumbnail_stream(spark: SparkSession, root: str, owner: str = assets.DEFAULT_OWNER,
                     base: str = assets.DEFAULT_BASE) -> DataFrame:
    """Thumbnail ingestion run as a stream; returns the manifest table."""
    out = _fresh_dir(spark, "thumbnail_ingest")
    _run(start_thumbnail_ingest(spark, root, out, owner, base, available_now=True))
    cols = ("fetch_id", "id", "search_id", "content_id", "video_id", "data_owner", "created_at",
            "image_type", "image_url", "image_path", "image_hash")
    empty = assets.thumbnail_ingest(spark, root, owner, base).limit(0)
    return _result(spark, out, "video_thumbnails", empty).select(*cols)


# --------------------------------------------------------------- decode ----

def start_decode_video_events(spark: SparkSession, root: str, out_dir: str,
                              available_now: bool = False,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Broker records -> typed sighting rows (repeats marked) and a quarantine of raw records.

    Every record of a message key, and therefore its repeat marking, is
    recomputed together whichever batch it arrives in.
    """
    from sightline.plans.events import decode_rows, undecodable_records

    def compute(records: DataFrame) -> dict[str, DataFrame]:
        return {"decoded": decode_rows(records), "quarantine": undecodable_records(records)}

    sink = KeyedBatches(out_dir, "key", compute, {"decoded": "key_text", "quarantine": "key"})
    src = landing_stream(spark, root, "video_events", max_files_per_trigger)
    return _start_keyed(src, sink, out_dir, "decode_video_events", available_now)


# -------------------------------------------------------------- forward ----

def forward_rows(decoded: DataFrame, keyword_id: str = "1") -> DataFrame:
    """Messages of one keyword reshaped for the forward endpoint, one per message key."""
    once = first_per_key(decoded)
    passing = once.where(F.col("msg.keyword_id") == F.lit(keyword_id))
    return passing.select(
        composite_key("msg.search_id", "msg.id").alias("id"),
        *[F.col(f"msg.{c}").alias(c) for c in FORWARD_FIELDS], "key_text")


def start_video_forward(spark: SparkSession, root: str, out_dir: str, transport=None,
                        keyword_id: str = "1", available_now: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Forward new sightings of one keyword to an HTTP endpoint, one receipt per delivery.

    A message is delivered once per message key: a key that an earlier batch
    forwarded is not posted again, nor is one that this batch has a receipt for,
    so restarts and replays add no duplicate deliveries.  A failed POST gets a
    receipt with ``ok`` false and is not retried.
    """
    receipts_dir = os.path.join(out_dir, "receipts")

    def compute(records: DataFrame) -> dict[str, DataFrame]:
        return {"forwarded": forward_rows(decode_records(records), keyword_id)}

    def deliver(landed: DataFrame, batch_id: int) -> None:
        session = landed.sparkSession
        rows = read_batch(session, output_path(out_dir, "forwarded"), batch_id)
        if rows is None:
            return
        sent = forward_rows(decode_records(landed.where(~F.col(FRESH))), keyword_id).select("key_text")
        receipts = read_batch(session, receipts_dir, batch_id)
        if receipts is not None:
            sent = sent.unionByName(receipts.select(F.col("delivery_id").alias("key_text")))
        body = F.to_json(F.struct("id", *FORWARD_FIELDS), {"ignoreNullFields": "false"})
        pending = rows.join(sent, "key_text", "left_anti").select(F.col("key_text").alias("delivery_id"), body.alias("body"))
        post_json(pending, transport, channel="forward").write.mode("append").parquet(
            os.path.join(receipts_dir, f"{BATCH}={batch_id}"))

    sink = KeyedBatches(out_dir, "key", compute, {"forwarded": "key_text"}, after=deliver)
    src = landing_stream(spark, root, "video_events", max_files_per_trigger)
    return _start_keyed(src, sink, out_dir, "video_forward", available_now)


def video_forward_stream(spark: SparkSession, root: str, transport=None) -> DataFrame:
    """Forwarded rows for keyword 1 after streaming everything landed."""
    out = _fresh_dir(spark, "video_forward")
    _run(start_video_forward(spark, root, out, transport, available_now=True))
    empty = forward_rows(decode_records(read_table(spark, root, "video_events").limit(0)))
    return _result(spark, out, "forwarded", empty).select("id", *FORWARD_FIELDS)


def delivery_receipts(spark: SparkSession, root: str, transport=None,
                      run_date=None, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Receipts of delivering forwarded sightings and one day's digest rows over HTTP.

    Every row is sent once, while this function runs; the returned table is
    what was written then, so reading it sends nothing.  Without a transport no
    endpoint is configured: every receipt then records that nothing was sent,
    so the table still lists each delivery owed.
    """
    out = _fresh_dir(spark, "deliveries")
    _run(start_video_forward(spark, root, out, transport, available_now=True))
    rows = digest_payloads(daily_digest(spark, root, run_date, top_n))
    bodies = rows.where(F.col("channel") == "http").select(
        F.get_json_object("body", "$.id").alias("delivery_id"), "body")
    digest = os.path.join(out, "digest_receipts")
    receipts = post_json(bodies, transport, channel="digest")
    receipts.write.parquet(digest)
    sent = spark.read.schema(receipts.schema).parquet(digest)
    forwarded = read_batches(spark, os.path.join(out, "receipts"))
    return sent if forwarded is None else sent.unionByName(forwarded.drop(BATCH))


# ----------------------------------------------------- stateful streams ----

def start_latest_statistics(spark: SparkSession, root: str, out_dir: str,
                            available_now: bool = False,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running current statistics row per video, kept in the streaming state store.

    The state per video is the maximum of (landing time, created_at, id, counts),
    so repeats and late older landings never change it.
    """
    src = landing_stream(spark, root, "statistics_history", max_files_per_trigger)
    src = src.where(F.col("video_id").isNotNull() & F.col("_timestamp").isNotNull())
    cur = src.groupBy("video_id").agg(F.max(F.struct(
        "_timestamp", "created_at", "id",
        coerce_count("view_count").alias("view_count"),
        coerce_count("like_count").alias("like_count"),
        coerce_count("comment_count").alias("comment_count"))).alias("cur"))
    path = output_path(out_dir, "latest_statistics")
    _use_disk_backed_state(spark)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return _start(cur, sink, out_dir, "latest_statistics", available_now, output_mode="update")


def latest_statistics_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current statistics row per video after streaming everything landed."""
    out = _fresh_dir(spark, "latest_statistics")
    _run(start_latest_statistics(spark, root, out, available_now=True))
    t = greatest_values(spark, out, "latest_statistics", ["video_id"], ["cur"])
    if t is None:
        t = spark.createDataFrame([], "video_id string, cur struct<_timestamp:bigint,created_at:string,"
                                      "id:string,view_count:bigint,like_count:bigint,comment_count:bigint>")
    return t.select("video_id", "cur.id", "cur.created_at", "cur._timestamp", "cur.view_count",
                    "cur.like_count", "cur.comment_count")


def start_hourly_keyword_sightings(spark: SparkSession, root: str, out_dir: str,
                                   available_now: bool = False,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Distinct sighting keys per keyword and UTC hour of ``created_at``, late records included.

    Deduplication by (keyword, hour, key) and the per-group counts live in the
    state store; every batch writes the counts it raised.
    """
    src = landing_stream(spark, root, "video_events", max_files_per_trigger)
    decoded = decode_records(src)
    created = parse_utc_text(F.col("msg.created_at"))
    rows = decoded.select(F.col("msg.keyword_id").alias("keyword_id"),
                          F.date_trunc("hour", created).alias("window_start"), "key_text")
    rows = rows.where(F.col("keyword_id").isNotNull() & F.col("window_start").isNotNull())
    counts = rows.dropDuplicates(["keyword_id", "window_start", "key_text"]) \
        .groupBy("keyword_id", "window_start").agg(F.count(F.lit(1)).alias("sightings"))
    path = output_path(out_dir, "hourly_sightings")
    _use_disk_backed_state(spark)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return _start(counts, sink, out_dir, "hourly_keyword_sightings", available_now,
                  output_mode="update")


def hourly_keyword_sightings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly distinct sightings per keyword after streaming everything landed."""
    out = _fresh_dir(spark, "hourly_keyword_sightings")
    _run(start_hourly_keyword_sightings(spark, root, out, available_now=True))
    t = greatest_values(spark, out, "hourly_sightings", ["keyword_id", "window_start"], ["sightings"])
    if t is None:
        t = spark.createDataFrame([], "keyword_id string, window_start timestamp, sightings bigint")
    return t.select("keyword_id", "window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "sightings")

