"""Erasing videos from every stored table, for takedowns and for videos that are gone."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.plans.assets import successful_fetches
from sightline.plans.events import is_json_object, value_text
from sightline.plans.metadata import unavailable_videos
from sightline.session import checkpoint_root, scratch_path, ship_package
from sightline.sources.tables import read_table, table_path

# Tables whose rows each belong to one video.
VIDEO_TABLES = ("metadata_pages", "comment_pages", "image_fetches", "video_history", "statistics_history",
                "topic_history")
PAGE_KEY = ("request_id", "page_no", "fetched_at")

# Rows of so many characters as JSON take up to some 150 MB in a join's hash table.
BROADCAST_CHARS = 32_000_000


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, checkpointed and, if they fit in memory, broadcast in every join.

    Stored tables are then cleaned where they are read.  Spark alone judges the
    size of ``rows`` by the tables that they come from, and shuffles all
    payloads and images to find a few videos.
    """
    rows = rows.checkpoint()
    chars = rows.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(rows) if chars <= BROADCAST_CHARS else rows


def _skip(text: str, at: int, marks: str = " \t\r\n") -> int:
    while text[at:at + 1] and text[at] in marks:
        at += 1
    return at


def _shows(item: object, gone: set[str]) -> bool:
    found = item.get("id") if isinstance(item, dict) else None
    video = found.get("videoId") if isinstance(found, dict) else None
    return (video if isinstance(video, str) else json.dumps(video)) in gone if video is not None else False


def cut_items(payload: str, gone: set[str]) -> str:
    """The text of a search payload without the items of the videos in ``gone``.

    All other text stays as it is, so numbers keep their spelling.  Raises
    ValueError when the payload is no JSON object.
    """
    value_at = json.JSONDecoder(strict=False).raw_decode
    out, copied = [], 0
    at = _skip(payload, 0)
    if payload[at:at + 1] != "{":
        raise ValueError("not a JSON object")
    at = _skip(payload, at + 1)
    while payload[at:at + 1] != "}":
        name, at = value_at(payload, at)
        at = _skip(payload, at, " \t\r\n:")
        if name == "items" and payload[at:at + 1] == "[":
            out.append(payload[copied:at + 1])
            kept, at = [], _skip(payload, at + 1)
            while payload[at:at + 1] != "]":
                item, end = value_at(payload, at)
                if not _shows(item, gone):
                    kept.append(payload[at:end])
                at = _skip(payload, end, " \t\r\n,")
            out.append(",".join(kept))
            copied, at = at, at + 1
        else:
            at = value_at(payload, at)[1]
        at = _skip(payload, at, " \t\r\n,")
    return "".join([*out, payload[copied:]])


def _cut_all(payloads: pd.Series, gone: pd.Series) -> pd.Series:
    def cut(payload, videos):
        try:
            return None if payload is None else cut_items(payload, set(videos))
        except ValueError:
            return None
    return pd.Series([cut(p, g) for p, g in zip(payloads, gone, strict=True)], dtype=object)


def _without_items(payload: Column, gone: Column) -> Column:
    """``payload`` without the items of the videos in ``gone`` (null: nothing to cut, gives null).

    Spark reads some texts that are not strict JSON, such as single-quoted ones;
    those are written anew from their values.
    """
    def kept(item: Column) -> Column:
        return ~F.coalesce(F.array_contains(gone, F.try_variant_get(item, "$.id.videoId", "string")), F.lit(False))

    # Only payloads with something to cut travel to Python.
    cut = F.pandas_udf(_cut_all, "string")(F.when(gone.isNotNull(), payload), gone)
    fields = F.from_json(payload, "map<string,variant>")
    items = F.filter(F.from_json(payload, "items array<variant>")["items"], kept)
    anew = F.to_json(F.transform_values(
        fields, lambda name, value: F.when(name == "items", F.parse_json(F.to_json(items))).otherwise(value)))
    return F.when(gone.isNotNull(), F.coalesce(cut, anew))


def _cleaned_search_pages(pages: DataFrame, gone: DataFrame) -> DataFrame:
    found = F.transform(F.from_json("payload", "items array<string>")["items"],
                        lambda item: F.get_json_object(item, "$.id.videoId"))
    hits = pages.select(*PAGE_KEY, F.explode(found).alias("video_id")).join(gone, "video_id", "left_semi")
    per_page = _broadcast_if_small(hits.groupBy(*PAGE_KEY).agg(F.collect_set("video_id").alias("_gone")))
    cut = F.coalesce(_without_items(F.col("payload"), F.col("_gone")), F.col("payload"))
    return pages.join(per_page, list(PAGE_KEY), "left").withColumn("payload", cut).select(*pages.columns)


def _cleaned_events(events: DataFrame, gone: DataFrame) -> DataFrame:
    text = value_text()
    named = events.withColumn("_video", F.when(is_json_object(text), F.from_json(text, "video_id string")["video_id"]))
    return named.join(gone, F.col("_video") == gone["video_id"], "left_anti").select(*events.columns)


def _cleaned_assets(stored: DataFrame, fetches: DataFrame, gone: DataFrame) -> DataFrame:
    """Stored images but for those that only erased videos showed."""
    shown = successful_fetches(fetches).select("video_id", "image_hash").join(
        gone.withColumn("_gone", F.lit(True)), "video_id", "left")
    unused = shown.groupBy("image_hash").agg(F.count_if(F.col("_gone").isNull()).alias("n")).where("n = 0")
    return stored.join(unused, "image_hash", "left_anti").select(*stored.columns)


def cleaned_tables(spark: SparkSession, root: str, gone: DataFrame) -> dict[str, DataFrame]:
    """Every stored table without the videos in ``gone`` (one column, ``video_id``)."""
    tables = {}
    for name in VIDEO_TABLES:
        table = read_table(spark, root, name)
        tables[name] = table.join(gone, "video_id", "left_anti").select(*table.columns)
    return tables | {
        "video_events": _cleaned_events(read_table(spark, root, "video_events"), gone),
        "search_pages": _cleaned_search_pages(read_table(spark, root, "search_pages"), gone),
        "stored_assets": _cleaned_assets(read_table(spark, root, "stored_assets"),
                                         read_table(spark, root, "image_fetches"), gone)}


def _stored_rows(spark: SparkSession, root: str, name: str) -> int:
    """Rows of a table; of search pages, the items in them."""
    if name != "search_pages":
        return read_table(spark, root, name).count()
    items = F.size(F.from_json("payload", "items array<string>")["items"])
    return read_table(spark, root, name, ["payload"]).agg(F.sum(F.greatest(items, F.lit(0)))).first()[0] or 0


def video_erasure(spark: SparkSession, root: str, video_ids: Iterable[str] | DataFrame | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Write a copy of the nine stored tables without the given videos; report what each table lost.

    ``video_ids`` (a list, or a table with that column) defaults to the videos
    that the remote service no longer returns.  The given tables stay as they
    are: the copies go to ``out_dir``, which must not hold these tables yet, or
    to a new folder below the shared checkpoint folder.
    """
    checkpoint_root(spark)
    ship_package(spark)
    if video_ids is None:
        video_ids = unavailable_videos(spark, root)
    elif not isinstance(video_ids, DataFrame):
        video_ids = spark.createDataFrame([(v,) for v in video_ids], "video_id string")
    gone = _broadcast_if_small(video_ids.select("video_id").distinct())
    out_dir = out_dir or scratch_path(spark, "erasure", uuid.uuid4().hex)
    report = []
    for name, table in cleaned_tables(spark, root, gone).items():
        table.write.parquet(table_path(out_dir, name))
        before, after = _stored_rows(spark, root, name), _stored_rows(spark, out_dir, name)
        report.append((name, before, before - after, after))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long, rows_after long")
