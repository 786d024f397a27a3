"""Ingestion semantics on small literal landings: rejects, parts, threads, assets, quota, ids."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from sightline.streaming import jobs as streams

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 20, 6, 0, 0, tzinfo=UTC)

PAGES = ("request_id string, keyword_id string, requested_at timestamp, page_no int, fetched_at timestamp, "
         "payload string, error string")
KEYWORDS = ("keyword_id string, keyword string, relevance_language string, region_code string, "
            "max_results int, safe_search string, topic string")
META = ("request_id string, search_id string, content_id string, video_id string, fetched_at timestamp, "
        "payload string, error string")
CPAGES = ("request_id string, search_id string, content_id string, video_id string, page_no int, "
          "fetched_at timestamp, payload string, error string")
FETCHES = ("fetch_id string, search_id string, content_id string, video_id string, image_type string, "
           "image_url string, status int, content_type string, content binary, fetched_at timestamp")
STORED = "image_hash string, content_type string, size_bytes bigint, stored_at timestamp"
EVENTS = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
          "timestamp_type int")


def hit(video_id="v1", thumbs=True, high=True):
    item = {"etag": "e", "id": {"kind": "video"}, "snippet": {"title": "T", "channelId": "ch"}}
    if video_id is not None:
        item["id"]["videoId"] = video_id
    else:
        item["id"]["channelId"] = "chX"
    if thumbs:
        item["snippet"]["thumbnails"] = {"default": {"url": "d"}}
        if high:
            item["snippet"]["thumbnails"]["high"] = {"url": "h"}
    return item


def page(rid, no, items=None, error=None, kid="1", fetched=None):
    payload = None if error else json.dumps({"items": items or []})
    return (rid, kid, T0, no, fetched or T0 + dt.timedelta(seconds=no), payload, error)


KW = [("1", "alpha", "en", "US", 50, "none", "Climate Change")]


def meta_item(duration="PT4M13S", stats=None, topics=True, loc=None):
    item = {"id": "v1", "contentDetails": {"duration": duration, "regionRestriction": {"x": 1},
                                           "contentRating": {}, "licensedContent": True},
            "snippet": {"title": "T", "categoryId": "10", "defaultAudioLanguage": "en"},
            "status": {"privacyStatus": "public"},
            "statistics": stats if stats is not None else {"viewCount": "1", "likeCount": "2",
                                                           "commentCount": "3", "favoriteCount": "0"}}
    if topics:
        item["topicDetails"] = {"topicCategories": ["u1", "u2", "u1"]}
    if loc is not None:
        item["localizations"] = loc
    return item


def meta_row(rid, items, cid="c1", error=None):
    payload = None if error else json.dumps({"items": items})
    return (rid, "s1", cid, "v1", T0, payload, error)


def comment(cid, text="hello", parent=None):
    sn = {"videoId": "v1", "textDisplay": text, "textOriginal": text, "authorDisplayName": "@a",
          "authorChannelId": {"value": "secret"}, "likeCount": 1, "publishedAt": "2026-11-19T10:00:00Z",
          "canRate": True}
    if parent:
        sn["parentId"] = parent
    return {"id": cid, "etag": "e" + cid, "snippet": sn}


def thread(tid, etag=True, replies=2, total=None):
    t = {"id": tid, "snippet": {"videoId": "v1", "channelId": "ch", "topLevelComment": comment(tid),
                                "canReply": True, "totalReplyCount": total if total is not None else replies,
                                "isPublic": True}}
    if etag:
        t["etag"] = "t" + tid
    if replies:
        t["replies"] = {"comments": [comment(f"{tid}.{i}", parent=tid) for i in range(replies)]}
    return t


def cpage(rid, no, threads=None, error=None, cid="c1"):
    payload = None if error else json.dumps({"items": threads or []})
    return (rid, "s1", cid, "v1", no, T0 + dt.timedelta(seconds=no), payload, error)


def fetch(fid, url, status, content, vid="v1", t=0, itype="snippethq"):
    return (fid, "s1", "c" + fid, vid, itype, url, status, "image/jpeg", content,
            T0 + dt.timedelta(minutes=t))


def event(off, value, part=0, key=None):
    v = value if isinstance(value, (bytes, type(None))) else json.dumps(value).encode()
    k = (key or f"s|{off}").encode()
    return (k, v, "videos", part, off, T0 + dt.timedelta(seconds=off), 0)


def ev(kid, **extra):
    base = {"search_id": "s", "id": "i", "video_id": "v", "image_url": "x", "description": "d"}
    base.update(extra)
    if kid != "absent":
        base["keyword_id"] = kid
    return base


def test_streams_with_nothing_to_write_return_empty_tables(spark, tables):
    rows = [event(1, ev("2", id="a")), event(2, ev("01", id="b"))]
    root = tables(video_events=(rows, EVENTS))
    got = streams.video_forward_stream(spark, root)
    assert got.count() == 0
    assert got.columns == ["id", "video_id", "data_owner", "relevance_language", "title", "description",
                           "image_url", "video_url", "publish_time", "keyword", "keyword_id"]
