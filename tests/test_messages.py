"""Enrichment messages of small landed pages, and of all landed tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sightline.plans import  messages

AT = dt.datetime(2026, 11, 2, 3, 4, 5)
LINEAGE = {"id": "i1", "search_id": "s1", "video_id": "v1", "data_owner": "LAB", "created_at": "2026-11-02T03:04:05Z"}


def landing(tables):
    item = {"snippet": {"title": "A", "tags": ["b", None, "b"], "newField": {"deep": [1, "x"]}, "id": "not ours"},
            "localizations": {"en-US": {"title": "T"}, "id": {"title": None, "description": "D"}},
            "statistics": {"viewCount": "x"}}
    page = ("r1", "s1", "i1", "v1", AT, json.dumps({"items": [item]}), None)
    thread = {"id": "t1", "etag": "e", "snippet": {"videoId": "v1", "canReply": True}}
    crawl = ("r2", "s1", "i1", "v1", 1, AT, json.dumps({"items": [thread]}), None)
    image = ("f1", "s1", "i1", "v1", "default", "u", 200, "image/png", bytearray(b"x"), AT)
    ids = "request_id string, search_id string, content_id string, video_id string"
    return tables(
        metadata_pages=([page], f"{ids}, fetched_at timestamp, payload string, error string"),
        comment_pages=([crawl], f"{ids}, page_no int, fetched_at timestamp, payload string, error string"),
        image_fetches=([image], "fetch_id string, search_id string, content_id string, video_id string, image_type string, "
                                "image_url string, status int, content_type string, content binary, fetched_at timestamp"))


def test_a_rerun_replaces_its_messages(spark, tables, tmp_path):
    root, target = landing(tables), str(tmp_path / "topics")
    for _ in range(2):
        messages.publish_enrichment(spark, root, target, "a")
    assert spark.read.json(target).count() == 4
