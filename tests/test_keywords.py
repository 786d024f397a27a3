"""Keyword planning against a plain greedy choice and hand-written tags."""

from __future__ import annotations

import json
import random

import pytest
from compare import data_dir

from sightline.plans import keywords

PAGES = ("request_id string, search_id string, content_id string, video_id string, fetched_at timestamp, "
         "payload string, error string")


def greedy(found):
    """Choose the keyword that adds most, again and again."""
    left, seen, rows = dict(found), set(), {}
    while left:
        best = min(left, key=lambda k: (-len(left[k] - seen), k))
        added = len(left.pop(best) - seen)
        seen |= found[best]
        rows[best] = (len(rows) + 1, len(found[best]), added, len(seen))
    return rows


def order_of(spark, root):
    return {r["keyword_id"]: tuple(r)[1:] for r in keywords.keyword_cover_order(spark, root).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_cover_order_is_the_greedy_order(spark, tables, seed):
    rng = random.Random(seed)
    found = {str(k): {f"v{rng.randrange(150)}" for _ in range(rng.choice([1, 3, 9, 9, 30]))} for k in range(60)}
    rows = [(k, v) for k, videos in found.items() for v in videos]
    assert order_of(spark, tables(video_history=(rows + rows[:20], "keyword_id string, video_id string"))) == greedy(found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cover_order_of_the_landed_history(spark, scale):
    root = data_dir(scale)
    found = {}
    for r in spark.read.parquet(f"{root}/video_history.parquet").select("keyword_id", "video_id").distinct().collect():
        found.setdefault(r["keyword_id"], set()).add(r["video_id"])
    assert order_of(spark, root) == greedy(found)


def test_no_history_gives_no_order(spark, tables):
    assert order_of(spark, tables(video_history=([], "keyword_id string, video_id string"))) == {}


def test_suggested_tags(spark, tables):
    def page(request, video, tags, channel="c1", error=None):
        item = {"snippet": {"tags": tags, "channelId": channel}}
        return (request, "s", "i", video, None, None if error else json.dumps({"items": [item]}), error)

    pages = [page("1", "v1", ["old"]), page("2", "v1", [" Otter ", "otter", "Sea  lion", "", None, "SEAL"]),
             page("3", "v2", ["OTTER"], None), page("4", "v3", ["otter"], "c2"), page("5", "v3", [], error="quota"),
             page("6", "v4", None)]
    root = tables(metadata_pages=(pages + pages[:1], PAGES), search_keywords=([(" *Seal*",)], "keyword string"))
    got = {tuple(r) for r in keywords.keyword_suggestions(spark, root).collect()}
    assert got == {("otter", 3, 2), ("sea  lion", 1, 1)}
