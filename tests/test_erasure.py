"""Erased videos leave every table, and nothing else changes."""

from __future__ import annotations

import json

import pytest
from compare import data_dir

from sightline.plans import erasure
from sightline.session import ship_package
from sightline.sources.tables import read_table



def items_of(payload):
    return (json.loads(payload).get("items") or []) if payload else []


def video_of(item):
    return (item.get("id") or {}).get("videoId")


def event_video(value):
    try:
        return json.loads(value)["video_id"]
    except (TypeError, ValueError, KeyError):
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erased_videos_leave_every_table(spark, scale, tmp_path):
    root, out, again = data_dir(scale), str(tmp_path / "a"), str(tmp_path / "b")
    known = [r[0] for r in read_table(spark, root, "video_history").select("video_id").distinct().orderBy("video_id").collect()]
    gone = set(known[::3])
    report = {r["table_name"]: tuple(r)[1:] for r in erasure.video_erasure(spark, root, gone, out).collect()}
    assert len(report) == 9 and all(before - removed == after for before, removed, after in report.values())

    for name in erasure.VIDEO_TABLES:
        rows = [r["video_id"] for r in read_table(spark, root, name, ["video_id"]).collect()]
        left = [r["video_id"] for r in read_table(spark, out, name, ["video_id"]).collect()]
        assert sorted(left) == sorted(v for v in rows if v not in gone)
        assert report[name] == (len(rows), len(rows) - len(left), len(left))

    events = [r["value"] for r in read_table(spark, root, "video_events", ["value"]).collect()]
    kept = [r["value"] for r in read_table(spark, out, "video_events", ["value"]).collect()]
    assert sorted(map(str, kept)) == sorted(str(v) for v in events if event_video(v) not in gone)

    def pages(folder, without=frozenset()):
        found = []
        for r in read_table(spark, folder, "search_pages").collect():
            page = json.loads(r["payload"]) if r["payload"] else None
            if page and page.get("items"):
                page["items"] = [i for i in page["items"] if video_of(i) not in without]
            found.append((r["request_id"], r["page_no"], str(r["fetched_at"]), json.dumps(page, sort_keys=True), r["error"] or ""))
        return sorted(found)

    assert pages(out) == pages(root, gone)
    assert report["search_pages"][1] > 0 and report["stored_assets"][1] >= 0
    assert {r["rows_removed"] for r in erasure.video_erasure(spark, out, gone, again).collect()} == {0}


def test_an_image_that_another_video_shows_stays(spark, tables):
    fetches = [("a", "v1", 200, bytearray(b"one")), ("b", "v1", 200, bytearray(b"both")), ("c", "v2", 200, bytearray(b"both")),
               ("d", "v2", 404, None)]
    columns = "fetch_id string, video_id string, status int, content binary"
    more = ", search_id string, content_id string, image_type string, image_url string, content_type string, fetched_at timestamp"
    images = spark.createDataFrame([(*f, *[None] * 6) for f in fetches], columns + more)
    hashes = {r["content"].decode(): r["h"] for r in images.where("content is not null").selectExpr("content", "sha2(content, 256) h").collect()}
    stored = spark.createDataFrame([(h,) for h in [*hashes.values(), "other"]], "image_hash string")
    gone = spark.createDataFrame([("v1",)], "video_id string")
    left = {r[0] for r in erasure._cleaned_assets(stored, images, gone).collect()}
    assert left == {hashes["both"], "other"}


# Made-up payloads: numbers spelled in several ways, items that are no objects, a copy of the items, single quotes.
PAYLOADS = [
    ('{"n": 1.0, "items": [{"id": {"videoId": "a"}}, {"id": {"videoId": "b"}, "x": 1e3}], "z": 1e3}',
     '{"n": 1.0, "items": [{"id": {"videoId": "b"}, "x": 1e3}], "z": 1e3}'),
    (' { "items" : [ {"id": {"videoId": "a"}} ] } ', ' { "items" : [] } '),
    ('{"items":["7",null,{"id":"a"},{"id":{"videoId":"a"}}],"k":"],}"}', '{"items":["7",null,{"id":"a"}],"k":"],}"}'),
    ('{"copy":[{"id":{"videoId":"a"}}],"items":[{"id":{"videoId":"a"}}]}', '{"copy":[{"id":{"videoId":"a"}}],"items":[]}'),
    ("{'items':[{'id':{'videoId':'a'}}],'k':'v'}", '{"items":[],"k":"v"}'),
    ('{"items":[{"id":{"videoId":"b"}}],"n":1.0}', '{"items":[{"id":{"videoId":"b"}}],"n":1.0}')]


def test_other_values_of_a_cut_page_keep_their_spelling(spark, tables):
    schema = "request_id string, page_no int, fetched_at string, payload string"
    root = tables(search_pages=([(str(n), 1, "t", payload) for n, (payload, _) in enumerate(PAYLOADS)], schema))
    gone = spark.createDataFrame([("a",)], "video_id string")
    ship_package(spark)
    cleaned = erasure._cleaned_search_pages(spark.read.parquet(f"{root}/search_pages.parquet"), gone)
    got = {int(r["request_id"]): r["payload"] for r in cleaned.collect()}
    assert got == {n: want for n, (_, want) in enumerate(PAYLOADS)}


@pytest.mark.parametrize("payload", ["", "[]", "{", '{"items":[', '{"items":[1', '{"a"', "null"])
def test_broken_payloads_end_in_an_error(payload):
    with pytest.raises(ValueError):
        erasure.cut_items(payload, {"a"})
