"""Jobs that watch the landing zone, on small tables with the rows they must return."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from test_digest_edges import STATS, ms, stat
from test_ingest_edges import CPAGES, EVENTS, FETCHES, META, PAGES, T0, hit, page
from test_worked_examples import rows

from sightline.catalog import JOBS

DAY = T0.date()


def answer(request, content_id, hours=0, items=None, error=None):
    payload = None if error else json.dumps({"items": items or []})
    return (request, "s", content_id, "v", T0 + dt.timedelta(hours=hours), payload, error)


def sighting(offset, key, content_id):
    value = json.dumps({"id": content_id, "video_id": "v", "search_id": "s"})
    return (bytearray(key.encode()), bytearray(value.encode()), "videos", 0, offset, T0, 0)


@pytest.fixture
def landed(tables):
    """Two sightings, one of them published twice; the second got no metadata and no image."""
    def image(fetch, content_id, status):
        return (fetch, "s", content_id, "v", "high", "https://images.example/1", status, None, bytearray(b"x"), T0)

    item = {"id": "v", "snippet": {"title": None, "tags": ["x"]}}
    return tables(
        search_pages=([page("r1", 1, [hit("v")]), page("r1", 1, [hit("v")]), page("r1", 2, error="Quota exceeded")], PAGES),
        metadata_pages=([answer("m1", "i1", items=[item]), answer("m1", "i1", items=[item]),
                         answer("m2", "i2", error="no route")], META),
        comment_pages=([("c1", "s", "i1", "v", 1, T0, '{"items": []}', None),
                        ("c2", "s", "i2", "v", 1, T0, '{"items": []}', None)], CPAGES),
        image_fetches=([image("f1", "i1", 200), image("f2", "i2", 404)], FETCHES),
        video_events=([sighting(0, "k1", "i1"), sighting(1, "k1", "i1"), sighting(2, "k2", "i2")], EVENTS))


def test_count_texts_by_outcome(spark, tables):
    texts = ["5", "-7", "5.5", " ", "many", "5\n", None]
    history = [stat("v", ms(n), text, rid=f"c{n}") for n, text in enumerate(texts)]
    found = JOBS["count_parse_quality"](spark, tables(statistics_history=(history, STATS)))
    assert rows(found.where("column_name = 'view_count'"), "class rows") == [
        ("empty", 1), ("integer", 2), ("junk", 2), ("null", 1), ("numeric", 1)]
