"""Crawls that stop and go on, against one that runs through."""

from __future__ import annotations

import json
import os

import pytest
from compare import data_dir

from sightline.plans import crawl
from sightline.sources.tables import read_table


class Threads:
    """Made-up service: request r0 has 1 page, r1 has 2 and so on; r3 fails on its third page."""

    def __init__(self, log, quota=1_000):
        self.log, self.quota = log, quota

    def get_page(self, kind, params, page_token):
        self.quota -= 1
        if self.quota < 0:
            return None, "quota exceeded"
        request, page = params["id"], int(page_token or 1)
        with open(self.log, "a") as log:
            log.write(f"{request} {page}\n")
        if (request, page) == (3, 3):
            return None, "500: gone"
        return json.dumps({"items": [0] * page} | ({"nextPageToken": str(page + 1)} if page <= request else {})), None


EXPECTED = sorted((f"r{i}", page) for i in range(7) for page in range(1, i + 2) if (i, page) != (3, 4))


def pages_of(found):
    return sorted((p["request_id"], p["page_no"]) for p in found.collect())


def plain_crawl(rows):
    """Pages of landed requests, followed one by one."""
    latest = {}
    for r in sorted(rows, key=lambda r: r["fetched_at"]):
        latest[r["request_id"], r["page_no"]] = r
    found = []
    for request in {r["request_id"] for r in rows}:
        page, token = 1, None
        while r := latest.get((request, page)):
            doc = json.loads(r["payload"] or "{}")
            found.append((request, page, token, len(doc.get("items") or []), r["error"]))
            token = doc.get("nextPageToken")
            if r["error"] is not None or r["payload"] is None or not token:
                break
            page += 1
    return found


@pytest.mark.parametrize("scale,pages", [("sf0.01", 50), ("sf0.01", 4), ("odd", 50)])
def test_landed_pages_answer_for_the_service(spark, scale, pages):
    root = data_dir(scale)
    expected = [(name, *page) for name in ("search_pages", "comment_pages")
                for page in plain_crawl(read_table(spark, root, name).where("request_id is not null").collect())]
    found = crawl.resumable_crawl(spark, root, pages_per_round=pages).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
