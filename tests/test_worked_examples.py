"""Worked examples: small tables with the rows that each job must return, written by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from test_digest_edges import STATS, TOPICS, VIDEO, ms, stat, topic, url

from sightline.catalog import JOBS

D15, D16 = dt.date(2026, 11, 15), dt.date(2026, 11, 16)


def sighted(video_id, sighting, keyword_id, run, day):
    """A sighting at 10:00 of the day, landed at once; published at 09:00 on the 15th."""
    row = dict.fromkeys([c.split()[0] for c in VIDEO.split(", ")])
    row |= {"video_id": video_id, "id": sighting, "keyword_id": keyword_id, "search_id": run, "channel_id": "ch",
            "topic": "Climate Change", "created_at": f"{day}T10:00:00Z", "published_at": "2026-11-15T09:00:00Z",
            "_timestamp": ms(10, (day - D15).days)}
    return tuple(row.values())


@pytest.fixture
def histories(tables):
    return tables(
        video_history=([sighted("a", "a1", "1", "r1", D15), sighted("b", "b1", "1", "r1", D15),
                        sighted("a", "a2", "2", "r2", D16), sighted("c", "c1", "2", "r2", D16)], VIDEO),
        statistics_history=([stat("a", ms(11), "10", "1", "1", rid="a1"), stat("b", ms(11), "7", "0", "0", rid="b1"),
                             stat("a", ms(11, 1), "25", "2", "3", rid="a2"),
                             stat("z", ms(11), "1", "0", "0", rid="lost")], STATS),
        topic_history=([topic("a", ms(12), [url("Film"), url("Music")], "a1"),
                        topic("b", ms(12), [url("Music")], "b1"),
                        topic("a", ms(12, 1), [url("Film")], "a2")], TOPICS))


HISTORY_EXAMPLES = {
    "last_seen": ({}, "video_id last_video_ms last_statistics_ms last_topic_ms", [
        ("a", ms(10, 1), ms(11, 1), ms(12, 1)), ("b", ms(10), ms(11), ms(12)), ("c", ms(10, 1), None, None),
        ("z", None, ms(11), None)]),
    "relevant_topics": ({"denylist": ["Music"]}, "video_id relevant", [("a", True), ("b", False)]),
    "topic_labels": ({}, "video_id label", [("a", "Film"), ("b", "Music")]),
    "engagement_scores": ({}, "video_id view_count score", [("a", 25, 30), ("b", 7, 7), ("z", 1, 1)]),
    "lineage_orphans": ({}, "source id video_id rows", [("statistics_history", "lost", "z", 1)]),
    "daily_engagement_growth": ({}, "video_id day view_count previous_day views_gained", [
        ("a", D15, 10, None, None), ("a", D16, 25, D15, 15), ("b", D15, 7, None, None), ("z", D15, 1, None, None)]),
    "topic_category_trends": ({}, "day label videos", [(D15, "Film", 1), (D15, "Music", 2), (D16, "Film", 1)]),
    "keyword_top_videos": ({"k": 1}, "keyword_id rank video_id score", [("1", 1, "a", 30), ("2", 1, "a", 30)]),
    "keyword_yield": ({}, "keyword_id day runs sightings videos new_videos", [
        ("1", D15, 1, 2, 2, 2), ("2", D16, 1, 2, 2, 1)]),
    "keyword_overlap": ({}, "keyword_a keyword_b shared combined jaccard", [("1", "2", 1, 3, 1 / 3)]),
    "video_discovery": ({}, "video_id sightings keywords discovery_lag_s", [
        ("a", 2, 2, 3600), ("b", 1, 1, 3600), ("c", 1, 1, 90_000)]),
    "channel_daily_reach": ({}, "channel_id day videos sightings keywords", [("ch", D15, 2, 2, 1), ("ch", D16, 2, 2, 1)]),
    "channel_keyword_reach": ({}, "channel_id keywords runs", [("ch", 2, 2)]),
    "digest_day_over_day": ({"denylist": ["Other"]}, "digest_date video_id status rank previous_rank", [
        (D16, "a", "stayed", 1, 1), (D16, "b", "dropped", None, 2)]),
    "digest_topic_mix": ({"denylist": ["Other"]}, "digest_date topic rows share", [
        (D15, "Climate_Change", 2, 1.0), (D16, "Climate_Change", 1, 1.0)]),
}


def rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns.split()).collect()), key=repr)


@pytest.mark.parametrize("job", HISTORY_EXAMPLES)
def test_history_job(spark, histories, job):
    parameters, columns, expected = HISTORY_EXAMPLES[job]
    assert rows(JOBS[job](spark, histories, **parameters), columns) == sorted(expected, key=repr)
