"""Digest semantics on small literal histories: window bounds, ties, topics and counts."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sightline.functions.columns import TOPIC_URL_PREFIX
from sightline.plans import digest

VIDEO = ("video_id string, data_owner string, created_at string, keyword string, keyword_id string, "
         "topic string, search_id string, relevance_language string, region_code string, id string, "
         "title string, description string, published_at string, publish_time string, image_url string, "
         "video_url string, channel_id string, channel_title string, live_broadcast_content string, "
         "_timestamp bigint")
STATS = ("id string, search_id string, video_id string, data_owner string, created_at string, "
         "view_count string, like_count string, comment_count string, favorite_count string, "
         "view_count_num bigint, like_count_num bigint, comment_count_num bigint, "
         "favorite_count_num bigint, _timestamp bigint")
TOPICS = ("id string, search_id string, video_id string, data_owner string, created_at string, "
          "topic_categories array<string>, _timestamp bigint")

DAY = dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)
RUN = "2026-11-16"


def ms(hours: float = 0, day_offset: int = 0, extra_ms: int = 0) -> int:
    t = DAY + dt.timedelta(days=day_offset, hours=hours)
    return int(t.timestamp() * 1000) + extra_ms


def url(label: str) -> str:
    return TOPIC_URL_PREFIX + label


def video(vid, ts, created="2026-11-15T10:00:00Z", sid="s1", rid="c1", lang="en", topic="Climate Change",
          published="2026-11-01T00:00:00Z", description="d"):
    return (vid, "LAB", created, "kw", "1", topic, sid, lang, "US", rid, "t", description, published,
            published, "img", "url", "ch", "cht", "none", ts)


def stat(vid, ts, views="10", likes="1", comments="1", created="2026-11-15T10:00:00Z", rid="c1"):
    return (rid, "s1", vid, "LAB", created, views, likes, comments, "0", None, None, None, None, ts)


def topic(vid, ts, cats, rid="c1"):
    return (rid, "s1", vid, "LAB", "2026-11-15T10:00:00Z", cats, ts)


def run(tables, videos, stats, topics, **kw):
    root = tables(video_history=(videos, VIDEO), statistics_history=(stats, STATS),
                  topic_history=(topics, TOPICS))
    return root


def ids(df):
    return sorted(r["video_id"] for r in df.collect())


def test_seen_again_after_window_leaves_the_day_but_not_the_as_of_digest(spark, tables):
    # v1 is seen on the 15th and again on the 16th.
    v = [video("v1", ms(10)), video("v1", ms(10, 1)), video("v2", ms(11))]
    s = [stat("v1", ms(10)), stat("v1", ms(10, 1)), stat("v2", ms(11))]
    t = [topic("v1", ms(10), [url("Politics")]), topic("v1", ms(10, 1), [url("Politics")]),
         topic("v2", ms(11), [url("Politics")])]
    root = run(tables, v, s, t)
    assert ids(digest.daily_digest(spark, root, RUN)) == ["v2"]
    assert ids(digest.daily_digest_as_of(spark, root, RUN)) == ["v1", "v2"]


def test_window_bounds_are_inclusive_to_the_last_whole_second(spark, tables):
    # 00:00:00.000 and 23:59:59.000 are in; 23:59:59.001 is in no window.
    times = {"a": ms(0), "b": ms(24, extra_ms=-1000), "c": ms(24, extra_ms=-999)}
    v = [video(k, x) for k, x in times.items()]
    s = [stat(k, x) for k, x in times.items()]
    t = [topic(k, x, [url("Politics")]) for k, x in times.items()]
    root = run(tables, v, s, t)
    assert ids(digest.daily_digest(spark, root, RUN)) == ["a", "b"]
    assert sorted(r["video_id"] for r in digest.digest_backfill(spark, root).collect()) == ["a", "b"]


def test_statistics_ties_keep_latest_created_at_and_video_created_at_wins(spark, tables):
    # equal landing times; the later created_at is current; output created_at is the video's.
    v = [video("v1", ms(10), created="2026-11-15T09:00:00Z")]
    s = [stat("v1", ms(10), views="5", created="2026-11-15T08:00:00Z", rid="c1"),
         stat("v1", ms(10), views="7", created="2026-11-15T08:30:00Z", rid="c0")]
    t = [topic("v1", ms(10), [url("Music")]), topic("v1", ms(10), [url("Politics")])]
    root = run(tables, v, s, t)
    rows = digest.daily_digest(spark, root, RUN).collect()
    assert len(rows) == 1
    assert rows[0]["view_count"] == 7
    assert rows[0]["created_at"] == "2026-11-15T09:00:00Z"


@pytest.mark.parametrize("cats,kept", [
    ([url("Music")], False),
    ([url("Music"), url("Politics")], True),
    ([], False),
    (None, False),
    ([url("Music") + "/"], True),
])
def test_relevance_needs_one_category_outside_the_denylist(spark, tables, cats, kept):
    # only wholly denied (or empty) category lists drop a video; a trailing slash is another URL.
    root = run(tables, [video("v1", ms(10))], [stat("v1", ms(10))], [topic("v1", ms(10), cats)])
    assert ids(digest.daily_digest(spark, root, RUN)) == (["v1"] if kept else [])


@pytest.mark.parametrize("text,value", [
    ("12", 12), (" 7 ", 7), ("12.7", 12), ("1e3", 1000), ("-3.9", -3), ("", 0), ("n/a", 0), (None, 0),
    ("9007199254740993.7", 9007199254740993), ("-9007199254740993e0", -9007199254740993), ("5\n", 0), ("1e400", 0),
])
def test_count_text_coercion(spark, tables, text, value):
    root = run(tables, [video("v1", ms(10))], [stat("v1", ms(10), views=text, likes="0", comments="0")],
               [topic("v1", ms(10), [url("Politics")])])
    row = digest.daily_digest(spark, root, RUN).collect()[0]
    assert row["view_count"] == value


def test_negative_top_n_is_rejected_before_any_output(spark, tables):
    root = run(tables, [video("v1", ms(10))], [stat("v1", ms(10))], [topic("v1", ms(10), [url("Law")])])
    with pytest.raises(ValueError):
        digest.daily_digest(spark, root, RUN, -1)


def test_unparseable_published_at_does_not_stop_the_digest(spark, tables):
    root = run(tables, [video("v1", ms(10), published="junk")], [stat("v1", ms(10))],
               [topic("v1", ms(10), [url("Law")])])
    assert ids(digest.daily_digest(spark, root, RUN)) == ["v1"]


def test_top_n_orders_by_score_then_video_id_and_maps_language_and_topic(spark, tables):
    v = [video("b", ms(10), lang="EL"), video("a", ms(10), lang="en-US"), video("c", ms(10), lang=None)]
    s = [stat("b", ms(10), views="5"), stat("a", ms(10), views="5"), stat("c", ms(10), views="9")]
    t = [topic(x, ms(10), [url("Law")]) for x in ("a", "b", "c")]
    root = run(tables, v, s, t)
    rows = digest.daily_digest(spark, root, RUN, 2).collect()
    assert [r["video_id"] for r in rows] == ["c", "a"]
    assert {r["video_id"]: r["relevance_language"] for r in rows} == {"c": None, "a": None}
    assert rows[0]["topic"] == "Climate_Change"
    langs = {r["video_id"]: r["relevance_language"] for r in digest.daily_digest(spark, root, RUN).collect()}
    assert langs["b"] == "EL"


def test_digest_payloads_carry_plain_and_composite_ids(spark, tables):
    root = run(tables, [video("v1", ms(10), sid="s", rid="c", description=None)],
               [stat("v1", ms(10), rid="c")], [topic("v1", ms(10), [url("Law")])])
    rows = {r["channel"]: r for r in digest.digest_publish(spark, root, RUN).collect()}
    topic_body, http_body = json.loads(rows["topic"]["body"]), json.loads(rows["http"]["body"])
    assert rows["topic"]["message_key"] == "s|c" and rows["http"]["message_key"] is None
    assert topic_body["id"] == "c" and http_body["id"] == "s|c"
    assert "description" in http_body and http_body["description"] is None
    assert len(topic_body) == 18


def test_funnel_stages_never_grow(spark, sf001):
    rows = {r["stage"]: r["rows"] for r in digest.digest_funnel(spark, sf001, "2026-12-01", 5).collect()}
    assert rows["relevant"] >= rows["engaged"] >= rows["joined"] >= rows["sent"]
    assert rows["sent"] == min(rows["joined"], 5)


def test_candidate_ranks_start_the_digest(spark, sf001):
    cands = digest.digest_candidates(spark, sf001, "2026-12-01").orderBy("rank").collect()
    top = [r["video_id"] for r in digest.daily_digest(spark, sf001, "2026-12-01", 10).collect()]
    assert [r["rank"] for r in cands] == list(range(1, len(cands) + 1))
    assert [r["video_id"] for r in cands[:10]] == top


def test_backfill_day_equals_as_of_digest(spark, sf001):
    bf = digest.digest_backfill(spark, sf001).where("digest_date = DATE'2026-11-20'")
    got = [r["video_id"] for r in bf.orderBy("rank").collect()]
    want = [r["video_id"] for r in digest.daily_digest_as_of(spark, sf001, "2026-11-21").collect()]
    assert got == want


def test_digest_plan_is_a_top_n_without_python_or_cartesian_products(spark, sf001):
    plan = digest.daily_digest(spark, sf001, "2026-12-01")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_half_open_window_and_zone_option():
    start, end = digest.digest_window("2026-11-16")
    assert end - start == 86_399_000
    start_h, end_h = digest.digest_window("2026-11-16", half_open=True)
    assert (start_h, end_h - start_h) == (start, 86_399_999)
    start_z, _ = digest.digest_window("2026-11-16", tz="Europe/Rome")
    assert start - start_z == 3_600_000


def test_half_open_window_keeps_the_last_millisecond(spark, tables):
    last = ms(24, extra_ms=-1)
    root = run(tables, [video("z", last)], [stat("z", last)], [topic("z", last, [url("Politics")])])
    assert ids(digest.daily_digest(spark, root, RUN)) == []
    assert ids(digest.daily_digest(spark, root, RUN, half_open=True)) == ["z"]
