"""Streams end where the batch jobs end, restarts and replays add nothing, and order does not matter."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import shutil

from compare import diff_results
from pyspark.sql import functions as F

from sightline.plans import history
from sightline.streaming import jobs as streams


def split_landing(spark, src_root: str, name: str, dst_root: str, parts: int) -> list[str]:
    """Write table ``name`` as ``parts`` files in a staging folder; return the file paths."""
    staging = os.path.join(dst_root, "_parts_" + name)
    spark.read.parquet(os.path.join(src_root, name + ".parquet")).repartition(parts).write.parquet(staging)
    return sorted(glob.glob(os.path.join(staging, "*.parquet")))


def land(files: list[str], dst_root: str, name: str) -> None:
    target = os.path.join(dst_root, name + ".parquet")
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, target)


def test_latest_statistics_ignores_row_order_and_repeats(spark, sf001, tables):
    h = spark.read.parquet(os.path.join(sf001, "statistics_history.parquet"))
    shuffled = h.unionByName(h).orderBy(F.rand(7)).repartition(5)
    root = tables(statistics_history=(shuffled.collect(), h.schema))
    a = history.latest_statistics(spark, root).toPandas()
    b = history.latest_statistics(spark, sf001).toPandas()
    assert diff_results(a, b) is None


def test_current_state_upserts_in_any_order_equal_the_one_shot_table(spark, sf001, tmp_path):
    v = spark.read.parquet(os.path.join(sf001, "video_history.parquet"))
    s = spark.read.parquet(os.path.join(sf001, "statistics_history.parquet"))
    t = spark.read.parquet(os.path.join(sf001, "topic_history.parquet"))
    cols_v = ["video_id", *history.STATE_VIDEO]
    cols_s = ["video_id", *history.STATE_STATS]
    cols_t = ["video_id", "topic_categories", "_timestamp"]
    state = str(tmp_path / "state")
    batches = [(v.where("_timestamp % 3 = 2"), None, t.where("_timestamp % 2 = 0")),
               (None, s, None),
               (v.where("_timestamp % 3 <> 2"), None, t.where("_timestamp % 2 = 1")),
               (v.where("_timestamp % 3 = 0"), s.where("_timestamp % 5 = 0"), None)]
    for bv, bs, bt in reversed(batches):
        history.upsert_current_state(
            spark, state,
            videos=bv.select(*cols_v) if bv is not None else None,
            stats=bs.select(*cols_s) if bs is not None else None,
            topics=bt.select(*cols_t) if bt is not None else None)
    got = history.stored_current_state(spark, state)
    want = history.video_current_state(spark, sf001)
    assert diff_results(got.toPandas(), want.toPandas()) is None


def test_compaction_keeps_every_latest_choice(spark, sf001, tmp_path):
    out = str(tmp_path / "compact")
    history.compact_histories(spark, sf001, out)
    before = history.latest_statistics(spark, sf001).toPandas()
    after = history.latest_statistics(spark, out).toPandas()
    assert diff_results(after, before) is None
    counts = {r["table_name"]: r for r in history.history_compaction(spark, out).collect()}
    assert all(r["rows_before"] == r["rows_after"] for r in counts.values())


def land_rows(spark, root, name, rows, schema):
    """Append one file of literal rows to a landing table."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
        os.path.join(root, name + ".parquet"))


SEARCH_PAGE_ROWS = ("request_id string, keyword_id string, requested_at timestamp, page_no int, "
                    "fetched_at timestamp, payload string, error string")


def test_latest_snapshot_lower_bound_at_or_below_chosen_times_changes_nothing(spark, sf001):
    full = history.latest_snapshot(spark, sf001)
    lowest = full.agg(F.min("_timestamp")).first()[0]
    for bound in (lowest, lowest - 86_400_000):
        bounded = history.latest_snapshot(spark, sf001, lower_ms=bound)
        assert diff_results(bounded.toPandas(), full.toPandas()) is None
    above = history.latest_snapshot(spark, sf001, lower_ms=lowest + 1)
    assert above.count() < full.count()


def test_a_message_without_an_id_is_sent_once_though_it_repeats(spark, tmp_path):
    root, out = str(tmp_path / "landing"), str(tmp_path / "out")
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int"
    record = lambda key, offset, **fields: (
        bytearray(key), bytearray(json.dumps({"keyword_id": 1} | fields).encode()), "videos", 0, offset, None, 0)
    land_rows(spark, root, "video_events", [record(b"a", 1), record(b"b", 2, search_id="s", id="i")], schema)
    streams.start_video_forward(spark, root, out, available_now=True).awaitTermination()
    # The producer repeats the first message, and another key carries the second one's id.
    land_rows(spark, root, "video_events", [record(b"a", 3), record(b"c", 4, search_id="s", id="i")], schema)
    streams.start_video_forward(spark, root, out, available_now=True).awaitTermination()
    receipts = spark.read.parquet(os.path.join(out, "receipts")).collect()
    assert sorted(r["delivery_id"] for r in receipts) == ["a", "b", "c"]
