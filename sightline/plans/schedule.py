"""Plan remote requests against the daily quota, and send those whose turn it is.

The service allows a fixed cost each day and starts anew at midnight of a fixed
UTC-7.  Requests owed for known videos come first, then one search for every
keyword.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.budget import fit_into_periods
from sightline.plans.fetch import planned_requests
from sightline.plans.health import DAY_S, enrichment_backlog, quota_deferrals, quota_resume_at
from sightline.session import ensure_utc
from sightline.sources import remote
from sightline.sources.tables import read_table

DAILY_QUOTA = 10_000
#: What one request costs, in the order in which kinds are served.
REQUEST_COSTS = {"metadata": 1, "comments": 1, "search": 100}
PAGE_TABLES = ("search_pages", "metadata_pages", "comment_pages")


def last_fetch(spark: SparkSession, root: str) -> dt.datetime | None:
    """The latest time at which any page landed."""
    times = [read_table(spark, root, name, ["fetched_at"]) for name in PAGE_TABLES]
    return times[0].union(times[1]).union(times[2]).agg(F.max("fetched_at")).first()[0]


def request_schedule(spark: SparkSession, root: str, now: dt.datetime | str | None = None, quota: int = DAILY_QUOTA,
                     costs: Mapping[str, int] = REQUEST_COSTS) -> DataFrame:
    """In which quota period each owed or upcoming request can be sent, and when that period starts.

    Period 0 lasts from ``now`` (default: the latest landing) to the next
    quota reset, later ones a day each.  Period 0 sends nothing if a quota error
    still holds at ``now``.  ``resume_at`` is null for what can be sent at once.
    """
    ensure_utc(spark)
    if now is None:
        now = last_fetch(spark, root)
    at = F.lit(now).cast("timestamp")
    owed = enrichment_backlog(spark, root).where(F.col("kind").isin("metadata", "comments")).select(
        "kind", F.col("content_id").alias("item"))
    searches = read_table(spark, root, "search_keywords", ["keyword_id"]).select(
        F.lit("search").alias("kind"), F.col("keyword_id").alias("item"))
    stopped = quota_deferrals(spark, root).where((F.col("failed_at") <= at) & (F.col("resume_at") > at))
    planned = fit_into_periods(owed.unionByName(searches), costs, quota, first_is_spent=not stopped.isEmpty())
    starts = F.timestamp_micros(
        F.unix_micros(quota_resume_at(at)) + (F.col("period") - 1).cast("bigint") * DAY_S * 1_000_000)
    return planned.withColumn("resume_at", F.when(F.col("period") > 0, starts))


def fetch_due_pages(spark: SparkSession, root: str, transport=None, run_id: str = "manual",
                    now: dt.datetime | str | None = None, quota: int = DAILY_QUOTA,
                    costs: Mapping[str, int] = REQUEST_COSTS, partitions: int | None = None,
                    pause_s: float = 0.0) -> DataFrame:
    """Pages of exactly the requests that fit into the present quota period.

    A request counts once against the quota, however many pages it has.  All
    others stay in the schedule of the next call, as nothing has landed for them.
    """
    due = request_schedule(spark, root, now, quota, costs).where("period = 0").select("kind", "item")
    requests = planned_requests(spark, root, run_id)
    item = F.when(F.col("kind") == "search", F.col("keyword_id")).otherwise(F.col("content_id"))
    return remote.fetch_pages(requests.withColumn("item", item).join(due, ["kind", "item"], "left_semi"),
                              transport, partitions, pause_s)
