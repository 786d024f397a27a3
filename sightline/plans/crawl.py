"""Crawls of paged requests that can stop at any time and go on where they stopped.

A crawl works in rounds.  Each round asks every open request for its next
pages and writes them, as one complete table, below the crawl's folder.  The
requests that are still open, with the token of their next page, are read from
the last complete round alone, so a round costs what it fetches, however long
the crawl has run.  A round that was broken off left no complete table, and its
pages are asked for again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.operators.ranking import top_k_per_group
from sightline.plans.fetch import LANDING_TABLES
from sightline.session import ensure_utc, scratch_path
from sightline.sources import files, remote
from sightline.sources.landing import is_error_page
from sightline.sources.tables import read_table

#: Pages of one request in one round.
PAGES_PER_ROUND = 50
REQUEST = [*remote.REQUEST_COLUMNS, "params"]
PAGE = [*remote.REQUEST_COLUMNS, "page_no", "page_token", "payload", "error", "fetched_at", "next_token"]

#: Asks open requests (``REQUEST``, ``page_no``, ``page_token``) for up to so many pages each.
Service = Callable[[DataFrame, int], DataFrame]


def remote_service(transport, partitions: int | None = None, pause_s: float = 0.0) -> Service:
    """Ask through a transport (see ``sightline.sources.remote``), pausing after each search."""
    return lambda requests, pages: remote.fetch_pages(requests, transport, partitions, pause_s, pages)


def landed_service(landed: DataFrame) -> Service:
    """Answer from pages that landed before: ``kind``, ``request_id``, ``page_no``, ``payload``, ``error``, ``fetched_at``.

    The latest landing of a page answers.  Where a page never landed, its
    request gets no further answer.
    """
    latest = top_k_per_group(landed, ["kind", "request_id", "page_no"], 1, [F.desc("fetched_at")]).drop("rank")

    def ask(requests: DataFrame, pages: int) -> DataFrame:
        in_order = Window.partitionBy("kind", "request_id").orderBy("page_no")
        place = F.col("page_no") - F.col("first_no")
        found = requests.withColumnRenamed("page_no", "first_no").join(latest, ["kind", "request_id"]).where(
            (place >= 0) & (place < pages))
        following = F.when(~is_error_page(), F.nullif(F.get_json_object("payload", "$.nextPageToken"), F.lit("")))
        return (found.withColumn("following", following)
                .withColumn("no_gap", F.row_number().over(in_order) == place + 1)
                .withColumn("ended", F.max(F.col("following").isNull()).over(
                    in_order.rowsBetween(Window.unboundedPreceding, -1)))
                .withColumn("page_token", F.coalesce(F.lag("following").over(in_order), "page_token"))
                .where(F.col("no_gap") & ~F.coalesce("ended", F.lit(False)))
                .withColumn("next_token", F.when(place == pages - 1, F.col("following"))))

    return ask


def _complete_rounds(spark: SparkSession, folder: str) -> list[str]:
    """Rounds in order, without broken ones, which have no marker of success."""
    paths = [os.path.join(folder, name) for name in files.child_names(spark, folder)]
    return [p for p in paths if files.completed_at(spark, p)]


def crawl(requests: DataFrame, ask: Service, folder: str, pages_per_round: int = PAGES_PER_ROUND,
          rounds: int | None = None) -> DataFrame:
    """Crawl ``requests`` (columns ``REQUEST``) to their ends; every page received, each once.

    Pages are kept below ``folder``.  Calling again with the same folder goes on
    from the last token of each request, asks for no landed page again and takes
    up requests that are new.  A request ends with its last page or its first
    error page.  ``rounds`` limits how many rounds this call adds.  When a quota
    runs out the crawl stops, and requests that were not sent wait for the next
    call.
    """
    spark = requests.sparkSession
    requests = requests.select(*REQUEST)
    not_sent = F.col("error").eqNullSafe(remote.NOT_SENT)

    def still_open(landed: DataFrame) -> DataFrame:
        ends = landed.where(F.col("next_token").isNotNull() | not_sent).select(
            "kind", "request_id", F.when(not_sent, F.col("page_no")).otherwise(F.col("page_no") + 1).alias("page_no"),
            F.when(not_sent, F.col("page_token")).otherwise(F.col("next_token")).alias("page_token"))
        return requests.join(ends, ["kind", "request_id"])

    done = _complete_rounds(spark, folder)
    todo = requests.withColumns({"page_no": F.lit(1), "page_token": F.lit(None).cast("string")})
    if done:
        known = spark.read.parquet(*done).select("kind", "request_id").distinct()
        todo = todo.join(known, ["kind", "request_id"], "left_anti").unionByName(still_open(spark.read.parquet(done[-1])))
    while rounds != 0 and not (done and todo.isEmpty()):
        done.append(os.path.join(folder, f"round-{len(done):06}-{uuid.uuid4().hex}"))
        ask(todo, pages_per_round).select(*PAGE).write.parquet(done[-1])
        landed = spark.read.parquet(done[-1])
        todo = still_open(landed)
        rounds = 0 if not landed.where(not_sent).isEmpty() else rounds and rounds - 1
    return spark.read.parquet(*done).where(~not_sent)


def landed_requests(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Every search and comment request that ever landed, and all their pages."""
    parts = []
    for kind in ("search", "comments"):
        table = read_table(spark, root, LANDING_TABLES[kind][0])
        columns = [F.col(c) if c in table.columns else F.lit(None).cast("string").alias(c) for c in remote.REQUEST_COLUMNS
                   if c not in ("kind", "requested_at")]
        parts.append(table.select(F.lit(kind).alias("kind"), *columns, "page_no", "payload", "error", "fetched_at"))
    pages = parts[0].unionByName(parts[1])
    asked = pages.where(F.col("request_id").isNotNull()).groupBy("kind", "request_id").agg(
        *[F.max(c).alias(c) for c in ("keyword_id", "search_id", "content_id", "video_id")])
    params = F.to_json(F.struct(F.col("request_id").alias("requestId"), F.col("keyword_id").alias("keywordId"),
                                F.col("video_id").alias("videoId")))
    return (asked.withColumns({"requested_at": F.lit(None).cast("timestamp"), "params": params}),
            pages.select("kind", "request_id", "page_no", "payload", "error", "fetched_at"))


def resumable_crawl(spark: SparkSession, root: str, transport=None, folder: str | None = None,
                    pages_per_round: int = PAGES_PER_ROUND, rounds: int | None = None,
                    pause_s: float = 0.0) -> DataFrame:
    """Crawl all known searches and comment threads anew; one row per page received.

    Without a ``transport`` the landed pages answer in the remote service's
    place.  ``folder`` keeps the crawl, so that a later call goes on with it; it
    defaults to a new one below the shared checkpoint folder.
    """
    ensure_utc(spark)
    requests, pages = landed_requests(spark, root)
    ask = remote_service(transport, pause_s=pause_s) if transport else landed_service(pages)
    folder = folder or scratch_path(spark, "crawls", uuid.uuid4().hex)
    source = F.when(F.col("kind") == "search", LANDING_TABLES["search"][0]).otherwise(LANDING_TABLES["comments"][0])
    items = F.json_array_length(F.get_json_object("payload", "$.items"))
    return crawl(requests, ask, folder, pages_per_round, rounds).select(
        source.alias("source"), "request_id", "page_no", "page_token",
        F.coalesce(items, F.lit(0)).cast("bigint").alias("items"), "error")
