"""Landed API pages: repeat removal, error cut-off and payload decoding.

Fetchers land one row per response page.  A page can land twice (a retried
fetch), and a run stops at its first failed page.  These helpers turn the
landing table into the pages a job may use, as plain DataFrame plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

QUOTA_PATTERN = "(?i)quota"


def one_landing(pages: DataFrame, keys: Sequence[str], order: Sequence[str] = ("fetched_at",),
                error_flag: str | None = None) -> DataFrame:
    """Keep one row per landing key: the earliest landing, preferring one without an error.

    Repeats of one key are few, so the window shuffles on the key and sorts only
    a handful of rows per key.  ``error_flag`` names a boolean column that
    already marks failed landings (for narrowed rows without the raw payload).
    """
    failed = F.col(error_flag) if error_flag else is_error_page()
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order], failed.asc())
    return pages.withColumn("_landing_rank", F.row_number().over(w)) \
        .where(F.col("_landing_rank") == 1).drop("_landing_rank")


def is_error_page(error: str = "error", payload: str = "payload"):
    return F.col(error).isNotNull() | F.col(payload).isNull()


def used_pages(pages: DataFrame, run_key: str = "request_id", page_col: str = "page_no",
               error_flag: str | None = None) -> DataFrame:
    """Pages of each run before its first error page (the error page excluded).

    The first error page per run is a grouped minimum (partial aggregation, so
    a run with many pages is reduced map-side) joined back on the run key; AQE
    broadcasts that table when its measured size is small and otherwise splits
    skewed runs in a sort-merge join.
    """
    failed = F.col(error_flag) if error_flag else is_error_page()
    first_error = (pages.where(failed)
                   .groupBy(run_key).agg(F.min(page_col).alias("_first_error")))
    joined = pages.join(first_error, run_key, "left")
    return joined.where(F.col("_first_error").isNull() | (F.col(page_col) < F.col("_first_error"))) \
        .drop("_first_error")


def decode_payload(pages: DataFrame, schema: StructType | str, column: str = "doc") -> DataFrame:
    """Parse the JSON payload by a declared schema; fields it names are typed, others ignored."""
    return pages.withColumn(column, F.from_json(F.col("payload"), schema, {"mode": "PERMISSIVE"}))


def is_quota_error(error: str = "error"):
    return F.coalesce(F.col(error).rlike(QUOTA_PATTERN), F.lit(False))
