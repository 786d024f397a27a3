"""Order-dependent operators that stay balanced when one key holds many rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_changes(df: DataFrame, key: str, order: Sequence[str], value: str, time_col: str,
                    bucket_seconds: int = 3600) -> DataFrame:
    """Flag rows whose ``value`` differs from the previous row of the same key.

    A plain ``lag`` over ``partitionBy(key)`` sends every row of a key to one
    task.  Here rows are first compared within (key, time bucket) windows, which
    spreads a busy key over its buckets; the first row of each bucket is then
    compared with the last value of the key's previous non-empty bucket, taken
    from a per-bucket summary (one row per bucket, built by a partial
    aggregate).  ``order`` must start with ``time_col`` so bucket order agrees
    with row order.

    Adds ``previous`` (the preceding value, null for a key's first row) and
    ``changed`` (true when a previous value exists and differs).
    """
    if order[0] != time_col:
        raise ValueError("order must start with the time column")
    bucket = F.floor(F.unix_seconds(F.col(time_col).cast("timestamp")) / F.lit(bucket_seconds))
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    b = b.withColumn("_prev_in_bucket", F.lag(value).over(w)) \
         .withColumn("_first_in_bucket", F.row_number().over(w) == 1)
    last = b.groupBy(key, "_bucket").agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    carry = last.select(key, "_bucket", F.lag("_last").over(wb).alias("_carry"))
    joined = b.join(carry, [key, "_bucket"], "left")
    previous = F.when(F.col("_first_in_bucket"), F.col("_carry")).otherwise(F.col("_prev_in_bucket"))
    out = joined.withColumn("previous", previous)
    out = out.withColumn("changed", F.coalesce(F.col("previous") != F.col(value), F.lit(False)))
    return out.drop("_bucket", "_prev_in_bucket", "_first_in_bucket", "_carry")
