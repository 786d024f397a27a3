"""Fit requests into periods that each allow a fixed total cost."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.ranking import global_rank


def fit_into_periods(requests: DataFrame, costs: Mapping[str, int], budget: int, first_is_spent: bool = False,
                     kind_col: str = "kind", item_col: str = "item") -> DataFrame:
    """Add ``cost`` and ``period`` (from 0): the period in which each request's turn comes.

    Kinds come in the order of ``costs``, which gives what one request of each
    kind costs; within a kind the order is that of ``item_col``.  A period takes
    requests as long as their summed cost stays within ``budget``; the first
    one that does not fit opens the next period.  With ``first_is_spent``,
    period 0 takes none.

    Rows are numbered in a distributed sort.  As all requests of a kind cost
    the same, a row's period follows from its number and from where its kind
    starts, so the running sum itself needs no pass over the rows.
    """
    for kind, cost in costs.items():
        if not 0 < cost <= budget:
            raise ValueError(f"a {kind} request costs {cost}, which does not fit a budget of {budget}")
    place = F.array_position(F.array(*[F.lit(k) for k in costs]), F.col(kind_col))
    ranked = global_rank(requests.withColumn("_kind", place), [F.col("_kind"), F.col(item_col)], "_number")
    rows = {r[kind_col]: r["count"] for r in requests.groupBy(kind_col).count().collect()}
    period, spent, before = 0, budget if first_is_spent else 0, 0
    cost_of, period_of = F.lit(None).cast("bigint"), F.lit(None).cast("int")
    for kind, cost in costs.items():
        n = rows.pop(kind, 0)
        fits, each = (budget - spent) // cost, budget // cost
        number = F.col("_number") - 1 - before  # of the row among its kind
        later = F.floor((number - fits) / each) + 1
        is_kind = F.col(kind_col) == kind
        cost_of = F.when(is_kind, F.lit(cost).cast("bigint")).otherwise(cost_of)
        period_of = F.when(is_kind, (F.when(number < fits, 0).otherwise(later) + period).cast("int")).otherwise(period_of)
        if n <= fits:
            spent += n * cost
        else:
            more, in_last = divmod(n - fits - 1, each)
            period, spent = period + 1 + more, (in_last + 1) * cost
        before += n
    if rows:
        raise ValueError(f"no cost is given for {sorted(map(str, rows))}")
    return ranked.select(*requests.columns, cost_of.alias("cost"), period_of.alias("period"))
