"""Bounded training samples and the held-out fold."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.operators.ranking import top_k_per_group


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> pd.DataFrame:
    """At most ``per_label`` rows ``(text, label)`` of each label, with whole texts, for training on the driver.

    ``labels`` is ``(doc_id, label)``.  Rows are chosen by a hash of their id,
    so the choice is even over the table and the same in every run.  Only ids
    whose hash is small enough for their label's size are ranked, about twice
    as many as are needed, so no task handles a whole label.  Texts are read for
    the chosen ids only.
    """
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    sizes = known.groupBy("label").agg(F.count(F.lit(1)).alias("_size"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    # One row per label, of which the driver gets a sample each, so these fit anywhere.
    few = known.join(F.broadcast(sizes), "label").where(place * F.col("_size") <= F.lit((2 * per_label + 100) << 30))
    chosen = top_k_per_group(few.select("doc_id", "label"), ["label"], per_label, [place, F.col("doc_id")])
    # At most per_label rows for each label, so the broadcast is bounded.
    found = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
             .join(F.broadcast(chosen.select("doc_id", "label")), "doc_id"))
    rows = found.toPandas().sort_values(["doc_id", "text"], kind="stable")
    return rows[["text", "label"]].reset_index(drop=True)
