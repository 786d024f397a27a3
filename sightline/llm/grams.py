"""Join the word k-grams of texts to the k-grams of reference passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.words import RunningHash, words_of
from sightline.session import ship_package

#: Passage k-grams up to this number are sent to every task (16 bytes each and their positions).
BROADCAST_GRAMS = 1_000_000


def with_grams(rows: DataFrame, key: list[str], size: int) -> DataFrame:
    """``(*key, n_words, grams)``: the hash of each run of ``size`` words of ``text``, by position.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z equal a-z.  ``text`` must not be null.
    """
    ship_package(rows.sparkSession)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"], "alnum", fold_case=True):
                counts = np.diff(words.row_start)
                start = np.arange(max(0, len(words.hashes) - size + 1))
                # A run of words must not reach into the next text.
                start = start[start + size <= words.row_start[words.row_of_word()[start] + 1]]
                hashes = RunningHash(words.hashes, 1).of(start, start + size).view(np.int64)
                bounds = np.concatenate([[0], np.cumsum(np.maximum(counts - size + 1, 0))])
                rows_ = slice(words.first_row, words.first_row + words.n_rows)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[k][rows_] for k in key), pa.array(counts),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes))],
                    names=[*key, "n_words", "grams"])

    types = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in key)
    return rows.select(*key, "text").mapInArrow(grams, f"{types}, n_words long, grams array<long>")


def broadcast_if_few(grams: DataFrame) -> DataFrame:
    """Send rows of passage grams to every task if there are few enough.

    Counting comes first, so a collection of passages that has outgrown an
    executor's memory is joined by a shuffle instead.
    """
    return F.broadcast(grams) if grams.count() <= BROADCAST_GRAMS else grams


def passage_grams(passages: DataFrame, key: list[str], size: int) -> DataFrame:
    """``(*key, passage_words, passage_at, gram)`` of the passages, broadcast if there are few enough."""
    return broadcast_if_few(with_grams(passages, key, size).select(
        *[F.col(k) for k in key], F.col("n_words").alias("passage_words"),
        F.posexplode("grams").alias("passage_at", "gram")))
