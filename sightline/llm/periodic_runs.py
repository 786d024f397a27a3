"""Find passages that repeat themselves with a period of some words, and cut the repeats out."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.repeat_search import find_runs
from sightline.llm.substring_dedup import others_type
from sightline.llm.words import words_of
from sightline.session import ship_package

RUNS = "array<struct<start: long, length: long, period: long>>"


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every row with its periodic runs, and its text with one period of each run kept.

    Words are runs of anything but ASCII white space, compared as they stand
    (by 64-bit hashes) and numbered from 0.  A run is a stretch of words with
    smallest period q that is at least 6 words and 4 periods long and that
    neither neighbouring word continues.  Runs may overlap; a word goes if any
    run has it after its first q words.

    Returns ``_row`` (a struct of the other columns), ``n_words``, ``runs``
    (``start``, ``length``, ``period``; by start, then period) and ``text``
    (the kept words joined by single spaces).

    A null or empty text has no words and no runs, and its ``text`` is empty.
    Repeated rows are handled each on its own.  An empty table gives an empty
    result.  Other columns, under any name, pass through in ``_row``.
    """
    ship_package(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                rows = slice(words.first_row, words.first_row + words.n_rows)
                start, length, period = find_runs(words.hashes, words.row_start)
                row = np.searchsorted(words.row_start, start, "right") - 1
                repeats = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(repeats, start + period, 1)
                np.add.at(repeats, start + length, -1)
                kept = np.cumsum(repeats[:-1]) == 0
                has_runs = np.bincount(row, minlength=words.n_rows)
                texts = [text.split() for text in batch["text"][rows].cast(pa.binary()).to_pylist()]
                for i in np.flatnonzero(has_runs):
                    texts[i] = compress(texts[i], kept[words.row_start[i]:words.row_start[i + 1]])
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - words.row_start[row]), pa.array(length), pa.array(period)],
                    names=["start", "length", "period"])
                bounds = pa.array(np.concatenate([[0], np.cumsum(has_runs)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["_row"][rows], pa.array(np.diff(words.row_start)), pa.ListArray.from_arrays(bounds, runs),
                     pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())],
                    names=["_row", "n_words", "runs", "text"])

    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row")
    schema = f"_row {others_type(docs)}, n_words long, runs {RUNS}, text string"
    return docs.select(others, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(collapse, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """How many runs each document has, which repeats most often, and checksums of all runs and of the kept text.

    The run with the most repeats (``length / period``) comes first, then the
    one that starts first, then the one with the smaller period.
    """
    # Doubles tell any two ratios apart as long as length * period is below 2**52.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"),
        F.lit("\n")))
    return collapse_runs(docs).withColumn("best", best).select(
        "_row.doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
