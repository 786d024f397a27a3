"""Remove passages that stand in more than one place: seed and extend on winnowed anchors.

A *window* is ``length`` consecutive words.  A word goes when some window over
it also starts anywhere else, in another text or further on in the same one.

1. Winnowing picks each window's anchor, the run of ``seed`` words with the
   least hash in it.  Equal windows pick equal anchors, and neighbouring
   windows mostly share one, so a text gives one *run* of windows per 13 words
   or so instead of one row per word.
2. Runs are joined on their anchors.  Where the whole stretch of text under a
   run recurs, all its windows are repeats.  This settles the inside of long
   copies.
3. Where only the anchor recurs, the run lies at the end of a copy.  There
   windows are compared one by one, also with one place of each recurring run,
   which extends every match to its exact ends.

Groups of copies are counted, never paired, so a passage in a million texts
costs a million rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.tables import KEY, keyed, materialize
from sightline.llm.words import RunningHash, Words, words_of
from sightline.session import ship_package
from sightline.sources.tables import read_table

WINDOW_WORDS = 35
SEED_WORDS = 10
_POSITION = np.uint64((1 << 26) - 1)
_SPANS = "array<struct<first:int,n:int>>"


def _runs(words: Words, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows, anchor hash and text hash of every run."""
    n, per_window = len(words.hashes), length - seed + 1
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    start = np.arange(n - seed + 1)
    grams = RunningHash(words.hashes, 1).of(start, start + seed)
    # The low bits hold the position, so the least value also says where it stands; the later one wins a tie.
    least = (grams & ~_POSITION) | (_POSITION - (start.astype(np.uint64) & _POSITION))
    width = 1
    while 2 * width <= per_window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < per_window:
        least = np.minimum(least[:width - per_window], least[per_window - width:])
    window = start[:len(least)]
    place = (_POSITION - (least & _POSITION)).astype(np.int64)
    anchor = window + ((place - window) & int(_POSITION))
    row = words.row_of_word()[window]
    whole = window + length <= words.row_start[row + 1]
    opens = whole & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~whole[:-1]])
    closes = whole & np.concatenate([(anchor[1:] != anchor[:-1]) | ~whole[1:], [True]])
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    block = RunningHash(words.hashes, 2).of(first, last + length)
    return (row[first], first - words.row_start[row[first]], last - first + 1,
            grams[anchor[first]].view(np.int64), block.view(np.int64))


def _find_runs(length: int, seed: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                row, first, n, anchor, block = _runs(words, length, seed)
                at = pa.array(row + words.first_row)
                yield pa.RecordBatch.from_arrays(
                    [batch["_id"].take(at), batch["_hash"].take(at), pa.array(first.astype(np.int32)),
                     pa.array(n.astype(np.int32)), pa.array(anchor), pa.array(block)],
                    names=[*KEY, "first", "n", "anchor", "block"])

    return find


def _span_windows(spans: pa.Array, row: int) -> np.ndarray:
    found = spans[row].as_py() or []
    return np.concatenate([np.arange(s["first"], s["first"] + s["n"]) for s in found] or [np.zeros(0, np.int64)])


def _window_hashes(length: int):
    """Two independent hashes of each window in the given spans."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                parts = [_span_windows(batch["spans"], words.first_row + i) for i in range(words.n_rows)]
                row = np.repeat(np.arange(words.n_rows), [len(p) for p in parts])
                window = np.concatenate(parts).astype(np.int64)
                start = window + words.row_start[row]
                at = pa.array(row + words.first_row)
                yield pa.RecordBatch.from_arrays(
                    [batch["_id"].take(at), batch["_hash"].take(at), pa.array(window.astype(np.int32)),
                     *(pa.array(RunningHash(words.hashes, b).of(start, start + length).view(np.int64)) for b in (1, 2))],
                    names=[*KEY, "first", "w1", "w2"])

    return hashes


def _cut(length: int, keep_layout: bool):
    """Drop the words under the given windows."""
    word = re.compile(rb"[^ \t-\r]+[ \t-\r]*")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for i, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                spans = batch["spans"][i].as_py()
                words = word.findall(text) if keep_layout and spans else text.split()
                n_words.append(len(words))
                if spans:
                    change = np.zeros(len(words) + 1, np.int64)
                    for s in spans:
                        change[s["first"]] += 1
                        change[s["first"] + s["n"] - 1 + length] -= 1
                    words = [words[j] for j in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(text if keep_layout and not spans else (b"" if keep_layout else b" ").join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["_row"], pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                names=["_row", "text", "n_words", "n_removed"])

    return cut


def repeated_spans(docs: DataFrame, length: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Runs whose windows all recur, and runs to compare window by window: ``(_id, _hash, first, n)``.

    To compare are the runs of which only the anchor recurs, and one place of
    each recurring run with the same anchor, as their windows may be equal.
    """
    runs = keyed(docs).mapInArrow(
        _find_runs(length, seed), "_id long, _hash long, first int, n int, anchor long, block long")
    place = F.xxhash64(*KEY, "first")
    blocks = runs.groupBy("anchor", "block").agg(F.count(F.lit(1)).alias("places"), F.min(place).alias("pick"))
    anchors = (blocks.groupBy("anchor").agg(F.sum("places").alias("_places"), F.count(F.lit(1)).alias("_blocks"))
               .where("_places > 1"))
    known = blocks.join(anchors, "anchor").select(
        "anchor", "block", "pick", (F.col("places") > 1).alias("whole"), (F.col("_blocks") > 1).alias("mixed"))
    found = materialize(runs.join(known, ["anchor", "block"]).select(
        *KEY, "first", "n", "whole", (F.col("mixed") & (~F.col("whole") | (place == F.col("pick")))).alias("compare")))
    return found.where("whole"), found.where("compare")


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS, seed: int = SEED_WORDS,
                   keep_layout: bool = True) -> DataFrame:
    """Every row of ``docs`` with its repeated passages cut out of ``text``.

    Words are runs of anything but ASCII white space, compared as they stand.
    All places of a repeated passage are cut, the first too.  Texts are judged
    as given, not by what earlier cuts left.

    Returns ``_row`` (a struct of the other columns), ``text``, ``n_words`` and
    ``n_removed``.  With ``keep_layout`` white space after kept words stays and
    untouched texts return unchanged; without it the kept words are joined by
    single spaces.

    A null text counts as empty.  Texts shorter than ``length`` words stay
    whole.  Rows with equal texts are copies of each other, also where they
    share an id.  An empty table gives an empty result.  Other columns, under
    any name, pass through in ``_row``.
    """
    ship_package(docs.sparkSession)
    whole, ends = repeated_spans(docs, length, seed)
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row")
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id"),
                       F.xxhash64(text).alias("_hash"), text, others)
    per_text = lambda spans: spans.groupBy(*KEY).agg(F.collect_set(F.struct("first", "n")).alias("spans"))
    # Both joins need the texts in the same order, so Spark shuffles them once and reads that twice.
    inputs = ["_id", "_hash", "text", "_row", "spans"]
    windows = rows.join(per_text(ends), KEY).select(*inputs).mapInArrow(
        _window_hashes(length), "_id long, _hash long, first int, w1 long, w2 long")
    # Repeated rows list a window once each, so places are counted, not distinct windows.
    again = windows.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    single = windows.join(again, ["w1", "w2"], "left_semi").select(*KEY, "first", F.lit(1).alias("n"))
    spans = per_text(whole.select(*KEY, "first", "n").union(single))
    schema = f"_row {others_type(docs)}, text string, n_words long, n_removed long"
    return rows.join(spans, KEY, "left").select(*inputs).mapInArrow(_cut(length, keep_layout), schema)


def others_type(docs: DataFrame) -> str:
    """SQL type of the struct of all columns but ``text``."""
    return docs.drop("text").schema.simpleString()


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What the cut leaves of every document: word counts and the hash of the kept words."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    cut = remove_repeats(docs, keep_layout=False)
    return cut.select("_row.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
