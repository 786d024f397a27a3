"""Find texts that contain benchmark items, also with their sentences reordered: greedy string tiling.

Seeds are runs of five words that a text and an item share; a join on their
hashes finds the pairs with enough of them.  For each pair, running
(Karp-Rabin) hashes find the longest match among words not yet marked; it
becomes a tile, its words are marked on both sides, and the search repeats.
The share of an item's words under tiles is its coverage; order plays no part
in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.grams import broadcast_if_few, with_grams
from sightline.llm.tables import KEY, keyed, materialize, original_id
from sightline.llm.words import RunningHash
from sightline.sources.tables import read_table

SEED_WORDS = 5
COVERAGE = 0.8


class _Side:
    """Seeds of one text by position, and which of them have no marked word."""

    def __init__(self, seeds: np.ndarray, others: np.ndarray):
        self.hashes, self.free = RunningHash(seeds, 1), np.isin(seeds, others)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each ``n`` free seeds in a row."""
        taken = np.concatenate([[0], np.cumsum(~self.free)])
        start = np.flatnonzero(taken[n:] == taken[:-n])
        return start, self.hashes.of(start, start + n)

    def mark(self, start: int, n: int, size: int) -> None:
        self.free[max(0, start - size + 1):start + n + size - 1] = False


def tile(text: np.ndarray, item: np.ndarray, size: int) -> list[int]:
    """Lengths in words of the tiles that a text and an item share, longest first.

    Both are given as hashes of ``size`` words from each position on.  Of equally
    long matches the one that starts earliest in the text, measured from its
    place in the item, comes first.  Memory is proportional to the texts,
    however often their words repeat.
    """
    text, item = (np.asarray(x).view(np.uint64) for x in (text, item))
    sides, tiles = (_Side(text, item), _Side(item, text)), []
    longest = min(len(text), len(item))
    while True:
        fits, too_long = 0, longest + 1
        while fits + 1 < too_long:  # a part of a match is a match, so halving finds the longest
            n = (fits + too_long) // 2
            if np.isin(sides[0].windows(n)[1], sides[1].windows(n)[1]).any():
                fits = n
            else:
                too_long = n
        if not fits:
            return tiles
        (a, in_text), (b, in_item) = (side.windows(fits) for side in sides)
        order = np.lexsort((b, in_item))
        last = np.searchsorted(in_item[order], in_text, "right") - 1  # the latest equal window of the item
        equal = (last >= 0) & (in_item[order[last]] == in_text)
        a, b = a[equal], b[order[last[equal]]]
        best = np.lexsort((a, a - b))[0]
        for side, start in zip(sides, (a[best], b[best]), strict=True):
            side.mark(int(start), fits, size)
        tiles.append(fits + size - 1)
        longest = fits


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = SEED_WORDS,
                 coverage: float = COVERAGE) -> DataFrame:
    """``(_id, _hash, item_id, coverage, longest, tiles)`` of texts that cover at least ``coverage`` of an item.

    Words are compared without case and punctuation.  An item of fewer than
    ``size`` words matches where it stands whole.  Null texts, and items without
    a word, match nothing.  Rows that repeat both id and text count once, in
    either table.  An empty table gives an empty result.  Other columns are
    ignored.
    """
    item = ["item_id", "item"]
    texts = keyed(docs).withColumn("text", F.lower("text"))
    passages = materialize(with_grams(benchmark.select(
        "item_id", F.xxhash64("text").alias("item"), F.lower(F.coalesce("text", F.lit(""))).alias("text")).distinct(), item, size)
        .withColumnsRenamed({"n_words": "passage_words", "grams": "passage"}))

    def sharing(passage_seeds: DataFrame, n: int) -> DataFrame:
        return (with_grams(texts, KEY, n).select(*KEY, F.explode(F.array_distinct("grams")).alias("gram"))
                .join(broadcast_if_few(passage_seeds), "gram"))

    seeds = passages.select(*item, "passage_words", F.explode("passage").alias("gram")).groupBy(
        *item, "passage_words", "gram").agg(F.count(F.lit(1)).alias("places"))
    # Each tile holds a seed for at least every size-th of its words, so fewer places can't cover enough.
    enough = F.col("places") * size >= F.col("passage_words") * coverage - 1e-6
    pairs = materialize(sharing(seeds, size).groupBy(*KEY, *item, "passage_words").agg(
        F.sum("places").alias("places")).where(enough).drop("places"))
    # Written first, so Spark knows how few texts are left and need not shuffle the others.
    left = with_grams(texts.join(pairs.select(*KEY), KEY, "left_semi").dropDuplicates(KEY), KEY, size)

    @F.pandas_udf("array<int>")
    def tiles(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for text, passage in batches:
            yield pd.Series([tile(a, b, size) for a, b in zip(text, passage, strict=True)], dtype=object)

    # Written, so that a task runs one kind of Python worker at a time and not two.
    sides = materialize(left.join(pairs, KEY).join(passages.select(*item, "passage"), item))
    tiled = sides.select(*KEY, "item_id", "passage_words", tiles("grams", "passage").alias("_tiles"))
    covered = F.aggregate("_tiles", F.lit(0), lambda a, x: a + x) / F.col("passage_words")
    found = tiled.select(*KEY, "item_id", covered.alias("coverage"), F.array_max("_tiles").alias("longest"),
                         F.size("_tiles").alias("tiles")).where(F.col("coverage") >= coverage)
    short = passages.where((F.col("passage_words") > 0) & (F.col("passage_words") < size))
    for row in short.select("passage_words").distinct().collect():  # at most size - 1 lengths
        n = row["passage_words"]
        whole = with_grams(benchmark.select("item_id", F.lower(F.coalesce("text", F.lit(""))).alias("text")).distinct(),
                           ["item_id"], n).where(F.col("n_words") == n)
        found = found.unionByName(sharing(whole.select("item_id", F.col("grams")[0].alias("gram")).distinct(), n).select(
            *KEY, "item_id", F.lit(1.0).alias("coverage"), F.lit(int(n)).alias("longest"), F.lit(1).alias("tiles")).distinct())
    return found


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it stands there."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = contaminated(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))
    return found.select(original_id(docs), "item_id", "coverage", "longest", "tiles")
