"""Exact top-k search against all inner products."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sightline.llm.exact_search import exact_top_k, nearest_embeddings

SCHEMA = "vec_id long, vector array<long>, score string, row int"


def expected(rows, k):
    """Top lists of the rows whose id is divisible by 5, in plain Python."""
    rows = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    out = []
    for at, (i, v) in enumerate(rows):
        if i % 5 == 0:
            scores = [(-sum(a * b for a, b in zip(v, w)), j) for n, (j, w) in enumerate(rows) if n != at]
            out += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def search(spark, rows, k, **sizes):
    table = spark.createDataFrame([(i, v, "other", 0) for i, v in rows], SCHEMA)
    return sorted(map(tuple, exact_top_k(table, F.col("vec_id") % 5 == 0, k, **sizes).collect()))


@pytest.mark.parametrize("largest", [3, 9_000, 1 << 28])
def test_matches_all_products(spark, largest):
    rng = random.Random(largest)
    vector = lambda: [rng.randint(-largest, largest) for _ in range(8)]
    common = vector()
    rows = [(i, common if i % 3 == 0 else vector()) for i in range(400)]  # a third are copies: ties
    rows += [(5, common), (5, common), (6, common)]  # repeated rows
    rows += [(None, common), (700, None), (705, [1, None]), (710, []), (715, common[:3])]
    rng.shuffle(rows)
    # 100 shards, merged in two steps, and several blocks of queries
    assert search(spark, rows, 4, shard_numbers=32, block_numbers=200) == expected(rows, 4)


@pytest.mark.parametrize("ids", [[], [1, 2], [5], [5, 7]])
def test_few_rows(spark, ids):
    rows = [(i, [i, 1]) for i in ids]
    assert search(spark, rows, 5) == expected(rows, 5)


def test_components_are_rounded_down(spark, tables):
    vectors = {0: [0.5, -0.001], 1: [0.999, 0.0], 2: [1.0, 0.5], 3: [float("nan"), 1.0], 4: [float("inf"), 1.0],
               6: [None, 1.0], 7: None}
    folder = tables(embeddings=([(i, v, 0) for i, v in vectors.items()], "vec_id long, embedding array<float>, label int"))
    found = sorted(map(tuple, nearest_embeddings(spark, folder).collect()))
    assert found == [(0, 1, 1, 128 * 255), (0, 2, 2, 128 * 256 - 128)]  # a tie, as -0.001 counts as -1/256
