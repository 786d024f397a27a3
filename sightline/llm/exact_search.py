"""Exact top-k search by inner product: tiled matrix products and a tree of merged top lists.

All vectors are dealt into shards and all queries into blocks, both of bounded
size.  Every pair of a block and a shard is one group: its scores are matrix
products of tiles, and of each tile only scores that enter a query's top list
so far are looked at.  The shards' lists are then merged some at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.tables import materialize
from sightline.operators.ranking import top_k_per_group
from sightline.session import ship_package
from sightline.sources.tables import read_table

TOP = 5
#: Numbers in a shard and in a block of queries; a task holds one of each (8 bytes a number, twice while converting).
SHARD_NUMBERS, BLOCK_NUMBERS = 1 << 23, 1 << 22
#: A shard has this many vectors at least where more shards would only keep more cores busy.
LEAST_SHARD = 1024
#: Shards whose top lists one step merges.
FAN_IN = 64
QUERY_TILE, FIRST_TILE, VECTOR_TILE = 1024, 64, 4096


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _exact_type(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest number type in which no inner product is rounded, by the bound on its partial sums."""
    longest = [np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for m in (queries, vectors)]
    largest = longest[0] * longest[1] * 1.001
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64


def top_lists(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, vector, score)`` of each query's ``k`` greatest inner products; ties go to the earlier vector.

    ``own`` is the number of the vector that each query must not find, or -1.
    """
    kind = _exact_type(queries, vectors)
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    found = []
    for first in range(0, len(queries), QUERY_TILE):
        tile, mine = queries[first:first + QUERY_TILE], own[first:first + QUERY_TILE]
        query = at = np.zeros(0, np.int64)
        score = np.zeros(0, kind)
        worst = np.full(len(tile), np.iinfo(np.int64).min if kind is np.int64 else -np.inf, kind)
        start, width = 0, FIRST_TILE
        while start < len(vectors):
            scores = tile @ vectors[start:start + width].T
            # Later vectors lose ties, so only greater scores can enter a full list.
            q, v = np.nonzero(scores > worst[:, None])
            new = mine[q] != v + start
            q, v = q[new], v[new]
            query, at = np.concatenate([query, q]), np.concatenate([at, v + start])
            score = np.concatenate([score, scores[q, v]])
            order = np.lexsort((at, -score, query))
            query, at, score = query[order], at[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            query, at, score, place = (x[place < k] for x in (query, at, score, place))
            worst[query[place == k - 1]] = score[place == k - 1]
            start, width = start + width, min(2 * width, VECTOR_TILE)
        found.append((query + first, at, score.astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = TOP, shard_numbers: int = SHARD_NUMBERS,
                block_numbers: int = BLOCK_NUMBERS) -> DataFrame:
    """For each query row, the ``k`` other rows with the greatest inner products.

    ``vectors`` is ``(vec_id long, vector array<long>)``; queries are its rows
    for which ``is_query`` holds.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; fewer than ``k`` rows if there are no more.  Ties
    go to the smaller ``vec_id``.

    Rows with a null id, a null vector or a null in it take no part.  A shorter
    vector counts as if it ended in zeros.  A row never finds itself, but it
    finds its copies; repeated query rows each give their own result.  Scores
    are exact while they fit 64 bits.  An empty table, or one without queries,
    gives an empty result.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    # Written once: row numbers must stay the same if a task is repeated.
    rows = materialize(vectors.where(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.col("vector").cast("array<long>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")))
    n, n_queries, width = rows.agg(F.count(F.lit(1)), F.count_if("is_query"), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    shards = max(-(-n * width // shard_numbers), min(spark.sparkContext.defaultParallelism, -(-n // LEAST_SHARD)), 1)
    blocks = max(-(-n_queries * width // block_numbers), 1)
    deal = lambda parts: F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    candidates = rows.select("row", "vec_id", "vector", deal(shards).alias("shard"), every(blocks).alias("block"))
    queries = rows.where("is_query").select(
        F.col("row").alias("query"), F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"),
        deal(blocks).alias("block"), every(shards).alias("shard"))

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(asked) or not len(shard):
            return pa.table({c: pa.array([], pa.int64()) for c in names})
        shard = shard.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        numbers, mine = shard["row"].to_numpy(), asked["query"].to_numpy()
        by_row = np.argsort(numbers)
        near = by_row[np.minimum(np.searchsorted(numbers, mine, sorter=by_row), len(numbers) - 1)]
        own = np.where(numbers[near] == mine, near, -1)
        q, v, score = top_lists(_matrix(asked["asked"], width), _matrix(shard["vector"], width), own, k)
        part = np.full(len(q), shard["shard"][0].as_py(), np.int64)
        return pa.table([asked["query"].take(pa.array(q)), asked["query_id"].take(pa.array(q)),
                         shard["vec_id"].take(pa.array(v)), shard["row"].take(pa.array(v)), pa.array(score), pa.array(part)],
                        names=names)

    names = ["query", "query_id", "vec_id", "row", "score", "shard"]
    lists = queries.groupBy("block", "shard").cogroup(candidates.groupBy("block", "shard")).applyInArrow(
        search, ", ".join(f"{c} long" for c in names))
    while True:
        lists = top_k_per_group(lists.withColumn("shard", F.expr(f"shard div {FAN_IN}")), ["query", "shard"], k,
                                [F.desc("score"), F.col("vec_id"), F.col("row")])
        if shards <= FAN_IN:
            return lists.select("query_id", "rank", "vec_id", "score")
        shards = -(-shards // FAN_IN)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding, by components in steps of 1/256."""
    rows = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    infinite = float("inf")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (x > -infinite) & (x < infinite))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return exact_top_k(rows.where(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0)
