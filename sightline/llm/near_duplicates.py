"""Group near-duplicate texts: SimHash fingerprints linked by covering locality-sensitive hashing.

Two fingerprints are linked if they differ in at most ``radius`` bits.  Each
table keeps the bits under one mask and drops the others.  The masks are built
so that any ``radius`` bits are all dropped by some mask; a linked pair is
therefore equal under that mask, and no link can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.simhash import as_hex, ascii_lower, fingerprints, space_words
from sightline.llm.tables import materialize
from sightline.operators.graph import link_components
from sightline.session import ship_package
from sightline.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
#: Buckets of more distinct fingerprints than this are split before they are compared.
BUCKET = 2048


def covering_masks(radius: int, fixed: int = 0, bits: int = 64) -> list[int]:
    """Masks that include ``fixed`` and of which one avoids any ``radius`` of the other bits.

    The free bits are dealt over the nonzero vectors of ``radius + 1`` bits.
    For each such vector v, a mask keeps the bits whose vector has an odd
    number of ones in common with v.  Any ``radius`` vectors leave some v that
    has an even number in common with all of them.
    """
    free = [i for i in range(bits) if not fixed >> i & 1]
    vectors = range(1, 1 << (radius + 1))
    dealt = {bit: vectors[k % len(vectors)] for k, bit in enumerate(free)}
    return [fixed | sum(1 << bit for bit, u in dealt.items() if (u & v).bit_count() & 1) for v in vectors]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what is within ``radius`` bits, one fewer than each group's members."""
    rest, links = np.asarray(values, np.int64), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= radius
            found, rest = rest[near], rest[~near]
            links += [(int(at), int(x)) for x in found]
            reached += list(found)
    return links


def fingerprint_links(distinct: DataFrame, radius: int, bucket: int = BUCKET) -> DataFrame:
    """``(a, b)``: links that join up all fingerprints within ``radius`` bits of each other.

    ``distinct`` has one row per ``fingerprint``.  Buckets of two are settled by
    their least and greatest member.  Others are compared in one task each,
    which returns a spanning forest and not all pairs.  A bucket above
    ``bucket`` members is first split by masks over the bits that its members
    do not yet share; after three such steps at most seven bits are left.
    """
    rows = distinct.select("fingerprint", F.lit(0).cast("long").alias("parent"))
    parents, links = [0], []
    pair_type = "array<struct<a:long,b:long>>"

    @F.pandas_udf(pair_type)
    def compare(members: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in members:
            yield batch.map(lambda m: [{"a": a, "b": b} for a, b in _spanning_links(m, radius)])

    while parents:
        long = lambda x: F.lit(_signed(x)).cast("long")
        masks = F.create_map(*[c for p in parents for c in (
            long(p), F.array(*[long(m) for m in covering_masks(radius, p)]))])
        placed = rows.select("fingerprint", F.explode(masks[F.col("parent")]).alias("mask")).select(
            "*", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
        sizes = materialize(placed.groupBy("mask", "key").agg(
            F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
            .where("n > 1"))
        links.append(sizes.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
                     .select("a", "b"))
        several = placed.join(sizes.where(F.col("n").between(3, bucket)).select("mask", "key"), ["mask", "key"])
        links.append(several.groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("members"))
                     .select(F.explode(compare("members")).alias("link")).select("link.a", "link.b"))
        large = sizes.where(F.col("n") > bucket).select("mask", "key")
        parents = [r["mask"] % (1 << 64) for r in large.select("mask").distinct().collect()]
        rows = placed.join(large, ["mask", "key"], "left_semi").select("fingerprint", F.col("mask").alias("parent"))
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fingerprint, component_id, text_hash)`` for every document.

    Texts are lower-cased (A-Z) and split at ASCII white space; their terms are
    runs of ``shingle`` words.  ``component_id`` is the least ``doc_id`` that
    can be reached over links of at most ``radius`` differing bits.

    Null and empty texts have fingerprint 0 and are linked like any others.
    Rows with a null id are grouped too, but never name a group unless all its
    ids are null.  Rows that repeat both id and text count as one document;
    ``text_hash`` tells documents apart that share an id.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.xxhash64(text).alias("_hash"), space_words(ascii_lower(text)).alias("words"))
    prints = materialize(fingerprints(split, ["doc_id", "_hash"], "words", shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = fingerprint_links(distinct, radius)
    groups = link_components(links, "a", "b").select(F.col("node").alias("fingerprint"), "component")
    named = distinct.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.join(least, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id", F.col("_hash").alias("text_hash"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return group_near_duplicates(docs).select("doc_id", as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")
