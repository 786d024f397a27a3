"""Fingerprint documents and find those with similar fingerprints, in built-in Spark expressions only.

Terms are pairs of neighbouring words.  Each votes with its length, so that
long, telling words outweigh the short ones that all texts share.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.simhash import as_hex, fingerprints, likeness, space_words
from sightline.llm.tables import materialize
from sightline.operators.ranking import global_rank
from sightline.sources.tables import read_table

TERM_WORDS = 2
RADIUS = 3
#: One in so many documents is looked up among all others.
LOOKUP_EVERY = 50


def fingerprint_texts(texts: DataFrame, key: list[str], text_col: str = "text") -> DataFrame:
    """``(*key, fingerprint)`` for every row; rows of one key must have equal texts.

    Null and empty texts have fingerprint 0.
    """
    words = space_words(F.lower(F.coalesce(text_col, F.lit(""))))
    return fingerprints(texts.select(*key, words.alias("_words")), key, "_words", TERM_WORDS,
                        weight=lambda term: F.octet_length(term))


def block_masks(radius: int) -> list[int]:
    """Masks over ``radius`` of ``2 * radius`` blocks of bits.

    At most ``radius`` differing bits leave at least ``radius`` blocks equal,
    so fingerprints that near are equal under one of the masks.
    """
    edges = [64 * i // (2 * radius) for i in range(2 * radius + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def find_similar(wanted: DataFrame, index: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(fingerprint, similar, documents)``: all of ``index`` within ``radius`` bits of each wanted fingerprint.

    Both sides are reduced to distinct fingerprints first; ``documents`` counts
    the rows that share the found one.  Each is filed under its bits in every
    mask, which stands for a table sorted by a permutation of its blocks.
    """
    tables = F.posexplode(F.array(*[F.lit(m).cast("long") for m in block_masks(radius)])).alias("table", "mask")

    def filed(df: DataFrame) -> DataFrame:
        return df.select("*", tables).withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask"))).drop("mask")

    all_prints = index.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("documents"))
    a, b = filed(wanted.select("fingerprint").distinct()), filed(all_prints).withColumnRenamed("fingerprint", "similar")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("similar"))) <= radius
    return a.join(b, ["table", "bits"]).where(near).select("fingerprint", "similar", "documents").distinct()


def followers(docs: DataFrame) -> DataFrame:
    """``(doc_id, next_id)``: the next id in ascending order, and the first after the last."""
    ranked = materialize(global_rank(docs.select("doc_id"), [F.col("doc_id")], "place"))
    n = ranked.count()
    before = ranked.select(F.col("doc_id").alias("next_id"), (F.pmod(F.col("place") - 2, F.lit(max(n, 1))) + 1).alias("place"))
    return ranked.join(before, "place").select("doc_id", "next_id")


def with_edited_text(docs: DataFrame, following: DataFrame) -> DataFrame:
    """Add ``edited``: the text with its last quarter replaced by as much of the next document's start.

    The next document sends only the characters that are needed.  Both joins
    read the texts in the same order, so those are shuffled once.
    """
    quarter = F.floor(F.length("text") / 4).cast("int")
    wanted = docs.select("doc_id", quarter.alias("need")).join(following, "doc_id").select(
        F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), "need")
    heads = docs.join(wanted, "doc_id").select(F.col("for_id").alias("doc_id"), F.expr("left(text, need)").alias("head"))
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 4) as int))"), F.col("head"))
    return docs.join(heads, "doc_id").select("doc_id", "text", edited.alias("edited"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with how alike they and the next document's are.

    ``similar`` counts the other documents within the search radius, for every
    document whose id is a multiple of 50 (else null).
    """
    docs = read_table(spark, root, "documents", ["doc_id", "text"]).withColumn("text", F.coalesce("text", F.lit("")))
    following = materialize(followers(docs))
    both = with_edited_text(docs, following).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("which", "text"))
    prints = fingerprint_texts(both, ["doc_id", "n_chars", "edited_sha256", "which"])
    pairs = materialize(prints.groupBy("doc_id", "n_chars", "edited_sha256").agg(
        F.max(F.when(F.col("which") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("which") == 1, F.col("fingerprint"))).alias("edited_fingerprint")))
    looked_up = pairs.where(F.col("doc_id") % LOOKUP_EVERY == 0)
    found = find_similar(looked_up, pairs).groupBy("fingerprint").agg((F.sum("documents") - 1).alias("similar"))
    similar = looked_up.join(found, "fingerprint").select("doc_id", "similar")
    after = following.join(pairs.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("_next")), "next_id")
    return pairs.join(after, "doc_id").join(similar, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", as_hex(F.col("fingerprint")).alias("fingerprint"),
        as_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"), "similar")
