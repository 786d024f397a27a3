"""Score texts by the cross-entropy difference of two n-gram language models.

One model learns from a target collection, the other from the background, i.e.
all texts to be scored.  Both are bigram models over every word of both
collections with the same smoothing, and background counts are scaled to the
target's size, so a difference in loss comes from the language and not from
the amount of text.

Words and word pairs are counted in a distributed table.  Texts are gathered
in blocks, and a block asks once for each distinct pair it holds, so a pair
that stands in every text costs no more than one row a block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.tables import materialize
from sightline.llm.words import mix, words_of
from sightline.session import ship_package
from sightline.sources.tables import read_table

#: Weight of the unigram model in each context, in words.
PRIOR = 100.0
#: Words after which a block is closed.
BLOCK_WORDS = 1 << 20
#: Words of all texts for each range of keys that is counted at once.
RANGE_WORDS = 1 << 21

_ODD = np.uint64(0x9E3779B97F4A7C15)
_WORD = np.uint64(1)


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, compressed: small numbers take about a byte."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(packed: pa.BinaryScalar, kind: type) -> np.ndarray:
    data = packed.as_buffer()
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).reshape(-1)


def _arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [_unpacked(x, kind) for x in column]


def _blocks(texts: DataFrame, target: bool) -> DataFrame:
    """``(block, ids, lengths, vocabulary, words, n_words, target)`` of ``(doc_id, text)``.

    ``vocabulary`` has the hashes of a block's distinct words, ``words`` the
    place in it of every word, ``lengths`` the number of words of each text.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, hashes, n = [], [], [], 0

        def block() -> pa.RecordBatch:
            vocabulary, words = np.unique(np.concatenate(hashes), return_inverse=True)
            one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
            return pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().int >> 65]), one(pa.concat_arrays(ids)), one(pa.array(np.concatenate(lengths))),
                 pa.array([_packed(vocabulary)]), pa.array([_packed(words.astype(np.uint32))]), pa.array([n])],
                names=["block", "ids", "lengths", "vocabulary", "words", "n_words"])

        for batch in batches:
            for words in words_of(batch["text"], "alnum"):
                ids.append(batch["doc_id"][words.first_row:words.first_row + words.n_rows])
                lengths.append(np.diff(words.row_start))
                hashes.append(words.hashes)
                n += len(words.hashes)
                if n >= BLOCK_WORDS:
                    yield block()
                    ids, lengths, hashes, n = [], [], [], 0
        if ids:
            yield block()

    lower = texts.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return lower.mapInArrow(
        gather, f"block long, ids array<{id_type}>, lengths array<long>, vocabulary binary, words binary, n_words long",
    ).withColumn("target", F.lit(target))


class _Pairs:
    """Distinct word pairs of a block, and the keys under which they, their contexts and their words are counted.

    The start of a text is the context of its first word and stands last in
    the vocabulary.  Keys of words are odd, all others even.
    """

    def __init__(self, vocabulary: np.ndarray, words: np.ndarray, lengths: np.ndarray, ranges: int):
        hashes, size = np.append(vocabulary, np.uint64(0)), len(vocabulary) + 1
        words = words.astype(np.int64)
        previous = np.roll(words, 1)
        previous[(np.cumsum(lengths) - lengths)[lengths > 0]] = size - 1
        pairs, self.pair_of_word, n = np.unique(previous * size + words, return_inverse=True, return_counts=True)
        self.previous, self.word = np.divmod(pairs, size)
        keys = np.concatenate([mix(hashes[self.previous] * _ODD + hashes[self.word]) & ~_WORD,
                               mix(hashes ^ _ODD) & ~_WORD, hashes | _WORD])
        counts = np.concatenate([n, np.bincount(self.previous, n, size), np.bincount(self.word, n, size)])
        place = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        self.order = np.argsort(place, kind="stable")
        self.keys, self.counts = keys[self.order], counts[self.order].astype(np.uint32)
        self.bounds = np.searchsorted(place[self.order], np.arange(ranges + 1))

    def split(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of each pair, its context and its word, from counts in the order of ``keys``."""
        found = np.empty(len(counts))
        found[self.order] = counts
        pairs, contexts, words = np.split(found, [len(self.word), (len(self.word) + len(found)) // 2])
        return pairs, contexts[self.previous], words[self.word]


def _pairs(block: pa.Table | pa.RecordBatch, i: int, ranges: int) -> _Pairs:
    return _Pairs(_unpacked(block["vocabulary"][i], np.uint64), _unpacked(block["words"][i], np.uint32),
                  block["lengths"][i].values.to_numpy(), ranges)


def _count(blocks: DataFrame, ranges: int) -> DataFrame:
    """``(block, range, target_n, background_n, distinct_words)``: both collections' counts of each background block's keys.

    The row without a block has the number of distinct words in its range.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                pairs = _pairs(batch, i, ranges)
                held = np.flatnonzero(np.diff(pairs.bounds))
                cut = lambda x: pa.array([_packed(x[pairs.bounds[r]:pairs.bounds[r + 1]]) for r in held], pa.binary())
                same = lambda name: pa.array([batch[name][i].as_py()] * len(held), batch[name].type)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held), same("block"), same("target"), cut(pairs.keys), cut(pairs.counts)],
                    names=["range", "block", "target", "keys", "n"])

    def answer(asked: pa.Table) -> pa.Table:
        keys, target = _arrays(asked["keys"], np.uint64), asked["target"].to_numpy()
        ends = np.cumsum([len(k) for k in keys])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        n, of_target = np.concatenate(_arrays(asked["n"], np.uint32)), np.repeat(target, [len(k) for k in keys])
        sums = [np.bincount(at, n * which, len(distinct)).astype(np.float32) for which in (of_target, ~of_target)]
        scored = np.flatnonzero(~target)
        cut = lambda x: pa.array([*(_packed(x[at[ends[i] - len(keys[i]):ends[i]]]) for i in scored), None], pa.binary())
        return pa.table({
            "block": pa.array([*asked["block"].take(pa.array(scored)).to_pylist(), None], pa.int64()),
            "range": pa.array([asked["range"][0].as_py()] * (len(scored) + 1), pa.int64()),
            "target_n": cut(sums[0]), "background_n": cut(sums[1]),
            "distinct_words": pa.array([0] * len(scored) + [int((distinct & _WORD).sum())], pa.int64())})

    asked = blocks.select("block", "target", "lengths", "vocabulary", "words").mapInArrow(
        ask, "range long, block long, target boolean, keys binary, n binary")
    return asked.groupBy("range").applyInArrow(
        answer, "block long, range long, target_n binary, background_n binary, distinct_words long")


def score_texts(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, target_loss, background_loss, difference)`` for every row's whole text.

    Losses are bits per word; ``difference`` is the target's minus the
    background's, so the lowest are most like the target.  Texts without words,
    null ones too, have null losses.  Repeated rows stay; other columns are
    ignored.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    no_id = F.lit(None).cast(id_type).alias("doc_id")
    blocks = materialize(_blocks(docs, False).union(_blocks(target.select(no_id, "text"), True)))
    total = {r.target: r.n for r in blocks.groupBy("target").agg(F.sum("n_words").alias("n")).collect()}
    n_target, n_background = total.get(True, 0), total.get(False, 0)
    ranges = (n_target + n_background) // RANGE_WORDS + 1
    counts = materialize(_count(blocks, ranges))
    distinct_words = counts.agg(F.sum("distinct_words")).first()[0] or 0

    def losses(pairs: _Pairs, counts: np.ndarray, scale: float) -> np.ndarray:
        pair, context, word = (x * scale for x in pairs.split(counts))
        single = (word + 1) / (n_target + distinct_words)
        return np.log2(context + PRIOR) - np.log2(pair + PRIOR * single)

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        pairs, found = _pairs(block, 0, ranges), found.sort_by("range")
        lengths = block["lengths"][0].values.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths)])
        means = []
        for name, scale in (("target_n", 1.0), ("background_n", n_target / max(n_background, 1))):
            bits = losses(pairs, np.concatenate(_arrays(found[name], np.float32)), scale)[pairs.pair_of_word]
            sums = np.diff(np.concatenate([[0], np.cumsum(bits)])[ends])
            means.append(pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0))
        return pa.table([block["ids"][0].values, pa.array(lengths), *means],
                        names=["doc_id", "n_tokens", "target_loss", "background_loss"])

    scored = (blocks.where("not target").select("block", "ids", "lengths", "vocabulary", "words").groupBy("block")
              .cogroup(counts.where("block is not null").drop("distinct_words").groupBy("block"))
              .applyInArrow(score, f"doc_id {id_type}, n_tokens long, target_loss double, background_loss double"))
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))


def conversational_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much each document reads like the conversations rather than like documents at large."""
    return score_texts(read_table(spark, root, "documents", ["doc_id", "text"]),
                       read_table(spark, root, "conversations", ["text"]))
