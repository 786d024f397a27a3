"""Score text quality with a small byte-level convolutional network in numpy.

Learned filters slide over the bytes of the whole text.  Their strongest
answers are taken in overlapping chunks of 256 bytes; the mean and the maximum
over all chunks enter one logistic unit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.samples import held_out, labelled_sample
from sightline.session import ship_package
from sightline.sources.tables import read_table

#: Training rows of each label.
SAMPLE_ROWS = 1_600
ACCEPT = 0.7
TAPS, STRIDE, DEPTH, FILTERS = 8, 4, 6, 24
HALF = 128  # bytes in half a chunk
_BLOCK_BYTES = 1 << 19


def _lay_out(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts in one array, each in whole half-chunks between zero bytes, and the half-chunk where each starts.

    The zeros keep filters from seeing two texts at once.
    """
    halves = np.array([(len(t) + 2 * STRIDE + HALF - 1) // HALF for t in texts])
    start = np.concatenate([[0], np.cumsum(halves)])
    data = np.zeros(start[-1] * HALF + TAPS, np.uint8)
    for t, s in zip(texts, start, strict=False):
        data[s * HALF + STRIDE:s * HALF + STRIDE + len(t)] = np.frombuffer(t, np.uint8)
    return data, start


class ByteNetwork:
    """Byte embedding, one convolution, chunk maxima and a logistic unit."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.p = {
            "embed": rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
            "filters": rng.normal(0, (TAPS * DEPTH) ** -0.5 * 1.5, (TAPS * DEPTH, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "out": np.zeros(2 * FILTERS, np.float32),
            "shift": np.zeros(1, np.float32),
        }

    def _forward(self, texts: Sequence[bytes]) -> dict:
        data, start = _lay_out(texts)
        flat = self.p["embed"][data].reshape(-1)
        n = start[-1] * HALF // STRIDE
        seen = np.lib.stride_tricks.as_strided(
            flat, (n, TAPS * DEPTH), (flat.itemsize * STRIDE * DEPTH, flat.itemsize), writeable=False)
        answer = (np.ascontiguousarray(seen) @ self.p["filters"]).reshape(-1, HALF // STRIDE, FILTERS)
        half = np.maximum(answer.max(1) + self.p["bias"], 0)
        # A chunk is a half-chunk and the next one of the same text.
        other = np.minimum(np.arange(len(half)) + 1, np.repeat(start[1:] - 1, np.diff(start)))
        chunk = np.maximum(half, half[other])
        mean = np.add.reduceat(chunk, start[:-1], axis=0) / np.diff(start)[:, None]
        top = np.maximum.reduceat(chunk, start[:-1], axis=0)
        features = np.concatenate([mean, top], 1)
        return {"data": data, "start": start, "seen": seen, "answer": answer, "half": half, "other": other,
                "chunk": chunk, "top": top, "features": features,
                "score": 1 / (1 + np.exp(-np.clip(features @ self.p["out"] + self.p["shift"], -30, 30)))}

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        return self._forward(texts)["score"].astype(np.float64)

    def _gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        f = self._forward(texts)
        error = ((f["score"] - labels) / len(texts)).astype(np.float32)
        d_features = error[:, None] * self.p["out"]
        text_of = np.repeat(np.arange(len(texts)), np.diff(f["start"]))
        d_chunk = (d_features[:, :FILTERS] / np.diff(f["start"])[:, None])[text_of]
        is_top = f["chunk"] == f["top"][text_of]
        ties = np.add.reduceat(is_top.astype(np.float32), f["start"][:-1], axis=0)[text_of]
        d_chunk = d_chunk + np.where(is_top, d_features[:, FILTERS:][text_of] / ties, 0)
        own = f["half"] >= f["half"][f["other"]]
        d_half = np.where(own, d_chunk, 0)
        np.add.at(d_half, f["other"], np.where(own, 0, d_chunk))
        d_half = np.where(f["half"] > 0, d_half, 0)
        # Only the strongest place of each filter in each half-chunk passes the error on.
        place = f["answer"].argmax(1) + (np.arange(len(d_half)) * (HALF // STRIDE))[:, None]
        d_filters = np.stack([d_half[:, k] @ f["seen"][place[:, k]] for k in range(FILTERS)], 1)
        d_seen = d_half[:, :, None] * self.p["filters"].T[None]
        values = f["data"][place[:, :, None] * STRIDE + np.arange(TAPS)].reshape(-1)
        d_seen = d_seen.reshape(-1, DEPTH)
        d_embed = np.stack([np.bincount(values, d_seen[:, j], 256) for j in range(DEPTH)], 1)
        return {"embed": d_embed, "filters": d_filters, "bias": d_half.sum(0),
                "out": f["features"].T @ error, "shift": error.sum(keepdims=True)}

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 10, batch: int = 32,
            rate: float = 0.01, seed: int = 0) -> ByteNetwork:
        """Adam on the log loss, with both labels weighing the same in every batch."""
        rng, step = np.random.default_rng(seed), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        groups = [np.flatnonzero(labels == y) for y in (0, 1)]
        if not all(map(len, groups)):
            self.p["shift"][:] = 3.0 if len(groups[1]) else -3.0 if len(groups[0]) else 0.0
            return self
        steps = epochs * max(map(len, groups)) * 2 // batch + 1
        for step in range(1, steps + 1):
            pick = np.concatenate([rng.choice(g, batch // 2) for g in groups])
            speed = rate * (1 - step / (steps + 1))
            for k, g in self._gradients([texts[i] for i in pick], labels[pick]).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                self.p[k] -= (speed * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
        return self


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """Learn ``labels.quality`` from at most ``rows`` documents of each label, outside the held-out fold."""
    sample = labelled_sample(docs, labels.select("doc_id", F.col("quality").alias("label")).distinct(), rows)
    return ByteNetwork().fit([t.encode() for t in sample["text"]], sample["label"].to_numpy(np.float32))


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Every row of ``docs`` as struct ``_row``, with ``score`` from 0 to 1 for its whole text.

    Null texts score like empty ones.  Repeated rows stay and score alike.
    Other columns play no part, whatever their names.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, scores, block, size = batch["text"].cast(pa.binary()), [], [], 0
            for text in texts:
                block.append(text.as_py())
                size += len(block[-1])
                if size >= _BLOCK_BYTES:
                    scores.append(shared.value.scores(block))
                    block, size = [], 0
            if block:
                scores.append(shared.value.scores(block))
            yield pa.RecordBatch.from_arrays(
                [batch["_row"], pa.array(np.concatenate([*scores, np.zeros(0)]))], names=["_row", "score"])

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    return docs.select(row, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        score, f"_row {docs.schema.simpleString()}, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, marking those held out from training."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    scored = score_quality(docs, train(docs, read_table(spark, root, "labels", ["doc_id", "quality"])))
    return scored.select("_row.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
