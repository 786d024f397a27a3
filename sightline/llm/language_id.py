"""Identify languages by prediction by partial matching.

Every language has a tree of byte contexts, up to three bytes deep, with the
counts of what followed them in its sample.  A byte costs its code length in
the deepest context that the language knows; a byte not seen there first costs
an escape to the next shorter context, and in the end one to all 256 values.
The language that encodes the whole text in the fewest bits wins.  Counts are
frozen after training, so the code length of every string of up to four bytes
that occurs in a sample is worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.samples import held_out, labelled_sample
from sightline.session import ship_package
from sightline.sources.tables import read_table

#: Training rows of each language.
SAMPLE_ROWS = 400
#: Bytes of context.
DEPTH = 3
_SLICE = 1 << 20


def _grams(data: np.ndarray, size: int) -> np.ndarray:
    """All strings of ``size`` bytes as numbers, the last byte lowest."""
    return sum(data[i:len(data) - size + 1 + i].astype(np.uint32) << np.uint32(8 * (size - 1 - i)) for i in range(size))


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``known``, and which of them are there."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


class ContextTrees:
    """Code lengths in all languages, learned from ``{language: texts}``.

    For each depth there are the strings of a context and its next byte that any
    language knows, with their code lengths in every language, and the contexts
    with the cost of an escape from them.
    """

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        streams = [np.frombuffer("".join("\n" * DEPTH + t for t in texts[k]).encode(), np.uint8) for k in self.languages]
        self.strings, self.bits, self.contexts, self.escape = [], [], [], []
        for depth in range(DEPTH + 1):
            seen = [np.unique(_grams(s, depth + 1), return_counts=True) for s in streams]
            strings = np.unique(np.concatenate([np.zeros(0, np.uint32), *(g for g, _ in seen)]))
            counts = np.zeros((len(strings), len(seen)))
            for k, (grams, n) in enumerate(seen):
                counts[np.searchsorted(strings, grams), k] = n
            contexts, first = np.unique(strings >> np.uint32(8), return_index=True)
            add_up = lambda x: np.add.reduceat(x, first, axis=0) if len(first) else x
            total, kinds = add_up(counts), add_up((counts > 0).astype(float))
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
                weight = np.repeat(total + kinds, np.diff([*first, len(strings)]), axis=0)
                coded = -np.log2(counts / weight)
            beyond = np.repeat(escape, np.diff([*first, len(strings)]), axis=0) + self._costs(strings, depth - 1)
            self.strings.append(strings)
            self.bits.append(np.where(counts > 0, coded, beyond))
            self.contexts.append(contexts)
            self.escape.append(escape)

    def _costs(self, strings: np.ndarray, depth: int) -> np.ndarray:
        """Bits for the last byte of each string after up to ``depth`` bytes before it."""
        if depth < 0:
            return np.full((len(strings), len(self.languages)), 8.0)
        strings = strings & np.uint32((1 << 8 * (depth + 1)) - 1)
        at, known = _find(self.strings[depth], strings)
        costs = np.empty((len(strings), len(self.languages)))
        costs[known] = self.bits[depth][at[known]]
        new = strings[~known]
        if len(new):
            at, left = _find(self.contexts[depth], new >> np.uint32(8))
            costs[~known] = self._costs(new, depth - 1)
            costs[np.flatnonzero(~known)[left]] += self.escape[depth][at[left]]
        return costs

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        data = np.frombuffer(("\n" * DEPTH + text).encode(), np.uint8)
        total = np.zeros(len(self.languages))
        for i in range(0, len(data) - DEPTH, _SLICE):
            strings = np.sort(_grams(data[i:i + _SLICE + DEPTH], DEPTH + 1))
            first = np.flatnonzero(np.concatenate([[True], strings[1:] != strings[:-1]]))
            total += np.diff([*first, len(strings)]) @ self._costs(strings[first], DEPTH)
        return total

    def best(self, text: str) -> tuple[str, float]:
        """The language with the shortest code and its posterior probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        spare = self.code_lengths(text)
        spare -= spare.min()
        k = int(np.argmin(spare))
        return self.languages[k], float(1 / np.exp2(-np.minimum(spare, 1000)).sum())


def train(docs: DataFrame, rows: int = SAMPLE_ROWS) -> ContextTrees:
    """Learn from at most ``rows`` documents of each ``lang``, outside the held-out fold."""
    sample = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), rows)
    return ContextTrees({k: [t.lower() for t in g] for k, g in sample.groupby("label")["text"]})


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``doc_id`` for every row, from its whole text.

    Texts without a letter, null and empty ones too, are ``und`` with score 0,
    as is everything if nothing was learned.  Of equally good languages the
    first by name wins.  Repeated rows stay; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.best(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found],
                                "score": [f[1] for f in found]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"))
            .mapInPandas(predict, f"doc_id {id_type}, lang_pred string, score double"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, marking those held out from training."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    return identify_languages(docs, train(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
