"""Pack token sequences by harmonic classes.

Pieces of documents go into classes by their length: class ``j`` holds pieces
that fit ``j`` times into a sequence, and each of its sequences takes exactly
``j`` of them.  No piece has to look for room, so tasks pack on their own and
keep one open sequence per class.  A rest that would fill its class badly is
cut to the next class's exact size first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.session import ship_package
from sightline.sources.tables import read_table

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
#: Share of a sequence that a class may leave empty before its pieces are cut.
WASTE = 0.02
_CACHED_WORDS = 500_000
#: Pieces that a task returns at once; their ids take most of its memory.
_PIECES = 1_000
_PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordTokens(dict):
    """Token ids, as little-endian unsigned 32-bit bytes, of strings without spaces.

    The tokenizer never joins what white space separates, so a text's ids are
    those of its words in order, and frequent words are encoded once.  Words of
    Latin letters, also before punctuation, go straight to the vocabulary's
    merges, since normalising only lower-cases them; all else takes the whole
    tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        stem = word.rstrip(_PUNCTUATION)
        lower = stem.lower()
        if not stem or not lower.isalpha() or max(stem) > "ɏ":
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif stem != word:
            self[word] = found = self[stem] + self[word[len(stem):]]
            return found
        else:
            if not lower.isascii():
                lower = self._bytes.pre_tokenize_str(lower)[0][0]
            ids = [t.id for t in self.tokenizer.model.tokenize(lower)]
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), "<u4")


@lru_cache(maxsize=2)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def cut_lengths(n: int, capacity: int, waste: float = WASTE) -> list[int]:
    """Piece lengths for a document of ``n`` tokens."""
    pieces = [capacity] * (n // capacity)
    rest = n % capacity
    while rest:
        fits = capacity // rest
        piece = rest if fits * rest >= (1 - waste) * capacity else capacity // (fits + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


class Packer:
    """One task's open sequences; ``done`` gathers the pieces of closed ones."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        start = 0
        for length in cut_lengths(len(ids), self.capacity):
            fits = self.capacity // length
            members = self.open.setdefault(fits, [])
            # A copy, so that an open piece doesn't keep its whole document in memory.
            members.append((doc_id, start, ids[start:start + length].copy(), len(ids)))
            if len(members) == fits:
                self._close(self.open.pop(fits))
            start += length

    def _close(self, members: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in members:
            self.done.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, self.sequence, offset, ids))
            offset += len(ids)
        self.sequence += 1

    def finish(self) -> None:
        """Pour what the open sequences hold into full ones, cutting where one ends."""
        members, room = [], self.capacity
        for fits in sorted(self.open):
            for doc_id, start, ids, total in self.open[fits]:
                while len(ids):
                    part, ids = ids[:room], ids[room:]
                    members.append((doc_id, start, part, total))
                    start, room = start + len(part), room - len(part)
                    if not room:
                        self._close(members)
                        members, room = [], self.capacity
        if members:
            self._close(members)
        self.open = {}


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_path: str | None = None,
                   with_ids: bool = True) -> DataFrame:
    """Tokenize every row's whole text and pack the ids into sequences of at most ``capacity``.

    Each document ends with id 2.  Returns one row per piece: ``doc_id``,
    ``start`` (ids of its document before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and, if asked
    for, the ``ids``.  A sequence shorter than ``capacity`` is to be padded,
    unless its length is a power of two.

    ``tokenizer_path`` defaults to the word vocabulary in ``$TOKENIZER_DIR``, as
    set where the tasks run.  Null and empty texts are the one id 2.  Repeated
    rows are packed as often as they occur.  Other columns are ignored.  Every
    task numbers its own sequences, from its partition's number times 2**32.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left
        tokens = _word_tokens(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        packer, end = Packer(capacity, TaskContext.get().partitionId() << 32), np.array([END_OF_DOCUMENT], "<u4")

        def packed() -> pd.DataFrame:
            rows, packer.done = packer.done, []
            out = pd.DataFrame(rows, columns=[*names, "ids"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            return out if with_ids else out[names]

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                packer.add(None if pd.isna(doc_id) else int(doc_id), np.concatenate([tokens.encode(text), end]))
                if len(packer.done) >= _PIECES:
                    yield packed()
        packer.finish()
        yield packed()

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = ", ".join(f"{n} long" for n in names) + (", ids array<long>" if with_ids else "")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(pack, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    return pack_documents(read_table(spark, root, "documents", ["doc_id", "text"]), with_ids=False)
