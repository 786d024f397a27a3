"""Count tokens and find cuts in texts through chunks that many texts share.

A token is a run of the letters A-Z and a-z, or any other single character.
A rolling hash of the bytes ends a chunk wherever its low bits are zero, so
texts with a common passage have common chunks inside it.  What a chunk adds to
its text's count is worked out once and kept under the chunk's own bytes.
"""

from __future__ import annotations

import numpy as np

from sightline.llm.words import RunningHash

#: Bytes under the rolling hash, and one more than the bits that must be zero: chunks of about 1,000 bytes.
HASH_BYTES, CHUNK_MASK = 24, 1023
#: Bytes of chunks that one task remembers; beyond that it starts anew.
CACHE_BYTES = 64 << 20

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_CONTINUES = bytes(range(0x80, 0xC0))  # second and later bytes of a character
_KIND = bytes(97 if _LETTER[b] else 98 for b in range(256))  # "a" for letters, "b" for the first byte of any other


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of texts end that lie end to end in ``data``; every text ends one."""
    stop = np.arange(HASH_BYTES, len(data) + 1)
    hashes = RunningHash(data.astype(np.uint64) + np.uint64(1)).of(stop - HASH_BYTES, stop)
    return np.union1d(stop[(hashes & np.uint64(CHUNK_MASK)) == 0], offsets[1:])


class ChunkCounts:
    """Tokens of chunks, remembered by content.

    ``(tokens, starts with a letter, ends with a letter)`` is all that a chunk
    tells its neighbours: where a letter follows a letter across a chunk's
    edge, one token is counted on both sides.
    """

    def __init__(self, limit: int = CACHE_BYTES):
        self.limit, self.size, self.known = limit, 0, {}

    def of(self, chunk: bytes) -> tuple[int, bool, bool]:
        found = self.known.get(chunk)  # equal bytes, not only an equal hash
        if found is None:
            kinds = chunk.translate(_KIND, _CONTINUES)
            starts, ends = bool(_LETTER[chunk[0]]), bool(_LETTER[chunk[-1]])
            found = kinds.count(b"b") + kinds.count(b"ba") + kinds.startswith(b"a"), starts, ends
            if self.size > self.limit:
                self.known, self.size = {}, 0
            self.known[chunk] = found
            self.size += len(chunk)
        return found


def token_starts(data: bytes, after_letter: bool) -> np.ndarray:
    """Byte positions in ``data`` where a token starts."""
    values = np.frombuffer(data, np.uint8)
    letter = _LETTER[values]
    before = np.concatenate([[after_letter], letter[:-1]])
    return np.flatnonzero(np.where(letter, ~before, (values & 0xC0) != 0x80))


class ChunkedText:
    """One text as its chunks, with the number of tokens before each."""

    def __init__(self, chunks: list[bytes], counts: ChunkCounts):
        self.chunks, self.after_letter, self.tokens_before, self.n_tokens = chunks, [], [], 0
        last = False
        for chunk in chunks:
            tokens, starts, ends = counts.of(chunk)
            self.after_letter.append(last)
            self.tokens_before.append(self.n_tokens)
            self.n_tokens += tokens - (last and starts)
            last = ends

    def cut(self, tokens: int) -> int:
        """Bytes that the first ``tokens`` tokens take."""
        if tokens >= self.n_tokens:
            return sum(map(len, self.chunks))
        # The chunk in which the next token starts: the last one with no more tokens before it.
        i = int(np.searchsorted(self.tokens_before, tokens, "right")) - 1
        within = token_starts(self.chunks[i], self.after_letter[i])[tokens - self.tokens_before[i]]
        return sum(map(len, self.chunks[:i])) + int(within)
