"""Word shingles as 64-bit hashes, computed with NumPy over whole batches of texts.

Words are maximal runs of characters other than space and tab to carriage return, with A-Z
lower-cased. All of these separators are single bytes in UTF-8, so the work is done on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are hashed together in chunks of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 3
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LETTERS = np.random.default_rng(20160101).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_MIX = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of many texts at once; the power tables grow with the longest chunk."""

    def __init__(self) -> None:
        self._grow(CHUNK_BYTES + 1)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the number of words before each text (with a last total)."""
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
        if len(data) > len(self.up):
            self._grow(len(data))
        space = _SPACE[data]
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        start, end = edge[0::2], edge[1::2]
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_LETTERS[data] * self.up[:len(data)], out=total[1:])
        hashes = mix((total[end] - total[start]) * self.down[start])
        begins = np.cumsum([1] + [len(t) + 1 for t in texts])
        return hashes, np.searchsorted(start, begins)


def in_chunks(texts: list[bytes], size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes together; a longer text stands alone."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if i > first and held + len(text) > size:
            yield first, i
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield first, len(texts)


def shingle_sets(texts: list[bytes], hasher: WordHasher, width: int = 3) -> Iterator[tuple[np.ndarray, int]]:
    """For each text: its sorted distinct shingle hashes, and a hash of its whole word sequence.

    A text with fewer than ``width`` words has its whole sequence as the only shingle; a text
    without words has an empty set and the sequence hash 0.
    """
    factors = [np.uint64(x) for x in _powers(0xD1342543DE82EF95, width + 1)[1:]]
    for first, last in in_chunks(texts):
        words, at = hasher.words(texts[first:last])
        total = np.concatenate([[np.uint64(0)], np.cumsum(words * hasher.up[:len(words)], dtype=np.uint64)])
        lengths = np.diff(at)
        whole = mix((total[at[1:]] - total[at[:-1]]) * hasher.down[at[:-1]] + lengths.astype(np.uint64))
        whole[lengths > 0] |= np.uint64(1)
        whole[lengths == 0] = 0
        joined = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k, factor in enumerate(factors):
            joined += words[k:len(words) - width + 1 + k] * factor if len(joined) else joined
        joined = mix(joined)
        for a, b, own in zip(at[:-1], at[1:], whole):
            if b - a >= width:
                yield np.unique(joined[a:b - width + 1]), int(own)
            else:
                yield own[None][:b - a], int(own)
