"""Vectorised word handling over Arrow text columns, shared by the text operators.

Words are runs of bytes other than ASCII white space (space and \\t..\\r), which in UTF-8 is the
same as matching ``[^\\x20\\x09-\\x0D]+`` on the text.  Texts are handled in slabs of whole
documents holding about ``SLAB_BYTES``, so memory stays small however many documents a batch has;
one document longer than that forms its own slab.  Hashes are fixed functions of the bytes: every
process on every machine gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_SEQUENCE_BASE = 0xD1342543DE82EF95


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            if n > 8 * SLAB_BYTES:  # a very long text: do not keep its table
                return _powers(self.base, n), _powers(self.inverse, n)
            self.up, self.down = _powers(self.base, n), _powers(self.inverse, n)
        return self.up, self.down


_byte_powers, _word_powers = _Powers(_BASE), _Powers(_SEQUENCE_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHashes:
    """Hashes of any spans of a sequence of 64-bit codes, from one pass over the sequence."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        up, self.down = _byte_powers.upto(n + 1)
        self.total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes * up[:n], out=self.total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts])


@dataclass
class Slab:
    """The words of some consecutive documents of a batch.

    ``first`` is the batch index of the first document; document i of the slab holds words
    ``bounds[i]`` to ``bounds[i + 1]``; word j is ``data[starts[j]:ends[j]]``.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One 64-bit hash per word; ``lower`` folds A-Z first."""
        return SpanHashes((_LOWER_CODES if lower else _BYTE_CODES)[self.data])(self.starts, self.ends)


def slabs(texts: pa.Array) -> Iterator[Slab]:
    """Split a text column (nulls count as empty) into slabs of words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLAB_BYTES, side="right")) - 1)
        cut = offsets[at:to + 1] - offsets[at]
        part = data[offsets[at]:offsets[to]]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[cut] = True
        word = ~_SPACE[part]
        before = np.concatenate(([False], word[:-1])) if len(part) else word
        starts = np.flatnonzero(word & (~before | edge[:-1]))
        after = np.concatenate((word[1:], [False])) if len(part) else word
        ends = np.flatnonzero(word & (~after | edge[1:])) + 1
        yield Slab(at, part, starts, ends, np.searchsorted(starts, cut))
        at = to


def sequence_hashes(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` consecutive words that stays inside one document.

    Returns the hash of the run starting at each word, and for each word whether such a run
    starts there.
    """
    n = len(words)
    inside = np.zeros(n, dtype=bool)
    if n < length:
        return np.zeros(n, dtype=np.uint64), inside
    up, down = _word_powers.upto(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * up[:n], out=total[1:])
    out = np.zeros(n, dtype=np.uint64)
    out[:n - length + 1] = mix((total[length:] - total[:n - length + 1]) * down[:n - length + 1])
    document_end = np.repeat(bounds[1:], np.diff(bounds))
    inside[:] = np.arange(n) + length <= document_end
    return out, inside
