"""Word and shingle hashes of whole texts, computed on Arrow buffers with numpy.

Words are maximal runs of bytes other than the space and ``\\t \\n \\v \\f \\r``.
All functions work on slices of a few megabytes, so memory does not grow with
the Arrow batch; only a single text longer than a slice makes one larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
#: Byte values that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_random = np.random.Generator(np.random.PCG64(20240501))
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]
_PLACE = _random.integers(1, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IN_SHINGLE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser that spreads every input bit over the result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Slice:
    """Consecutive texts: their bytes and where each text starts and ends in them."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of an Arrow array in slices of about ``size`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
        end = min(max(end, at + 1), n)
        yield Slice(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def word_spans(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each text (one entry more than texts)."""
    inside = ~_IS_SPACE[part.data]
    n = len(inside)
    edge = np.zeros(n + 1, dtype=bool)  # a text ends before this byte
    edge[part.bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:n]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, part.bounds)


def word_hashes(part: Slice, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word (A-Z as a-z if ``lower``), and the first word of each text."""
    starts, ends, first = word_spans(part)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    inside = ~_IS_SPACE[part.data]
    letters = (_LOWER_BYTE if lower else _BYTE)[part.data[inside]]
    sizes = ends - starts
    begin = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    place = np.arange(len(letters)) - np.repeat(begin, sizes)
    letters *= _PLACE[place & 0xFFFF]
    return mixed(np.add.reduceat(letters, begin) + sizes.astype(np.uint64)), first


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``width``-word shingles at each place, and each text's first shingle.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(first)
    lengths = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(lengths)))
    if not begin[-1]:
        return np.zeros(0, np.uint64), begin
    at = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], lengths)
    end = np.repeat(first[1:], lengths)
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        place = at + k
        there = place < end
        out += np.where(there, words[np.minimum(place, len(words) - 1)], 0).astype(np.uint64) * _IN_SHINGLE[k]
    return mixed(out), begin
