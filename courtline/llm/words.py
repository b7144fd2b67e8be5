"""Words of Arrow text batches as 64-bit hashes, computed on whole byte arrays.

A word is a run of bytes other than space and the controls 0x09 to 0x0D, or other than all
ASCII characters that are neither letters nor digits (PLAIN). Hashes are
polynomials over a word's bytes, so equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
PLAIN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can choose a bucket."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        values = np.full(size, base, dtype=np.uint64)
        values[0] = 1
        return np.cumprod(values)
    return table(_BASE), table(_INVERSE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each begins; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Segment:
    """Whole words of some rows: at most SEGMENT_BYTES, unless one word is longer."""

    def __init__(self, data: np.ndarray, row_starts: np.ndarray, first_row: int, lower: bool,
                 breaks: np.ndarray):
        self.data = _LOWER[data] if lower else data
        word = ~breaks[data]
        first = np.zeros(len(data) + 1, dtype=bool)
        first[row_starts[(row_starts >= 0) & (row_starts < len(data))]] = True
        first[0] = True
        begins = word & first[:-1]
        begins[1:] |= word[1:] & ~word[:-1]
        ends = np.ones(len(data), dtype=bool)
        ends[:-1] = ~word[1:] | first[1:-1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(word & ends) + 1
        #: The row of each word, counted within the batch.
        self.rows = np.searchsorted(row_starts, self.starts, side="right") - 1 + first_row
        size = 1 << max(len(data), SEGMENT_BYTES).bit_length()
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def segments(texts: pa.Array, lower: bool = True, breaks: np.ndarray = SPACE) -> Iterator[Segment]:
    """All words of the texts, a segment at a time, cut only between words."""
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(data):
        end = at + SEGMENT_BYTES
        if end >= len(data):
            end = len(data)
        else:
            row_end = offsets[np.searchsorted(offsets, end, side="right") - 1]
            if row_end > at:
                end = int(row_end)
            else:  # inside one long text: cut at its last space before the end, or the first after it
                spaces = np.flatnonzero(breaks[data[at:end]])
                if len(spaces):
                    end = at + int(spaces[-1]) + 1
                else:
                    row_end = int(offsets[np.searchsorted(offsets, at, side="right")])
                    step = end
                    while step < row_end and not breaks[data[step:step + SEGMENT_BYTES]].any():
                        step += SEGMENT_BYTES
                    found = np.flatnonzero(breaks[data[step:step + SEGMENT_BYTES]])
                    end = min(row_end, step + int(found[0]) + 1 if len(found) else row_end)
        first = int(np.searchsorted(offsets, at, side="right")) - 1
        last = int(np.searchsorted(offsets, end, side="left"))
        yield Segment(data[at:end], offsets[first:last] - at, first, lower, breaks)
        at = end


def word_hashes(texts: pa.Array, lower: bool = True,
                breaks: np.ndarray = SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of whole rows, some rows at a time: (first row, words per row, hashes)."""
    data, offsets = text_bytes(texts)
    del data
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SEGMENT_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        parts = list(segments(texts.slice(first, last - first), lower, breaks))
        rows = np.concatenate([p.rows for p in parts]) if parts else np.zeros(0, dtype=np.int64)
        hashes = (np.concatenate([p.hashes(p.starts, p.ends) for p in parts])
                  if parts else np.zeros(0, dtype=np.uint64))
        yield first, np.bincount(rows, minlength=last - first), hashes
        first = last
