"""Whole texts as flat byte arrays: words, word hashes and window hashes without a Python object per word.

Texts arrive in Arrow batches.  ``byte_slices`` cuts a batch into runs of whole
texts of about half a megabyte, so that the arrays built from a run stay small
however many rows a batch has.  Only a single text longer than that makes a
larger run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# Space and the control characters tab to carriage return separate words.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII but digits and letters separates words; other characters belong to them.
NOT_ALPHANUMERIC = np.zeros(256, dtype=bool)
NOT_ALPHANUMERIC[:128] = [not chr(c).isalnum() for c in range(128)]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def byte_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, end row, bytes, offsets); a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, ends, values = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values and values.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end, and for each text the number of its first word (one more entry than texts)."""
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a word never goes on in the next text
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    up, down = np.full(size, base, dtype=np.uint64), np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole hash (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=8)
def _seeded(seed: int) -> tuple[np.ndarray, int, int]:
    """A random value for each byte and two odd multipliers."""
    rng = np.random.default_rng(seed)
    draw = rng.integers(0, 1 << 63, 258, dtype=np.uint64)
    return draw[:256] * np.uint64(2) + np.uint64(1), int(draw[256]) * 8 + 3, int(draw[257]) * 8 + 5


def _sums(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers(base % (1 << 64), 1 << max(16, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return _mixed((total[ends] - total[starts]) * down[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    table, base, _ = _seeded(seed)
    return _sums(table[data], base, starts, ends)


def run_hashes(words: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive word hashes, by its first word."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _sums(words, _seeded(seed)[2], starts, starts + length)


def runs_inside(first_words: np.ndarray, length: int) -> np.ndarray:
    """True for each run of ``length`` words that lies within one text."""
    total = int(first_words[-1])
    inside = np.ones(max(0, total - length + 1), dtype=bool)
    for cut in first_words[1:-1]:
        inside[max(0, cut - length + 1) : cut] = False
    return inside
