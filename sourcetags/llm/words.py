"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word's 64-bit hash is a polynomial of its bytes, read off running sums, so one pass over
the bytes gives the hashes of all words (or of any other substrings) without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
# Texts are taken together up to this many bytes, so the working arrays stay small.
SLICE_BYTES = 1 << 20

_byte_codes = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; :func:`substring_hash` turns two of them into a hash."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes[data] * powers(len(data))[0], out=sums[1:])
    return sums


def substring_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]``; equal substrings have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def byte_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts as ``(first, last + 1, bytes, offsets)``; a null text is empty.

    A slice holds at most ``max_bytes``, unless a single text is longer.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """Words of consecutive texts in order: byte range, text number and hash of each."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # number of the first word of each text, and the total at the end


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE, lower: bool = True) -> Words:
    """Maximal runs of bytes that are no separators, within each text.

    ``lower`` hashes A-Z as a-z. Separators are ASCII, so UTF-8 characters stay whole.
    """
    inside = ~separators[data]
    edge = np.empty(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[[0, -1]] = (inside[0], inside[-1]) if len(data) else False
    marks = np.flatnonzero(edge)
    starts, ends = marks[::2], marks[1::2]
    # A word that runs over the border of two texts is two words.
    borders = offsets[1:-1]
    borders = np.unique(borders[(borders > 0) & (borders < len(data))])
    borders = borders[inside[borders] & inside[borders - 1]]
    if len(borders):
        starts = np.sort(np.concatenate([starts, borders]))
        ends = np.sort(np.concatenate([ends, borders]))
    text = np.searchsorted(offsets, starts, "right") - 1
    hashes = substring_hash(running_hash(LOWER[data] if lower else data), starts, ends)
    return Words(starts, ends, text, hashes, np.searchsorted(text, np.arange(len(offsets))))


def run_hashes(words: Words, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each word on; the last ones of all have fewer."""
    n = len(words.hashes)
    scale, inverse = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * scale[:n], out=sums[1:])
    return mix((sums[np.minimum(np.arange(n) + size, n)] - sums[:n]) * inverse[:n] * np.uint64(BASE))


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    total, sets = run_hashes(words, size), []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(total[a : b - size + 1]))
        elif b > a:
            short = sum(int(h) * pow(BASE, k + 1, 1 << 64) for k, h in enumerate(words.hashes[a:b]))
            sets.append(mix(np.array([(short + int(b - a)) % (1 << 64)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
