"""Hashes of words and of five-word shingles for whole columns of texts, in numpy.

Words are runs of characters other than ASCII white space, with A-Z in lower case. A text's
shingles are its runs of five words; a text with fewer words has one shingle, all its words.
A missing or empty text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Bytes of text hashed at once; a longer text is hashed by itself.
CHUNK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = np.random.default_rng(2).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def chunked(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``most`` bytes: first row, their bytes, and where each text ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of a run of texts, the first word of each text (and the number of
    words at the end), and the words' first and last-plus-one bytes."""
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~_SPACE[data]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[ends] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | edges))
    stops = np.flatnonzero(word[:-1] & (~word[1:] | edges))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, ends), starts, stops


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, by its first word."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _power(_BASE, len(words)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _power(_INVERSE, len(words) + 1)[:len(words) - length + 1])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, ends in chunked(texts):
        words, first, _, _ = word_hashes(data, ends)
        count = max(0, len(words) - SHINGLE_WORDS + 1)
        shingles = np.zeros(count, dtype=np.uint64)
        for place, factor in enumerate(_PLACES):
            shingles += words[place:place + count] * factor
        shingles = mix(shingles)
        for start, stop in zip(first[:-1].tolist(), first[1:].tolist()):
            if stop - start >= SHINGLE_WORDS:
                own = np.sort(shingles[start:stop - SHINGLE_WORDS + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif stop > start:
                few = words[start:stop] * _PLACES[:stop - start]
                yield mix(few.sum(dtype=np.uint64, keepdims=True) + np.uint64(stop - start))
            else:
                yield np.zeros(0, dtype=np.uint64)
