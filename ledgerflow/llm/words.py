"""Words of an Arrow batch of texts as 64-bit hashes, computed over whole buffers with NumPy.

A word is a run of characters other than ASCII white space.  Texts may be null or of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32

_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: Bytes hashed at once, so that intermediate arrays stay in cache and memory stays bounded.
SLICE = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins (one more entry than texts)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), ends


def hashed_words(texts: pa.Array, fold: np.ndarray = LOWER) -> Iterator[np.ndarray]:
    """For each text in turn, the hashes of its words in order."""
    data, ends = buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE, side="right")) - 1)
        cuts = ends[first:last + 1] - ends[first]
        hashes, bounds = _slice(fold[data[ends[first]:ends[last]]], cuts)
        for k in range(last - first):
            yield hashes[bounds[k]:bounds[k + 1]]
        first = last


def _slice(chars: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~SPACE[chars]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = cuts[cuts < len(chars)]
    begins[edges] = inside[edges]
    kept = np.flatnonzero(inside)
    starts = np.flatnonzero(begins[kept])
    bounds = np.searchsorted(kept[starts], cuts)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = np.diff(starts, append=len(kept))
    place = np.arange(len(kept)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
    return mixed(np.add.reduceat(_CODES[chars[kept]] * powers[place], starts)), bounds


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of all runs of `width` words, sorted; a shorter text is one run as a whole."""
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        runs = (runs + words[k:len(words) - width + 1 + k]) * _STEP
    return np.unique(mixed(runs + np.uint64(width)))
