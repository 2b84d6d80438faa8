"""Hashed word shingles of whole texts, computed over Arrow batches.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
A text's set holds one 64-bit hash for each distinct run of words, five unless
said otherwise; a text of fewer words has its whole word sequence as the only
element, and a text without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from loggerlake.llm.text_blocks import TextBlock, text_blocks

SHINGLE_WORDS = 5

_rng = np.random.default_rng(20210101)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_PLACES = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def word_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and where each text's words begin."""
    data, offsets = block.data, block.offsets
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _powers_up_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return scramble((sums[ends] - sums[begins]) * down[begins]), np.searchsorted(begins, offsets)


def shingle_sets(column: pa.Array, length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct hashes (uint64) of runs of ``length`` words, five at most, of each text in turn."""
    for block in text_blocks(column):
        words, first_word = word_hashes(block)
        n = max(0, len(words) - length + 1)
        runs = np.zeros(n, np.uint64)
        for k, place in enumerate(_PLACES[:length]):
            runs += words[k : k + n] * place
        runs = scramble(runs)
        for a, b in zip(first_word[:-1], first_word[1:], strict=True):
            if b - a >= length:
                yield np.unique(runs[a : b - length + 1])
            elif b > a:
                yield scramble(np.sum(words[a:b] * _PLACES[: b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)
