"""Word hashes of whole columns of text, computed on their bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
BYTE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
FOLDED = BYTE.copy()
FOLDED[65:91] = BYTE[97:123]
"""As ``BYTE``, with A to Z read as a to z."""


def scatter(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins and ends; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and where each text's words begin and end.

    ``fold`` reads A to Z as a to z. Different words share a hash with a chance of
    about 2**-64.
    """
    data, bounds = text_bytes(texts)
    solid = ~BLANK[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    inner = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[inner] = solid[inner]
    first = np.flatnonzero(starts)
    if not len(first):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    data, solid = data[first[0] :], solid[first[0] :]
    first, bounds = first - first[0], bounds - first[0]
    place = np.arange(1, len(data) + 1, dtype=np.uint32)
    place -= np.repeat(first.astype(np.uint32), np.diff(first, append=len(data)))
    value = (FOLDED if fold else BYTE)[data]
    value *= place * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
    value ^= value >> np.uint64(29)
    value[~solid] = 0
    return scatter(np.add.reduceat(value, first)), np.searchsorted(first, bounds)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive items; runs may cross texts."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        total = total * np.uint64(0x2545F4914F6CDD1D) + words[k : len(words) - length + 1 + k]
    return scatter(total)
