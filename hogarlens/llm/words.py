"""Hashes of words and word windows for whole Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18  # texts are hashed in chunks of about this size, to keep work arrays small

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)  # a number for each byte
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the step and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((_STEP, _BACK)):
            steps = np.full(size, base)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _span_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:stop]`` for each span, from one running sum over all values."""
    up, down = _powers_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null texts are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), bounds


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and stops of all words in ``data``, and the index of each text's first word.

    Words are runs of bytes other than ASCII white space; ``bounds`` are the texts' offsets from 0.
    """
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=solid[1:-1])
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(solid[1:-1] & (first[:-1] | ~solid[:-2]))
    stops = np.flatnonzero(solid[1:-1] & (first[1:] | ~solid[2:])) + 1
    return starts, stops, np.searchsorted(starts, bounds)


def hashed_words(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash the words of a string column, chunk by chunk.

    Yields the index of the chunk's first text, the hashes of all its words and the index of each
    text's first word (one more entry than texts). ``lower`` reads A-Z as a-z.
    """
    data, bounds = text_buffers(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_BYTES, "right")) - 1)
        part, own = data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at]
        starts, stops, firsts = word_spans(part, own)
        yield at, _span_hashes((_LOWER if lower else _BYTES)[part], starts, stops), firsts
        at = to


def windows(words: np.ndarray, firsts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``k`` words that lie in one text, and the index of each text's first."""
    counts = np.maximum(np.diff(firsts) - k + 1, 0)
    offsets = np.concatenate(([0], np.cumsum(counts)))
    starts = np.arange(offsets[-1]) + np.repeat(firsts[:-1] - offsets[:-1], counts)
    return _span_hashes(words, starts, starts + k), offsets


def whole(words: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of whole sequences of words, comparable to those of windows of the same length."""
    return _span_hashes(words, starts, stops)
