"""Whole texts as byte arrays: word positions and 64-bit hashes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
BLOCK_BYTES = 1 << 20


class Block(NamedTuple):
    """Some rows of a column: text ``i`` of ``len(bounds) - 1`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts in runs of about ``size`` bytes; a longer text is a run of its own. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def lowered(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all else as it is."""
    return data + np.uint8(32) * ((data >= 65) & (data <= 90))


def words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes without ASCII white space; none spans two texts."""
    inside = ~((block.data == 32) | ((block.data >= 9) & (block.data <= 13)))
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(len(inside) + 1, bool)
    cut[block.bounds] = True
    starts = inside & (np.append(True, ~inside[:-1]) | cut[:-1])
    ends = inside & (np.append(~inside[1:], True) | cut[1:])
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for i, base in enumerate((BASE, pow(BASE, -1, 2 ** 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` reads the hash of any span."""
    up, _ = _powers_to(len(data) + 1)
    return np.append(np.uint64(0), np.cumsum(CODES[data] * up[:len(data)]))


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands."""
    _, down = _powers_to(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts])
