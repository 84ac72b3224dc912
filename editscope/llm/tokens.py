"""Vectorised word scanning and rolling hashes over Arrow text columns.

Texts are handled as one run of UTF-8 bytes per block, so the cost is a few numpy
passes per byte and no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; each numpy temporary takes up to eight times as much.
BLOCK_BYTES = 1 << 20

_U64 = np.uint64
_BASE = _U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    for low, high in ranges:
        out[low:high + 1] = True
    return out


#: Every byte but ASCII white space.
NON_SPACE = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits and every byte of a non-ASCII character.
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def lower_case(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                values = np.full(size, base, dtype=np.uint64)
                values[0] = 1
                setattr(self, name, np.multiply.accumulate(values))
        return self.up[:n], self.down[:n]


_POWERS = Powers()


class Rolling:
    """Rabin-Karp hashes of any spans of a sequence of codes, from one running sum."""

    def __init__(self, codes: np.ndarray) -> None:
        up, self.down = _POWERS.upto(len(codes) + 1)
        self.total = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[:-1], out=self.total[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def every(self, size: int) -> np.ndarray:
        """The hash of ``codes[i:i + size]`` for every i."""
        n = max(len(self.total) - size, 0)
        return mix((self.total[size:] - self.total[:n]) * self.down[:n] + _U64(size))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return Rolling(codes).spans(starts, ends)


def byte_hashes(block: Block, lower: bool = False) -> Rolling:
    return Rolling(_BYTE_CODE[_LOWER[block.data] if lower else block.data])


@dataclass
class Block:
    """Some documents' bytes: document i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block in text order; document i has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def documents(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole documents; null counts as empty.

    A block holds about ``block_bytes``, or one document if that is longer.
    """
    done = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = chunk.fill_null("" if not pa.types.is_binary(chunk.type) else b"").cast(pa.large_binary())
        raw = chunk.buffers()
        offsets = np.frombuffer(raw[1], dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1] if len(chunk) else \
            np.zeros(1, dtype=np.int64)
        data = np.frombuffer(raw[2], dtype=np.uint8) if raw[2] is not None else np.zeros(0, dtype=np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1)
            yield Block(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], done + at)
            at = to
        done += len(chunk)


def words(block: Block, word_bytes: np.ndarray = NON_SPACE, lower: bool = False) -> Words:
    """Maximal runs of ``word_bytes`` inside each document, with a 64-bit hash each."""
    inside = np.zeros(len(block.data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[block.data]
    breaks = np.zeros(len(block.data) + 1, dtype=bool)
    breaks[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
    return Words(starts, ends, np.searchsorted(starts, block.offsets), byte_hashes(block, lower).spans(starts, ends))


def window_starts(counts: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First unit of every window of ``size`` units that lies inside one document, and its document."""
    n = np.maximum(counts - size + 1, 0)
    documents = np.repeat(np.arange(len(counts)), n)
    skipped = np.cumsum(n) - n
    return np.arange(n.sum()) - skipped[documents] + bounds[:-1][documents], documents


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Mark the units that lie in any span ``[start, start + size)``."""
    edges = np.bincount(starts, minlength=total + 1) - np.bincount(starts + size, minlength=total + 1)
    return np.cumsum(edges[:total]) > 0


def spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true inside each document: starts, ends, and the runs before each offset."""
    edge = np.zeros(len(mask) + 1, dtype=bool)
    edge[offsets] = True
    padded = np.zeros(len(mask) + 2, dtype=bool)
    padded[1:-1] = mask
    starts = np.flatnonzero(padded[1:] & (~padded[:-1] | edge))
    ends = np.flatnonzero(padded[:-1] & (~padded[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)
