"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers.

Words are separated by single ASCII bytes only, so UTF-8 text can be cut bytewise. A-Z are
lower-cased. The hash of a word is a polynomial over random byte values modulo 2**64, mixed at
the end; two different words agree with a probability of about 2**-56.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_NOTHING, _SPACE = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
_RANDOM = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=_U) * _U(2) + _U(1)
for _upper in range(ord("A"), ord("Z") + 1):
    _BYTE_VALUES[_upper] = _BYTE_VALUES[_upper + 32]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    for first, last in ranges:
        found[first : last + 1] = True
    return found


#: Words are runs of anything but the space and the control characters 9 to 13.
WHITE_SPACE = _byte_set((0x09, 0x0D), (0x20, 0x20))
#: Words are runs of digits, letters and everything beyond ASCII.
NOT_WORD = _byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


class Words(NamedTuple):
    """Hashes of consecutive words, and for each text the index of its first word (one more at the end)."""

    hashes: np.ndarray
    first: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others (one to one)."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, dtype=_U)
    found[:1] = 1
    return np.multiply.accumulate(found)


class _Powers:
    """Powers of the hash's base and of its inverse, grown on demand."""

    up = down = np.ones(1, dtype=_U)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up[:n], cls.down[:n]


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column, a space after each text, and where each text starts (one more at the
    end); a null is empty."""
    texts = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), _NOTHING, _SPACE)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8), offsets


def _hashes(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of a piece that ends with a separator."""
    apart = np.concatenate(([True], separators[data]))
    edges = np.flatnonzero(apart[1:] != apart[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.of(len(data))
    sums = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum(_BYTE_VALUES[data] * up, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), starts


def hashed_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, piece: int = 1 << 17) -> Words:
    """The hashed words of every text. Bytes are worked through in pieces cut at separators, so that only a
    single word longer than `piece` needs more memory."""
    data, offsets = _bytes_and_offsets(texts)
    hashes, starts = [np.empty(0, _U)], [np.empty(0, np.int64)]
    begin, stop = int(offsets[0]), int(offsets[-1])
    while begin < stop:
        size = piece
        while not (cuts := np.flatnonzero(separators[data[max(begin, min(begin + size, stop) - 4096) : min(begin + size, stop)]])).size:
            size += 4096
        end = max(begin, min(begin + size, stop) - 4096) + int(cuts[-1]) + 1
        found, at = _hashes(data[begin:end], separators)
        hashes.append(found)
        starts.append(at + begin)
        begin = end
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets))


def word_counts(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """The number of words of every text."""
    data, offsets = _bytes_and_offsets(texts)
    data = data[offsets[0] : offsets[-1]]
    apart = np.concatenate(([True], separators[data]))
    started = np.concatenate(([0], np.cumsum(apart[:-1] & ~apart[1:])))
    return np.diff(started[offsets - offsets[0]])
