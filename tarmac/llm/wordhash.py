"""Word hashes of whole Arrow text batches, computed in numpy.

Several operators compare words, not characters. Splitting texts into Python
strings is far slower than the comparisons themselves, so this module turns a
batch of texts into one array of 64-bit word hashes: A-Z are lower-cased, the
text is cut at a set of ASCII separators, and each word's hash is read off a
running polynomial over the bytes. Two different words share a hash with a
chance of about 2**-58.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# White space: space and the control characters from tab to carriage return.
SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but digits and letters.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())

# Texts are worked on in slices of about this many bytes, which bounds memory
# whatever an Arrow batch holds; a longer text is a slice of its own.
SLICE_BYTES = 1 << 17

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown as longer slices arrive."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> None:
        if len(self.up) < n:
            with np.errstate(over="ignore"):
                self.up, self.down = (
                    np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))
                    for base in (_BASE, _BASE_INVERSE)
                )


_powers = _Powers()


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]  # A-Z count as a-z
    return values


_BYTES = _byte_values()


@dataclass
class Words:
    """Hashes of the words of some texts; text i has words[offsets[i]:offsets[i + 1]]."""

    hashes: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offset in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts into runs [first, last) of at most ``most`` bytes, or one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> Words:
    """Hash the words of texts given as bytes and offsets (see :func:`text_bytes`)."""
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = inside[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    full = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][full]
    begins[edge] = word[edge]
    edge = offsets[1:][full] - 1
    ends[edge] = word[edge]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    _powers.upto(len(data))
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers.up[: len(data)], out=running[1:])
    hashes = mix((running[ends] - running[begins]) * _powers.down[begins])
    return Words(hashes, np.searchsorted(begins, offsets))


def hashed_texts(texts: pa.Array, separators: bytes) -> Iterator[tuple[int, Words]]:
    """For each slice of a text column, the index of its first text and its word hashes."""
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets):
        at = offsets[first : last + 1]
        yield first, hash_words(data[at[0] : at[-1]], at - at[0], separators)
