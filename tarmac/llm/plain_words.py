"""Words of whole Arrow text batches as one run of bytes, lower-cased and one space apart.

Operators that hash phrases need their bytes, with whatever stood between the words reduced to a
single space. This module builds those bytes for many texts at once in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarmac.llm.wordhash import slices, text_bytes


@dataclass
class PlainWords:
    """Word i is ``data[begins[i]:ends[i]]``; text t has words ``offsets[t]`` to ``offsets[t + 1]`` - 1."""

    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and text of every run of ``width`` consecutive words, in text order."""
        text = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        first = np.arange(max(len(text) - width + 1, 0))
        inside = text[first] == text[first + width - 1]
        return first[inside], text[first[inside]]


def _plain(texts: pa.Array, separators: bytes) -> PlainWords:
    # A space behind every text ends its last word, so no word runs on into the next text.
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    data, offsets = text_bytes(pc.binary_join_element_wise(texts, space, nothing))
    change = np.arange(256, dtype=np.uint8)
    change[65:91] = change[97:123]
    change[list(separators)] = 0x20
    word = np.ones(256, bool)
    word[list(separators)] = False
    word = word[data]
    after = np.zeros(len(word), bool)
    after[1:] = word[:-1] & ~word[1:]
    kept = change[data[word | after]]
    ends = np.flatnonzero(kept == 0x20)
    begins = np.concatenate([np.zeros(1, np.int64), ends[:-1] + 1])[: len(ends)]
    return PlainWords(kept, begins, ends, np.searchsorted(np.flatnonzero(after), offsets))


def plain_words(texts: pa.Array, separators: bytes) -> Iterator[PlainWords]:
    """The words of a text column, in slices of bounded size; a null text has none.

    ``separators`` are the ASCII characters that end a word, the space among them.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets = text_bytes(texts)
    for first, last in slices(offsets):
        yield _plain(texts.slice(first, last - first), separators)
