"""CRC-32 of any phrase from running CRCs of its text.

A CRC is linear: appending n bytes to a text shifts its CRC by n bytes and adds the CRC of what was
appended. So with the running CRC known at every word's start and end, the CRC of the words between
follows by shifting the earlier value and cancelling it from the later one, whatever the phrase's length.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

from tarmac.llm.plain_words import PlainWords


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    low = np.uint32(255)
    return (tables[0][crc & low] ^ tables[1][(crc >> np.uint32(8)) & low]
            ^ tables[2][(crc >> np.uint32(16)) & low] ^ tables[3][crc >> np.uint32(24)])


def _shifts(levels: int) -> list[np.ndarray]:
    """Level k shifts a CRC by 2**k bytes, given as four tables, one for each of its bytes."""
    byte = np.array([crc32(bytes([i])) ^ crc32(b"\0") for i in range(256)], np.uint32)
    values = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    out = [byte[values & np.uint32(255)] ^ (values >> np.uint32(8))]
    while len(out) < levels:
        out.append(_apply(out[-1], _apply(out[-1], values)))
    return out


_SHIFTS = _shifts(40)


def shifted(crc: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Each CRC as it changes when ``by`` zero bytes follow, before their own CRC is added."""
    crc = crc.copy()
    for k in range(int(by.max(initial=0)).bit_length()):
        some = np.flatnonzero((by >> k) & 1)
        crc[some] = _apply(_SHIFTS[k], crc[some])
    return crc


class RunningCrc:
    """The CRCs of a run of words, at every word's start and end."""

    def __init__(self, words: PlainWords) -> None:
        self.words = words
        data, crc, at_end = words.data.tobytes(), 0, []
        for begin, end in zip(words.begins.tolist(), words.ends.tolist()):
            # The space before the word belongs to the scan; the first word has one too.
            crc = crc32(data[begin:end], crc32(b" ", crc))
            at_end.append(crc)
        self.at_end = np.array(at_end, np.uint32)
        before = np.concatenate([np.zeros(1, np.uint32), self.at_end[:-1]])[: len(at_end)]
        self.at_start = _apply(_SHIFTS[0], before) ^ np.uint32(crc32(b" "))

    def phrases(self, first: np.ndarray, width: int) -> np.ndarray:
        """CRC-32 of the ``width`` words from each word of ``first``, joined by single spaces."""
        last = first + width - 1
        return self.at_end[last] ^ shifted(self.at_start[first], self.words.ends[last] - self.words.begins[first])
