"""Lossless compression of token ids: a range coder driven by mixed context predictions.

A block is coded by many lanes side by side, each a run of consecutive ids with its own
range coder, so that numpy works on all lanes at once. They share one model, which starts
empty in every block and learns after every step. It predicts the next id in three ways:
order 2 and order 1 name the id last seen after the same two ids or one id, and order 0
has a frequency for every id. The three are added with weights that depend on how often
the named ids were right lately; those weights are learned in the block too.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
# Steps before another lane pays off.
STEPS = 256
MAGIC = b"TKC1"
HEADER = struct.Struct("<4sIIII")

# Frequencies of order 0 add up to 2**20, weights to 2**8, so all add up to 2**28.
_UNIT, _WEIGHTS = 20, 8
_TOTAL = np.uint64(_UNIT + _WEIGHTS)
_WORD, _MASK = np.uint64(32), np.uint64(0xFFFFFFFF)
_PAIRS = 1 << 18
# Steps between updates of the order-0 frequencies, and what an occurrence adds.
_REFRESH, _GAIN = 16, 24


class _Model:
    """Predictions for the next id of every lane."""

    def __init__(self, vocabulary: int, lanes: int) -> None:
        self.counts = np.ones(vocabulary, np.int64)
        self.after = [np.zeros(vocabulary, np.int64), np.zeros(_PAIRS, np.int64)]
        self.trust = [np.zeros(vocabulary, np.int64), np.zeros(_PAIRS, np.int64)]
        self.right = np.ones((32, 3), np.int64)
        self.last = np.zeros(lanes, np.int64)
        self.pair = np.zeros(lanes, np.int64)
        self.step = 0
        self.seen: list[np.ndarray] = []

    def predict(self, lanes: int) -> None:
        """Set the named ids and the weights for the first ``lanes`` lanes."""
        if self.step % _REFRESH == 0:
            if self.seen:
                self.counts += _GAIN * np.bincount(np.concatenate(self.seen), minlength=len(self.counts))
                self.seen = []
            n = len(self.counts)
            total = np.concatenate([[0], np.cumsum(self.counts)])
            self.below = np.arange(n + 1) + total * ((1 << _UNIT) - n) // total[-1]
        self.at = self.last[:lanes], self.pair[:lanes]
        self.one, self.two = self.after[0][self.at[0]], self.after[1][self.at[1]]
        self.sure = self.trust[0][self.at[0]], self.trust[1][self.at[1]]
        self.cell = self.sure[1] * 8 + self.sure[0] * 2 + (self.one == self.two)
        weight = self.right * ((1 << _WEIGHTS) - 4) // self.right.sum(1, keepdims=True)
        self.by_one = np.where(self.sure[0] > 0, weight[self.cell, 1], 0) << _UNIT
        self.by_two = np.where(self.sure[1] > 0, weight[self.cell, 2], 0) << _UNIT
        self.rest = (1 << _WEIGHTS) - ((self.by_one + self.by_two) >> _UNIT)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids' intervals begin and how wide they are."""
        low = self.below[ids]
        start = self.rest * low + self.by_one * (self.one < ids) + self.by_two * (self.two < ids)
        width = self.rest * (self.below[ids + 1] - low) + self.by_one * (self.one == ids) + self.by_two * (self.two == ids)
        return start, width

    def find(self, value: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the values."""
        plain, named = value.copy(), []
        for guess, by in ((self.one, self.by_one), (self.two, self.by_two)):
            start, width = self.interval(guess)
            named.append((value >= start) & (value < start + width))
            plain -= by * (value >= start + width)
        ids = np.searchsorted(self.below, plain // self.rest, "right") - 1
        return np.where(named[0], self.one, np.where(named[1], self.two, ids))

    def learn(self, ids: np.ndarray) -> None:
        hit = (ids == self.one) & (self.sure[0] > 0), (ids == self.two) & (self.sure[1] > 0)
        which = np.where(hit[1], 2, np.where(hit[0], 1, 0))
        self.right += np.bincount(self.cell * 3 + which, minlength=96).reshape(32, 3)
        for k in (0, 1):
            self.after[k][self.at[k]] = ids
            self.trust[k][self.at[k]] = np.where(hit[k], np.minimum(self.sure[k] + 1, 3), 1)
        lanes = len(ids)
        self.pair[:lanes] = (self.last[:lanes] * 40_503 + ids * 30_011) & (_PAIRS - 1)
        self.last[:lanes] = ids
        self.seen.append(ids)
        self.step += 1


def _layout(n: int) -> tuple[int, int]:
    """Lanes and steps for n ids."""
    lanes = max(1, min(LANES, n // STEPS))
    steps = -(-n // lanes)
    return (-(-n // steps) if steps else 0), steps


def _narrow(low, size, start, width):
    """Keep the part of each range that stands for an id; returns which lanes must move on by a word."""
    unit = size >> _TOTAL
    low += unit * start.astype(np.uint64)
    size[:] = unit * width.astype(np.uint64)
    small = np.flatnonzero(size <= _MASK)
    # A range that spans a word's edge is cut there.
    over = small[((low[small] ^ (low[small] + size[small] - np.uint64(1))) >> _WORD) != 0]
    size[over] = (~low[over] & _MASK) + np.uint64(1)
    return small


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """One block holding the ids, each below ``vocabulary``."""
    ids = np.ascontiguousarray(ids, np.uint32)
    lanes, steps = _layout(len(ids))
    head = HEADER.pack(MAGIC, len(ids), lanes, vocabulary, zlib.crc32(ids.tobytes()))
    if not lanes:
        return head
    rows = np.zeros(lanes * steps, np.int64)
    rows[: len(ids)] = ids
    rows = rows.reshape(lanes, steps).T.copy()
    short = len(ids) - (lanes - 1) * steps
    model = _Model(vocabulary, lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, np.iinfo(np.uint64).max)
    words, used = np.zeros((lanes, steps + 2), np.uint32), np.zeros(lanes, np.int64)
    for step in range(steps):
        on = lanes if step < short else lanes - 1
        now = rows[step, :on]
        model.predict(on)
        done = _narrow(low[:on], size[:on], *model.interval(now))
        words[done, used[done]] = low[done] >> _WORD
        used[done] += 1
        low[done] <<= _WORD
        size[done] <<= _WORD
        model.learn(now)
    for shift in (_WORD, np.uint64(0)):
        words[np.arange(lanes), used] = (low >> shift) & _MASK
        used += 1
    kept = words[np.arange(words.shape[1]) < used[:, None]]
    return head + used.astype("<u4").tobytes() + kept.astype("<u4").tobytes()


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; ValueError if it is damaged."""
    magic, n, lanes, vocabulary, check = HEADER.unpack_from(block)
    if magic != MAGIC or (lanes, n) != (_layout(n)[0], n):
        raise ValueError("not a block of token ids")
    if not n:
        return np.zeros(0, np.uint32)
    steps = _layout(n)[1]
    used = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
    words = np.frombuffer(block, "<u4", -1, HEADER.size + 4 * lanes).astype(np.uint64)
    if len(words) != used.sum():
        raise ValueError("block of token ids is cut short")
    words = np.concatenate([words, np.zeros(2, np.uint64)])
    at = np.cumsum(used) - used
    code = (words[at] << _WORD) | words[at + 1]
    at += 2
    short = n - (lanes - 1) * steps
    model = _Model(vocabulary, lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, np.iinfo(np.uint64).max)
    rows = np.zeros((steps, lanes), np.int64)
    for step in range(steps):
        on = lanes if step < short else lanes - 1
        model.predict(on)
        value = np.minimum((code[:on] - low[:on]) // (size[:on] >> _TOTAL), np.uint64((1 << int(_TOTAL)) - 1)).astype(np.int64)
        now = model.find(value)
        rows[step, :on] = now
        done = _narrow(low[:on], size[:on], *model.interval(now))
        code[done] = (code[done] << _WORD) | words[np.minimum(at[done], len(words) - 1)]
        at[done] += 1
        low[done] <<= _WORD
        size[done] <<= _WORD
        model.learn(now)
    ids = rows.T.reshape(-1)[:n].astype(np.uint32)
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("block of token ids is damaged")
    return ids
