"""Bit predictions for the bytes of texts, mixed from contexts of several lengths.

A byte is coded as a path through a binary tree in which common bytes are near the top. A run is a
byte with the six before it. For every step of its path, the contexts of one to six bytes vote by
how often either branch followed them in the corpus. The votes are added in the logistic domain,
with weights that a gate picks by the longest context that is known and how sure it is. A context's
hash is the number its bytes form, so different contexts never share counts.

Costs depend on the run only, so each distinct run of a corpus is worked out once. While a text is
read, the mix is refined: several mixes compete, and every stretch of text shifts trust to those
that predicted it best.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ORDERS = (1, 2, 3, 4, 5, 6)
LONGEST = max(ORDERS)
# Stand before and after every text; no UTF-8 text holds these bytes.
PAD, END = 0xF8, 0xFF
SMOOTH = 0.15
# Votes are kept in steps of 1/12, up to 127 of them.
VOTE_STEPS = 12
# The competing mixes: how far their contexts reach and how strongly they trust the votes.
MIXES = ((6, 1.0), (6, 0.75), (6, 1.3), (3, 1.0))
REACHES = tuple(sorted({reach for reach, _ in MIXES}))
GATES = 2 * (LONGEST + 1)
# Parts of a bit in which costs are stated, and bytes after which trust moves.
PARTS, STRETCH, SHIFT = 512, 512, 0.02

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of all texts in one array, and where each text's runs start and how many it has, its end included.

    The seven entries between two texts belong to none; their last byte is ``PAD``. A null text is empty.
    """
    whole = pc.fill_null(texts.cast(pa.large_binary()), b"")
    pad, end, nothing = (pa.scalar(b, pa.large_binary()) for b in (bytes([PAD]) * 7, bytes([END]), b""))
    joined = pc.binary_join_element_wise(pad, whole, end, nothing)
    if not len(joined):
        return np.zeros(0, ">u8"), np.zeros(0, np.int64), np.zeros(0, np.int64)
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = _LOWER[np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,)), offsets[:-1] - offsets[0], np.diff(offsets) - 7


def plain(some: np.ndarray) -> np.ndarray:
    """Entries of ``runs`` as numbers of seven bytes."""
    return some.astype(np.uint64) & np.uint64((1 << 8 * (LONGEST + 1)) - 1)


def distinct(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs among entries of ``runs``, and how often each occurs."""
    ordered = plain(some)
    ordered.sort()
    first = np.flatnonzero(np.concatenate([[len(ordered) > 0], ordered[1:] != ordered[:-1]])[: len(ordered)])
    run, times = ordered[first].view(np.int64), np.diff(np.append(first, len(ordered)))
    real = (run & 0xFF) != PAD
    return run[real], times[real]


@dataclass
class Tree:
    """For each byte, the nodes on its path and the branch taken at each."""

    depth: np.ndarray
    first: np.ndarray
    node: np.ndarray
    branch: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Tree:
        """A Huffman tree for how often each byte occurs; bytes that don't occur get long paths."""
        heap = [(int(n) * 256 + 1, byte, byte) for byte, n in enumerate(counts)]
        heapq.heapify(heap)
        above: dict[int, tuple[int, int]] = {}
        for made in range(256, 511):
            (n, _, left), (m, _, right) = heapq.heappop(heap), heapq.heappop(heap)
            above[left], above[right] = (made, 0), (made, 1)
            heapq.heappush(heap, (n + m, made, made))
        paths = []
        for byte in range(256):
            path, item = [], byte
            while item in above:
                path.append(above[item])
                item = above[item][0]
            paths.append(path)
        depth = np.array([len(p) for p in paths])
        flat = np.array([step for p in paths for step in p])
        return cls(depth, np.cumsum(depth) - depth, flat[:, 0] - 256, flat[:, 1])

    def steps(self, run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The steps to each run's last byte: whose they are, node, branch taken, and each run's first step."""
        byte = run & 0xFF
        depth = self.depth[byte]
        first = np.cumsum(depth) - depth
        step = np.arange(depth.sum()) - np.repeat(first - self.first[byte], depth)
        return np.repeat(np.arange(len(run)), depth), self.node[step], self.branch[step], first


def votes(tree: Tree, run: np.ndarray, times: np.ndarray) -> pa.Array:
    """Each run's votes for branch 1 at every step, by all runs with the same context; these must stand together.

    Every vote is given twice: as it is, and as it would be had the run occurred once less.
    """
    context = run >> 8
    group = np.cumsum(np.concatenate([[0], context[1:] != context[:-1]])) if len(run) else context
    owner, node, branch, first = tree.steps(run)
    _, place = np.unique(group[owner] << 8 | node, return_inverse=True)
    n = times[owner].astype(np.float64)
    one, both = np.bincount(place, n * branch)[place], np.bincount(place, n)[place]
    less = (n > 0) * np.array([[0.0], [1.0]])
    vote = np.log((one - less * branch + SMOOTH) / (both - one - less * (1 - branch) + SMOOTH)).T
    vote = np.rint(vote * VOTE_STEPS).clip(-127, 127).astype(np.int8)
    offsets = 2 * np.append(first, len(owner)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(run), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(vote))])


def read_votes(tree: Tree, run: np.ndarray, column: pa.Array) -> np.ndarray:
    """The votes of all contexts, shortest first, from the joined results of ``votes``: as they are, and with the run left out."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column)]
    owner, _, _, first = tree.steps(run)
    size = 2 * tree.depth[run & 0xFF]
    at = (offsets - 2 * first)[owner] + 2 * np.arange(len(owner))
    flat = np.frombuffer(column.buffers()[2], np.int8)
    places = at + np.arange(len(ORDERS))[:, None] * size[owner]
    return np.stack([flat[places], flat[places + 1]]).astype(np.float32) / VOTE_STEPS


def gate(vote: np.ndarray) -> np.ndarray:
    """Which weights apply at each step, from the votes of all contexts."""
    longest = ((vote != 0) * np.arange(1, len(vote) + 1)[:, None]).max(0, initial=0)
    sure = np.abs(np.take_along_axis(vote, np.maximum(longest - 1, 0)[None], 0)[0]) > 2.5
    return 2 * longest + sure


def first_weights() -> np.ndarray:
    """Weights before anything is learned, for each reach, gate and context."""
    return np.stack([np.where(np.arange(LONGEST) < reach, 1.5 / reach, 0) * np.ones((GATES, 1)) for reach in REACHES])


class Learner:
    """Learns the gate's weights online from steps with known branches."""

    def __init__(self) -> None:
        self.weights, self.seen, self.turn = first_weights(), np.zeros((len(REACHES), GATES)), 0

    def learn(self, vote: np.ndarray, branch: np.ndarray, times: np.ndarray) -> None:
        """One step towards the weights that would have predicted ``branch``, each counted ``times`` times."""
        rate = 3 / (10 + self.turn / 20)
        self.turn += 1
        for r, reach in enumerate(REACHES):
            some = vote[:reach]
            at = gate(some)
            mixed = (self.weights[r, at, :reach].T * some).sum(0).clip(-20, 20)
            wrong = (branch - 1 / (1 + np.exp(-mixed))) * times
            seen = np.bincount(at, times, GATES)
            for k in range(reach):
                self.weights[r, :, k] += rate * np.bincount(at, wrong * some[k], GATES) / (seen + 50)
            self.seen[r] += seen


def costs(tree: Tree, weights: np.ndarray, run: np.ndarray, vote: np.ndarray) -> np.ndarray:
    """What each run's last byte costs under every mix, rounded up to parts of a bit; 16 bits of a number for each."""
    _, _, branch, first = tree.steps(run)
    packed = np.zeros(len(run), np.uint64)
    for m, (reach, strength) in enumerate(MIXES if len(run) else ()):
        some = vote[:reach]
        mixed = (weights[REACHES.index(reach), gate(some), :reach].T * some).sum(0)
        bits = np.add.reduceat(np.log2(1 + np.exp((mixed * (1 - 2 * branch) * strength).clip(-16, 16))), first)
        packed |= np.minimum(np.floor(bits * PARTS) + 1, 0xFFFF).astype(np.uint64) << np.uint64(16 * m)
    return packed.view(np.int64)


def stretches(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts of ``runs`` into stretches: where each begins, whether it belongs to a text, and how many each text has."""
    parts = -(-sizes // STRETCH)
    begin = np.cumsum(parts) - parts
    inside = np.repeat(starts, parts) + (np.arange(parts.sum()) - np.repeat(begin, parts)) * STRETCH
    between = (starts + sizes)[:-1]
    cuts = np.concatenate([inside, between])
    order = np.argsort(cuts, kind="stable")
    return cuts[order], order < len(inside), parts


def adapted(cost: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Total bits of each text, from the bits of its stretches under every mix, when trust moves after each stretch."""
    begin = np.cumsum(parts) - parts
    trust = np.full((len(parts), len(MIXES)), 1 / len(MIXES))
    total = np.zeros(len(parts))
    on = np.arange(len(parts))
    for turn in range(parts.max(initial=0)):
        on = on[parts[on] > turn]
        now = cost[begin[on] + turn]
        least = now.min(1, keepdims=True)
        share = trust[on] * np.exp2(least - now)
        total[on] += least[:, 0] - np.log2(share.sum(1))
        trust[on] = (1 - SHIFT) * share / share.sum(1, keepdims=True) + SHIFT / len(MIXES)
    return total


def by_context(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted runs with their counts, cut only where the context changes."""
    run = times = np.zeros(0, np.int64)
    for batch in batches:
        run, times = np.append(run, batch["run"].to_numpy()), np.append(times, batch["n"].to_numpy())
        if len(run):
            cut = np.searchsorted(run, run[-1] >> 8 << 8)
            yield run[:cut], times[:cut]
            run, times = run[cut:], times[cut:]
    yield run, times
