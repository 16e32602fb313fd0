"""Pairs of 64-bit fingerprints that differ in a few bits, without comparing all pairs.

The bits are cut into parts, and every fingerprint deals ``most + 1`` shares among them. A part with s
shares is probed for fingerprints that differ there in fewer than s bits. If another fingerprint were
missed by every probe, it would differ in at least s bits of each part, which adds up to ``most + 1``:
so every pair within ``most`` bits is met. Bits that tend to agree are put into one part, which leaves
the others selective, and each fingerprint deals its shares where the fewest others are expected.

Some values are held by very many fingerprints, as in a large group of near copies. Fingerprints that
would have to probe one meet at midpoints instead: two of them within ``most`` bits both lie within half
of that of some common value, and few fingerprints can lie that close to one value.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.config import materialize

BITS = 64
# Bits whose joint distribution is counted exactly; the estimate for a part multiplies its pieces.
PIECE = 8


def _set_bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype("<i8").view(np.uint8), bitorder="little").reshape(-1, BITS)


def _masks(bits: list[int], most: int) -> np.ndarray:
    """All ways to flip up to ``most`` of the bits, none first."""
    flips = [sum(1 << b for b in some) for n in range(most + 1) for some in combinations(bits, n)]
    return np.array(flips, np.uint64).view(np.int64)


def _part_mask(part: list[int]) -> np.int64:
    return np.array([sum(1 << b for b in part)], np.uint64).view(np.int64)[0]


def correlated_parts(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Cut the bits into parts of nearly equal size, each grown from bits that tend to agree or to oppose.

    ``both[i, j]`` counts the fingerprints with bits i and j set, of ``n`` in all.
    """
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, out = list(range(BITS)), []
    for k in range(parts):
        part = [left.pop(0)]
        while len(part) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            part.append(left.pop(int(np.argmax(related[np.ix_(part, left)].sum(0)))))
        out.append(part)
    return out


class Shares:
    """Deals shares to the parts of each fingerprint by dynamic programming on expected candidates."""

    def __init__(self, parts: list[list[int]], counts: dict[tuple[int, int], np.ndarray], n: int, most: int) -> None:
        self.parts, self.most, self.n = parts, most, n
        far = np.bitwise_count(np.arange(1 << PIECE)[:, None] ^ np.arange(1 << PIECE))
        # Share of fingerprints at each distance from each value of a piece.
        self.at = {piece: np.stack([(far == r) @ found for r in range(most + 1)]) / max(n, 1) for piece, found in counts.items()}

    def expected(self, bits: np.ndarray) -> np.ndarray:
        """Cost by part, shares and fingerprint: probes and the fingerprints that they should meet."""
        cost = np.zeros((len(self.parts), self.most + 2, len(bits)))
        for p, part in enumerate(self.parts):
            near = np.zeros((self.most + 1, len(bits)))
            near[0] = 1
            for k, piece in enumerate(pieces(part)):
                own = self.at[p, k][:, piece_values(bits, piece)]
                near = np.stack([sum(near[i] * own[r - i] for i in range(r + 1)) for r in range(self.most + 1)])
            probes = np.cumsum([comb(len(part), r) for r in range(self.most + 1)])
            cost[p, 1:] = np.cumsum(near, axis=0) * self.n + probes[:, None]
        return cost

    def deal(self, prints: np.ndarray) -> np.ndarray:
        """Shares by part and fingerprint; each column adds up to ``most`` + 1."""
        cost = self.expected(_set_bits(prints))
        total = self.most + 1
        best = np.full((total + 1, len(prints)), np.inf)
        best[0] = 0
        taken = []
        for own in cost:
            options = np.full((total + 1, total + 1, len(prints)), np.inf)  # shares so far, shares here
            for so_far in range(total + 1):
                for here in range(so_far + 1):
                    options[so_far, here] = best[so_far - here] + own[here]
            taken.append(options.argmin(1))
            best = options.min(1)
        out, left = np.zeros((len(cost), len(prints)), np.int64), np.full(len(prints), total)
        for p in reversed(range(len(cost))):
            out[p] = taken[p][left, np.arange(len(prints))]
            left -= out[p]
        return out


def pieces(part: list[int]) -> list[list[int]]:
    return [part[k : k + PIECE] for k in range(0, len(part), PIECE)]


def piece_values(bits: np.ndarray, piece: list[int]) -> np.ndarray:
    return bits[:, piece] @ (1 << np.arange(len(piece)))


def _bits_set_together(prints: DataFrame) -> np.ndarray:
    """For every two bits, the fingerprints that have both; 4,096 numbers whatever the input."""

    def count(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _set_bits(batch["print"].to_numpy()).astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.reshape(-1).astype(np.int64))], names=["cell", "n"])

    out = np.zeros(BITS * BITS)
    for row in prints.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        out[row.cell] = row.n
    return out.reshape(BITS, BITS)


def _piece_counts(prints: DataFrame, parts: list[list[int]]) -> dict[tuple[int, int], np.ndarray]:
    """How many fingerprints have each value of each piece: 256 numbers for every eight bits."""
    where = [(p, k, piece) for p, part in enumerate(parts) for k, piece in enumerate(pieces(part))]
    size = 1 << PIECE

    def count(batches):
        total = np.zeros((len(where), size), np.int64)
        for batch in batches:
            bits = _set_bits(batch["print"].to_numpy())
            for row, (_, _, piece) in zip(total, where):
                row += np.bincount(piece_values(bits, piece), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], names=["cell", "n"])

    out = np.zeros(len(where) * size)
    for row in prints.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        out[row.cell] = row.n
    return {(p, k): found for (p, k, _), found in zip(where, out.reshape(-1, size))}


def _probes(prints: DataFrame, shares: Shares) -> DataFrame:
    """One row (a, part, value) for every value that a fingerprint probes."""
    whole = [_part_mask(part) for part in shares.parts]
    flips = [_masks(part, shares.most) for part in shares.parts]
    sizes = [np.cumsum([comb(len(part), r) for r in range(shares.most + 1)]) for part in shares.parts]

    def probe(batches):
        for batch in batches:
            found = batch["print"].to_numpy()
            for start in range(0, len(found), 4096):
                some = found[start : start + 4096]
                for p, dealt in enumerate(shares.deal(some)):
                    for s in range(1, shares.most + 2):
                        a = some[dealt == s]
                        if len(a):
                            flip = flips[p][: sizes[p][s - 1]]
                            value = ((a & whole[p])[:, None] ^ flip).reshape(-1)
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.repeat(a, len(flip))), pa.array(np.full(len(value), p, np.int32)), pa.array(value)],
                                names=["a", "part", "value"])

    return prints.mapInArrow(probe, "a long, part int, value long")


def near_prints(prints: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``most`` bits of each other.

    ``prints`` has distinct fingerprints in a column ``print`` (long, not null). Pairs met by probing are
    returned as such; those that meet at a midpoint are linked to the smallest one there, which may lie up
    to ``most`` bits away as well. So the links connect just what all pairs within ``most`` bits connect.
    """
    n = prints.count()
    # Parts wide enough that an ordinary value is held by about one fingerprint.
    parts = min(most + 2, max(2, int(BITS // max(np.log2(n + 1), 1))))
    cut = correlated_parts(_bits_set_together(prints), n, parts)
    shares = Shares(cut, _piece_counts(prints, cut), n, most)

    masks = F.array(*[F.struct(F.lit(p).alias("part"), F.lit(int(_part_mask(part))).alias("mask")) for p, part in enumerate(cut)])
    index = prints.select(F.col("print").alias("b"), F.explode(masks).alias("m")).select(
        "b", F.col("m.part").alias("part"), F.col("b").bitwiseAND(F.col("m.mask")).alias("value"))
    held = index.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))
    probes = materialize(_probes(prints, shares).join(held, ["part", "value"]), "probes")

    # Beyond this many candidates, midpoints are fewer.
    around = _masks(list(range(BITS)), (most + 1) // 2)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most
    met = probes.where(F.col("n") <= len(around)).join(index, ["part", "value"]).where(near & (F.col("a") != F.col("b"))).select("a", "b")

    crowded = probes.where(F.col("n") > len(around)).select("a").distinct()
    middle = F.explode(F.transform(F.array(*[F.lit(int(m)) for m in around]), lambda m: m.bitwiseXOR(F.col("a"))))
    # At most as many fingerprints as there are midpoints of one lie around a value.
    groups = crowded.select("a", middle.alias("middle")).groupBy("middle").agg(F.collect_list("a").alias("all")).where(F.size("all") > 1)
    at_middle = groups.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a != b")
    return met.unionByName(at_middle).distinct()
