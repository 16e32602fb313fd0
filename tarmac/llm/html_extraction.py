"""Extract the article of HTML pages with a recurrent block labeller, in numpy.

A page is a sequence of text blocks. Each block is described by the path of elements that holds
it and by its words, both hashed into learned vectors. A bidirectional LSTM reads the whole
sequence, so every block is labelled knowing what stands before and after it.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.page_blocks import Block, text_blocks
from tarmac.llm.page_samples import sample_page
from tarmac.sources.tables import read_table

HASHED, SIZE, HIDDEN = 4096, 16, 16
SAMPLE_PAGES, EPOCHS, BATCH = 700, 6, 16
# Places (pages times blocks) that the network reads at once.
PLACES = 20_000


def describe(block: Block) -> tuple[list[int], list[int]]:
    """Hashed features of a block: of its path, and of its words."""
    slot = lambda kind, text: zlib.crc32(f"{kind}{text}".encode()) % HASHED
    path = [slot("p", part) for element in block.path for part in _parts(element)]
    size = len(block.text)
    words = [slot("n", size.bit_length()), slot("l", round(3 * min(1, block.linked / max(size, 1)))), slot("e", block.text[-1] in ".!?")]
    # Each word of the block counts once.
    return path or [slot("p", "")], words + [slot("w", w) for w in {*block.text.lower().split()}]


def _parts(element: str) -> list[str]:
    tag, *names = element.replace("-", " ").replace("_", " ").split()
    return [tag, *names]


@dataclass
class Labeller:
    """Two vector tables, one LSTM for each direction, and a logistic output."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 1) -> Labeller:
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) * 0.2).astype(np.float32)
        weights = {"path": draw(HASHED, SIZE), "words": draw(HASHED, SIZE), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            weights[way] = draw(2 * SIZE + HIDDEN + 1, 4 * HIDDEN)
            weights[way][-1, HIDDEN : 2 * HIDDEN] = 1  # remember at first
        return cls(weights)

    def vectors(self, features: list[tuple[list[int], list[int]]]) -> np.ndarray:
        """The mean path vector and the mean word vector of each block."""
        sides = []
        for k, name in enumerate(("path", "words")):
            sizes = np.array([len(f[k]) for f in features])
            flat = np.concatenate([f[k] for f in features])
            sides.append(np.add.reduceat(self.weights[name][flat], np.cumsum(sizes) - sizes) / sizes[:, None])
        return np.concatenate(sides, axis=1)

    def _read(self, way: str, x: np.ndarray, on: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one direction over x (steps, pages, features); ``on`` marks real blocks."""
        steps, pages, _ = x.shape
        w = self.weights[way]
        given = x @ w[: 2 * SIZE] + w[-1]
        h, c = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
        out, kept = np.zeros((steps, pages, HIDDEN), np.float32), []
        for t in range(steps) if way == "ahead" else range(steps - 1, -1, -1):
            z = given[t] + h @ w[2 * SIZE : -1]
            gates = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            g = np.tanh(z[:, 3 * HIDDEN :])
            before = h, c
            c = np.where(on[t][:, None], f * c + i * g, 0)
            h = np.where(on[t][:, None], o * np.tanh(c), 0)
            out[t] = h
            kept.append((t, i, f, o, g, c, before))
        return out, kept

    def label(self, x: np.ndarray, on: np.ndarray) -> np.ndarray:
        """The chance that each block is part of the article."""
        both = np.concatenate([self._read(way, x, on)[0] for way in ("ahead", "back")], axis=2)
        return 1 / (1 + np.exp(-(both @ self.weights["out"] + self.weights["bias"])))

    def slopes(self, x: np.ndarray, on: np.ndarray, truth: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the log loss for the weights behind ``x``, and for ``x``."""
        read = {way: self._read(way, x, on) for way in ("ahead", "back")}
        both = np.concatenate([read["ahead"][0], read["back"][0]], axis=2)
        wrong = (1 / (1 + np.exp(-(both @ self.weights["out"] + self.weights["bias"]))) - truth) * on / on.sum()
        found = {"out": np.einsum("tp,tph->h", wrong, both), "bias": wrong.sum(keepdims=True)[0]}
        to_x = np.zeros_like(x)
        for k, way in enumerate(("ahead", "back")):
            w = self.weights[way]
            slope = np.zeros_like(w)
            to_h, to_c = np.zeros((x.shape[1], HIDDEN), np.float32), np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, i, f, o, g, c, (h_before, c_before) in reversed(read[way][1]):
                live = on[t][:, None]
                to_h = (to_h + wrong[t][:, None] * self.weights["out"][k * HIDDEN : (k + 1) * HIDDEN]) * live
                bent = np.tanh(c)
                to_c = (to_c + to_h * o * (1 - bent**2)) * live
                z = np.concatenate([to_c * g * i * (1 - i), to_c * c_before * f * (1 - f), to_h * bent * o * (1 - o), to_c * i * (1 - g**2)], axis=1)
                slope[: 2 * SIZE] += x[t].T @ z
                slope[2 * SIZE : -1] += h_before.T @ z
                slope[-1] += z.sum(0)
                to_x[t] += z @ w[: 2 * SIZE].T
                to_h, to_c = z @ w[2 * SIZE : -1].T, to_c * f
            found[way] = slope
        return found, to_x


def _stacked(sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Step and page of every block of some pages, and which places of the stack hold a block."""
    step = np.concatenate([np.arange(n) for n in sizes])
    page = np.repeat(np.arange(len(sizes)), sizes)
    on = np.zeros((max(sizes), len(sizes)), bool)
    on[step, page] = True
    return step, page, on


def train(pages: int = SAMPLE_PAGES) -> Labeller:
    """Fit a labeller on made-up pages with Adam."""
    samples = []
    for seed in range(pages):
        html, article = sample_page(seed)
        blocks = text_blocks(html)
        if blocks:
            samples.append(([describe(b) for b in blocks], np.array([b.text in article for b in blocks], np.float32)))
    labeller = Labeller.new()
    moments = {name: [np.zeros_like(w), np.zeros_like(w)] for name, w in labeller.weights.items()}
    random = np.random.default_rng(2)
    turn = 0
    for epoch in range(EPOCHS):
        for some in np.array_split(random.permutation(len(samples)), max(1, len(samples) // BATCH)):
            features = [f for k in some for f in samples[k][0]]
            step, page, on = _stacked([len(samples[k][0]) for k in some])
            x, truth = np.zeros((*on.shape, 2 * SIZE), np.float32), np.zeros(on.shape, np.float32)
            x[step, page] = labeller.vectors(features)
            truth[step, page] = np.concatenate([samples[k][1] for k in some])
            slopes, to_x = labeller.slopes(x, on, truth)
            to_blocks = to_x[step, page]
            for k, name in enumerate(("path", "words")):
                sizes = np.array([len(f[k]) for f in features])
                slopes[name] = np.zeros_like(labeller.weights[name])
                np.add.at(slopes[name], np.concatenate([f[k] for f in features]), np.repeat(to_blocks[:, k * SIZE : (k + 1) * SIZE] / sizes[:, None], sizes, axis=0))
            turn += 1
            for name, slope in slopes.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                labeller.weights[name] -= 0.01 * (1 - epoch / EPOCHS) * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-6)
    return labeller


def articles(pages: list[str], labeller: Labeller) -> list[str]:
    """The article of each page: its blocks joined by line ends."""
    out = [""] * len(pages)
    parsed = [(k, blocks) for k, html in enumerate(pages) if (blocks := text_blocks(html))]
    parsed.sort(key=lambda p: len(p[1]))
    while parsed:
        most = len(parsed[-1][1])
        some, parsed = parsed[-max(1, PLACES // most) :], parsed[: -max(1, PLACES // most)]
        step, page, on = _stacked([len(blocks) for _, blocks in some])
        x = np.zeros((*on.shape, 2 * SIZE), np.float32)
        x[step, page] = labeller.vectors([describe(b) for _, blocks in some for b in blocks])
        chance = labeller.label(x, on)
        for column, (k, blocks) in enumerate(some):
            out[k] = "\n".join(b.text for b, c in zip(blocks, chance[: len(blocks), column]) if c >= 0.5)
    return out


def main_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """Every page row with its article as ``text``; null, empty and textless pages have an empty one.

    ``pages`` needs a column ``html``, which the result leaves out; a ``text`` column of the input is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)
    keep = [c for c in pages.columns if c not in ("html", "text")]

    def extract(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                text = articles([html or "" for html in rows["html"].to_pylist()], shared.value)
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in keep), pa.array(text, pa.string())], names=[*keep, "text"])

    return pages.select(*keep, "html").mapInArrow(extract, pages.select(*keep, F.lit("").alias("text")).schema)


def extraction_report(spark, tables_dir: str) -> DataFrame:
    """The article of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text(pages, train()).withColumn("n_chars", F.length("text").cast("long"))
