"""Document quality from a small convolutional network over raw bytes, in numpy.

Learned filters slide over every byte of a text. The text is cut into chunks that overlap by
a filter's width, so no position is missed; each filter's strongest response in a chunk is
kept, a hidden layer reads each chunk, and the mean and the maximum over all chunks together
give one probability. A filter's response is a sum of one looked-up value per byte, which makes
whole texts of any length cheap to score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.wordhash import slices, text_bytes
from tarmac.sources.tables import read_table

FILTERS, WIDTH, HIDDEN = 24, 6, 16
CHUNK = 256
# Labelled documents that the network learns from, at most, and chunks of each.
TRAINING_ROWS = 3000
TRAINING_CHUNKS = 8
EPOCHS = 14
THRESHOLD = 0.3


def chunk_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every chunk and its text's number; chunks of a text are spread evenly and cover it."""
    size = np.diff(offsets)
    count = np.maximum(1, -(-(size - WIDTH + 1) // CHUNK))
    text = np.repeat(np.arange(len(size)), count)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return offsets[:-1][text] + turn * CHUNK, text


@dataclass
class Network:
    """Filters as one table of values per byte of the window, then two dense layers."""

    filters: np.ndarray  # WIDTH x 256 x FILTERS
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def new(cls, random: np.random.Generator) -> Network:
        draw = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        return cls(draw(WIDTH, 256, FILTERS, scale=0.3), np.zeros(FILTERS, np.float32), draw(FILTERS, HIDDEN, scale=0.3),
                   np.zeros(HIDDEN, np.float32), draw(2 * HIDDEN, scale=0.2), np.zeros(1, np.float32))

    def strongest(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response in each chunk, and where it is."""
        places = starts[:, None] + np.arange(CHUNK)
        response = self.filters[0][data[places]]
        for k in range(1, WIDTH):
            response += self.filters[k][data[places + k]]
        where = response.argmax(1)
        return np.take_along_axis(response, where[:, None], 1)[:, 0] + self.bias, where

    def combine(self, pooled: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, ...]:
        """Probability of each text from the pooled responses of its chunks (in text order)."""
        active = np.maximum(pooled, 0)
        chunk = np.tanh(active @ self.hidden + self.hidden_bias)
        first = np.searchsorted(text, np.arange(texts))
        count = np.diff(np.append(first, len(text)))[:, None]
        both = np.concatenate([np.add.reduceat(chunk, first) / count, np.maximum.reduceat(chunk, first)], axis=1)
        return 1 / (1 + np.exp(-(both @ self.out + self.out_bias))), active, chunk, both, count

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability for every text, given as bytes and offsets."""
        starts, text = chunk_starts(offsets)
        # Past a text's end the last bytes are zero, which real text does not hold.
        padded, begin = _padded(data, offsets)
        starts = starts - offsets[:-1][text] + begin[text]
        pooled = np.concatenate([self.strongest(padded, starts[k : k + 64])[0] for k in range(0, len(starts), 64)])
        return self.combine(pooled, text, len(offsets) - 1)[0]


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with zeros between them, so that a chunk never reads the next text."""
    gap = CHUNK + WIDTH
    size = np.diff(offsets)
    begin = offsets[:-1] + np.arange(len(size)) * gap
    padded = np.zeros(len(data) + len(size) * gap, np.uint8)
    padded[np.arange(len(data)) + np.repeat(np.arange(len(size)) * gap, size)] = data
    return padded, begin


def train(texts: pa.Array, labels: np.ndarray, seed: int = 5) -> Network:
    """Fit a network with Adam; the gradient of a filter flows to its strongest place in each chunk."""
    random = np.random.default_rng(seed)
    data, offsets = text_bytes(texts)
    padded, begin = _padded(data, offsets)
    starts, text = chunk_starts(offsets)
    starts = starts - offsets[:-1][text] + begin[text]
    of_text = np.split(starts, np.searchsorted(text, np.arange(1, len(labels))))
    network = Network.new(random)
    parts = list(vars(network))
    moments = {p: [np.zeros_like(getattr(network, p)), np.zeros_like(getattr(network, p))] for p in parts}
    step = 0
    for epoch in range(EPOCHS):
        order = random.permutation(len(labels))
        rate = 0.01 * (1 - epoch / EPOCHS) + 0.0005
        for batch in np.array_split(order, max(1, len(order) // 48)):
            some = [np.sort(random.choice(of_text[i], min(len(of_text[i]), TRAINING_CHUNKS), replace=False)) for i in batch]
            owner = np.repeat(np.arange(len(batch)), [len(s) for s in some])
            at = np.concatenate(some)
            pooled, where = network.strongest(padded, at)
            chance, active, chunk, both, count = network.combine(pooled, owner, len(batch))
            wrong = (chance - labels[batch]).astype(np.float32) / len(batch)
            to_both = wrong[:, None] * network.out
            to_chunk = (to_both[:, :HIDDEN] / count)[owner] + to_both[:, HIDDEN:][owner] * (chunk == both[:, HIDDEN:][owner])
            to_hidden = to_chunk * (1 - chunk**2)
            to_active = (to_hidden @ network.hidden.T) * (pooled > 0)
            filters = np.zeros_like(network.filters)
            for k in range(WIDTH):
                np.add.at(filters[k], (padded[at[:, None] + where + k], np.arange(FILTERS)), to_active)
            slopes = {"filters": filters, "bias": to_active.sum(0), "hidden": active.T @ to_hidden, "hidden_bias": to_hidden.sum(0),
                      "out": both.T @ wrong, "out_bias": wrong.sum(keepdims=True)}
            step += 1
            for p in parts:
                mean, square = moments[p]
                mean += 0.1 * (slopes[p] - mean)
                square += 0.001 * (slopes[p] ** 2 - square)
                getattr(network, p)[...] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def held_out() -> Column:
    """True for the fifth of documents that training leaves out."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """A network fitted on at most ``rows`` labelled documents that are not held out, chosen by a hash of their id.

    Labels other than 0 and 1 are left out. Without any usable label the network scores by its starting weights.
    """
    usable = labels.where("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = usable.where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").limit(rows).toArrow()
    if not len(sample):
        return Network.new(np.random.default_rng(5))
    return train(sample["text"].combine_chunks(), sample["quality"].to_numpy().astype(np.float32))


def quality_scores(docs: DataFrame, network: Network, out: str = "score") -> DataFrame:
    """Every document row with ``out``, the chance that it is good.

    Null counts as an empty text, which gets a score too. A column ``out`` of the input is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    keep = [c for c in docs.columns if c != out]

    def score(batches):
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            found = [shared.value.score(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in slices(offsets)]
            scores = pa.array(np.concatenate([np.zeros(0), *found]), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*keep, out])

    return docs.select(keep).mapInArrow(score, docs.select(*keep, F.lit(0.0).alias(out)).schema)


def quality_report(spark, tables_dir: str) -> DataFrame:
    """Quality of every document, with whether it was held out of training and the verdict at the threshold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    network = fit(docs, read_table(spark, tables_dir, "labels"))
    scored = quality_scores(docs, network)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents whose score reaches the threshold, with their columns unchanged.

    A null text counts as an empty one; repeated rows are judged alike; an empty table stays empty.
    """
    return quality_scores(docs, fit(docs, labels), "_quality").where(F.col("_quality") >= THRESHOLD).select(docs.columns)
