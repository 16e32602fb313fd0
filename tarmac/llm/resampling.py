"""Choose documents that look like a target text collection, by importance resampling.

Phrases are hashed into buckets. A bucket's gain tells how much more often its phrases occur in the
target than in the documents; a document's weight is the sum of the gains of its phrases. Adding Gumbel
noise to the weights and taking the highest sums draws documents without replacement, each with a
chance in proportion to the likelihood ratio that its weight stands for.

Every text is scanned once: its buckets are stored, and both the counts over all documents and the
weights are worked out from them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.config import materialize
from tarmac.llm.plain_words import PlainWords, plain_words
from tarmac.llm.running_crc import RunningCrc
from tarmac.llm.wordhash import PUNCTUATION
from tarmac.operators.numbering import ordered_row_number
from tarmac.sources.tables import read_table

BUCKETS = 10_000
LEAST_WORDS = 20
SEED = 2024


def phrase_buckets(words: PlainWords, most_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all phrases of 1 to ``most_words`` words, text after text, and each text's offset in them."""
    crcs = RunningCrc(words)
    found, owner = [], []
    for width in range(1, most_words + 1):
        first, text = words.runs(width)
        found.append(crcs.phrases(first, width) % np.uint32(buckets))
        owner.append(text)
    text = np.concatenate(owner)
    order = np.argsort(text, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(text[order], np.arange(len(words.offsets)))


def _features(docs: DataFrame, most_words: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and ``buckets`` (32-bit integers, one per phrase) of every text."""
    columns = [T.StructField("n_words", T.LongType()), T.StructField("buckets", T.BinaryType())]
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *columns])

    def scan(batches):
        for batch in batches:
            first = 0
            for words in plain_words(batch["text"], PUNCTUATION):
                found, at = phrase_buckets(words, most_words, buckets)
                texts = len(words.offsets) - 1
                data = found.astype("<u4").tobytes()
                rows = [data[4 * a : 4 * b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, texts), pa.array(np.diff(words.offsets), pa.int64()), pa.array(rows, pa.binary())],
                    names=["doc_id", "n_words", "buckets"])
                first += texts

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many phrases of all texts fall into each bucket. Only one number per bucket reaches the driver."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch["buckets"]:
                found = np.frombuffer(row.as_buffer(), "<u4")
                if len(found) > buckets // 8:
                    total += np.bincount(found, minlength=buckets)
                else:
                    np.add.at(total, found, 1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counts = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counts.collect():
        out[row.bucket] = row.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target and of the source, each count raised by one."""
    s, t = source.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weighted(features: DataFrame, gain: np.ndarray) -> DataFrame:
    schema = T.StructType([features.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")]])
    shared = features.sparkSession.sparkContext.broadcast(gain)  # one number per bucket

    def weigh(batches):
        for batch in batches:
            rows = [np.frombuffer(row.as_buffer(), "<u4") for row in batch["buckets"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], pa.array([len(r) for r in rows], pa.int64()),
                 pa.array([int(shared.value[r].sum()) for r in rows], pa.int64())], schema.names)

    return features.mapInArrow(weigh, schema)


def resampled(docs: DataFrame, target: DataFrame, *, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
              most_words: int = 2, buckets: int = BUCKETS, percent: int = 10, least_words: int = LEAST_WORDS,
              seed: int = SEED) -> DataFrame:
    """Draw ``percent`` % of the documents of at least ``least_words`` words, favouring those like ``target``.

    One row per document row: ``doc_id``, ``n_words``, ``n_features`` (phrases of 1 to ``most_words``
    words, repeats counted), ``weight``, ``score`` (weight and noise) and ``rank`` (1 for the highest
    score among those drawn, null for the rest). Words are runs of digits, letters and non-ASCII
    characters with A-Z lower-cased. The noise depends on ``seed`` and the document's id alone, so a
    draw can be repeated. Null and empty texts have no phrases and weigh 0. Equal scores go by smaller
    id; rows with equal ids get equal noise; a null id counts as an empty one. Without any target text
    all buckets are compared with an empty collection. An empty table gives no rows.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    wanted = target.select(F.lit(None).cast("long").alias("doc_id"), F.col(target_text).alias("text"))
    features = materialize(_features(docs, most_words, buckets), "phrase-buckets")
    gain = gains(bucket_counts(features, buckets), bucket_counts(_features(wanted, most_words, buckets), buckets))
    able = F.col("n_words") >= least_words
    drawn = percent * features.where(able).count() // 100

    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = _weighted(features, gain).withColumn("score", F.col("weight") + noise)
    placed = ordered_row_number(scored, [], [able.desc(), F.col("score").desc(), F.col("doc_id").asc()], out="place")
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(able & (F.col("place") <= drawn), F.col("place")).alias("rank"))


def resampling_report(spark, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents by how much their single words look like the benchmark's."""
    drawn = resampled(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), most_words=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
