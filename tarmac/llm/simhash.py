"""Groups of documents whose SimHash fingerprints nearly agree.

A fingerprint has a bit set if most word shingles of the text have that bit set in their hash, so texts
that share most shingles differ in few bits. Equal fingerprints are found by grouping, those that differ
in a few bits by :mod:`tarmac.llm.hamming_links`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.config import materialize
from tarmac.llm.hamming_links import near_prints
from tarmac.llm.plain_words import PlainWords, plain_words
from tarmac.llm.wordhash import SPACE
from tarmac.operators.graph import connected_components
from tarmac.sources.tables import read_table

WIDTH = 3
MOST_BITS = 2
HASH_SEED = 42
# Shingles whose bits are counted at once.
RUN = 1 << 16


def _shingles(words: PlainWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle and the text that it belongs to; a text of fewer words is one shingle."""
    sizes = np.diff(words.offsets)
    first, text = words.runs(width)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    first, last = np.concatenate([first, words.offsets[short]]), np.concatenate([first + width, words.offsets[short + 1]]) - 1
    data = words.data.tobytes()
    spans = zip(words.begins[first].tolist(), words.ends[last].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(data[a:b], HASH_SEED) for a, b in spans), np.uint64, len(first))
    return hashes, np.concatenate([text, short])


def fingerprints(words: PlainWords, width: int) -> np.ndarray:
    """One fingerprint per text; bits are set if more than half of its shingles set them."""
    hashes, text = _shingles(words, width)
    texts = len(words.offsets) - 1
    ones = np.zeros((texts, 64), np.int64)
    for start in range(0, len(hashes), RUN):
        bits = np.unpackbits(hashes[start : start + RUN].astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        owner = text[start : start + RUN]
        begins = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        np.add.at(ones, owner[begins], np.add.reduceat(bits, begins, axis=0, dtype=np.int64))
    often = 2 * ones > np.bincount(text, minlength=texts)[:, None]
    return np.packbits(often, axis=1, bitorder="little").view("<i8").reshape(-1)


def _fingerprinted(docs: DataFrame, width: int) -> DataFrame:
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("print", T.LongType())])

    def scan(batches):
        for batch in batches:
            found = [fingerprints(words, width) for words in plain_words(batch["text"], SPACE)]
            if found:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(found), pa.int64())], names=schema.names)

    return docs.mapInArrow(scan, schema)


def similar_fingerprints(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH,
                         most_bits: int = MOST_BITS) -> DataFrame:
    """The group of every document by fingerprints that differ in at most ``most_bits`` bits.

    One row per document row: ``doc_id``, ``print`` (the fingerprint as a long) and ``component_id`` (the
    smallest id that links reach). Words are cut at white space with A-Z lower-cased; shingles are ``width``
    words, repeats included, and a text of fewer words is one shingle. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Rows with equal ids are compared each for itself; a
    null id is never the smallest, so a group without other ids has a null ``component_id``.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = materialize(_fingerprinted(docs, width), "fingerprints")
    classes = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    links = materialize(near_prints(classes.select("print"), most_bits), "fingerprint-links")
    nodes = links.select(F.col("a").alias("v")).unionByName(links.select(F.col("b").alias("v"))).distinct()
    component = connected_components(nodes, links, "a", "b").select(F.col("v").alias("print"), "label")
    linked = classes.join(component, "print")
    least = linked.groupBy("label").agg(F.min("first").alias("component_id"))
    least = materialize(linked.join(least, "label").select("print", "component_id"), "fingerprint-groups")
    named = classes.join(least, "print", "left").select("print", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def fingerprint_report(spark, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = similar_fingerprints(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
