"""Groups of near-duplicate documents with HyperMinHash signatures.

Documents are compared by their sets of word shingles. Every set is hashed into
``REGISTERS`` buckets, and each bucket keeps its smallest hash in compressed form:
the count of leading zeros and ten mantissa bits. Documents that agree on a whole
band of registers are candidates. Candidates whose estimated similarity, corrected
for registers that agree by chance, is high enough are then compared on their full
sets, so every reported link is exact.

Large groups of copies stay cheap. Equal sets are one class with one signature.
Within a band, classes are first compared with one hub, the class that shares most
bands; only classes that this leaves in different components are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.config import materialize
from tarmac.llm.wordhash import SPACE, Words, hashed_texts, mix
from tarmac.operators.graph import connected_components
from tarmac.sources.tables import read_table

WIDTH = 5
PERCENT = 80

# 40 bands of 6 registers: a pair of similarity 0.8 shares a band in all but 1 of 200,000 cases.
BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
# Estimates lie within about 0.03 of the similarity; pairs this far below the threshold are dropped.
MARGIN = 0.15
# Classes compared with each other at once.
BLOCK = 128

_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
_ORDER = np.uint64(0x9FB21C651E98DF25)


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingle hashes in ascending order.

    A text of fewer words than ``width`` has its whole word sequence as its only shingle.
    """
    rolled = words.hashes.copy()
    for k in range(1, min(width, len(rolled))):
        rolled[:-k] = mix(rolled[:-k] * _ORDER + words.hashes[k:])
    for first, past in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if past - first >= width:
            found = np.sort(rolled[first : past - width + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif past > first:
            whole = words.hashes[first]
            for word in words.hashes[first + 1 : past]:
                whole = mix(np.array([whole * _ORDER + word]))[0]
            yield mix(np.array([whole + np.uint64(past - first)]))
        else:
            yield np.zeros(0, np.uint64)


def _registers(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a sorted set fills and their compressed minima."""
    spread = (found >> _HALF) * np.uint64(REGISTERS)
    bucket = (spread >> _HALF).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    least = ((spread[first] & _LOW) << _HALF) | (found[first] & _LOW)
    # The exponent of a float is 63 less the leading zeros; its top mantissa bits follow.
    bits = np.maximum(least, np.uint64(1)).astype(np.float64).view(np.int64) >> (52 - MANTISSA_BITS)
    return bucket[first], bits - (1023 << MANTISSA_BITS)


def _lenders() -> np.ndarray:
    """For each register, all registers in the order in which it borrows when it is empty."""
    order = np.random.default_rng(7)
    return np.stack([order.permutation(REGISTERS) for _ in range(REGISTERS)], axis=1)


_LENDERS = _lenders()


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per non-empty set; empty buckets borrow from filled ones."""
    out = np.full((len(sets), REGISTERS), -1, np.int64)
    for row, found in zip(out, sets):
        at, value = _registers(found)
        row[at] = value
    filled = out >= 0
    doc, register = np.nonzero(~filled)
    for lender in _LENDERS:
        if not len(doc):
            break
        source = lender[register]
        lent = filled[doc, source]
        out[doc[lent], register[lent]] = out[doc[lent], source[lent]]
        doc, register = doc[~lent], register[~lent]
    return out.astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    bands = registers.reshape(len(registers), BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for k in range(ROWS):
        key = mix(key * _ORDER + bands[:, :, k] + np.uint64(1))
    return key.view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Share of equal registers, corrected for those that agree by chance."""
    octave = np.arange(64)

    def filled(size):  # the chance that a bucket's minimum lies in each octave
        per = np.maximum(size[:, None] / REGISTERS, 1)
        return (1 - 0.5 ** (octave + 1)) ** per - (1 - 0.5**octave) ** per

    chance = (filled(size_a) * filled(size_b)).sum(1) / 2**MANTISSA_BITS
    return ((a == b).mean(1) - chance) / (1 - chance)


def _fixed(values: np.ndarray, width: int) -> pa.Array:
    """Rows of an array as binary values of one length."""
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(values), [None, pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _sketch(docs: DataFrame, width: int) -> DataFrame:
    columns = "n_shingles long, set_1 long, set_2 long, bands array<long>, registers binary"
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *T.StructType.fromDDL(columns)])

    def sketch(batches):
        for batch in batches:
            sets: list[np.ndarray] = []
            digests: list[tuple[int, int]] = []
            start = 0
            parts = list(hashed_texts(batch["text"], SPACE))
            for k, (_, words) in enumerate(parts):
                for found in shingle_sets(words, width):
                    sets.append(found)
                    digests.append((int(found.sum(dtype=np.uint64)), int(mix(found ^ _ORDER).sum(dtype=np.uint64))))
                if sum(map(len, sets)) > 1_000_000 or k == len(parts) - 1:
                    yield _sketched(batch["doc_id"].slice(start, len(sets)), sets, digests)
                    start, sets, digests = start + len(sets), [], []

    def _sketched(ids, sets, digests):
        size = np.array([len(s) for s in sets], np.int64)
        some = np.flatnonzero(size)
        registers = signatures([sets[i] for i in some])
        place = np.full(len(sets), -1)
        place[some] = np.arange(len(some))
        take = pa.array(place, mask=place < 0)
        digest = np.array(digests, np.uint64).view(np.int64)
        bands = pa.ListArray.from_arrays(pa.array(np.arange(0, (len(some) + 1) * BANDS, BANDS), pa.int32()), pa.array(band_keys(registers).reshape(-1)))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(size), pa.array(digest[:, 0]), pa.array(digest[:, 1]), bands.take(take), _fixed(registers, 2 * REGISTERS).take(take)],
            names=["doc_id", "n_shingles", "set_1", "set_2", "bands", "registers"])

    return docs.mapInArrow(sketch, schema)


def _likely(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) whose registers are similar enough."""
    side = lambda k: sketches.select(F.col("doc_id").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("registers").alias(f"r_{k}"))

    def keep(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("r_a", "r_b"))
            sizes = (batch[c].to_numpy() for c in ("n_a", "n_b"))
            yield batch.select(["a", "b"]).filter(pa.array(estimated_similarity(a, b, *sizes) >= threshold))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "r_a", "r_b").mapInArrow(keep, pairs.schema)


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets reach the similarity."""
    side = lambda k: texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"t_{k}"))

    def confirm(batches):
        for batch in batches:
            kept = []
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                sets = []
                for c in ("t_a", "t_b"):
                    coded = part[c].dictionary_encode()  # a hub's text is in many rows
                    own = [s for _, words in hashed_texts(coded.dictionary, SPACE) for s in shingle_sets(words, width)]
                    sets.append([own[i] for i in coded.indices.to_pylist()])
                for a, b in zip(*sets):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    kept.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "t_a", "t_b").mapInArrow(confirm, pairs.schema)


def _links_between(apart: DataFrame, sketches: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join different components of a band.

    ``apart`` has each band's classes with their component ``label``, the band's largest
    component ``top`` and its size ``n``. Classes outside the largest component meet all
    others of the band, packed into blocks of about ``BLOCK`` classes, so that a band of any
    size is spread over many tasks and only links leave them. A pair that shares several
    bands is compared in the first. Within a block, pairs that links already join are skipped.
    """
    rows = apart.join(sketches.select(F.col("doc_id").alias("a"), "registers"), "a").join(texts.select(F.col("doc_id").alias("a"), "text"), "a")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("a"), F.ceil(F.col("n") / BLOCK)))

    def packed(some: DataFrame, name: str) -> DataFrame:
        return some.groupBy("band", "block").agg(F.collect_list(F.struct("a", "label", "top", "registers", "text")).alias(name)).drop("block")

    def compare(batches):
        for batch in batches:
            for row in range(len(batch)):
                band = batch["band"][row].as_py()
                found = _joining(band, batch["x"][row].values, batch["y"][row].values, width, percent)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    pairs = materialize(packed(rows.where("label != top"), "x"), "fewer").join(materialize(packed(rows, "y"), "all"), "band")
    return pairs.mapInArrow(compare, "a long, b long")


def _joining(band: int, x: pa.StructArray, y: pa.StructArray, width: int, percent: int) -> list[tuple[int, int]]:
    """Links between the classes of two blocks, as few as join their components."""
    sides = []
    for block in (x, y):
        registers = np.frombuffer(b"".join(block.field("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        sides.append((block.field("a").to_numpy(), block.field("label").to_numpy(), registers, band_keys(registers)))
    (a, label_a, reg_a, keys_a), (b, label_b, reg_b, keys_b) = sides
    top = y.field("top")[0].as_py()
    i, j = np.nonzero((label_a[:, None] != label_b) & ((label_b == top) | (a[:, None] < b)))
    first = np.argmax(keys_a[i] == keys_b[j], axis=1)
    here = keys_a[i, first] == band
    i, j = i[here], j[here]
    near = (reg_a[i] == reg_b[j]).mean(1) >= percent / 100 - MARGIN
    root: dict[int, int] = {}

    def find(label: int) -> int:
        while label in root:
            label = root[label]
        return label

    sets: dict[tuple[int, int], np.ndarray] = {}

    def members(side: int, k: int) -> np.ndarray:
        if (side, k) not in sets:
            (_, words), = hashed_texts((x, y)[side].field("text").slice(k, 1), SPACE)
            sets[side, k], = shingle_sets(words, width)
        return sets[side, k]

    found = []
    for k, m in zip(i[near].tolist(), j[near].tolist()):
        one, other = find(int(label_a[k])), find(int(label_b[m]))
        if one != other:
            p, q = members(0, k), members(1, m)
            if 100 * min(len(p), len(q)) < percent * max(len(p), len(q)):
                continue
            both = len(np.intersect1d(p, q, assume_unique=True))
            if 100 * both >= percent * (len(p) + len(q) - both):
                found.append((int(a[k]), int(b[m])))
                root[one] = other
    return found


def near_duplicate_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH,
                          percent: int = PERCENT) -> DataFrame:
    """The near-duplicate group of every document.

    Two documents are linked if the intersection of their shingle sets holds at
    least ``percent`` % of the union. One row per document row: ``doc_id``,
    ``n_shingles`` (set size), ``class_id`` (smallest id with the same set) and
    ``component_id`` (smallest id that links reach). Words are cut at white space,
    with A-Z lower-cased. Texts that are null, empty or blank have no shingles and
    are linked with nothing, as are rows with a null id; rows with equal ids are
    one document and share a group. Ids must be integers.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketches = materialize(_sketch(docs, width), "sketches")
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(named.groupBy("set_1", "set_2").agg(F.min("doc_id").alias("class_id")), "set-classes")
    members = materialize(
        sketches.join(classes, ["set_1", "set_2"], "left")
        .select("doc_id", "n_shingles", F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col("class_id")).alias("class_id")),
        "set-members")
    single = named.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    single = materialize(single.select("doc_id", "n_shingles", "bands", "registers"), "class-sketches")

    # Bands that several classes share, with each class in them.
    banded = single.select(F.explode("bands").alias("band"), F.col("doc_id").alias("a"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(banded.join(materialize(shared, "shared-bands"), "band"), "band-members")
    involved = materialize(
        docs.join(shared.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "band-texts")

    weight = materialize(shared.groupBy("a").agg(F.sum("n").alias("weight")), "band-weights")
    hubs = (shared.join(weight, "a").groupBy("band").agg(F.max(F.struct("weight", (-F.col("a")).alias("least"))).alias("hub"))
            .select("band", (-F.col("hub.least")).alias("b")))
    to_hub = materialize(shared.join(materialize(hubs, "hubs"), "band").where("a != b").select("a", "b").distinct(), "hub-pairs")
    likely = materialize(_likely(to_hub, single, percent / 100 - MARGIN), "likely-pairs")
    found = materialize(_confirmed(likely, involved, width, percent), "links")
    nodes = shared.select(F.col("a").alias("v")).distinct()
    component = materialize(connected_components(nodes, found, "a", "b"), "components")

    # Classes of one band that are still apart: all but its largest component meet the others.
    apart = materialize(shared.join(component.withColumnRenamed("v", "a"), "a").select("band", "a", "label"), "band-components")
    size = apart.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"))
    split = size.groupBy("band").agg(
        F.max(F.struct("n", "label")).alias("top"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    apart = materialize(apart.join(materialize(split.select("band", "n", F.col("top.label").alias("top")), "split-bands"), "band"), "apart")
    more = materialize(_links_between(apart, single, involved, width, percent), "more-links")
    if not more.isEmpty():
        component = materialize(connected_components(nodes, found.unionByName(more), "a", "b"), "components")
    return members.join(component.select(F.col("v").alias("class_id"), "label"), "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("label", "class_id", "doc_id").alias("component_id"))


def duplicate_report(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles; the smallest id of a group is kept."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), width=2)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"), "class_id")


def keep_one_per_group(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id.

    Rows with equal ids are one document, of which one row stays. Rows without an id all stay, as do texts without words.
    """
    groups = near_duplicate_groups(docs, width=width, percent=percent)
    gone = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows"))
    repeated = materialize(ids.where("_rows > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    # Only the rows of repeated ids are brought together.
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)
