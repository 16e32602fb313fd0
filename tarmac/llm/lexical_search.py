"""The best documents for each query text, by how often and how rarely its words occur.

Only the words of the queries matter to a score, besides a document's length in coarse steps. So every
document is reduced to a bag, the counts of the query words in it, and documents with equal bags and
length terms form one class, which is scored once. Its documents then take their places in order of
their ids. Copies, near copies and short texts thereby cost one score together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.config import materialize
from tarmac.llm.wordhash import PUNCTUATION, hashed_texts
from tarmac.sources.tables import read_table

BEST = 20
# Share of the length term that depends on a document's length, in percent.
LENGTH_SHARE = 25
# Query text that is searched for at once; more queries are taken in parts.
QUERY_BYTES = 8 << 20
# Classes scored at once.
SCORED = 512


class Queries:
    """Query words as a vocabulary, and for each word the queries that hold it."""

    def __init__(self, ids: list, words: list[np.ndarray]) -> None:
        self.ids = ids
        size = [len(w) for w in words]
        flat = np.concatenate([*words, np.zeros(0, np.uint64)])
        self.vocabulary, term = np.unique(flat, return_inverse=True)
        pairs, self.repeats = np.unique(np.stack([term, np.repeat(np.arange(len(words)), size)]), axis=1, return_counts=True)
        self.query = pairs[1]
        self.starts = np.searchsorted(pairs[0], np.arange(len(self.vocabulary) + 1))


def _query_parts(queries: DataFrame) -> Iterator[Queries]:
    """The queries in parts of about ``QUERY_BYTES`` of text."""
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = ceil(size / QUERY_BYTES)
    for part in range(parts):
        mine = queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow()
        words: list[np.ndarray] = []
        for _, found in hashed_texts(mine["text"].combine_chunks(), PUNCTUATION):
            words += np.split(found.hashes, found.offsets[1:-1])
        yield Queries(mine["id"].to_pylist(), words)


def _bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_terms`` of the whole text, and ``bag``: pairs of query word and count, as 32-bit integers."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_terms", T.LongType()), T.StructField("bag", T.BinaryType())])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # bounded by QUERY_BYTES

    def count(batches):
        known = shared.value
        for batch in batches:
            for first, words in hashed_texts(batch["text"], PUNCTUATION):
                texts = len(words.offsets) - 1
                place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                hit = np.flatnonzero(known[place] == words.hashes)
                text = np.searchsorted(words.offsets, hit, "right") - 1
                key, n = np.unique(text * len(known) + place[hit], return_counts=True)
                at = np.searchsorted(key // len(known), np.arange(texts + 1)).tolist()
                data = np.stack([key % len(known), n], axis=1).astype("<u4").tobytes()
                bags = [data[8 * a : 8 * b] for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, texts), pa.array(np.diff(words.offsets), pa.int64()), pa.array(bags, pa.binary())], schema.names)

    return docs.mapInArrow(count, schema)


def _holders(bags: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each query word."""

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch["bag"].to_pylist()), "<u4")[::2]
            total += np.bincount(held, minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])

    out = np.zeros(size, np.int64)
    for row in bags.select("bag").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row.term] = row.n
    return out


def _scores(bags: list[bytes], length: np.ndarray, queries: Queries, weight: np.ndarray) -> np.ndarray:
    """The score of every class for every query."""
    pairs = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).astype(np.int64)
    owner = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
    term, tf = pairs.T
    part = weight[term] * ((1_000_000_000 * tf) // (1000 * tf + 12 * length[owner]))
    size = queries.starts[term + 1] - queries.starts[term]
    entry = np.arange(size.sum()) + np.repeat(queries.starts[term] - np.cumsum(size) + size, size)
    out = np.zeros(len(bags) * len(queries.ids), np.int64)
    np.add.at(out, np.repeat(owner, size) * len(queries.ids) + queries.query[entry], np.repeat(part, size) * queries.repeats[entry])
    return out.reshape(len(bags), -1)


def _best_classes(classes: DataFrame, queries: Queries, weight: np.ndarray, best: int) -> DataFrame:
    """Each task's best classes for every query, with their documents: rows ``query``, ``score``, ``members``."""
    schema = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("score", T.LongType()), classes.schema["members"]])
    shared = classes.sparkSession.sparkContext.broadcast((queries, weight))  # bounded by QUERY_BYTES

    def search(batches):
        queries, weight = shared.value
        # The best so far, by query: scores, first document and documents.
        score = np.zeros((len(queries.ids), 0), np.int64)
        first, members = score, np.zeros(score.shape, object)
        for batch in batches:
            for start in range(0, len(batch), SCORED):
                some = batch.slice(start, SCORED)
                found = _scores(some["bag"].to_pylist(), some["length"].to_numpy(), queries, weight).T
                lists = np.empty(len(some), object)
                lists[:] = some["members"].to_pylist()
                ids = np.array([m[0] for m in lists], np.int64)
                score = np.concatenate([score, found], axis=1)
                first = np.concatenate([first, np.broadcast_to(ids, found.shape)], axis=1)
                members = np.concatenate([members, np.broadcast_to(lists, found.shape)], axis=1)
                top = np.lexsort((first, -score), axis=1)[:, :best]
                score, first, members = (np.take_along_axis(x, top, axis=1) for x in (score, first, members))
        query, place = np.nonzero(score > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int32()), pa.array(score[query, place]), pa.array(members[query, place].tolist(), pa.list_(pa.int64()))], schema.names)

    return classes.select("bag", "length", "members").mapInArrow(search, schema)


def _searched(docs: DataFrame, queries: Queries, best: int) -> DataFrame:
    bags = materialize(_bags(docs, queries.vocabulary), "query-word-bags")
    texts, terms = bags.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    df = _holders(bags, len(queries.vocabulary))
    weight = np.floor(1000 * np.log((2 * texts + 2) / (2 * df + 1))).astype(np.int64)

    length = F.expr(f"{100 - LENGTH_SHARE}L + ({LENGTH_SHARE}L * n_terms * {texts}L) div {max(terms or 0, 1)}L")
    some = bags.where("octet_length(bag) > 0 and doc_id is not null").select("doc_id", "bag", length.alias("length"))
    # No more than ``best`` documents of a class can be among the best of a query: those with the smallest ids.
    # Spark keeps only these in each task before it brings a class together.
    by = Window.partitionBy("bag", "length").orderBy("doc_id")
    first = some.withColumn("place", F.row_number().over(by)).where(F.col("place") <= best)
    classes = first.groupBy("bag", "length").agg(F.array_sort(F.collect_list("doc_id")).alias("members"))
    found = _best_classes(classes, queries, weight, best).select("query", "score", F.explode("members").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= best)
    names = F.array(*[F.lit(i) for i in queries.ids])
    return ranked.select(F.get(names, F.col("query")).alias("item_id"), "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, *, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id",
                   query_text: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents of every query: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Words are runs of digits, letters and non-ASCII characters with A-Z lower-cased. A word adds more the
    rarer it is among the documents and the oftener it stands in the document, less in long ones; words
    repeated in the query count again. Only scores above 0 are returned; equal ones go by smaller id. Null
    and empty texts match nothing. Every distinct row of ``queries`` is a query of its own. Documents
    without an id count in the statistics but are not returned; rows with equal ids are each ranked.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).distinct()
    schema = T.StructType([T.StructField("item_id", asked.schema["id"].dataType), T.StructField("rank", T.IntegerType()),
                           T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    out = docs.sparkSession.createDataFrame([], schema)
    for part in _query_parts(asked):
        if len(part.vocabulary):
            out = out.unionByName(_searched(docs, part, best))
    return out


def search_report(spark, tables_dir: str) -> DataFrame:
    """The twenty best documents for every benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
