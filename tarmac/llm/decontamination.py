"""Find benchmark text inside training documents with suffix arrays.

Each task turns its documents into shards of word hashes and sorts every suffix
of a shard. Every suffix of every benchmark item is then looked up by binary
search, which yields its longest verbatim match and, for each window of
``window`` consecutive item words, every place where it occurs. Nothing is
shuffled: documents stay where they are read, and the items travel to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.wordhash import PUNCTUATION, hashed_texts
from tarmac.sources.tables import read_table

WINDOW = 10
# Words in one suffix array; a longer document is a shard of its own.
SHARD_WORDS = 500_000
# Item text sent to the tasks at once. More items are looked up in further passes.
ITEM_BYTES = 32 << 20

SPANS = "array<struct<first:bigint,past:bigint>>"


class SuffixArray:
    """The suffixes of a word sequence in order of their first ``depth`` words."""

    def __init__(self, words: np.ndarray, depth: int) -> None:
        self.vocabulary, first = np.unique(words, return_inverse=True)
        n = len(words)
        self.word = np.concatenate([first.astype(np.int64), [-1]])
        self.order = np.argsort(first, kind="stable")
        rank = np.full(n + 1, -1, np.int64)
        starts = np.searchsorted(first[self.order], np.arange(len(self.vocabulary)))
        rank[:n] = starts[first]
        tied = self._tied(rank, np.arange(n))
        sorted_to = 1
        while sorted_to < depth and len(tied):
            at = self.order[tied]
            group, then = rank[at], rank[np.minimum(at + sorted_to, n)]
            by = np.argsort(group * (n + 1) + then + 1, kind="stable")
            at, group, then = at[by], group[by], then[by]
            self.order[tied] = at
            new = np.ones(len(at), bool)
            new[1:] = (group[1:] != group[:-1]) | (then[1:] != then[:-1])
            rank[at] = tied[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
            tied = self._tied(rank, tied)
            sorted_to *= 2

    def _tied(self, rank: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Those of ``places`` in the order whose suffix still shares its rank."""
        if not len(places):
            return places
        ranks = rank[self.order[places]]
        same = ranks[1:] == ranks[:-1]
        return places[np.concatenate([same, [False]]) | np.concatenate([[False], same])]

    def narrow(self, low: np.ndarray, high: np.ndarray, skip: int, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Within each range of the order, the part whose word number ``skip`` is ``word``."""
        found = []
        for bound in (word, word + 1):
            a, b = low.copy(), high.copy()
            while (a < b).any():
                mid = (a + b) >> 1
                at = np.minimum(self.order[np.minimum(mid, len(self.order) - 1)] + skip, len(self.word) - 1)
                less = (self.word[at] < bound) & (a < b)
                a, b = np.where(less, mid + 1, a), np.where(less | (a >= b), b, mid)
            found.append(a)
        return found[0], found[1]


class Items:
    """Benchmark items as one word sequence, with the suffix that starts at every word."""

    def __init__(self, ids: list[str | None], words: list[np.ndarray], window: int) -> None:
        sizes = np.array([len(w) for w in words], np.int64)
        self.ids = ids
        self.words = np.concatenate([np.zeros(0, np.uint64), *words])
        self.item = np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes)
        self.left = np.repeat(ends, sizes) - np.arange(len(self.words))
        # An item shorter than a window is one window; other suffixes that are too short have none.
        whole = np.repeat(sizes, sizes)
        self.window = np.where(self.left >= window, window, np.where(self.left == whole, whole, 0))
        self.longest = int(sizes.max(initial=0))

    def matches(self, shard: SuffixArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Longest match of every suffix, and for those whose window occurs: suffix, and its range in the order."""
        word = np.searchsorted(shard.vocabulary, self.words)
        known = shard.vocabulary[np.minimum(word, len(shard.vocabulary) - 1)] == self.words
        word = np.where(known, word, -2)
        live = np.arange(len(word))
        low, high = np.zeros(len(word), np.int64), np.full(len(word), len(shard.order), np.int64)
        longest = np.zeros(len(word), np.int64)
        hits = []
        for skip in range(self.longest):
            keep = (self.left[live] > skip)
            live, low, high = live[keep], low[keep], high[keep]
            keep = word[live + skip] >= 0
            live, low, high = live[keep], low[keep], high[keep]
            if not len(live):
                break
            low, high = shard.narrow(low, high, skip, word[live + skip])
            keep = low < high
            live, low, high = live[keep], low[keep], high[keep]
            longest[live] = skip + 1
            full = self.window[live] == skip + 1
            hits.append((live[full], low[full], high[full]))
        return longest, *(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*hits or [((), (), ())]))


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """low[0]..high[0]-1, low[1]..high[1]-1 and so on."""
    size = high - low
    return np.arange(size.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(size)[:-1]]), size)


def _search(docs: list[np.ndarray], items: Items) -> tuple[list, list, list]:
    """For each document: its hit words as merged spans, the items found, the longest match."""
    gap = np.zeros(1, np.uint64)  # no word has this hash, so no match runs over the end of a document
    shard = np.concatenate([x for words in docs for x in (words, gap)])
    sizes = np.array([len(x) + 1 for x in docs])
    starts = np.cumsum(sizes) - sizes
    spans, found, length = [[] for _ in docs], [[] for _ in docs], [0] * len(docs)
    array = SuffixArray(shard, max(items.longest, 1))
    longest, suffix, low, high = items.matches(array)
    if len(suffix):
        by, once = np.unique(np.stack([low, high, items.window[suffix]]), axis=1, return_inverse=True)
        at = array.order[_ranges(by[0], by[1])]
        width = np.repeat(by[2], by[1] - by[0])
        cover = np.zeros(len(shard) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + width, -1)
        hit = np.concatenate([[False], np.cumsum(cover)[:-1] > 0, [False]])
        edge = np.flatnonzero(hit[1:] != hit[:-1])
        doc = np.searchsorted(starts, edge[::2], "right") - 1
        for d, a, b in zip(doc.tolist(), (edge[::2] - starts[doc]).tolist(), (edge[1::2] - starts[doc]).tolist()):
            spans[d].append({"first": a, "past": b})
        # The documents of each distinct window, then of each item that has it.
        doc = np.searchsorted(starts, at, "right") - 1
        pairs = np.unique(np.repeat(np.arange(by.shape[1]), by[1] - by[0]) * len(docs) + doc)
        window, doc = pairs // len(docs), pairs % len(docs)
        first = np.searchsorted(window, np.arange(by.shape[1] + 1))
        once = once.reshape(-1)
        which = _ranges(first[once], first[once + 1])
        owner = np.repeat(suffix, first[once + 1] - first[once])
        pairs = np.unique(np.stack([doc[which], items.item[owner]]), axis=1)
        for d, i in pairs.T.tolist():
            found[d].append(items.ids[i])
        best = np.zeros(len(docs), np.int64)
        np.maximum.at(best, doc[which], longest[owner])
        length = best.tolist()
    return spans, found, length


def _merge(old: list[dict], new: list[dict]) -> list[dict]:
    out: list[dict] = []
    for span in sorted(old + new, key=lambda s: s["first"]):
        if out and span["first"] <= out[-1]["past"]:
            out[-1]["past"] = max(out[-1]["past"], span["past"])
        else:
            out.append(dict(span))
    return out


def _item_slices(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[Items]:
    """The items in parts of about ITEM_BYTES of text."""
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(1, math.ceil(size / ITEM_BYTES))
    rows = items.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text"))
    for part in range(parts):
        mine = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow()
        words: list[np.ndarray] = []
        for _, found in hashed_texts(mine["text"].combine_chunks(), PUNCTUATION):
            words += np.split(found.hashes, found.offsets[1:-1])
        yield Items(mine["id"].to_pylist(), words, window)


def benchmark_matches(docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Where benchmark items occur word for word in documents.

    One row per document row: ``doc_id``, ``n_words``, ``spans`` (merged ranges of
    words inside any occurring window, as first word and the word past the last),
    ``items`` (ids of the items found, as strings) and ``longest`` (words in the
    longest verbatim match among the windows that occur). Words are runs of digits,
    letters and non-ASCII characters with A-Z lower-cased. Null and empty texts
    have no words and match nothing; equal rows each keep a row; items with a null
    id mark words but are not listed; an empty item table marks nothing.
    """
    context = docs.sparkSession.sparkContext
    out = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
                      F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"),
                      F.lit(0).cast("long").alias("longest"))
    schema = out.schema
    slices = list(map(context.broadcast, _item_slices(items, item_id, item_text, window)))
    for k, part in enumerate(slices):

        def search(batches, part=part, last=k == len(slices) - 1):
            for batch in batches:
                yield from _flush(batch, part.value, last)

        out = out.mapInArrow(search, schema)
    return out.drop("text")


def _flush(batch: pa.RecordBatch, items: Items, last: bool) -> Iterator[pa.RecordBatch]:
    waiting: list[np.ndarray] = []
    begin = words = 0

    def result() -> pa.RecordBatch:
        rows = batch.slice(begin, len(waiting))
        spans, found, longest = _search(waiting, items)
        old = rows.select(["spans", "items", "longest"]).to_pydict()
        return pa.RecordBatch.from_arrays([
            rows["doc_id"],
            pa.nulls(len(rows), rows["text"].type) if last else rows["text"],
            pa.array([len(x) for x in waiting], pa.int64()),
            pa.array([_merge(a, b) if a else b for a, b in zip(old["spans"], spans)], rows["spans"].type),
            pa.array([a + [i for i in b if i is not None] for a, b in zip(old["items"], found)], rows["items"].type),
            pa.array(np.maximum(old["longest"], longest), pa.int64()),
        ], schema=batch.schema)

    for _, found in hashed_texts(batch["text"], PUNCTUATION):
        for doc in np.split(found.hashes, found.offsets[1:-1]):
            if waiting and words + len(doc) > SHARD_WORDS:
                yield result()
                begin, words, waiting = begin + len(waiting), 0, []
            waiting.append(doc)
            words += len(doc) + 1
    if waiting:
        yield result()


def hit_words(spans: Column) -> Column:
    """Words covered by merged spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["past"] - s["first"])


def contamination_report(spark, tables_dir: str) -> DataFrame:
    """Every document with its words, the words that benchmark items share, and a digest of those items."""
    found = benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    ids = F.array_sort(F.array_distinct("items"))
    return found.select(
        "doc_id", "n_words", hit_words(F.col("spans")).alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
        "longest", "spans",
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents in which no benchmark window occurs, with their columns unchanged.

    Documents with a null id are checked by no other row and are kept only if clean too:
    rows are matched on id and text together, so repeated ids stay apart.
    """
    key = F.xxhash64(F.col("doc_id"), F.col("text"))
    keyed = docs.withColumn("_row_key", key)
    dirty = benchmark_matches(keyed, items, doc_id="_row_key", window=window).where(F.size("spans") > 0)
    return keyed.join(dirty.select(F.col("doc_id").alias("_row_key")).distinct(), "_row_key", "left_anti").select(docs.columns)
