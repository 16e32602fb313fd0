"""Documents as token ids in compressed block files.

Documents are ordered over the cluster, tokenised, and written as a table of blocks. A
block holds whole documents, their lengths and their ids as coded by
:mod:`tarmac.llm.token_coder`; each block can be read without the others. Spark commits
the files, so a lost executor leaves no half-written block behind.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.config import materialize, scratch_path
from tarmac.llm.token_coder import decode, encode
from tarmac.sources.tables import read_table

END_ID = 2
# Ids in a block, about; a longer document makes a longer block.
BLOCK_IDS = 1 << 20
# Pieces of text whose ids a process remembers.
REMEMBERED = 400_000

BLOCKS = "part int, number int, ids array<bigint>, sizes array<int>, payload binary"


class Encoder:
    """Token ids of whole texts, remembering the ids of pieces between spaces.

    Pieces can be encoded alone only if the tokenizer drops white space and never joins text across
    it; for any other tokenizer (``by_piece`` false) texts are encoded whole.
    """

    def __init__(self, spec: str, by_piece: bool) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.by_piece = by_piece
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        if not self.by_piece:
            return self._encode(texts)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        pieces = [text.replace("\n", " ").split(" ") for text in texts]
        new = list({piece for some in pieces for piece in some if piece not in self.known})
        self.known.update(zip(new, self._encode(new)))
        return [b"".join([self.known[piece] for piece in some]) for some in pieces]


_encoders: dict[int, Encoder] = {}


def _encoder(spec: str, by_piece: bool) -> Encoder:
    """One encoder per process and tokenizer: building it takes long."""
    key = hash((spec, by_piece))
    if key not in _encoders:
        _encoders[key] = Encoder(spec, by_piece)
    return _encoders[key]


def drops_space(spec: dict) -> bool:
    """True if the tokenizer keeps only matches of patterns that hold no white space."""
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [spec.get("pre_tokenizer") or {}]
    first = steps[0]
    return first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") is True and (
        r"[^\s\p{L}\p{N}]+" in first["pattern"].get("Regex", "")) and " " not in first["pattern"]["Regex"]


def write_token_blocks(docs: DataFrame, tokenizer_file: str, path: str, *, order: list[Column | str] | None = None,
                       end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) in ascending ``order`` (default: doc_id) and write their blocks to ``path``.

    Each document's ids end with ``end_id``; a null or empty text has only that. Null ids come first, equal
    ids in the order of a hash of their text. An empty table gives an empty table of blocks.
    """
    import json

    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((spec, drops_space(json.loads(spec))))
    order = order or ["doc_id", F.xxhash64("text")]
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches) -> Iterator[pa.RecordBatch]:
        coder = _encoder(*shared.value)
        part, number = TaskContext.get().partitionId(), 0
        ids: list[int] = []
        coded: list[bytes] = []
        held = 0

        def block() -> pa.RecordBatch:
            payload = encode(np.frombuffer(b"".join(coded), "<u4"), max(coder.vocabulary, end_id + 1))
            rows = {"part": [part], "number": [number], "ids": [ids], "sizes": [[len(x) // 4 for x in coded]], "payload": [payload]}
            return pa.RecordBatch.from_pydict(rows, pa.schema([("part", pa.int32()), ("number", pa.int32()), ("ids", pa.list_(pa.int64())),
                                                               ("sizes", pa.list_(pa.int32())), ("payload", pa.binary())]))

        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.slice(start, 256).to_pydict()
                for doc, found in zip(some["doc_id"], coder([text or "" for text in some["text"]])):
                    if coded and held + len(found) // 4 >= BLOCK_IDS:
                        yield block()
                        number, held, ids, coded = number + 1, 0, [], []
                    ids.append(doc)
                    coded.append(found + end)
                    held += len(found) // 4 + 1
        if coded:
            yield block()

    keys = [F.col(f"_key{k}") for k in range(len(order))]
    ordered = docs.select(F.col("doc_id").cast("long"), "text", *[(F.col(o) if isinstance(o, str) else o).alias(f"_key{k}") for k, o in enumerate(order)])
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Documents of block files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32`` and ``ids`` as bytes.

    Damaged blocks fail the read.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", "number", F.aggregate("sizes", F.lit(0).cast("long"), lambda n, x: n + x).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda by: F.coalesce(F.sum("n").over(by), F.lit(0))
    parts = parts.select("part", before(earlier.orderBy("part")).alias("of_part"))
    starts = sizes.select("part", "number", before(earlier.partitionBy("part").orderBy("number")).alias("of_block")).join(parts, "part")
    starts = materialize(starts.select("part", "number", (F.col("of_part") + F.col("of_block")).alias("begin")), "block-starts")

    def documents(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data = decode(batch["payload"][row].as_py()).astype("<u4").tobytes()
                sizes = np.array(batch["sizes"][row].as_py(), np.int64)
                at = np.cumsum(sizes) - sizes
                ids = [data[4 * a : 4 * (a + n)] for a, n in zip(at.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][row].values, pa.array(at + batch["begin"][row].as_py()), pa.array(sizes),
                     pa.array([zlib.crc32(x) for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return blocks.join(starts, ["part", "number"]).select("ids", "sizes", "payload", "begin").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def _tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_report(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token ids, read the files back, and tell each document's place and checksum."""
    path = scratch_path(spark, "token-blocks")
    write_token_blocks(read_table(spark, tables_dir, "documents"), tokenizer_file or _tokenizer_file(), path)
    return read_token_blocks(spark, path).drop("ids")


def tokenized_in_file_order(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write documents as token ids in the order of the files they were read from, and read them back."""
    path = scratch_path(docs.sparkSession, "token-blocks")
    placed = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    write_token_blocks(placed, tokenizer_file or _tokenizer_file(), path, order=["_file", "_row"])
    return read_token_blocks(docs.sparkSession, path)
