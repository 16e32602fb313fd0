"""Prepare a training corpus: raw documents in, compressed token ids out.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. Between stages the
documents are written as Parquet and read again, so a stage never repeats an earlier one and
the files' order carries the order of the mix. ``tables_dir`` holds the documents and what the
stages compare them with: quality labels and benchmark items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.config import materialize
from tarmac.llm.decontamination import remove_contaminated
from tarmac.llm.mixing import mixed
from tarmac.llm.near_duplicates import keep_one_per_group
from tarmac.llm.byte_quality import good_documents
from tarmac.llm.token_files import tokenized_in_file_order
from tarmac.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality network, fitted on the labelled documents, rejects."""
    return good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return keep_one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in an order that keeps all sources at their target weights."""
    return mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token ids in the order of the mix; returns them as read back."""
    return tokenized_in_file_order(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
