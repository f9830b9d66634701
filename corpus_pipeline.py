"""From raw documents to packed training sequences, one stage after another.

Each stage's result is written as Parquet and read again as the next one's input, so a lost executor
costs no more than part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.mixture import mix_sources
from tidemark.llm.near_duplicates import keep_one_of_each_group
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality_rules import keep_good_documents
from tidemark.llm.suffix_automaton import remove_repeated_passages
from tidemark.workspace import read_table, written


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules, learned from ``labels``, reject."""
    return keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that a document with a smaller id has too."""
    return remove_repeated_passages(docs).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents once, twice or not at all, so that each source meets its target."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
