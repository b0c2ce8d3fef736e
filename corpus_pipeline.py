"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a table; ``run`` writes it and
hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devpulse.llm.line_rules import clean_documents
from devpulse.llm.mixing import mixed
from devpulse.llm.near_duplicates import without_near_duplicates
from devpulse.llm.packing import packed_corpus
from devpulse.llm.tables import table, written


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops lines that aren't running text, and documents that consist mostly of such."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most five-word shingles."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents at random so that small sources count for more."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenizes documents and gives each piece its place in a training sequence."""
    return packed_corpus(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
