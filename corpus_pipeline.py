"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept and the folder of
the tables, and returns a table. All but the last return documents with their columns
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.llm.exact_copies import drop_exact_copies
from fieldwork.llm.mixing import take_mix
from fieldwork.llm.near_copies import drop_near_copies
from fieldwork.llm.packing import pack_documents
from fieldwork.llm.quality import keep_good
from fieldwork.llm.tables import documents, stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the table ``labels``, rejects."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, 80 percent alike."""
    return drop_near_copies(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for."""
    return take_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give their pieces places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
