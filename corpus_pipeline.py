"""Prepare a corpus of documents for training, from raw texts to packed batches.

Each stage takes the documents that the one before kept and returns documents again; the
last returns batches.  Between stages the documents are written as Parquet below the
session's shared checkpoint folder, so a lost executor never costs more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapvault.llm.mixing import mix_documents
from snapvault.llm.near_duplicates import keep_one_of_each_group
from snapvault.llm.packing import pack_documents
from snapvault.llm.personal_data import mask_personal_data
from snapvault.llm.quality import keep_good_documents
from snapvault.llm.storage import stored
from snapvault.session import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject poor documents, and remove lines that a source repeats throughout."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in all texts."""
    return mask_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long documents and pack all of them into batches of similar length."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the packed batches."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
