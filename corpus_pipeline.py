"""Turn the documents of a folder of tables into token ids for training.

Each stage reads what the one before it wrote, so a failed run can go on from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import bpe, mixing, privacy, quality, similarity_join
from ledgerlens.llm.common import read_documents, store
from ledgerlens.sources.tables import read_parquet_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that read unlike the trusted ones of the labels table."""
    return quality.keep_good(docs, read_parquet_table(spark, folder, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity_join.drop_similar(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without personal data and the terms that give it away."""
    return privacy.mask_private(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target shares; a document has a row for each time it is used."""
    return mixing.mix_sources(docs)


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("similarity join", keep_one_of_similar),
    ("private data", mask_private_data),
    ("source mixing", mix_sources),
    ("token ids", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the documents table on."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
