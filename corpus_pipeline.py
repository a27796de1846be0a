"""Prepare the documents of a folder for training, from raw texts to token ids.

STAGES names the steps in order.  Each takes the documents that the one before it kept
and returns documents; the last returns where their token ids lie.  run() writes each
result to the shared work folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.llm.decontamination import drop_contaminated
from logsift.llm.mixing import mix_sources
from logsift.llm.quality import keep_good
from logsift.llm.shared import documents, staged
from logsift.llm.similarity_join import keep_one_of_each
from logsift.llm.token_archive import archive_documents
from logsift.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what doesn't read like language."""
    return keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words."""
    return keep_one_of_each(docs, size=5, percent=80)


def untested_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take sources at weights of 5, 2 and 1 in turn, one and a half times the corpus in all."""
    return mix_sources(docs, cycle=(5.0, 2.0, 1.0), share=1.5, most=2.0)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' token ids to an archive."""
    return archive_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", untested_documents),
    ("source mixture", mixed_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
