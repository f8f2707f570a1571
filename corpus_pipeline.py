"""From raw documents to packed training sequences, one stored stage after another.

Each stage gets what the one before it kept and writes its result as Parquet below the shared
checkpoint folder, so a lost executor costs a stage at most its own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotpulse.llm.near_duplicates import drop_near_duplicates
from lotpulse.llm.packing import pack_documents, tokenizer_path
from lotpulse.llm.quality_rules import keep_good_documents
from lotpulse.llm.toxicity import drop_toxic, train_toxicity
from lotpulse.session import new_work_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are neither too short nor repetitive nor noise."""
    return keep_good_documents(docs)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model trained on the labels below ``root`` does not find toxic."""
    return drop_toxic(docs, train_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every remaining document in the training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic_documents),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``; returns the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
