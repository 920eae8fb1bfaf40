"""The training-data pipeline: from raw documents to packed sequences.

Each stage takes the documents that its predecessor kept.  ``run`` writes
every stage's result to the shared checkpoint folder and reads it back, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltext.llm.decontamination import drop_contaminated
from voltext.llm.exact_dedup import drop_exact_copies
from voltext.llm.packing import pack_documents
from voltext.llm.simhash import drop_near_duplicates
from voltext.llm.toxicity import drop_toxic
from voltext.session import stored


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_exact_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
