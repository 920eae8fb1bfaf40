"""The corpus operators applied to the tables of a folder, with the
parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltext.llm import (
    byte_bpe,
    collocations,
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    lm_scoring,
    packing,
    simhash,
    site_style_tree,
    substring_dedup,
    toxicity,
    whitening,
)
from voltext.llm.tables import in_fold


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return site_style_tree.extract_main_text(table(spark, folder, "pages"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One document in seven is held out of training."""
    return lm_scoring.score_texts(table(spark, folder, "documents"), lambda doc_id: in_fold(doc_id, 2, 7))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """One document in four is held out of training."""
    return language_id.identify_languages(table(spark, folder, "documents"), in_fold(F.col("doc_id"), 2, 4))


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.severity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.near_duplicates(table(spark, folder, "documents"))


def substring_dedup_summary(spark: SparkSession, folder: str) -> DataFrame:
    return substring_dedup.substring_dedup_summary(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def line_dedup_summary(spark: SparkSession, folder: str) -> DataFrame:
    return line_dedup.line_dedup_summary(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return packing.pack_documents(table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    return exact_dedup.exact_copies(table(spark, folder, "documents"))


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of its token ids, and digests of the ids and of
    the text decoded from them."""
    encoded = byte_bpe.encode_and_decode(table(spark, folder, "documents"))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return whitening.whiten(table(spark, folder, "embeddings"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    return collocations.collocations(table(spark, folder, "documents"))
