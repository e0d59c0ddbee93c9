"""Runnable jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicqa.llm import byte_bpe, decontamination, license_scan, near_duplicates, nearest_vectors, personal_data, phrases, quality, suffix_arrays, suffix_trees, toxicity, vector_copies


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary_path(folder: str | None = None) -> str:
    """The multilingual rank file in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts of plain identifiers, and all spans with the disguised ones."""
    return personal_data.digest_spans(personal_data.personal_data_spans(_documents(spark, data_dir)))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    return byte_bpe.round_trip_digests(_documents(spark, data_dir), byte_bpe.ByteBpe(spark, vocabulary_path()))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements per document."""
    return license_scan.scan_licenses(_documents(spark, data_dir))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents and the one that each group keeps."""
    return near_duplicates.near_duplicate_groups(_documents(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from labelled ones outside the held-out fold."""
    return quality.score_quality(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from labelled ones outside the held-out fold."""
    return toxicity.score_toxicity(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.leaked_items(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def nearest_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return nearest_vectors.nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def vector_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors within each label, and the one that each group keeps."""
    return vector_copies.near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words hold together most."""
    return phrases.collocations(_documents(spark, data_dir))


def _digested(found: DataFrame) -> DataFrame:
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per document that belong to 50-word passages of earlier documents, and a digest of the rest."""
    return _digested(suffix_trees.remove_repeated_passages(_documents(spark, data_dir)))


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per document that belong to 100-byte strings seen earlier, and a digest of the rest."""
    return _digested(suffix_arrays.remove_earlier_strings(_documents(spark, data_dir)))
