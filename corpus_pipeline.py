"""From raw documents to token ids: filter, de-duplicate, decontaminate, mask and encode.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` holds the
tables ``labels`` and ``benchmark``, and is judged on what the stage before it
kept.  ``run`` writes each stage's rows as Parquet next to the session's
checkpoints and reads them back for the next one, so a lost executor costs at
most the stage that is running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from civicqa.llm import byte_bpe, decontamination, near_duplicates, personal_data, toxicity
from civicqa.llm.jobs import vocabulary_path
from civicqa.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents predicted to be toxic go."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data is replaced by its kind in the text."""
    return personal_data.mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids join each document: 32-bit little-endian integers in one binary value."""
    return byte_bpe.ByteBpe(spark, vocabulary_path()).encode(docs)


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_copies), ("decontamination", drop_leaks),
          ("personal_data", mask_identifiers), ("byte_bpe", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
