"""Turns raw documents into packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept. The first ones return documents with the same columns,
the last one returns the packed pieces with their token ids. Stages hand over Parquet in the cluster's shared folder, so a
lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.near_duplicates import drop_near_duplicates
from murmur.llm.packing import pack_documents
from murmur.llm.quality_rules import keep_quality, train_quality_model
from murmur.llm.repeats import cut_repeats
from murmur.llm.secret_scan import redact_secrets
from murmur.llm.storage import materialize


def measured(docs: DataFrame) -> DataFrame:
    """Bring n_chars up to date after a stage has changed the texts."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_quality(docs, train_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; every document stays, if need be with an empty text."""
    return measured(cut_repeats(docs, counts=False))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    return measured(redact_secrets(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, capacity=2048, end_id=0)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("secrets", secrets),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
