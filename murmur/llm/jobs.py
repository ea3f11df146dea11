"""Jobs over a data folder: each reads one table whole and applies one operator to it."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.bpe import round_trip_digests
from murmur.llm.length_histogram import token_counts
from murmur.llm.near_duplicates import near_duplicates
from murmur.llm.neighbours import nearest_neighbours
from murmur.llm.packing import pack_layout
from murmur.llm.quality_rules import score_quality, train_quality_model
from murmur.llm.repeats import cut_repeats
from murmur.llm.secret_scan import scan_secrets
from murmur.llm.site_style import extract_main_text
from murmur.llm.storage import map_arrow
from murmur.llm.token_files import tokenize_to_files
from murmur.llm.vector_duplicates import near_duplicate_vectors


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, each ending with id 2, and list what the files hold."""
    return tokenize_to_files(table(spark, data_dir, "documents"), end_id=2)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact length histogram of all documents, with the totals for every context limit."""
    return token_counts(table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, each ending with id 0, into sequences of 2048 tokens: one row per piece."""
    return pack_layout(table(spark, data_dir, "documents"), capacity=2048, end_id=0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return extract_main_text(table(spark, data_dir, "pages"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents have from all documents: word counts and a digest of the words that stay."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()  # bytes split at ASCII white space only
            sums = pa.array([hashlib.sha256(b" ".join((t or b"").split())).hexdigest() for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_words"], batch["n_removed"], sums], names)

    names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
    cut = cut_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return map_arrow(cut, digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents by merge rounds, with digests of both results."""
    return round_trip_digests(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, by runs of four words."""
    return near_duplicates(table(spark, data_dir, "documents"), size=4)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All secrets in all documents."""
    return scan_secrets(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched among all."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts for all documents, with a classifier trained on the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs, table(spark, data_dir, "labels")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate vectors of the same label that each vector belongs to."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))
