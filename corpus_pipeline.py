"""Prepare a corpus for training a language model: five stages from raw documents to packed sequences.

Every stage takes ``(spark, docs, folder)``, works on all documents that the one before kept, and returns
documents with the same columns; the last returns the packed pieces. ``run`` stores each stage's result
and reads it back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import byte_pairs, languages, line_duplicates, near_duplicates, packing, secret_spans
from ledgerflow.llm.common import stored


def _measured(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keep ``n_chars`` true to the text, where documents carry it."""
    if "n_chars" not in before.columns:
        return after
    return after.withColumn("n_chars", F.length("text").cast(before.schema["n_chars"].dataType)).select(*before.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, or too far from every language that labelled documents show."""
    return languages.recognised(docs, languages.fit(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of all lines that match one another, and drop documents that had no other line."""
    return _measured(docs, line_duplicates.without_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return _measured(docs, secret_spans.without_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and give every piece its place in sequences of 2048 tokens."""
    return packing.packed(docs, byte_pairs.vocabulary_text())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
