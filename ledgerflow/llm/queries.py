"""Reports over the corpus tables: each takes ``(spark, folder)`` and returns one DataFrame.

``folder`` holds the Parquet tables ``documents``, ``pages`` and ``embeddings``. The reports run the
operators of this package over whole tables and add digests that two runs can be compared by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    attention_model,
    byte_pairs,
    fingerprints,
    languages,
    line_duplicates,
    near_duplicates,
    nearest,
    packing,
    page_text,
    ranked_tokens,
    secret_spans,
    source_divergence,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.edited_fingerprints(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, and which one of the group to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that have text of their own, without the lines that repeat an earlier line."""
    return line_duplicates.without_repeated_lines(_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials per document: counts by shape, and the place of each."""
    found = secret_spans.secret_spans(_table(spark, folder, "documents"))

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("spans", lambda x: x["kind"] != "novel")
    return found.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenised document lies in sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), byte_pairs.vocabulary_text())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "rank")
    return packing.placed(packing.stored(pieces, "token-pieces"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a fourth of them is held out from learning."""
    documents = _table(spark, folder, "documents")
    model = languages.fit(documents.where(_fold(4) != 2))
    found = languages.identified(documents, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = byte_pairs.vocabulary_text()
    found = byte_pairs.decoded(byte_pairs.encoded(_table(spark, folder, "documents"), vocabulary), vocabulary)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by the attention model and by a word model; a tenth is held out."""
    return attention_model.scored(_table(spark, folder, "documents"), _fold(10) == 0, byte_pairs.vocabulary_text())


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extracted(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one, searched among all."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def ranked_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids by the rank vocabulary, and of the bytes decoded from them."""
    ranks = ranked_tokens.rank_text()
    found = ranked_tokens.decoded(ranked_tokens.encoded(_table(spark, folder, "documents"), ranks), ranks)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place on the four main components, in standard deviations; the deviation is null beyond a long."""
    vectors = _table(spark, folder, "embeddings")
    found = whitening.whitened(vectors, whitening.fit(vectors))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def source_word_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return source_divergence.divergence(_table(spark, folder, "documents"))
