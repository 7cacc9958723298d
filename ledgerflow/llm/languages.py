"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter pairs and triples, weighted by inverse document frequency over
all labelled documents and scaled to length one. Each language's vectors are clustered, and a text takes
the language of the centroid with the largest cosine. A text too far from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import slices, texts

SLOTS = 4096
SAMPLE_ROWS = 3000
CENTROIDS = 4
UNKNOWN = "und"
# Letters A-Z in lower case; digits, punctuation and control characters are spaces.
_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 32 for c in range(256)).lower()


@dataclass
class LanguageModel:
    """Term weights, one centroid per row with its language, and the least cosine that is accepted."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radius: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[list[str | None], np.ndarray, np.ndarray]:
        """Language, cosine and whether it is near enough, for each row of term counts."""
        cosines = unit(counts * self.weights) @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(best)), best].astype(float), 0, 1)
        return [self.languages[k] for k in best], score, score >= self.radius[best]


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay zero."""
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-12)


def term_counts(text: bytes) -> np.ndarray:
    """Counts of letter pairs and triples in hashed slots; words are apart."""
    data = np.frombuffer(b" " + text.translate(_LETTERS) + b"  ", np.uint8).astype(np.uint32)
    pairs = data[:-2] * np.uint32(257) + data[1:-1]
    inner = data[1:-1] != 32
    triples = pairs * np.uint32(263) + data[2:]
    found = np.concatenate([pairs[inner], triples[inner] + np.uint32(1 << 27)]) * np.uint32(0x9E3779B1) >> np.uint32(20)
    return np.sqrt(np.bincount(found, minlength=SLOTS)).astype(np.float32)


def has_letter(text: bytes) -> bool:
    return bool(text.translate(_LETTERS).strip()) and any(map(str.isalpha, text.decode("utf-8", "replace")))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, found = 0, np.zeros(SLOTS, np.int64)
    for batch in slices(batches):
        for text in texts(batch):
            rows += 1
            found += term_counts(text) > 0
    yield pa.RecordBatch.from_arrays([pa.array(range(SLOTS + 1), pa.int32()), pa.array([*found.tolist(), rows])], names=["slot", "n"])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = [term_counts(text).astype(np.float16).tobytes() for text in texts(batch)]
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.binary())], names=["lang", "counts"])


def _clustered(rows: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means, started from rows far from one another."""
    centres = [unit(rows.mean(axis=0, keepdims=True))[0]]
    while len(centres) < min(k, len(rows)):
        centres.append(rows[(rows @ np.array(centres).T).max(axis=1).argmin()])
    centres = np.array(centres)
    for _ in range(10):
        own = (rows @ centres.T).argmax(axis=1)
        centres = unit(np.array([rows[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``doc_id, text, lang``; rows without a language don't count.

    Term weights come from all rows. Centroids come from the ``sample_rows`` rows whose hashed ``doc_id``
    is smallest, whose vectors the driver clusters. Without any row every text is rejected.
    """
    labelled = labelled.where("lang is not null").select("doc_id", "text", "lang")
    counts = labelled.select("doc_id", "text").mapInArrow(_frequencies, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = np.zeros(SLOTS + 1)
    for row in counts.collect():
        found[row["slot"]] = row["n"]
    weights = np.log((1 + found[SLOTS]) / (1 + found[:SLOTS])).astype(np.float32) + np.float32(0.1)
    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = labelled.join(F.broadcast(chosen), "doc_id").select("text", "lang").mapInArrow(_vectors, "lang string, counts binary").toPandas()
    centroids, languages, radius = [], [], []
    for language, group in sorted(sample.groupby("lang")):
        rows = np.array([np.frombuffer(x, np.float16) for x in group["counts"]], np.float32)
        rows = unit(rows * weights)
        rows = rows[rows.any(axis=1)]
        if len(rows):
            centres = _clustered(rows, CENTROIDS)
            centroids.append(centres)
            languages += [language] * len(centres)
            # Half the least usual cosine: far enough out that short and noisy texts stay.
            radius += [float(np.quantile((rows @ centres.T).max(axis=1), 0.01)) / 2] * len(centres)
    if not centroids:
        return LanguageModel(weights, np.zeros((1, SLOTS), np.float32), [UNKNOWN], np.array([2.0]))
    return LanguageModel(weights, np.concatenate(centroids), languages, np.array(radius))


def identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` of every whole text.

    A null text, or one without a letter, is ``und`` with score 0 and not accepted. Among equally near
    centroids the first language in alphabetical order wins.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = texts(batch)
            names, score, near = model.predict(np.array([term_counts(text) for text in rows]))
            known = np.array([has_letter(text) for text in rows])
            names = [name if ok else UNKNOWN for name, ok in zip(names, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(near & known)],
                names=["doc_id", "lang_pred", "score", "accepted"],
            )

    return documents.select("doc_id", "text").mapInArrow(step, "doc_id long, lang_pred string, score double, accepted boolean")


def recognised(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language is accepted, with all their columns."""
    place = documents.columns.index("text")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [value or b"" for value in batch.column(place).cast(pa.binary()).to_pylist()]
            near = model.predict(np.array([term_counts(text) for text in rows]))[2]
            yield batch.filter(pa.array(near & np.array([has_letter(text) for text in rows])))

    return documents.mapInArrow(step, documents.schema)
