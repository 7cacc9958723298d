"""Helpers that several corpus operators share: stored tables, word hashes and shingle sets.

Words are maximal runs of bytes other than ASCII white space, with A-Z lower-cased; every other
character counts as part of a word. All hashes depend on the text alone, so any two tasks agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import run_folder

SHINGLE_WORDS = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POWERS = [np.uint64(pow(int(_FACTOR), k, 1 << 64)) for k in range(SHINGLE_WORDS)]


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps survive lost executors.

    The write's shuffle files go as soon as it ends, so a job needs the disk of its largest step only.
    """
    spark: SparkSession = df.sparkSession
    path = run_folder(spark, purpose)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, which bounds what one step holds."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A string column as UTF-8 bytes; null is the empty text."""
    values = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
    return [value or b"" for value in values.to_pylist()]


class WordHashes(dict):
    """64-bit hashes of words, remembered for the most part; memory stays bounded."""

    limit = 1 << 19

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


# Random values of bytes; A-Z have those of a-z, so words are hashed in lower case.
_BYTE_VALUES = mixed(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1))
_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SPACE = re.compile(rb"[ \t-\r]")
_BASE = 0xC2B2AE3D27D4EB4F
_HASHED_AT_ONCE = 1 << 18


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps))
    return found[0], found[1]


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word of a text.

    A hash is a polynomial in the word's bytes, taken from running sums over the text: no word becomes an object.
    """
    starts, hashes, begin = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while begin < len(text):
        after = _SPACE.search(text, begin + _HASHED_AT_ONCE)
        end = after.start() if after else len(text)
        data = np.frombuffer(text, np.uint8, end - begin, begin)
        powers, inverses = _powers(max(1 << (len(data) - 1).bit_length(), 2 * _HASHED_AT_ONCE))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~_SPACES[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        starts.append(first + begin)
        hashes.append(mixed((sums[last] - sums[first]) * inverses[first]))
        begin = end
    return np.concatenate(starts), np.concatenate(hashes)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words, for the runs that begin at ``starts``."""
    total = np.full(len(starts), size, np.uint64)
    for k in range(size):
        total += hashes[starts + k] * _POWERS[k]
    return mixed(total)


def shingle_hashes(hashes: np.ndarray) -> np.ndarray:
    """One hash per run of five words, in order; fewer words make one run, none make none."""
    n = len(hashes)
    size = min(n, SHINGLE_WORDS)
    if not size:
        return hashes
    total = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        total += hashes[k : n - size + 1 + k] * _POWERS[k]
    return mixed(total)


def shingle_set(text: bytes, memo: WordHashes) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    return np.unique(shingle_hashes(memo.of(text.lower().split())))


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted distinct arrays."""
    if len(a) > len(b):
        a, b = b, a
    if not len(b):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())

