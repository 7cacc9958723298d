"""Find credentials in texts, by known shapes and by how little a compressor can foresee them.

Known shapes are assignments to a secret's name, access key ids and long hexadecimal strings. Beyond
these, any string of 16 characters or more that is given to a sensitive name is a candidate. A compressor
primed with identifiers and words of programming, and with the text around the candidate, then says how many
more bytes the candidate takes: names and phrases shrink, random strings keep nearly their full length.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from pydoc_data.topics import topics

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ledgerflow.llm.common import slices, texts

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
HEX = re.compile(rb"[0-9a-f]{32,}")
VALUE = rb"""["']?([A-Za-z0-9+/_=~.-]{15,}[A-Za-z0-9+/_=~-])"""
CONTEXT = re.compile(
    rb"""(?:(?:pass(?:word|wd|phrase)?|pwd|secret|token|credentials?|auth(?:orization)?|signature|"""
    rb"""(?:api|access|account|client|encryption|master|private|shared|signing)[_-]?(?:key|id))(?:[_-][a-z0-9]{1,20}){0,3}"""
    rb"""["'\])]{0,2}\x20*(?:=>|:=|[=:,])\x20*(?:bearer\x20|basic\x20)?|\bbearer\x20+)"""
    + VALUE,
    re.IGNORECASE,
)
CONSTANT = re.compile(rb"[A-Z]{2,}(?:_[A-Z]+)+")
KINDS = ("assign", "access", "hex", "novel")
WINDOW = 512
LEAST_NOVELTY = 0.78
DICTIONARY_BYTES = 40_000
# Stands before every window, so that a short text is measured like a long one.
SETTINGS = b"""import os
# settings of the service
host = "db.example.org"
port = 5432
user_name = os.environ.get("USER_NAME", "default")
timeout_seconds = 30
log_level = "warning"
"""


@cache
def identifiers() -> bytes:
    """A compression dictionary of identifiers and words, fitted to Python's own manual."""
    text = (re.sub(r"\s+", " ", topics[name]).encode() for name in sorted(topics))
    parts = [topic[k : k + 300] for topic in text for k in range(0, len(topic), 300)]
    return zstandard.train_dictionary(DICTIONARY_BYTES, parts, level=3).as_bytes()


class Novelty:
    """Marginal compressed bytes of a string after its surroundings without its copies, per byte of the string."""

    def __init__(self, dictionary: bytes) -> None:
        words = zstandard.ZstdCompressionDict(dictionary)
        self.compress = zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False).compress

    def of(self, text: bytes, start: int, end: int) -> float:
        own = text[start:end]
        # A copy nearby would foretell the string, however random it is; copies may reach over the edges.
        before = text[max(0, start - WINDOW - len(own)) : start].replace(own, b"")[-WINDOW:]
        after = text[end : end + WINDOW + len(own)].replace(own, b"")[:WINDOW]
        around = SETTINGS + before + after
        # Names of constants are as foreseeable as the same words in small letters.
        plain = CONSTANT.sub(lambda m: m[0].lower(), own)
        return (len(self.compress(around + plain)) - len(self.compress(around))) / len(own)


def spans(text: bytes, novelty: Novelty) -> list[tuple[int, int, int]]:
    """``start, kind, end`` in bytes, in order; kinds are places in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found.sort()
    starts, ends = [start for start, _, _ in found], [0, *accumulate((end for _, _, end in found), max)]
    for m in CONTEXT.finditer(text):
        start, end = m.span(1)
        # The furthest end of the known spans that start before the candidate's end.
        if ends[bisect_left(starts, end)] <= start and novelty.of(text, start, end) >= LEAST_NOVELTY:
            found.append((start, 3, end))
    return sorted(found)


def secret_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every whole text: an array of ``start, end, kind``, by start and kind.

    ``start`` and ``end`` (exclusive) count code points. A null or empty text has no spans.
    """
    dictionary = identifiers()
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(dictionary)
        for batch in slices(batches):
            rows = []
            for text in texts(batch):
                row, at, before = [], 0, 0
                for start, k, end in spans(text, novelty):
                    before += len(text[at:start].decode("utf-8"))
                    at = start
                    row.append({"start": before, "end": before + len(text[start:end].decode("utf-8")), "kind": KINDS[k]})
                rows.append(row)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(kind))], names=["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(step, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def masked(text: bytes, novelty: Novelty, mask: bytes = b"[secret]") -> bytes:
    """The text with every span replaced, overlapping ones at once."""
    parts, at = [], 0
    for start, _, end in spans(text, novelty):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return b"".join([*parts, text[at:]])


def without_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every credential in ``text`` masked; null texts and all other columns stay."""
    dictionary = identifiers()
    place = documents.columns.index("text")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(dictionary)
        for batch in slices(batches):
            values = batch.column(place).cast(pa.binary()).to_pylist()
            cleaned = pa.array([None if x is None else masked(x, novelty) for x in values], pa.binary()).cast(pa.string())
            yield batch.set_column(place, "text", cleaned)

    return documents.mapInArrow(step, documents.schema)
