"""Byte-level BPE from a table of token ranks: whole words by a perfect hash, the rest by merging bytes.

A text is split into words by the vocabulary's pattern. All words of a portion of text are looked up at
once in a minimal perfect hash, which has exactly one slot per token and answers for words that are tokens
themselves. A word that is no token starts as a linked list of bytes; a heap names the neighbours with the
lowest rank, which are joined until no two neighbours make a token. So a word of any length takes n log n
steps, and a worker remembers the words that it has merged.

The vocabulary is the content of a rank file: a base64 token and its rank per line, every single byte included.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerflow.llm.common import mixed, slices, texts

# The split pattern that the 50k byte-level vocabularies are made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PORTION = 1 << 19
# A word always starts at a single space between two other characters, so a text may be cut there.
_CUT = regex.compile(r"(?<=\S) (?=\S)")
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def rank_text(path: str | None = None) -> str:
    """The content of a rank file; by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


class Spans:
    """Spans of one byte string, read eight bytes at a time."""

    def __init__(self, data: bytes, starts: np.ndarray, lengths: np.ndarray):
        padded = data + bytes(8)
        self.data = np.frombuffer(padded, np.uint8)
        self.eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        self.starts, self.lengths = starts, lengths

    def words(self, rows: np.ndarray, k: int) -> np.ndarray:
        """The k-th eight bytes of the spans ``rows``, zero behind a span's end."""
        return self.eights[self.starts[rows] + 8 * k] & _LOW_BYTES[np.minimum(self.lengths[rows] - 8 * k, 8)]

    def hashes(self, rows: np.ndarray) -> np.ndarray:
        """One 64-bit hash per span of ``rows``."""
        found, at, k = mixed(self.lengths[rows].astype(np.uint64) * _SPREAD), np.arange(len(rows)), 0
        while len(at):
            found[at] = mixed(found[at] * _SPREAD + self.words(rows[at], k))
            k += 1
            at = at[self.lengths[rows[at]] > 8 * k]
        return found


class PerfectHash:
    """Finds which of a fixed set of byte strings a span equals; n strings take n slots.

    Strings are dealt into buckets, and each bucket has a number that sends its strings to free slots. Buckets
    with one string come last and name their slot.
    """

    def __init__(self, keys: list[bytes]):
        lengths = np.array([len(key) for key in keys], np.int64)
        self.keys = Spans(b"".join(keys), np.cumsum(lengths) - lengths, lengths)
        self.longest = int(lengths.max())
        hashes = self.keys.hashes(np.arange(len(keys)))
        self.numbers = np.zeros(len(keys) // 2 + 1, np.int64)
        self.slots = np.full(len(keys), -1)
        buckets = hashes % np.uint64(len(self.numbers))
        order = np.argsort(buckets, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1)
        groups.sort(key=len, reverse=True)
        tried = np.arange(1, 65, dtype=np.int64)
        for group in groups:
            if len(group) == 1:
                break
            numbers = tried
            while True:
                places = self._places(hashes[group][None, :], numbers[:, None])
                fits = (self.slots[places] < 0).all(axis=1)
                for k in np.flatnonzero(fits):
                    if len(set(places[k].tolist())) == len(group):
                        self.slots[places[k]] = group
                        self.numbers[buckets[group[0]]] = numbers[k]
                        break
                else:
                    numbers = numbers + len(tried)
                    continue
                break
        single = np.array([group[0] for group in groups if len(group) == 1], np.int64)
        free = np.flatnonzero(self.slots < 0)
        self.slots[free] = single
        self.numbers[buckets[single]] = -1 - free

    def _places(self, hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        dealt = mixed(hashes + numbers.astype(np.uint64) * _SPREAD) % np.uint64(len(self.slots))
        return np.where(numbers < 0, -1 - numbers, dealt.astype(np.int64))

    def find(self, spans: Spans) -> np.ndarray:
        """For each span the number of the equal string, or -1."""
        found = np.full(len(spans.starts), -1)
        rows = np.flatnonzero(spans.lengths <= self.longest)
        hashes = spans.hashes(rows)
        keys = self.slots[self._places(hashes, self.numbers[hashes % np.uint64(len(self.numbers))])]
        k = 0
        same = self.keys.lengths[keys] == spans.lengths[rows]
        rows, keys = rows[same], keys[same]
        found[rows] = keys
        while len(rows):
            same = self.keys.words(keys, k) == spans.words(rows, k)
            found[rows[~same]] = -1
            k += 1
            more = same & (spans.lengths[rows] > 8 * k)
            rows, keys = rows[more], keys[more]
        return found


class MergedWords(dict):
    """Ids of words that are no tokens, as little-endian 32-bit numbers, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("i", self.merged(word.encode())).tobytes()
        return ids

    def merged(self, word: bytes) -> list[int]:
        """The ids of a word that is no token: the neighbours of lowest rank join first, the left ones on a tie."""
        n, rank = len(word), self.ranks.get
        ids = [self.ranks[word[k : k + 1]] for k in range(n)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        joint = [rank(word[k : k + 2], -1) for k in range(n - 1)] + [-1]
        heap = [(r, k) for k, r in enumerate(joint) if r >= 0]
        heapify(heap)
        while heap:
            r, k = heappop(heap)
            if joint[k] != r:
                continue
            gone = after[k]
            end = after[gone]
            ids[k], after[k], joint[gone], joint[k] = r, end, -1, -1
            if end < n:
                before[end] = k
                joint[k] = r = rank(word[k : after[end]], -1)
                if r >= 0:
                    heappush(heap, (r, k))
            left = before[k]
            if left >= 0:
                joint[left] = r = rank(word[left:end], -1)
                if r >= 0:
                    heappush(heap, (r, left))
        found, k = [], 0
        while k < n:
            found.append(ids[k])
            k = after[k]
        return found


def portions(text: str) -> Iterator[str]:
    """A text in portions of about half a million characters, cut where a word starts for certain."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + PORTION)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


class RankedTokens:
    """Encodes texts as the vocabulary's own library does, without special tokens."""

    remembered = 1 << 19

    def __init__(self, ranks: str):
        pairs = [line.split() for line in ranks.splitlines() if line]
        found = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.whole = PerfectHash(list(found))
        self.rank_of = np.array(list(found.values()), np.int32)
        self.key_of = np.full(self.rank_of.max() + 1, -1)
        self.key_of[self.rank_of] = np.arange(len(found))
        self.split = regex.compile(SPLIT)
        self.merged = MergedWords(found)

    def _ids(self, groups: list[list[str]]) -> list[np.ndarray]:
        """The ids of several lists of words."""
        words = [word for group in groups for word in group]
        data = "".join(words).encode()
        places = np.append(np.flatnonzero(np.frombuffer(data, np.int8) >= -64), len(data))
        ends = places[np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]
        starts = np.append(0, ends[:-1])
        found = self.whole.find(Spans(data, starts, ends - starts))
        missed = np.flatnonzero(found < 0)
        parts = list(map(self.merged.__getitem__, map(words.__getitem__, missed.tolist())))
        if len(self.merged) > self.remembered:
            self.merged.clear()
        counts = np.ones(len(words), np.int64)
        counts[missed] = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        whole = np.repeat(found >= 0, counts)
        ids = np.empty(len(whole), np.int32)
        ids[whole] = self.rank_of[found[found >= 0]]
        ids[~whole] = np.frombuffer(b"".join(parts), np.int32)
        before = np.append(0, np.cumsum(counts))
        return np.split(ids, before[np.cumsum([len(group) for group in groups])[:-1]])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each whole text. Short texts are looked up together, long ones in portions."""
        found: list[list[np.ndarray]] = [[] for _ in texts]
        held, owners, size = [], [], 0
        for k, text in enumerate(texts):
            for portion in portions(text):
                held.append(self.split.findall(portion))
                owners.append(k)
                size += len(portion)
                if size >= PORTION:
                    for owner, ids in zip(owners, self._ids(held), strict=True):
                        found[owner].append(ids)
                    held, owners, size = [], [], 0
        if held:
            for owner, ids in zip(owners, self._ids(held), strict=True):
                found[owner].append(ids)
        return [np.concatenate([np.empty(0, np.int32), *parts]) for parts in found]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ids; one that is not in the vocabulary raises an error."""
        keys, parts = self.whole.keys, []
        for at in range(0, len(ids), PORTION):
            numbers = self.key_of[ids[at : at + PORTION]]
            if numbers.min() < 0:
                raise ValueError("an id is not in the vocabulary")
            lengths = keys.lengths[numbers]
            shift = keys.starts[numbers] - np.cumsum(lengths) + lengths
            parts.append(keys.data[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes())
        return b"".join(parts)


@lru_cache(maxsize=2)
def vocabulary(ranks: str) -> RankedTokens:
    """One vocabulary per worker process, so later tasks find the words that earlier ones merged."""
    return RankedTokens(ranks)


def encoded(documents: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, ids`` (array of int) of every whole text; a null or empty text has no ids.

    Equal texts have equal ids, repeated rows stay, and other columns are not read.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(ranks)
        for batch in slices(batches, 256):
            ids = own.encode([text.decode("utf-8", "replace") for text in texts(batch)])
            offsets = pa.array(np.cumsum([0, *map(len, ids)], dtype=np.int32))
            values = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(step, "doc_id long, ids array<int>")


def decoded(encodings: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, ids, bytes`` from ``doc_id, ids``: the bytes that the ids stand for, which may end within a
    character. No or null ids give no bytes; an id that is not in the vocabulary stops the job."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(ranks)
        for batch in slices(batches, 256):
            ids = batch.column(1)
            ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            found = [own.decode(part) for part in np.split(ids.flatten().to_numpy(), ends[:-1])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=["doc_id", "ids", "bytes"])

    return encodings.select("doc_id", "ids").mapInArrow(step, "doc_id long, ids array<int>, bytes binary")
