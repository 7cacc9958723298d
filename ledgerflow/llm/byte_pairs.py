"""Byte-level BPE encoding that encodes shared passages once, and decoding.

Texts are cut where a rolling hash of eight bytes falls into a fixed class, so equal passages give
equal chunks wherever they stand, and a worker remembers the ids of the chunks and words it has seen.
A cut may fall inside a word. The ids beside a join are therefore not taken from the chunks: the bytes
from the last word start before it to the first word start after it are encoded again, and when a chunk
holds no word start, the repair goes on into the next one. From there both sides agree with an encoding
of the whole text, since the split pattern of these vocabularies always parts a word from the white space
after it.

The vocabulary is the content of a ``tokenizers`` JSON file with the byte-level split pattern.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.common import mixed, slices, texts

_GEAR = (mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_PIECE = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
# White space beyond ASCII and the separators 1C-1F, as UTF-8: next to these a word start isn't certain.
_OTHER_SPACE = re.compile(rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")

# One space and characters that every Unicode version puts in the same classes: ASCII and Latin-1 letters.
_PLAIN = re.compile(rb" (?:[!-;=-~]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")


def _kind(category: str) -> str:
    return category[0] if category[0] in "LNZC" else "other"


# Characters that the split pattern treats alike in every library: their class hasn't changed since Unicode 3.2.
_SETTLED = frozenset("\t\n\r ") | {
    char
    for char in map(chr, [*range(0x21, 0xD800), *range(0xE000, 0xFFFE)])
    if _kind(unicodedata.category(char)) == _kind(unicodedata.ucd_3_2_0.category(char)) not in "ZC"
}

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTES = {chr(b): b for b in _PRINTED} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in _PRINTED)}


def vocabulary_text(path: str | None = None) -> str:
    """The content of a vocabulary file; by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def chunks(text: bytes) -> list[bytes]:
    """Content-defined chunks of 64 bytes on average, cut between characters."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < 16:
        return [text]
    gear = _GEAR[data]
    four = gear[:-3] + gear[1:-2] * np.uint32(3) + gear[2:-1] * np.uint32(9) + gear[3:] * np.uint32(27)
    eight = four[:-4] * np.uint32(0x9E3779B1) + four[4:]
    cuts = np.flatnonzero(eight[:-1] >> np.uint32(26) == 0) + 8
    cuts = cuts[data[cuts] & 0xC0 != 0x80].tolist()
    return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]


class ChunkEncoder:
    """Encodes texts as the vocabulary's own library does, without special tokens around them."""

    remembered_pieces = 1 << 18
    remembered_chunks = 1 << 16

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        names = [self.tokenizer.id_to_token(k) or "" for k in range(self.tokenizer.get_vocab_size())]
        special = self.tokenizer.get_added_tokens_decoder()
        ranks = {bytes(_BYTES[c] for c in name): k for k, name in enumerate(names) if k not in special}
        # The same merges in a library that is several times faster on words it hasn't seen.
        self.plain = tiktoken.Encoding("plain", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = [str(token) for token in special.values()]
        self.widths = np.array([len(name) for name in names])
        self.written = [bytes(map(_BYTES.get, name)) if _BYTES.keys() >= set(name) else name.encode() for name in names]
        self.pieces: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, list] = {}

    def _whole(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def learn(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of whole words, each with the white space before it.

        Unknown plain words are encoded as one text, which the lengths of its tokens take apart again. All
        else goes to the vocabulary's own library, piece by piece.
        """
        known = self.pieces
        missing = [piece for piece in pieces if piece not in known]
        joined, alone = [], []
        for piece in missing:
            (joined if _PLAIN.fullmatch(piece) else alone).append(piece)
        if joined:
            ids = self.plain.encode_to_numpy(b"".join(joined).decode(), disallowed_special=()).astype("<u4")
            cuts = 4 * (np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum([len(piece) for piece in joined])) + 1)
            text = ids.tobytes()
            known.update(zip(joined, [text[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True)], strict=True))
        if alone:
            found = self.tokenizer.encode_batch([piece.decode("utf-8", "replace") for piece in alone], add_special_tokens=False)
            known.update(zip(alone, (np.array(x.ids, "<u4").tobytes() for x in found), strict=True))
        return known

    def _parts(self, text: bytes) -> list[list]:
        """The text in order: chunk entries, and between them the words that each join repairs."""
        parts, open_end = [], b""
        for chunk in chunks(text):
            entry = self.chunks.get(chunk)
            if entry is None:
                pieces = _PIECE.findall(chunk)
                if len(pieces) < 2:
                    open_end += chunk
                    continue
                entry = self.chunks[chunk] = [pieces[0], pieces[1:-1], pieces[-1]]
            parts.append([None, _PIECE.findall(open_end + entry[0])])
            parts.append(entry)
            open_end = entry[2]
        parts.append([None, _PIECE.findall(open_end)])
        return parts

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if len(self.pieces) > self.remembered_pieces:
            self.pieces.clear()
        if len(self.chunks) > self.remembered_chunks:
            self.chunks.clear()
        plans = [None if _OTHER_SPACE.search(text) else self._parts(text) for text in texts]
        new = {piece for plan in plans for part in plan or () if type(part[1]) is list for piece in part[1]}
        known, done = self.learn(new), []
        for text, plan in zip(texts, plans, strict=True):
            for part in plan or ():
                if type(part[1]) is list:
                    part[1] = b"".join([known[piece] for piece in part[1]])
            done.append(self._whole(text) if plan is None else b"".join([part[1] for part in plan]))
        return done

    def encode_alone(self, texts: list[bytes]) -> list[bytes]:
        """What ``encode`` returns, each text for itself: nothing is remembered, which is faster where few passages are shared."""
        found: list[bytes | None] = []
        for text in texts:
            chars = text.decode("utf-8", "replace")
            settled = _SETTLED.issuperset(chars) and not any(token in chars for token in self.special)
            found.append(self.plain.encode_to_numpy(chars, disallowed_special=()).astype("<u4").tobytes() if settled else None)
        others = iter(self.encode([text for text, ids in zip(texts, found, strict=True) if ids is None]))
        return [next(others) if ids is None else ids for ids in found]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids, special tokens included; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> ChunkEncoder:
    """One encoder per worker process and vocabulary, so later tasks find what earlier ones encoded."""
    return ChunkEncoder(vocabulary)


def encoded(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids`` (array of int) of every whole text; a null or empty text has no ids."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        for batch in slices(batches, 256):
            ids = own.encode(texts(batch))
            offsets = pa.array(np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32))
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, values)], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(step, "doc_id long, ids array<int>")


def decoded(encodings: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, text`` from ``doc_id, ids``; special tokens are part of the text."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        for batch in slices(batches, 256):
            ids = batch.column(1)
            ends = ids.value_lengths().to_numpy(zero_copy_only=False).cumsum().tolist()
            values = ids.flatten().to_numpy()
            found = [own.decode(values[a:b].tolist()) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], names=["doc_id", "ids", "text"])

    return encodings.select("doc_id", "ids").mapInArrow(step, "doc_id long, ids array<int>, text string")
