"""Pack tokenised documents into sequences of a fixed capacity, cutting only those that are longer.

How many sequences are needed depends on the pieces' lengths alone, so the plan is made from the number
of pieces of each length: at most ``capacity`` counts, whatever the size of the corpus. Pieces above a
third of the capacity can share a sequence with one other such piece at most; they are matched greedily,
the longest first, each with the longest that still fits. Smaller pieces then fill the remaining gaps,
the longest first, each into the smallest gap that holds it. The plan gives runs of equal pieces to runs
of sequences, and every piece finds its place by its rank among those of its length. Ranks are counted
while texts are encoded, task by task, so pieces and their ids stay where they were written.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.byte_pairs import encoder
from ledgerflow.llm.common import slices, stored, texts

CAPACITY = 2048
END_ID = 0


class PackingPlan:
    """Runs of pieces of one length, placed in runs of sequences.

    ``runs`` has, per run: length, first rank, rank after the last, first sequence, pieces per sequence
    and the offset of the first piece in each sequence.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, ...]] = []
        self._ranks = dict.fromkeys(counts, 0)
        self._gaps: list[tuple[int, int, int]] = []  # gap, first sequence, number of sequences
        left = dict(counts)
        large = sorted(length for length in counts if 3 * length > capacity)
        for length in reversed(large):
            while left[length]:
                at = bisect_left(large, capacity - length + 1) - 1
                while at >= 0 and not left[large[at]]:
                    at -= 1
                partner = large[at] if at >= 0 else None
                if partner == length and left[length] == 1:
                    at -= 1
                    while at >= 0 and not left[large[at]]:
                        at -= 1
                    partner = large[at] if at >= 0 else None
                if partner is None:
                    self._open(length, left[length], 1)
                    left[length] = 0
                elif partner == length:
                    self._open(length, left[length] // 2, 2)
                    left[length] %= 2
                else:
                    n = min(left[length], left[partner])
                    first = self._open(length, n, 1, rest=False)
                    self._put(partner, first, n, 1, length)
                    self._free(capacity - length - partner, first, n)
                    left[length] -= n
                    left[partner] -= n
        for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
            self._fill(length, left[length])

    def _put(self, length: int, first: int, n: int, each: int, offset: int) -> None:
        rank = self._ranks[length]
        self._ranks[length] = rank + n * each
        self.runs.append((length, rank, rank + n * each, first, each, offset))

    def _free(self, gap: int, first: int, n: int) -> None:
        if gap and n:
            insort(self._gaps, (gap, first, n))

    def _open(self, length: int, n: int, each: int, rest: bool = True) -> int:
        first = self.sequences
        self.sequences += n
        self._put(length, first, n, each, 0)
        if rest:
            self._free(self.capacity - each * length, first, n)
        return first

    def _fill(self, length: int, n: int) -> None:
        while n:
            at = bisect_left(self._gaps, (length,))
            if at < len(self._gaps):
                gap, first, free = self._gaps.pop(at)
            else:
                gap, first, free = self.capacity, self.sequences, -(-n // (self.capacity // length))
                self.sequences += free
            each = gap // length
            full = min(free, n // each)
            if full:
                self._put(length, first, full, each, self.capacity - gap)
                self._free(gap - each * length, first, full)
                n -= full * each
            if full < free and 0 < n < each:
                self._put(length, first + full, 1, n, self.capacity - gap)
                self._free(gap - n * length, first + full, 1)
                full, n = full + 1, 0
            self._free(gap, first + full, free - full)


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids, part, rank`` of every whole text.

    A document is its ids and one end id, so a null or empty text has one token. A longer one than
    ``capacity`` is cut into full pieces; only the first may be shorter. ``ids`` holds little-endian
    unsigned 32-bit numbers. ``rank`` counts the pieces of one length within a task, ``part`` is the task's number.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        end = np.array([END_ID], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in slices(batches, 256):
            rows, pieces, starts, lengths, ids, ranks = [], [], [], [], [], []
            for row, found in enumerate(own.encode_alone(texts(batch))):
                found += end
                n = len(found) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    ids.append(found[4 * start : 4 * stop])
                    ranks.append(seen[stop - start])
                    seen[stop - start] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([part] * len(rows), pa.int32()),
                    pa.array(ranks, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids", "part", "rank"],
            )

    schema = "doc_id long, piece int, start long, length long, ids binary, part int, rank long"
    return documents.select("doc_id", "text").mapInArrow(step, schema)


def placed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with ``sequence_id, offset`` in place of ``part, rank``.

    Takes stored rows of ``token_pieces``; only ``length, part, rank`` are needed. A piece's rank among all of its
    length is its rank within its task plus the pieces of earlier tasks.
    """
    sizes = stored(pieces.groupBy("length", "part").count(), "piece-counts")
    totals = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    lengths = pieces.sparkSession.range(1, capacity + 1).select(F.col("id").alias("length"), F.lit(0).cast("long").alias("count"))
    every = sizes.unionByName(sizes.select("part").distinct().crossJoin(lengths)).groupBy("length", "part").agg(F.sum("count").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = every.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"))
    # One list per task, by length. Stored, so that its size is known: a small table is sent to the pieces, not the pieces to it.
    listed = F.sort_array(F.collect_list(F.struct("length", "n")))["n"].alias("earlier")
    ranked = pieces.join(stored(earlier.groupBy("part").agg(listed), "earlier-pieces"), "part")
    ranked = ranked.withColumn("rank", F.col("rank") + F.element_at("earlier", F.col("length").cast("int")))
    names = "length long, low long, high long, first long, each long, at long"
    plan = pieces.sparkSession.createDataFrame(PackingPlan(totals, capacity).runs, names)
    # The plan's size is bounded by the capacity, not by the corpus.
    found = ranked.join(F.broadcast(plan), "length").where("rank >= low and rank < high")
    kept = [name for name in pieces.columns if name not in ("part", "rank")]
    sequence = F.expr("first + (rank - low) div each").alias("sequence_id")
    return found.select(*kept, sequence, F.expr("at + (rank - low) % each * length").alias("offset"))


def packed(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """All pieces of the documents with their ids and place: ``doc_id, piece, start, length, ids, sequence_id, offset``."""
    return placed(stored(token_pieces(documents, vocabulary, capacity), "token-pieces"), capacity)


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, doc_ids, ids``: the packed pieces of each sequence joined in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", F.hex("ids").alias("ids"))))
    joined = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return joined.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.unhex(F.array_join("parts.ids", "")).alias("ids"))
