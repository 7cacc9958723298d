"""Repeated lines across documents, found by an exact set-similarity join.

A line's tokens are the distinct hashes of its runs of five words; a line of one to four words is one
token. Two lines match when the Jaccard similarity of their token sets is at least ``minimum`` per cent, and
of two matching lines the later one, by document and line number, is removed. A line that matches no earlier
one stays, whatever matches it later.

Tokens are ordered from rare to frequent, and only a prefix of that order is indexed: sets that are similar
enough must share a token within their prefixes. Equal lines are indexed once, at their first place. Lengths,
positions and parities discard most of what shares a token, and the full token sets decide.

A line needs one earlier match only. So each line is first compared with the earliest line and with the one just
before it among those that share a token, which settles most repeats at a cost in proportion to the index. Only
lines still without a match then meet all earlier lines that share a token.

Frequent tokens are counted over all lines; at most 262,144 of them set the order, which moves hot
passages out of the prefixes. Any order that all lines share gives the same matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import SHINGLE_WORDS, WordHashes, mixed, run_hashes, shingle_hashes, slices, stored, texts, word_hashes

MINIMUM = 75
FREQUENT_TOKENS = 1 << 18
_COUNT_AT_ONCE = 1 << 22
_SLOT_BITS = 22


def _line_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Document row and line number of every line that has words, and all tokens with their line."""
    rows = texts(batch)
    text = b"\n".join(rows)
    at, hashes = word_hashes(text)
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10)
    found, starts, sizes = np.unique(np.searchsorted(breaks, at), return_index=True, return_counts=True)
    begins = np.cumsum([0, *(len(row) + 1 for row in rows[:-1])])
    first_lines = np.searchsorted(breaks, begins)
    documents = np.searchsorted(first_lines, found, "right") - 1
    numbers = (found - first_lines[documents]).astype(np.int32)
    tokens, owners = [], []
    for size in range(1, SHINGLE_WORDS + 1):  # lines of one length below five words are hashed at once
        chosen = np.flatnonzero(sizes == size if size < SHINGLE_WORDS else sizes >= size)
        runs = sizes[chosen] - size + 1
        owner = np.repeat(chosen, runs)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + starts[owner]
        tokens.append(run_hashes(hashes, at, size))
        owners.append(owner)
    return documents, numbers, np.concatenate(tokens), np.concatenate(owners)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens seen at least four times in a few million, with their counts."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts >= 4
        return pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(counts[often])], names=["token", "n"])

    for batch in slices(batches, 128):
        tokens = _line_tokens(batch)[2]
        held.append(tokens)
        size += len(tokens)
        if size >= _COUNT_AT_ONCE:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


def _rarity(documents: DataFrame) -> np.ndarray:
    """Order of magnitude of a token's count, by the leading bits of the token; 0 is rare."""
    counts = documents.mapInArrow(_frequent, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("level", F.floor(F.log2("n"))), "token-counts")
    levels = dict(counts.groupBy("level").count().collect())
    room = np.cumsum([levels[level] for level in sorted(levels, reverse=True)]) <= FREQUENT_TOKENS
    least = min([level for level, fits in zip(sorted(levels, reverse=True), room, strict=True) if fits], default=64)
    top = counts.where(F.col("level") >= least).select("token", "n").toPandas()
    ranks = np.zeros(1 << _SLOT_BITS, np.uint8)
    slots = top["token"].to_numpy(np.int64).view(np.uint64) >> np.uint64(64 - _SLOT_BITS)
    np.maximum.at(ranks, slots, np.log2(top["n"].to_numpy(float)).astype(np.uint8) if len(top) else np.empty(0, np.uint8))
    return ranks


def _prefixes(ranks: np.ndarray, minimum: int):
    """Per line, its identity and the rarest tokens that a similar line must share one of."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in slices(batches, 128):
            rows, numbers, tokens, owner = _line_tokens(batch)
            rank = ranks[tokens >> np.uint64(64 - _SLOT_BITS)].astype(np.uint64)
            order = np.argsort(owner.astype(np.uint64) << np.uint64(40) | rank << np.uint64(34) | tokens >> np.uint64(30))
            tokens, owner = tokens[order], owner[order]
            first = np.ones(len(tokens), bool)
            first[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
            tokens, owner = tokens[first], owner[first]
            sizes = np.bincount(owner, minlength=len(rows))
            starts = np.cumsum(sizes) - sizes
            lines = np.add.reduceat(mixed(tokens + np.uint64(1)), starts) if len(rows) else np.empty(0, np.uint64)
            lines = mixed(lines + sizes.astype(np.uint64)).view(np.int64)
            bits = np.uint64(1) << (tokens & np.uint64(63))
            parity = np.bitwise_xor.reduceat(bits, starts).view(np.int64) if len(rows) else lines
            # A single token only matches its copies, and these share the line's identity.
            kept = np.where(sizes > 1, sizes - (sizes * minimum + 99) // 100 + 1, 0)
            indexed = np.flatnonzero(kept)
            for k, line in zip(indexed.tolist(), lines[indexed].tolist(), strict=True):  # a line's copies need no index of their own
                if line in seen:
                    kept[k] = 0
                elif len(seen) < 1 << 20:
                    seen.add(line)
            inside = np.arange(len(tokens)) - starts[owner] < kept[owner]
            offsets = np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.array(numbers),
                    pa.array(lines),
                    pa.array(sizes.astype(np.int32)),
                    pa.array(parity),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens[inside].view(np.int64))),
                ],
                names=["doc_id", "line_no", "line", "size", "parity", "prefix"],
            )

    return step


def _token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memo = WordHashes()
    for batch in slices(batches, 128):
        lines, sets = [], []
        for text, wanted in zip(texts(batch), batch.column(2).to_pylist(), strict=True):
            parts = text.lower().split(b"\n")
            for one in wanted:
                lines.append(one["line"])
                sets.append(np.unique(shingle_hashes(memo.of(parts[one["line_no"]].split()))).view(np.int64))
        offsets = pa.array(np.cumsum([0, *map(len, sets)], dtype=np.int32))
        values = pa.array(np.concatenate(sets) if sets else np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.int64()), pa.ListArray.from_arrays(offsets, values)], names=["line", "tokens"])


def _confirmed(pairs: DataFrame, lines: DataFrame, documents: DataFrame, minimum: int) -> DataFrame:
    """``line``: the later lines of the pairs ``line, earlier`` whose full token sets are similar enough."""
    wanted = pairs.select("line").unionByName(pairs.select(F.col("earlier").alias("line"))).distinct()
    place = lines.join(wanted, "line").groupBy(F.col("first.doc_id").alias("doc_id"))
    place = place.agg(F.collect_list(F.struct("line", "first.line_no")).alias("wanted"))
    sets = documents.join(place, "doc_id").select("doc_id", "text", "wanted").mapInArrow(_token_sets, "line long, tokens array<long>")
    sets = stored(sets, "line-sets")
    both = pairs.join(sets.toDF("line", "tokens"), "line").join(sets.toDF("earlier", "tokens_b"), "earlier")
    common = F.size(F.array_intersect("tokens", "tokens_b"))
    return both.where(100 * common >= minimum * (F.size("tokens") + F.size("tokens_b") - common)).select("line").distinct()


def prefixed_lines(documents: DataFrame, minimum: int) -> DataFrame:
    """``doc_id, line_no, line, size, parity, prefix`` of every line with words, for a join on the prefixes' tokens."""
    step = _prefixes(_rarity(documents), minimum)
    return stored(documents.mapInArrow(step, "doc_id long, line_no int, line long, size int, parity long, prefix array<long>"), "lines")


def repeated_lines(documents: DataFrame, minimum: int = MINIMUM) -> DataFrame:
    """``doc_id, line_no`` (from 0) of every line that matches an earlier one.

    Takes ``doc_id`` (long, unique) and ``text``. Lines of one to four words match their copies, up to case
    and white space; blank lines never match.
    """
    documents = documents.select("doc_id", "text")
    places = prefixed_lines(documents, minimum)
    lines = places.groupBy("line").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.first("size").alias("size"), F.first("parity").alias("parity"), F.max("prefix").alias("prefix")
    )
    lines = stored(lines, "distinct-lines")

    # Most tokens stand in one line only; they go before the rest of a line joins its tokens.
    entries = lines.select("line", F.posexplode("prefix").alias("place", "token"))
    entries = entries.withColumn("n", F.count("*").over(Window.partitionBy("token"))).where("n > 1").drop("n")
    entries = stored(entries, "shared-tokens").join(lines.drop("prefix"), "line")
    sharing = Window.partitionBy("token").orderBy("first")
    one = F.struct("line", "size", "parity", "place")
    entries = entries.withColumns({"rank": F.row_number().over(sharing), "earliest": F.first(one).over(sharing), "before": F.lag(one).over(sharing)})
    entries = stored(entries, "line-tokens")
    near = entries.where("rank > 1").select("line", "size", "parity", "place", F.explode(F.array_distinct(F.array("earliest", "before"))).alias("b"))
    tested = _pairs(near, minimum)
    tested = stored(tested, "line-pairs")
    matched = stored(_confirmed(tested, lines, documents, minimum), "matched-lines")

    rest = entries.where("rank > 2").join(matched, "line", "left_anti").select("token", "rank", "line", "size", "parity", "place")
    earlier = entries.select("token", F.col("rank").alias("rank_b"), one.alias("b"))
    rest = _pairs(rest.join(earlier, "token").where("rank_b < rank"), minimum).join(tested, ["line", "earlier"], "left_anti")
    rest = stored(rest, "line-pairs")
    if not rest.isEmpty():
        matched = matched.unionByName(stored(_confirmed(rest, lines, documents, minimum), "matched-lines"))

    copies = places.join(lines.select("line", "first"), "line").where(F.struct("doc_id", "line_no") != F.col("first"))
    firsts = lines.join(matched, "line", "left_semi").select("first.doc_id", "first.line_no")
    return copies.select("doc_id", "line_no").unionByName(firsts)


def possible(pairs: DataFrame, minimum: int) -> DataFrame:
    """Filters by length, position and parity that no pair of similar lines fails at its first shared token.

    From that token on, enough tokens must be left to match. And of 64 parities of token counts, no more
    can differ than the sets have tokens of their own.
    """
    both = F.col("size") + F.col("size_b")
    close = 100 * F.least("size", "size_b") >= minimum * F.greatest("size", "size_b")
    enough = (100 + minimum) * F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b")) >= minimum * both
    alike = (100 + minimum) * F.bit_count(F.col("parity").bitwiseXOR(F.col("parity_b"))) <= (100 - minimum) * both
    return pairs.where(close & enough & alike)


def _pairs(pairs: DataFrame, minimum: int) -> DataFrame:
    """``line, earlier`` of the pairs of an entry and another one, ``b``, that may be similar."""
    flat = pairs.withColumns({f"{c}_b": F.col(f"b.{c}") for c in ("size", "parity", "place")})
    return possible(flat, minimum).select("line", F.col("b.line").alias("earlier")).distinct()


def without_repeated_lines(documents: DataFrame, minimum: int = MINIMUM) -> DataFrame:
    """The documents without lines that repeat an earlier line; all columns stay, whatever their names.

    A document that loses lines and has only blank ones left goes, as nothing of its own is left. All others
    keep their remaining text exactly; null and empty texts stay as they are.
    """
    gone = stored(repeated_lines(documents, minimum), "repeated-lines").groupBy("doc_id").agg(F.collect_list("line_no").alias("gone"))
    rows = documents.select("doc_id", F.struct(*[documents[c] for c in documents.columns]).alias("row")).join(gone, "doc_id", "left")
    lines = F.array_except(F.sequence(F.lit(0), F.size(F.split("row.text", "\n", -1)) - 1), "gone")
    # The split text is bound to a name, so that it is split once and not for every line.
    left = F.transform(F.array(F.split("row.text", "\n", -1)), lambda parts: F.array_join(F.transform(lines, lambda k: F.get(parts, k)), "\n"))
    left = F.filter(left, lambda text: text.rlike(r"[^ \t-\r]"))
    rows = rows.select("row", F.explode(F.when(F.col("gone").isNull(), F.array("row.text")).otherwise(left)).alias("left"))
    return rows.select(*[F.col("left").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns])
