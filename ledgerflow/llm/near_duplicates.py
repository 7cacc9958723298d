"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

A document's set holds the distinct hashes of its runs of five words. Each of ``PERMUTATIONS`` hash
functions gives two signature values, the smallest and the largest hash of the set, so a signature of
128 values takes 64 evaluations. Bands of four values propose candidates: two sets with a similarity
of 0.75 share none of the 32 bands with a probability of five in a million.

Equal sets collapse to one representative first. Within a band, every set is compared with one
leader, not with all others, which joins most groups. What this leaves in different groups although a band
holds both is compared with leaders drawn anew over several turns, and what is still apart then by an exact
join on the rarest shingles of each set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import WordHashes, mixed, overlap, shingle_set, slices, stored, texts
from ledgerflow.llm.components import components
from ledgerflow.llm.line_duplicates import possible, prefixed_lines

PERMUTATIONS = 64
BAND_VALUES = 4
BANDS = 2 * PERMUTATIONS // BAND_VALUES
LEADER_TURNS = 3
_MULTIPLIERS = mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_FACTORS = mixed(np.arange(101, 101 + 2 * PERMUTATIONS, dtype=np.uint64)) | np.uint64(1)


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest hash under every permutation, as pairs in one row."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(shingles), 4096):
        hashed = shingles[None, start : start + 4096] * _MULTIPLIERS[:, None]
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    return np.stack([low, high], axis=1).ravel()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memo = WordHashes()
    for batch in slices(batches):
        sizes, keys, bands = [], [], []
        for text in texts(batch):
            found = shingle_set(text, memo)
            sizes.append(len(found))
            keys.append(xxhash.xxh3_128_digest(found.tobytes()))
            values = (mixed(min_max_signature(found)) * _BAND_FACTORS).reshape(BANDS, BAND_VALUES)
            bands.append(mixed(values.sum(axis=1, dtype=np.uint64)).view(np.int64) if len(found) else np.empty(0, np.int64))
        offsets = np.cumsum([0, *map(len, bands)], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(bands))),
            ],
            names=["doc_id", "n_shingles", "set_key", "bands"],
        )


def _confirm(minimum: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordHashes()
        last, last_set = None, None
        for batch in slices(batches, 64):
            keep = []
            for a, b in zip(texts(batch, "text_a"), texts(batch, "text_b"), strict=True):
                if b != last:
                    last, last_set = b, shingle_set(b, memo)
                own = shingle_set(a, memo)
                common = overlap(own, last_set)
                keep.append(100 * common >= minimum * (len(own) + len(last_set) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))

    return step


def _confirmed(pairs: DataFrame, documents: DataFrame, minimum: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    first = documents.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = documents.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_confirm(minimum), "a long, b long")


def _close_sizes(minimum: int):
    """Sets can only be similar enough if the smaller has that share of the larger."""
    return 100 * F.least("n", "leader.n") >= minimum * F.greatest("n", "leader.n")


def _grouped(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The documents of every band with the component they are in so far."""
    return rows.join(found, F.col("doc_id") == F.col("node"), "left").select("band", "doc_id", "n", F.coalesce("component", "doc_id").alias("component"))


def _apart(grouped: DataFrame, documents: DataFrame, minimum: int) -> DataFrame:
    """Pairs ``a, b`` that may match, of documents in different components whose bands hold several.

    Each text is one line here. Similar sets share a token of their prefixes, so no match is left out.
    """
    several = grouped.groupBy("band").agg(F.min("component").alias("c0"), F.max("component").alias("c1")).where("c0 <> c1").select("band")
    rest = stored(grouped.join(several, "band", "left_semi").select("doc_id", "component").distinct(), "apart")
    lines = documents.join(rest, "doc_id", "left_semi").select("doc_id", F.translate("text", "\n", " ").alias("text"))
    lines = prefixed_lines(stored(lines, "apart-texts"), minimum).join(rest, "doc_id")
    rows = lines.select("doc_id", "component", "size", "parity", F.posexplode("prefix").alias("place", "token"))
    shared = rows.groupBy("token").agg(F.min("component").alias("c0"), F.max("component").alias("c1")).where("c0 <> c1").select("token")
    rows = stored(rows.join(stored(shared, "shared-tokens"), "token", "left_semi"), "apart-tokens")
    others = rows.select("token", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "component", "size", "parity", "place")])
    pairs = rows.join(others, "token").where("doc_id > doc_id_b and component <> component_b")
    return possible(pairs, minimum).select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def near_duplicates(documents: DataFrame, minimum: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``minimum`` per cent.

    Takes ``doc_id`` (long, unique) and ``text``; other columns are ignored. Returns one row per
    document: ``doc_id, n_shingles, component_id, kept``. ``component_id`` is the smallest document
    reachable over links, and ``kept`` marks that document. A null or blank text has no shingles and
    is linked with nothing; a text of one to four words is one shingle. Copies link whatever their
    length. An empty table gives no rows.
    """
    documents = documents.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>"
    signed = stored(documents.mapInArrow(_signatures, schema), "signatures")
    copies = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    members = stored(
        signed.select("doc_id", "n_shingles", "set_key")
        .join(copies, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")),
        "copies",
    )
    firsts = members.where("doc_id = first").select("doc_id")
    rows = signed.join(firsts, "doc_id", "left_semi").select(F.col("n_shingles").alias("n"), "doc_id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min(F.struct("doc_id", "n")).alias("leader"), F.count("*").alias("size")).where("size > 1")
    # Only rows of shared bands go on; most bands hold one set.
    rows = stored(rows.join(shared.drop("size"), "band"), "bands")
    pairs = rows.where((F.col("doc_id") != F.col("leader.doc_id")) & _close_sizes(minimum))
    pairs = stored(pairs.select(F.col("doc_id").alias("a"), F.col("leader.doc_id").alias("b")).distinct(), "candidates")
    links = stored(_confirmed(pairs, documents, minimum), "links")
    found = stored(components(links), "components")

    for turn in range(LEADER_TURNS):
        grouped = _grouped(rows, found)
        entry = F.struct(F.xxhash64("band", "doc_id", F.lit(turn)).alias("draw"), "doc_id", "n", "component")
        leaders = grouped.groupBy("band").agg(
            F.min(entry).alias("low"), F.max(entry).alias("high"), F.min("component").alias("c0"), F.max("component").alias("c1")
        )
        leaders = leaders.where("c0 <> c1").select("band", F.explode(F.array("low", "high")).alias("leader"))
        more = grouped.join(leaders, "band").where((F.col("component") != F.col("leader.component")) & _close_sizes(minimum))
        more = more.select(F.greatest("doc_id", "leader.doc_id").alias("a"), F.least("doc_id", "leader.doc_id").alias("b")).distinct()
        more = stored(more.join(pairs, ["a", "b"], "left_anti"), "candidates")
        more_links = stored(_confirmed(more, documents, minimum), "links")
        pairs = pairs.unionByName(more)
        if more_links.isEmpty():
            break
        links = links.unionByName(more_links)
        found = stored(components(links), "components")

    more = _apart(_grouped(rows, found), documents, minimum)
    more_links = stored(_confirmed(stored(more.join(pairs, ["a", "b"], "left_anti"), "candidates"), documents, minimum), "links")
    if not more_links.isEmpty():
        found = stored(components(links.unionByName(more_links)), "components")
    result = members.join(found, F.col("first") == F.col("node"), "left")
    component = F.coalesce("component", "first")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
