"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors are clustered around centroids, and each centroid has a posting list. Vectors near the border of
several clusters are copied to each of them, found over a graph of centroids that every task holds in
memory. A search finds a query's lists over the same graph and reads every list whose centroid isn't much
farther than the nearest one; where vectors have no clusters, these are nearly all lists. What a query finds
in the fitted sample is a lower bound for its results, so few of the vectors read ever leave their task.
Long lists are split into blocks of about a thousand vectors, and so are the queries that read a list, so
no task depends on the size of a cluster.

One more component makes all vectors equally long, so the largest inner product is the least distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import slices, stored

SAMPLE_ROWS = 20_000
# Of the sample, tasks hold at most as many vectors as have this many numbers (10 MB).
SAMPLE_NUMBERS = 1_280_000
LINKS = 16
BEAM = 48
COPIES = 4
COPY_RATIO = 1.03
READ_RATIO = 1.35
BLOCK = 1024
ROWS_AT_ONCE = 4096


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones, entry points spread over them, and the vectors they were fitted on."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray
    length: float
    sample_ids: np.ndarray
    sample: np.ndarray

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Stored vectors with the component that makes them equally long."""
        return np.hstack([rows, np.sqrt(np.maximum(self.length**2 - (rows * rows).sum(axis=1, keepdims=True), 0))])

    def near(self, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For each row the ``n`` nearest centroids found, nearest first, and their distances.

        All rows walk the graph at once: each step looks at the links of the centroids in a row's beam
        and keeps the nearest, until no beam changes.
        """
        norms = (self.centroids**2).sum(axis=1)
        width = min(max(BEAM, n), len(self.centroids))
        beam = np.broadcast_to(self.entries, (len(rows), len(self.entries)))
        while True:
            seen = np.sort(np.hstack([beam, self.links[beam].reshape(len(rows), -1)]), axis=1)
            again = np.hstack([np.zeros((len(rows), 1), bool), seen[:, 1:] == seen[:, :-1]])
            distance = norms[seen] - 2 * np.einsum("rcd,rd->rc", self.centroids[seen], rows)
            distance[again] = np.inf
            order = np.argsort(distance, axis=1, kind="stable")[:, :width]
            wider = np.take_along_axis(seen, order, axis=1)
            if wider.shape == beam.shape and (wider == beam).all():
                break
            beam = wider
        distance = np.take_along_axis(distance, order, axis=1)[:, :n] + (rows * rows).sum(axis=1, keepdims=True)
        return beam[:, :n], np.sqrt(np.maximum(distance, 0))

    def ranked(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row all centroids, nearest first, and their distances."""
        distance = (self.centroids**2).sum(axis=1) - 2 * rows @ self.centroids.T + (rows * rows).sum(axis=1, keepdims=True)
        order = np.argsort(distance, axis=1, kind="stable")
        return order, np.sqrt(np.maximum(np.take_along_axis(distance, order, axis=1), 0))

    def read_by(self, rows: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of row and list: for each query the lists within ``READ_RATIO``, and at least ``least`` vectors.

        Where the graph's beam ends before the ratio or the least number does, all centroids are compared.
        """

        def wanted(lists: np.ndarray, distance: np.ndarray) -> np.ndarray:
            # Distances to the stored vectors' sphere, which a query of another length is not on.
            ahead = np.cumsum(sizes[lists], axis=1) - sizes[lists]
            return (distance <= READ_RATIO * distance[:, :1]) | (ahead < least)

        lists, distance = self.near(rows, BEAM)
        taken = wanted(lists, distance)
        cut = taken[:, -1] | np.isinf(distance[:, -1])
        row, column = np.nonzero(taken & ~cut[:, None])
        own, rest = lists[row, column], np.flatnonzero(cut)
        lists, distance = self.ranked(rows[rest])
        more, column = np.nonzero(wanted(lists, distance))
        return np.concatenate([row, rest[more]]), np.concatenate([own, lists[more, column]])

    def bounds(self, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
        """A score that the ``k`` best stored vectors of each query reach, from those in the sample."""
        if len(self.sample) <= k:
            return np.full(len(rows), -np.inf)
        score = rows @ self.sample.T
        score[ids[:, None] == self.sample_ids[None, :]] = -np.inf
        return np.partition(score, -k, axis=1)[:, -k]


def _kmeans(rows: np.ndarray, k: int) -> np.ndarray:
    centres = rows[np.random.default_rng(7).choice(len(rows), k, replace=False)]
    for _ in range(8):
        own = ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
        sizes = np.bincount(own, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        # An empty centroid moves into the largest cluster, which keeps the lists balanced.
        for empty in np.flatnonzero(sizes == 0):
            centres[empty] = rows[np.flatnonzero(own == sizes.argmax())[empty % sizes.max()]]
    return np.unique(centres, axis=0)


def _graph(vectors: DataFrame) -> CentroidGraph | None:
    """Fitted on at most ``SAMPLE_ROWS`` vectors, those whose hashed id is smallest."""
    size = vectors.agg(F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("most")).first()
    if not size["n"]:
        return None
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
    kept = np.array(sample["v"].tolist())
    n = max(1, SAMPLE_NUMBERS // kept.shape[1])
    graph = CentroidGraph(np.empty(0), np.empty(0), np.empty(0), float(size["most"]) ** 0.5, sample["id"].to_numpy()[:n], kept[:n])
    rows = graph.lifted(kept)
    graph.centroids = _kmeans(rows, min(len(rows), max(1, round(size["n"] ** 0.5 / 2)), SAMPLE_ROWS // 8))
    n = len(graph.centroids)
    distance = (graph.centroids**2).sum(axis=1) - 2 * graph.centroids @ graph.centroids.T
    graph.links = np.argsort(distance, axis=1)[:, : LINKS + 1]
    graph.entries = np.unique(np.linspace(0, n - 1, min(n, 32)).astype(int))
    return graph


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as rows."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _in_lists(batch: pa.RecordBatch, row: np.ndarray, own: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The batch's rows at ``row``, each with its list in front."""
    for k in range(0, len(row), ROWS_AT_ONCE):
        part = batch.take(pa.array(row[k : k + ROWS_AT_ONCE]))
        yield pa.RecordBatch.from_arrays([pa.array(own[k : k + ROWS_AT_ONCE].astype(np.int32)), *part.columns], names=["list", *part.schema.names])


def _held(graph: CentroidGraph):
    """Rows of ``list, id, v``: the lists that hold a stored vector."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            lists, distance = graph.near(graph.lifted(_matrix(batch.column(1))), COPIES)
            taken = distance <= COPY_RATIO * distance[:, :1]
            taken[:, 0] = True
            row, column = np.nonzero(taken)
            yield from _in_lists(batch, row, lists[row, column])

    return step


def _read(graph: CentroidGraph, sizes: np.ndarray, k: int):
    """Rows of ``list, id, v, bound``: the lists that a query reads, and the score its results reach at least."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            rows = _matrix(batch.column(1))
            bounds = pa.array(graph.bounds(batch.column(0).to_numpy(), rows, k))
            pairs = graph.read_by(np.hstack([rows, np.zeros((len(rows), 1))]), sizes, 8 * COPIES * k)
            yield from _in_lists(batch.append_column("bound", bounds), *pairs)

    return step


def _blocks(rows: DataFrame, sizes: DataFrame, name: str) -> DataFrame:
    """``list`` and an array of at most about ``BLOCK`` of its rows."""
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / BLOCK))
    held = F.struct(*[column for column in rows.columns if column != "list"])
    return rows.join(F.broadcast(sizes), "list").groupBy("list", part.alias("part")).agg(F.collect_list(held).alias(name)).drop("part")


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products row by row, each summed in the same order wherever it is computed, so equal vectors tie."""
    return (a * b).sum(axis=1)


def _best(k: int):
    """From a block of queries and one of stored vectors, each query's best ``k`` among those that reach its bound."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            asked, stock = (batch.column(c).flatten() for c in (0, 1))
            queries, bound, ids = asked.field("id").to_numpy(), asked.field("bound").to_numpy(), stock.field("id").to_numpy()
            qv, v = _matrix(asked.field("v")), _matrix(stock.field("v"))
            score = qv @ v.T
            # The products above may differ in their last digits from those that decide.
            fits = score >= (bound - 1e-9 * np.abs(bound))[:, None]
            fits &= queries[:, None] != ids[None, :]
            for row in np.flatnonzero(fits.sum(axis=1) > k):
                at = np.flatnonzero(fits[row])
                fits[row, at[np.lexsort((ids[at], -_products(qv[row], v[at])))[k:]]] = False
            row, column = np.nonzero(fits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries[row]), pa.array(ids[column]), pa.array(_products(qv[row], v[column]))], names=["query_id", "vec_id", "score"]
            )

    return step


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors found with the largest inner product.

    Both tables hold ``vec_id`` (long, unique) and ``embedding``. A vector isn't its own neighbour, ties go
    to the smaller id, and ``score`` is exact, in double precision. Vectors that are null, zero or hold a
    null or a number that isn't finite take no part, nor do those of another dimension than most have.
    """

    def valid(rows: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
        return rows.select(F.col("vec_id").alias("id"), v.alias("v")).where(fine)

    schema = "list int, id long, v array<double>"
    result = "query_id long, vec_id long, score double"
    stock = valid(vectors)
    common = stock.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimension = common["n"] if common else 0
    stock, asked = stock.where(F.size("v") == dimension), valid(queries).where(F.size("v") == dimension)
    graph = _graph(stock)
    if graph is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    held = stored(stock.mapInArrow(_held(graph), schema), "posting-lists")
    sizes = held.groupBy("list").count()
    counts = np.zeros(len(graph.centroids), np.int64)
    for row in sizes.collect():
        counts[row["list"]] = row["count"]
    reads = stored(asked.mapInArrow(_read(graph, counts, k), f"{schema}, bound double"), "list-reads")
    pairs = _blocks(reads, reads.groupBy("list").count(), "q").join(_blocks(held, sizes, "s"), "list").select("q", "s")
    found = pairs.mapInArrow(_best(k), result).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
